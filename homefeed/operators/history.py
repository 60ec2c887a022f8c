"""How listings develop over loads and fetches: prices, versions, homes offered again, and lost sight of.

Repeated rows collapse in partial aggregates before each shuffle. Only `listing_versions` needs every
sighting of a property in order; that is one row per fetch and sorts on disk where it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions import casts, dates, json_paths as jp
from homefeed.operators import feed
from homefeed.operators.components import connected_components


SIGHTING_ORDER = ("fetched_at", "response_id", "result_index")


def price_history(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Every distinct price of each property, numbered by the day it was first seen.

    Loaded facts count on their insert_date and staged rows on their run_date. Of prices first seen on
    one day the higher comes first. Rows without an id or a price are left out.
    """
    seen = facts.select("property_id", "list_price", F.col("insert_date").alias("day")).unionByName(
        staged.select(casts.to_bigint_id("property_id").alias("property_id"), "list_price", F.col("run_date").alias("day")))
    prices = (
        seen.where(F.col("property_id").isNotNull() & F.col("list_price").isNotNull() & ~F.isnan("list_price"))
        .groupBy("property_id", "list_price").agg(F.min("day").alias("first_seen"))
    )
    order = Window.partitionBy("property_id").orderBy("first_seen", F.desc("list_price"))
    return prices.select("property_id", F.row_number().over(order).alias("position"), "list_price", "first_seen")


def listing_sightings(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each time a response returned a listing: its id, status, price, and place in SIGHTING_ORDER.

    `keep` names further columns of the response. Listings without an id are left out.
    """
    result = F.col("_result_v")
    return feed.explode_results(responses, keep=("fetched_at", *keep)).select(
        jp.json_string(result, "$.property_id").alias("property_id"), jp.json_string(result, "$.status").alias("status"),
        jp.json_double(result, "$.list_price").alias("list_price"), *SIGHTING_ORDER, *keep,
    ).where("property_id IS NOT NULL")


def listing_versions(responses: DataFrame) -> DataFrame:
    """The runs of fetches that returned a listing with the same status and price.

    A value that comes back starts a new version, and a fetch that misses the listing ends none.
    valid_to is when the next version was first seen, NULL for the last one.
    """
    sightings, order = listing_sightings(responses), Window.partitionBy("property_id").orderBy(*SIGHTING_ORDER)
    same = F.lag("status").over(order).eqNullSafe(F.col("status")) & F.lag("list_price").over(order).eqNullSafe(
        F.col("list_price"))
    starts = sightings.withColumn("_starts", ((F.row_number().over(order) == 1) | ~same).cast("int"))
    versions = (
        starts.withColumn("version", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy("property_id", "version", "status", "list_price")
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("sightings"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("property_id").orderBy("version"))
    return versions.select(
        "property_id", "version", "status", "list_price", "valid_from", following.alias("valid_to"), "sightings")


def days_on_market(responses: DataFrame, days: int = 21) -> DataFrame:
    """How long listings stayed in the feed, per market of their first sighting and month of their end.

    A stay ends when the listing is first returned as sold, or with its last sighting once that lies `days`
    days before the latest response. Listings that may still be offered don't count yet.
    """
    latest = responses.agg(F.max("fetched_at")).first()[0]
    stays = listing_sightings(responses, ("state_code", "city")).groupBy("property_id").agg(
        F.min(F.struct(*SIGHTING_ORDER, "state_code", "city")).alias("first"), F.max("fetched_at").alias("last"),
        F.min(F.when(F.col("status") == "sold", F.col("fetched_at"))).alias("sold_at"))
    gone = F.when(F.col("last") <= F.lit(latest).cast("timestamp") - F.make_dt_interval(F.lit(days)), F.col("last"))
    ended = stays.withColumn("end", dates.utc_date(F.coalesce("sold_at", gone))).where("end IS NOT NULL")
    stay = F.datediff("end", dates.utc_date("first.fetched_at"))
    return ended.groupBy("first.state_code", "first.city", dates.month_start("end").alias("month")).agg(
        F.count("sold_at").alias("sold"), F.count_if(F.col("sold_at").isNull()).alias("vanished"),
        F.avg(stay).alias("mean_days"), F.median(stay).alias("median_days"))


def price_cuts(responses: DataFrame) -> DataFrame:
    """How many listings were offered and reduced, and by how much, per market and week (named by its Monday).

    A cut is a price below the one that the listing last had, wherever and whenever that was. Missing prices
    and those not above 0 are passed over.
    """
    place = ["state_code", "city", "week"]
    order = Window.partitionBy("property_id").orderBy(*SIGHTING_ORDER)
    price = F.when(F.col("list_price") > 0, F.col("list_price"))
    before = F.last(price, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    cut = F.when(price < F.col("before"), F.col("before") - price)
    listings = (
        listing_sightings(responses, ("state_code", "city")).withColumn("before", before)
        .withColumn("week", F.trunc(dates.utc_date("fetched_at"), "week"))
        .groupBy(*place, "property_id").agg(
            F.count(cut).alias("cuts"), F.sum(cut).alias("cut"), F.sum(cut / F.col("before")).alias("share"))
    )
    return listings.groupBy(*place).agg(
        F.count("*").alias("offered"), F.count_if(F.col("cuts") > 0).alias("reduced"), F.sum("cuts").alias("cuts"),
        F.try_divide(F.sum("cut"), F.sum("cuts")).alias("mean_cut"),
        F.try_divide(F.sum("share"), F.sum("cuts")).alias("mean_cut_share"))


def stale_listings(facts: DataFrame, responses: DataFrame, days: int = 7) -> DataFrame:
    """Properties last loaded as for sale that no fetch has returned for at least `days` days.

    Days count up to the archive's latest run date, from the property's last load or last return,
    whichever is later. An archive without responses gives no rows.
    """
    latest = F.max(F.struct("insert_date", "list_time", F.coalesce(F.col("status") == "for_sale", F.lit(False)).alias("sale")))
    loaded = facts.where("property_id IS NOT NULL").groupBy("property_id").agg(latest.alias("_latest")).where("_latest.sale")
    stamped = feed.with_run_date(responses)
    today = stamped.agg(F.max("run_date")).first()[0]
    returned = feed.explode_results(stamped, keep=("run_date",)).select(
        casts.to_bigint_id(jp.json_string(F.col("_result_v"), "$.property_id")).alias("property_id"), "run_date",
    ).groupBy("property_id").agg(F.max("run_date").alias("last_returned"))
    last_seen = F.greatest("last_loaded", "last_returned")
    return (
        loaded.select("property_id", F.col("_latest.insert_date").alias("last_loaded"))
        .join(returned, "property_id", "left")
        .withColumn("days_unseen", F.datediff(F.lit(today).cast("date"), last_seen))
        .where(F.col("days_unseen") >= days)
    )


def home_records(staged: DataFrame, facts: DataFrame, locations: DataFrame, responses: DataFrame) -> DataFrame:
    """property_id as text, tax_id, line and postal_code of everything staged, loaded or returned by the feed."""
    columns = ["property_id", "tax_id", "line", "postal_code"]
    loaded = facts.join(locations.select("sk_location", "postal_code"), "sk_location", "left").withColumn(
        "property_id", F.col("property_id").cast("string"))
    returned = feed.flatten(feed.explode_results(responses))
    return staged.select(columns).unionByName(loaded.select(columns)).unionByName(returned.select(columns))


def same_homes(records: DataFrame) -> DataFrame:
    """Which property ids stand for one home, named by the smallest of them.

    Ids belong together when they share a tax_id, or a line and postal_code apart from case and outer
    spaces, directly or through other ids. Blank values match nothing. `records` is that of `home_records`.
    """
    known = records.where("property_id IS NOT NULL")
    line, postal_code = _plain("line"), _plain("postal_code")
    tax_id = F.when(F.trim("tax_id") != "", F.struct(F.col("tax_id").alias("a"), F.lit(None).cast("string").alias("b")))
    address = F.when((line != "") & (postal_code != ""), F.struct(line.alias("a"), postal_code.alias("b")))
    marks = known.select("property_id", F.explode(F.array(tax_id, address)).alias("mark")).where(
        "mark IS NOT NULL").distinct()
    # Each id is tied to the smallest with its mark, so a mark of many ids makes no pairs among them.
    smallest = marks.groupBy("mark").agg(F.min("property_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = marks.join(smallest, "mark").select(F.col("property_id").alias("a"), "b")
    homes = known.select("property_id").distinct().join(
        connected_components(edges).withColumnRenamed("node", "property_id"), "property_id", "left",
    ).select("property_id", F.coalesce("component", "property_id").alias("home_id"))
    return homes.join(homes.groupBy("home_id").agg(F.count("*").alias("ids")), "home_id").select(
        "property_id", "home_id", "ids")


def _plain(column: str) -> Column:
    return F.lower(F.trim(column))


# DuckDB statement of the price history, used as a test oracle.
PRICE_HISTORY_SQL = """
WITH seen AS (
  SELECT property_id, list_price, insert_date AS day FROM fact_property_listing
  UNION ALL
  SELECT CASE WHEN regexp_full_match(property_id, '[+-]?[0-9]+') THEN TRY_CAST(property_id AS BIGINT) END,
    list_price, run_date FROM property_staging
), prices AS (
  SELECT property_id, list_price, min(day) AS first_seen FROM seen
  WHERE property_id IS NOT NULL AND list_price IS NOT NULL AND NOT isnan(list_price) GROUP BY ALL
)
SELECT property_id, CAST(row_number() OVER (PARTITION BY property_id ORDER BY first_seen, list_price DESC) AS INTEGER)
  AS position, list_price, first_seen FROM prices
"""
