"""Sale listings priced against the most similar listings of their market.

Finding the nearest sizes needs no pairs of listings. Offers of one market and size share their
neighbours, and of each size at most ten offers can be among anyone's nearest. Only those are put in
order, and each size then meets the few that follow it on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 5
MARKET = ["state", "city", "type"]
OFFER = ["property_id", *MARKET, "list_price", "building_sqft"]


def sale_offers(facts: DataFrame, locations: DataFrame, types: DataFrame) -> DataFrame:
    """The distinct priced and measured offers for sale with their market."""
    offers = facts.where("status = 'for_sale'").join(locations.select("sk_location", "state", "city"), "sk_location").join(
        types.select("sk_type", "type"), "sk_type").select(OFFER).distinct().dropna()
    return offers.where("list_price > 0 AND building_sqft > 0")


def comparable_listings(offers: DataFrame) -> DataFrame:
    """Each offer with the mean price per square foot of its five nearest comparables.

    Comparables are other properties of the same market, nearest by building_sqft; ties go to the smaller
    property_id, then list_price, then building_sqft. An offer without any has 0, NULL and NULL.
    """
    level = [*MARKET, "building_sqft"]
    own = F.row_number().over(Window.partitionBy(*level, "property_id").orderBy("list_price"))
    place = F.row_number().over(Window.partitionBy(*level).orderBy("property_id", "list_price"))
    eligible = offers.withColumn("_own", own).where(F.col("_own") <= NEAREST).withColumn("_place", place).where(
        F.col("_place") <= 2 * NEAREST)
    near = _following(eligible, 1, "_up").join(_following(eligible, -1, "_down"), level).select(
        *level, F.array_union("_up", "_down").alias("_near"))
    others = F.filter("_near", lambda o: o.property_id != F.col("property_id"))
    ranked = F.array_sort(F.transform(others, lambda o: F.struct(
        F.abs(o.building_sqft - F.col("building_sqft")).alias("distance"), o.property_id, o.list_price, o.building_sqft)))
    total = F.aggregate("_nearest", F.lit(0.0), lambda s, o: s + o.list_price / o.building_sqft)
    return (
        offers.join(near, level).withColumn("_nearest", F.slice(ranked, 1, NEAREST))
        .withColumn("comparables", F.size("_nearest"))
        .withColumn("comparable_price", F.when(F.col("comparables") > 0, total / F.col("comparables")))
        .select(*OFFER, "comparables", "comparable_price",
                (F.col("list_price") / F.col("building_sqft") / F.col("comparable_price")).alias("price_ratio"))
    )


def _following(eligible: DataFrame, direction: int, name: str) -> DataFrame:
    """For each size of a market, offers from that size on that hold the nearest of any property.

    In order of size, offers fall into runs of one property. Two runs in a row are of different properties,
    so the next ten runs hold five offers of others, and five offers of a run are enough.
    """
    rows = eligible.withColumn("_size", F.col("building_sqft") * direction)
    order = Window.partitionBy(*MARKET).orderBy("_size", "property_id", "list_price")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    starts = ~F.lag("property_id").over(order).eqNullSafe(F.col("property_id"))
    rows = rows.select(
        *MARKET, "_size", "property_id", "list_price", "building_sqft",
        F.struct("property_id", "list_price", "building_sqft").alias("_offer"), F.row_number().over(order).alias("_n"),
        starts.alias("_starts"), (~F.lag("_size").over(order).eqNullSafe(F.col("_size"))).alias("_first"))
    rows = rows.withColumn("_run", F.sum(F.col("_starts").cast("int")).over(so_far)).withColumn(
        "_head", F.max(F.when(F.col("_starts"), F.col("_n"))).over(so_far))
    rest = F.collect_list(F.struct("_run", "_offer")).over(order.rowsBetween(0, NEAREST - 1))
    runs = Window.partitionBy(*MARKET).orderBy("_run").rangeBetween(1, 2 * NEAREST)
    heads = F.collect_list(F.when(F.col("_n") - F.col("_head") < NEAREST, F.col("_offer"))).over(runs)
    rows = rows.withColumn("_rest", rest).withColumn("_heads", heads).where("_first")
    same_run = F.transform(F.filter("_rest", lambda r: r["_run"] == F.col("_run")), lambda r: r["_offer"])
    return rows.select(*MARKET, "building_sqft", F.concat(same_run, "_heads").alias(name))


# DuckDB statement of the same comparison over all pairs of a market, used as a test oracle.
COMPARABLE_LISTINGS_SQL = """
WITH offers AS (
  SELECT DISTINCT f.property_id, l.state, l.city, t.type, f.list_price, f.building_sqft
  FROM fact_property_listing f JOIN dim_location l USING (sk_location) JOIN dim_type t USING (sk_type)
  WHERE f.status = 'for_sale' AND f.property_id IS NOT NULL AND l.state IS NOT NULL AND l.city IS NOT NULL
    AND t.type IS NOT NULL AND f.list_price > 0 AND f.building_sqft > 0
    AND NOT isnan(f.list_price) AND NOT isnan(f.building_sqft)
), ranked AS (
  SELECT a.*, b.list_price / b.building_sqft AS price, row_number() OVER (
    PARTITION BY a.property_id, a.state, a.city, a.type, a.list_price, a.building_sqft
    ORDER BY abs(b.building_sqft - a.building_sqft), b.property_id, b.list_price, b.building_sqft) AS place
  FROM offers a LEFT JOIN offers b
    ON a.state = b.state AND a.city = b.city AND a.type = b.type AND a.property_id <> b.property_id
)
SELECT property_id, state, city, type, list_price, building_sqft, CAST(count(price) AS INTEGER) AS comparables,
  avg(price) AS comparable_price, list_price / building_sqft / avg(price) AS price_ratio
FROM ranked WHERE place <= 5 GROUP BY property_id, state, city, type, list_price, building_sqft
"""


def rental_yields(facts: DataFrame, locations: DataFrame, types: DataFrame) -> DataFrame:
    """A year's median rent over the median sale price of homes of the same city, type and number of beds.

    Each distinct offer counts once, so repeated loads change nothing. Offers without one of these values
    or a price above 0 are left out, as are kinds of homes that are only sold or only let.
    """
    home = ["state", "city", "type", "beds"]
    offers = (
        facts.where("status IN ('for_sale', 'for_rent') AND list_price > 0 AND NOT isnan(list_price)")
        .join(locations.select("sk_location", "state", "city"), "sk_location").join(types.select("sk_type", "type"), "sk_type")
        .select("property_id", *home, "status", "list_price").dropna().distinct()
    )
    sale, rent = (F.when(F.col("status") == s, F.col("list_price")) for s in ("for_sale", "for_rent"))
    return offers.groupBy(*home).agg(
        F.count(sale).alias("sale_offers"), F.count(rent).alias("rent_offers"),
        F.median(sale).alias("median_price"), F.median(rent).alias("median_rent"),
    ).where("sale_offers > 0 AND rent_offers > 0").withColumn("gross_yield", 12 * F.col("median_rent") / F.col("median_price"))


# DuckDB statement of the rental yields, used as a test oracle.
RENTAL_YIELDS_SQL = """
WITH offers AS (
  SELECT DISTINCT property_id, state, city, type, beds, status, list_price
  FROM fact_property_listing JOIN dim_location USING (sk_location) JOIN dim_type USING (sk_type)
  WHERE status IN ('for_sale', 'for_rent') AND list_price > 0 AND NOT isnan(list_price)
    AND property_id IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND type IS NOT NULL AND beds IS NOT NULL
), kinds AS (
  SELECT state, city, type, beds, count(*) FILTER (status = 'for_sale') AS sale_offers,
    count(*) FILTER (status = 'for_rent') AS rent_offers, median(list_price) FILTER (status = 'for_sale') AS median_price,
    median(list_price) FILTER (status = 'for_rent') AS median_rent
  FROM offers GROUP BY ALL
)
SELECT *, 12 * median_rent / median_price AS gross_yield FROM kinds WHERE sale_offers > 0 AND rent_offers > 0
"""
