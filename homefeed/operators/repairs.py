"""Finding what is wrong in a loaded warehouse or index, and the rows that put it right.

Each function returns only what has to change; `homefeed.plans.repairs` writes it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.functions import casts, dates
from homefeed.operators import feed
from homefeed.operators.history import SIGHTING_ORDER, listing_sightings

CHANGING_FIELDS = ("list_price", "status")


def returned_listings(responses: DataFrame) -> DataFrame:
    """Every listing with the required keys that a fetch without malformed bodies returned, of any day."""
    parsed = feed.store_parsed(responses)
    good = feed.fetch_status(parsed).where("NOT failed").select("fetch_id")
    result = F.col("_result_v")
    return feed.explode_results(parsed, keep=("fetch_id", "fetched_at")).where(feed.has_required_keys(result)).select(
        "fetch_id", *SIGHTING_ORDER, *feed.listing_columns(result)).join(good, "fetch_id")


def missed_listings(returned: DataFrame, facts: DataFrame) -> DataFrame:
    """Staged rows for the properties that were returned but never loaded, each from its first sighting.

    A row's run_date is its own listing day. Listings without an id or a day, or of a day after the last
    loaded one, are left out; without any facts nothing counts as missed.
    """
    last = facts.agg(F.max("insert_date")).first()[0]
    first = F.row_number().over(Window.partitionBy("_id").orderBy(*SIGHTING_ORDER))
    dated = returned.withColumns(
        {"_id": casts.to_bigint_id("property_id"), "run_date": dates.listing_date("list_date")}
    ).where(F.col("_id").isNotNull() & (F.col("run_date") <= F.lit(last).cast("date")))
    unknown = dated.join(facts.select(F.col("property_id").alias("_id")), "_id", "left_anti")
    return unknown.withColumn("_sighting", first).where("_sighting = 1").select(*specs.STAGING_COLUMNS)


def single_loads(facts: DataFrame) -> DataFrame:
    """The facts that should stay of each day that was loaded more than once; other days give no rows.

    A day loaded k times holds each row k times as often, so k is the smallest number of copies of any of
    its rows. Of n copies, n / k stay, rounded up: repeats that one load brought are kept.
    """
    copies = facts.groupBy(*specs.FACT_COLUMNS).agg(F.count("*").alias("_copies"))
    loads = copies.groupBy("insert_date").agg(F.min("_copies").alias("_loads")).where("_loads > 1")
    stay = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("_copies") / F.col("_loads")))
    return copies.join(loads, "insert_date").withColumn("_copy", F.explode(stay)).select(*specs.FACT_COLUMNS)


def alike_members(dim: DataFrame, spec: specs.DimensionSpec) -> DataFrame:
    """Members equal to one with a smaller key but for case and spaces: removed_key and kept_key."""
    plain = F.struct(*[F.regexp_replace(F.trim(F.lower(c)), " +", " ").alias(c) for c in spec.key_cols])
    members = dim.select(plain.alias("_plain"), F.col(spec.sk_col).alias("removed_key"))
    kept = members.groupBy("_plain").agg(F.min("removed_key").alias("kept_key"))
    return members.join(kept, "_plain").where("removed_key > kept_key").select("removed_key", "kept_key")


def repointed_facts(facts: DataFrame, merged: Mapping[str, DataFrame]) -> DataFrame:
    """Facts with every removed key replaced by the kept one, and whether a row changed in `_moved`.

    `merged` has the result of `alike_members` for each key column.
    """
    out = facts.withColumn("_moved", F.lit(False))
    for sk_col, keys in merged.items():
        out = out.join(keys.select(F.col("removed_key").alias(sk_col), "kept_key"), sk_col, "left").withColumns({
            sk_col: F.coalesce("kept_key", sk_col), "_moved": F.col("_moved") | F.col("kept_key").isNotNull(),
        }).drop("kept_key")
    return out.select(*specs.FACT_COLUMNS, "_moved")


def refreshed_documents(documents: DataFrame, responses: DataFrame, days: int = 3) -> DataFrame:
    """Fact documents with the price and status last seen in the feed: doc_id, day, doc and new_doc.

    new_doc is NULL for a property that no fetch returned within `days` days of the latest response.
    Documents without a property id, and those already up to date, keep their text.
    """
    latest = responses.agg(F.max("fetched_at")).first()[0]
    seen = listing_sightings(responses).withColumn("property_id", casts.to_bigint_id("property_id"))
    offered = (
        seen.where("property_id IS NOT NULL").groupBy("property_id")
        .agg(F.max(F.struct(*SIGHTING_ORDER, *CHANGING_FIELDS)).alias("_seen"))
        .where(F.col("_seen.fetched_at") > F.lit(latest).cast("timestamp") - F.make_dt_interval(F.lit(days)))
    )
    old = documents.select("doc_id", "day", "doc", F.from_json("doc", specs.FACT_SCHEMA).alias("_old")).withColumn(
        "property_id", F.col("_old.property_id"))
    current = F.to_json(F.struct(*[
        F.col(f"_seen.{c}" if c in CHANGING_FIELDS else f"_old.{c}").alias(c) for c in specs.FACT_COLUMNS]))
    unchanged = F.col("_old.list_price").eqNullSafe(F.col("_seen.list_price")) & F.col("_old.status").eqNullSafe(
        F.col("_seen.status"))
    return old.join(offered, "property_id", "left").select(
        "doc_id", "day", "doc",
        F.when(F.col("property_id").isNull() | (F.col("_seen").isNotNull() & unchanged), F.col("doc"))
        .when(F.col("_seen").isNotNull(), current).alias("new_doc"))


# DuckDB statement of the facts that stay once repeated loads are undone, used as a test oracle.
SINGLE_LOADS_SQL = """
WITH copies AS (SELECT f AS fact, f.insert_date AS day, count(*) AS n FROM fact_property_listing f GROUP BY ALL),
stay AS (SELECT fact, CAST(ceil(n / min(n) OVER (PARTITION BY day)) AS BIGINT) AS n FROM copies)
SELECT unnest(fact) FROM (SELECT fact, unnest(range(n)) FROM stay)
"""
