"""Data-quality checks and analyst reports over the feed, the staging area and the warehouse.

All of them are grouped aggregates or key lookups: partial aggregation runs before every shuffle,
and dimension lookups go through the size-checked lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.functions import casts, dates, json_paths as jp
from homefeed.operators import feed, joins


def late_listing_report(staged: DataFrame) -> DataFrame:
    """Rows per run date and lag (run date minus listing day), for every lag other than 0."""
    lag = F.datediff(F.col("run_date"), dates.listing_date("list_date"))
    return (
        staged.select("run_date", lag.alias("lag_days"))
        .groupBy("run_date", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("lag_days").isNull() | (F.col("lag_days") != 0))
    )


def fetch_coverage_report(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Requests, usable responses and kept listings per run date and market, 0 where the feed skipped one.

    Covers every calendar day between the archive's first and last run date, and every market that is
    active or has a response.
    """
    place = ["state_code", "city"]
    responses = feed.store_parsed(responses)
    stamped = feed.with_run_date(responses)
    kept = feed.ingested_results(responses).groupBy("response_id").agg(F.count("*").alias("kept"))
    unusable = feed.validate_responses(responses).select("response_id", F.lit(0).alias("usable"))
    counts = (
        stamped.select("response_id", "run_date", *place)
        .join(unusable, "response_id", "left").join(kept, "response_id", "left")
        .groupBy("run_date", *place).agg(
            F.count("*").alias("requests"), F.sum(F.coalesce("usable", F.lit(1))).alias("usable"), F.sum("kept").alias("kept"))
    )
    first, last = stamped.agg(F.min("run_date"), F.max("run_date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    every = markets.where("active").select(place).unionByName(responses.select(place)).distinct().select(
        days.alias("run_date"), *place)
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("run_date", *place)]
    return every.alias("e").join(counts.alias("c"), same, "left").select(
        "e.run_date", *[f"e.{c}" for c in place], *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "usable", "kept")])


def duplicate_listing_report(staged: DataFrame) -> DataFrame:
    """Property ids landed more than once on a run date, with their number of distinct versions.

    Identical rows are collapsed first (partial aggregation), so a heavily repeated listing costs
    one row per version in the shuffle, not one per copy.
    """
    keyed = staged.where(F.col("property_id").isNotNull())
    versions = keyed.groupBy(*specs.STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("run_date", "property_id")
        .agg(F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def dimension_integrity(dim: DataFrame, spec: specs.DimensionSpec) -> DataFrame:
    """Row count, key range and density, and repeated natural keys of one dimension."""
    sk = F.col(spec.sk_col)
    stats = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(sk).alias("distinct_keys"),
        F.min(sk).cast("bigint").alias("min_key"),
        F.max(sk).cast("bigint").alias("max_key"),
        # A struct of the key parts is never NULL itself, so NULL parts compare equal here.
        F.countDistinct(F.struct(*spec.key_cols)).alias("members"),
    )
    dense = (
        (F.col("rows") == 0)
        | ((F.col("distinct_keys") == F.col("rows")) & (F.col("max_key") == F.col("rows")) & (F.col("min_key") == 1))
    )
    return stats.select(
        F.lit(spec.name).alias("dimension"), "rows", "distinct_keys", "min_key", "max_key",
        dense.alias("dense"), (F.col("rows") - F.col("members")).alias("duplicate_members"),
    )


def dimension_integrity_check(dims: dict[str, DataFrame]) -> DataFrame:
    out = None
    for spec in specs.DIMENSIONS:
        part = dimension_integrity(dims[spec.name], spec)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_fact_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: facts whose non-NULL key has no member, and facts where it is NULL."""
    out = None
    for sk_col, spec in specs.FACT_KEYS:
        members = dims[spec.name].select(F.col(spec.sk_col).alias(sk_col)).distinct()
        values = fact.groupBy(sk_col).agg(F.count(F.lit(1)).alias("_n"))
        checked = values.join(members.withColumn("_hit", F.lit(True)), sk_col, "left")
        part = checked.agg(
            F.coalesce(F.sum(F.when(F.col(sk_col).isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("orphans"),
            F.coalesce(F.sum(F.when(F.col(sk_col).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        ).select(F.lit(sk_col).alias("key_column"), "orphans", "null_keys")
        out = part if out is None else out.unionByName(part)
    return out


def fact_duplicate_report(fact: DataFrame) -> DataFrame:
    """Per fact day: rows, distinct rows over all 21 columns, and exact repeats."""
    distinct_rows = fact.groupBy(*specs.FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("insert_date")
        .agg(F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


def landing_schema_check(staged: DataFrame) -> DataFrame:
    """Declared staging columns against the types the data actually carries."""
    spark = staged.sparkSession
    actual = {f.name.lower(): f.dataType.simpleString() for f in staged.schema.fields}
    rows = [(f.name, f.dataType.simpleString(), actual.get(f.name)) for f in specs.STAGING_SCHEMA.fields]
    declared = spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string")
    return declared.withColumn("ok", F.coalesce(F.col("expected_type") == F.col("actual_type"), F.lit(False)))


def fetch_saturation_check(responses: DataFrame) -> DataFrame:
    """Responses that filled the page while still inside the run date, so listings may be missed."""
    parsed = feed.with_parsed_body(feed.with_run_date(responses))
    v = F.col(feed._V)
    results = jp.json_array(v, specs.RESULTS_PATH)
    ok = parsed.where(jp.reports_status(v, 200) & results.isNotNull())
    n = F.size(results)
    last_date = F.try_variant_get(F.element_at(results, -1), "$.list_date", "string")
    inside = F.coalesce(last_date.contains(feed.day_text(F.col("run_date"))), F.lit(False))
    return ok.select(
        "response_id", "run_date", n.cast("int").alias("results"),
        ((n > 0) & (n >= F.col("req_limit")) & inside).alias("saturated"),
    )


def star_listing_view(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with the attributes of their five dimension members, for analysts."""
    out = fact.select("insert_date", "property_id", "list_price", "status",
                      *[sk for sk, _ in specs.FACT_KEYS])
    attrs = {
        "dim_broker": ("broker",), "dim_type": ("type",), "dim_year_built": ("year_built",),
        "dim_location": ("state", "county", "city", "postal_code"), "dim_date": ("month", "year"),
    }
    for sk_col, spec in specs.FACT_KEYS:
        side = dims[spec.name].select(F.col(spec.sk_col).alias(sk_col), *attrs[spec.name])
        out = joins.lookup_attributes(out, side, sk_col)
    return out.select(
        "insert_date", "property_id", "list_price", "status", "broker", "type", "year_built",
        "state", "county", "city", "postal_code", "month", "year",
    )


def listings_per_day_market(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Loaded listings per day, state, city and status."""
    side = dim_location.select("sk_location", "state", "city")
    per_key = fact.groupBy("insert_date", "sk_location", "status").agg(F.count(F.lit(1)).alias("_n"))
    joined = joins.lookup_attributes(per_key, side, "sk_location")
    return joined.groupBy("insert_date", "state", "city", "status").agg(
        F.sum("_n").cast("bigint").alias("listings")
    )


def broker_share(fact: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """Each broker's listings and share of all fact rows (NULL broker for unmatched keys)."""
    per_key = fact.groupBy("sk_broker").agg(F.count(F.lit(1)).alias("_n"))
    joined = joins.lookup_attributes(per_key, dim_broker.select("sk_broker", "broker"), "sk_broker")
    per_broker = joined.groupBy("broker").agg(F.sum("_n").cast("bigint").alias("listings"))
    total = fact.count()
    return per_broker.select("broker", "listings", (F.col("listings") / F.lit(total)).alias("share"))


def price_per_sqft_by_location_month(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average asking price per square foot of sale listings by state, city and month."""
    sale = fact.where(
        (F.col("status") == "for_sale") & (F.col("list_price") > 0) & (F.col("building_sqft") > 0)
    ).select("sk_location", "sk_date", (F.col("list_price") / F.col("building_sqft")).alias("_ppsf"))
    per_key = sale.groupBy("sk_location", "sk_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_ppsf").alias("_sum")
    )
    joined = joins.lookup_attributes(per_key, dim_location.select("sk_location", "state", "city"), "sk_location")
    joined = joins.lookup_attributes(joined, dim_date.select("sk_date", "month"), "sk_date")
    return joined.groupBy("state", "city", "month").agg(
        F.sum("_n").cast("bigint").alias("listings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_price_per_sqft"),
    )


def new_members_per_day(dims: dict[str, DataFrame]) -> DataFrame:
    """New members per dimension and the day they were first seen."""
    out = None
    for spec in specs.DIMENSIONS:
        part = dims[spec.name].groupBy(F.col(spec.delta_col).alias("day")).agg(
            F.count(F.lit(1)).alias("members")
        ).select(F.lit(spec.name).alias("dimension"), "day", "members")
        out = part if out is None else out.unionByName(part)
    return out


def property_relistings(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Properties staged again after they were loaded, with counts and first dates on each side."""
    s = (
        staged.select(casts.to_bigint_id("property_id").alias("property_id"), "run_date")
        .where(F.col("property_id").isNotNull())
        .groupBy("property_id").agg(F.count(F.lit(1)).alias("staged_rows"), F.min("run_date").alias("first_staged"))
    )
    f = (
        fact.where(F.col("property_id").isNotNull())
        .groupBy("property_id").agg(F.count(F.lit(1)).alias("fact_rows"), F.min("insert_date").alias("first_loaded"))
    )
    return f.join(s, "property_id").select("property_id", "fact_rows", "staged_rows", "first_loaded", "first_staged")


def feature_tag_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per feature tag; a tag repeated in one array counts once."""
    tags = fact.select(F.explode(F.array_distinct("feature")).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("listings"))


def key_offsets(dims: dict[str, DataFrame]) -> DataFrame:
    """Largest surrogate key per dimension, 0 when empty."""
    out = None
    for spec in specs.DIMENSIONS:
        part = dims[spec.name].agg(
            F.coalesce(F.max(spec.sk_col), F.lit(0)).cast("bigint").alias("max_key")
        ).select(F.lit(spec.name).alias("dimension"), "max_key")
        out = part if out is None else out.unionByName(part)
    return out



# DuckDB statements of the reports, used as test oracles.
_DUCK_LISTING_DAY = "TRY_CAST(split_part(replace(replace(list_date, 'T', ' '), 'Z', ''), ' ', 1) AS DATE)"

LATE_LISTING_REPORT_SQL = f"""
SELECT run_date, lag_days, COUNT(*) AS rows FROM (
  SELECT run_date, CAST(run_date - {_DUCK_LISTING_DAY} AS INTEGER) AS lag_days FROM property_staging
) WHERE lag_days IS NULL OR lag_days <> 0 GROUP BY run_date, lag_days
"""

DUPLICATE_LISTING_REPORT_SQL = """
SELECT run_date, property_id, SUM(n) AS rows, COUNT(*) AS versions FROM (
  SELECT property_staging.*, COUNT(*) AS n FROM property_staging WHERE property_id IS NOT NULL
  GROUP BY ALL
) GROUP BY run_date, property_id HAVING SUM(n) > 1
"""

FACT_DUPLICATE_REPORT_SQL = """
SELECT insert_date, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated FROM (
  SELECT insert_date, list_time, property_id, name, list_price, feature, photo, line, status, total_sqft,
    building_sqft, baths, stories, beds, garage, tax_id, sk_date, sk_location, sk_type, sk_year_built,
    sk_broker, COUNT(*) AS n
  FROM fact_property_listing GROUP BY ALL
) GROUP BY insert_date
"""


def _duck_integrity(name: str, sk: str, keys: str) -> str:
    return f"""
SELECT '{name}' AS dimension, COUNT(*) AS rows, COUNT(DISTINCT {sk}) AS distinct_keys,
  CAST(MIN({sk}) AS BIGINT) AS min_key, CAST(MAX({sk}) AS BIGINT) AS max_key,
  (COUNT(*) = 0 OR (COUNT(DISTINCT {sk}) = COUNT(*) AND MAX({sk}) = COUNT(*) AND MIN({sk}) = 1)) AS dense,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {keys} FROM {name})) AS duplicate_members
FROM {name}"""


DIMENSION_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    _duck_integrity(s.name, s.sk_col, ", ".join(s.key_cols)) for s in specs.DIMENSIONS
)

ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{sk}' AS key_column,
  CAST(COUNT(*) FILTER (WHERE f.{sk} IS NOT NULL AND f.{sk} NOT IN (SELECT {s.sk_col} FROM {s.name})) AS BIGINT) AS orphans,
  CAST(COUNT(*) FILTER (WHERE f.{sk} IS NULL) AS BIGINT) AS null_keys
FROM fact_property_listing f"""
    for sk, s in specs.FACT_KEYS
)

STAR_LISTING_VIEW_SQL = """
SELECT f.insert_date, f.property_id, f.list_price, f.status, b.broker, t.type, y.year_built,
  l.state, l.county, l.city, l.postal_code, d.month, d.year
FROM fact_property_listing f
LEFT JOIN dim_broker b ON b.sk_broker = f.sk_broker
LEFT JOIN dim_type t ON t.sk_type = f.sk_type
LEFT JOIN dim_year_built y ON y.sk_year_built = f.sk_year_built
LEFT JOIN dim_location l ON l.sk_location = f.sk_location
LEFT JOIN dim_date d ON d.sk_date = f.sk_date
"""

LISTINGS_PER_DAY_MARKET_SQL = """
SELECT f.insert_date, l.state, l.city, f.status, COUNT(*) AS listings
FROM fact_property_listing f LEFT JOIN dim_location l ON l.sk_location = f.sk_location
GROUP BY ALL
"""

BROKER_SHARE_SQL = """
SELECT b.broker, COUNT(*) AS listings, COUNT(*) / (SELECT COUNT(*) FROM fact_property_listing) AS share
FROM fact_property_listing f LEFT JOIN dim_broker b ON b.sk_broker = f.sk_broker
GROUP BY ALL
"""

PRICE_PER_SQFT_BY_LOCATION_MONTH_SQL = """
SELECT l.state, l.city, d.month, COUNT(*) AS listings, AVG(f.list_price / f.building_sqft) AS avg_price_per_sqft
FROM fact_property_listing f
LEFT JOIN dim_location l ON l.sk_location = f.sk_location
LEFT JOIN dim_date d ON d.sk_date = f.sk_date
WHERE f.status = 'for_sale' AND f.list_price > 0 AND f.building_sqft > 0
GROUP BY ALL
"""

NEW_MEMBERS_PER_DAY_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS dimension, {s.delta_col} AS day, COUNT(*) AS members FROM {s.name} GROUP BY ALL"
    for s in specs.DIMENSIONS
)

PROPERTY_RELISTINGS_SQL = """
WITH s AS (
  SELECT TRY_CAST(property_id AS BIGINT) AS property_id, COUNT(*) AS staged_rows, MIN(run_date) AS first_staged
  FROM property_staging WHERE regexp_full_match(property_id, '[+-]?[0-9]+') GROUP BY 1
), f AS (
  SELECT property_id, COUNT(*) AS fact_rows, MIN(insert_date) AS first_loaded
  FROM fact_property_listing WHERE property_id IS NOT NULL GROUP BY 1
)
SELECT f.property_id, f.fact_rows, s.staged_rows, f.first_loaded, s.first_staged
FROM f JOIN s ON s.property_id = f.property_id
"""

FEATURE_TAG_COUNTS_SQL = """
SELECT tag, COUNT(*) AS listings FROM (
  SELECT DISTINCT rid, tag FROM (
    SELECT row_number() OVER () AS rid, unnest(feature) AS tag FROM fact_property_listing
  )
) GROUP BY tag
"""
