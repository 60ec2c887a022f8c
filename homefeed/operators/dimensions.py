"""Insert-only dimensions with dense surrogate keys.

A dimension grows by the natural keys of a batch it does not hold yet. The new keys are found with
a distinct (partially aggregated before the shuffle) and an anti join, and are numbered after the
largest existing key. Small deltas are numbered with one ordered window; large ones with a
range-partitioned numbering that never funnels the delta through a single task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.session import checkpointed

# Deltas up to this many keys are numbered by one ordered window; larger ones by range partitions.
SINGLE_TASK_KEY_LIMIT = 1_000_000


def distinct_members(rows: DataFrame, spec: specs.DimensionSpec) -> DataFrame:
    """Distinct natural keys of the rows, NULL parts kept and equal to each other."""
    return rows.select(*spec.key_cols).distinct()


def drop_null_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The natural-key columns of every row without a NULL part (repeats kept)."""
    return rows.select(*key_cols).dropna(how="any")


def batch_keys(rows: DataFrame, spec: specs.DimensionSpec) -> DataFrame:
    """The distinct natural keys a batch brings, NULL keys removed where the spec says so."""
    keys = rows.select(*spec.key_cols)
    if spec.drop_null_keys:
        keys = keys.dropna(how="any")
    return keys.distinct()


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def new_members(keys: DataFrame, dim: DataFrame, spec: specs.DimensionSpec) -> DataFrame:
    """Batch keys that equal no existing member exactly (case and spaces count)."""
    existing = dim.select(*spec.key_cols).distinct()
    return keys.join(existing, _null_safe_on(keys, existing, spec.key_cols), "left_anti")


def key_offset(dim: DataFrame, spec: specs.DimensionSpec) -> DataFrame:
    """One row holding the largest surrogate key, 0 for an empty dimension."""
    return dim.agg(F.coalesce(F.max(spec.sk_col), F.lit(0)).cast("bigint").alias("max_key"))


def max_key(dim: DataFrame, spec: specs.DimensionSpec) -> int:
    """The largest surrogate key as a number, for use as a literal offset."""
    return int(key_offset(dim, spec).first()["max_key"])


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def window_keys(keys: DataFrame, order_cols: Sequence[str], offset: int | Column, sk_col: str) -> DataFrame:
    """Number keys offset+1..offset+n in order with one ordered window (one task; small deltas)."""
    off = offset if isinstance(offset, Column) else F.lit(int(offset))
    w = Window.orderBy(*_order(order_cols))
    return keys.withColumn(sk_col, (F.row_number().over(w) + off).cast("bigint"))


def range_keys(keys: DataFrame, order_cols: Sequence[str], offset: int, sk_col: str,
               partitions: int | None = None) -> DataFrame:
    """Number keys offset+1..offset+n in order without a single-task window.

    The keys are range-partitioned and sorted on the order columns, tagged with their partition
    and position, and checkpointed so the numbering is fixed even if a stage is recomputed. Each
    partition's count is small (one row per partition), so the running offsets are broadcast.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        keys.repartitionByRange(n, *_order(order_cols))
        .sortWithinPartitions(*_order(order_cols))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = checkpointed(tagged)
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start")
    )
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(sk_col, (F.lit(int(offset)) + F.col("_start") + (F.col("_mono") - F.col("_first")) + 1).cast("bigint"))
        .drop("_part", "_mono", "_first", "_start")
    )


def surrogate_keys(keys: DataFrame, order_cols: Sequence[str], offset: int, sk_col: str,
                   size: int | None = None) -> DataFrame:
    """Number distinct keys densely after ``offset`` in ascending order of ``order_cols``."""
    if size is None:
        size = keys.count()
    if size <= SINGLE_TASK_KEY_LIMIT:
        return window_keys(keys, order_cols, offset, sk_col)
    return range_keys(keys, order_cols, offset, sk_col)


def with_derived(keyed: DataFrame, spec: specs.DimensionSpec, insert_date: _dt.date | None) -> DataFrame:
    """Add the spec's derived columns and ``insert_date``, in the dimension's column order."""
    out = keyed
    for name, expr in spec.derived:
        out = out.withColumn(name, F.expr(expr))
    if spec.has_insert_date:
        out = out.withColumn("insert_date", F.lit(insert_date).cast("date"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def day_delta(rows: DataFrame, dim: DataFrame, spec: specs.DimensionSpec, run_date: _dt.date,
              materialize: bool = True) -> tuple[DataFrame, int]:
    """The rows one day's batch adds to a dimension, numbered after its largest key.

    With ``materialize`` the unseen keys are checkpointed first: the result no longer depends on
    the dimension table, so it stays valid after it has been appended to that table.
    Returns the new rows and how many there are.
    """
    fresh = new_members(batch_keys(rows, spec), dim, spec)
    if materialize:
        fresh = checkpointed(fresh)
    size = fresh.count()
    if size == 0:
        empty = with_derived(fresh.withColumn(spec.sk_col, F.lit(None).cast("bigint")), spec, run_date)
        return empty.limit(0), 0
    keyed = surrogate_keys(fresh, spec.order_cols, max_key(dim, spec), spec.sk_col, size=size)
    return with_derived(keyed, spec, run_date), size


def first_seen_delta(rows: DataFrame, dim: DataFrame, spec: specs.DimensionSpec,
                     day_col: str = "run_date") -> tuple[DataFrame, int]:
    """Members a range of days adds, as loading the days one by one in ascending order would.

    Each unseen key is dated by the first day it appears and numbered after every key of an
    earlier day, ties on a day broken by natural-key order. Returns the rows and their count.
    """
    keys = rows.select(day_col, *spec.key_cols)
    if spec.drop_null_keys:
        keys = keys.dropna(how="any", subset=list(spec.key_cols))
    first = keys.groupBy(*spec.key_cols).agg(F.min(day_col).alias("_first_day"))
    fresh = checkpointed(new_members(first, dim, spec))
    size = fresh.count()
    order = ["_first_day", *spec.order_cols]
    if size == 0:
        keyed = fresh.withColumn(spec.sk_col, F.lit(None).cast("bigint")).limit(0)
    else:
        keyed = surrogate_keys(fresh, order, max_key(dim, spec), spec.sk_col, size=size)
    out = keyed
    for name, expr in spec.derived:
        out = out.withColumn(name, F.expr(expr))
    if spec.has_insert_date:
        out = out.withColumn("insert_date", F.col("_first_day"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields]), size


def member_text(spec: specs.DimensionSpec) -> Column:
    """A dimension member's natural key as one text value (location parts joined by ``|``)."""
    if spec.name == "dim_date":
        return F.date_format("date", "yyyy-MM-dd")
    if len(spec.key_cols) == 1:
        return F.col(spec.key_cols[0]).cast("string")
    return F.concat_ws("|", *[F.col(c) for c in spec.key_cols])


# DuckDB statements of a day's dimension growth, used as test oracles.
def _duck_key_exprs(spec: specs.DimensionSpec) -> list[str]:
    """How each natural-key column is read from a normalised DuckDB day batch."""
    return ["year_int AS year_built" if c == "year_built" else c for c in spec.key_cols]


def duck_new_members(spec: specs.DimensionSpec, day: str, batch_sql: str) -> str:
    """DuckDB rows a day adds to a dimension (same numbering rule as ``day_delta``)."""
    keys = ", ".join(_duck_key_exprs(spec))
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in spec.key_cols)
    match = " AND ".join(f"d.{c} = k.{c}" for c in spec.key_cols)
    order = ", ".join(spec.order_cols)
    extra = []
    for name, _ in spec.derived:
        extra.append("CAST(date_trunc('month', date) AS DATE) AS month" if name == "month"
                     else "CAST(year(date) AS INTEGER) AS year")
    if spec.has_insert_date:
        extra.append(f"DATE '{day}' AS insert_date")
    cols = ", ".join([*spec.key_cols, *extra])
    return f"""
WITH b AS ({batch_sql}),
k AS (SELECT DISTINCT * FROM (SELECT {keys} FROM b) WHERE {not_null}),
n AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM {spec.name} d WHERE {match}))
SELECT CAST((SELECT COALESCE(MAX({spec.sk_col}), 0) FROM {spec.name}) + row_number() OVER (ORDER BY {order}) AS BIGINT)
  AS {spec.sk_col}, {cols}
FROM n
"""


SURROGATE_KEYS_SQL = """
SELECT broker, CAST((SELECT COALESCE(MAX(sk_broker), 0) FROM dim_broker) + row_number() OVER (ORDER BY broker) AS BIGINT) AS sk
FROM (SELECT DISTINCT broker FROM property_staging WHERE broker IS NOT NULL)
"""

LARGE_DELTA_KEYS_SQL = """
SELECT o_orderkey, CAST(row_number() OVER (ORDER BY o_orderkey) AS BIGINT) AS sk FROM orders
"""

DISTINCT_MEMBERS_SQL = "SELECT DISTINCT state, county, city, postal_code FROM property_staging"

DROP_NULL_KEYS_SQL = """
SELECT state, county, city, postal_code FROM property_staging
WHERE state IS NOT NULL AND county IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
"""

KEY_OFFSET_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS dimension, CAST(COALESCE(MAX({s.sk_col}), 0) AS BIGINT) AS max_key FROM {s.name}"
    for s in specs.DIMENSIONS
)

NEW_MEMBERS_SQL = """
SELECT DISTINCT broker FROM property_staging p
WHERE run_date = DATE '2024-03-05' AND broker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_broker d WHERE d.broker = p.broker)
"""


def _duck_day_members(spec: specs.DimensionSpec, day: str) -> str:
    from homefeed.operators.normalize import duck_day_batch
    return duck_new_members(spec, day, duck_day_batch(day))


DIM_DATE_SQL = _duck_day_members(specs.DIM_DATE, "2024-03-05")
DIM_BROKER_SQL = _duck_day_members(specs.DIM_BROKER, "2024-03-05")
DIM_TYPE_SQL = _duck_day_members(specs.DIM_TYPE, "2024-03-05")
DIM_YEAR_BUILT_SQL = _duck_day_members(specs.DIM_YEAR_BUILT, "2024-03-05")
DIM_LOCATION_SQL = _duck_day_members(specs.DIM_LOCATION, "2024-03-05")

_DUCK_MEMBER_TEXT = {
    "dim_date": "strftime(date, '%Y-%m-%d')",
    "dim_broker": "broker",
    "dim_type": "type",
    "dim_year_built": "CAST(year_built AS VARCHAR)",
    "dim_location": "concat_ws('|', state, county, city, postal_code)",
}

INCREMENTAL_DIMENSION_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS dimension, {s.sk_col} AS sk, {_DUCK_MEMBER_TEXT[s.name]} AS member, "
    f"DATE '2024-03-05' AS insert_date FROM ({_duck_day_members(s, '2024-03-05')})"
    for s in specs.DIMENSIONS
)

NEW_MEMBER_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS dimension, COUNT(*) AS new_members FROM ({_duck_day_members(s, '2024-03-05')})"
    for s in specs.DIMENSIONS
)
