"""Streaming warehouse load: staged rows arrive in run-date order and load day after day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.operators import dimensions
from homefeed.plans import transform
from homefeed.session import path_exists
from homefeed.sources.feed import table_stream
from homefeed.sources.warehouse import Warehouse


def _loaded_days(spark: SparkSession, log: str) -> dict[_dt.date, int]:
    """The days loaded so far, each with the staged rows it had then."""
    if not path_exists(spark, log):
        return {}
    rows = spark.read.schema("run_date date, rows bigint").parquet(log)
    return {r[0]: r[1] for r in rows.groupBy("run_date").agg(F.max("rows")).collect()}


def first_keys(spark: SparkSession, wh: Warehouse, path: str) -> dict[str, int]:
    """Each dimension's largest key before the stream loaded anything, kept in a small table."""
    if not path_exists(spark, path):
        keys = [(spec.name, dimensions.max_key(wh.table(spec.name), spec)) for spec in specs.DIMENSIONS]
        spark.createDataFrame(keys, "dimension string, sk bigint").write.parquet(path)
    return dict(map(tuple, spark.read.schema("dimension string, sk bigint").parquet(path).collect()))


def load_complete_days(spark: SparkSession, wh: Warehouse, root: str, final: bool) -> None:
    """Load every arrived day that is complete and not loaded yet, in ascending order.

    Days arrive in run-date order, so a day is complete once a later day has shown up; the last
    day is loaded when the stream has drained (``final``). Where a later file still brings rows for a day
    that is loaded, or older than one that is, the stream goes back to that day: members added since then are
    forgotten and all days from there on load again, which gives the tables of a load in order. Loaded
    days are logged after their facts are written, and a day's reload is idempotent, so a restart neither
    repeats nor skips.
    """
    incoming, log = f"{root}/incoming", f"{root}/loaded_days"
    if not path_exists(spark, incoming):
        return
    staged = spark.read.schema(specs.STAGING_SCHEMA).parquet(incoming).select(*specs.STAGING_COLUMNS)
    rows = dict(map(tuple, staged.where("run_date IS NOT NULL").groupBy("run_date").count().collect()))
    done = _loaded_days(spark, log)
    pending = sorted(d for d, n in rows.items() if done.get(d) != n and (final or d < max(rows)))
    if not pending:
        return
    keys = first_keys(spark, wh.create(), f"{root}/first_keys")
    if done and pending[0] <= max(done):
        wh.forget_members(pending[0], keys)
    loaded = [d for d in sorted(rows) if pending[0] <= d <= max(pending[-1], *done)] if done else pending
    transform.load_range(wh, staged, loaded[0], loaded[-1])
    spark.createDataFrame([(d, rows[d]) for d in loaded], "run_date date, rows bigint").write.mode("append").parquet(log)


def run_landing_stream(spark: SparkSession, folder: str, name: str, root: str, wh: Warehouse) -> DataFrame:
    """Drain the staged-listing stream into the warehouse; the facts of the streamed days."""
    source = table_stream(spark, folder, name, specs.STAGING_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # By day, so that a load reads only the days it needs of all that arrived so far.
        batch.write.mode("overwrite").partitionBy("run_date").parquet(f"{root}/incoming/batch_id={batch_id}")
        load_complete_days(spark, wh, root, final=False)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoints/staged")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    load_complete_days(spark, wh, root, final=True)
    days = sorted(_loaded_days(spark, f"{root}/loaded_days"))
    if not days:
        return wh.table(specs.FACT_TABLE).limit(0)
    return wh.table(specs.FACT_TABLE).where(F.col("insert_date").between(F.lit(days[0]), F.lit(days[-1])))
