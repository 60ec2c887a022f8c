"""Running listing counts per run date and status over a stream of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.session import path_exists
from homefeed.sources.feed import table_stream


def listing_counts(staged: DataFrame) -> DataFrame:
    """Rows per run date and status (NULL status its own group); state is one row per group."""
    return staged.groupBy("run_date", "status").agg(F.count(F.lit(1)).alias("listings"))


def run_count_stream(spark: SparkSession, folder: str, name: str, root: str) -> DataFrame:
    """Drain the stream into a counts table and return it.

    The aggregate runs in complete mode with no watermark, so rows that arrive late for an
    earlier run date still count; each micro-batch replaces the table with the full result.
    """
    out = f"{root}/listing_counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        listing_counts(table_stream(spark, folder, name, specs.STAGING_SCHEMA)).writeStream
        .outputMode("complete").foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoints/listing_counts")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    schema = "run_date date, status string, listings bigint"
    return spark.read.schema(schema).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], schema)
