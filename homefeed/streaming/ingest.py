"""Continuous ingest: archive responses as they arrive and keep the landing area current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators import feed
from homefeed.session import stored
from homefeed.sources.feed import table_stream
from homefeed.sources.landing import Landing


def refresh_landing(archive: DataFrame, landing: Landing, run_dates: list) -> None:
    """Re-ingest whole run dates from everything archived so far and replace their landing.

    Working from the whole archive of a run date, not just the new responses, is what lets a
    late response or a later fetch change the day's result correctly.
    """
    rows = stored(feed.ingest(archive, run_dates=run_dates))
    landing.write_days(rows)
    written = {r[0] for r in rows.select("run_date").distinct().collect()}
    for d in run_dates:
        if d not in written:
            landing.write_day(rows.limit(0), d)


def run_response_stream(spark: SparkSession, folder: str, name: str, root: str, landing: Landing) -> DataFrame:
    """Drain the response stream into the archive and landing; the landed rows at the end.

    Each micro-batch is archived under its batch id (a replayed batch overwrites itself), then
    every run date it touches is rebuilt, so a stop and restart neither loses nor repeats rows.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    archive_root = f"{root}/archive"
    source = table_stream(spark, folder, name, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{archive_root}/batch_id={batch_id}")
        archive = spark.read.schema(schema).parquet(archive_root).select(*schema.fieldNames())
        # A response can fail its whole fetch, so every run date of the batch's fetches is rebuilt.
        fetches = archive.join(batch.select("fetch_id").distinct(), "fetch_id", "left_semi")
        touched = [r[0] for r in feed.with_run_date(fetches).select("run_date").distinct().collect()]
        if touched:
            refresh_landing(archive, landing, touched)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoints/responses")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    landing.create_table()
    landing.register_all()
    return landing.scan()
