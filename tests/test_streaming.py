"""Streaming jobs drain to the same results as their batch counterparts."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from homefeed import jobs, specs
from homefeed.session import list_dirs
from homefeed.streaming import counts


def _rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_response_stream_equals_rebuild(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert _rows(jobs.stream_response_ingest(spark, folder)) == _rows(jobs.rebuild_landing(spark, folder))


def test_response_stream_keeps_no_checkpoint_of_landed_rows(spark, data_dir):
    checkpoints = spark.sparkContext.getCheckpointDir()
    before = list_dirs(spark, checkpoints)
    assert not jobs.stream_response_ingest(spark, os.path.join(data_dir, "sf0.001")).isEmpty()
    assert not [d for d in set(list_dirs(spark, checkpoints)).difference(before) if d.startswith("rdd-")]


def test_landing_stream_equals_backfill(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert _rows(jobs.stream_landing_load(spark, folder)) == _rows(jobs.backfill(spark, folder))


def test_count_stream_equals_batch_counts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    staged = spark.read.parquet(os.path.join(folder, "property_staging.parquet"))
    want = staged.groupBy("run_date", "status").agg(F.count(F.lit(1)).alias("listings"))
    assert _rows(jobs.stream_listing_counts(spark, folder)) == _rows(want)


def test_counts_take_one_micro_batch_for_all_files_that_wait(spark, tmp_path):
    day, table = dt.date(2024, 3, 1), str(tmp_path / "property_staging.parquet")
    rows = [{"run_date": day, "status": s} for s in ("sold", "sold", None, "for_sale")]
    spark.createDataFrame([tuple(r.get(f.name) for f in specs.STAGING_SCHEMA.fields) for r in rows],
                          specs.STAGING_SCHEMA).repartition(4).write.option("maxRecordsPerFile", 1).parquet(table)
    got = counts.run_count_stream(spark, str(tmp_path), "property_staging", str(tmp_path / "out"))
    assert _rows(got) == {(day, "sold", 2): 1, (day, None, 1): 1, (day, "for_sale", 1): 1}
    batches = os.listdir(tmp_path / "out" / "_checkpoints" / "listing_counts" / "commits")
    assert [b for b in batches if b.isdigit()] == ["0"]
