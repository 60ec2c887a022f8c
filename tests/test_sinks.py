"""Landing, staging and the document sink: re-writes replace, empty days stay readable."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from homefeed import specs
from homefeed.sources.index import DocumentIndex
from homefeed.sources.landing import Landing


def _rows(spark, n, day):
    data = [(str(i), f"{day}T01:00:00Z", float(i)) for i in range(n)]
    return spark.createDataFrame(data, "property_id string, list_date string, list_price double")


def test_landing_write_replaces_and_keeps_schema(spark):
    land = Landing(spark, tempfile.mkdtemp(prefix="homefeed-land-") + "/property")
    day = dt.date(2024, 3, 7)
    land.write_day(_rows(spark, 5, day), day)
    land.write_day(_rows(spark, 5, day), day)
    back = land.read_day_files(day)
    declared = [(f.name, f.dataType) for f in specs.STAGING_SCHEMA.fields]
    assert back.count() == 5 and [(f.name, f.dataType) for f in back.schema.fields] == declared
    land.write_day(_rows(spark, 0, day), day)
    assert land.read_day_files(day).count() == 0


def test_staging_load_replaces_only_that_day(spark):
    land = Landing(spark, tempfile.mkdtemp(prefix="homefeed-land-") + "/property")
    d1, d2 = dt.date(2024, 3, 3), dt.date(2024, 3, 4)
    land.load_day(_rows(spark, 3, d1), d1)
    land.load_day(_rows(spark, 4, d2), d2)
    land.load_day(_rows(spark, 2, d1), d1)
    counts = {r.run_date: r["count"] for r in land.scan().groupBy("run_date").count().collect()}
    assert counts == {d1: 2, d2: 4}
    scan = land.day_scan(d1)
    assert scan.count() == 2
    assert "PartitionFilters: [isnotnull(run_date" in scan._jdf.queryExecution().executedPlan().toString()


def test_document_sink_last_send_wins(spark):
    index = DocumentIndex(spark, tempfile.mkdtemp(prefix="homefeed-index-"))
    day = dt.date(2024, 2, 20)
    docs = spark.createDataFrame(
        [("dim_broker", "1", json.dumps({"sk_broker": 1}), day), ("fact_property_listing", "a-1", '{"x":1}', day)],
        "collection string, doc_id string, doc string, day date")
    cols = ["dim_broker", "fact_property_listing"]
    index.send_day(docs, day, cols)
    index.send_day(docs.withColumn("doc", F.when(F.col("doc_id") == "a-1", '{"x":2}').otherwise(F.col("doc"))), day, cols)
    stored = {(r.collection, r.doc_id): r.doc for r in index.read(day).collect()}
    assert stored == {("dim_broker", "1"): '{"sk_broker": 1}', ("fact_property_listing", "a-1"): '{"x":2}'}
    index.send_day(docs.limit(0), day, cols)
    assert index.read(day).count() == 0
