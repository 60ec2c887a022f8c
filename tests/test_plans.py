"""Physical plans: pruning reaches the scan, flattening stays native, top-k is partial."""

import os

from pyspark.sql import functions as F

from homefeed import jobs
from homefeed.operators import approx, feed, joins
from homefeed.streaming.counts import run_count_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_pushes_filter(spark, data_dir):
    plan = _plan(jobs.staging_day_scan(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date" in plan


def test_flatten_has_no_python(spark, data_dir):
    plan = _plan(jobs.flatten_listing(spark, os.path.join(data_dir, "sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_newest_per_market_limits_before_shuffle(spark, data_dir):
    responses = spark.read.parquet(os.path.join(data_dir, "sf0.01", "api_responses.parquet"))
    df = feed.newest_per_market(responses, 5)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_projection_prunes_columns(spark, data_dir):
    plan = _plan(jobs.broker_share(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<sk_broker:bigint>" in plan


def _staged(spark, rows):
    from homefeed import specs

    names = ["property_id", "list_date", "status", "broker", "run_date"]
    given = spark.createDataFrame(rows, "property_id string, list_date string, status string, broker string, run_date string")
    return given.select(*[
        (F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in specs.STAGING_SCHEMA.fields])


def _tables(wh):
    return {n: sorted(map(str, wh.table(n).collect())) for n in (*wh.dimensions(), "fact_property_listing")}


def test_lookup_keeps_rows_with_null_and_hot_keys(spark):
    rows = spark.createDataFrame([(i, None if i % 3 == 0 else "hot", "x") for i in range(300)], "id int, a string, b string")
    side = spark.createDataFrame([("hot", "x", 7), ("cold", "x", 8)], "a string, b string, k int")
    got = {r.id: r.k for r in joins.left_lookup(rows, side, ["a", "b"]).collect()}
    assert got == {i: None if i % 3 == 0 else 7 for i in range(300)}


def test_small_days_are_counted_exactly(spark):
    rows = spark.createDataFrame([(f"2024-03-{d:02}", str(i % (d + 1))) for d in range(1, 29) for i in range(60)],
                                 "run_date string, property_id string")
    got = {r.run_date: r.estimate for r in approx.approx_distinct_properties(rows).collect()}
    assert got == {f"2024-03-{d:02}": d + 1 for d in range(1, 29)}


def test_only_status_200_counts_and_a_repeated_key_parses(spark):
    # Made-up bodies.
    bodies = ['{"status":200.5,"data":{}}', '{"status":"200","data":{}}', '{"status":200,"a":1,"a":2}', '{"status":404}']
    responses = spark.createDataFrame(list(enumerate(bodies)), "response_id int, body string")
    assert sorted(r.response_id for r in feed.status_ok(responses).collect()) == [1, 2]


def test_count_stream_reads_files_added_to_a_folder(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")
    for day, n in (("2024-03-01", 2), ("2024-03-02", 3)):
        rows = _staged(spark, [(str(i), f"{day}T10:00:00Z", "for_sale", "A", day) for i in range(n)])
        rows.repartition(2).write.mode("append").parquet(f"{folder}/staged.parquet")
        counts = {str(r.run_date): r.listings for r in run_count_stream(spark, folder, "staged", root).collect()}
        assert counts[day] == n
    assert counts == {"2024-03-01": 2, "2024-03-02": 3}
