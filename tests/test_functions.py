"""Column functions on small rows built here, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from homefeed.functions import casts, dates, json_paths as jp
from homefeed.operators import feed


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_clean_and_listing_date(spark):
    assert _one(spark, dates.clean_timestamp_text("v"), "2024-03-05T10:11:12Z") == "2024-03-05 10:11:12"
    assert _one(spark, dates.clean_timestamp_text("v"), "2024-03-05t10z") == "2024-03-05t10z"
    assert _one(spark, dates.listing_date("v"), "2024-03-05T23:30:00-05:00") == dt.date(2024, 3, 5)
    assert _one(spark, dates.listing_date("v"), "2024-03-05") == dt.date(2024, 3, 5)
    assert _one(spark, dates.listing_date("v"), "2024-02-30T00:00:00Z") is None
    assert _one(spark, dates.listing_date("v"), "junk") is None


def test_listing_time(spark):
    assert _one(spark, dates.listing_time("v"), "2024-03-05T23:30:00-05:00") == "04:30:00"
    assert _one(spark, dates.listing_time("v"), "2024-03-05") == "00:00:00"
    assert _one(spark, dates.listing_time("v"), "2024-01-05T10:11:12Z") == "10:11:12"
    assert _one(spark, dates.listing_time("v"), "2024-01-05T10:11:12.999999Z") == "10:11:12"
    assert _one(spark, dates.listing_time("v"), "2024-01-05T10:11:12") == "10:11:12"
    assert _one(spark, dates.listing_time("v"), "not a time") is None


def test_listing_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, dates.listing_time("v"), "2024-01-05T10:11:12") == "10:11:12"
        ts = dt.datetime(2024, 3, 3, 0, 53, tzinfo=dt.timezone.utc)
        got = spark.createDataFrame([(ts,)], "t timestamp").select(dates.run_date_stamp("t")).first()[0]
        assert got == dt.date(2024, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_id_and_integer_casts(spark):
    for text, want in [("9000000001", 9000000001), ("+5", 5), ("-7", -7), ("M123", None), ("12.7", None),
                       (" 12", None), ("LX-1", None), ("99999999999999999999", None), (None, None)]:
        assert _one(spark, casts.to_bigint_id("v"), text) == want, text
    for x, want in [(2.5, 2), (-2.9, -2), (1e12, None), (float("nan"), None), (None, None)]:
        assert _one(spark, casts.to_int_truncated("v"), x, "v double") == want, x


def test_json_paths(spark):
    # Made-up listing result for the test.
    body = ('{"property_id": null, "status": "for_sale", "description": {"baths": "2+", "beds": 3, "sqft": 1.5},'
            ' "branding": [], "tags": [], "location": {"address": null}}')
    df = spark.createDataFrame([(body,)], "b string").select(jp.parse_body("b").alias("v"))
    v = F.col("v")
    row = df.select(
        jp.key_present(v, "$.property_id").alias("pid_present"),
        jp.key_present(v, "$.missing").alias("missing_present"),
        jp.key_present(v, "$.location.address.line").alias("line_present"),
        jp.json_double(v, "$.description.baths").alias("baths"),
        jp.json_double(v, "$.description.beds").alias("beds"),
        jp.json_double(v, "$.description.sqft").alias("sqft"),
        jp.json_string(v, "$.branding[0].name").alias("broker"),
        jp.json_string_array(v, "$.tags").alias("tags"),
        jp.json_string_array(v, "$.nope").alias("nope"),
        feed.has_required_keys(v).alias("required"),
    ).first()
    assert row.pid_present and not row.missing_present and not row.line_present
    assert row.baths is None and row.beds == 3.0 and row.sqft == 1.5
    assert row.broker is None and row.tags == [] and row.nope is None
    assert not row.required
