"""The feed's rules on made-up bodies: which status counts, and what follows a full page."""

import datetime as dt
import json

import pytest

from homefeed.functions import casts, dates
from homefeed.operators import approx, feed, reports
from homefeed.sources import feed as source

RESPONSE = ("response_id bigint, fetch_id bigint, fetched_at timestamp, endpoint string, state_code string, city string, "
            "req_offset int, req_limit int, http_status int, body string")
FETCHED = dt.datetime(2024, 3, 2, 1, tzinfo=dt.timezone.utc)


def body(status, *results):
    return json.dumps({"status": status, "data": {"home_search": {"results": list(results)}}})


def listing(pid, day="2024-03-01"):
    return {"property_id": pid, "list_date": f"{day}T09:00:00Z", "status": "for_sale", "location": {"address": {"line": "1 Elm St"}}}


def replies(spark, *bodies, limit=2, city="Troy"):
    return spark.createDataFrame(
        [(i, 1, FETCHED, "for_sale", "NY", city, i * limit, limit, 200, b) for i, b in enumerate(bodies)], RESPONSE)


def test_only_the_number_200_or_its_exact_text_counts(spark):
    statuses = [200, 200.0, "200", " 200 ", "2e2", "200.0", 200.5, 429, None, True]
    rows = replies(spark, *[body(s) for s in statuses], "[200]", "<html>", None)
    want = [0, 1, 2]
    assert sorted(r.response_id for r in feed.status_ok(rows).collect()) == want
    reasons = {r.response_id: r.reason for r in feed.validate_responses(rows).collect()}
    assert sorted(set(range(13)) - set(reasons)) == want
    assert (reasons[3], reasons[10], reasons[11], reasons[12]) == ("status_not_200", "not_json", "not_json", "null_body")


def test_stored_bodies_give_what_raw_ones_do(spark):
    rows = replies(spark, body(200, listing("1"), listing("2", "2024-02-28")), body(429), body("200", listing("3")))
    stored = feed.store_parsed(rows)
    assert "body" not in stored.columns and feed.store_parsed(stored) is stored
    for use in (feed.ingest, feed.ingest_rejects, feed.validate_responses):
        assert sorted(map(str, use(stored).collect())) == sorted(map(str, use(rows).collect()))
    assert {r.property_id for r in feed.ingest(stored, "2024-03-01").collect()} == {"1", "3"}


def test_a_full_page_inside_the_run_date_is_saturated(spark):
    rows = replies(spark, body(200, listing("1"), listing("2")), body(200, listing("1"), listing("2", "2024-02-28")),
                   body(200, listing("1")), body(200), body(429, listing("1"), listing("2")))
    got = {tuple(r) for r in reports.fetch_saturation_check(rows).collect()}
    day = dt.date(2024, 3, 1)
    assert got == {(0, day, 2, True), (1, day, 2, False), (2, day, 1, False), (3, day, 0, False)}


def test_newest_results_are_ranked_per_market(spark):
    rows = replies(spark, body(200, listing("1", "2024-03-01"), listing("9", "2024-03-02")), body(200, listing("5", "2024-03-02")))
    got = [(r.response_id, r.result_index, r["rank"]) for r in feed.newest_per_market(rows, 2).collect()]
    assert sorted(got, key=lambda r: r[2]) == [(1, 0, 1), (0, 1, 2)]


@pytest.mark.parametrize("second, more", [([listing("3"), listing("4")], [4, 6, 8, 10]), ([listing("1"), listing("2")], []), ([listing("3")], [])])
def test_markets_are_asked_on_while_full_pages_bring_new_listings(spark, second, more):
    answered = replies(spark, body(200, listing("1"), listing("2")), body(200, *second))
    latest = answered.select("endpoint", "state_code", "city", "req_offset", "req_limit")
    assert sorted(r.req_offset for r in source.further_requests(latest, answered).collect()) == more


def test_text_that_ends_in_a_line_break_is_no_number_or_date(spark):
    rows = spark.createDataFrame([("12", "2024-03-01"), ("12\n", "2024-03-01\n")], "id string, day string")
    assert [tuple(r) for r in rows.select(casts.to_bigint_id("id"), dates.listing_date("day")).collect()] == [
        (12, dt.date(2024, 3, 1)), (None, None)]


def test_rows_without_a_run_date_or_city_are_counted(spark):
    staged = spark.createDataFrame([("1", None), ("2", None), ("2", None)], "property_id string, run_date date")
    assert approx.approx_distinct_properties(staged).first().estimate == 2
    markets = spark.createDataFrame([("NY", "Troy", True)], "state_code string, city string, active boolean")
    rows = replies(spark, body(200, listing("1")), city=None)
    got = {(r.city, r.requests, r.usable, r.kept) for r in reports.fetch_coverage_report(rows, markets).collect()}
    assert got == {("Troy", 0, 0, 0), (None, 1, 1, 1)}
