"""Listings over time: made-up rows whose results are worked out by hand."""

import datetime as dt
import json
import os

import pytest
from oracle_compare import diff, duck_connection

from homefeed import jobs
from homefeed.operators import comparables, history, reports

RESPONSE = "response_id bigint, fetch_id bigint, fetched_at timestamp, state_code string, city string, body string"


def body(*results):
    return json.dumps({"status": 200, "data": {"home_search": {"results": list(results)}}})


def listing(pid, price, status="for_sale", day="2024-03-01"):
    return {"property_id": pid, "list_price": price, "status": status, "list_date": f"{day}T09:00:00Z",
            "location": {"address": {"line": "1 Elm St", "postal_code": "10001"}}}


@pytest.fixture(scope="module")
def responses(spark):
    # Made-up replies: prices that change and return, a cut-off body, a market seen on one day only.
    def at(day):
        return dt.datetime(2024, 3, day, 1, tzinfo=dt.timezone.utc)

    return spark.createDataFrame([
        (1, 1, at(2), "NY", "Troy", body(listing("7", 100), listing("8", 50), listing(None, 1))),
        (2, 2, at(3), "NY", "Troy", body(listing("7", 100))),
        (3, 3, at(5), "NY", "Troy", body(listing("7", 90), listing("8", None))),
        (4, 4, at(6), "NY", "Troy", body(listing("7", 100, "sold"))),
        (5, 5, at(6), "TX", "Waco", '{"status":200,"da'),
    ], RESPONSE)


def test_versions_start_anew_when_a_value_changes(spark, responses):
    rows = history.listing_versions(responses).orderBy("property_id", "version").collect()
    assert [(r.property_id, r.version, r.status, r.list_price, r.sightings) for r in rows] == [
        ("7", 1, "for_sale", 100.0, 2), ("7", 2, "for_sale", 90.0, 1), ("7", 3, "sold", 100.0, 1),
        ("8", 1, "for_sale", 50.0, 1), ("8", 2, "for_sale", None, 1)]
    assert [r.valid_to for r in rows] == [rows[1].valid_from, rows[2].valid_from, None, rows[4].valid_from, None]


def test_coverage_counts_skipped_days_and_markets(spark, responses):
    markets = spark.createDataFrame([("NY", "Troy", True), ("FL", "Ocala", True), ("MA", "Lynn", False)],
                                    "state_code string, city string, active boolean")
    rows = {(r.run_date.day, r.city): (r.requests, r.usable, r.kept)
            for r in reports.fetch_coverage_report(responses, markets).collect()}
    assert len(rows) == 5 * 3
    assert rows[1, "Troy"] == (1, 1, 3) and rows[2, "Troy"] == (1, 1, 0) and rows[3, "Troy"] == (0, 0, 0)
    assert rows[5, "Waco"] == (1, 0, 0) and rows[5, "Ocala"] == (0, 0, 0)


def test_stale_listings_count_from_the_later_sight(spark, responses):
    facts = spark.createDataFrame([
        (7, dt.date(2024, 2, 1), "10:00:00", "for_sale"), (8, dt.date(2024, 2, 1), None, "for_sale"),
        (9, dt.date(2024, 2, 1), None, "sold"), (9, dt.date(2024, 2, 1), "10:00:00", "for_sale"),
        (10, dt.date(2024, 2, 1), "10:00:00", "for_sale"), (10, dt.date(2024, 2, 2), None, "sold"),
        (None, dt.date(2024, 2, 1), None, "for_sale"),
    ], "property_id bigint, insert_date date, list_time string, status string")
    rows = {r.property_id: (r.last_returned, r.days_unseen) for r in history.stale_listings(facts, responses, 1).collect()}
    assert rows == {8: (dt.date(2024, 3, 4), 1), 9: (None, 33)}


def test_same_homes_follow_chains(spark):
    records = spark.createDataFrame([
        ("5", "T1", None, None), ("40", "T1", " 1 Elm St", "10001"), ("3", None, "1 ELM ST", "10001 "),
        ("6", " ", "", "10001"), ("7", " ", None, "10001"), ("7", None, None, None), (None, "T1", None, None),
    ], "property_id string, tax_id string, line string, postal_code string")
    rows = {r.property_id: (r.home_id, r.ids) for r in history.same_homes(records).collect()}
    assert rows == {"5": ("3", 3), "40": ("3", 3), "3": ("3", 3), "6": ("6", 1), "7": ("7", 1)}


def test_comparables_pass_over_many_offers_of_the_same_property(spark):
    own = [(1, "NY", "Troy", "condo", 100.0 + i, 1000.0 + i) for i in range(40)]
    others = [(p, "NY", "Troy", "condo", 2000.0, 2000.0) for p in range(2, 9)] + [(9, "NY", "Troy", "land", 5.0, 5.0)]
    offers = spark.createDataFrame(own + others, "property_id bigint, state string, city string, type string, "
                                                 "list_price double, building_sqft double")
    rows = comparables.comparable_listings(offers).collect()
    assert len(rows) == 48
    assert all((r.comparables, r.comparable_price) == (5, 1.0) for r in rows if r.property_id == 1)
    assert [(r.comparables, r.comparable_price, r.price_ratio) for r in rows if r.property_id == 9] == [(0, None, None)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_against_sql(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    con = duck_connection(folder)
    assert diff(jobs.listing_price_history(spark, folder), con, history.PRICE_HISTORY_SQL) is None
    assert diff(jobs.comparable_listings(spark, folder), con, comparables.COMPARABLE_LISTINGS_SQL) is None


def test_stays_end_when_sold_or_lost_from_sight(spark, responses):
    got = {tuple(r) for r in history.days_on_market(responses, days=1).collect()}
    # 7 sold on the 6th after 4 days; 8 was last seen on the 5th, a day before the latest response.
    assert got == {("NY", "Troy", dt.date(2024, 3, 1), 1, 1, 3.5, 3.5)}
    assert history.days_on_market(responses, days=2).collect()[0]["vanished"] == 0
    assert history.days_on_market(responses.limit(0)).count() == 0


def test_cuts_compare_with_the_last_known_price(spark, responses):
    got = {tuple(r) for r in history.price_cuts(responses).collect()}
    # The 2nd and 3rd lie in the week of 26 February; 7 fell from 100 to 90 on the 5th and then rose again.
    assert got == {("NY", "Troy", dt.date(2024, 2, 26), 2, 0, 0, None, None), ("NY", "Troy", dt.date(2024, 3, 4), 2, 1, 1, 10.0, 0.1)}
