"""Jobs whose rows are worked out in plain Python, from the bundled tables or made-up replies."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from homefeed import jobs, specs
from homefeed.operators import approx, feed

DAY = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def given(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def home(pid, time="09:00:00", broker="Ann", day=DAY):
    return {"property_id": pid, "list_price": 5, "status": "for_sale", "list_date": f"{day}T{time}Z",
            "branding": [{"name": broker}], "description": {"type": "condo", "year_built": 1990},
            "location": {"address": {"line": "1 Elm St", "city": "Troy", "state": "NY", "postal_code": "1"},
                         "county": {"name": "Rensselaer"}}}


def archive(spark, *pages):
    """Made-up replies of one fetch on the day after DAY."""
    fetched = dt.datetime(2024, 3, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(k, 1, fetched, "for_sale", "NY", "Troy", json.dumps({"status": 200, "data": {"home_search": {"results": page}}}))
            for k, page in enumerate(pages)]
    return spark.createDataFrame(rows, "response_id bigint, fetch_id bigint, fetched_at timestamp, endpoint string, "
                                       "state_code string, city string, body string")


def test_newest_per_market_ranks(spark):
    pages = [[home("9", "08:00:00"), home("7", "10:00:00"), home("5", "08:00:00")], [home("6", "10:00:00"), home("1", "07:00:00")]]
    rows = feed.newest_per_market(archive(spark, *pages), 4).orderBy("rank").collect()
    ranked = [(r.rank, pages[r.response_id][r.result_index]["property_id"]) for r in rows]
    assert ranked == [(1, "6"), (2, "7"), (3, "5"), (4, "9")]


def test_union_feeds_keeps_every_result(spark, folder):
    want = Counter()
    for r in given(folder, "api_responses"):
        try:
            body = json.loads(r["body"] or "")
        except json.JSONDecodeError:
            continue
        if isinstance(body, dict) and body.get("status") in (200, "200"):
            results = ((body.get("data") or {}).get("home_search") or {}).get("results") or []
            want.update((r["response_id"], k, r["endpoint"], r["state_code"], r["city"], x.get("property_id"))
                        for k, x in enumerate(results))
    assert Counter(map(tuple, jobs.union_feeds(spark, folder).collect())) == want and want


def test_dimension_reads(spark, folder):
    ordered = [r.sk_broker for r in jobs.order_by_key(spark, folder).collect()]
    assert ordered == sorted(r["sk_broker"] for r in given(folder, "dim_broker"))
    locations = given(folder, "dim_location")
    scanned = [r.asDict() for r in jobs.warehouse_scan(spark, folder).collect()]
    by_key = {r["sk_location"]: {c: r[c] for c in specs.DIM_LOCATION.columns} for r in locations}
    assert {r["sk_location"]: r for r in scanned} == by_key and len(scanned) == len(locations)
    for row in jobs.json_documents(spark, folder).collect():
        member = by_key[row.sk_location]
        assert json.loads(row.doc) == {k: str(v) if isinstance(v, dt.date) else v for k, v in member.items() if v is not None}


def test_full_reindex_sends_every_row(spark, folder):
    sent = jobs.full_reindex(spark, folder).select("collection", "doc_id").collect()
    assert len(set(sent)) == len(sent)
    assert Counter(r.collection for r in sent) == {name: len(given(folder, name)) for name, _ in specs.PUBLISHED_TABLES}


def test_schema_check_finds_missing_and_changed_columns(spark, folder):
    assert all(r.ok for r in jobs.landing_schema_check(spark, folder).collect())
    staged = spark.read.parquet(os.path.join(folder, "property_staging.parquet"))
    changed = staged.drop("broker").withColumn("list_price", staged.list_price.cast("string"))
    bad = {r.column_name: r.actual_type for r in jobs.reports.landing_schema_check(changed).collect() if not r.ok}
    assert bad == {"broker": None, "list_price": "string"}


def test_estimates_are_near_the_exact_figures(spark, folder):
    staged = given(folder, "property_staging")
    prices: dict = {}
    for r in staged:
        if r["status"] == "for_sale" and r["list_price"] is not None:
            prices.setdefault(r["city"], []).append(r["list_price"])
    rows = jobs.approx_price_quantiles(spark, folder).collect()
    assert {r.city: r.listings for r in rows} == {c: len(p) for c, p in prices.items()}
    for r in rows:
        own = prices[r.city]
        for share, found in ((0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(p < found for p in own), sum(p <= found for p in own)
            assert below <= share * len(own) + 1 and upto >= share * len(own) - 1
    brokers = Counter(r["broker"] for r in staged if r["broker"] is not None)
    want = {b: n / brokers.total() for b, n in brokers.items() if n / brokers.total() >= approx.TOP_BROKER_SHARE}
    assert dict(jobs.approx_top_brokers(spark, folder).collect()) == pytest.approx(want)
