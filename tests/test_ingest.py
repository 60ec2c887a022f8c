"""The ingest against a plain-Python reading of the same rules, on the archive and made-up bodies."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from homefeed import specs
from homefeed.operators import feed

_STATUS_OK = (200, "200")


def _get(obj, path):
    """Follow a ``$.a.b[0].c`` path; returns (found, value)."""
    cur = obj
    for part in path[2:].replace("[", ".[").split("."):
        if part.startswith("["):
            idx = int(part[1:-1])
            if not isinstance(cur, list) or len(cur) <= idx:
                return False, None
            cur = cur[idx]
        else:
            if not isinstance(cur, dict) or part not in cur:
                return False, None
            cur = cur[part]
    return True, cur


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _field(res, f):
    found, v = _get(res, f.path)
    if not found or v is None:
        return None
    if f.kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if f.kind == "array<string>":
        return tuple(_text(x) for x in v) if isinstance(v, list) else None
    return _text(v)


def _parse(body):
    if body is None:
        return "null_body", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    if "status" not in doc:
        return "no_status", doc
    if doc["status"] not in _STATUS_OK:
        return "status_not_200", doc
    found, res = _get(doc, specs.RESULTS_PATH)
    if not found or not isinstance(res, list):
        return "no_results", doc
    return None, doc


def brute_ingest(rows, run_dates=None):
    failed, first_at = set(), {}
    for r in rows:
        reason, _ = _parse(r["body"])
        if reason not in (None, "status_not_200"):
            failed.add(r["fetch_id"])
        first_at[r["fetch_id"]] = min(first_at.get(r["fetch_id"], r["fetched_at"]), r["fetched_at"])
    kept = []
    for r in rows:
        run_date = r["fetched_at"].astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)
        if r["fetch_id"] in failed or (run_dates is not None and run_date not in run_dates):
            continue
        reason, doc = _parse(r["body"])
        if reason is not None:
            continue
        for res in _get(doc, specs.RESULTS_PATH)[1]:
            if not isinstance(res, dict):
                continue
            ld = res.get("list_date")
            if ld is None or run_date.isoformat() not in _text(ld):
                continue
            if not all(_get(res, f.path)[0] for f in specs.LISTING_FIELDS if f.required):
                continue
            vals = tuple(_field(res, f) for f in specs.LISTING_FIELDS)
            kept.append((run_date, first_at[r["fetch_id"]], vals))
    latest = {}
    for run_date, start, vals in kept:
        if vals[0] is not None:
            key = (run_date, vals[0])
            latest[key] = max(latest.get(key, start), start)
    return [(*vals, run_date) for run_date, start, vals in kept
            if vals[0] is None or latest[(run_date, vals[0])] == start]


def _norm(row):
    return tuple(tuple(x) if isinstance(x, list) else (round(x, 6) if isinstance(x, float) else x) for x in row)


def _archive_rows(path):
    return pq.read_table(path, columns=["response_id", "fetch_id", "fetched_at", "body"]).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01"])
def test_rebuild_matches_plain_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "api_responses.parquet")
    want = Counter(_norm(r) for r in brute_ingest(_archive_rows(path)))
    got = Counter(_norm(r) for r in feed.ingest(spark.read.parquet(path)).collect())
    assert got == want


def test_one_day_matches_plain_python(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1", "api_responses.parquet")
    day = dt.date(2024, 3, 10)
    want = Counter(_norm(r) for r in brute_ingest(_archive_rows(path), {day}))
    got = Counter(_norm(r) for r in feed.ingest(spark.read.parquet(path), day).collect())
    assert got == want and len(want) > 0


def _listing(pid="9000000001", **over):
    # Made-up listing result for the test.
    base = {
        "property_id": pid, "list_date": "2024-01-05T10:11:12Z", "list_price": 450000, "status": "for_sale",
        "tags": ["garage", "pool"], "tax_record": {"public_record_id": "TAX1"},
        "primary_photo": {"href": "https://example.invalid/1.jpg"},
        "branding": [{"name": "Acme"}, {"name": "Birch"}],
        "location": {"address": {"line": "1 Main St", "city": "Houston", "state": "Texas", "postal_code": "77002"},
                     "county": {"name": "Harris"}},
        "description": {"year_built": 1990, "lot_sqft": 5000, "sqft": 1800, "baths": 2.5, "stories": 2,
                        "beds": 3, "garage": 1, "type": "condo", "name": None},
    }
    base.update(over)
    return base


def _body(results, status=200):
    return json.dumps({"status": status, "data": {"home_search": {"results": results}}, "meta": {}})


def test_edge_cases(spark):
    at = dt.datetime(2024, 1, 6, 0, 30, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(hours=3)
    no_line = _listing("3")
    no_line["location"] = {"address": {"city": "Houston"}}
    null_line = _listing("4")
    null_line["location"] = {"address": {"line": None}}
    rows = [
        # fetch 1: good bodies, a rate-limited one (skipped) and an older listing.
        (1, 1, at, _body([_listing("1"), _listing("2", list_date="2024-01-04T10:00:00Z"), no_line, null_line,
                          _listing(None), _listing("5", description=None, branding=[], tags=None)])),
        (2, 1, at, json.dumps({"status": 429, "message": "slow down"})),
        # fetch 2: a later retry that carries property 1 again; its rows replace fetch 1's for that id.
        (3, 2, later, _body([_listing("1", list_price=460000), _listing("1", list_price=460000)], status="200")),
        # fetch 3: a cut-off body makes the whole fetch fail.
        (4, 3, later, _body([_listing("6")])),
        (5, 3, later, '{"status":200,"data":{"home_se'),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, fetch_id bigint, fetched_at timestamp, body string")
    out = {(r.property_id, r.list_price, r.line, r.broker, r.baths) for r in feed.ingest(df, "2024-01-05").collect()}
    got = Counter((r.property_id, r.list_price) for r in feed.ingest(df, "2024-01-05").collect())
    assert got == Counter({("1", 460000.0): 2, ("4", 450000.0): 1, (None, 450000.0): 1, ("5", 450000.0): 1})
    assert ("4", 450000.0, None, "Acme", 2.5) in out
    assert ("5", 450000.0, "1 Main St", None, None) in out
    reasons = {r.response_id: r.reason for r in feed.validate_responses(df).collect()}
    assert reasons == {2: "status_not_200", 5: "not_json"}
    rejects = Counter(r.reason for r in feed.ingest_rejects(df).collect())
    assert rejects == Counter({"other_day": 1, "no_line": 1})
