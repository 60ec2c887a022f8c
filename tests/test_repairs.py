"""Repairs of a loaded warehouse and its documents: made-up rows whose results are worked out by hand."""

import datetime as dt
import json
import os

import pytest
from oracle_compare import diff, duck_connection
from pyspark.sql import functions as F

from homefeed import jobs, specs
from homefeed.operators import comparables, repairs
from homefeed.plans import repairs as plans
from homefeed.session import list_dirs

DAY = dt.date(2024, 3, 1)


def table(spark, schema, rows):
    """Rows given as dictionaries; whatever they leave out is NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def fact(pid, day=DAY, **values):
    return {"property_id": pid, "insert_date": day, **values}


def reply(at, *listings):
    body = {"status": 200, "data": {"home_search": {"results": [
        {"property_id": pid, "list_price": price, "status": status, "list_date": f"{day}T09:00:00Z",
         "location": {"address": {"line": "1 Elm St", "city": "Troy", "state": "NY", "postal_code": "1"},
                      "county": {"name": "Rensselaer"}}}
        for pid, price, status, day in listings]}}}
    return (at.day * 100 + at.hour, at.day * 100 + at.hour, at, json.dumps(body))


def replies(spark, *rows):
    return spark.createDataFrame(list(rows), "response_id bigint, fetch_id bigint, fetched_at timestamp, body string")


def at(day, hour=1):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def warehouse(spark, facts, **dims):
    ws = jobs.Workspace(spark)
    given = {specs.FACT_TABLE: table(spark, specs.FACT_SCHEMA, facts)}
    given |= {n: table(spark, specs.DIMENSIONS_BY_NAME[n].schema, rows) for n, rows in dims.items()}
    return ws, ws.warehouse.seed(given)


def documents(index, collection=specs.FACT_TABLE):
    return {r.doc_id: json.loads(r.doc) for r in index.stored().where(F.col("collection") == collection).collect()}


def test_merging_members_shuffles_and_copies_no_facts_on_the_side(spark):
    brokers = [{"sk_broker": k, "broker": b, "insert_date": DAY} for k, b in enumerate(["Ann", "ann"], 1)]
    ws, wh = warehouse(spark, [fact(i, sk_broker=1 + i % 2) for i in range(50)], dim_broker=brokers)
    checkpoints = spark.sparkContext.getCheckpointDir()
    before = list_dirs(spark, checkpoints)
    assert {r.sk_broker for r in plans.merge_members(wh, ws.index).collect()} == {1}
    assert not [d for d in set(list_dirs(spark, checkpoints)).difference(before) if d.startswith("rdd-")]


def test_missed_listings_are_loaded_once_on_their_own_day(spark):
    ws, wh = warehouse(spark, [fact(1), fact(9, dt.date(2024, 3, 4))])
    responses = replies(
        spark, reply(at(5), ("1", 10, "for_sale", "2024-03-01"), ("2", 20, "for_sale", "2024-03-01")),
        reply(at(6), ("2", 25, "for_sale", "2024-03-02"), ("3", 30, "for_sale", "2024-03-09"), (None, 1, "x", "2024-03-01"),
              ("4", 40, "for_rent", "2024-02-20")),
        (1, 1, at(4), '{"status":200,"da'))
    added = plans.load_missed_listings(wh, responses, ws.index).collect()
    assert sorted((r.property_id, r.list_price, str(r.insert_date)) for r in added) == [
        (2, 20.0, "2024-03-01"), (4, 40.0, "2024-02-20")]
    assert all(r.sk_date and r.sk_location == 1 for r in added)
    assert sorted(r.property_id for r in wh.table(specs.FACT_TABLE).collect()) == [1, 2, 4, 9]
    assert sorted(d["property_id"] for d in documents(ws.index).values()) == [1, 2, 4]
    assert plans.load_missed_listings(wh, responses, ws.index).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (jobs.rental_yield, comparables.RENTAL_YIELDS_SQL), (jobs.repair_double_loads, repairs.SINGLE_LOADS_SQL)])
def test_matches_duckdb(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    problem = diff(job(spark, tables), duck_connection(tables), sql)
    assert problem is None, problem
