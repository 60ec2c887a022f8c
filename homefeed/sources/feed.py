"""The listing feed: the request grid and the fetch that turns requests into raw responses.

Requests are a DataFrame, one row per (endpoint, market, page). Fetching runs inside the tasks
with ``mapInPandas``, so HTTP calls are spread over executors and the number of partitions caps
how many run at once (the feed's rate limit). The transport is pluggable: HTTP for the live feed,
or a folder of recorded bodies for replays and tests. Raw bodies are returned untouched, to be
archived before any parsing.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.functions import json_paths as jp
from homefeed.operators.feed import with_parsed_body
from homefeed.session import is_folder

# The fetch and its transports run in Python workers; ship them by value so executors do not
# need their own installed copy of this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

RESPONSE_SCHEMA = (
    "response_id bigint, fetch_id bigint, fetched_at timestamp, endpoint string, "
    "state_code string, city string, req_offset int, req_limit int, http_status int, body string"
)


def request_grid(markets: DataFrame, pages: int = 1, endpoints: tuple[str, ...] = specs.ENDPOINTS,
                 page_size: int = specs.PAGE_SIZE) -> DataFrame:
    """One request per feed endpoint, active market and page to ask for."""
    active = markets.where(F.col("active"))
    return (
        active.select(
            F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint"),
            "market_id", "state_code", "city",
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("_page"))
        .select(
            "endpoint", "market_id", "state_code", "city",
            (F.col("_page") * page_size).cast("int").alias("req_offset"),
            F.lit(page_size).cast("int").alias("req_limit"), F.lit(specs.SORT_ORDER).alias("sort"),
        )
    )


def further_requests(latest: DataFrame, replies: DataFrame) -> DataFrame:
    """The requests that follow the `latest` ones, for markets whose last page was full.

    A market's last page is its furthest usable reply to the latest requests, so a feed that only fails is
    not asked on, and neither is one whose last page brings no property that earlier pages lack, as when it
    ignores the offset. Each other market is asked for twice as many pages as before.
    """
    market = ["endpoint", "state_code", "city"]

    def same(right: str, columns: list[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])

    ids = F.transform(jp.json_array(F.col("_body_v"), specs.RESULTS_PATH), lambda r: jp.json_string(r, "$.property_id"))
    pages = with_parsed_body(replies).where(jp.reports_status(F.col("_body_v"), 200)).select(
        *market, "req_offset", "req_limit", ids.alias("ids")).where("ids IS NOT NULL")
    first_seen = pages.select(*market, "req_offset", F.explode("ids").alias("id")).groupBy(*market, "id").agg(
        F.min("req_offset").alias("req_offset"))
    full = (
        pages.alias("r").join(F.broadcast(latest.alias("l")), same("r", [*market, "req_offset"]), "left_semi")
        .groupBy(*market).agg(F.max_by(F.size("ids") >= F.col("req_limit"), "req_offset").alias("_full"),
                              F.max("req_offset").alias("req_offset")).where("_full")
        .alias("l").join(first_seen.alias("n"), same("n", [*market, "req_offset"]), "left_semi")
    )
    spans = latest.groupBy(*market).agg(
        (F.max(F.col("req_offset") + F.col("req_limit")) - F.min("req_offset")).alias("_span"))
    return (
        latest.alias("l").join(F.broadcast(full.alias("f")), same("f", market), "left_semi")
        .join(F.broadcast(spans.alias("s")), same("s", market)).select("l.*", "_span")
        .withColumn("_again", F.explode(F.array(F.lit(1), F.lit(2))))
        .withColumn("req_offset", (F.col("req_offset") + F.col("_again") * F.col("_span")).cast("int"))
        .drop("_span", "_again")
    )


class HttpTransport:
    """GET requests against the live feed, with any headers it asks for.

    The API key comes from an environment variable and goes into ``key_header``.
    """

    def __init__(self, base_url: str, key_env: str = "HOMEFEED_API_KEY", timeout: float = 30.0,
                 key_header: str = "X-API-Key", headers: dict[str, str] | None = None):
        self.base_url = base_url.rstrip("/")
        self.key_env = key_env
        self.timeout = timeout
        self.key_header = key_header
        self.headers = headers or {}

    def __call__(self, request: dict) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({
            "offset": request["req_offset"], "limit": request["req_limit"],
            "state_code": request["state_code"], "city": request["city"], "sort": request["sort"],
        })
        req = urllib.request.Request(f"{self.base_url}/{request['endpoint']}?{query}", headers=self.headers)
        key = os.environ.get(self.key_env)
        if key:
            req.add_header(self.key_header, key)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return int(resp.status), resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", errors="replace")


class RecordedTransport:
    """Answers requests from recorded bodies: ``<root>/<endpoint>/<state>/<city>/<offset>.json``."""

    def __init__(self, root: str):
        self.root = root

    def path(self, request: dict) -> str:
        return recorded_path(self.root, request)

    def __call__(self, request: dict) -> tuple[int, str | None]:
        p = self.path(request)
        if not os.path.exists(p):
            return 404, json.dumps({"status": 404, "message": "not recorded"})
        with open(p, encoding="utf-8") as fh:
            return 200, fh.read()


def recorded_path(root: str, request: dict) -> str:
    city = urllib.parse.quote(str(request["city"]), safe="")
    return os.path.join(root, str(request["endpoint"]), str(request["state_code"]), city,
                        f"{int(request['req_offset'])}.json")


def fetch(requests: DataFrame, transport, fetch_id: int, parallelism: int | None = None) -> DataFrame:
    """Issue one request per grid row inside the tasks and return the raw responses."""
    n = parallelism or max(1, requests.sparkSession.sparkContext.defaultParallelism)
    keyed = requests.withColumn(
        "response_id",
        F.abs(F.xxhash64(F.lit(fetch_id), "endpoint", "state_code", "city", "req_offset")),
    ).repartition(n)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                status, body = transport(req)
                out.append({
                    "response_id": int(req["response_id"]), "fetch_id": int(fetch_id),
                    "fetched_at": time.time_ns() // 1000,
                    "endpoint": req["endpoint"], "state_code": req["state_code"], "city": req["city"],
                    "req_offset": int(req["req_offset"]), "req_limit": int(req["req_limit"]),
                    "http_status": int(status), "body": body,
                })
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])

    # The instant travels as a number, which no session time zone can shift.
    raw = keyed.mapInPandas(run, RESPONSE_SCHEMA.replace("fetched_at timestamp", "fetched_at bigint"))
    return raw.withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table as a stream of its files.

    Each micro-batch takes all files that have arrived by then: its fixed costs don't grow with their number.
    A table that is a folder is streamed from that folder, so files added later arrive. One that is a
    single file is picked out of the folder around it.
    """
    folder, table = tables_dir.rstrip("/"), f"{name}.parquet"
    reader = spark.readStream.schema(schema)
    if is_folder(spark, f"{folder}/{table}"):
        return reader.parquet(f"{folder}/{table}")
    return reader.option("pathGlobFilter", table).parquet(folder)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the project's Parquet tables in a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# DuckDB statements of the request grid and run-date stamp, used as test oracles.
REQUEST_GRID_SQL = """
SELECT e.endpoint, m.market_id, m.state_code, m.city, 0 AS req_offset, 200 AS req_limit, 'newest' AS sort
FROM (VALUES ('for_sale'), ('for_rent')) e(endpoint), markets m WHERE m.active
"""
RUN_DATE_STAMP_SQL = """
SELECT response_id, CAST(timezone('UTC', fetched_at) AS DATE) - 1 AS run_date FROM api_responses
"""
