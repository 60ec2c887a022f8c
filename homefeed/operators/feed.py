"""Feed responses to flat listing rows.

A response body is parsed once into VARIANT, and jobs that need it more than once store it as a
Parquet column first; results are exploded with their position and every
listing field is read by path with native expressions, so the whole flattening runs in
whole-stage codegen with no Python in the row path. The only shuffles are the per-fetch status
aggregate (partial aggregation, one small row per fetch) and the per-property latest-fetch rule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.functions import dates, json_paths as jp
from homefeed.session import scratch_root

# Why a response cannot be used, in the order the checks apply.
RESPONSE_REASONS = ("null_body", "not_json", "no_status", "status_not_200", "no_results")
# Reasons that make the whole fetch fail, as opposed to a response that is merely skipped.
FETCH_FAILING_REASONS = ("null_body", "not_json", "no_status", "no_results")
# Why a listing result is dropped, in the order the checks apply.
REJECT_REASONS = ("other_day", "no_property_id", "no_line", "no_status")

_V = "_body_v"
_HAS_BODY = "_has_body"
_R = "_result_v"


def response_reason() -> Column:
    """The first reason a response with a parsed body is unusable, or NULL when it can be flattened."""
    v = F.col(_V)
    return (
        F.when(~F.col(_HAS_BODY), F.lit("null_body"))
        .when(~jp.is_object(v) | v.isNull(), F.lit("not_json"))
        .when(~jp.key_present(v, "$.status"), F.lit("no_status"))
        .when(~jp.reports_status(v, 200), F.lit("status_not_200"))
        .when(jp.json_array(v, specs.RESULTS_PATH).isNull(), F.lit("no_results"))
    )


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Responses with their parsed body. JSON objects may repeat a key, and the last value counts.

    Responses that come from `store_parsed` are left as they are.
    """
    if _V in responses.columns:
        return responses
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses.withColumns({_V: jp.parse_body(F.col("body")), _HAS_BODY: F.col("body").isNotNull()})


def store_parsed(responses: DataFrame) -> DataFrame:
    """Responses with their bodies parsed and stored as a VARIANT column, for all uses that follow.

    Every function here takes them in place of raw responses and then parses nothing.
    """
    if _V in responses.columns:
        return responses
    path = f"{scratch_root(responses.sparkSession)}/parsed"
    with_parsed_body(responses).drop("body").write.parquet(path)
    return responses.sparkSession.read.parquet(path)


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per unusable response with the first reason it fails."""
    parsed = with_parsed_body(responses)
    return (
        parsed.select("response_id", "fetch_id", response_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def status_ok(responses: DataFrame) -> DataFrame:
    """Responses whose body is a JSON object reporting status 200 (number or text)."""
    parsed = with_parsed_body(responses)
    return parsed.where(jp.reports_status(F.col(_V), 200)).drop(_V, _HAS_BODY)


def explode_results(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the results array of every status-200 response.

    Returns ``response_id``, ``result_index`` (0-based), the element as VARIANT in ``_result_v``
    and any ``keep`` columns of the response.
    """
    parsed = with_parsed_body(responses)
    v = F.col(_V)
    usable = parsed.where(jp.reports_status(v, 200))
    cols = ["response_id", *[c for c in keep if c != "response_id"]]
    return usable.select(
        *cols, F.posexplode(jp.json_array(v, specs.RESULTS_PATH)).alias("result_index", _R)
    ).withColumn("result_index", F.col("result_index").cast("int"))


def day_text(run_date: Column) -> Column:
    return F.date_format(run_date, "yyyy-MM-dd")


def in_run_day(result: Column, run_date: Column) -> Column:
    """True when the result's list_date text contains the run date (plain substring test)."""
    text = jp.json_string(result, "$.list_date")
    return F.coalesce(text.contains(day_text(run_date)), F.lit(False))


def has_required_keys(result: Column) -> Column:
    """True when every required key exists; explicit JSON nulls count as present."""
    checks = [jp.key_present(result, f.path) for f in specs.LISTING_FIELDS if f.required]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def reject_reason(result: Column, run_date: Column) -> Column:
    """The first reason a result is dropped by the ingest, or NULL when it is kept."""
    return (
        F.when(~in_run_day(result, run_date), F.lit("other_day"))
        .when(~jp.key_present(result, "$.property_id"), F.lit("no_property_id"))
        .when(~jp.key_present(result, "$.location.address.line"), F.lit("no_line"))
        .when(~jp.key_present(result, "$.status"), F.lit("no_status"))
    )


def listing_columns(result: Column) -> list[Column]:
    """The 22 flat listing columns read from a result, NULL for a failed lookup."""
    return [jp.read_field(result, f.path, f.kind).alias(f.name) for f in specs.LISTING_FIELDS]


def flatten(exploded: DataFrame, keep: tuple[str, ...] = ("response_id", "result_index")) -> DataFrame:
    """Project every exploded result into the 22 listing columns, with no filtering."""
    return exploded.select(*keep, *listing_columns(F.col(_R)))


def with_run_date(responses: DataFrame) -> DataFrame:
    return responses.withColumn("run_date", dates.run_date_stamp("fetched_at"))


def restrict_to_run_date(responses: DataFrame, run_date: _dt.date) -> DataFrame:
    """Responses of one run date, with a ``fetched_at`` range the Parquet scan can prune on."""
    lo = _dt.datetime.combine(run_date + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
    hi = lo + _dt.timedelta(days=1)
    return responses.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(hi)))


def fetch_status(responses: DataFrame) -> DataFrame:
    """Per fetch: its first ``fetched_at`` and whether any of its bodies makes it fail."""
    parsed = with_parsed_body(responses)
    failing = F.coalesce(response_reason().isin(*FETCH_FAILING_REASONS), F.lit(False))
    return parsed.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("fetch_first_at"),
        F.max(failing.cast("int")).alias("_failed"),
    ).select("fetch_id", "fetch_first_at", (F.col("_failed") == 1).alias("failed"))


def ingest(responses: DataFrame, run_date: _dt.date | str | None = None,
           run_dates: list[_dt.date] | None = None) -> DataFrame:
    """Flat staged listing rows from archived responses, for one run date, some, or all of them.

    A fetch with a malformed body contributes nothing; other non-200 bodies are skipped. When a
    property id shows up in several fetches of one run date, only the rows of the fetch that
    started last stay; rows with a NULL id, and repeats inside one fetch, all stay.
    """
    return ingested_results(responses, run_date, run_dates).select(*specs.STAGING_COLUMNS)


def ingested_results(responses: DataFrame, run_date: _dt.date | str | None = None,
                     run_dates: list[_dt.date] | None = None) -> DataFrame:
    """The rows of `ingest` with the response_id and result_index each came from."""
    def chosen(rows: DataFrame) -> DataFrame:
        if run_date is not None:
            return restrict_to_run_date(rows, dates.as_date(run_date))
        if run_dates is not None:
            return rows.where(dates.run_date_stamp("fetched_at").isin(*[dates.as_date(d) for d in run_dates]))
        return rows

    everything = run_date is None and run_dates is None
    parsed = store_parsed(responses if everything else fetches_of(responses, chosen(responses)))
    good_fetches = fetch_status(parsed).where(~F.col("failed")).select("fetch_id", "fetch_first_at")

    # Kept results are flattened before the join, so no raw body is ever shuffled.
    flat = accepted_results(chosen(parsed)).select(
        "fetch_id", "run_date", "response_id", "result_index", *listing_columns(F.col(_R)))
    return latest_fetch_only(flat.join(good_fetches, "fetch_id"))


def fetches_of(responses: DataFrame, subset: DataFrame) -> DataFrame:
    """Every response of the fetches that have a response in ``subset``.

    The span of those fetches is found from the light ``fetch_id`` and ``fetched_at`` columns
    first, so the bodies are read only inside that time range (a range the Parquet scan prunes
    on), never across the whole archive.
    """
    ids = subset.select("fetch_id").distinct()
    span = (
        responses.select("fetch_id", "fetched_at").join(ids, "fetch_id", "left_semi")
        .agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    )
    if span is None or span["lo"] is None:
        return subset.limit(0)
    in_span = responses.where(F.col("fetched_at").between(F.lit(span["lo"]), F.lit(span["hi"])))
    return in_span.join(ids, "fetch_id", "left_semi")


def accepted_results(responses: DataFrame) -> DataFrame:
    """Results of the run day that carry every required key."""
    stamped = with_run_date(responses)
    exploded = explode_results(stamped, keep=("fetch_id", "run_date"))
    r = F.col(_R)
    return exploded.where(in_run_day(r, F.col("run_date")) & has_required_keys(r))


def latest_fetch_only(flat: DataFrame) -> DataFrame:
    """Keep, per run date and property id, the rows of the fetch with the latest start.

    Rows with a NULL id are each their own group, so they never pile into a single task.
    """
    pid_null = F.col("property_id").isNull()
    w = Window.partitionBy(
        "run_date", "property_id",
        F.when(pid_null, F.col("response_id")), F.when(pid_null, F.col("result_index")),
    )
    return (
        flat.withColumn("_latest", F.max("fetch_first_at").over(w))
        .where(F.col("fetch_first_at") == F.col("_latest"))
        .drop("_latest")
    )


def results_with_rejects(responses: DataFrame) -> DataFrame:
    """Every exploded result with the first reason the ingest would drop it (NULL when kept)."""
    stamped = with_run_date(responses)
    exploded = explode_results(stamped, keep=("run_date",))
    return exploded.select(
        "response_id", "result_index", reject_reason(F.col(_R), F.col("run_date")).alias("reason")
    )


def ingest_rejects(responses: DataFrame) -> DataFrame:
    """Results the ingest drops, each with the first reason it fails."""
    return results_with_rejects(responses).where(F.col("reason").isNotNull())


def newest_per_market(responses: DataFrame, k: int = specs.PAGE_SIZE) -> DataFrame:
    """The newest ``k`` results per run date, endpoint and market, with their 1-based rank.

    Order: listing instant descending (unparseable last), property id text, response, position.
    A ``row_number() <= k`` filter lets Catalyst add a partial top-k before the shuffle, so a
    market holding most results sends at most ``k`` rows per task, not all of them.
    """
    stamped = with_run_date(responses)
    exploded = explode_results(stamped, keep=("run_date", "endpoint", "state_code", "city"))
    r = F.col(_R)
    rows = exploded.select(
        "run_date", "endpoint", "state_code", "city", "response_id", "result_index",
        dates.listing_instant(jp.json_string(r, "$.list_date")).alias("_instant"),
        jp.json_string(r, "$.property_id").alias("_pid"),
    )
    w = Window.partitionBy("run_date", "endpoint", "state_code", "city").orderBy(
        F.col("_instant").desc_nulls_last(), F.col("_pid").asc_nulls_last(),
        F.col("response_id").asc(), F.col("result_index").asc(),
    )
    return (
        rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("run_date", "endpoint", "state_code", "city", "response_id", "result_index",
                F.col("rank").cast("int").alias("rank"))
    )
