"""Named jobs over a folder of project tables.

Each job takes a session and a folder holding the tables as ``<name>.parquet`` (the feed archive
``api_responses``, ``markets``, the staged listings ``property_staging`` and a warehouse snapshot)
and returns a DataFrame. Jobs that write — landing files, the staging table, warehouse tables,
documents — do so into a fresh folder under the session's checkpoint location, after seeding a
private warehouse from the snapshot; the snapshot itself is only read. Default parameters pick a
day of the bundled example month; every job accepts its parameters as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.functions import dates, json_paths as jp
from homefeed.functions.documents import json_document
from homefeed.operators import approx, comparables, dimensions, facts, feed, history, joins, normalize, publish, reports
from homefeed.plans import daily, ingest, publish as publish_plan, repairs, transform
from homefeed.session import scratch_root
from homefeed.sources.feed import read_table, request_grid as grid
from homefeed.sources.index import DocumentIndex
from homefeed.sources.landing import Landing, day_scan, range_scan
from homefeed.sources.warehouse import Warehouse
from homefeed.streaming import counts as stream_counts, ingest as stream_ingest, load as stream_load

WAREHOUSE_TABLES = (*[d.name for d in specs.DIMENSIONS], specs.FACT_TABLE)


class Workspace:
    """A job's private folders: landing, warehouse, document index and rejects."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_root(spark)
        self.landing = Landing(spark, f"{self.root}/landing/property")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self.index = DocumentIndex(spark, f"{self.root}/index")

    def rejects(self, what: str) -> str:
        return f"{self.root}/rejects/{what}"

    def seed(self, tables_dir: str, names=WAREHOUSE_TABLES) -> Warehouse:
        """Create the private warehouse and load the snapshot's tables into it."""
        return self.warehouse.seed({n: read_table(self.spark, tables_dir, n) for n in names})


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {d.name: _t(spark, tables_dir, d.name).select(*d.columns) for d in specs.DIMENSIONS}


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, specs.FACT_TABLE).select(*specs.FACT_COLUMNS)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "property_staging").select(*specs.STAGING_COLUMNS)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {**_dims(spark, tables_dir), specs.FACT_TABLE: _fact(spark, tables_dir)}


# ---- Ingest and landing -------------------------------------------------------------------------

def ingest_day(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-10") -> DataFrame:
    """Flatten one run date's archived responses, land and stage the day, quarantine rejects."""
    ws = Workspace(spark)
    return ingest.ingest_day(_t(spark, tables_dir, "api_responses"), ws.landing, run_date,
                             rejects_path=ws.rejects("ingest"))


def rebuild_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole landing area from the archive, every run date in one pass."""
    ws = Workspace(spark)
    return ingest.rebuild_landing(_t(spark, tables_dir, "api_responses"), ws.landing)


def landing_write(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-07") -> DataFrame:
    """Write one run date's staged rows as that day's landing files and read them back."""
    ws = Workspace(spark)
    rows = day_scan(_staged(spark, tables_dir), run_date)
    ws.landing.write_day(rows, run_date)
    return ws.landing.read_day_files(run_date)


def staging_load(spark: SparkSession, tables_dir: str,
                 days: tuple[str, ...] = ("2024-03-03", "2024-03-04", "2024-03-03")) -> DataFrame:
    """Land and register days one after another; a re-loaded day replaces only itself."""
    ws = Workspace(spark)
    staged = _staged(spark, tables_dir)
    for d in days:
        ws.landing.load_day(day_scan(staged, d), d)
    return ws.landing.scan()


def staging_day_scan(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-15") -> DataFrame:
    """Exactly one run date's staged listings."""
    return day_scan(_staged(spark, tables_dir), run_date)


def staging_range_scan(spark: SparkSession, tables_dir: str, start: str = "2024-03-08",
                       end: str = "2024-03-14") -> DataFrame:
    """The staged listings of an inclusive range of run dates."""
    return range_scan(_staged(spark, tables_dir), start, end)


# ---- Warehouse loads ----------------------------------------------------------------------------

def transform_day(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Load one staged day into a copy of the warehouse; the day's facts as stored."""
    ws = Workspace(spark)
    wh = ws.seed(tables_dir)
    stored, _ = transform.transform_day(wh, _staged(spark, tables_dir), run_date,
                                        rejects_path=ws.rejects("transform"))
    return stored


def backfill(spark: SparkSession, tables_dir: str, start: str = "2024-03-01", end: str = "2024-03-31") -> DataFrame:
    """Load a range of staged days as day-by-day loads would; the range's facts."""
    ws = Workspace(spark)
    return transform.backfill(ws.seed(tables_dir), _staged(spark, tables_dir), start, end)


def rebuild_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a lost warehouse again from nothing but the archived full fetches; all its facts."""
    ws = Workspace(spark)
    staged = ingest.rebuild_landing(_t(spark, tables_dir, "feed_archive"), ws.landing)
    return transform.rebuild_warehouse(ws.warehouse, staged)


def daily_load(spark: SparkSession, tables_dir: str, run_date: str | None = "2024-03-10") -> DataFrame:
    """Ingest, stage, load and publish one day; row counts per target."""
    ws = Workspace(spark)
    return daily.daily_load(spark, _t(spark, tables_dir, "api_responses"), ws.landing,
                            ws.seed(tables_dir), ws.index, run_date)


def replay_day(spark: SparkSession, tables_dir: str, run_date: str = "2024-02-27", force: bool = False) -> DataFrame:
    """Re-run a loaded day from archived responses unless that would shrink it."""
    ws = Workspace(spark)
    return daily.replay_day(spark, _t(spark, tables_dir, "api_responses"), ws.landing,
                            ws.seed(tables_dir), run_date, force)


def incremental_dimension(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Add one day's unseen members to all five dimensions; the new members."""
    ws = Workspace(spark)
    wh = ws.seed(tables_dir, names=[d.name for d in specs.DIMENSIONS])
    d = dates.as_date(run_date)
    deltas = transform.add_day_members(wh, normalize.day_batch(_staged(spark, tables_dir), d), d)
    out = None
    for spec in specs.DIMENSIONS:
        delta, _ = deltas[spec.name]
        part = delta.select(
            F.lit(spec.name).alias("dimension"), F.col(spec.sk_col).alias("sk"),
            dimensions.member_text(spec).alias("member"), F.lit(d).alias("insert_date"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _one_dimension(spark: SparkSession, tables_dir: str, spec: specs.DimensionSpec, run_date: str) -> DataFrame:
    ws = Workspace(spark)
    wh = ws.seed(tables_dir, names=[spec.name])
    d = dates.as_date(run_date)
    delta, n = dimensions.day_delta(normalize.day_batch(_staged(spark, tables_dir), d), wh.table(spec.name), spec, d)
    if n:
        wh.append(delta, spec.name)
    return delta


def dim_date(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Add the day's listing dates missing from the date dimension."""
    return _one_dimension(spark, tables_dir, specs.DIM_DATE, run_date)


def dim_broker(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Add the day's broker names missing from the broker dimension."""
    return _one_dimension(spark, tables_dir, specs.DIM_BROKER, run_date)


def dim_type(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Add the day's property types missing from the type dimension."""
    return _one_dimension(spark, tables_dir, specs.DIM_TYPE, run_date)


def dim_year_built(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Add the day's construction years missing from the year dimension."""
    return _one_dimension(spark, tables_dir, specs.DIM_YEAR_BUILT, run_date)


def dim_location(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Add the day's complete locations missing from the location dimension."""
    return _one_dimension(spark, tables_dir, specs.DIM_LOCATION, run_date)


def fact_listing(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """One day's facts keyed against the dimensions as the day's new members extend them.

    Nothing is written: each dimension is the snapshot plus its checkpointed delta for the day.
    """
    d = dates.as_date(run_date)
    batch = normalize.day_batch(_staged(spark, tables_dir), d)
    dims = {}
    for name, dim in _dims(spark, tables_dir).items():
        delta, n = dimensions.day_delta(batch, dim, specs.DIMENSIONS_BY_NAME[name], d)
        dims[name] = dim.unionByName(delta) if n else dim
    return facts.fact_rows(batch, dims)


def fact_projection(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """One day's facts keyed against the dimensions exactly as given (no new members)."""
    batch = normalize.day_batch(_staged(spark, tables_dir), run_date)
    return facts.fact_rows(batch, _dims(spark, tables_dir))


def large_delta_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keys 1..n for every order key, numbered across range partitions."""
    keys = _t(spark, tables_dir, "orders").select("o_orderkey")
    return dimensions.range_keys(keys, ["o_orderkey"], 0, "sk").select("o_orderkey", "sk")


# ---- Publishing ---------------------------------------------------------------------------------

def publish_delta(spark: SparkSession, tables_dir: str, run_date: str = "2024-02-20") -> DataFrame:
    """Send one day's new rows of all six tables to the document index; the stored documents."""
    ws = Workspace(spark)
    return publish_plan.publish_delta(_tables(spark, tables_dir), ws.index, run_date)


def full_reindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send every row of all six tables, replacing each collection; the stored documents."""
    ws = Workspace(spark)
    return publish_plan.full_reindex(_tables(spark, tables_dir), ws.index)


def daily_delta(spark: SparkSession, tables_dir: str, table: str = specs.FACT_TABLE,
                day: str = "2024-01-18") -> DataFrame:
    """One day's rows of a warehouse table."""
    delta_col = dict(specs.PUBLISHED_TABLES)[table]
    rows = _t(spark, tables_dir, table).select(*[f.name for f in specs.TABLE_SCHEMAS[table].fields])
    return publish.daily_delta(rows, delta_col, day)


def document_ids(spark: SparkSession, tables_dir: str, day: str = "2024-01-18") -> DataFrame:
    """Stable document ids for one day's fact rows."""
    return publish.document_ids(publish.daily_delta(_fact(spark, tables_dir), "insert_date", day))


def json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location member as a JSON document."""
    loc = _t(spark, tables_dir, "dim_location").select(*specs.DIM_LOCATION.columns)
    return loc.select("sk_location", json_document(specs.DIM_LOCATION.columns).alias("doc"))


# ---- Feed operators -----------------------------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "api_responses")


def response_status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose body reports status 200."""
    return feed.status_ok(_responses(spark, tables_dir)).select("response_id", "fetch_id", "body")


def explode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing result, with its position and JSON text."""
    ex = feed.explode_results(_responses(spark, tables_dir))
    return ex.select("response_id", "result_index", F.to_json(F.col(feed._R)).alias("result"))


def listing_day_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results whose list_date text contains their response's run date."""
    ex = feed.explode_results(feed.with_run_date(_responses(spark, tables_dir)), keep=("run_date",))
    return ex.where(feed.in_run_day(F.col(feed._R), F.col("run_date"))).select("response_id", "result_index", "run_date")


def required_path_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that carry the three required keys (explicit nulls allowed)."""
    ex = feed.explode_results(_responses(spark, tables_dir))
    return ex.where(feed.has_required_keys(F.col(feed._R))).select("response_id", "result_index")


def flatten_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result projected into the 22 flat listing columns."""
    return feed.flatten(feed.explode_results(_responses(spark, tables_dir)))


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale and rent results of all markets together, repeats kept."""
    ex = feed.explode_results(_responses(spark, tables_dir), keep=("endpoint", "state_code", "city"))
    return ex.select("response_id", "result_index", "endpoint", "state_code", "city",
                     jp.json_string(F.col(feed._R), "$.property_id").alias("property_id"))


def json_path_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first branding name of each result."""
    ex = feed.explode_results(_responses(spark, tables_dir))
    return ex.select("response_id", "result_index", jp.json_text(F.col(feed._R), "$.branding[0].name").alias("broker"))


def feature_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result's tags as a string array, unchanged."""
    ex = feed.explode_results(_responses(spark, tables_dir))
    return ex.select("response_id", "result_index", jp.json_string_array(F.col(feed._R), "$.tags").alias("feature"))


def newest_per_market(spark: SparkSession, tables_dir: str, k: int = specs.PAGE_SIZE) -> DataFrame:
    """The newest k results per run date, endpoint and market."""
    return feed.newest_per_market(_responses(spark, tables_dir), k)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results the ingest drops, with the first reason, also written beside the landing."""
    ws = Workspace(spark)
    rejects = feed.ingest_rejects(_responses(spark, tables_dir))
    path = ws.rejects("ingest")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot be flattened, with the reason."""
    return feed.validate_responses(_responses(spark, tables_dir))


def fetch_saturation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that filled their page while still inside the run date."""
    return reports.fetch_saturation_check(_responses(spark, tables_dir))


def run_date_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run date each response belongs to."""
    return _responses(spark, tables_dir).select("response_id", dates.run_date_stamp("fetched_at").alias("run_date"))


def request_grid(spark: SparkSession, tables_dir: str, pages: int = 1) -> DataFrame:
    """The requests of one run: endpoints by active markets by pages."""
    return grid(_t(spark, tables_dir, "markets"), pages)


# ---- Staged-listing functions -------------------------------------------------------------------

def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged listings cast to warehouse types."""
    return normalize.cast_columns(_staged(spark, tables_dir))


def _list_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).select("list_date").where(F.col("list_date").isNotNull()).distinct()


def clean_timestamp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct list_date with every T turned into a space and every Z removed."""
    return _list_dates(spark, tables_dir).select("list_date", dates.clean_timestamp_text("list_date").alias("cleaned"))


def listing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date of each distinct list_date."""
    return _list_dates(spark, tables_dir).select("list_date", dates.listing_date("list_date").alias("date"))


def listing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC time of day of each distinct list_date."""
    return _list_dates(spark, tables_dir).select("list_date", dates.listing_time("list_date").alias("list_time"))


def _listing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _list_dates(spark, tables_dir).select(dates.listing_date("list_date").alias("date"))
        .where(F.col("date").isNotNull()).distinct()
    )


def month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first day of the month of each listing date."""
    return _listing_days(spark, tables_dir).select("date", dates.month_start("date").alias("month"))


def calendar_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar year of each listing date."""
    return _listing_days(spark, tables_dir).select("date", dates.calendar_year("date").alias("year"))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete four-part location keys of every staged row."""
    return dimensions.drop_null_keys(_staged(spark, tables_dir), specs.DIM_LOCATION.key_cols)


def distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct location keys of all staged rows, NULL parts included."""
    return dimensions.distinct_members(_staged(spark, tables_dir), specs.DIM_LOCATION)


def lookup_single_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with its broker key."""
    rows = _staged(spark, tables_dir).select("property_id", "list_date", "broker", "run_date")
    out = joins.lookup_key(rows, _t(spark, tables_dir, "dim_broker"), ["broker"], "sk_broker")
    return out.select("property_id", "list_date", "broker", "run_date", "sk_broker")


def lookup_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with its location key."""
    keys = list(specs.DIM_LOCATION.key_cols)
    rows = _staged(spark, tables_dir).select("property_id", "list_date", *keys, "run_date")
    out = joins.lookup_key(rows, _t(spark, tables_dir, "dim_location"), keys, "sk_location")
    return out.select("property_id", "list_date", *keys, "run_date", "sk_location")


def key_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest surrogate key of each dimension."""
    return reports.key_offsets(_dims(spark, tables_dir))


def new_member_count(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """How many members one staged day would add to each dimension."""
    batch = normalize.day_batch(_staged(spark, tables_dir), run_date)
    dims = _dims(spark, tables_dir)
    out = None
    for spec in specs.DIMENSIONS:
        fresh = dimensions.new_members(dimensions.batch_keys(batch, spec), dims[spec.name], spec)
        part = fresh.agg(F.count(F.lit(1)).alias("new_members")).select(
            F.lit(spec.name).alias("dimension"), "new_members")
        out = part if out is None else out.unionByName(part)
    return out


def new_members(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-05") -> DataFrame:
    """Brokers of a staged day that the broker dimension does not hold yet."""
    rows = day_scan(_staged(spark, tables_dir), run_date)
    return dimensions.new_members(dimensions.batch_keys(rows, specs.DIM_BROKER),
                                  _t(spark, tables_dir, "dim_broker"), specs.DIM_BROKER)


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staged broker names numbered after the broker dimension's largest key."""
    keys = dimensions.batch_keys(_staged(spark, tables_dir), specs.DIM_BROKER)
    offset = dimensions.max_key(_t(spark, tables_dir, "dim_broker"), specs.DIM_BROKER)
    return dimensions.surrogate_keys(keys, ["broker"], offset, "sk")


def order_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker dimension in surrogate-key order."""
    return _t(spark, tables_dir, "dim_broker").select(*specs.DIM_BROKER.columns).orderBy("sk_broker")


def warehouse_scan(spark: SparkSession, tables_dir: str, table: str = "dim_location") -> DataFrame:
    """A warehouse table's current contents with its declared columns."""
    return _t(spark, tables_dir, table).select(*[f.name for f in specs.TABLE_SCHEMAS[table].fields])


# ---- Checks and reports -------------------------------------------------------------------------

def landing_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared staging columns against the landed data's types."""
    return reports.landing_schema_check(_t(spark, tables_dir, "property_staging"))


def late_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose listing day is not their run date, by run date and lag."""
    return reports.late_listing_report(_staged(spark, tables_dir))


def duplicate_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property ids landed more than once on a run date."""
    return reports.duplicate_listing_report(_staged(spark, tables_dir))


def dimension_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key uniqueness and density of each dimension."""
    return reports.dimension_integrity_check(_dims(spark, tables_dir))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no dimension member, per foreign key."""
    return reports.orphan_fact_keys(_fact(spark, tables_dir), _dims(spark, tables_dir))


def fact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats among each day's facts."""
    return reports.fact_duplicate_report(_fact(spark, tables_dir))


def star_listing_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to their dimension members."""
    return reports.star_listing_view(_fact(spark, tables_dir), _dims(spark, tables_dir))


def listings_per_day_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded listings per day, location and status."""
    return reports.listings_per_day_market(_fact(spark, tables_dir), _dims(spark, tables_dir)["dim_location"])


def broker_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker's share of all loaded listings."""
    return reports.broker_share(_fact(spark, tables_dir), _dims(spark, tables_dir)["dim_broker"])


def price_per_sqft_by_location_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average asking price per square foot of sale listings by city and month."""
    d = _dims(spark, tables_dir)
    return reports.price_per_sqft_by_location_month(_fact(spark, tables_dir), d["dim_location"], d["dim_date"])


def new_members_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New dimension members per dimension and first-seen day."""
    return reports.new_members_per_day(_dims(spark, tables_dir))


def property_relistings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties staged again after they were loaded."""
    return reports.property_relistings(_staged(spark, tables_dir), _fact(spark, tables_dir))


def feature_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded listings per feature tag."""
    return reports.feature_tag_counts(_fact(spark, tables_dir))


def approx_distinct_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct property ids per run date."""
    return approx.approx_distinct_properties(_staged(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile sale price per city."""
    return approx.approx_price_quantiles(_staged(spark, tables_dir))


def approx_top_brokers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brokers with the largest shares of landed listings."""
    return approx.approx_top_brokers(_staged(spark, tables_dir))


def fetch_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the feed was asked, returned and gave per run date and market."""
    return reports.fetch_coverage_report(_t(spark, tables_dir, "feed_archive"), _t(spark, tables_dir, "markets"))


# ---- Listings over time -------------------------------------------------------------------------

def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct price of each property in the order first seen."""
    return history.price_history(_fact(spark, tables_dir), _staged(spark, tables_dir))


def listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each listing's status and price changed between fetches."""
    return history.listing_versions(_t(spark, tables_dir, "feed_archive"))


def days_on_market(spark: SparkSession, tables_dir: str, days: int = 21) -> DataFrame:
    """How long listings stayed in the feed before they sold or vanished, per market and month."""
    return history.days_on_market(_t(spark, tables_dir, "feed_history"), days)


def price_cut_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listings were reduced and by how much, per market and week."""
    return history.price_cuts(_t(spark, tables_dir, "feed_history"))


def stale_listing_report(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Properties loaded as for sale that the feed has not returned for some days."""
    return history.stale_listings(_fact(spark, tables_dir), _t(spark, tables_dir, "feed_archive"), days)


def same_home_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property ids grouped by the home they stand for."""
    return history.same_homes(history.home_records(
        _staged(spark, tables_dir), _fact(spark, tables_dir), _t(spark, tables_dir, "dim_location"),
        _t(spark, tables_dir, "feed_archive")))


def comparable_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale listings priced against the listings nearest in size of their city and type."""
    return comparables.comparable_listings(comparables.sale_offers(
        _fact(spark, tables_dir), _t(spark, tables_dir, "dim_location"), _t(spark, tables_dir, "dim_type")))


def rental_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A year's rent over the sale price, per city, type and number of beds."""
    return comparables.rental_yields(
        _fact(spark, tables_dir), _t(spark, tables_dir, "dim_location"), _t(spark, tables_dir, "dim_type"))


# ---- Repairs ------------------------------------------------------------------------------------

def load_missed_listings(spark: SparkSession, tables_dir: str, start: str = "2024-03-01",
                         end: str = "2024-03-31") -> DataFrame:
    """After a backfill, load what the feed first returned once its day had been loaded; the added facts."""
    ws = Workspace(spark)
    wh = ws.seed(tables_dir)
    transform.load_range(wh, _staged(spark, tables_dir), start, end)
    return repairs.load_missed_listings(wh, _t(spark, tables_dir, "feed_archive"), ws.index)


def repair_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undo the loads of a copy of the fact table that ran more than once; all facts that stay."""
    ws = Workspace(spark)
    return repairs.repair_double_loads(ws.seed(tables_dir, names=[specs.FACT_TABLE]), ws.index)


def merge_members(spark: SparkSession, tables_dir: str, start: str = "2024-03-01", end: str = "2024-03-31") -> DataFrame:
    """After a backfill, merge dimension members that differ only by case or spaces; all facts."""
    ws = Workspace(spark)
    wh = ws.seed(tables_dir)
    transform.load_range(wh, _staged(spark, tables_dir), start, end)
    return repairs.merge_members(wh, ws.index)


def refresh_documents(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Publish all facts, then bring their documents up to date with the feed; the documents left."""
    ws = Workspace(spark)
    ws.index.send_all(publish.fact_documents(_fact(spark, tables_dir)), [specs.FACT_TABLE])
    return repairs.refresh_documents(ws.index, _t(spark, tables_dir, "feed_archive"), days)


# ---- Streams ------------------------------------------------------------------------------------

def stream_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archive as a stream, keeping the landing area current; the drained landing."""
    ws = Workspace(spark)
    return stream_ingest.run_response_stream(spark, tables_dir, "api_responses", ws.root, ws.landing)


def stream_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staged listings as a stream of days; the facts once drained."""
    ws = Workspace(spark)
    wh = ws.seed(tables_dir)
    return stream_load.run_landing_stream(spark, tables_dir, "property_staging", ws.root, wh)


def stream_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running listing counts per run date and status; the counts once drained."""
    ws = Workspace(spark)
    return stream_counts.run_count_stream(spark, tables_dir, "property_staging", ws.root)

