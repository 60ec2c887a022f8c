"""Staged listings to warehouse-typed rows.

One ``select`` does every cast and date part, so Catalyst collapses it into a single projection
on top of the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.functions import casts, dates


def cast_columns(staged: DataFrame) -> DataFrame:
    """Cast the id to BIGINT and the counts and years to INT, keeping every other column."""
    out = []
    for c in staged.columns:
        if c == "property_id":
            out.append(casts.to_bigint_id(c).alias(c))
        elif c in specs.INTEGER_FIELDS:
            out.append(casts.to_int_truncated(c).alias(c))
        else:
            out.append(F.col(c))
    return staged.select(*out)


def normalize(staged: DataFrame) -> DataFrame:
    """Cast columns and add the listing ``date`` and UTC ``list_time``."""
    return cast_columns(staged).select(
        "*",
        dates.listing_date("list_date").alias("date"),
        dates.listing_time("list_date").alias("list_time"),
    )


def accepted(normalized: DataFrame) -> DataFrame:
    """Rows whose listing date is the run date they were landed under; late rows are left out."""
    return normalized.where(F.col("date") == F.col("run_date"))


def rejected(normalized: DataFrame) -> DataFrame:
    """Late or undated rows, kept aside with the reason they feed nothing."""
    return normalized.where(
        F.col("date").isNull() | (F.col("date") != F.col("run_date"))
    ).withColumn(
        "reason", F.when(F.col("date").isNull(), F.lit("no_listing_date")).otherwise(F.lit("other_day"))
    )


def day_batch(staged: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """The normalised, accepted rows of one run date."""
    d = dates.as_date(run_date)
    return accepted(normalize(staged.where(F.col("run_date") == F.lit(d))))


# DuckDB statements of the same functions over the staged-listing table, used as test oracles.
DUCK_LISTING_DAY = "TRY_CAST(split_part(replace(replace(list_date, 'T', ' '), 'Z', ''), ' ', 1) AS DATE)"
DUCK_UTC_TEXT = (
    "CASE WHEN regexp_full_match(list_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN list_date || 'T00:00:00Z' "
    "WHEN regexp_matches(list_date, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN list_date ELSE list_date || 'Z' END"
)
DUCK_LISTING_TIME = f"strftime(timezone('UTC', TRY_CAST({DUCK_UTC_TEXT} AS TIMESTAMPTZ)), '%H:%M:%S')"
DUCK_BIGINT_ID = "CASE WHEN regexp_full_match(property_id, '[+-]?[0-9]+') THEN TRY_CAST(property_id AS BIGINT) END"


def duck_int(col: str) -> str:
    return f"TRY_CAST(trunc({col}) AS INTEGER)"


CAST_COLUMNS_SQL = f"""
SELECT {DUCK_BIGINT_ID} AS property_id, list_date, list_price, feature, tax_id, photo, line, status, broker,
  {duck_int('year_built')} AS year_built, total_sqft, building_sqft, {duck_int('baths')} AS baths,
  state, county, city, postal_code, {duck_int('stories')} AS stories, {duck_int('beds')} AS beds,
  {duck_int('garage')} AS garage, type, name, run_date
FROM property_staging
"""

CLEAN_TIMESTAMP_TEXT_SQL = """
SELECT DISTINCT list_date, replace(replace(list_date, 'T', ' '), 'Z', '') AS cleaned
FROM property_staging WHERE list_date IS NOT NULL
"""

LISTING_DATE_SQL = f"""
SELECT DISTINCT list_date, {DUCK_LISTING_DAY} AS date FROM property_staging WHERE list_date IS NOT NULL
"""

LISTING_TIME_SQL = f"""
SELECT DISTINCT list_date, {DUCK_LISTING_TIME} AS list_time FROM property_staging WHERE list_date IS NOT NULL
"""

MONTH_START_SQL = f"""
SELECT DISTINCT d AS date, CAST(date_trunc('month', d) AS DATE) AS month
FROM (SELECT {DUCK_LISTING_DAY} AS d FROM property_staging) WHERE d IS NOT NULL
"""

CALENDAR_YEAR_SQL = f"""
SELECT DISTINCT d AS date, CAST(year(d) AS INTEGER) AS year
FROM (SELECT {DUCK_LISTING_DAY} AS d FROM property_staging) WHERE d IS NOT NULL
"""


def duck_day_batch(day: str) -> str:
    """DuckDB rows of one run date whose listing day is that date, normalised."""
    return f"""
SELECT *, {DUCK_LISTING_DAY} AS date, {DUCK_LISTING_TIME} AS list_time,
  {DUCK_BIGINT_ID} AS pid, {duck_int('year_built')} AS year_int, {duck_int('baths')} AS baths_int,
  {duck_int('stories')} AS stories_int, {duck_int('beds')} AS beds_int, {duck_int('garage')} AS garage_int
FROM property_staging
WHERE run_date = DATE '{day}' AND {DUCK_LISTING_DAY} = DATE '{day}'
"""
