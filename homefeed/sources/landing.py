"""Landing files and the staging table over them.

The landing area is one Parquet dataset partitioned by ``run_date``; the staging table is an
external catalog table over the same folder, so landing a day and staging it are the same data.
Files are always written with the declared schema, never an inferred one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.functions import dates
from homefeed.sources.warehouse import coerce_column, ddl_columns, session_conf


def declared_listing_rows(rows: DataFrame) -> DataFrame:
    """The 22 listing columns in declared order and types."""
    return rows.select(*[coerce_column(rows, f.name, f.dataType) for f in specs.LISTING_SCHEMA.fields])


class Landing:
    """Day-partitioned landing files plus the staging table that exposes them."""

    def __init__(self, spark: SparkSession, root: str, table: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table or f"`homefeed_staging_{uuid.uuid4().hex[:10]}`.`property`"

    def day_path(self, day: _dt.date | str) -> str:
        return f"{self.root}/run_date={dates.as_date(day).isoformat()}"

    def write_day(self, rows: DataFrame, day: _dt.date | str) -> str:
        """Write one run date's rows as that day's files, replacing earlier files of the day."""
        path = self.day_path(day)
        declared_listing_rows(rows).write.mode("overwrite").parquet(path)
        return path

    def write_days(self, rows: DataFrame) -> None:
        """Write rows of many run dates at once, replacing only the days present."""
        out = rows.select(*[coerce_column(rows, f.name, f.dataType) for f in specs.STAGING_SCHEMA.fields])
        out = out.hint("rebalance", "run_date")
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            out.write.mode("overwrite").partitionBy("run_date").parquet(self.root)

    def read_day_files(self, day: _dt.date | str) -> DataFrame:
        """Read a day's files back by path, with the declared schema and its run date."""
        d = dates.as_date(day)
        return (
            self.spark.read.schema(specs.LISTING_SCHEMA).parquet(self.day_path(d))
            .withColumn("run_date", F.lit(d))
        )

    def create_table(self) -> None:
        """Create the staging database and the external, day-partitioned table if absent."""
        db = self.table.split(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} "
            f"({ddl_columns(specs.LISTING_SCHEMA)}, run_date date) "
            f"USING parquet PARTITIONED BY (run_date) LOCATION '{self.root}'"
        )

    def register_day(self, day: _dt.date | str) -> None:
        """Make a landed day visible in the staging table and drop cached file listings."""
        d = dates.as_date(day)
        self.spark.sql(
            f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION (run_date = DATE'{d.isoformat()}') "
            f"LOCATION '{self.day_path(d)}'"
        )
        self.spark.sql(f"REFRESH TABLE {self.table}")

    def register_all(self) -> None:
        """Register every landed day folder as a partition."""
        self.spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {self.table}")

    def load_day(self, rows: DataFrame, day: _dt.date | str) -> None:
        """Land a day and register it: a re-load replaces that day only."""
        self.create_table()
        self.write_day(rows, day)
        self.register_day(day)

    def scan(self) -> DataFrame:
        return self.spark.table(self.table).select(*specs.STAGING_COLUMNS)

    def day_scan(self, day: _dt.date | str) -> DataFrame:
        return day_scan(self.scan(), day)

    def range_scan(self, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
        return range_scan(self.scan(), start, end)


def day_scan(staged: DataFrame, day: _dt.date | str) -> DataFrame:
    """Exactly one run date's staged rows (a partition filter on a partitioned table)."""
    return staged.where(F.col("run_date") == F.lit(dates.as_date(day)))


def range_scan(staged: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Staged rows of run dates from ``start`` to ``end`` inclusive."""
    s, e = dates.as_date(start), dates.as_date(end)
    return staged.where((F.col("run_date") >= F.lit(s)) & (F.col("run_date") <= F.lit(e)))


# DuckDB statements of the scans, used as test oracles.
STAGING_DAY_SCAN_SQL = "SELECT * FROM property_staging WHERE run_date = DATE '2024-03-15'"
STAGING_RANGE_SCAN_SQL = (
    "SELECT * FROM property_staging WHERE run_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'"
)
LANDING_WRITE_SQL = "SELECT * FROM property_staging WHERE run_date = DATE '2024-03-07'"
STAGING_LOAD_SQL = "SELECT * FROM property_staging WHERE run_date IN (DATE '2024-03-03', DATE '2024-03-04')"
