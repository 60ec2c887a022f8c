"""The star-schema warehouse as Parquet catalog tables.

Dimensions are plain tables; the fact table is partitioned by ``insert_date`` so a day can be
replaced in place and day scans prune to one folder. Every write is coerced to the declared
types by column name, never by position.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homefeed import specs
from homefeed.functions import dates
from homefeed.session import stored

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def ddl_columns(schema: T.StructType, skip: Iterable[str] = ()) -> str:
    skip = set(skip)
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def coerce_column(df: DataFrame, name: str, target: T.DataType):
    """A column cast to a declared type; a value that does not fit gives NULL.

    A fractional number goes into an integer column only when it is whole.
    """
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    src = df.schema[name].dataType
    c = F.col(name)
    if isinstance(target, _INTEGRAL) and isinstance(src, _FRACTIONAL):
        return F.when(c == F.floor(c), c.try_cast(target)).alias(name)
    if src == target:
        return c.alias(name)
    return c.try_cast(target).alias(name)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of one write."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


class Warehouse:
    """Five dimensions and the fact table in one database rooted at a folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"homefeed_{uuid.uuid4().hex[:10]}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> Warehouse:
        """Create the database and all six tables if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        for spec in specs.DIMENSIONS:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({ddl_columns(spec.schema)}) "
                f"USING parquet LOCATION '{self.root}/{spec.name}'"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(specs.FACT_TABLE)} "
            f"({ddl_columns(specs.FACT_SCHEMA, skip=['insert_date'])}, insert_date date) "
            f"USING parquet PARTITIONED BY (insert_date) LOCATION '{self.root}/{specs.FACT_TABLE}'"
        )
        return self

    def table(self, name: str) -> DataFrame:
        """A table's current contents with its declared columns in declared order."""
        df = self.spark.table(self.name(name))
        return df.select(*[f.name for f in specs.TABLE_SCHEMAS[name].fields])

    def dimensions(self) -> dict[str, DataFrame]:
        return {spec.name: self.table(spec.name) for spec in specs.DIMENSIONS}

    def coerced(self, df: DataFrame, name: str) -> DataFrame:
        """Rows matched to a table's columns by name and cast to its stored types."""
        stored = self.spark.table(self.name(name)).schema
        return df.select(*[coerce_column(df, f.name, f.dataType) for f in stored.fields])

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows, matching columns by name and coercing them to the declared types.

        Rows for the day-partitioned fact table are rebalanced on the day first, so AQE writes
        files of the advisory size per day and splits a day that holds most of the rows.
        """
        rows = self.coerced(df, name)
        if name == specs.FACT_TABLE:
            rows = rows.hint("rebalance", "insert_date")
        rows.write.insertInto(self.name(name))

    def replace_fact_day(self, facts: DataFrame, day: _dt.date | str) -> None:
        """Replace one day's fact partition (an empty input leaves the day empty)."""
        d = dates.as_date(day)
        view = f"_facts_{uuid.uuid4().hex[:10]}"
        rows = self.coerced(facts.where(F.col("insert_date") == F.lit(d)), specs.FACT_TABLE)
        rows.drop("insert_date").createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(specs.FACT_TABLE)} "
                f"PARTITION (insert_date = DATE'{d.isoformat()}') SELECT * FROM `{view}`"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_fact_days(self, facts: DataFrame) -> None:
        """Replace the fact partition of every day present in ``facts``; other days stay."""
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows = self.coerced(facts, specs.FACT_TABLE).hint("rebalance", "insert_date")
            rows.write.insertInto(self.name(specs.FACT_TABLE), overwrite=True)

    def rewrite_fact_days(self, facts: DataFrame) -> None:
        """Replace the fact partition of every day present in ``facts``, which come from the table itself.

        As they are read day by day, they are written without a shuffle. Spark moves the new files into place
        only once all are written, so no copy on the side is needed.
        """
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self.coerced(facts, specs.FACT_TABLE).write.insertInto(self.name(specs.FACT_TABLE), overwrite=True)

    def forget_members(self, day: _dt.date | str, first_keys: dict[str, int]) -> None:
        """Take back dimension members first seen on a day or later whose keys are above `first_keys`.

        Facts that use them must be loaded again.
        """
        for spec in specs.DIMENSIONS:
            seen = F.col("date" if spec.name == "dim_date" else "insert_date")
            old = self.table(spec.name).where((seen < F.lit(dates.as_date(day))) | (F.col(spec.sk_col) <= first_keys[spec.name]))
            self.replace_dimension(old, spec)

    def replace_dimension(self, members: DataFrame, spec: specs.DimensionSpec) -> None:
        """Replace a dimension's members, which may come from the table itself and so are stored first."""
        self.coerced(stored(members), spec.name).write.insertInto(self.name(spec.name), overwrite=True)

    def fact_days(self) -> list[_dt.date]:
        """Days that have a fact partition, read from the catalog rather than the data."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name(specs.FACT_TABLE)}").collect():
            out.append(_dt.date.fromisoformat(row[0].split("=", 1)[1]))
        return sorted(out)

    def seed(self, tables: dict[str, DataFrame]) -> Warehouse:
        """Create the tables and load a snapshot of them (dimensions first, then facts)."""
        self.create()
        for spec in specs.DIMENSIONS:
            if spec.name in tables:
                self.append(tables[spec.name], spec.name)
        if specs.FACT_TABLE in tables:
            self.append(tables[specs.FACT_TABLE], specs.FACT_TABLE)
        return self
