"""The search-document sink.

Documents are stored per collection and per day as Parquet under ``<root>/collection=<c>/day=<d>``.
Publishing a collection's documents for some days is one write job, so each collection gets one
commit; the job overwrites exactly those days, so a re-send replaces what was sent for them, and
Spark's output commit protocol keeps only one attempt of a retried task. Rows stay on the
executors throughout. A live search server can be fed from the same folders, or by replacing
``send`` with a per-partition client.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("collection", "doc_id", "doc")


class DocumentIndex:
    """Collections of JSON documents keyed by ``doc_id``, kept by publish day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def collection_path(self, collection: str) -> str:
        return f"{self.root}/collection={collection}"

    def send_day(self, docs: DataFrame, day: _dt.date, collections: list[str]) -> None:
        """Store one day's documents (collection, doc_id, doc), one commit per collection.

        Each collection's documents for the day replace whatever was sent for that day before;
        a collection with no documents for the day is left empty for it.
        """
        for name in collections:
            rows = docs.where(F.col("collection") == F.lit(name)).select("doc_id", "doc")
            rows.write.mode("overwrite").parquet(f"{self.collection_path(name)}/day={day.isoformat()}")

    def send_all(self, docs: DataFrame, collections: list[str]) -> None:
        """Replace each collection's whole contents (columns collection, doc_id, doc, day)."""
        for name in collections:
            rows = docs.where(F.col("collection") == F.lit(name)).select("doc_id", "doc", "day")
            rows = rows.hint("rebalance", "day")
            rows.write.mode("overwrite").partitionBy("day").parquet(self.collection_path(name))

    def replace_days(self, docs: DataFrame, days: DataFrame, collection: str) -> None:
        """Replace a collection's documents (doc_id, doc, day) of some days in one commit; other days stay.

        `days` has each of those days once. Only a day with rows is replaced, so each also gets a row
        without a document, which readers skip.
        """
        nothing = F.lit(None).cast("string")
        marks = days.select(nothing.alias("doc_id"), nothing.alias("doc"), "day")
        rows = docs.select("doc_id", "doc", "day").unionByName(marks).hint("rebalance", "day")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
            self.collection_path(collection))

    def stored(self) -> DataFrame:
        """Every stored document with its collection and day."""
        return (
            self.spark.read.option("basePath", self.root)
            .schema("doc_id string, doc string, collection string, day date")
            .parquet(self.root).where("doc IS NOT NULL")
        )

    def read(self, day: _dt.date | None = None) -> DataFrame:
        """Stored documents, optionally of one day, as (collection, doc_id, doc)."""
        df = self.stored()
        if day is not None:
            df = df.where(F.col("day") == F.lit(day))
        return df.select(*DOCUMENT_COLUMNS)
