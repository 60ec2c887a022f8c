"""Labelled documents for the classifiers: the held-out fold and bounded samples for fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str) -> Column:
    """A document's fold, from a checksum of its id. Fold 0 is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of fitting. A NULL id is."""
    return F.coalesce(fold(doc_id) == 0, F.lit(True))


def labelled_ids(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` labelled ids outside the held-out fold, as `_labelled` and `label` (0 or 1).

    Ids are taken in hash order, so the sample is the same in every run. It is small enough to
    broadcast, which its callers do.
    """
    return (
        labels.where(~held_out("doc_id") & F.col(label).isin(0, 1))
        .select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("label"))
        .groupBy("_labelled").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled").limit(rows)
    )


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and label of at most `rows` labelled ids outside the held-out fold."""
    return documents.select("doc_id", "text").join(
        F.broadcast(labelled_ids(labels, label, rows)), F.col("doc_id") == F.col("_labelled")).drop("_labelled")
