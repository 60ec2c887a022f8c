"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A document's terms are its runs of three bytes, hashed into a fixed number of slots, and words that
repeat the word before them. A truncated singular value decomposition of the labelled sample's
weighted term counts gives a small space. The sample's vectors are broadcast, every document is
compared with all of them by exact cosine, block by block, and its nearest neighbours vote with
weights that fall off quickly with distance.

The labelled sample is bounded by `sample_rows`, so the broadcast model has a fixed size; scoring
covers all documents and their whole texts. NULL and empty texts have no terms and get the sample's
share of good documents as their score. Without labels of both kinds every score is that share, or
0.5 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from homefeed.llm.labelled import held_out, labelled_texts
from homefeed.llm.texts import join_bytes, runs_of_texts, word_hashes, words
from homefeed.sources.feed import read_table

SLOTS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 20.0
SAMPLE_ROWS = 6_000
REJECT_BELOW = 0.3
RUN_CHARS = 1 << 19


def term_counts(texts: list[str]) -> np.ndarray:
    """Term counts of each text, one row per text and one column per slot."""
    data, begins = join_bytes(texts)
    wide = data.astype("u4")
    code = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(2654435761)
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(begins, len(data))))
    slot = (code >> np.uint32(20)).astype("i8") % (SLOTS - 1)
    cells = len(texts) * SLOTS
    counts = np.bincount(text[:len(slot)] * SLOTS + slot[:len(text)], minlength=cells).reshape(-1, SLOTS).astype("f4")
    starts, ends = words(data)
    hashed = word_hashes(data, starts, ends)
    owner = np.searchsorted(begins, starts, side="right") - 1
    again = (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])
    counts[:, -1] = 16 * np.bincount(owner[1:][again], minlength=len(texts))
    counts[[not t for t in texts]] = 0
    return counts


@dataclass
class LatentVotes:
    """The fitted space and the labelled vectors in it."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> LatentVotes:
        """Learn the space from labelled term counts, by a randomised decomposition with a fixed seed."""
        prior = float(labels.mean()) if len(labels) else 0.5
        present = (counts > 0).mean(axis=0) if len(counts) else np.zeros(SLOTS)
        weights = np.log((1 + len(counts)) / (1 + len(counts) * present)).astype("f4") + 0.2
        rows = np.sqrt(counts)
        rows *= weights
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        basis = np.random.default_rng(7).standard_normal((SLOTS, DIMENSIONS + 16)).astype("f4")
        for _ in range(4):
            basis = np.linalg.qr(rows.T @ (rows @ basis))[0] if len(rows) else basis
        _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
        projection = (basis @ turned.T)[:, :DIMENSIONS].astype("f4")
        return cls(weights, projection, _unit(rows @ projection), labels.astype("f4"), prior)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of good labels among each row's nearest labelled neighbours."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        alike = _unit(_unit(np.sqrt(counts) * self.weights) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, alike.shape[1])
        near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        cosine = np.take_along_axis(alike, near, axis=1)
        votes = np.exp(SHARPNESS * (cosine - cosine.max(axis=1, keepdims=True)))
        score = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
        return np.where(counts.any(axis=1), score, self.prior)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@F.arrow_udf(BinaryType())
def _packed_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([np.minimum(row, 65535).astype("u2").tobytes() for run in runs_of_texts(batch, RUN_CHARS)
                        for row in term_counts(run)], pa.binary())


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LatentVotes:
    """A model of `quality` from at most `sample_rows` labelled documents outside the held-out fold."""
    sample = labelled_texts(documents, labels, "quality", sample_rows)
    rows = sample.select("doc_id", "label", _packed_counts("text").alias("counts")).toPandas().sort_values(
        ["doc_id", "label"])
    counts = np.frombuffer(b"".join(rows["counts"]), "u2").reshape(-1, SLOTS).astype("f4")
    return LatentVotes.fit(counts, rows["label"].to_numpy())


def quality_score(text: Column, model: LatentVotes) -> Column:
    """The score of a text column, from 0 to 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs = [shared.value.score(term_counts(run)) for run in runs_of_texts(batch, RUN_CHARS)]
            yield pa.array(np.concatenate(runs) if runs else [], pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score.

    Columns: doc_id, held_out, score, predicted (1 where the score is REJECT_BELOW or more).
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))
