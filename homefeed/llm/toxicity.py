"""Toxicity scores from class-conditional Kneser-Ney models.

Both models read words as bytes and predict each byte from the six before it, so they know stems and
spellings and not just whole words. Where a class has not seen a run of bytes it backs off to shared
lower-order counts gathered over all documents, where common endings and rare names weigh the same
for both classes. A word's evidence is the toxic log-likelihood less the ordinary one, per byte; a
document is judged by its strongest words and by its mean, and a logistic fit on labelled documents
that the counts have not seen turns these into a score.

Every distinct run has counts of its own, gathered in Spark over the whole corpus. Class counts come from
a sample of at most `sample_rows` labelled documents. A run that neither class has seen gives the evidence
of its context alone, because the shared counts weigh the same on both sides. So only the runs of labelled
documents, with the shared counts of their endings, are brought to the driver and broadcast, which
`sample_rows` bounds at every corpus size.

NULL and empty texts carry no evidence; they get the score that the fit gives to none. Without labels
of both kinds every score is the share of toxic labels, or 0 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.llm.labelled import fold, held_out, labelled_ids, labelled_texts
from homefeed.llm.texts import SPACE, join_bytes, runs_of_texts, words
from homefeed.session import checkpointed
from homefeed.sources.feed import read_table

ORDER = 7
DISCOUNT = 0.75
STRONGEST = 4
SAMPLE_ROWS = 50_000
CHECKED_FOLD = 4
REJECT_FROM = 0.5
RUN_CHARS = 1 << 19
COUNTS = "code bigint, toxic bigint, ordinary bigint"
_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32
_LOWER[SPACE] = 32


def byte_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of each word's runs of ORDER bytes, and where words start and end.

    A word reads as a space, its bytes and a space; before the first space a run holds zeros.
    """
    low = _LOWER[data].astype("i8")
    starts, ends = words(data)
    space = low == 32
    code, open_word = low.copy(), np.ones(len(low), bool)
    for k in range(1, ORDER):
        # A run reaches back over a byte only while the bytes after it are inside the word.
        open_word[k:] &= ~space[1:len(low) - k + 1] if k > 1 else True
        open_word[:k] = False
        code[k:] |= np.where(open_word[k:], low[:-k], 0) << (8 * k)
    return code, starts, ends


class RunTable:
    """A number for each of many codes, found by the whole code.

    Codes are kept in the order of a one-to-one hash, whose leading bits tell where to start looking.
    """

    def __init__(self, code: np.ndarray, value: np.ndarray):
        hashed = self._hashed(code)
        order = np.argsort(hashed)
        bits = len(code).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashed[order], np.arange(1 << bits, dtype="u8") << self.shift).astype("u4")
        # The last place stops every search and holds no code.
        self.hashes = np.append(hashed[order], np.uint64(2**64 - 1))
        self.values = np.append(value[order], 0).astype("f4")

    @staticmethod
    def _hashed(code: np.ndarray) -> np.ndarray:
        return code.astype("u8") * np.uint64(0x9E3779B97F4A7C15)

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each code, 0 where it has none, and whether it has one."""
        hashed = self._hashed(code)
        at = self.first[hashed >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < hashed)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashed[behind]]
        known = (self.hashes[at] == hashed) & (at < len(self.hashes) - 1)
        return np.where(known, self.values[at], np.float32(0)), known


def shared_counts(runs: DataFrame) -> Iterator[pa.Table]:
    """What all distinct runs say about the endings of labelled ones, from the longest endings to single bytes.

    `runs` has code and labelled. Each table has an ending's code, seen (distinct bytes before it), and, of all
    endings with the same bytes before the last, total (the sum of seen) and kinds (their number).
    """
    alike = Window.partitionBy(F.shiftright("code", 8))
    for order in range(ORDER - 1, 0, -1):
        ending = F.col("code").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("code")
        runs = checkpointed(runs.groupBy(ending).agg(F.count("*").alias("seen"), F.max("labelled").alias("labelled")))
        yield runs.select("*", F.sum("seen").over(alike).alias("total"), F.count("*").over(alike).alias("kinds")).where(
            "labelled").drop("labelled").orderBy("code").toArrow()


def backoff(wanted: np.ndarray, levels: list[pa.Table]) -> np.ndarray:
    """P(last byte | the bytes before it) of the wanted runs, from `shared_counts`."""
    chance, shorter = np.full(1, 1 / 256), np.zeros(1, "i8")
    for order, level in enumerate(reversed(levels), 1):
        grams, seen, total, kinds = (level[c].to_numpy() for c in ("code", "seen", "total", "kinds"))
        below = chance[np.searchsorted(shorter, grams & ((1 << 8 * (order - 1)) - 1))]
        chance = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds * below) / total
        shorter = grams
    return chance[np.searchsorted(shorter, wanted & ((1 << 8 * (ORDER - 1)) - 1))]


@dataclass
class ToxicityModel:
    """Evidence per run of bytes, per context for runs not seen, and the fit that reads them."""

    seen: RunTable
    unseen: RunTable
    fitted: np.ndarray
    shared: Broadcast | None = None

    @classmethod
    def of_counts(cls, code: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, shared: np.ndarray) -> ToxicityModel:
        """Build the evidence tables from the class counts and shared chances of labelled documents' runs."""
        contexts, context = np.unique(code >> 8, return_inverse=True)
        seen, unseen = np.zeros(len(code)), np.zeros(len(contexts))
        for sign, own in ((1, toxic), (-1, ordinary)):
            total = np.bincount(context, own, len(contexts))
            kinds = np.bincount(context, own > 0, len(contexts))
            # A context that the class lacks leaves everything to the shared counts.
            spare = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            chance = np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1)[context] + spare[context] * shared
            seen += sign * np.log(chance)
            unseen += sign * np.log(spare)
        return cls(RunTable(code, seen), RunTable(contexts, unseen), np.zeros(STRONGEST + 3))

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Of each text: its strongest words' evidence, the mean of all words, log length, and 1."""
        data, begins = join_bytes(texts)
        code, starts, ends = byte_runs(data)
        out = np.zeros((len(texts), STRONGEST + 3))
        out[:, -1] = 1
        if not len(starts):
            return out
        ratio, known = self.seen.find(code)
        ratio[~known] = self.unseen.find(code[~known] >> 8)[0]
        sums = np.concatenate([[0.0], np.cumsum(ratio, dtype="f8")])
        word = (sums[ends + 1] - sums[starts]) / (ends + 1 - starts)
        text = np.searchsorted(begins, starts, side="right") - 1
        order = np.lexsort((-word, text))
        sizes = np.bincount(text, minlength=len(texts))
        first = np.cumsum(sizes) - sizes
        for k in range(STRONGEST):
            has = sizes > k
            out[has, k] = word[order[first[has] + k]]
        out[:, STRONGEST] = np.bincount(text, word, len(texts)) / np.maximum(sizes, 1)
        out[:, STRONGEST + 1] = np.log1p(sizes)
        return out

    def fit(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic reading of the evidence by Newton's method, lightly held back."""
        held_back = np.diag([0.01] * (evidence.shape[1] - 1) + [1e-3])
        weights = np.zeros(evidence.shape[1])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
            slope = evidence.T @ (chance - labels) + held_back @ weights
            curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + held_back
            weights -= np.linalg.solve(curve, slope)
        self.fitted = weights


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte runs by class: label 1, label 0 and any other text, whose runs are only listed."""
    for batch in batches:
        labels = np.array([-1 if x is None else x for x in batch.column(1).to_pylist()], "i8")
        done = 0
        for run in runs_of_texts(batch.column(0), RUN_CHARS):
            own, done = labels[done:done + len(run)], done + len(run)
            data, begins = join_bytes(run)
            code = byte_runs(data)[0][1:]
            of_byte = np.repeat(own, np.diff(np.append(begins, len(data))))
            for label in np.unique(own):
                found, times = np.unique(code[of_byte == label], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (found, times * (label == 1), times * (label == 0))], ["code", "toxic", "ordinary"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model of `toxic` from labelled documents outside the held-out fold and all documents' counts."""
    counted = labels.where(fold("doc_id") != CHECKED_FOLD)
    sample = labelled_ids(counted, "toxic", sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"), "left")
    runs = checkpointed(
        texts.select("text", "label").mapInArrow(count_runs, COUNTS)
        .groupBy("code").agg(F.sum("toxic").cast("float").alias("toxic"), F.sum("ordinary").cast("float").alias("ordinary"))
        .withColumn("labelled", (F.col("toxic") > 0) | (F.col("ordinary") > 0)))
    known = runs.where("labelled").drop("labelled").toArrow()
    code, toxic, ordinary = (known[c].to_numpy() for c in ("code", "toxic", "ordinary"))
    shared = backoff(code, list(shared_counts(runs.select("code", "labelled")))) if len(code) else np.zeros(0)
    model = ToxicityModel.of_counts(code, toxic, ordinary, shared)
    del known, code, toxic, ordinary, shared
    model.shared = documents.sparkSession.sparkContext.broadcast(model)
    checked = labelled_texts(documents, labels.where(fold("doc_id") == CHECKED_FOLD), "toxic", sample_rows // 5)
    seen = checked.select("doc_id", "label", text_evidence("text", model).alias("evidence")).toPandas()
    if seen["label"].nunique() == 2:
        seen = seen.sort_values(["doc_id", "label"])
        model.fit(np.stack(seen["evidence"]), seen["label"].to_numpy())
    else:
        model.fitted[-1] = 30.0 if len(seen) and seen["label"].all() else -30.0
    return model


def text_evidence(text: str, model: ToxicityModel) -> Column:
    """What `ToxicityModel.evidence` says of each text."""
    shared = model.shared

    @F.arrow_udf("array<double>")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [row for run in runs_of_texts(batch, RUN_CHARS) for row in shared.value.evidence(run)]
            yield pa.array(rows, pa.list_(pa.float64()))

    return evidence(text)


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1."""
    shared, fitted = model.shared, model.fitted

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            told = [shared.value.evidence(run) @ fitted for run in runs_of_texts(batch, RUN_CHARS)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(told), -30, 30))) if told else [], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score.

    Columns: doc_id, held_out, score, predicted (1 where the score is REJECT_FROM or more).
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
