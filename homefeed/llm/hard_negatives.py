"""Hard negatives for contrastive training, from candidate lists that clusters of anchors share.

An anchor's positives are the rows of its own label with the highest inner products. Its hard negatives
are rows of other labels that score almost as high as a positive, but not higher.

Vectors are grouped around a few centres. For each cluster of anchors, a shard's candidates are sorted
once by the highest score they can have with any member: a candidate of length r at angle t from the
centre, with all members within angle s of it, scores at most r * cos(t - s) per unit of anchor length.
Every member walks down that one list and stops where nothing further on can serve it, so results are
exact. Anchors are sent only to shards that can still serve them, in blocks, and never as one broadcast.

Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part. Of rows with
equal ids the first by label and vector counts. Shorter vectors count as padded with zeros. Equal scores go to the smaller id, and
scores beyond 64 bits are held at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.llm.search import scaled_vectors
from homefeed.session import checkpointed
from homefeed.sources.feed import read_table

POSITIVES = 5
NEGATIVES = 5
NEAREST_PERCENT = 80
SHARD_ROWS = 10_000
ANCHOR_ROWS = 10_000
SAMPLE_ROWS = 5_000
MOST_CENTRES = 512
STEP_ROWS = 512
LIMIT = 2**63 - 1
HOMED = "vec_id bigint, label string, vector array<double>, home int, length double, angle double"
ROUTED = "anchor_id bigint, label string, vector array<double>, cluster int, wanted array<bigint>, low array<bigint>, high array<bigint>, homes array<int>"
FOUND = "anchor_id bigint, wanted bigint, vec_id bigint, score bigint"


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's direction (zero for a zero vector) and length."""
    largest = np.abs(vectors).max(axis=1, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)[:, None]
    length = np.linalg.norm(scaled, axis=1)
    return scaled / np.where(length > 0, length, 1)[:, None], length * largest


def angles(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centres.T, -1, 1))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact and held within 64 bits."""
    long_a, long_b = (directions(x)[1] >= 2**26 for x in (a, b))
    with np.errstate(over="ignore", invalid="ignore"):
        out = np.where(long_a[:, None] | long_b, 0, a @ b.T).astype("i8")
    # Only the longest vectors need Python's integers.
    whole = np.frompyfunc(int, 1, 1)
    for i, j in ((np.flatnonzero(long_a), np.arange(len(b))), (np.arange(len(a)), np.flatnonzero(long_b))):
        if len(i) and len(j):
            exact = whole(a[i]) @ whole(b[j]).T
            out[np.ix_(i, j)] = np.maximum(np.minimum(exact, LIMIT), -LIMIT).astype("i8")
    return out


def learn_centres(units: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Directions that the sample's vectors gather around."""
    if not len(units):
        return np.zeros((1, units.shape[1]))
    centres = units[np.random.default_rng(5).permutation(len(units))[:count]].copy()
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        moved, length = directions(sums)
        centres = np.where(length[:, None] > 0, moved, centres)
    return centres


@dataclass
class Guide:
    """Where vectors live: centres, the longest vector and widest angle of each centre's home, and a sample."""

    centres: np.ndarray
    longest: np.ndarray
    widest: np.ndarray
    width: int
    sample: np.ndarray
    sample_ids: np.ndarray
    sample_labels: np.ndarray

    def homes(self, units: np.ndarray, lengths: np.ndarray, low: np.ndarray) -> list[list[int]]:
        """For each anchor, the homes that may hold a score of `low` or more."""
        away = np.cos(np.maximum(0, angles(units, self.centres) - self.widest))
        bound = lengths[:, None] * self.longest * np.maximum(away, 0)
        may = ~(bound * (1 + 1e-9) + 1 < low[:, None]) & (self.longest >= 0)
        return [np.flatnonzero(row).tolist() for row in may]

    def floors(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
        """A score that k rows of each anchor's label reach, judged by the sample; -LIMIT if it has fewer."""
        scores = inner_products(anchors, self.sample)
        other = (labels[:, None] != self.sample_labels) | (ids[:, None] == self.sample_ids)
        scores[other] = -LIMIT
        return np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(anchors), -LIMIT)


class Requests:
    """What a cluster's members look for, and the best k candidates of each request so far."""

    def __init__(self, member: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.member, self.low, self.high = member, low, high
        self.scores = np.full((len(member), k), -LIMIT)
        self.ids = np.full((len(member), k), LIMIT)

    def need(self, active: np.ndarray) -> np.ndarray:
        """The lowest score that can still serve each request."""
        return np.maximum(self.low[active], self.scores[active, -1])

    def offer(self, active: np.ndarray, scores: np.ndarray, fit: np.ndarray, ids: np.ndarray) -> None:
        """Keep the k best of what requests held and what fits them now."""
        row, column = np.nonzero(fit)
        touched = np.unique(row)
        k = self.scores.shape[1]
        request = np.concatenate([row, np.repeat(touched, k)])
        score = np.concatenate([scores[row, column], self.scores[active[touched]].ravel()])
        found = np.concatenate([ids[column], self.ids[active[touched]].ravel()])
        order = np.lexsort((found, -score, request))
        first = np.searchsorted(request[order], touched)
        best = order[first[:, None] + np.arange(k)]
        self.scores[active[touched]], self.ids[active[touched]] = score[best], found[best]


def walk(anchors: np.ndarray, requests: Requests, vectors: np.ndarray, ids: np.ndarray, reach: np.ndarray,
         related) -> None:
    """Serve all requests from one list of candidates in the order of `reach`, their highest score per unit length.

    `related(members, rows)` tells which candidates a member may take at all.
    """
    lengths = directions(anchors)[1]
    order = np.argsort(-reach, kind="stable")
    active = np.arange(len(requests.member))
    for start in range(0, len(order), STEP_ROWS):
        rows = order[start:start + STEP_ROWS]
        bound = lengths[requests.member[active]] * reach[rows[0]]
        # Nothing further on scores higher than this, so a request beyond it is complete.
        active = active[~(bound + 1e-9 * np.abs(bound) + 1 < requests.need(active))]
        if not len(active):
            return
        members, own = np.unique(requests.member[active], return_inverse=True)
        scores = inner_products(anchors[members], vectors[rows])[own]
        fit = (scores >= requests.need(active)[:, None]) & (scores <= requests.high[active][:, None]) & related(members, rows)[own]
        if fit.any():
            requests.offer(active, scores, fit, ids[rows])


def _served(width: int, k: int, same_label: bool):
    def served(key: tuple, asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"anchor_id": [], "wanted": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked) and len(shard):
            vectors, ids, labels = matrix(shard["vector"], width), shard["vec_id"].to_numpy(), shard["label"].to_numpy()
            units, lengths = directions(vectors)
        for _, own in asked.groupby("cluster") if len(shard) else ():
            anchors, anchor_ids = matrix(own["vector"], width), own["anchor_id"].to_numpy()
            directed = directions(anchors)[0]
            centre = directions(directed.sum(axis=0, keepdims=True))[0]
            spread = angles(directed, centre).max()
            reach = lengths * np.cos(np.maximum(0, angles(units, centre)[:, 0] - spread))
            own_labels = own["label"].to_numpy()

            def related(members: np.ndarray, rows: np.ndarray) -> np.ndarray:
                same = own_labels[members][:, None] == labels[rows]
                return (same & (anchor_ids[members][:, None] != ids[rows])) if same_label else ~same

            counts = own["wanted"].map(len).to_numpy()
            requests = Requests(np.repeat(np.arange(len(own)), counts), *(
                np.concatenate(own[c].to_list()).astype("i8") for c in ("low", "high")), k)
            walk(anchors, requests, vectors, ids, reach, related)
            request, place = np.nonzero(requests.ids != LIMIT)
            parts.append(pd.DataFrame({
                "anchor_id": anchor_ids[requests.member[request]],
                "wanted": np.concatenate(own["wanted"].to_list()).astype("i8")[request],
                "vec_id": requests.ids[request, place], "score": requests.scores[request, place]}))
        return pd.concat(parts)

    return served


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each request, ranked from 1."""
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Candidates:
    """All vectors, dealt over shards around their centres."""

    def __init__(self, vectors: DataFrame, shard_rows: int = SHARD_ROWS, sample_rows: int = SAMPLE_ROWS):
        size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
        self.width, self.shard_rows = max(size["width"] or 1, 1), shard_rows
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
        sampled = matrix(sample["vector"], self.width)
        centres = learn_centres(directions(sampled)[0], min(MOST_CENTRES, -(-size["n"] // shard_rows) or 1))
        self.rows = checkpointed(vectors.select("vec_id", "label", "vector").mapInPandas(self._homed(centres), HOMED))
        homes = self.rows.groupBy("home").agg(
            F.count("*").alias("n"), F.max("length").alias("longest"), F.max("angle").alias("widest")).toPandas()
        longest, widest = np.full(len(centres), -1.0), np.zeros(len(centres))
        longest[homes["home"]], widest[homes["home"]] = homes["longest"], homes["widest"]
        self.guide = Guide(centres, longest, widest, self.width, sampled,
                           sample["vec_id"].to_numpy(), sample["label"].to_numpy())
        self.shards = {h: -(-n // shard_rows) for h, n in zip(homes["home"].tolist(), homes["n"].tolist())}

    def _homed(self, centres: np.ndarray):
        width = self.width

        def homed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                units, lengths = directions(matrix(rows["vector"], width))
                away = angles(units, centres)
                yield rows.assign(home=away.argmin(axis=1), length=lengths, angle=away.min(axis=1))

        return homed

    def serve(self, anchors: DataFrame, k: int, same_label: bool, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
        """The k best candidates for each request of each anchor.

        `anchors` has anchor_id, label, vector and the arrays wanted (a name for each request), low and high
        (its range of scores, from what the sample tells where low is NULL).
        """
        routed = checkpointed(anchors.mapInPandas(self._routed(k), ROUTED))
        blocks = max(1, -(-routed.count() // anchor_rows))
        shards = F.element_at(F.create_map(*[F.lit(x) for pair in self.shards.items() for x in pair]), F.col("home")) if self.shards else F.lit(1)
        asked = (
            routed.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)))
            .withColumn("home", F.explode("homes")).withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1)))
            .drop("homes")
        )
        dealt = (
            self.rows.select("vec_id", "label", "vector", "home", F.pmod(F.xxhash64("vec_id"), shards).cast("int").alias("shard"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
        )
        task = ["home", "shard", "block"]
        found = asked.groupBy(*task).cogroup(dealt.groupBy(*task)).applyInPandas(_served(self.width, k, same_label), FOUND)
        return _ranked(found, k)

    def _routed(self, k: int):
        guide, width = self.guide, self.width

        def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if not len(rows):
                    continue
                vectors = matrix(rows["vector"], width)
                units, lengths = directions(vectors)
                if rows["low"].isna().any():
                    floor = guide.floors(vectors, rows["anchor_id"].to_numpy(), rows["label"].to_numpy(), k)
                    rows = rows.assign(low=[[x] for x in floor.tolist()])
                lowest = np.array([min(x) for x in rows["low"]], float)
                yield rows.assign(cluster=angles(units, guide.centres).argmin(axis=1), homes=guide.homes(units, lengths, lowest))[
                    ["anchor_id", "label", "vector", "cluster", "wanted", "low", "high", "homes"]]

        return routed


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   nearest_percent: int = NEAREST_PERCENT, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score up to the positive's score.

    `vectors` has vec_id, label and vector (array of double holding whole numbers); `is_anchor` is a
    condition on its columns. A negative scores at least `nearest_percent` of the positive's score. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; a positive
    without such rows gives none.
    """
    row = F.struct(F.col("label").cast("string").alias("label"), "vector", is_anchor.alias("_anchor"))
    fit = checkpointed(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
                       .groupBy("vec_id").agg(F.min(row).alias("_row")).select("vec_id", "_row.*"))
    candidates = Candidates(fit, shard_rows)
    anchors = fit.where("_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    near = checkpointed(candidates.serve(anchors.select(
        "*", F.array(F.lit(0).cast("long")).alias("wanted"), F.lit(None).cast("array<bigint>").alias("low"),
        F.array(F.lit(LIMIT)).alias("high")), positives, same_label=True))
    low = F.ceil(F.col("score").cast("decimal(19,0)") * F.lit(nearest_percent).cast("decimal(3,0)") / 100).cast("long")
    windows = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("wanted"), low.alias("low"), F.col("score").alias("high"))).alias("_windows"))
    asked = anchors.join(windows, "anchor_id").select(
        "anchor_id", "label", "vector", *[F.col(f"_windows.{c}").alias(c) for c in ("wanted", "low", "high")])
    found = candidates.serve(asked, negatives, same_label=False)
    positive = near.select("anchor_id", F.col("vec_id").alias("wanted"), F.col("score").alias("positive_score")).distinct()
    return found.join(positive, ["anchor_id", "wanted"]).select(
        "anchor_id", F.col("wanted").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def mined_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh embedding counts under the next label, so that labels cut across groups of near copies and
    close rows of another label exist.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.col("label").cast("long")
    moved = F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    vectors = scaled_vectors(rows.withColumn("_label", moved), keep=["_label"]).withColumnRenamed("_label", "label")
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
