"""Exact top-k inner-product search with one ball tree per shard.

Vectors are dealt over shards of bounded size, and each shard builds a ball tree. A node's best
possible score for a query q is q.centre + |q| * radius; nodes are visited best bound first and
skipped once they cannot reach the query's current k-th score. Every query first searches one shard
and carries the k-th score it found there into all others, so most of those end near their roots.
Queries travel in blocks, never as one broadcast.

Vectors that are NULL or hold a NULL or non-finite component take no part. Shorter vectors count as
padded with zeros. Equal scores go to the smaller id, and scores beyond 64 bits are held at the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.session import checkpointed
from homefeed.sources.feed import read_table

SHARD_ROWS = 20_000
QUERY_BLOCK_ROWS = 4_000
LEAF_ROWS = 256
EXACT = 2.0**53
FOUND = "query_id bigint, vec_id bigint, score bigint"


class Ball:
    """A node of the tree: a centre, a radius, and either two children or the rows of a leaf."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows]
        self.centre = own.mean(axis=0)
        away = np.linalg.norm(own - self.centre, axis=1)
        self.radius = float(away.max())
        self.rows, self.children = rows, ()
        if len(rows) > LEAF_ROWS and self.radius > 0:
            far = own[away.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            order = np.argsort(own @ (other - far), kind="stable")
            half = len(rows) // 2
            self.children = (Ball(vectors, rows[order[:half]]), Ball(vectors, rows[order[half:]]))


class TopK:
    """The best k (score, id) pairs so far of each query in a block."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
        self.queries, self.query_ids, self.floors = queries, query_ids, floors
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo("i8").max)

    def search(self, node: Ball, vectors: np.ndarray, ids: np.ndarray, active: np.ndarray) -> None:
        """Visit a node for the active queries whose bound still reaches their k-th score."""
        bound = self.bounds(node, active)
        active = active[bound >= np.maximum(self.scores[active, -1], self.floors[active])]
        if not len(active):
            return
        if node.children:
            first, second = node.children
            ahead = self.bounds(first, active) >= self.bounds(second, active)
            self.search(first, vectors, ids, active[ahead])
            self.search(second, vectors, ids, active)
            self.search(first, vectors, ids, active[~ahead])
            return
        for start in range(0, len(node.rows), LEAF_ROWS):
            rows = node.rows[start:start + LEAF_ROWS]
            scores = self.queries[active] @ vectors[rows].T
            scores[self.query_ids[active][:, None] == ids[rows]] = -np.inf
            self.merge(active, scores, np.broadcast_to(ids[rows], scores.shape))

    def bounds(self, node: Ball, active: np.ndarray) -> np.ndarray:
        """The highest score a row of the node can have, with room for rounding."""
        best = self.queries[active] @ node.centre + self.norms[active] * node.radius
        return best + 1e-9 * np.abs(best) + 1e-9 * self.norms[active] * np.linalg.norm(node.centre) + 1

    def merge(self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the k best of what was held and what was found."""
        scores = np.concatenate([self.scores[active], scores], axis=1)
        ids = np.concatenate([self.ids[active], ids], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[active] = np.take_along_axis(scores, best, axis=1)
        self.ids[active] = np.take_along_axis(ids, best, axis=1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _search_shard(k: int):
    def search(key: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(queries["vector"].map(len).max(), shard["stored"].map(len).max(), 1)
        vectors, asked = _matrix(shard["stored"], width), _matrix(queries["vector"], width)
        top = TopK(asked, queries["query_id"].to_numpy(), queries["floor"].to_numpy(float), k)
        ids = shard["vec_id"].to_numpy()
        if np.linalg.norm(vectors, axis=1).max() * top.norms.max() >= EXACT:
            return _whole_numbers(asked, top.query_ids, vectors, ids, k)
        top.search(Ball(vectors, np.arange(len(ids))), vectors, ids, np.arange(len(asked)))
        found = np.isfinite(top.scores)
        return pd.DataFrame({
            "query_id": np.repeat(top.query_ids, found.sum(axis=1)), "vec_id": top.ids[found],
            "score": top.scores[found].astype("int64"),
        })

    return search


def _whole_numbers(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                   k: int) -> pd.DataFrame:
    """Every score in Python's integers, for components too large for exact floating point."""
    whole = [[int(x) for x in v] for v in vectors]
    rows = []
    for query_id, query in zip(query_ids.tolist(), ([int(x) for x in q] for q in queries)):
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for v, i in zip(whole, ids.tolist()) if i != query_id)
        rows += [(query_id, i, max(-2**63, min(2**63 - 1, -s))) for s, i in scored[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best results of each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k highest inner products of each query with all other rows.

    `vectors` has vec_id (unique) and vector (array of double holding whole numbers); `is_query` is a
    condition on vec_id. Returns query_id, rank, vec_id and score. A query without other rows gives none.
    """
    rows = checkpointed(vectors.select("vec_id", "vector"))
    n = rows.count()
    shards = max(1, -(-n // shard_rows))
    blocks = max(1, n // (50 * QUERY_BLOCK_ROWS))
    dealt = rows.select(
        "vec_id", F.col("vector").alias("stored"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("home"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("visit"),
    )
    queries = rows.where(is_query).withColumnRenamed("vec_id", "query_id").select(
        "query_id", "vector",
        F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(shards)).cast("int").alias("first"),
        F.pmod(F.xxhash64("query_id", F.lit(2)), F.lit(blocks)).cast("int").alias("block"),
    )

    def search(asked: DataFrame) -> DataFrame:
        return (asked.groupBy("shard", "block").cogroup(dealt.groupBy("home", "visit"))
                .applyInPandas(_search_shard(k), FOUND))

    began = checkpointed(search(queries.select(
        "query_id", "vector", F.col("first").alias("shard"), "block", F.lit(float("-inf")).alias("floor"))))
    floors = began.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(F.lit(float("-inf"))).alias("floor"))
    others = (queries.join(floors, "query_id", "left")
              .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .where("shard <> first").select("query_id", "vector", "shard", "block", "floor"))
    return _best(began.unionByName(search(others)), k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """vec_id and each component as the whole number below scale times it, for vectors fit to search.

    The columns named in `keep` come along.
    """
    x = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, so one comparison leaves out both.
    fit = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fit).select(
        "vec_id", F.transform(x, lambda v: _floor(v * scale)).alias("vector"), *keep)


def _floor(x):
    # floor() gives a long, which is exact up to 2^63; beyond 2^53 every double is whole already.
    return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    return top_inner_products(scaled_vectors(read_table(spark, tables_dir, "embeddings")), "vec_id % 50 = 0")
