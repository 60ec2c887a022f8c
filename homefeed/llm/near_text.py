"""N-gram Jaccard join of documents by MinHash banding.

Documents with equal sets of word n-grams form one class, so copies are compared once. Each class gets
MinHash bands; the number of bands follows from the rows per band and the wanted recall at the
threshold. Classes that share a band hash are candidates, their candidate groups are found by shuffling
on the band hashes, and inside a group every two classes are compared on their full n-gram sets, in
blocks, so no list of pairs is ever written.

Words are runs of characters other than ASCII white space, compared exactly. A text of fewer words than
an n-gram has one n-gram of all of them. NULL texts and texts without words link with nothing, and
documents with a NULL id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.groups import FOUND, deal_tasks, found_batch, groups_of, meet_in_blocks, summarise_links
from homefeed.llm.texts import mix64, runs_of_texts, shingles
from homefeed.operators.components import connected_components
from homefeed.session import checkpointed
from homefeed.sources.feed import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
ROWS = 8
BLOCK_ROWS = 1_000
RUN_CHARS = 1 << 20
_CELLS = 1 << 22


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """How many bands of `rows` MinHashes find a pair of this similarity with the wanted chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _signatures(texts: list[str], width: int, bands: int, rows: int) -> tuple[list, list]:
    """Of each text: a digest of its n-gram set and its band hashes, or None without words."""
    grams, text = shingles(texts, width)
    sizes = np.bincount(text, minlength=len(texts))
    begins = (np.cumsum(sizes) - sizes)[sizes > 0]
    digests, hashes = [None] * len(texts), [None] * len(texts)
    if not len(grams):
        return digests, hashes
    order = np.lexsort((grams, text))
    ordered, owner = grams[order], text[order]
    once = np.append(True, (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1]))
    digest = [np.add.reduceat(np.where(once, mix64(ordered + np.uint64(k)), np.uint64(0)), begins) for k in (1, 2)]
    seeds = mix64(np.arange(1, 2 * bands * rows + 1, dtype="u8"))
    folded = np.zeros((bands, len(begins)), "u8")
    half = grams >> np.uint64(32)
    for k in range(bands * rows):
        # Multiply-shift hashing of the upper halves: the high bits of a product of 64 bits.
        lowest = np.minimum.reduceat((half * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1]) >> np.uint64(32), begins)
        folded[k // rows] = mix64(folded[k // rows] * np.uint64(31) + lowest)
    for i, a, b, band in zip(np.flatnonzero(sizes).tolist(), *digest, folded.T.astype("i8").tolist()):
        digests[i], hashes[i] = int(a).to_bytes(8, "big") + int(b).to_bytes(8, "big"), band
    return digests, hashes


def _signed(width: int, bands: int, rows: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, hashes = [], []
            for run in runs_of_texts(batch.column(1), RUN_CHARS):
                for kept, new in zip((digests, hashes), _signatures(run, width, bands, rows)):
                    kept += new
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                ["doc_id", "digest", "bands"])

    return signed


def shared_grams(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct n-grams every two texts share, and how many each has."""
    parts = [shingles(texts[i:i + 50], width) for i in range(0, len(texts), 50)]
    grams = np.concatenate([g for g, _ in parts])
    text = np.concatenate([t + 50 * i for i, (_, t) in enumerate(parts)])
    order = np.lexsort((text, grams))
    grams, text = grams[order], text[order]
    once = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))
    grams, text = grams[once], text[once]
    sizes = np.bincount(text, minlength=len(texts))
    first = np.append(True, grams[1:] != grams[:-1])
    column = np.cumsum(first) - 1
    common = np.bincount(column)[column] > 1
    text, column = text[common], column[common]
    shared = np.zeros((len(texts), len(texts)), "f4")
    width_cells = max(1, _CELLS // len(texts))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + width_cells + 1, width_cells)) if len(column) else []
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            own = np.unique(column[start:end], return_inverse=True)[1]
            has = np.zeros((len(texts), own.max() + 1), "f4")
            has[text[start:end], own] = 1
            shared += has @ has.T
    return shared, sizes


def _verified(width: int, similarity: float):
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["component", "first", "second"]):
            shared, sizes = shared_grams(group["text"], width)
            alike = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
            own = np.array(group["own"])
            first, second = group["first"][0], group["second"][0]
            if first != second:
                alike &= (own[:, None] == first) & (own == second)
            else:
                alike = np.triu(alike, 1)
            left, right = np.nonzero(alike)
            if len(left):
                yield found_batch(summarise_links(
                    np.array(group["class_id"]), left, right, np.array(group["copies"])))

    return verified


def near_duplicates(documents: DataFrame, width: int = WORDS, similarity: float = SIMILARITY,
                    recall: float = RECALL, rows: int = ROWS) -> DataFrame:
    """Each document's near-duplicate links and group.

    `documents` has doc_id (unique) and text; other columns are ignored. Returns doc_id, class_id (the
    smallest id with the same set of n-grams), n_links (other documents at the similarity or above) and
    component_id (the smallest id that links lead to, itself included).
    """
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(texts.mapInArrow(
        _signed(width, bands_for(similarity, rows, recall), rows), "doc_id bigint, digest binary, bands array<bigint>"))
    classes = checkpointed(signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies")))
    kept = signed.select(F.col("doc_id").alias("class_id"), "bands").join(classes.select("class_id", "copies"), "class_id")
    banded = kept.select("class_id", F.posexplode("bands").alias("band", "hash"))
    lowest = banded.groupBy("band", "hash").agg(F.min("class_id").alias("b"), F.count("*").alias("_n")).where("_n > 1")
    candidates = connected_components(
        banded.join(lowest, ["band", "hash"]).select(F.col("class_id").alias("a"), "b").distinct())
    sought = candidates.join(classes.select(F.col("class_id").alias("node"), "copies"), "node").select(
        F.col("node").alias("class_id"), "component", "copies")
    met = meet_in_blocks(sought, ["component"], "class_id", BLOCK_ROWS)
    compared = deal_tasks(texts.withColumnRenamed("doc_id", "class_id").join(met, "class_id"), ["component"], "class_id")
    found = checkpointed(compared.mapInArrow(_verified(width, similarity), FOUND))
    links = found.where("kind = 'links'").groupBy(F.col("a").alias("class_id")).agg(F.sum("b").alias("links"))
    groups = connected_components(found.where("kind = 'edge'").select("a", "b")).withColumnRenamed("node", "class_id")
    by_class = classes.join(links, "class_id", "left").join(groups, "class_id", "left")
    return signed.select("doc_id", "digest").join(by_class, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "class_id", "doc_id").alias("component_id"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
