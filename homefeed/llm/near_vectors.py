"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Iterative quantisation learns a rotation after which the signs of a vector's coordinates make a balanced
binary code that keeps close vectors close. Codes are cut into substrings and each substring position is
a table; vectors that agree in a substring meet in that table and are compared by exact cosine. The
substrings lengthen with the number of rows, so that tables stay selective, and the number of tables
follows from the chance that two vectors at the threshold agree in one; several rotations are learned
where one code has too few bits.

Only vectors with the same label are compared. Vectors that are NULL, zero, or hold a NULL or non-finite
component, and vectors without a label, link with nothing. Equal vectors form one class and are compared
once. Vectors of different lengths never link; each length has rotations and tables of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.llm.groups import FOUND, deal_tasks, found_batch, groups_of, meet_in_blocks, summarise_links
from homefeed.operators.components import connected_components
from homefeed.session import checkpointed
from homefeed.sources.feed import read_table

SIMILARITY = 0.93
RECALL = 0.99
SAMPLE_ROWS = 10_000
ROUNDS = 30
BUCKET_ROWS = 64
BLOCK_ROWS = 1_500
BUCKET = ["label", "width", "table", "key"]


def table_shape(rows: int, similarity: float, recall: float) -> tuple[int, int]:
    """Bits per substring, and how many tables reach the recall at the threshold.

    Two vectors at angle t differ in a bit with a chance of about t / pi.
    """
    bits = max(8, round(math.log2(max(rows, 1) / BUCKET_ROWS)))
    agree = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def learn_rotations(sample: np.ndarray, count: int) -> np.ndarray:
    """`count` rotations side by side, each refined from a random start.

    Each round takes the signs of the rotated sample as codes, then the rotation that fits them best. Vectors
    are not centred first: the number of tables follows from angles at the origin, which centring would widen.
    """
    rng = np.random.default_rng(11)
    rotations = []
    for _ in range(count):
        rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
        for _ in range(ROUNDS if len(sample) else 0):
            u, _, v = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
            rotation = u @ v
        rotations.append(rotation)
    return np.concatenate(rotations, axis=1)


def _coded(rotations: dict[int, np.ndarray], shapes: dict[int, tuple[int, int]]):
    """Codes of vectors by their length: one key for each table."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [None] * batch.num_rows
            vectors = batch.column(1).to_pylist()
            of_width: dict[int, list[int]] = {}
            for i, v in enumerate(vectors):
                of_width.setdefault(len(v), []).append(i)
            for width, own in of_width.items():
                bits, tables = shapes[width]
                on = np.array([vectors[i] for i in own]) @ rotations[width] >= 0
                cut = on[:, :tables * bits].reshape(len(own), tables, bits) @ (1 << np.arange(bits))
                for i, row in zip(own, cut.tolist()):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["class_id", "keys"])

    return coded


def _reranked(similarity: float):
    def reranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, [*BUCKET, "first", "second"]):
            vectors, own = np.array(group["unit"]), np.array(group["own"])
            first, second, table = group["first"][0], group["second"][0], group["table"][0]
            alike = vectors @ vectors.T >= similarity
            alike = np.triu(alike, 1) if first == second else alike & (own[:, None] == first) & (own == second)
            left, right = np.nonzero(alike)
            if len(left) and table:
                # Two vectors that met in an earlier table have been counted there.
                keys = np.array(group["keys"])[:, :table]
                met = np.concatenate([
                    (keys[left[i:i + 100_000]] == keys[right[i:i + 100_000]]).any(axis=1)
                    for i in range(0, len(left), 100_000)])
                left, right = left[~met], right[~met]
            if len(left):
                yield found_batch(summarise_links(np.array(group["class_id"]), left, right, np.array(group["copies"])))

    return reranked


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each vector's links and group among vectors of its label.

    `embeddings` has vec_id (unique), embedding and label; other columns are ignored. The rotations are
    learned from at most `sample_rows` vectors, or one of each length where that is more. Returns vec_id, n_links (other vectors at the cosine or
    above), component_id (the smallest id that links lead to, itself included) and kept (whether the
    vector is that smallest one).
    """
    x = F.col("embedding").cast("array<double>")
    # Dividing by the largest component first keeps squares of huge and tiny vectors in range.
    largest = F.array_max(F.transform(x, lambda v: F.abs(v)))
    # NaN sorts above infinity, so one comparison leaves out both.
    fit = F.col("label").isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & (largest > 0)
    scaled = F.transform(x, lambda v: v / F.col("_largest") + 0.0)
    norm = F.sqrt(F.aggregate("_scaled", F.lit(0.0), lambda total, v: total + v * v))
    all_rows = embeddings.where("vec_id IS NOT NULL")
    units = checkpointed(
        all_rows.where(fit).select("vec_id", "label", "embedding", largest.alias("_largest"))
        .select("vec_id", "label", scaled.alias("_scaled")).select("vec_id", "label", "_scaled", norm.alias("_norm"))
        .select("vec_id", "label", F.transform("_scaled", lambda v: v / F.col("_norm")).alias("unit")))
    alike = checkpointed(units.groupBy("label", F.xxhash64("unit").alias("digest"), F.hash("unit").alias("check")).agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))
    classes = checkpointed(units.withColumnRenamed("vec_id", "class_id").join(alike.select("class_id", "copies"), "class_id"))

    sized = classes.withColumn("width", F.size("unit"))
    shapes = {r["width"]: table_shape(r["count"], similarity, recall) for r in sized.groupBy("width").count().collect()}
    # A length's share of the sample is small where there are many lengths, so the whole stays bounded.
    place = F.row_number().over(Window.partitionBy("width").orderBy(F.xxhash64("class_id")))
    sample = sized.select("width", "unit", place.alias("place")).where(
        F.col("place") <= max(1, sample_rows // max(1, len(shapes)))).toPandas()
    rotations = {
        width: learn_rotations(np.array(units.tolist()), math.ceil(math.prod(shapes[width]) / width))
        for width, units in sample.groupby("width")["unit"]}
    codes = checkpointed(classes.select("class_id", "unit").mapInArrow(
        _coded(rotations, shapes), "class_id bigint, keys array<bigint>"))
    tabled = (sized.select("class_id", "label", "width", "copies").join(codes, "class_id")
              .select("*", F.posexplode("keys").alias("table", "key")))
    met = meet_in_blocks(tabled, BUCKET, "class_id", BLOCK_ROWS)
    compared = deal_tasks(met.join(classes.select("class_id", "unit"), "class_id"), BUCKET, "class_id")
    found = checkpointed(compared.mapInArrow(_reranked(similarity), FOUND))

    links = found.where("kind = 'links'").groupBy(F.col("a").alias("class_id")).agg(F.sum("b").alias("links"))
    groups = connected_components(found.where("kind = 'edge'").select("a", "b")).withColumnRenamed("node", "class_id")
    by_class = alike.join(links, "class_id", "left").join(groups, "class_id", "left")
    members = units.select("vec_id", "label", F.xxhash64("unit").alias("digest"), F.hash("unit").alias("check"))
    grouped = members.join(by_class, ["label", "digest", "check"]).select("vec_id", "class_id", "copies", "links", "component")
    component = F.coalesce("component", "class_id", "vec_id")
    return all_rows.select("vec_id").join(grouped, "vec_id", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.93 or more within a label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
