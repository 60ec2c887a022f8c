"""Packing tokenized documents into training sequences of one length, with almost no padding.

Documents longer than a sequence are cut into whole sequences and a rest. How to combine all these pieces
is a cutting-stock problem over their length histogram: a linear program says how often to use each
pattern of piece lengths, and new patterns are priced by a knapsack over the program's dual values. The
histogram has a bounded number of lengths, so this takes the same memory for any corpus. Pattern counts are
rounded down, and the ranked pieces of each length take their places in them.

Patterns count lengths rounded up, which leaves gaps. The pieces left over are laid end to end and cut to
fill these gaps exactly; what remains becomes further sequences, the last of them with powers of two as
lengths, which need no padding. Most documents stay whole.

A NULL text counts as empty and has the end id alone. Repeated rows are documents each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.llm.mixing import running_totals
from homefeed.llm.texts import runs_of_texts
from homefeed.llm.token_files import END_ID, tokenizer_of
from homefeed.session import checkpointed, scratch_root
from homefeed.sources.feed import read_table

SEQUENCE_TOKENS = 4096
GRAIN = 8
COARSE_FROM = 512
COARSE_GRAIN = 32
NEAR_BEST = 1e-3
BUCKET_PIECES = 50_000
RUN_CHARS = 1 << 20
ENCODED = "doc_id bigint, doc_tokens bigint, start bigint, ids binary"
PLACES = "of_size int, first_rank long, last_rank long, first_sequence long, sequences long"


def knapsack(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of a sequence, and how often it takes each size."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fitting:
            total = best[room - sizes[:fitting]] + values[:fitting]
            top = total.argmax()
            if total[top] > best[room]:
                best[room], choice[room] = total[top], top
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], counts


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row: how many pieces of each size) and how often to use each.

    Column generation: it starts from patterns of one size each, and swaps in the pattern that the dual
    values price highest until no pattern can save more than NEAR_BEST of the sequences.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    while True:
        value, counts = knapsack(np.linalg.solve(patterns, np.ones(len(sizes))), sizes, capacity)
        use = np.maximum(np.linalg.solve(patterns.T, demand), 0)
        if value <= 1 + NEAR_BEST:
            return patterns, use
        swapped = np.linalg.solve(patterns.T, counts)
        left = np.where(swapped > 1e-9, use / np.where(swapped > 1e-9, swapped, 1), np.inf)
        patterns[left.argmin()] = counts


def rounded_up(length: np.ndarray) -> np.ndarray:
    """The size that a piece counts as: a multiple of GRAIN, or of COARSE_GRAIN if it is long."""
    grain = np.where(length <= COARSE_FROM, GRAIN, COARSE_GRAIN)
    return -(-length // grain) * grain


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[list[tuple], int]:
    """Which ranks of each size go to which sequences, and how many sequences the patterns make.

    They make no more sequences than all tokens fill, so that the pieces left over can close every gap.
    Patterns of few pieces are given up first, as cutting those pieces cuts the fewest documents.
    """
    if not len(lengths):
        return [], 0
    sizes, size = np.unique(rounded_up(lengths), return_inverse=True)
    patterns, use = cutting_stock(sizes // GRAIN, np.bincount(size, counts), capacity // GRAIN)
    use = np.floor(use + 1e-6).astype("i8")
    spare = int(use.sum()) - int((lengths * counts).sum()) // capacity
    for i in np.argsort(patterns.sum(axis=1), kind="stable"):
        given_up = min(max(spare, 0), int(use[i]))
        use[i] -= given_up
        spare -= given_up
    places, made, ranked = [], 0, np.zeros(len(sizes), "i8")
    have = np.bincount(size, counts).astype("i8")
    for pattern, times in zip(patterns.astype("i8"), use.tolist()):
        for i in np.flatnonzero(pattern) if times else ():
            taken = min(int(pattern[i]) * times, int(have[i] - ranked[i]))
            places.append((int(sizes[i]), int(ranked[i]), int(ranked[i]) + taken - 1, made, times))
            ranked[i] += taken
        made += times
    return places, made


def _encoded(shared, end_id: int, capacity: int):
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for batch in batches:
            own_ids, done = batch.column(0).to_pylist(), 0
            for run in runs_of_texts(batch.column(1), RUN_CHARS):
                pieces = [
                    (doc_id, len(ids) // 4, start // 4, ids[start:start + 4 * capacity])
                    for doc_id, ids in zip(own_ids[done:], (own + end for own in tokenizer.encode_all(run)))
                    for start in range(0, len(ids), 4 * capacity)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "doc_tokens", "start", "ids"])
                done += len(run)

    return encoded


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece goes, whole or in parts.

    `pieces` has piece (unique) and length (1 to `capacity`). Returns piece, skipped (tokens of the piece
    before this part), length, sequence_id and offset.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy("i8"), histogram["count"].to_numpy("i8")
    places, made = plan_sequences(lengths, counts, capacity)
    left = int((lengths * counts).sum()) - made * capacity
    buckets = int(counts.sum()) // BUCKET_PIECES + 1

    grain = F.when(F.col("length") <= COARSE_FROM, GRAIN).otherwise(COARSE_GRAIN)
    mixed = F.xxhash64("piece")
    sized = pieces.select(
        "piece", "length", (F.ceil(F.col("length") / grain) * grain).cast("int").alias("size"),
        F.pmod(mixed, F.lit(buckets)).alias("bucket"), F.lit(1).alias("one"), F.lit(0).alias("all"))
    ranked = running_totals(sized, "size", "bucket", [mixed, F.col("piece")], "one", "rank")
    slots = F.broadcast(spark.createDataFrame(places, PLACES))
    placed = checkpointed(ranked.join(
        slots, (F.col("size") == F.col("of_size")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")), "left").select(
        "piece", "length", "bucket", "all",
        (F.col("first_sequence") + (F.col("rank") - F.col("first_rank")) % F.col("sequences")).alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("sequence_id IS NOT NULL").select(
        "piece", F.lit(0).cast("long").alias("skipped"), "length", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))

    # What is left over lies on a line of tokens, and so do the holes to fill: new sequences, then all gaps.
    full, rest = divmod(left, capacity)
    tail = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    new = spark.range(full).select(
        (F.col("id") + made).alias("sequence_id"), F.lit(0).cast("long").alias("used"),
        F.lit(capacity).cast("long").alias("room"), (F.col("id") * capacity).alias("begin"))
    last = spark.createDataFrame(
        [(made + full + i, 0, size, left - rest + sum(tail[:i])) for i, size in enumerate(tail)],
        "sequence_id long, used long, room long, begin long")
    gaps = (
        whole.select("sequence_id", "length").unionByName(spark.range(made).select(F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("length")))
        .groupBy("sequence_id").agg(F.sum("length").alias("used")).withColumn("room", F.lit(capacity) - F.col("used"))
        .where("room > 0").withColumn("all", F.lit(0)).withColumn("bucket", F.floor(F.col("sequence_id") / BUCKET_PIECES))
    )
    gaps = running_totals(gaps, "all", "bucket", [F.col("sequence_id")], "room", "begin").withColumn("begin", F.col("begin") + left)
    holes = _in_blocks(gaps.select(new.columns).unionByName(new).unionByName(last), "begin", "room", capacity)
    spare = running_totals(placed.where("sequence_id IS NULL"), "all", "bucket", [mixed, F.col("piece")], "length", "from")
    met = _in_blocks(spare.select("piece", "length", "from"), "from", "length", capacity).join(holes, "block")
    low, high = F.greatest("from", "begin"), F.least(F.col("from") + F.col("length"), F.col("begin") + F.col("room"))
    parts = met.where((low < high) & (F.floor(low / capacity) == F.col("block"))).select(
        "piece", (low - F.col("from")).alias("skipped"), (high - low).alias("length"), "sequence_id",
        (F.col("used") + low - F.col("begin")).alias("offset"))
    return whole.unionByName(parts)


def _in_blocks(spans: DataFrame, begin: str, length: str, size: int) -> DataFrame:
    """Each span once per block of the line that it touches."""
    return spans.withColumn("block", F.explode(F.sequence(
        F.floor(F.col(begin) / size), F.floor((F.col(begin) + F.col(length) - 1) / size))))


def pack_documents(documents: DataFrame, definition: str, path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenize documents, close each with the end id, and pack them into sequences.

    `documents` has doc_id and text; `definition` is the tokenizer's JSON; the ids are written to `path`, a
    new folder. Returns one row per piece: doc_id, start, length, ids (four bytes each), doc_tokens, sequence_id
    and offset.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
     .mapInArrow(_encoded(shared, end_id, capacity), ENCODED)
     .withColumn("piece", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.schema(f"{ENCODED}, piece bigint").parquet(path)
    length = F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")).cast("long")
    placed = place_pieces(stored.select("piece", length.alias("length")), capacity)
    return placed.join(stored, "piece").select(
        "doc_id", (F.col("start") + F.col("skipped")).alias("start"), "length",
        F.substring("ids", (4 * F.col("skipped") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, in the ids of the 49k word vocabulary, packed into sequences of 4096 tokens.

    The tokenizer file is in `tokenizer_dir`, or else in the folder that TOKENIZER_DIR names. Columns: doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    packed = pack_documents(read_table(spark, tables_dir, "documents"), definition, f"{scratch_root(spark)}/packing")
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
