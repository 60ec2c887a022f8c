"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equal token length. Slot i stands at the golden-ratio point
frac(i * 0.618...), and the source whose span of cumulative weight holds that point fills it, so every
stretch of the mix is close to the target shares. A source's documents are shuffled and laid end to
end, and cut into blocks of the slots' length; its n-th slot takes its n-th block, going round again
where the target asks for more than the source has.

Token offsets are sums over (source, bucket) groups of hashed rows, so a source that holds most rows
is spread over many tasks. Everything is expressed with DataFrame functions.

A NULL text has no tokens, documents with a NULL source form a source of their own, and repeated rows
are each a document. A source or corpus without tokens gets a target of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.session import checkpointed
from homefeed.sources.feed import read_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
SLOTS = 1 << 17
BUCKETS = 512
GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


def running_totals(rows: DataFrame, group: str, bucket: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over all earlier rows of the group, bucket by bucket."""
    sums = rows.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        group, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, [group, bucket])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_before", "_within"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   repeats: float = MOST_REPEATS) -> DataFrame:
    """Each source's token target.

    `sizes` has source and size. Sources in code-point order, NULL last, take the weights in turn and
    share `share` times all tokens. No target exceeds `repeats` times its source: with sources sorted by
    the level at which they fill up, the ones before some point are full and the rest split what is left.
    Returns source, number (from 0), source_size and target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int")))
        .withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    )
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everything = Window.partitionBy()
    upto = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(upto), F.lit(0.0))
    level = sources.withColumn("_level", left / F.sum("weight").over(onward))
    # The first source that its share doesn't fill fixes the level for itself and all after it.
    fixed = F.min(F.when(F.col("_level") * F.col("weight") < F.col("most"), F.struct(
        F.col("most") / F.col("weight"), F.col("number"), F.col("_level")))).over(everything)
    return level.select(
        "source", F.col("number").cast("long"), "source_size",
        F.least("most", F.coalesce(fixed["_level"] * F.col("weight"), F.col("most"))).alias("target"))


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The slots that each source fills: number, turn (from 0, per source) and slot.

    The unit interval is cut into cells, each source lists the cells that its span touches, and points
    meet sources cell by cell.
    """
    everything = Window.partitionBy()
    upto = Window.orderBy("number")
    cells = 1 << 12
    spans = (
        targets.where("target > 0")
        .withColumn("_high", F.sum("target").over(upto) / F.sum("target").over(everything))
        .withColumn("_low", F.coalesce(F.lag("_high").over(upto), F.lit(0.0)))
        .select("number", "_low", "_high", F.explode(F.sequence(
            F.floor(F.col("_low") * cells), F.floor(F.col("_high") * cells))).alias("_cell"))
    )
    spark = targets.sparkSession
    points = spark.range(slots).select(
        F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("_point"))
    filled = (
        points.withColumn("_cell", F.floor(F.col("_point") * cells)).join(spans, "_cell")
        .where("_point >= _low AND _point < _high")
        .select("number", "slot", F.floor(F.col("slot") * BUCKETS / slots).alias("_part"), F.lit(1).alias("_one"))
    )
    return running_totals(filled, "number", "_part", [F.col("slot")], "_one", "turn").select("number", "turn", "slot")


def mix(documents: DataFrame, slots: int = SLOTS, row_key: Sequence[str] = ()) -> DataFrame:
    """How much of each document the mix takes, and from which slot on.

    `documents` has doc_id, source and text; other columns are ignored. Returns doc_id, source, size,
    source_size, target, taken (tokens, repeats counted), first_slot (NULL where nothing is taken),
    pass_slots (the first slot of each time that the source is gone through) and the columns of `row_key`,
    which tell rows with equal ids apart.
    A source takes its target, rounded; a source with more turns than slots fills the end of the mix.
    """
    sizes = checkpointed(documents.select(
        "doc_id", "source", *row_key, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = checkpointed(source_targets(sizes))
    length = F.greatest(F.ceil(F.sum("target").over(Window.partitionBy()) / slots), F.lit(1)).cast("long")
    goals = targets.withColumn("_length", length).withColumn("_goal", F.round("target").cast("long"))
    placed = (
        sizes.join(goals.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source").withColumn("_shuffled", F.xxhash64("doc_id", "size"))
        .withColumn("_bucket", F.pmod("_shuffled", F.lit(BUCKETS)))
    )
    shuffled = [F.col("_shuffled"), F.col("doc_id"), *map(F.col, row_key)]
    laid = running_totals(placed, "number", "_bucket", shuffled, "size", "_start").withColumn(
        "_place", F.row_number().over(Window.partitionBy("number", "_bucket").orderBy(*shuffled)))
    document = ["number", "_bucket", "_place", "doc_id", "source", "size", "source_size", "target", *row_key]
    passes = laid.withColumn(
        "_pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    begin = F.col("_pass") * F.col("source_size") + F.col("_start")
    stretches = passes.withColumn("_from", begin).withColumn(
        "_to", F.least(begin + F.col("size"), F.col("_goal")))
    pieces = (
        stretches.withColumn("turn", F.explode_outer(F.when(
            F.col("_from") < F.col("_to"),
            F.sequence(F.floor(F.col("_from") / F.col("_length")), F.floor((F.col("_to") - 1) / F.col("_length"))))))
        .withColumn("_taken", F.when(
            F.col("turn").isNotNull(),
            F.least("_to", (F.col("turn") + 1) * F.col("_length"))
            - F.greatest("_from", F.col("turn") * F.col("_length"))))
    )
    timed = pieces.join(schedule(targets, slots), ["number", "turn"], "left").withColumn(
        "slot", F.when(F.col("turn").isNotNull(), F.coalesce("slot", F.lit(slots) + F.col("turn"))))
    return (
        timed.groupBy(*document)
        .agg(F.coalesce(F.sum("_taken"), F.lit(0)).alias("taken"), F.min("slot").alias("first_slot"),
             F.array(*[F.min(F.when(F.col("_pass") == k, F.col("slot"))) for k in range(MOST_REPEATS)]).alias("pass_slots"))
        .drop("number", "_bucket", "_place")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources weighted 5, 2, 1 in turn."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot")
