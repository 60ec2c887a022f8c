"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.llm import bytepair, mixing, near_text, quality, toxicity
from homefeed.session import checkpointed, scratch_root
from homefeed.sources.feed import read_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add _row, a number of each row's own, to documents read from Parquet.

    It is made of the row's file and its place in it, so it is the same each time that the files are read.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    files = checkpointed(placed.select("_path").distinct().withColumn(
        "_file", F.row_number().over(Window.orderBy("_path")).cast("long")))
    return placed.join(F.broadcast(files), "_path").withColumn(
        "_row", F.shiftleft("_file", 40) + F.col("_index")).select(*docs.columns, "_row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose neighbours in the labelled sample are mostly of low quality."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= quality.REJECT_BELOW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model) < toxicity.REJECT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows = with_row_keys(docs)
    groups = near_text.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    alike = checkpointed(groups.where("n_links > 0").select(F.col("doc_id").alias("_row"), "component_id"))
    first = alike.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("_first"))
    dropped = alike.join(first.select("_first._row"), "_row", "left_anti").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares.

    A document appears as often as the mix takes its words, rounded: not at all, once or twice. One
    without words takes no share of the mix and stays once. Documents are written in the order of the slots
    that they begin in, a repeated one at each of its own, so every stretch of them is close to the shares.
    """
    rows = with_row_keys(docs)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    # What takes no slot is spread evenly over the mix.
    anywhere = F.pmod(F.xxhash64("_row"), F.lit(mixing.SLOTS))
    slots = mixing.mix(rows, row_key=["_row"]).where(times > 0).select(
        "_row", F.explode(F.slice("pass_slots", F.lit(1), times)).alias("_slot"))
    return rows.join(slots, "_row").orderBy(F.coalesce("_slot", anywhere), "_row").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, with a check that they decode to its text."""
    return bytepair.round_trip(docs, bytepair.rank_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("intact").alias("decodes_to_text"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one wrote."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_root(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
