"""Put a loaded warehouse and its document index right, in place.

Every repair writes only the days it changes, can be repeated after a failure, and changes nothing when
there is nothing left to repair. No row of a table is removed before those that replace it are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.operators import facts, normalize, repairs
from homefeed.plans import transform
from homefeed.plans.publish import republish_days, warehouse_tables
from homefeed.session import checkpointed, stored
from homefeed.sources.index import DocumentIndex
from homefeed.sources.warehouse import Warehouse

# Dimensions whose members are texts that may be written in several ways.
NAMED_DIMENSIONS = (specs.DIM_BROKER, specs.DIM_TYPE, specs.DIM_LOCATION)


def _days(rows: DataFrame, column: str = "insert_date") -> DataFrame:
    return stored(rows.select(F.col(column).alias("day")).distinct())


def load_missed_listings(wh: Warehouse, responses: DataFrame, index: DocumentIndex) -> DataFrame:
    """Load the listings that the feed first returned after their day was loaded; the added facts.

    New members come first, then the facts join those that their days already have.
    """
    missed = checkpointed(repairs.missed_listings(repairs.returned_listings(responses), wh.table(specs.FACT_TABLE)))
    batch = normalize.accepted(normalize.normalize(missed))
    transform.add_range_members(wh, batch)
    added = checkpointed(facts.fact_rows(batch, wh.dimensions()))
    wh.append(added, specs.FACT_TABLE)
    republish_days(warehouse_tables(wh), index, _days(added))
    return added


def repair_double_loads(wh: Warehouse, index: DocumentIndex) -> DataFrame:
    """Undo loads that ran more than once; all facts of the warehouse afterwards."""
    stay = checkpointed(repairs.single_loads(wh.table(specs.FACT_TABLE)))
    wh.replace_fact_days(stay)
    republish_days(warehouse_tables(wh), index, _days(stay), [specs.FACT_TABLE])
    return wh.table(specs.FACT_TABLE)


def merge_members(wh: Warehouse, index: DocumentIndex) -> DataFrame:
    """Merge members that differ only by case or spaces into the one with the smallest key; all facts afterwards.

    Facts are repointed before members go, so no fact ever names a missing member. Each removed key is
    recorded with the one that replaces it in `_merged_keys` beside the tables; a repeated run may record
    a key again.
    """
    merged = {spec: stored(repairs.alike_members(wh.table(spec.name), spec)) for spec in NAMED_DIMENSIONS}
    for spec, keys in merged.items():
        keys.select(F.lit(spec.name).alias("dimension"), "removed_key", "kept_key").write.mode("append").parquet(
            f"{wh.root}/_merged_keys")

    repointed = repairs.repointed_facts(wh.table(specs.FACT_TABLE), {spec.sk_col: keys for spec, keys in merged.items()})
    days = _days(repointed.where("_moved"))
    wh.rewrite_fact_days(repointed.join(days.withColumnRenamed("day", "insert_date"), "insert_date", "left_semi"))
    republish_days(warehouse_tables(wh), index, days, [specs.FACT_TABLE])

    for spec, keys in merged.items():
        if not keys.isEmpty():
            members, removed = wh.table(spec.name), keys.select(F.col("removed_key").alias(spec.sk_col))
            gone = _days(members.join(removed, spec.sk_col, "left_semi"), spec.delta_col)
            wh.replace_dimension(members.join(removed, spec.sk_col, "left_anti"), spec)
            republish_days(warehouse_tables(wh), index, gone, [spec.name])
    return wh.table(specs.FACT_TABLE)


def refresh_documents(index: DocumentIndex, responses: DataFrame, days: int = 3) -> DataFrame:
    """Bring the listings' documents up to date with the feed; the documents left.

    Prices and statuses become those last seen, and listings that no fetch returned for `days` days go.
    Days without a change aren't sent, and the others are replaced in one commit.
    """
    listings = index.stored().where(F.col("collection") == specs.FACT_TABLE)
    new = checkpointed(repairs.refreshed_documents(listings, responses, days))
    changed = _days(new.where("NOT doc <=> new_doc"), "day")
    kept = new.where("new_doc IS NOT NULL").join(changed, "day", "left_semi")
    index.replace_days(kept.select("doc_id", F.col("new_doc").alias("doc"), "day"), changed, specs.FACT_TABLE)
    fields = F.from_json("doc", "property_id bigint, list_price double, status string")
    return index.stored().where(F.col("collection") == specs.FACT_TABLE).select("doc_id", fields.alias("_f"), "doc").select(
        "doc_id", "_f.*", "doc")
