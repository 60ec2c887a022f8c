"""Key lookups from batch rows into dimensions.

A lookup is one left equi-join that preserves the batch's row count; adaptive execution broadcasts the
dimension when its measured size allows. Rows whose key has a NULL part can never match. They would all
hash to one partition, so an extra join column spreads them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(rows: DataFrame, side: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left equi-join ``rows`` to a lookup ``side`` whose keys are unique; row count is preserved.

    ``side`` holds the key columns and the attributes to attach. Keys compare with plain
    equality, so a NULL part never matches and gives NULL attributes.
    """
    keys = list(on)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])
    spread = F.when(complete, F.lit(0)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)))
    # The remainder by one is 0, but not a constant that the optimiser would fold out of the join keys.
    side = side.withColumn("_spread", F.pmod(F.xxhash64(*keys), F.lit(1)))
    return rows.withColumn("_spread", spread.cast("bigint")).join(side, [*keys, "_spread"], "left").drop("_spread")


def lookup_key(rows: DataFrame, dim: DataFrame, key_cols: Sequence[str], sk_col: str) -> DataFrame:
    """Attach ``sk_col`` to every row by exact equality on ``key_cols``; no match gives NULL."""
    return left_lookup(rows, dim.select(*key_cols, sk_col), key_cols)


def lookup_attributes(rows: DataFrame, side: DataFrame, key_col: str) -> DataFrame:
    """Attach a member's attributes by its surrogate key; a NULL or unknown key gives NULLs."""
    return left_lookup(rows, side, [key_col])
