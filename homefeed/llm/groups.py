"""Comparing the members of groups without ever holding a whole large group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "kind string, a bigint, b bigint"


def meet_in_blocks(rows: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """Deal each group's members out so that every two of them meet in exactly one task.

    A group of more than `most` members is cut into blocks, and each pair of blocks gets a task of its
    own. Groups of one are left out. Adds first, second (the task's blocks) and own (the member's).
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_members")).where("_members > 1")
    blocks = F.ceil(F.col("_members") / most)
    return (
        rows.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64(member), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("first", F.least("own", "_other")).withColumn("second", F.greatest("own", "_other"))
        .drop("_members", "_other")
    )


def deal_tasks(met: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Bring the rows of each task of `meet_in_blocks` together, for `groups_of` to read."""
    task = [*keys, "first", "second"]
    return met.repartition(*task).sortWithinPartitions(*task, member)


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """The columns of each run of rows with equal keys, from batches sorted by them."""
    held: dict[str, list] = {}
    for batch in batches:
        columns = batch.to_pydict()
        if not batch.num_rows:
            continue
        marks = list(zip(*(columns[k] for k in keys)))
        cuts = [0, *(i for i in range(1, len(marks)) if marks[i] != marks[i - 1]), len(marks)]
        for start, end in zip(cuts, cuts[1:]):
            part = {name: values[start:end] for name, values in columns.items()}
            if held and tuple(held[k][0] for k in keys) == marks[start]:
                for name, values in part.items():
                    held[name] += values
            else:
                if held:
                    yield held
                held = part
    if held:
        yield held


def summarise_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray, copies: np.ndarray) -> list[tuple]:
    """Links between members as a few rows: how many each has, and edges that keep them connected.

    `left` and `right` index `ids`. Gives ("links", id, linked rows, counting copies) and ("edge", id, id).
    """
    counts = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    root = np.arange(len(ids))
    while True:
        # Every link lowers both roots to the smaller one, then paths are shortened.
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(counts)
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ([("links", int(ids[i]), int(counts[i])) for i in linked]
            + [("edge", int(ids[i]), int(ids[root[i]])) for i in moved])


def found_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of `summarise_links` as a batch of FOUND."""
    kinds, a, b = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["kind", "a", "b"])
