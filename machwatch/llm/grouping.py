"""Bounded groups for work that compares the rows of a group with each other.

``split_groups`` deals groups of any size into pairs of blocks, so that a group
holding a third of all rows becomes many small tasks and no pair of rows is
missed. ``map_groups`` then hands each group to a function as one Arrow table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machwatch.session import broadcast_if_small

def split_groups(df: DataFrame, key: str, row_hash: str, block_rows: int) -> DataFrame:
    """Add ``lo``, ``hi`` and ``block`` so that rows sharing ``(key, lo, hi)``
    number about ``2 * block_rows`` at most, and any two rows of a ``key`` meet
    in at least one such group (exactly one, if their blocks differ).

    A group of up to ``block_rows`` rows has the one block 0. A larger one is
    dealt into n blocks by ``row_hash``; each row then goes to the n block pairs
    that hold its own block.
    """
    blocks = F.ceil(F.col("count") / block_rows).cast("int").alias("_n")
    large = broadcast_if_small(df.groupBy(key).count().where(F.col("count") > block_rows).select(key, blocks),
                               "large-groups")
    dealt = (df.join(large, key, "left")
             .withColumn("_n", F.coalesce("_n", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64(row_hash), F.col("_n")).cast("int")))
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
            .withColumn("lo", F.least("block", "_other"))
            .withColumn("hi", F.greatest("block", "_other"))
            .drop("_n", "_other"))


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table | None],
               schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each group of integer ``keys``.

    Rows are shuffled and sorted by key, and each task walks its groups in
    order, which costs far less per group than starting a Python call for each.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
            cuts = np.flatnonzero((cols[1:] != cols[:-1]).any(axis=1)) + 1
            edges = [0, *cuts.tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                key = cols[start].tolist()
                if waiting and key != last:
                    yield from apply(waiting)
                    waiting = []
                waiting.append(batch.slice(start, end - start))
                last = key
        if waiting:
            yield from apply(waiting)

    def apply(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = function(pa.Table.from_batches(parts))
        if out is not None:
            yield from out.to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(walk, schema)


def smallest_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by the links ``left``-``right``: each node's
    smallest reachable node."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
