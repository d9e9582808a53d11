"""Near-duplicate embeddings by sign hashing, exact check and components.

Each of several tables hashes a vector to the signs of its products with random
hyperplanes. Vectors that share a bucket in any table are compared by exact cosine,
and the links found are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machwatch.llm.components import connected_components
from machwatch.llm.grouping import map_groups, smallest_labels, split_groups
from machwatch.llm.vectors import dimensions, matrix, packed_vectors
from machwatch.session import materialize

#: Vectors in a bucket of random data, about.
BUCKET_ROWS = 512
#: Share of pairs just at the threshold that no table brings together.
MISSED = 0.001
#: Rows of a bucket compared at once.
BLOCK_ROWS = 2048


def table_sizes(rows: int, cosine: float) -> tuple[int, int]:
    """Bits of a bucket key, so that buckets stay near ``BUCKET_ROWS``, and the
    tables then needed to miss ``MISSED`` of the pairs at the threshold."""
    bits = max(1, round(math.log2(max(2, rows / BUCKET_ROWS))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-together))


class SignTables:
    """Bucket keys of vectors in each table."""

    def __init__(self, size: int, bits: int, tables: int):
        self.planes = np.random.default_rng(11).standard_normal((size, tables * bits))
        self.bits, self.tables = bits, tables

    def keys(self, unit: np.ndarray) -> np.ndarray:
        signs = (unit @ self.planes > 0).reshape(len(unit), self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = matrix(column)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very small and large vectors finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(tables: SignTables, cosine: float):
    """Links within one block pair of a bucket. A pair that an earlier table
    already brings together is left to that table, so that each counts once."""
    def compared(group: pa.Table) -> pa.Table | None:
        unit = _unit(group["vec"])
        keys = tables.keys(unit)
        block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
        lo, hi = group["lo"][0].as_py(), group["hi"][0].as_py()
        table = group["bucket"][0].as_py() >> 40
        rows, others = np.flatnonzero(block == lo), np.flatnonzero(block == hi)
        links, left, right = np.zeros(len(unit)), [], []
        for i in range(0, len(rows), 256):
            own = rows[i:i + 256]
            a, b = np.nonzero(unit[own] @ unit[others].T >= cosine)
            a, b = own[a], others[b]
            fresh = (a < b if lo == hi else a != b) & ~(keys[a, :table] == keys[b, :table]).any(axis=1)
            a, b = a[fresh], b[fresh]
            links += np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit))
            left.append(a)
            right.append(b)
        found = np.flatnonzero(links)
        if not len(found):
            return None
        label = smallest_labels(len(unit), np.concatenate(left), np.concatenate(right))
        node = group["node"].to_numpy()
        return pa.table({"a": node[found], "b": node[label[found]], "links": links[found].astype(np.int64)})

    return compared


def near_duplicates(rows: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Links and group of every vector.

    Returns one row per input row: ``vec_id``; ``n_links``, the other vectors
    with at least this cosine; ``component_id``, the smallest id reachable by
    links, itself included; ``kept``, whether that is its own. Vectors that are
    null, zero or not finite link with nothing. Equal vectors are compared once
    and counted with their number. Rows with a null id count as vectors; their
    component is that of the others, or null.
    """
    packed = packed_vectors(rows, id_col, vector_col).withColumn("digest", F.md5("vec"))
    packed = materialize(packed, "vectors")
    classes = materialize(packed.where("vec is not null").groupBy("digest")
                          .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vec").alias("vec"))
                          .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    tables = SignTables(dimensions(classes), *table_sizes(classes.count(), cosine))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = tables.keys(_unit(batch.column("vec")))
                for table in range(tables.tables):
                    bucket = pa.array(keys[:, table] | table << 40)
                    yield pa.RecordBatch.from_arrays([bucket, *batch.columns], names=["bucket", *batch.schema.names])

    dealt = classes.select("node", "copies", "vec").mapInArrow(deal, "bucket bigint, node bigint, copies bigint, vec binary")
    found = materialize(map_groups(split_groups(dealt, "bucket", "node", BLOCK_ROWS), ["bucket", "lo", "hi"],
                                   _compare(tables, cosine), "a bigint, b bigint, links bigint"), "vector-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = (classes.select("digest", "node", "first_id", "copies").join(links, "node", "left")
              .join(connected_components(found), "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = placed.join(smallest, "root").select(
        "digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (packed.select("id", "digest").join(known, "digest", "left")
            .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")))
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
