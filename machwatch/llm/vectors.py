"""Embedding columns as plain bytes, which shuffle and compare cheaply."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` (BIGINT) and ``vec``: the components as little-endian doubles, or
    null for a vector that is null, empty, zero or holds null or non-finite
    components. One row per input row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype("<f8")  # null components are NaN
            sizes = np.array(lists.value_lengths().fill_null(0))
            ends = np.cumsum(sizes)
            packed = []
            for start, end in zip((ends - sizes).tolist(), ends.tolist()):
                own = values[start:end]
                packed.append(own.tobytes() if np.isfinite(own).all() and own.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "vec"])

    return (rows.select(F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>"))
            .mapInArrow(pack, "id bigint, vec binary"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed vectors as the rows of a matrix. All must have one size."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def dimensions(vectors: DataFrame) -> int:
    """Components of the packed vectors; 0 if there are none. Vectors of
    different sizes are an error."""
    low, high = vectors.agg(F.min(F.octet_length("vec")), F.max(F.octet_length("vec"))).first()
    if low != high:
        raise ValueError("vectors have different numbers of components")
    return (low or 0) // 8
