"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves,
each with its own projection and shift. A curve is cut into blocks of neighbouring
keys; a query looks at its own block and those beside it on every curve, and the
finds are merged and ranked by exact distance.

Where vectors spread evenly in many dimensions, neighbours share no block on any
curve. So a second pass over the first curve visits each further block whose box, in
the projection, may hold a vector nearer than the last one found. It makes the
result exact, and does little where vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machwatch.llm.grouping import map_groups
from machwatch.llm.vectors import dimensions, matrix, packed_vectors
from machwatch.session import materialize

CURVES, DIMENSIONS, BITS = 3, 8, 7
#: Vectors to fit the curves' scales and block bounds on. Every vector is indexed.
FIT_ROWS = 20_000
#: Vectors in a block, about; more where there would be over MOST_BLOCKS.
BLOCK_ROWS, MOST_BLOCKS = 4096, 16_384


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) whose coordinates
    have so many bits: the bits are turned from the top down as each level's
    orientation asks, then Gray-decoded and interleaved."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(n):
            on = (x[i] & q) != 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(on, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


class Curve:
    """One ordering: an orthonormal projection, a shifted grid and block bounds."""

    def __init__(self, sample: np.ndarray, blocks: int, seed: int):
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        self.axes = np.linalg.qr(rng.standard_normal((size, min(DIMENSIONS, size))))[0]
        at = sample @ self.axes
        spread = at.std(axis=0).max() * 8 + 1e-300
        self.low = at.mean(axis=0) - spread * (0.5 + rng.random(at.shape[1]) / 8)
        self.cell = spread * 1.125 / (1 << BITS)
        keys = np.sort(self._keys(at))
        self.bounds = keys[np.arange(1, blocks) * len(keys) // blocks]

    def _keys(self, at: np.ndarray) -> np.ndarray:
        return hilbert_keys(np.clip((at - self.low) / self.cell, 0, (1 << BITS) - 1), BITS)

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Projected points and the number of each one's block."""
        at = x @ self.axes
        return at, np.searchsorted(self.bounds, self._keys(at), side="right")


def _nearest(k: int):
    """The k nearest vectors of each query, within one group."""
    def ranked(group: pa.Table) -> pa.Table | None:
        asks = group["query"].to_numpy()
        if asks.all() or not asks.any():
            return None
        x, ids = matrix(group["vec"]), group["id"].to_numpy()
        queries, own, x, own_ids = x[asks], ids[asks], x[~asks], ids[~asks]
        rough = (x * x).sum(axis=1)[None, :] - 2 * queries @ x.T
        slack = 1e-9 * (1 + np.abs(rough).max())
        out: list[list[np.ndarray]] = [[], [], []]
        for q, query_id, near in zip(queries, own, rough):
            near[own_ids == query_id] = np.inf
            last = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
            take = np.flatnonzero((near <= last + slack) & (near < np.inf))
            distance = np.sqrt(((x[take] - q) ** 2).sum(axis=1))
            first = np.lexsort((own_ids[take], distance))[:k]
            out[0].append(np.full(len(first), query_id))
            out[1].append(own_ids[take][first])
            out[2].append(distance[first])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    return ranked


def _search(candidates: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Compare the queries of ``visits`` with the vectors of the blocks they
    visit (``block``, ``id``, ``vec`` on both sides).

    A block with more rows or visits than fit one task is dealt into parts, and
    each part of its rows meets each part of its visits. The table of parts has
    a row per block, so it is bounded by CURVES * MOST_BLOCKS.
    """
    both = candidates.withColumn("query", F.lit(False)).unionByName(visits.withColumn("query", F.lit(True)))
    parts = both.groupBy("block").agg(*[
        F.greatest(F.lit(1), F.ceil(F.count(F.when(F.col("query") == side, 1)) / BLOCK_ROWS)).cast("int").alias(name)
        for side, name in ((False, "rows"), (True, "asks"))])
    own, other = [F.when(F.col("query"), a).otherwise(b) for a, b in (
        (F.col("asks"), F.col("rows")), (F.col("rows"), F.col("asks")))]
    part = F.pmod(F.xxhash64("id"), own).cast("int")
    dealt = (both.join(F.broadcast(parts), "block").withColumn("part", part)
             .withColumn("meets", F.explode(F.sequence(F.lit(0), other - 1)))
             .select("block", F.when(F.col("query"), F.col("meets")).otherwise(F.col("part")).alias("row_part"),
                     F.when(F.col("query"), F.col("part")).otherwise(F.col("meets")).alias("ask_part"),
                     "query", "id", "vec"))
    return map_groups(dealt, ["block", "row_part", "ask_part"], _nearest(k), "query_id bigint, vec_id bigint, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    distance in double precision; ties go to the smaller id. A query's own id is
    no candidate. Vectors that are null, zero or not finite take no part; neither
    do rows without an id. With fewer candidates than ``k``, all are returned.
    """
    def valid(df: DataFrame) -> DataFrame:
        return packed_vectors(df, id_col, vector_col).where("vec is not null and id is not null")

    vectors, asked = materialize(valid(rows), "vectors"), materialize(valid(queries), "queries")
    if not (count := vectors.count()) or asked.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dimensions(vectors.select("vec").union(asked.select("vec")))
    sample = matrix(pa.array(r.vec for r in vectors.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vec").collect()))
    blocks = min(MOST_BLOCKS, -(-count // BLOCK_ROWS))
    curves = [Curve(sample, blocks, seed) for seed in range(CURVES)]

    def place(beside: int, curves: list[Curve]):
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column("vec")) if batch.num_rows else None
                for number, curve in enumerate(curves if x is not None else []):
                    own = curve.place(x)[1]
                    for step in range(-beside, beside + 1):
                        inside = (own + step >= 0) & (own + step < blocks)
                        block = pa.array(own + step + number * blocks, pa.int64())
                        yield pa.RecordBatch.from_arrays([block, *batch.columns], names=["block", "id", "vec"]).filter(pa.array(inside))
        return placed

    schema = "block bigint, id bigint, vec binary"
    windows = _search(vectors.mapInArrow(place(0, curves), schema), asked.mapInArrow(place(1, curves), schema), k)
    first = materialize(_best(windows, k), "nearest")

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, block = curves[0].place(matrix(batch.column("vec")))
                for b in np.unique(block):
                    own = at[block == b]
                    yield pa.RecordBatch.from_pydict({"block": [b] * at.shape[1], "axis": range(at.shape[1]),
                                                      "low": own.min(axis=0), "high": own.max(axis=0)})

    edges = (vectors.mapInArrow(boxes, "block bigint, axis bigint, low double, high double")
             .groupBy("block", "axis").agg(F.min("low").alias("low"), F.max("high").alias("high"))
             .orderBy("block", "axis").toPandas())  # DIMENSIONS rows per block
    numbers = edges.block.unique()
    low, high = (edges[c].to_numpy().reshape(len(numbers), -1) for c in ("low", "high"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, _ = curves[0].place(matrix(batch.column("vec")))
            reach = batch.column("reach").to_numpy(zero_copy_only=False)
            for i, (point, most) in enumerate(zip(at, reach)):
                away = np.linalg.norm(np.maximum(0, np.maximum(low - point, point - high)), axis=1)
                near = numbers[away <= most * (1 + 1e-9) + 1e-9]
                one = batch.slice(i, 1).select(["id", "vec"]).take(pa.array(np.zeros(len(near), int)))
                yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), *one.columns], names=["block", "id", "vec"])

    reach = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.max("score")).otherwise(F.lit(float("inf"))).alias("reach"))
    visits = (asked.join(reach, "id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
              .select("id", "vec", "reach").mapInArrow(visit, schema))
    rest = _search(vectors.mapInArrow(place(0, curves[:1]), schema), visits, k)
    columns = ["query_id", "vec_id", "score"]
    return _best(first.select(*columns).union(rest.select(*columns)), k).select("query_id", "rank", "vec_id", "score")
