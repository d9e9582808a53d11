"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of its word shingles. Fingerprints a few bits apart are found exactly:
a tree of vantage points deals them into shards by Hamming distance, and a
fingerprint also visits every shard that the triangle inequality cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from machwatch.llm.components import connected_components
from machwatch.llm.grouping import map_groups, smallest_labels, split_groups
from machwatch.session import materialize

#: Fingerprints to fit the tree on. Every fingerprint is indexed.
TREE_SAMPLE = 32_768
#: Fingerprints in a shard of the tree, about.
SHARD_ROWS = 1024
#: Rows of a shard compared at once.
BLOCK_ROWS = 16_384


def document_fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """The SimHash of one text over shingles of so many words.

    Letters A-Z count as lower case; words are separated by ASCII white space.
    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    n = len(tokens) - words + 1
    if n <= 1:
        return xxhash.xxh64_intdigest(line, seed)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps[:n - 1] + 1).tolist()]
    ends = [*gaps[words - 1:].tolist(), len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, words: int = 3) -> Column:
    """Fingerprint of a text column as BIGINT (the 64 bits, signed)."""
    @pandas_udf("bigint")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([document_fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return hashed(F.col(text) if isinstance(text, str) else text)


class VantageTree:
    """Shards of 64-bit fingerprints. A node holds a vantage point and the
    median distance to it; nearer fingerprints go left, others right."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.nodes: list[tuple[np.uint64, int, int, int]] = []
        self.shards = 0
        self._rng = np.random.default_rng(7)
        self._least = max(4, len(sample) // max(1, shards))
        self.root = self._grow(sample)

    def _grow(self, own: np.ndarray) -> int:
        """Index of the new node, or -1 - the number of a new shard."""
        if len(own) > self._least:
            tries = self._rng.choice(own, 12)
            distances = [np.bitwise_count(own ^ v) for v in tries]
            best = int(np.argmax([d.std() for d in distances]))
            middle = int(np.median(distances[best]))
            near = distances[best] <= middle
            if near.any() and not near.all():
                at = len(self.nodes)
                self.nodes.append((tries[best], middle, 0, 0))
                self.nodes[at] = (tries[best], middle, self._grow(own[near]), self._grow(own[~near]))
                return at
        self.shards += 1
        return -self.shards

    def visits(self, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``prints``, the shard each visits, and whether that is its
        home. Shards before a fingerprint's home are left out: their own
        fingerprints visit it."""
        found: list[tuple[np.ndarray, int, np.ndarray]] = []
        home = np.zeros(len(prints), np.int64)

        def walk(node: int, rows: np.ndarray, at_home: np.ndarray) -> None:
            if not len(rows):
                return
            if node < 0:
                home[rows[at_home]] = -node
                found.append((rows, -node, at_home))
                return
            point, middle, near, far = self.nodes[node]
            distance = np.bitwise_count(prints[rows] ^ point).astype(np.int64)
            left, right = distance <= middle + bits, distance > middle - bits
            inside = distance <= middle
            walk(near, rows[left], (at_home & inside)[left])
            walk(far, rows[right], (at_home & ~inside)[right])

        walk(self.root, np.arange(len(prints)), np.ones(len(prints), bool))
        rows = np.concatenate([r for r, _, _ in found])
        shard = np.concatenate([np.full(len(r), s) for r, s, _ in found])
        at_home = np.concatenate([h for _, _, h in found])
        keep = shard >= home[rows]
        return rows[keep], shard[keep], at_home[keep]


def _close_links(bits: int):
    """For one block pair of a shard: links that join the fingerprints at most
    ``bits`` apart, one for each fingerprint at most."""
    def linked(group: pa.Table) -> pa.Table | None:
        prints = group["fp"].to_numpy().view(np.uint64)
        at_home, block = group["home"].to_numpy(), group["block"].to_numpy()
        lo, hi = group["lo"][0].as_py(), group["hi"][0].as_py()
        left, right = [], []
        for mine, theirs in ([(lo, lo)] if lo == hi else [(lo, hi), (hi, lo)]):
            own, others = np.flatnonzero(at_home & (block == mine)), np.flatnonzero(block == theirs)
            for i in range(0, len(own), 512):
                part = own[i:i + 512]
                a, b = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[others][None, :]) <= bits)
                a, b = part[a], others[b]
                differ = prints[a] != prints[b]
                left.append(a[differ])
                right.append(b[differ])
                if sum(map(len, left)) > 4_000_000:  # a large group of close prints: keep what joins them
                    label = smallest_labels(len(prints), np.concatenate(left), np.concatenate(right))
                    left, right = [np.flatnonzero(label != np.arange(len(label)))], []
                    right = [label[left[0]]]
        a, b = np.concatenate(left or [[]]).astype(int), np.concatenate(right or [[]]).astype(int)
        if not len(a):
            return None
        nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = smallest_labels(len(nodes), flat[:len(a)], flat[len(a):])
        moved = np.flatnonzero(label != np.arange(len(label)))
        signed = prints.view(np.int64)
        return pa.table({"a": signed[nodes[moved]], "b": signed[nodes[label[moved]]]})

    return linked


def linked_fingerprints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Join distinct fingerprints (column ``fp``) at most ``bits`` apart.

    Returns links ``a``, ``b`` whose connected components are exactly those of
    all close pairs; the pairs of a group themselves are not written out.
    """
    sample = (prints.orderBy(F.xxhash64("fp")).limit(TREE_SAMPLE).toPandas()["fp"]
              .to_numpy(np.int64).view(np.uint64))
    tree = VantageTree(sample, shards=prints.count() // SHARD_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fp").to_numpy()
            if len(own):
                rows, shard, home = tree.visits(own.view(np.uint64), bits)
                yield pa.RecordBatch.from_pydict({"shard": shard.astype(np.int32), "fp": own[rows], "home": home})

    dealt = prints.select("fp").mapInArrow(deal, "shard int, fp bigint, home boolean")
    return map_groups(split_groups(dealt, "shard", "fp", BLOCK_ROWS), ["shard", "lo", "hi"],
                      _close_links(bits), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = 3, bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (BIGINT) and
    ``component_id``, the smallest id reachable over fingerprints at most
    ``bits`` apart, itself included. Null and empty texts have fingerprint 0 and
    are linked like any other. Null ids are passed over for ``component_id``,
    which is null where a group has no other; repeated ids keep their rows.
    """
    hashed = materialize(documents.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                          fingerprint(text_col, words).alias("fp")), "fingerprints")
    return _grouped(hashed, bits).select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def _grouped(hashed: DataFrame, bits: int) -> DataFrame:
    """Add ``root`` (a fingerprint) and ``component_id`` to rows of ``doc_id`` and ``fp``."""
    prints = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected_components(linked_fingerprints(prints, bits))
    placed = (prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(placed.select("fp", "root").join(smallest, "root"), "fp")


def drop_near_duplicates(documents: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """Keep one document of each group: the one of the smallest ``doc_id``.

    All columns are returned. Of rows that share that id, or of a group without
    ids, one row stays.
    """
    row, fp = "_simhash_row", "_simhash_fp"
    staged = materialize(documents.withColumn(fp, fingerprint("text", words))
                         .withColumn(row, F.monotonically_increasing_id()), "documents")
    hashed = staged.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(fp).alias("fp"), F.col(row))
    first = (_grouped(hashed, bits).where("doc_id <=> component_id")
             .groupBy("root").agg(F.min(row).alias(row)))
    return staged.join(first.select(row), row, "left_semi").select(*documents.columns)
