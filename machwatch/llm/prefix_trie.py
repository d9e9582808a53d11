"""The prefix trie of conversations: what they share, turn by turn.

Conversations that begin alike share a node for each common first turn. They are put in
the order of their turns, so that every task holds one stretch of the trie; copies of a
conversation may lie in many tasks. Only the nodes on a stretch's first and last path
can continue in another task: they are the shard's roots.

Totals of subtrees are found by time-forward processing. A shard's nodes are read from
the deepest level up, and each sends its totals to its parent through a priority queue
that spills to disk; the parent is read later and finds them there. Shard roots keep
what they received. One more pass of the same kind over the roots of all shards joins
their parts and carries the totals to the top.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machwatch.session import broadcast_if_small, materialize

#: Messages that a priority queue holds in memory before it spills.
QUEUE_ROWS = 500_000
#: Rows of an Arrow batch that a task returns.
BATCH_ROWS = 10_000
#: Bytes of one turn in a path: 16 of its digest, 4 of its text's length.
_STEP = 20

_COLUMNS = {
    "shard": "int", "depth": "bigint", "node": "binary", "parent": "binary",  # a place in the trie
    "shared": "boolean",  # whether other shards may hold a part of the node
    "size": "bigint",  # UTF-8 bytes of the last turn's text
    "ends": "string",  # ids of the conversations that end here, or their digest once the node is whole
    "conv_id": "bigint", "n_convs": "bigint", "n_children": "bigint", "n_leaves": "bigint", "saved": "bigint",
}
_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns ascend by ``turn``, null first, and in a fixed order of their own where that
    ties; a null role or text is empty. ``conversations`` (conv_id) names any that have no turns. Rows without a
    conv_id belong to no conversation. Other columns are ignored.

    Returns one row per distinct sequence of first turns, the root of depth 0 included:
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (below it, or itself),
    ``saved_tokens`` (bytes of text stored once instead of once per conversation, in the
    whole subtree) and ``ends_sha256`` (digest of the ids, ascending and joined by
    commas, of the conversations that end there). No conversations give no rows.
    """
    pieces = materialize(_paths(turns, conversations).repartitionByRange("path", "conv_id")
                         .sortWithinPartitions("path", "conv_id").mapInArrow(_pieces, _SCHEMA), "trie-pieces")
    within = materialize(pieces.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
                         .mapInArrow(_totals_of_shards, _SCHEMA), "trie-totals")
    # Two paths for each shard, however many conversations there are.
    roots = materialize(within.where("shared").repartition(1).sortWithinPartitions(F.desc("depth"), "node", "shard")
                        .mapInArrow(_totals_of_roots, _SCHEMA), "trie-roots")

    inner = within.where("not shared")
    parents = inner.where("n_children > 0").select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("_inner"))
    tops = broadcast_if_small(roots.select(F.col("node").alias("parent"), F.col("conv_id").alias("_top")), "trie-tops")
    whole = (inner.join(parents, ["shard", "parent"], "left").unionByName(roots.withColumn("_inner", F.lit(None).cast("bigint")))
             .join(tops, "parent", "left"))
    return whole.select("conv_id", "depth", F.coalesce("_inner", "_top").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turns' digests and text lengths, joined to one
    binary path. Texts stay where they are; a turn takes 20 bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    step = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    steps = turns.select("conv_id", F.struct("turn", step.alias("step")).alias("s"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("s")), lambda s: s["step"])
    return (steps.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.unhex(F.array_join(ordered, "")).alias("path")))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(records, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(values, _ARROW[kind]) for values, kind in zip(zip(*rows), _COLUMNS.values())],
                                         names=list(_COLUMNS))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one stretch of conversations, in the order of their paths."""
    return _batches(_open_and_close(TaskContext.get().partitionId(), _records(batches)))


def _open_and_close(shard: int, conversations: Iterator[tuple]) -> Iterator[tuple]:
    """Open a node where a path leaves the one before, and close it after its last
    conversation. Only one path's nodes are held at a time."""
    path, nodes = None, []  # each node: depth, id, parent, on the first path, text size, ids that end there

    def closed(last: bool) -> tuple:
        depth, node, parent, first, size, ends = nodes.pop()
        return (shard, depth, node, parent, first or last, size, ",".join(map(str, ends)),
                ends[0] if ends else None, len(ends), 0, 0, 0)

    for conv_id, now in conversations:
        if path is None:
            nodes.append((0, b"", None, True, 0, []))
        first, common = path is None, 0
        if now == path:
            common = len(now) // _STEP
        elif path:
            while now[common * _STEP:][:_STEP] == path[common * _STEP:][:_STEP]:
                common += 1
        while len(nodes) > common + 1:
            yield closed(last=False)
        for at in range(common * _STEP, len(now), _STEP):
            step, parent = now[at:at + _STEP], nodes[-1][1]
            node = hashlib.sha256(parent + step).digest()[:16]
            nodes.append((len(nodes), node, parent, first, int.from_bytes(step[16:]), []))
        nodes[-1][5].append(conv_id)
        path = now
    while nodes:
        yield closed(last=True)


class SpillingQueue:
    """A priority queue of tuples, smallest first. What does not fit in memory waits
    in sorted runs, in unnamed scratch files that end with the task."""

    def __init__(self, rows: int | None = None):
        self._limit = rows or QUEUE_ROWS
        self._heap: list[tuple] = []
        self._runs: list[tuple] = []  # the next tuple of each run, the run's number and its rest

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._limit:
            run = self._stored(sorted(self._heap))
            heapq.heappush(self._runs, (next(run), len(self._runs), run))
            self._heap = []

    @staticmethod
    def _stored(items: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for i in range(0, len(items), 1000):
                pickle.dump(items[i:i + 1000], file)
            size, at = file.tell(), 0
            del items
            while at < size:
                file.seek(at)
                some = pickle.load(file)
                at = file.tell()
                yield from some

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return the items that begin with ``key``, which must be the smallest left."""
        while self._heap and self._heap[0][:len(key)] == key:
            yield heapq.heappop(self._heap)
        while self._runs and self._runs[0][0][:len(key)] == key:
            item, number, run = self._runs[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self._runs)
            else:
                heapq.heapreplace(self._runs, (following, number, run))
            yield item


def _totals_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = groupby(_records(batches), key=lambda r: r[0])
    return _batches(row for _, nodes in shards for row in _totals(nodes, roots=False))


def _totals_of_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(_totals(_records(batches), roots=True))


def _totals(pieces: Iterator[tuple], roots: bool) -> Iterator[tuple]:
    """Complete the nodes, deepest first. A node that other shards share gets its
    totals only with ``roots``, when the pieces of all shards come together."""
    queue = SpillingQueue()
    for (depth, node), parts in groupby(pieces, key=lambda r: (r[1], r[2])):
        members, n_convs, n_children, n_leaves, saved = [], 0, 0, 0, 0
        digest, texts = hashlib.sha256(), []
        for shard, _, _, parent, shared, size, ends, least, convs, children, leaves, below in parts:
            whole = roots or not shared
            if ends and whole:
                digest.update((("," if texts else "") + ends).encode())
                texts = [""]
            elif ends:
                texts = [ends]
            members += [] if least is None else [least]
            n_convs, n_children, n_leaves, saved = n_convs + convs, n_children + children, n_leaves + leaves, saved + below
        least = min(members, default=None)
        for _, _, low, convs, leaves, below in queue.take((-depth, node)):
            least = low if least is None else min(least, low)
            n_convs, n_children, n_leaves, saved = n_convs + convs, n_children + 1, n_leaves + leaves, saved + below
        if whole:
            n_leaves, saved = n_leaves or 1, saved + (n_convs - 1) * size
            if depth:
                queue.push((1 - depth, parent, least, n_convs, n_leaves, saved))
        yield (shard, depth, node, parent, shared, size, digest.hexdigest() if whole else "".join(texts),
               least, n_convs, n_children, n_leaves, saved)
