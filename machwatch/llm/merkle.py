"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves, ordered inside their group (a source, say). Runs of up to
``FANOUT`` neighbouring nodes become one parent, level by level, until each group has
one node; the groups' nodes then form a tree of their own in the same way. All digests
are SHA-256 over the children's digests as lower-case hexadecimal text.

To check a row, its digest is folded up to the root. A parent keeps, for each child
slot, a copy of its hash state just before that child. Folding resumes the state of the
row's slot with the new digest and the siblings to its right; what lies to the left is
never hashed again.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from machwatch.session import broadcast_if_small, materialize, new_run_dir
from machwatch.sources.store import read_in_order, write_in_order

#: Children of a parent, at most.
FANOUT = 16
#: Leaves that are counted together, to find where each group begins.
BLOCK = 65_536
#: Characters of a digest written as hexadecimal text.
_HEX = 64


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's columns: each as its UTF-8 length, a colon and its text,
    a null as a dash, so that no two different rows are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Build the tree over the digests in column ``leaf``.

    Leaves ascend by ``order`` inside their ``group``, nulls first, and by digest
    where that ties, so repeated rows are leaves of their own; groups ascend too,
    null first. Returns one row per run of neighbouring leaves:

    * ``rows``: their rows, as structs of all columns given, whatever their names;
    * ``subroot``, ``root``: digests of the group's tree and of the whole;
    * ``parents``, ``slots``: for each parent from the run to the root, its children's
      digests, joined, and the place that the path comes from. The run itself is the
      first parent and has no slot yet. It is missing where a group has a single leaf,
      which is its subroot.

    No rows give an empty manifest.
    """
    # Sorting by range reads its input twice; digests are cheap to read, rows may not be.
    rows = materialize(rows, "merkle-digests")
    leaves = _numbered(rows.select(F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("digest"),
                                   F.struct(*rows.columns).alias("row")),
                       F.asc_nulls_first("g"), F.asc_nulls_first("o"), "digest")
    # A large group spans many blocks of positions, so no key of this join is large.
    leaves = leaves.withColumn("block", F.floor(F.col("position") / BLOCK))
    own = Window.partitionBy("g")
    blocks = (leaves.groupBy("g", "block").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(F.col("g").alias("_g"), F.col("block").alias("_block"), F.min("first").over(own).alias("tree"),
                      F.sum("n").over(own).alias("width")))
    leaves = leaves.join(broadcast_if_small(blocks, "merkle-groups"),
                         F.col("g").eqNullSafe(F.col("_g")) & (F.col("block") == F.col("_block")))
    runs = materialize(_parents(leaves.withColumn("place", F.col("position") - F.col("tree")), "row"), "merkle-runs")
    levels = _climb(runs.drop("items"))

    # The trees' top nodes, in the order of their first leaves, are the leaves of the upper tree.
    tops = materialize(reduce(DataFrame.unionByName, [n.where("width = 1").select("tree", "digest") for n in levels]),
                       "merkle-subroots")
    upper = _numbered(tops.withColumnRenamed("tree", "group"), "group").select(
        "group", F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("place"), "digest",
        F.lit(tops.count()).cast("bigint").alias("width"))
    upper_levels = _climb(upper)
    root = upper_levels[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<string>").alias("parents"),
                                   F.array().cast("array<int>").alias("slots"))
    outer = _descend(upper_levels, root).join(upper, ["tree", "place"]).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "parents", "slots")
    paths = _descend(levels, outer).select("tree", "place", "subroot", "root", F.col("parents").alias("above"), "slots")
    first = F.when(F.col("children") != F.col("digest"), F.array("children")).otherwise(F.array().cast("array<string>"))
    return runs.join(paths, ["tree", "place"]).select(
        F.col("items").alias("rows"), "subroot", "root", F.concat(first, "above").alias("parents"), "slots")


def _numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    path = f"{new_run_dir(rows.sparkSession, 'merkle')}/nodes"
    write_in_order(rows, path, *order)
    return read_in_order(rows.sparkSession, path, "position")


def _parents(nodes: DataFrame, *item: str) -> DataFrame:
    """The next level of trees of ``width`` nodes each: runs of up to ``FANOUT``
    nodes by ``place``, never more in one group."""
    child = F.struct("place", "digest", *item)
    found = (nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
             .agg(F.sort_array(F.collect_list(child)).alias("_c"), F.first("width").alias("_w")))
    children = F.array_join(F.transform("_c", lambda c: c["digest"]), "")
    # A tree's only node stays as it is.
    return found.select("tree", "place", F.ceil(F.col("_w") / FANOUT).alias("width"), children.alias("children"),
                        F.when(F.col("_w") > 1, F.sha2(children, 256)).otherwise(children).alias("digest"),
                        *[F.transform("_c", lambda c: c[i]).alias("items") for i in item])


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees, from ``nodes`` to where each has one node left.
    Each level is stored; together they are a fifteenth of the nodes."""
    levels = [nodes]
    width = nodes.agg(F.max("width")).first()[0] or 1
    while width > 1:
        levels.append(materialize(_parents(levels[-1].where("width > 1")), "merkle-level"))
        width = -(-width // FANOUT)
    return levels


def _descend(levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The way up from each node of the lowest level: ``parents`` and ``slots``.
    ``outer`` continues it above the trees' top nodes, one row per tree. A parent
    meets only its own children, so no key of the joins is large."""
    kept = [c for c in outer.columns if c not in ("tree", "parents", "slots")]
    paths = None
    for i in range(len(levels) - 1, -1, -1):
        top = levels[i].where("width = 1").select("tree", "place").join(outer, "tree")
        if paths is not None:
            above = levels[i + 1].select("tree", "place", "children").join(paths, ["tree", "place"])
            above = above.withColumnRenamed("place", "_up")
            lower = levels[i].where("width > 1").select("tree", "place", F.floor(F.col("place") / FANOUT).alias("_up"))
            top = top.unionByName(lower.join(above, ["tree", "_up"]).select(
                "tree", "place", *kept, F.concat(F.array("children"), "parents").alias("parents"),
                F.concat(F.array((F.col("place") % FANOUT).cast("int")), "slots").alias("slots")))
        paths = top
    return paths


@lru_cache(maxsize=64)
def _states(children: str) -> list:
    """A parent's hash state before each child slot."""
    state, before = hashlib.sha256(), []
    for i in range(0, len(children), _HEX):
        before.append(state.copy())
        state.update(children[i:i + _HEX].encode())
    return before


def _fold(digest: str, children: str, slot: int) -> str:
    """The parent's digest with ``digest`` in ``slot``: the state before the slot
    goes on with it and the siblings to the right."""
    state = _states(children)[slot].copy()
    state.update((digest + children[(slot + 1) * _HEX:]).encode())
    return state.hexdigest()


def _siblings(children: str, slot: int) -> str:
    return children[:slot * _HEX] + children[(slot + 1) * _HEX:]


def _folded(digests: pd.Series, parents: pd.Series, slots: pd.Series) -> pd.Series:
    out = []
    for own, way, places in zip(digests, parents, slots):
        run, above = (way[0], way[1:]) if len(way) > len(places) else ("", way)
        shared = "".join(_siblings(c, s) for c, s in zip(above, places)).encode()
        checked = []
        for i, digest in enumerate(own):
            proof = hashlib.sha256(_siblings(run, i).encode() if run else b"")
            proof.update(shared)
            if run:
                digest = _fold(digest, run, i)
            for children, slot in zip(above, places):
                digest = _fold(digest, children, slot)
            checked.append({"proof_sha256": proof.hexdigest(), "folded_root": digest})
        out.append(checked)
    return pd.Series(out, dtype=object)


def verify(tree: DataFrame, digest: str) -> DataFrame:
    """Fold each row's present digest, its column ``digest``, up a manifest's tree.

    Returns one row per leaf: ``row`` as given to ``manifest``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of all siblings on its way, from the run to the root, left
    to right), ``folded_root`` and ``verified``: whether that equals the root.
    """
    folded = pandas_udf(_folded, "array<struct<proof_sha256:string,folded_root:string>>")
    checked = tree.withColumn("_f", folded(F.transform("rows", lambda r: r[digest]), "parents", "slots"))
    flat = checked.select("subroot", "root", F.explode(F.arrays_zip("rows", "_f")).alias("_z"))
    return flat.select(F.col("_z.rows").alias("row"), "subroot", "root", "_z._f.proof_sha256", "_z._f.folded_root",
                       (F.col("_z._f.folded_root") == F.col("root")).alias("verified"))
