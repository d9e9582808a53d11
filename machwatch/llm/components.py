"""Connected components of a link table, as alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machwatch.session import discard, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``: BIGINT) with their component.

    Returns ``node`` and ``root``, the smallest node of its component, one row
    for each node of a link between two different nodes. Self links and
    repeated links do nothing; an empty table gives no rows.

    Each round replaces links by links to the smallest neighbour, first for the
    larger neighbours of every node, then for the smaller ones; the number of
    rounds grows with the logarithm of the longest path. Rounds are aggregates
    and joins, so a node with any number of links stays splittable, and each
    round is written to the shared work folder, so lost executors cost one
    round at most. No link reaches the driver.
    """
    spark = links.sparkSession
    ordered = (links.where("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    current, path = stage(ordered, "links")
    seen = _fingerprint(current)
    while True:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        low = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = (upper.join(low, "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        following, next_path = stage(lower, "links")
        discard(spark, path)
        now = _fingerprint(following)
        current, path = following, next_path
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Count and hash sums of the links: equal for equal sets of links."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")),
                    F.sum(F.hash("b", "a").cast("long"))).first()
    return tuple(row)
