"""Stored results: hourly partials by date, and rollups published as
versions so that readers never see a half-written table."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from machwatch.functions.calendar import normalize_timeframe
from machwatch.session import discard

# Folder of a published table's or model's pointer files, one per version.
POINTERS = "_current"


def write_partials(partials: DataFrame, path: str) -> None:
    """Store hourly partials partitioned by date. With dynamic partition
    overwrite only the dates present in ``partials`` are replaced. Rows are
    brought together by date first, for few files; a date of a large fleet is
    split over several tasks."""
    (partials.withColumn("date", F.to_date("hour")).hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def read_partials(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("date")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file through the Hadoop file system, atomically:
    written under a temporary name and renamed into place."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def set_pointer(spark: SparkSession, folder: str, value: str) -> None:
    """Point ``folder`` at ``value``, a version inside it. Pointers are numbered
    files; a new one is renamed into place beside the old ones, so a stop at any
    moment leaves the previous or the new version current."""
    fs, p, jvm = _fs(spark, f"{folder}/{POINTERS}")
    fs.mkdirs(p)
    last = max([int(n) for n in _pointer_names(fs, p)], default=0)
    fresh = jvm.org.apache.hadoop.fs.Path(p, f".new-{uuid.uuid4().hex[:8]}")
    out = fs.create(fresh, False)
    out.write(bytearray(value.encode("utf-8")))
    out.close()
    if not fs.rename(fresh, jvm.org.apache.hadoop.fs.Path(p, f"{last + 1:012d}")):
        raise OSError(f"could not publish {value!r} under {folder}: another writer was first")


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """The current version that ``folder`` points at, or None before the first."""
    fs, p, _ = _fs(spark, f"{folder}/{POINTERS}")
    names = _pointer_names(fs, p) if fs.exists(p) else []
    return read_text_file(spark, f"{folder}/{POINTERS}/{max(names)}") if names else None


def _pointer_names(fs, folder) -> list[str]:
    return [n for s in fs.listStatus(folder) if (n := s.getPath().getName()).isdigit()]


def put_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file to ``target``. The file there before, if any, is kept
    beside it under the time at which it was replaced."""
    fs, p, jvm = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if fs.exists(p):
        replaced = f"{target}.replaced-{time.time_ns()}"
        if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(replaced)):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), p):
        raise OSError(f"could not write {target}")


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, p, _ = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files that Spark wrote to ``folder``, in the order of their parts."""
    fs, p, _ = _fs(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-"))


def write_in_order(df: DataFrame, path: str, *order: str | Column) -> None:
    """Write ``df`` once, as files whose concatenation is in ``order``: rows are
    range-partitioned and sorted, so no task holds them all."""
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


def read_in_order(spark: SparkSession, path: str, position: str) -> DataFrame:
    """The rows that ``write_in_order`` wrote, with their gapless position, from 1:
    a row's place in its file after the row counts of the files before. Both are
    fixed once written, so a lost executor changes no position."""
    stored = spark.read.parquet(path)
    counts = stored.groupBy(F.col("_metadata.file_name").alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    # One small row per file: safe to order in one task and to broadcast.
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("bigint")
    before = Window.orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return (rows.join(F.broadcast(offsets), "_file")
            .select((F.col("_before") + F.col("_row") + 1).alias(position), *stored.columns))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and
    point the table at it once it is complete: readers see the old or the new
    table, never a half-written one or none."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:12]}"
    target = f"{root.rstrip('/')}/{name}/{version}"
    df.write.mode("errorifexists").parquet(target)
    set_pointer(spark, f"{root.rstrip('/')}/{name}", version)
    return target


def published_paths(spark: SparkSession, root: str, name: str, parts: Collection[str] | None = None) -> list[str]:
    """The folders that make up a table's current version, or only those of some
    ``parts``; none before the first."""
    folder = f"{root.rstrip('/')}/{name}"
    return [f"{folder}/{v}" for v in (read_pointer(spark, folder) or "").split("\n")
            if v and (parts is None or v.rpartition("part=")[2] in parts)]


def read_published(spark: SparkSession, root: str, name: str, parts: Collection[str] | None = None) -> DataFrame:
    """Read the current version of a published table, or only some ``parts`` of one
    that is published by part; a missing table is a ``FileNotFoundError``."""
    paths = published_paths(spark, root, name, parts)
    if paths:
        return spark.read.parquet(*paths)
    others = published_paths(spark, root, name)
    if not others:
        raise FileNotFoundError(f"no stored table {name!r} under {root}")
    return spark.read.parquet(others[0]).limit(0)


class Publisher:
    """Publishes tables under ``root`` again and again, as a stream does: readers see
    a table before or after a change, never half of it. Files that it published itself
    are removed once they are two versions old: readers may still be on the version
    before. A table has one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._own: set[str] = set()
        self._replaced: dict[str, set[str]] = {}

    def publish(self, df: DataFrame, name: str, part: Column | None = None, replaced: Collection[str] = ()) -> None:
        """Publish a whole table. With ``part``, a text column, only the parts in
        ``replaced`` give way, whether ``df`` has rows of them or not; the files of
        all others stay where they are."""
        version, folder = f"v-{uuid.uuid4().hex[:12]}", f"{self.root}/{name}"
        if part is None:
            df.write.mode("errorifexists").parquet(f"{folder}/{version}")
            return self._point(name, [version])
        (df.withColumn("part", part).hint("rebalance", "part")
         .write.mode("errorifexists").partitionBy("part").parquet(f"{folder}/{version}"))
        fs, p, _ = _fs(self.spark, f"{folder}/{version}")
        fresh = [f"{version}/{n}" for s in fs.listStatus(p) if (n := s.getPath().getName()).startswith("part=")]
        stay = [v for v in self._current(name) if v.rpartition("part=")[2] not in replaced]
        if not fresh and not stay:  # a table without rows still has its columns
            df.limit(0).write.parquet(f"{folder}/{version}/none")
            fresh = [f"{version}/none"]
        self._point(name, [*stay, *fresh])

    def update(self, df: DataFrame, name: str, part: Column, parts: Collection[str], replaced: Column) -> None:
        """Publish ``df`` in place of the stored rows of ``parts`` that are ``replaced``;
        ``parts`` must name every part that ``df`` has rows of."""
        if self._current(name):
            kept = read_published(self.spark, self.root, name, parts).where(~F.coalesce(replaced, F.lit(False)))
            df = kept.select(*df.columns).unionByName(df)
        self.publish(df, name, part, parts)

    def add(self, df: DataFrame, name: str, fold: Callable[[DataFrame], DataFrame], fan: int = 8) -> None:
        """Add a batch's rows to a table whose rows ``fold`` sums up. Every ``fan``
        batches are folded into one of the next level, ``fan`` of those into one of the
        level above, and so on: n batches are stored as fewer than ``fan`` times log n
        folders, and a row is written again once a level."""
        current = [*self._current(name), self._write(df, name, 0)]
        self._point(name, current)
        level = 0
        while len(full := [v for v in current if v.startswith(f"level-{level}-")]) >= fan:
            current = [v for v in current if v not in full] + [self._folded(full, name, fold, level + 1)]
            self._point(name, current)
            level += 1

    def fold_all(self, name: str, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Fold everything that ``add`` stored into one folder of the highest level."""
        if len(current := self._current(name)) > 1:
            top = max(int(v.split("-")[1]) for v in current)
            self._point(name, [self._folded(current, name, fold, top)])

    def _folded(self, versions: list[str], name: str, fold: Callable[[DataFrame], DataFrame], level: int) -> str:
        rows = self.spark.read.parquet(*[f"{self.root}/{name}/{v}" for v in versions])
        return self._write(fold(rows), name, level)

    def _write(self, df: DataFrame, name: str, level: int) -> str:
        version = f"level-{level}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{version}")
        return version

    def _current(self, name: str) -> list[str]:
        return [v for v in (read_pointer(self.spark, f"{self.root}/{name}") or "").split("\n") if v]

    def _point(self, name: str, versions: list[str]) -> None:
        before = set(self._current(name))
        set_pointer(self.spark, f"{self.root}/{name}", "\n".join(versions))
        for version in self._replaced.get(name, ()):
            discard(self.spark, f"{self.root}/{name}/{version}")
        now = set(versions)
        self._replaced[name] = (before - now) & self._own
        self._own |= now - before


def rollup_table_name(timeframe: str) -> str:
    return f"rollup_{normalize_timeframe(timeframe)}"


def write_rollup(df: DataFrame, root: str, timeframe: str) -> str:
    """Store one timeframe's rollup as its own table, replacing the previous
    version."""
    return publish_table(df, root, rollup_table_name(timeframe))


def read_rollup(spark: SparkSession, root: str, timeframe: str) -> DataFrame:
    """Read a stored rollup; the timeframe is case-insensitive, an unknown one
    is a ``ValueError`` and a missing rollup a ``FileNotFoundError``."""
    return read_published(spark, root, rollup_table_name(timeframe))
