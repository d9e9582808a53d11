"""The reading log as text: monthly history files, overlapping exports and
the live sheet, either as the ``sheet_rows`` table or as CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.functions.numeric import leading_number
from machwatch.functions.timeparse import HISTORY_FORMATS, LENIENT_FORMATS, SHEET_FORMATS, parse_time
from machwatch.schema import EXPORT_HEADERS, METRICS

HISTORY_PREFIX = "history/"
LIVE_SHEET = "sheet/Sheet1"
# Rows that are equal in these may be one reading, exported to several files.
ALIKE = ["ts", *METRICS, "health"]


def history_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows of the history files (monthly files and exports)."""
    return sheet_rows.where(F.col("source_file").startswith(HISTORY_PREFIX))


def live_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows of the live sheet."""
    return sheet_rows.where(F.col("source_file") == LIVE_SHEET)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (one-row probe, not a count)."""
    if df.isEmpty():
        raise FileNotFoundError(f"no {what} found")
    return df


def typed_readings(rows: DataFrame, formats: Sequence[str], blank_is_null: bool) -> DataFrame:
    """Text rows to typed readings: parsed time, leading-number metrics and
    the label exactly as exported (a blank label optionally read as null,
    as a CSV reader sees an empty cell)."""
    health = F.col("machine_health")
    if blank_is_null:
        health = F.when(health != "", health)
    return rows.select(
        "row_id", "source_file", parse_time("stamp", formats).alias("ts"),
        *[leading_number(F.col(m)).alias(m) for m in METRICS],
        health.alias("health"))


def scan_history(sheet_rows: DataFrame) -> DataFrame:
    """Typed readings of every history row; rows shared by two files are
    all kept."""
    return typed_readings(history_rows(sheet_rows), HISTORY_FORMATS, blank_is_null=True)


def scan_live_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Typed readings of the live sheet: day-first stamps, blank labels kept."""
    return typed_readings(live_rows(sheet_rows), SHEET_FORMATS, blank_is_null=False)


def readings_of_all_files(sheet_rows: DataFrame) -> DataFrame:
    """Typed readings of history files, exports and the live sheet, none counted twice.

    Alike rows (equal time, metrics and label) of one file are readings of their own;
    alike rows of several files are the same ones again. So of each set of alike rows
    those of the file with the most stay, the first file by name where that ties. Rows
    without a valid time are left out.
    """
    blank = (F.col("machine_health") == "") & F.col("source_file").startswith(HISTORY_PREFIX)
    rows = typed_readings(sheet_rows.withColumn("machine_health", F.when(~F.coalesce(blank, F.lit(False)), F.col("machine_health"))),
                          LENIENT_FORMATS, blank_is_null=False).where("ts IS NOT NULL")
    files = rows.groupBy(*ALIKE, "source_file").agg(F.count(F.lit(1)).alias("n"))
    best = files.groupBy(*ALIKE).agg(F.min(F.struct((-F.col("n")).alias("n"), "source_file")).alias("b")).select(
        *[F.col(c).alias(f"_{c}") for c in ALIKE], F.col("b.source_file").alias("_file"))
    same = F.col("source_file") == F.col("_file")
    for c in ALIKE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(best, same, "left_semi")


def invalid_history_times(sheet_rows: DataFrame) -> DataFrame:
    """History rows whose stamp is not a valid time in a history format."""
    rows = history_rows(sheet_rows)
    return rows.where(parse_time("stamp", HISTORY_FORMATS).isNull()).select("row_id", "source_file", "stamp")


def check_history_times(sheet_rows: DataFrame) -> None:
    """The strict load: fail, naming the count, if any history stamp is bad."""
    bad = invalid_history_times(sheet_rows).count()
    if bad:
        raise ValueError(f"{bad} history rows have malformed times")


# ---------------------------------------------------------------- CSV files

def clean_header(name: str) -> str:
    """Repair a mis-decoded header: drop the stray 'Â' that UTF-8 read as
    Latin-1 leaves before '°', and surrounding spaces."""
    return name.replace("Â°", "°").strip()


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename columns with ``clean_header``; names that collide are errors."""
    names = [clean_header(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"columns collide after cleaning: {names}")
    return df.toDF(*names)


_HEADER_TO_COLUMN = {v: k for k, v in EXPORT_HEADERS.items()}


# Files whose first lines are fetched at the same time.
_OPEN_FILES = 32


def _first_lines(spark: SparkSession, patterns: Sequence[str]) -> dict[str, str]:
    """The first line of every file matching the glob patterns, by path; empty files have
    none. Lines are read through the Hadoop file system, many files at a time: a Spark
    task can't stop after a file's first line, so tasks would read all files twice."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(path) -> str | None:
        stream = path.getFileSystem(conf).open(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    globs = [jvm.org.apache.hadoop.fs.Path(pattern) for pattern in patterns]
    paths = [status.getPath() for glob in globs for status in glob.getFileSystem(conf).globStatus(glob) or []
             if not status.isDirectory()]
    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        lines = list(pool.map(first_line, paths))
    return {path.toString(): line for path, line in zip(paths, lines) if line is not None}


def read_history_csv(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read history CSV files whose headers may differ in order or carry
    mis-decoded names, as text columns named like the log.

    Files are grouped by header line; each group is read with its cleaned
    header and the groups are unioned by column name, so reordered columns
    line up and absent ones are null. Empty cells read as null. No matching
    file is an error.
    """
    layouts: dict[str, list[str]] = {}
    for path, header in _first_lines(spark, patterns).items():
        layouts.setdefault(header, []).append(path)
    if not layouts:
        raise FileNotFoundError(f"no history file matches {list(patterns)}")
    parts = []
    for paths in layouts.values():
        df = spark.read.option("header", "true").option("inferSchema", "false").csv(paths)
        df = clean_headers(df)
        df = df.toDF(*[_HEADER_TO_COLUMN.get(c, c) for c in df.columns])
        parts.append(df.withColumn("source_file", F.input_file_name()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
