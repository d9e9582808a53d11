"""The reading log: scanning, de-duplicating and cleaning readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.functions.numeric import finite_or_null
from machwatch.schema import METRICS, READING_COLUMNS
from machwatch.sources.tables import read_table


def scan_log(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``sensor_log`` with only the needed columns."""
    df = read_table(spark, root, "sensor_log")
    return df.select(*(columns or READING_COLUMNS))


def dedupe_log(df: DataFrame) -> DataFrame:
    """One row per reading_id. Re-landed copies are identical in every
    column, so removing exact duplicate rows of the selected columns keeps
    one copy of each reading; rows with different reading_ids all stay.

    Runs as a hash aggregate on all selected columns (code-generated, with a
    map-side pass that drops copies landing in the same file split), and the
    shuffle spreads evenly because reading_id is part of the key.
    """
    return df.distinct()


def null_non_finite(df: DataFrame, columns=METRICS) -> DataFrame:
    """Replace NaN and ±infinity with null in the given floating columns."""
    return df.withColumns({c: finite_or_null(F.col(c)) for c in columns})


def readings(spark: SparkSession, root: str, columns: list[str] | None = None,
             labelled_only: bool = False) -> DataFrame:
    """Distinct readings with non-finite metrics as null: the input of every
    statistic over the log. ``labelled_only`` drops null-health rows before
    the de-duplicating shuffle (copies are identical, so this is exact)."""
    df = scan_log(spark, root, columns)
    if labelled_only:
        df = labelled(df)
    return null_non_finite(dedupe_log(df))


def labelled(df: DataFrame) -> DataFrame:
    """Readings that carry a health label. Blank '' is a label; null is not."""
    return df.where(F.col("health").isNotNull())


def drop_failed_reads(df: DataFrame) -> DataFrame:
    """Drop readings whose temperature or humidity is missing or NaN (a
    failed sensor read); sound is not checked."""
    ok = F.col("temperature").isNotNull() & ~F.isnan("temperature") \
        & F.col("humidity").isNotNull() & ~F.isnan("humidity")
    return df.where(ok)
