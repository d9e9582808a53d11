"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from machwatch.session import configure


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table; callers select columns so the scan is pruned.

    Applies the session settings every job relies on (UTC calendar,
    adaptive execution) first, whatever session the caller passes."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))
