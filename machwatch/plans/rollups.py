"""Rollup jobs over the reading log: hourly to yearly, per machine, per site
and for the whole fleet, plus the mergeable hourly partials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.operators.rollup import hourly_partials as _hourly_partials
from machwatch.operators.rollup import fill_gaps, merge_partials, period_stats, rollup
from machwatch.operators.rollup import rollup_all as _rollup_all
from machwatch.plans.oracle_sql import READINGS_CTE, rollup_sql
from machwatch.schema import STAT_COLUMNS
from machwatch.session import new_run_dir
from machwatch.sources.log import readings
from machwatch.sources.store import read_partials, write_partials
from machwatch.sources.tables import read_table

_ROLLUP_INPUT = ["reading_id", "machine_id", "ts", "temperature", "humidity", "sound", "health"]


def labelled_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, labelled readings of the log (non-finite metrics null)."""
    return readings(spark, root, _ROLLUP_INPUT, labelled_only=True)


def rollup_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide hourly rollup: one series, machines not told apart."""
    return rollup(labelled_readings(spark, root), "hourly", keys=())


def fleet_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup per machine, each machine's empty hours filled in."""
    return rollup(labelled_readings(spark, root), "hourly", keys=("machine_id",))


def rollup_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Monday-to-Sunday weeks per machine, labelled by the closing Sunday."""
    return rollup(labelled_readings(spark, root), "weekly", keys=("machine_id",))


def rollup_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Calendar months per machine, labelled by the last day."""
    return rollup(labelled_readings(spark, root), "monthly", keys=("machine_id",))


def rollup_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years per machine, labelled 31 December."""
    return rollup(labelled_readings(spark, root), "yearly", keys=("machine_id",))


def rollup_all(spark: SparkSession, root: str) -> DataFrame:
    """All four per-machine rollups from one read of the log."""
    return _rollup_all(labelled_readings(spark, root), keys=("machine_id",))


def site_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup per site (site text exactly as stored; null is a site),
    with the number of distinct machines reporting in each hour.

    The machine registry is small next to the log; the join key is the
    machine, and AQE broadcasts the registry when its measured size allows.
    """
    sites = read_table(spark, root, "machines").select("machine_id", "site")
    r = labelled_readings(spark, root).join(sites, "machine_id", "left")
    # Counted in two steps, by machine first, so no task holds a site's fleet.
    n_machines = F.count_distinct("machine_id").alias("n_machines")
    stats = period_stats(r, "hourly", keys=("site",), extra=[n_machines])
    return fill_gaps(stats, "hourly", keys=("site",)).select(
        "site", "bucket", *STAT_COLUMNS, "health_mode", "n_readings", "n_machines")


def hourly_partials(spark: SparkSession, root: str) -> DataFrame:
    """Per-machine hourly partials, stored partitioned by date and read back."""
    partials = _hourly_partials(labelled_readings(spark, root), keys=("machine_id",))
    store = new_run_dir(spark, "hourly_partials")
    write_partials(partials, store)
    return read_partials(spark, store)


def monthly_from_partials(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rollup per machine merged from stored hourly partials."""
    partials = hourly_partials(spark, root)
    return merge_partials(partials, "monthly", keys=("machine_id",))


# Reference SQL (DuckDB) for the jobs above.
ROLLUP_HOURLY_SQL = rollup_sql(READINGS_CTE, "readings", "hourly", [])
FLEET_HOURLY_ROLLUP_SQL = rollup_sql(READINGS_CTE, "readings", "hourly", ["machine_id"])
ROLLUP_WEEKLY_SQL = rollup_sql(READINGS_CTE, "readings", "weekly", ["machine_id"])
ROLLUP_MONTHLY_SQL = rollup_sql(READINGS_CTE, "readings", "monthly", ["machine_id"])
ROLLUP_YEARLY_SQL = rollup_sql(READINGS_CTE, "readings", "yearly", ["machine_id"])
ROLLUP_ALL_SQL, FLEET_ROLLUPS_SQL = ("\nUNION ALL\n".join(
    f"SELECT '{tf}' AS timeframe, * FROM ({rollup_sql(READINGS_CTE, 'readings', tf, keys)})"
    for tf in ("hourly", "weekly", "monthly", "yearly")) for keys in (["machine_id"], []))
SITE_HOURLY_ROLLUP_SQL = rollup_sql(
    READINGS_CTE + ",\nsited AS (SELECT r.*, m.site FROM readings r LEFT JOIN machines m USING (machine_id))",
    "sited", "hourly", ["site"],
    extra_select=", count(DISTINCT machine_id) AS n_machines",
    extra_cols=", coalesce(s.n_machines, 0) AS n_machines")
