"""Live-view and labelling jobs over the reading log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.functions.numeric import finite_or_null
from machwatch.operators import labels as L
from machwatch.operators.alerts import status_changes
from machwatch.operators import live as V
from machwatch.plans.oracle_sql import (LOG_CTE, RAW_LOG_CTE, band_sql, breach_count_sql,
                                        rule_label_sql)
from machwatch.schema import METRICS
from machwatch.sources.log import dedupe_log as _dedupe
from machwatch.sources.log import scan_log
from machwatch.sources.tables import read_table

_VIEW = ["reading_id", "machine_id", "ts", "temperature", "humidity", "sound", "health"]
_OUT = ["reading_id", "ts", "temperature", "humidity", "sound", "health"]

# The day shown by the sample-and-hold job, and its tick.
HOLD_START = "2024-06-01 00:00:00"
HOLD_END = "2024-06-02 00:00:00"
HOLD_EVERY_SECONDS = 2


def _finite(df: DataFrame) -> DataFrame:
    return df.withColumns({m: finite_or_null(F.col(m)) for m in METRICS})


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's current reading: its last by reading time."""
    out = V.latest_reading(scan_log(spark, root, _VIEW))
    return _finite(out).select("machine_id", *_OUT)


def throttle_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's last reading in every epoch-aligned 5-second window."""
    out = V.throttle(scan_log(spark, root, _VIEW), seconds=5)
    return _finite(out).select("machine_id", "window_start", *_OUT)


def sample_and_hold(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's held reading at every 2-second tick of one day."""
    out = V.sample_and_hold(scan_log(spark, root, _VIEW), HOLD_START, HOLD_END, HOLD_EVERY_SECONDS)
    return _finite(out).select("machine_id", "tick", *_OUT)


def recent_tail(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's last 31 readings, pos 1 the latest."""
    out = V.recent_tail(scan_log(spark, root, _VIEW), n=31)
    return _finite(out).select("machine_id", "pos", *_OUT)


def _distinct_readings(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return _dedupe(scan_log(spark, root, columns))


def metric_bands(spark: SparkSession, root: str) -> DataFrame:
    """ok / warn / critical band of each metric of every reading."""
    r = _distinct_readings(spark, root, ["reading_id", *METRICS])
    return L.with_bands(r).select("reading_id", "temperature_band", "humidity_band", "sound_band")


def classify_health(spark: SparkSession, root: str) -> DataFrame:
    """Threshold label of every reading."""
    r = _distinct_readings(spark, root, ["reading_id", *METRICS])
    return L.classify_health(r).select("reading_id", "rule_health")


def classify_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Normal / Warning / Critical range label of every reading."""
    r = _distinct_readings(spark, root, ["reading_id", *METRICS])
    return L.classify_by_range(r).select("reading_id", "range_health")


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged against recomputed labels, per machine."""
    r = _distinct_readings(spark, root, ["reading_id", "machine_id", *METRICS, "health"])
    return L.label_audit(r)


def status_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a machine's logged health label, with the run of readings
    that it ends and the machine's name and site. Null and blank labels carry no
    status."""
    log = scan_log(spark, root, ["reading_id", "machine_id", "ts", "health"]).where("health <> ''")
    machines = read_table(spark, root, "machines").select("machine_id", "name", "site")
    return status_changes(_dedupe(log)).join(machines, "machine_id", "left")


def dedupe_log(spark: SparkSession, root: str) -> DataFrame:
    """The log with one row per reading_id."""
    return _dedupe(scan_log(spark, root, ["reading_id", "machine_id", "ts", "logged_at", *METRICS, "health"]))


_ROW = "reading_id, ts, temperature, humidity, sound, health"

LATEST_READING_SQL = f"""WITH {LOG_CTE}
SELECT machine_id, {_ROW} FROM log
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, reading_id DESC) = 1"""

THROTTLE_READINGS_SQL = f"""WITH {LOG_CTE},
w AS (SELECT *, timezone('UTC', make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000)) AS window_start FROM log)
SELECT machine_id, window_start, {_ROW} FROM w
QUALIFY row_number() OVER (PARTITION BY machine_id, window_start ORDER BY ts DESC, reading_id DESC) = 1"""

RECENT_TAIL_SQL = f"""WITH {LOG_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, reading_id DESC) AS INTEGER) AS pos FROM log)
SELECT machine_id, pos, {_ROW} FROM ranked WHERE pos <= 31"""

SAMPLE_AND_HOLD_SQL = f"""WITH {LOG_CTE},
held AS (SELECT *, lead(ts) OVER (PARTITION BY machine_id ORDER BY ts, reading_id) AS nxt FROM log),
ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '{HOLD_START}+00', TIMESTAMPTZ '{HOLD_END}+00' - INTERVAL {HOLD_EVERY_SECONDS} SECOND, INTERVAL {HOLD_EVERY_SECONDS} SECOND)) AS tick)
SELECT h.machine_id, t.tick, h.reading_id, h.ts, h.temperature, h.humidity, h.sound, h.health
FROM ticks t JOIN held h ON h.ts <= t.tick AND (h.nxt IS NULL OR h.nxt > t.tick)"""

STATUS_ALERTS_SQL = f"""WITH {RAW_LOG_CTE},
m AS (SELECT *, lag(health) OVER w AS before, row_number() OVER w AS pos FROM raw WHERE health <> ''
      WINDOW w AS (PARTITION BY machine_id ORDER BY ts, reading_id)),
runs AS (SELECT *, lag(health) OVER w AS previous_health, lag(ts) OVER w AS previous_since,
                pos - lag(pos) OVER w AS previous_readings
         FROM m WHERE pos = 1 OR health <> before WINDOW w AS (PARTITION BY machine_id ORDER BY pos))
SELECT machine_id, reading_id, ts, health, previous_health, previous_since, previous_readings, name, site
FROM runs LEFT JOIN machines USING (machine_id) WHERE previous_health IS NOT NULL"""

METRIC_BANDS_SQL = f"""WITH {RAW_LOG_CTE}
SELECT reading_id, {band_sql('temperature', 40)} AS temperature_band,
       {band_sql('humidity', 60)} AS humidity_band, {band_sql('sound', 20)} AS sound_band
FROM raw"""

CLASSIFY_HEALTH_SQL = f"""WITH {RAW_LOG_CTE}
SELECT reading_id, {rule_label_sql(breach_count_sql())} AS rule_health FROM raw"""

CLASSIFY_BY_RANGE_SQL = f"""WITH {RAW_LOG_CTE},
b AS (SELECT reading_id,
             coalesce(temperature > 45 AND NOT isnan(temperature), false) AS tb,
             coalesce((humidity < 30 OR humidity > 80) AND NOT isnan(humidity), false) AS hb,
             coalesce(sound > 60 AND NOT isnan(sound), false) AS sb
      FROM raw)
SELECT reading_id, CASE WHEN tb OR (hb AND sb) THEN 'Critical' WHEN hb OR sb THEN 'Warning' ELSE 'Normal' END AS range_health
FROM b"""

LABEL_AUDIT_SQL = f"""WITH {RAW_LOG_CTE}
SELECT machine_id, health, {rule_label_sql(breach_count_sql())} AS rule_health, count(*) AS n
FROM raw GROUP BY ALL"""

DEDUPE_LOG_SQL = """SELECT DISTINCT ON (reading_id) reading_id, machine_id, ts, logged_at, temperature, humidity, sound, health
FROM sensor_log"""
