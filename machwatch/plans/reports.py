"""Reporting and export jobs: log checks, coverage, chart series, exported
files and JSON answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.functions.calendar import label_format, normalize_timeframe
from machwatch.operators import coverage as C
from machwatch.operators import drift as D
from machwatch.operators import export as E
from machwatch.operators.live import epoch_window_start
from machwatch.operators.rollup import rollup, rollup_all as _rollup_all
from machwatch.plans.ingest import HUB_FRAME_RELAY_SQL
from machwatch.plans.live import THROTTLE_READINGS_SQL
from machwatch.plans.oracle_sql import LOG_CTE, RAW_LOG_CTE, READINGS_CTE
from machwatch.plans.rollups import FLEET_ROLLUPS_SQL, ROLLUP_ALL_SQL, ROLLUP_HOURLY_SQL, labelled_readings
from machwatch.schema import METRICS, STAT_COLUMNS, TIMEFRAMES
from machwatch.session import materialize, new_run_dir, work_root
from machwatch.sources.frames import decode_frames
from machwatch.sources.log import dedupe_log, null_non_finite, readings, scan_log
from machwatch.sources.store import (part_files, path_exists, put_file, read_in_order, read_rollup, write_in_order,
                                     write_rollup)
from machwatch.sources.tables import read_table

# Timeframe answered by the stored-rollup JSON job (the dashboard's default view).
SERVED_TIMEFRAME = "monthly"


def log_health_check(spark: SparkSession, root: str) -> DataFrame:
    """Size, coverage and time range of the reading log."""
    return C.log_health_check(scan_log(spark, root, ["reading_id", "machine_id", "ts", "logged_at", "health"]))


def machine_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: span with data, empty hours and the longest silence."""
    machines = read_table(spark, root, "machines")
    return C.machine_coverage(labelled_readings(spark, root), machines)


def site_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site: span with data and the longest silences, of all machines
    together and of a single one."""
    return C.site_coverage(labelled_readings(spark, root), read_table(spark, root, "machines"))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and day, how many of the uploads due from the hub's frames
    reached the reading log."""
    frames = decode_frames(read_table(spark, root, "sensor_frames")).select(
        "machine_id", epoch_window_start("received_at", 5).alias("window_start")).distinct()
    logged = scan_log(spark, root, ["machine_id", "ts"]).select("machine_id", epoch_window_start("ts", 5).alias("window_start")).distinct()
    return C.delivery_audit(frames, logged)


def metric_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per machine, metric and month, how far the values moved from the month before."""
    return D.metric_drift(readings(spark, root, ["reading_id", "machine_id", "ts", *METRICS]))


def class_count(spark: SparkSession, root: str) -> DataFrame:
    """Per timeframe of the fleet rollups: labels present and complete rows."""
    return C.class_count(_rollup_all(labelled_readings(spark, root), keys=("machine_id",)))


def mean_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the three metrics as a long chart series."""
    return C.mean_series(rollup(labelled_readings(spark, root), "hourly", keys=()))


def export_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Logged readings rendered as upload query strings, written one per
    line to a text sink and read back."""
    r = dedupe_log(scan_log(spark, root, ["reading_id", *METRICS, "health"]))
    out = E.export_uploads(r)
    path = new_run_dir(spark, "export_uploads")
    out.write.mode("overwrite").parquet(f"{path}/requests")
    stored = spark.read.parquet(f"{path}/requests")
    stored.select("query").write.mode("overwrite").text(f"{path}/lines")
    return stored


def ordered_log_export(spark: SparkSession, root: str) -> DataFrame:
    """The log in (ts, reading_id) order with a gapless position ``seq``,
    written as files whose concatenation is in order."""
    r = null_non_finite(dedupe_log(scan_log(spark, root, [
        "reading_id", "machine_id", "ts", *METRICS, "health"])))
    path = f"{new_run_dir(spark, 'ordered_log_export')}/log"
    write_in_order(r, path, "ts", "reading_id")
    return read_in_order(spark, path, "seq")


def _csv_folder(spark: SparkSession) -> str:
    """Where the dashboard and the trainer find the rollup CSV files."""
    return f"{work_root(spark)}/machwatch/rollup_csv"


def export_rollup_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The fleet rollups as CSV files with the dashboard's headers, one per
    timeframe in ``folder``; returns the hourly file's lines."""
    readings = labelled_readings(spark, root)
    folder = folder or _csv_folder(spark)
    return {tf: write_rollup_csv(rollup(readings, tf, keys=()), tf, folder) for tf in TIMEFRAMES}["hourly"]


def rollup_csv_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rebuild the fleet's four rollups from one read of the log, replace their
    CSV files in ``folder`` and return what the files hold."""
    folder = folder or _csv_folder(spark)
    tables = materialize(_rollup_all(labelled_readings(spark, root), keys=()), "fleet-rollups")
    for tf in TIMEFRAMES:
        write_rollup_csv(tables.where(F.col("timeframe") == tf), tf, folder)
    parts = [read_rollup_csv(spark, folder, tf).select(F.lit(tf).alias("timeframe"), "*") for tf in TIMEFRAMES]
    # A copy, since the next run may replace the files before the rows are used.
    return materialize(reduce(DataFrame.unionByName, parts), "rollup-csv-rows")


def write_rollup_csv(table: DataFrame, timeframe: str, folder: str) -> DataFrame:
    """Write a fleet rollup as ``folder``/<timeframe>.csv, header first, in place
    of the file there; returns its numbered lines. The file has one row per
    period, so one task can sort and write it."""
    spark = table.sparkSession
    lines = materialize(E.rollup_csv_lines(table, timeframe), f"csv-{timeframe}")
    written = f"{new_run_dir(spark, 'rollup_csv_write')}/{timeframe}"
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(written)
    put_file(spark, part_files(spark, written)[0], f"{folder}/{timeframe}.csv")
    return lines


def read_rollup_csv(spark: SparkSession, folder: str, timeframe: str) -> DataFrame:
    """The rollup that ``write_rollup_csv`` stored; a missing file is a
    ``FileNotFoundError``. Empty fields are null."""
    tf = normalize_timeframe(timeframe)
    path = f"{folder}/{tf}.csv"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no {tf} rollup file at {path}")
    schema = ", ".join(["stamp string", *[f"{c} double" for c in STAT_COLUMNS], "health_mode string"])
    rows = spark.read.csv(path, schema, header=True, multiLine=True, lineSep="\n", escape='"', maxCharsPerColumn=-1)
    return rows.select(F.to_timestamp("stamp", label_format(tf)).alias("bucket"), *STAT_COLUMNS, "health_mode")


def serve_rollup_json(spark: SparkSession, root: str, timeframe: str = SERVED_TIMEFRAME) -> DataFrame:
    """Answer a stored-rollup request as JSON records."""
    tf = normalize_timeframe(timeframe)
    store = new_run_dir(spark, "serve_rollup_json")
    write_rollup(rollup(labelled_readings(spark, root), tf, keys=("machine_id",)), store, tf)
    return E.json_records(read_rollup(spark, store, tf), tf, ["machine_id"])


LOG_HEALTH_CHECK_SQL = """SELECT count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings,
       count(DISTINCT CASE WHEN health IS NOT NULL THEN reading_id END) AS n_labelled,
       count(DISTINCT machine_id) AS n_machines, min(ts) AS first_ts, max(ts) AS last_ts,
       max(logged_at) AS last_logged_at
FROM sensor_log"""

MACHINE_COVERAGE_SQL = f"""WITH {READINGS_CTE},
h AS (SELECT machine_id, date_trunc('hour', ts) AS hour, count(*) AS n FROM readings WHERE health IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CAST(epoch(hour - lag(hour) OVER (PARTITION BY machine_id ORDER BY hour)) / 3600 - 1 AS BIGINT) AS gap FROM h),
per AS (SELECT machine_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours_with_data,
               sum(n) AS n_readings, coalesce(max(gap), 0) AS longest_gap_hours FROM g GROUP BY ALL)
SELECT m.machine_id, m.site, timezone('UTC', p.first_hour) AS first_hour, timezone('UTC', p.last_hour) AS last_hour,
       coalesce(CAST(epoch(p.last_hour - p.first_hour) / 3600 + 1 AS BIGINT), 0) AS hours,
       coalesce(p.hours_with_data, 0) AS hours_with_data,
       coalesce(CAST(epoch(p.last_hour - p.first_hour) / 3600 + 1 AS BIGINT) - p.hours_with_data, 0) AS empty_hours,
       coalesce(p.longest_gap_hours, 0) AS longest_gap_hours,
       CAST(coalesce(p.n_readings, 0) AS BIGINT) AS n_readings
FROM machines m LEFT JOIN per p USING (machine_id)"""

SITE_COVERAGE_SQL = f"""WITH {READINGS_CTE},
h AS (SELECT site, machine_id, date_trunc('hour', ts) AS hour, count(*) AS n
      FROM readings JOIN machines USING (machine_id) WHERE health IS NOT NULL GROUP BY ALL),
one AS (SELECT site, epoch(hour - lag(hour) OVER (PARTITION BY machine_id ORDER BY hour)) / 3600 - 1 AS gap FROM h),
s AS (SELECT site, hour, sum(n) AS n FROM h GROUP BY ALL),
g AS (SELECT *, epoch(hour - lag(hour) OVER (PARTITION BY site ORDER BY hour)) / 3600 - 1 AS gap FROM s),
per AS (SELECT site, min(hour) AS lo, max(hour) AS hi, count(*) AS k, sum(n) AS n, max(gap) AS gap FROM g GROUP BY ALL),
longest AS (SELECT site, max(gap) AS gap FROM one GROUP BY ALL),
fleet AS (SELECT site, count(*) AS n_machines FROM machines GROUP BY ALL)
SELECT f.site, n_machines, timezone('UTC', lo) AS first_hour, timezone('UTC', hi) AS last_hour,
       coalesce(CAST(epoch(hi - lo) / 3600 + 1 AS BIGINT), 0) AS hours, coalesce(k, 0) AS hours_with_data,
       CAST(coalesce(p.gap, 0) AS BIGINT) AS longest_gap_hours,
       CAST(coalesce(l.gap, 0) AS BIGINT) AS longest_machine_gap_hours, CAST(coalesce(n, 0) AS BIGINT) AS n_readings
FROM fleet f LEFT JOIN per p ON f.site IS NOT DISTINCT FROM p.site
LEFT JOIN longest l ON f.site IS NOT DISTINCT FROM l.site"""

CLASS_COUNT_SQL = f"""WITH a AS ({ROLLUP_ALL_SQL})
SELECT timeframe, count(*) AS n_rows,
       count(*) FILTER (WHERE temperature_mean IS NOT NULL AND temperature_max IS NOT NULL AND temperature_min IS NOT NULL
                          AND temperature_std IS NOT NULL AND humidity_mean IS NOT NULL AND humidity_max IS NOT NULL
                          AND humidity_min IS NOT NULL AND humidity_std IS NOT NULL AND sound_mean IS NOT NULL
                          AND sound_max IS NOT NULL AND sound_min IS NOT NULL AND sound_std IS NOT NULL) AS n_complete,
       count(DISTINCT health_mode) AS n_classes,
       CASE WHEN count(DISTINCT health_mode) = 1 THEN min(health_mode) END AS only_label
FROM a GROUP BY timeframe"""

# A blank label is an empty CSV field, which reads back as null.
ROLLUP_CSV_FILES_SQL = f"""SELECT * EXCLUDE (health_mode, n_readings), nullif(health_mode, '') AS health_mode
FROM ({FLEET_ROLLUPS_SQL})"""

MEAN_SERIES_SQL = f"""WITH h AS ({ROLLUP_HOURLY_SQL})
SELECT bucket, 'temperature' AS metric, temperature_mean AS value FROM h
UNION ALL SELECT bucket, 'humidity', humidity_mean FROM h
UNION ALL SELECT bucket, 'sound', sound_mean FROM h"""


def _fixed_sql(x: str, digits: int) -> str:
    return f"printf('%.{digits}f', CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), {digits}) AS DECIMAL(38,{digits})))"


EXPORT_UPLOADS_SQL = f"""WITH {RAW_LOG_CTE}
SELECT reading_id,
       'temperature=' || {_fixed_sql('temperature', 2)} || '&humidity=' || {_fixed_sql('humidity', 2)}
       || '&sound=' || {_fixed_sql('sound', 0)} || '&machineHealth='
       || coalesce(replace(url_encode(health), '%7E', '~'), '') AS query
FROM raw WHERE isfinite(temperature) AND isfinite(humidity) AND isfinite(sound)"""

ORDERED_LOG_EXPORT_SQL = f"""WITH {LOG_CTE}
SELECT row_number() OVER (ORDER BY ts, reading_id) AS seq, reading_id, machine_id, ts, temperature, humidity, sound, health
FROM log"""

DELIVERY_AUDIT_SQL = f"""WITH due AS ({HUB_FRAME_RELAY_SQL}), logged AS ({THROTTLE_READINGS_SQL}),
pairs AS (SELECT machine_id, CAST(timezone('UTC', window_start) AS DATE) AS date, d.frame_id, l.reading_id
          FROM due d FULL JOIN logged l USING (machine_id, window_start))
SELECT machine_id, date, count(frame_id) AS due, count(reading_id) AS logged,
       count(*) FILTER (frame_id IS NOT NULL AND reading_id IS NOT NULL) AS delivered,
       count(*) FILTER (reading_id IS NULL) AS lost, count(*) FILTER (frame_id IS NULL) AS unexplained
FROM pairs GROUP BY ALL"""

# The distance by its definition: at every value of either month, both shares counted anew.
METRIC_DRIFT_SQL = f"""WITH {READINGS_CTE},
v AS (SELECT machine_id, metric, CAST(last_day(ts) AS TIMESTAMP) AS month, value
      FROM (SELECT machine_id, ts, temperature, humidity, sound FROM readings) UNPIVOT (value FOR metric IN (temperature, humidity, sound))),
m AS (SELECT machine_id, metric, month, count(*) AS n, list(value) AS vals FROM v GROUP BY ALL),
p AS (SELECT *, lag(month) OVER w AS previous_month, lag(n) OVER w AS n_previous, lag(vals) OVER w AS old
      FROM m WINDOW w AS (PARTITION BY machine_id, metric ORDER BY month)),
x AS (SELECT machine_id, metric, month, n, n_previous, vals, old, unnest(list_distinct(list_concat(vals, old))) AS edge
      FROM p WHERE old IS NOT NULL),
d AS (SELECT machine_id, metric, month,
             max(abs(len(list_filter(vals, lambda e: e <= edge)) / n - len(list_filter(old, lambda e: e <= edge)) / n_previous)) AS distance
      FROM x GROUP BY ALL)
SELECT machine_id, metric, timezone('UTC', month) AS month, n, timezone('UTC', previous_month) AS previous_month, n_previous, distance
FROM p LEFT JOIN d USING (machine_id, metric, month)"""
