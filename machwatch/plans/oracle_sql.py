"""Building blocks for the DuckDB reference SQL that the tests compare with.

The statements run in DuckDB over views named like the tables. They restate
each job's result in plain SQL, independent of the Spark plan.
"""

from __future__ import annotations

# Distinct readings, non-finite metrics as null, times as naive UTC.
READINGS_CTE = """readings AS (
  SELECT reading_id, machine_id, timezone('UTC', ts) AS ts, logged_at,
         CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
         CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
         CASE WHEN isfinite(sound) THEN sound END AS sound,
         health
  FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_log)
)"""

# Bucket expression over a naive UTC time ``t``, per timeframe.
BUCKET_SQL = {
    "hourly": "date_trunc('hour', {t})",
    "weekly": "date_trunc('week', {t}) + INTERVAL 6 DAY",
    "monthly": "CAST(last_day({t}) AS TIMESTAMP)",
    "yearly": "CAST(make_date(year({t}), 12, 31) AS TIMESTAMP)",
}

# Calendar of every period label from lo to hi, per timeframe.
SERIES_SQL = {
    "hourly": "unnest(generate_series(lo, hi, INTERVAL 1 HOUR))",
    "weekly": "unnest(generate_series(lo, hi, INTERVAL 7 DAY))",
    "monthly": "CAST(last_day(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH))) AS TIMESTAMP)",
    "yearly": "unnest(generate_series(lo, hi, INTERVAL 1 YEAR))",
}

STAT_SELECT = """
         avg(temperature) AS temperature_mean, max(temperature) AS temperature_max,
         min(temperature) AS temperature_min, stddev_samp(temperature) AS temperature_std,
         avg(humidity) AS humidity_mean, max(humidity) AS humidity_max,
         min(humidity) AS humidity_min, stddev_samp(humidity) AS humidity_std,
         avg(sound) AS sound_mean, max(sound) AS sound_max,
         min(sound) AS sound_min, stddev_samp(sound) AS sound_std"""

STAT_NAMES = """temperature_mean, temperature_max, temperature_min, temperature_std,
       humidity_mean, humidity_max, humidity_min, humidity_std,
       sound_mean, sound_max, sound_min, sound_std"""


def rollup_sql(source_cte: str, source: str, timeframe: str, keys: list[str],
               extra_select: str = "", extra_cols: str = "", label_filter: str = "health IS NOT NULL") -> str:
    """Gap-filled rollup of ``source`` (columns keys, ts, metrics, health)."""
    k = ", ".join(keys)
    kc = "".join(f"{x}, " for x in keys)
    on = " AND ".join([f"c.{x} IS NOT DISTINCT FROM s.{x}" for x in keys] + ["c.bucket = s.bucket"])
    mode_on = " AND ".join([f"c.{x} IS NOT DISTINCT FROM m.{x}" for x in keys] + ["c.bucket = m.bucket"])
    part = f"PARTITION BY {kc}bucket"
    bucket = BUCKET_SQL[timeframe].format(t="ts")
    group_keys = f"GROUP BY {k}" if keys else ""
    return f"""WITH {source_cte},
r AS (SELECT *, {bucket} AS bucket FROM {source} WHERE {label_filter} AND ts IS NOT NULL),
stats AS (
  SELECT {kc}bucket, count(*) AS n_readings{extra_select},{STAT_SELECT}
  FROM r GROUP BY {kc}bucket
),
modes AS (
  SELECT {kc}bucket, health AS health_mode FROM r GROUP BY {kc}bucket, health
  QUALIFY row_number() OVER ({part} ORDER BY count(*) DESC, health) = 1
),
span AS (SELECT {kc}min(bucket) AS lo, max(bucket) AS hi FROM stats {group_keys}),
cal AS (SELECT {kc}{SERIES_SQL[timeframe]} AS bucket FROM span)
SELECT {''.join(f'c.{x}, ' for x in keys)}timezone('UTC', c.bucket) AS bucket, {STAT_NAMES},
       coalesce(m.health_mode, 'Unknown') AS health_mode,
       coalesce(s.n_readings, 0) AS n_readings{extra_cols}
FROM cal c LEFT JOIN stats s ON {on} LEFT JOIN modes m ON {mode_on}"""

# Distinct log rows with non-finite metrics as null, times kept as stored.
LOG_CTE = """log AS (
  SELECT reading_id, machine_id, ts,
         CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
         CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
         CASE WHEN isfinite(sound) THEN sound END AS sound,
         health
  FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_log)
)"""

# Distinct log rows with the metrics as stored (NaN and infinity kept).
RAW_LOG_CTE = """raw AS (SELECT DISTINCT ON (reading_id) * FROM sensor_log)"""


def breach_count_sql(t: str = "temperature", h: str = "humidity", s: str = "sound",
                     limits: tuple[float, float, float] = (40, 60, 20)) -> str:
    return " + ".join(
        f"CASE WHEN {c} > {lim} AND NOT isnan({c}) THEN 1 ELSE 0 END" for c, lim in zip((t, h, s), limits))


def rule_label_sql(count_sql: str) -> str:
    return f"CASE {count_sql} WHEN 0 THEN 'Good' WHEN 1 THEN 'Bad' WHEN 2 THEN 'Warning' ELSE 'Critical' END"


def round_sql(x: str, digits: int) -> str:
    """Half-away rounding of the shortest decimal form of a finite double."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def band_sql(x: str, limit: float, factor: float = 1.5) -> str:
    return (f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'ok' WHEN {x} = 'inf'::DOUBLE THEN 'critical' "
            f"WHEN {x} = '-inf'::DOUBLE THEN 'ok' "
            f"WHEN {round_sql(x, 1)} > {limit * factor} THEN 'critical' "
            f"WHEN {round_sql(x, 1)} > {limit} THEN 'warn' ELSE 'ok' END")
