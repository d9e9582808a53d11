"""Column names and table layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The three sensor metrics, in the order the models read them.
METRICS: tuple[str, ...] = ("temperature", "humidity", "sound")

# The four statistics kept per metric and period, in feature order.
STATS: tuple[str, ...] = ("mean", "max", "min", "std")

# Twelve rollup statistics, metric-major: temperature_mean ... sound_std.
STAT_COLUMNS: list[str] = [f"{m}_{s}" for m in METRICS for s in STATS]

# Rollup timeframes, finest first.
TIMEFRAMES: tuple[str, ...] = ("hourly", "weekly", "monthly", "yearly")

# Label given to a period that has no readings.
EMPTY_LABEL = "Unknown"

# Health labels of the threshold rule, by number of limits exceeded (0..3).
RULE_LABELS: tuple[str, ...] = ("Good", "Bad", "Warning", "Critical")

# Column headers used by the exported log and rollup CSV files, by our column.
EXPORT_HEADERS = {
    "ts": "Timestamp",
    "temperature": "Temperature(°C)",
    "humidity": "Humidity(%)",
    "sound": "SoundLevel(dB)",
    "health": "MachineHealth",
}

READING_COLUMNS = ["reading_id", "machine_id", "ts", "temperature", "humidity", "sound", "health"]

SENSOR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("sound", T.DoubleType()),
        T.StructField("health", T.StringType()),
    ]
)

SENSOR_FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

UPLOAD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("humidity", T.StringType()),
        T.StructField("sound", T.StringType()),
        T.StructField("machine_health", T.StringType()),
    ]
)


def partial_columns() -> list[str]:
    """Columns of a mergeable hourly partial, after the key and hour."""
    cols = ["n_readings"]
    for m in METRICS:
        cols += [f"{m}_n", f"{m}_mean", f"{m}_m2", f"{m}_min", f"{m}_max"]
    return cols + ["label_counts"]
