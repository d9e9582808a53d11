"""Exports: upload query strings, ordered log files, rollup CSV lines and
JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machwatch.functions.calendar import label_format
from machwatch.functions.numeric import finite_or_null, is_finite, round_half_away
from machwatch.schema import EXPORT_HEADERS, METRICS, STAT_COLUMNS


# Display names of the analysis table's columns: the metric, its statistic and unit.
UNITS = {"temperature": "°C", "humidity": "%", "sound": "count"}
REPORT_NAMES = {
    "bucket": "Period", "health_mode": "Condition", "predicted_health": "Predicted condition",
} | {f"{metric}_{stat}": f"{metric.capitalize()} {stat}, {unit}"
     for metric, unit in UNITS.items() for stat in ("mean", "max", "min", "std")}


def report_table(scored: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Rename the known columns of a (scored) rollup to their display names;
    other columns pass through."""
    names = names or REPORT_NAMES
    return scored.withColumnsRenamed({k: v for k, v in names.items() if k in scored.columns})


def percent_encode(c: Column) -> Column:
    """UTF-8 percent-encoding that leaves letters, digits and -._~ as they
    are and writes a space as %20."""
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def fixed(c: Column, digits: int) -> Column:
    """Text with exactly ``digits`` decimals, halves rounded away from zero;
    infinities as 'inf' / '-inf'."""
    text = F.format_string(f"%.{digits}f", round_half_away(c, digits))
    return (F.when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(text))


def upload_query(temperature: Column, humidity: Column, sound: Column, health: Column) -> Column:
    """The hub's upload query string for one labelled reading."""
    return F.concat(
        F.lit("temperature="), fixed(temperature, 2),
        F.lit("&humidity="), fixed(humidity, 2),
        F.lit("&sound="), sound,
        F.lit("&machineHealth="), F.coalesce(percent_encode(health), F.lit("")))


def export_uploads(readings: DataFrame) -> DataFrame:
    """One query string per reading whose three metrics are finite."""
    ok = is_finite("temperature") & is_finite("humidity") & is_finite("sound")
    return readings.where(ok).select(
        "reading_id",
        upload_query(F.col("temperature"), F.col("humidity"),
                     F.format_string("%.0f", round_half_away(F.col("sound"), 0)), F.col("health")).alias("query"))


def csv_field(c: Column) -> Column:
    """A CSV field: quoted (quotes doubled) only when it holds a comma, quote
    or line break; null as empty."""
    text = F.coalesce(c, F.lit(""))
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def rollup_header(prefix_keys: list[str] | None = None) -> str:
    """Header line of an exported rollup, as the old dashboard names columns."""
    names = [*(prefix_keys or []), EXPORT_HEADERS["ts"]]
    for m in METRICS:
        names += [f"{EXPORT_HEADERS[m]}_{s}" for s in ("mean", "max", "min", "std")]
    names.append(f"{EXPORT_HEADERS['health']}_<lambda>")
    return ",".join(names)


def rollup_csv_lines(rollup: DataFrame, timeframe: str = "hourly") -> DataFrame:
    """CSV lines of an unkeyed, gap-filled rollup: line 0 the header, then
    one line per period in time order.

    A gap-filled series is contiguous, so a period's line number follows
    from its distance to the first period; no global sort is needed.
    """
    fields = [F.date_format("bucket", label_format(timeframe))]
    fields += [csv_field(F.col(c).cast("string")) for c in STAT_COLUMNS]
    fields.append(csv_field(F.col("health_mode")))
    first = rollup.agg(F.min("bucket")).scalar()
    line_no = _period_index(first, F.col("bucket"), timeframe) + 1
    lines = rollup.select(line_no.cast("bigint").alias("line_no"), F.concat_ws(",", *fields).alias("line"))
    spark = rollup.sparkSession
    header = spark.createDataFrame([(0, rollup_header())], "line_no bigint, line string")
    return header.unionByName(lines)


def _period_index(first: Column, bucket: Column, timeframe: str) -> Column:
    from machwatch.functions.calendar import normalize_timeframe
    tf = normalize_timeframe(timeframe)
    if tf == "hourly":
        return (F.unix_seconds(bucket) - F.unix_seconds(first)) / 3600
    if tf == "weekly":
        return (F.unix_seconds(bucket) - F.unix_seconds(first)) / (7 * 86400)
    if tf == "monthly":
        return F.months_between(bucket, first).cast("int")
    return F.year(bucket) - F.year(first)


def json_records(rollup: DataFrame, timeframe: str, keys: list[str]) -> DataFrame:
    """One JSON object per rollup row: keys, bucket as its date label, the
    12 statistics (non-finite as explicit null), health_mode, n_readings."""
    label = F.date_format("bucket", label_format(timeframe))
    fields = [F.col(k) for k in keys] + [label.alias("bucket")]
    fields += [finite_or_null(F.col(c)).alias(c) for c in STAT_COLUMNS]
    fields += [F.col("health_mode"), F.col("n_readings")]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rollup.select(*keys, label.alias("label"), record.alias("record"))
