"""Coverage and health checks over the log and its rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from machwatch.schema import METRICS, STAT_COLUMNS


def log_health_check(log: DataFrame) -> DataFrame:
    """One row: rows, distinct readings, labelled readings, machines, time
    range and last landing time. Copies are first collapsed (counting them),
    so each distinct reading is counted once without a distinct-count
    expansion."""
    per_reading = (log.groupBy("reading_id", "machine_id", "ts", "logged_at", "health")
                   .agg(F.count(F.lit(1)).alias("_copies")))
    return per_reading.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count("health").alias("n_labelled"),
        F.count_distinct("machine_id").alias("n_machines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("logged_at").alias("last_logged_at"),
    )


def _hour_spans(hours: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, from one row per key and ``hour`` with its reading count ``n``:
    first and last hour, hours with data, reading count and the longest run of
    hours without data. The window holds one row per key and hour."""
    w = Window.partitionBy(*keys).orderBy("hour")
    gap = ((F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(w))) / 3600 - 1).cast("bigint")
    return hours.withColumn("_gap", gap).groupBy(*keys).agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_with_data"), F.sum("n").alias("n_readings"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap_hours"))


def _machine_hours(readings: DataFrame) -> DataFrame:
    return readings.groupBy("machine_id", F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def _or_zero(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast("bigint"))


def _span_hours() -> Column:
    return ((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1).cast("bigint")


def machine_coverage(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Per registered machine: first and last hour with readings, span in
    hours, hours with data, empty hours, longest run of empty hours and the
    reading count. Machines without readings get nulls and zeros."""
    per = _hour_spans(_machine_hours(readings), ["machine_id"])
    return machines.select("machine_id", "site").join(per, "machine_id", "left").select(
        "machine_id", "site", "first_hour", "last_hour",
        _or_zero(_span_hours()).alias("hours"),
        _or_zero("hours_with_data").alias("hours_with_data"),
        _or_zero(_span_hours() - F.col("hours_with_data")).alias("empty_hours"),
        _or_zero("longest_gap_hours").alias("longest_gap_hours"),
        _or_zero("n_readings").alias("n_readings"),
    )


def site_coverage(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Per site (its exact text; null is a site): its machines, the span and hours
    in which any of them has readings, the longest silence of them all together
    and of any single one. Readings of unregistered machines do not count; a site
    without readings has null first and last hours and zeros.

    The log is reduced to one row per machine and hour before sites are joined.
    """
    sites = machines.select("machine_id", "site")
    hours = _machine_hours(readings)
    gaps = _hour_spans(hours, ["machine_id"]).select("machine_id", F.col("longest_gap_hours").alias("_gap"))
    fleet = sites.join(gaps, "machine_id", "left").groupBy("site").agg(
        F.count("machine_id").alias("n_machines"), _or_zero(F.max("_gap")).alias("longest_machine_gap_hours"))
    together = hours.join(sites, "machine_id").groupBy("site", "hour").agg(F.sum("n").alias("n"))
    spans = _hour_spans(together, ["site"]).withColumnRenamed("site", "_site")
    return fleet.join(spans, F.col("site").eqNullSafe(F.col("_site")), "left").select(
        "site", "n_machines", "first_hour", "last_hour", _or_zero(_span_hours()).alias("hours"),
        _or_zero("hours_with_data").alias("hours_with_data"), _or_zero("longest_gap_hours").alias("longest_gap_hours"),
        "longest_machine_gap_hours", _or_zero("n_readings").alias("n_readings"))


def complete_rows(rollup: DataFrame) -> DataFrame:
    """Rows with all 12 statistics present (the training rows)."""
    cond = F.lit(True)
    for c in STAT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rollup.where(cond)


def class_count(rollups: DataFrame) -> DataFrame:
    """Per timeframe: rows, complete rows, distinct labels and the label when
    only one occurs."""
    complete = F.lit(True)
    for c in STAT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    out = rollups.groupBy("timeframe").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(complete, 1)).alias("n_complete"),
        F.count_distinct("health_mode").alias("n_classes"),
        F.min("health_mode").alias("_min"))
    return out.select("timeframe", "n_rows", "n_complete", "n_classes",
                      F.when(F.col("n_classes") == 1, F.col("_min")).alias("only_label"))


def mean_series(rollup: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The hourly means as a long series (bucket, metric, value); empty hours
    keep a null value."""
    keys = keys or []
    return rollup.unpivot([*keys, "bucket"], [f"{m}_mean" for m in METRICS], "metric", "value") \
        .withColumn("metric", F.regexp_replace("metric", "_mean$", ""))


def delivery_audit(due: DataFrame, logged: DataFrame) -> DataFrame:
    """Per machine and day: uploads due from the hub's frames, uploads in the log, and
    how many of each have the other. Both inputs have one row per machine and window."""
    key = ["machine_id", "window_start"]
    pairs = (due.select(*key, F.lit(1).alias("_due")).join(logged.select(*key, F.lit(1).alias("_logged")), key, "full")
             .withColumn("date", F.to_date("window_start")))
    due_, logged_ = F.col("_due").isNotNull(), F.col("_logged").isNotNull()
    return pairs.groupBy("machine_id", "date").agg(
        F.count("_due").alias("due"), F.count("_logged").alias("logged"), F.count_if(due_ & logged_).alias("delivered"),
        F.count_if(due_ & ~logged_).alias("lost"), F.count_if(logged_ & ~due_).alias("unexplained"))
