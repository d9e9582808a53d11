"""Forecasts: which health label a machine's next hour of readings will prevail in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from machwatch.functions.calendar import bucket
from machwatch.ml import forest as FO
from machwatch.operators.rollup import rollup
from machwatch.plans.rollups import FLEET_HOURLY_ROLLUP_SQL, labelled_readings
from machwatch.schema import METRICS, RULE_LABELS, STAT_COLUMNS
from machwatch.session import materialize, new_run_dir

#: What the forest knows besides an hour's own statistics. All of it is known when the hour ends.
HISTORY_FEATURES = ["severity", "severity_before", "usual_severity", "hours_since", *[f"{m}_change" for m in METRICS]]
FORECAST_FEATURES = [*STAT_COLUMNS, *HISTORY_FEATURES]


def _severity(label: str) -> Column:
    """Limits that a rule label stands for, 0 to 3; null for any other label."""
    at = F.array_position(F.array(*[F.lit(x) for x in RULE_LABELS]), F.initcap(F.trim(label)))
    return F.when(at > 0, (at - 1).cast("double"))


def with_next_hour(hours: DataFrame) -> DataFrame:
    """Add to each machine's hours with readings the bucket and label of its next such
    hour (null for its last) and the ``HISTORY_FEATURES``.

    A machine's window holds one row per hour, so its size follows the time span, not
    the number of readings.
    """
    order = Window.partitionBy("machine_id").orderBy("bucket")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("severity", _severity("health_mode")).select(
        "*",
        F.lead("bucket").over(order).alias("next_bucket"),
        F.lead("health_mode").over(order).alias("next_health"),
        F.lag("severity").over(order).alias("severity_before"),
        F.avg("severity").over(so_far).alias("usual_severity"),
        ((F.unix_timestamp("bucket") - F.unix_timestamp(F.lag("bucket").over(order))) / 3600).alias("hours_since"),
        *[(F.col(f"{m}_mean") - F.lag(f"{m}_mean").over(order)).alias(f"{m}_change") for m in METRICS])


def forecast_health(spark: SparkSession, root: str, params: FO.ForestParams = FO.ForestParams()) -> DataFrame:
    """For every machine and hour with readings, the label of the machine's next such
    hour and what a forest expects it to be.

    ``held_out`` rows take no part in training: those whose next hour is not known yet,
    and those whose next hour lies in the log's latest calendar month. They show how good
    the forecasts are for hours that the forest has not seen. The forest is stored with
    its labels; without rows to learn from, predictions are null.
    """
    run = new_run_dir(spark, "forecast_health")
    hours = rollup(labelled_readings(spark, root), "hourly", keys=("machine_id",), fill=False)
    rows = materialize(with_next_hour(hours), "next_hours")
    latest = F.lit(rows.agg(F.max("bucket")).first()[0]).cast("timestamp")
    unseen = F.col("next_bucket").isNull() | (bucket("next_bucket", "monthly") == bucket(latest, "monthly"))
    rows = rows.withColumn("held_out", unseen)
    known = rows.where(~F.col("held_out"))
    bundle = None
    if not known.isEmpty():
        path = FO.save(FO.fit(known, "next_health", FORECAST_FEATURES, params=params), f"{run}/models/next_hour")
        bundle = FO.load(path)
    return FO.with_label(bundle, rows).select(
        "machine_id", "bucket", "health_mode", "next_bucket", "next_health", "held_out", "predicted_health")


# Reference SQL (DuckDB) for all columns but the prediction.
NEXT_HOURS_SQL = f"""WITH f AS ({FLEET_HOURLY_ROLLUP_SQL}),
n AS (SELECT machine_id, bucket, health_mode, lead(bucket) OVER m AS next_bucket, lead(health_mode) OVER m AS next_health
      FROM f WHERE n_readings > 0 WINDOW m AS (PARTITION BY machine_id ORDER BY bucket))
SELECT *, next_bucket IS NULL OR date_trunc('month', next_bucket) = (SELECT date_trunc('month', max(bucket)) FROM n) AS held_out
FROM n"""
