"""Drift: how far the distribution of a metric moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machwatch.functions.calendar import bucket
from machwatch.schema import METRICS


def metric_drift(readings: DataFrame) -> DataFrame:
    """Per machine, metric and month with values: the largest difference between the
    shares of values at or below any number, in this month and in the machine's month
    with values before it (the Kolmogorov-Smirnov distance).

    Expects distinct readings with non-finite metrics as null. Readings are counted per
    value first, so a busy machine's month shrinks to the values that its sensor can
    show before anything is put in order.
    """
    key = ["machine_id", "metric"]
    values = (readings.select("machine_id", bucket("ts", "monthly").alias("month"), *METRICS)
              .unpivot(["machine_id", "month"], list(METRICS), "metric", "value").where("value IS NOT NULL")
              .groupBy(*key, "month", "value").agg(F.count(F.lit(1)).alias("c")))
    by_month = Window.partitionBy(*key).orderBy("month")
    months = values.groupBy(*key, "month").agg(F.sum("c").alias("n")).select(
        *key, "month", "n", F.lag("month").over(by_month).alias("previous_month"), F.lag("n").over(by_month).alias("n_previous"),
        F.lead("month").over(by_month).alias("_next"))
    # Each month's values are compared twice: as the month itself, and as the one before the next.
    both = (values.join(months.select(*key, "month", "_next"), [*key, "month"])
            .select(*key, "value", F.explode(F.array(F.struct(F.col("month"), F.col("c").alias("now"), F.lit(0).alias("before")),
                                                     F.struct(F.col("_next").alias("month"), F.lit(0).alias("now"), F.col("c").alias("before")))).alias("s"))
            .groupBy(*key, F.col("s.month").alias("month"), "value").agg(F.sum("s.now").alias("now"), F.sum("s.before").alias("before")))
    below = Window.partitionBy(*key, "month").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = both.select(*key, "month", F.sum("now").over(below).alias("now"), F.sum("before").over(below).alias("before"))
    compared = months.where("previous_month IS NOT NULL").select(*key, "month", "n", "n_previous")
    distances = (shares.join(compared, [*key, "month"]).groupBy(*key, "month")
                 .agg(F.max(F.abs(F.col("now") / F.col("n") - F.col("before") / F.col("n_previous"))).alias("distance")))
    return months.drop("_next").join(distances, [*key, "month"], "left").select(
        *key, "month", "n", "previous_month", "n_previous", "distance")
