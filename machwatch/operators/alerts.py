"""Alerts on changes of a machine's health status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machwatch.session import materialize


def status_changes(readings: DataFrame) -> DataFrame:
    """One row per reading whose ``health`` differs from that of its machine's
    reading before it, in the order of (ts, reading_id).

    Expects distinct readings with a status. ``previous_health``,
    ``previous_since`` and ``previous_readings`` describe the unbroken run of
    readings that the change ends. A machine's first reading is no change.

    Readings are ordered within each machine's hours only, so a busy machine is
    spread over many tasks. Runs that cross hours are put together from one row
    per machine and hour: the hour's last run, carried on through the hours that
    neither change nor start anew.
    """
    in_hour = Window.partitionBy("machine_id", "hour").orderBy("ts", "reading_id")
    whole_hour = Window.partitionBy("machine_id", "hour")
    placed = readings.select("machine_id", F.date_trunc("hour", "ts").alias("hour"), "ts", "reading_id", "health") \
        .withColumns({"_pos": F.row_number().over(in_hour), "_before": F.lag("health").over(in_hour),
                      "_size": F.count(F.lit(1)).over(whole_hour)})
    readings_in_run = F.coalesce(F.lead("_pos").over(in_hour), F.col("_size") + 1) - F.col("_pos")
    runs = placed.where("_pos = 1 OR health <> _before").select(
        "machine_id", "hour", "reading_id", F.row_number().over(in_hour).alias("_run"),
        F.struct("health", F.col("ts").alias("since"), readings_in_run.alias("readings")).alias("run"))
    runs = materialize(runs, "status-runs")

    hours = runs.groupBy("machine_id", "hour").agg(
        F.min_by("run.health", "_run").alias("first"), F.max_by("run", "_run").alias("last"), F.max("_run").alias("runs"))
    by_hour = Window.partitionBy("machine_id").orderBy("hour")
    goes_on = (F.col("runs") == 1) & F.col("first").eqNullSafe(F.lag("last.health").over(by_hour))
    spell = Window.partitionBy("machine_id", "_spell").orderBy("hour")
    carried = (hours.withColumn("_new", (~goes_on).cast("int"))
               .withColumn("_spell", F.sum("_new").over(by_hour))
               .withColumn("_state", F.struct("last.health", F.first("last.since").over(spell).alias("since"),
                                              F.sum("last.readings").over(spell).alias("readings")))
               .select("machine_id", "hour", F.lag("_state").over(by_hour).alias("carried")))

    before = F.lag("run").over(Window.partitionBy("machine_id", "hour").orderBy("_run"))
    joined = runs.withColumn("before", before).join(carried, ["machine_id", "hour"])
    second_of_carried = (F.col("_run") == 2) & (F.col("carried.health") == F.col("before.health"))
    previous = (F.when(F.col("_run") == 1, F.col("carried"))
                .when(second_of_carried, F.struct("carried.health", "carried.since",
                                                  (F.col("carried.readings") + F.col("before.readings")).alias("readings")))
                .otherwise(F.col("before")))
    return (joined.withColumn("previous", previous).where("previous.health <> run.health")
            .select("machine_id", "reading_id", F.col("run.since").alias("ts"), "run.health",
                    F.col("previous.health").alias("previous_health"), F.col("previous.since").alias("previous_since"),
                    F.col("previous.readings").alias("previous_readings")))
