"""Forecasts of the next hour's health: what they know, what they learn from, and odd logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from machwatch.ml import forest as FO
from machwatch.plans import forecast
from machwatch.schema import SENSOR_LOG_SCHEMA
from machwatch.session import new_run_dir
from tests.compare import assert_same, duck

KEYS = ["machine_id", "bucket"]


def _log(spark, rows):
    """A folder with a reading log made up for the test: (machine, time, temperature, label)."""
    root = new_run_dir(spark, "test_forecast")
    full = [(i, m, ts, ts, t, 50.0, 10.0, label) for i, (m, ts, t, label) in enumerate(rows)]
    spark.createDataFrame(full, SENSOR_LOG_SCHEMA).write.parquet(f"{root}/sensor_log.parquet")
    return root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_next_hours_and_their_forecasts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = forecast.forecast_health(spark, root, FO.ForestParams(num_trees=20, max_depth=8)).cache()
    assert_same(rows.drop("predicted_health"), duck(root, forecast.NEXT_HOURS_SQL), KEYS)
    fitted = rows.where("NOT held_out")
    labels = {r["next_health"]: r["count"] for r in fitted.groupBy("next_health").count().collect()}
    assert {r[0] for r in rows.select("predicted_health").distinct().collect()} <= set(labels)
    if sum(labels.values()) >= 50:
        assert fitted.where("predicted_health = next_health").count() >= max(labels.values())


def test_later_readings_change_no_forecast(spark):
    """Features of an hour stay as they are when the machine's later hours change."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    hours = [(1, start + dt.timedelta(hours=3 * i), 20.0 + i, "Good" if i % 2 else "Bad") for i in range(12)]
    changed = hours[:6] + [(m, ts, 90.0, "Critical") for m, ts, _, _ in hours[6:]]

    def features(rows):
        root = _log(spark, rows)
        table = forecast.with_next_hour(forecast.rollup(forecast.labelled_readings(spark, root), "hourly", fill=False))
        return [tuple(r) for r in table.orderBy("bucket").select(*forecast.FORECAST_FEATURES).collect()]

    one, other = features(hours), features(changed)
    assert one[:6] == other[:6] and one[6:] != other[6:]


def test_logs_with_little_to_learn(spark):
    """One label, an odd label and an empty log: a forecast is that label, as exact text, or null."""
    start = dt.datetime(2024, 3, 30, tzinfo=dt.timezone.utc)
    for label in ("Good", " odd, label"):
        root = _log(spark, [(1, start + dt.timedelta(hours=6 * i), 20.0, label) for i in range(12)])
        rows = forecast.forecast_health(spark, root, FO.ForestParams(num_trees=3, max_depth=3))
        assert {r["predicted_health"] for r in rows.collect()} == {label}
        assert rows.where("held_out").count() == 5  # the last, and four whose next hour lies in April
    single = forecast.forecast_health(spark, _log(spark, [(1, start, 20.0, "Good")]))
    assert [(r["held_out"], r["predicted_health"]) for r in single.collect()] == [(True, None)]
    assert forecast.forecast_health(spark, _log(spark, [])).where(F.col("held_out").isNotNull()).count() == 0
