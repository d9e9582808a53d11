"""Required failures: unknown timeframes, missing stored rollups or models,
malformed history times, unseen labels."""

import pytest

from machwatch.plans import models
from machwatch.session import new_run_dir
from machwatch.sources.store import publish_table, read_published, read_rollup


def test_unknown_timeframe_is_invalid(spark, small):
    with pytest.raises(ValueError):
        models.serve_prediction(spark, new_run_dir(spark, "t"), new_run_dir(spark, "m"), "daily")


def test_missing_rollup_and_model_are_not_found(spark):
    with pytest.raises(FileNotFoundError):
        read_rollup(spark, new_run_dir(spark, "empty_store"), "Hourly")
    with pytest.raises(FileNotFoundError):
        models.score_live_sheet(spark, "/nonexistent", new_run_dir(spark, "no_models"))


def test_unseen_label_fails(spark):
    from machwatch.ml.forest import encode
    df = spark.createDataFrame([("Good",), ("Odd",)], "l string")
    with pytest.raises(Exception):
        encode(df, ["Bad", "Good"], "l", "c").collect()


def test_unseen_label_fails_before_rows(spark):
    rows = spark.createDataFrame([("Good",), ("Odd",)], "health_mode string")
    coding = spark.createDataFrame([("Bad", 0), ("Good", 1)], "label string, code int")
    with pytest.raises(ValueError, match="Odd"):
        models.code_labels(rows, coding)
    assert models.code_labels(rows.limit(1), coding).first()["code"] == 1


def test_stop_before_publishing_keeps_the_table(spark):
    """A version that was written but never published leaves the one before it
    current, and publishing again moves on."""
    root = new_run_dir(spark, "publish")
    publish_table(spark.range(23), root, "t")
    spark.range(5).write.parquet(f"{root}/t/v-unpublished")
    assert read_published(spark, root, "t").count() == 23
    publish_table(spark.range(7), root, "t")
    assert read_published(spark, root, "t").count() == 7
