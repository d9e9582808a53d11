"""Model-side checks: label coding, the exact split, evaluation, and
forests that train, store, load and score."""

import pytest
from pyspark.sql import functions as F
from machwatch.ml import forest as FO
from machwatch.ml.cells import fit_by_cell, label_by_cell
from machwatch.operators.coverage import complete_rows
from machwatch.operators.rollup import rollup
from machwatch.plans.rollups import labelled_readings
from machwatch.session import new_run_dir


def test_cells_stand_for_all_their_readings(spark, monkeypatch):
    """Rows put together weigh as much as all rows, and a cell's label is the one that the
    forest gives each of its rows, missing values read as 0."""
    rows = spark.range(30_000).selectExpr("id", "double(id % 997) AS x", "double(id % 2) AS y", "if(id % 997 > 400, 'Bad', 'Good') AS health")
    fitted, real = [], FO.fit

    def fit(train, *args, **kwargs):
        fitted.append(train.agg(F.count(F.lit(1)), F.sum("_weight")).first())
        return real(train, *args, **kwargs)

    monkeypatch.setattr(FO, "fit", fit)
    bundle = fit_by_cell(rows, "health", ["x", "y"], 1_000, FO.ForestParams(num_trees=5, max_depth=5))
    assert fitted[0][0] < 1_200 and fitted[0][1] == pytest.approx(30_000)
    odd = rows.unionByName(spark.sql("SELECT -1L AS id, double('NaN') AS x, double(NULL) AS y, 'Good' AS health"))
    by_cell, by_row = label_by_cell(bundle, odd, "p"), FO.predict(bundle, odd, "p")
    assert by_cell.count() == 30_001 and by_cell.exceptAll(by_row).count() == 0
    assert by_cell.where("p = health").count() > 28_500


def test_label_codes_follow_code_points(spark):
    df = spark.createDataFrame([("Warning",), ("Bad",), ("Good",), ("Critical",)], "l string")
    coded = FO.encode(df, FO.sorted_labels(df, "l"), "l", "c").collect()
    assert {r["l"]: int(r["c"]) for r in coded} == {"Warning": 3, "Bad": 0, "Good": 2, "Critical": 1}


def test_forests_take_no_more_tasks_than_their_rows_fill(spark, monkeypatch):
    """Few rows are one task, however many partitions shuffles have; many are spread for memory."""
    assert [FO.training_tasks(n, 12) for n in (0, 8_000, 20_000, 1_000_000, 6_000_000)] == [1, 1, 3, 12, 24]
    assert FO.training_tasks(4_500_000, 12) == 24  # 18 would leave half of the cores idle every second time
    used, real = [], FO.Pipeline.fit
    monkeypatch.setattr(FO.Pipeline, "fit", lambda self, df: used.append(df.rdd.getNumPartitions()) or real(self, df))
    rows = spark.range(100).selectExpr("double(id) AS x", "if(id < 50, 'Good', 'Bad') AS health")
    bundle = FO.fit(rows, "health", ["x"], params=FO.ForestParams(num_trees=3, max_depth=2))
    assert used == [1] and FO.predict(bundle, rows, "p").where("p = health").count() > 90


def test_many_rows_are_fitted_beside_like_ones(spark, monkeypatch):
    """All rows take part, odd ones too, and each stands next to one of its label with near values."""
    monkeypatch.setattr(FO, "_FILLS_A_TASK", 500)
    tasks, real = [], FO.Pipeline.fit
    monkeypatch.setattr(FO.Pipeline, "fit", lambda self, df: tasks.extend(df.rdd.glom().collect()) or real(self, df))
    rows = spark.range(2_000).selectExpr("if(id = 5, NULL, double(id * 7919 % 2000)) AS x", "1D AS same", "if(id % 2 = 0, 'Good', 'Bad') AS health")
    FO.fit(rows, "health", ["x", "same"], params=FO.ForestParams(num_trees=3, max_depth=2))
    assert len(tasks) == 4 and sum(map(len, tasks)) == 2_000
    pairs = [(a, b) for task in tasks for a, b in zip(task, task[1:])]
    assert sum(a["_label_code"] != b["_label_code"] for a, b in pairs) == 4
    assert sum(abs((a["x"] or 0) - (b["x"] or 0)) for a, b in pairs) / len(pairs) < 200  # 667 in any order


def _hour_apart(spark):
    """Two readings in each of 20 hours, then the same a thousand hours later."""
    return spark.range(80).selectExpr(
        "id AS reading_id", "1L AS machine_id",
        "timestamp_seconds(1700000000 + 1800 * (id % 40) + 3600000 * (id div 40)) AS ts", "double(id % 40) AS temperature",
        "double(id % 7) AS humidity", "double(id % 5) AS sound", "if(id % 40 < 20, 'Good', 'Bad') AS health")


def test_empty_periods_share_a_label(spark, monkeypatch):
    """Only periods with statistics pass the forest, and all get the label that it gives them."""
    from machwatch.plans import models
    hourly = rollup(_hour_apart(spark), "hourly").cache()
    bundle = FO.fit(complete_rows(hourly), "health_mode", params=FO.ForestParams(num_trees=5, max_depth=3))
    want, passed, real = FO.predict(bundle, hourly), [], FO.with_label
    monkeypatch.setattr(FO, "with_label", lambda b, df, *args: passed.append(df.count()) or real(b, df, *args))
    got = models.score(bundle, hourly)
    assert hourly.count() > 1_000 and passed == [hourly.where("n_readings > 0").count()]
    assert got.count() == hourly.count() and got.exceptAll(want).count() == 0
    assert models.score(None, hourly).where("predicted_health IS NULL").count() == hourly.count()


def test_only_complete_periods_are_staged_to_learn_from(spark):
    from machwatch.operators.rollup import rollup_all
    from machwatch.plans import models
    readings = _hour_apart(spark)
    rows, every = models.rollups_to_learn(readings), rollup_all(readings)
    assert rows.count() == complete_rows(every).count() < every.count() / 10
    assert rows.exceptAll(every).count() == 0


def test_empty_hours_are_not_staged_for_training(spark, small, monkeypatch):
    from machwatch.plans import models
    staged, real = [], models.materialize
    monkeypatch.setattr(models, "materialize", lambda df, name: staged.append(df.count()) or real(df, name))
    rows = models.training_rows(spark, small)
    assert staged == [rows.count()]


def test_missing_model_is_reported(spark):
    with pytest.raises(FileNotFoundError):
        FO.load(new_run_dir(spark, "no_model") + "/hourly")


def test_final_status_covers_every_reading(spark, small):
    """Failed and infinite reads get the rule's label; all others the model's."""
    from machwatch.functions.numeric import is_finite
    from machwatch.plans import models
    from machwatch.sources.log import scan_log
    readings = scan_log(spark, small, ["reading_id", "temperature", "humidity", "sound"]).distinct()
    finite = is_finite("temperature") & is_finite("humidity") & is_finite("sound")
    got = models.final_status(spark, small).join(readings.withColumn("finite", F.coalesce(finite, F.lit(False))), "reading_id")
    wrong = got.where("finite <> (model_health IS NOT NULL) OR final_health <> coalesce(model_health, rule_health)")
    assert got.count() == readings.count() and wrong.count() == 0
    assert got.where("isnan(temperature)").count() > 0


def test_final_status_labels_cells_not_readings(spark, small, monkeypatch):
    """Of a log with more readings than are fitted singly, each cell is labelled once."""
    from machwatch.plans import models
    monkeypatch.setattr(FO, "predict", lambda *args: pytest.fail("every reading passed the forest"))
    assert models.final_status(spark, small, fitted_readings=500).where("model_health IS NOT NULL").count() > 0


def test_model_status_reports_all_timeframes(spark, small):
    from machwatch.plans import models
    from machwatch.schema import TIMEFRAMES
    rows = models.model_status(spark, small).collect()
    assert [r["timeframe"] for r in rows] == list(TIMEFRAMES)
    assert all(r["loaded"] == r["stored"] for r in rows) and any(r["loaded"] for r in rows)


def _beats_the_usual_label(scored):
    """Over complete periods, labels are right as often as the most frequent one, or more."""
    rows = complete_rows(scored)
    usual = rows.groupBy("health_mode").count().agg(F.max("count")).first()[0]
    assert rows.count() >= 50 and rows.where("predicted_health = health_mode").count() >= usual
    assert scored.where("predicted_health IS NULL").count() == 0
    assert scored.where("n_readings = 0").select("predicted_health").distinct().count() <= 1


@pytest.mark.parametrize("job", ["score_rollup", "predict_stored_rollup"])
def test_scored_rollups(spark, medium, job):
    from machwatch.plans import models
    _beats_the_usual_label(getattr(models, job)(spark, medium))


def test_retrain_backtest(spark, medium):
    """Each month is judged by forests that saw only earlier ones."""
    from machwatch.plans import models
    months = models.retrain_backtest(spark, medium, FO.ForestParams(num_trees=10, max_depth=6)).orderBy("month").collect()
    assert len(months) > 6
    for before, after in zip(months, months[1:]):
        assert after["n_train"] == before["n_train"] + before["n_test"]
    full = [r for r in months if r["n_train"] >= 50 and r["n_test"] >= 50]
    assert sum(r["accuracy"] * r["n_test"] for r in full) >= sum(r["baseline"] * r["n_test"] for r in full)
    assert all(r["accuracy"] <= 1 - r["n_unseen"] / r["n_test"] for r in months)


def test_no_usable_rows(spark):
    """An empty log gives reports without rows and null labels instead of a failure."""
    from machwatch.plans import models
    from machwatch.schema import SENSOR_FRAMES_SCHEMA, SENSOR_LOG_SCHEMA
    root = new_run_dir(spark, "no_rows")
    for name, schema in (("sensor_log", SENSOR_LOG_SCHEMA), ("sensor_frames", SENSOR_FRAMES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    for job in (models.reading_model_report, models.final_status, models.frames_to_prediction, models.retrain_backtest):
        assert job(spark, root).count() == 0
