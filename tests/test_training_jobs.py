"""The training jobs as a whole, with small forests."""

import itertools
import threading

import pytest

from machwatch.ml import forest as FO
from machwatch.plans import models
from machwatch.schema import TIMEFRAMES

QUICK = FO.ForestParams(num_trees=5, max_depth=4)


def test_months_of_the_backtest_are_fitted_side_by_side(spark, small, monkeypatch):
    """The first two fits wait for each other: one after the other, they would never end."""
    both, turn, real = threading.Barrier(2, timeout=60), itertools.count(), FO.fit

    def fit(*args, **kwargs):
        if next(turn) < 2:
            both.wait()
        return real(*args, **kwargs)

    monkeypatch.setattr(FO, "fit", fit)
    months = [r["month"] for r in models.retrain_backtest(spark, small, FO.ForestParams(num_trees=1, max_depth=1)).collect()]
    assert len(months) > 2 and months == sorted(months)


@pytest.fixture()
def quick(monkeypatch):
    """Forests of a few trees wherever a job trains one."""
    real = FO.fit
    monkeypatch.setattr(FO, "fit", lambda train, label, features=FO.ROLLUP_FEATURES, labels=None, params=QUICK:
                        real(train, label, features, labels, QUICK))


def test_stored_models_score_as_they_say(spark, small, quick):
    stored = {r["timeframe"]: r for r in models.save_models(spark, small).collect()}
    assert list(stored) == list(TIMEFRAMES)
    hourly = models.fleet_hourly(spark, small)
    again = models.score(FO.load(stored["hourly"]["model_path"]), hourly)
    assert stored["hourly"]["n_scored"] == hourly.count()
    assert stored["hourly"]["n_matching"] == again.where("predicted_health = health_mode").count()


def test_a_scored_rollup_is_built_once(spark, small, quick, monkeypatch):
    """The forest learns from the rollup that it then scores."""
    built, real = [], models.fleet_hourly
    monkeypatch.setattr(models, "fleet_hourly", lambda *args: built.append(args) or real(*args))
    scored = models.score_rollup(spark, small)
    assert len(built) == 1 and scored.count() == real(spark, small).count()


def test_refreshed_models_are_new_versions(spark, small, quick):
    rows = models.refresh_models(spark, small).collect()
    assert [(r["round"], r["timeframe"]) for r in rows] == [(r, tf) for r in ("early", "all") for tf in TIMEFRAMES]
    assert len({r["version"] for r in rows}) == len(rows)
    assert all(early["n_rows"] <= whole["n_rows"] for early, whole in zip(rows[:4], rows[4:]))


def test_live_rows_and_the_analysis_table_are_labelled(spark, data_dir, small, quick):
    scored = models.live_log_scoring(spark, f"{data_dir}/odd")
    assert scored.count() > 0 and scored.where("predicted_health IS NULL").count() == 0
    table = models.analysis_table(spark, small)
    assert {"Period", "Condition", "Predicted condition", "Temperature mean, °C"} <= set(table.columns)
    assert table.count() == models.predict_stored_rollup(spark, small).count()
