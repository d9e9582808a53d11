"""Model jobs: label coding, holdout, training and evaluation of condition
forests, scoring stored and live rollups, and model storage."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from machwatch.functions.calendar import bucket, normalize_timeframe
from machwatch.functions.numeric import is_finite
from machwatch.functions.rules import health_rule
from machwatch.ml import evaluate as EV
from machwatch.ml import forest as FO
from machwatch.ml.cells import fit_by_cell, label_by_cell
from machwatch.ml.split import holdout_size, split_column
from machwatch.operators.coverage import complete_rows
from machwatch.operators.hub import uploaded_readings
from machwatch.operators.rollup import rollup, rollup_all
from machwatch.plans.ingest import history_rows_for_rollup, store_history_rollups
from machwatch.plans.rollups import FLEET_HOURLY_ROLLUP_SQL, ROLLUP_WEEKLY_SQL, labelled_readings
from machwatch.schema import METRICS, STAT_COLUMNS, TIMEFRAMES
from machwatch.session import at_once, materialize, new_run_dir
from machwatch.sources import sheets as SH
from machwatch.sources.frames import decode_frames
from machwatch.sources.log import dedupe_log, labelled, null_non_finite, scan_log
from machwatch.sources.requests import append_log
from machwatch.sources.store import read_pointer, read_rollup, set_pointer, write_rollup, write_text_file
from machwatch.sources.tables import read_table

KEYS = ["machine_id", "bucket"]
# Timeframe served by the stored-rollup prediction job (the dashboard's default view).
PREDICTED_TIMEFRAME = "monthly"
UPLOADED_SCHEMA = ("reading_id bigint, machine_id bigint, ts timestamp, temperature double, humidity double, "
                   "sound double, health string")
# Rows that the single-reading forest is fitted on, about. It has three features, so of more
# readings many look the same to it; these are counted in weighted rows.
FITTED_READINGS = 500_000
OUTCOME_SCHEMA = "timeframe string, status string, n_rows bigint, n_classes bigint, n_test bigint, accuracy double"


def fleet_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The per-machine hourly rollup, checkpointed: it feeds several steps."""
    return materialize(rollup(labelled_readings(spark, root), "hourly", keys=("machine_id",)), "fleet_hourly")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows (all 12 statistics) of the per-machine hourly rollup, checkpointed
    without the others: most hours may be empty."""
    return materialize(complete_rows(rollup(labelled_readings(spark, root), "hourly", keys=("machine_id",))), "training_rows")


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label codes 0..k-1 of the hourly training rows, in code-point order."""
    return label_coding(training_rows(spark, root))


def label_coding(rows: DataFrame, label_col: str = "health_mode") -> DataFrame:
    counts = rows.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: a handful of rows, ranked in one task.
    return counts.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("code"), "n")


def apply_encoder(spark: SparkSession, root: str) -> DataFrame:
    """Weekly complete rows coded with the hourly coding; a label the coding
    has not seen fails the job."""
    coding = label_coding(training_rows(spark, root)).select("label", "code")
    weekly = complete_rows(rollup(labelled_readings(spark, root), "weekly", keys=("machine_id",)))
    return code_labels(weekly, coding).select("machine_id", "bucket", "health_mode", "code")


def code_labels(rows: DataFrame, coding: DataFrame) -> DataFrame:
    """Add the ``code`` of each row's ``health_mode``. A label that ``coding``
    lacks is a ``ValueError`` before any row is returned."""
    rows = materialize(rows, "labels_to_code")
    unseen = rows.select("health_mode").distinct().join(coding, F.col("health_mode") == coding.label, "left_anti")
    if missing := [r[0] for r in unseen.limit(10).collect()]:
        raise ValueError(f"labels not in the coding: {missing}")
    return rows.join(coding, rows.health_mode == coding.label).drop("label")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Exactly ceil(0.2 n) hourly training rows held out, fixed by seed 42."""
    return split_column(training_rows(spark, root), KEYS).select(*KEYS, "split")


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Feature arrays (12 statistics in model order) and labels."""
    rows = training_rows(spark, root)
    return rows.select(*KEYS, F.array(*[F.col(c) for c in STAT_COLUMNS]).alias("features"),
                       F.col("health_mode").alias("label"))


def fit_hourly_forest(hourly: DataFrame, store: str,
                      params: FO.ForestParams = FO.ForestParams()) -> tuple[FO.Bundle, DataFrame]:
    """Fit the hourly forest on the train part of the complete rows of a staged
    ``hourly`` rollup and store it under ``store``/hourly; returns the bundle and the
    split rows."""
    split = materialize(split_column(complete_rows(hourly), KEYS), "hourly_split")
    train = split.where(F.col("split") == "train")
    bundle = FO.fit(train, "health_mode", FO.ROLLUP_FEATURES, params=params)
    FO.save(bundle, f"{store}/hourly")
    return bundle, split


def train_forest_hourly(spark: SparkSession, root: str, params: FO.ForestParams = FO.ForestParams()) -> DataFrame:
    """Fit the hourly forest on the train rows, store it, and return its
    predictions for the held-out hours."""
    store = new_run_dir(spark, "train_forest_hourly")
    bundle, split = fit_hourly_forest(training_rows(spark, root), store, params)
    test = split.where(F.col("split") == "test")
    scored = FO.predict(bundle, test, "predicted")
    return scored.select(*KEYS, F.col("health_mode").alias("actual"), "predicted")


def _stand_in(spark: SparkSession, root: str) -> DataFrame:
    """Complete hourly rows with the rule label of their means as prediction."""
    rows = training_rows(spark, root)
    pred = health_rule(F.col("temperature_mean"), F.col("humidity_mean"), F.col("sound_mean"))
    return rows.select(F.col("health_mode").alias("actual"), pred.alias("predicted"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense confusion counts of rule-of-means predictions on the hourly rows."""
    return EV.confusion_matrix(_stand_in(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class report of rule-of-means predictions on the hourly rows."""
    return EV.class_report(EV.confusion_matrix(_stand_in(spark, root)))


def score_rollup(spark: SparkSession, root: str, score_empty: bool = True) -> DataFrame:
    """Every hour of the per-machine hourly rollup with the stored hourly
    forest's label; with ``score_empty`` false, empty hours stay unscored."""
    store = new_run_dir(spark, "score_rollup")
    hourly = fleet_hourly(spark, root)
    fit_hourly_forest(hourly, store)
    return score(FO.load(f"{store}/hourly"), hourly, score_empty)


def fit_complete_rows(rollup_df: DataFrame, path: str) -> FO.Bundle | None:
    """A forest fitted on all complete rows of a rollup, stored under ``path``;
    None if there are no complete rows."""
    rows = materialize(complete_rows(rollup_df), "complete_rows")
    if rows.isEmpty():
        return None
    FO.save(FO.fit(rows, "health_mode", FO.ROLLUP_FEATURES), path)
    return FO.load(path)


def frames_to_prediction(spark: SparkSession, root: str) -> DataFrame:
    """From sensor frames to predicted health: the hub's uploads are appended to a
    reading log, rolled up by machine and hour, and every hour is labelled by a
    forest trained on the complete hours. Without any, the label is null."""
    run = new_run_dir(spark, "frames_to_prediction")
    append_log(uploaded_readings(decode_frames(read_table(spark, root, "sensor_frames"))), f"{run}/log")
    log = spark.read.schema(UPLOADED_SCHEMA).parquet(f"{run}/log")
    hourly = materialize(rollup(log, "hourly", keys=("machine_id",)), "hourly_uploads")
    return score(fit_complete_rows(hourly, f"{run}/models/hourly"), hourly)


def retrain_backtest(spark: SparkSession, root: str, params: FO.ForestParams = FO.ForestParams()) -> DataFrame:
    """How monthly retraining would have done: for every month with complete hours
    after the first such month, a forest fitted on all earlier ones predicts its
    hours. ``accuracy`` stands beside ``baseline``, the share that the most
    frequent earlier label gets right."""
    rows = materialize(training_rows(spark, root).withColumn("month", bucket("bucket", "monthly")), "backtest_rows")
    # One small row per month and label.
    counts = rows.groupBy("month", "health_mode").count().collect()
    by_month: dict[_dt.datetime, Counter] = {}
    for r in counts:
        by_month.setdefault(r["month"], Counter())[r["health_mode"]] = r["count"]
    seen, rounds = Counter(), []
    for month, labels in sorted(by_month.items()):
        if seen:
            rounds.append((month, labels, seen))
        seen = seen + labels

    def judge(a_round: tuple[_dt.datetime, Counter, Counter]) -> tuple:
        month, labels, seen = a_round
        before, own = (rows.where(F.col("month") < F.lit(month)), rows.where(F.col("month") == F.lit(month)))
        bundle = FO.fit(before, "health_mode", FO.ROLLUP_FEATURES, sorted(seen), params)
        usual = min(seen, key=lambda label: (-seen[label], label))
        n = labels.total()
        unseen = sum(c for label, c in labels.items() if label not in seen)
        accuracy = FO.accuracy(FO.predict(bundle, own, "predicted"), "health_mode")
        return (month, seen.total(), n, unseen, accuracy, labels[usual] / n)

    # No month's forest needs another's.
    return spark.createDataFrame(at_once(judge, rounds), "month timestamp, n_train bigint, n_test bigint, n_unseen bigint, "
                                          "accuracy double, baseline double")


def score(bundle: FO.Bundle | None, rollup_df: DataFrame, score_empty: bool = True) -> DataFrame:
    """Label every period of a stored or staged rollup; without a model the labels are
    null. Periods without statistics, often most of them, share one label, so only the
    others pass the forest."""
    cols = [c for c in rollup_df.columns]
    no_values = F.coalesce(*STAT_COLUMNS).isNull()
    label = FO.label_of_no_values(bundle, rollup_df.sparkSession)
    scored = FO.with_label(bundle, rollup_df.where(~no_values)).unionByName(
        rollup_df.where(no_values).withColumn("predicted_health", F.lit(label).cast("string")))
    if not score_empty:
        scored = scored.withColumn("predicted_health",
                                   F.when(F.col("n_readings") > 0, F.col("predicted_health")))
    return scored.select(*cols, "predicted_health")


def train_timeframe(rollup_df: DataFrame, timeframe: str, model_root: str, id_cols: list[str],
                    params: FO.ForestParams = FO.ForestParams(), on_single_class: str = "train",
                    report_root: str | None = None) -> tuple:
    """Train one timeframe's forest on the complete rows of its rollup.

    Returns the outcome row (timeframe, status, n_rows, n_classes, n_test,
    accuracy). No complete rows: 'skipped'. One class: trained, or skipped
    when ``on_single_class='skip'``. Below two rows the forest is fitted on
    everything without evaluation.
    """
    tf = normalize_timeframe(timeframe)
    rows = materialize(complete_rows(rollup_df), f"{tf}_rows")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("health_mode").alias("k")).first()
    n, k = int(stats["n"]), int(stats["k"])
    if n == 0 or (k == 1 and on_single_class == "skip"):
        return (tf, "skipped", n, k, 0, None)
    n_test = holdout_size(n)
    split = materialize(split_column(rows, id_cols), f"{tf}_split")
    train = split.where(F.col("split") == "train")
    labels = FO.sorted_labels(rows, "health_mode")
    bundle = FO.fit(train, "health_mode", FO.ROLLUP_FEATURES, labels, params)
    FO.save(bundle, f"{model_root}/{tf}")
    acc = None
    if n_test:
        scored = FO.predict(bundle, split.where(F.col("split") == "test"), "predicted") \
                   .select(F.col("health_mode").alias("actual"), "predicted")
        scored = materialize(scored, f"{tf}_holdout")
        acc = FO.accuracy(scored)
        if report_root:
            report = EV.class_report(EV.confusion_matrix(scored))
            report.write.mode("overwrite").parquet(f"{report_root}/{tf}")
    return (tf, "trained", n, k, n_test, acc)


def train_condition_models(spark: SparkSession, root: str, params: FO.ForestParams = FO.ForestParams()) -> DataFrame:
    """Offline training from the history files: rows with malformed stamps
    set aside and counted, four unkeyed rollups stored, then one forest per
    timeframe trained, evaluated (per-class report stored) and saved. One
    timeframe failing does not stop the others."""
    run = new_run_dir(spark, "train_condition_models")
    return run_training(spark, root, run, params=params)


def run_training(spark: SparkSession, root: str, run: str, timeframes: Sequence[str] = TIMEFRAMES,
                 params: FO.ForestParams = FO.ForestParams()) -> DataFrame:
    sheet = read_table(spark, root, "sheet_rows")
    set_aside = SH.invalid_history_times(sheet)
    set_aside.write.mode("overwrite").parquet(f"{run}/set_aside")
    n_aside = spark.read.parquet(f"{run}/set_aside").count()
    write_text_file(spark, f"{run}/set_aside_count.txt", str(n_aside))
    rollups = store_history_rollups(history_rows_for_rollup(spark, root), f"{run}/rollups")

    def train(tf: str) -> tuple:
        try:
            return train_timeframe(rollups.where(F.col("timeframe") == tf), tf, f"{run}/models", ["bucket"], params,
                                   report_root=f"{run}/reports")
        except Exception as err:  # one timeframe's failure is reported, not raised
            write_text_file(spark, f"{run}/failures/{tf}.txt", str(err))
            return (tf, f"failed: {type(err).__name__}", None, None, None, None)

    return spark.createDataFrame(at_once(train, timeframes), OUTCOME_SCHEMA)


def live_log_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The live sheet's rows rolled up by hour and labelled by the hourly
    forest that offline training stored."""
    run = new_run_dir(spark, "live_log_scoring")
    run_training(spark, root, run, ["hourly"])
    return score_live_sheet(spark, root, f"{run}/models")


def score_live_sheet(spark: SparkSession, root: str, model_root: str) -> DataFrame:
    path = f"{model_root}/hourly"
    if not FO.exists(path):
        raise FileNotFoundError(f"no hourly model stored under {model_root}; run offline training first")
    bundle = FO.load(path)
    live = SH.scan_live_sheet(read_table(spark, root, "sheet_rows"))
    live = live.where(F.col("ts").isNotNull() & F.col("health").isNotNull())
    hourly = materialize(rollup(live, "hourly", keys=()), "live_hours")
    return score(bundle, hourly)


def predict_stored_rollup(spark: SparkSession, root: str, timeframe: str = PREDICTED_TIMEFRAME) -> DataFrame:
    """A stored per-machine rollup with every period labelled by the forest
    trained for that timeframe; the model is loaded once."""
    tf = normalize_timeframe(timeframe)
    run = new_run_dir(spark, "predict_stored_rollup")
    write_rollup(rollup(labelled_readings(spark, root), tf, keys=("machine_id",)), f"{run}/rollups", tf)
    stored = read_rollup(spark, f"{run}/rollups", tf)
    train_timeframe(stored, tf, f"{run}/models", KEYS)
    return serve_prediction(spark, f"{run}/rollups", f"{run}/models", tf)


def analysis_table(spark: SparkSession, root: str, timeframe: str = PREDICTED_TIMEFRAME) -> DataFrame:
    """The analysis page's table: the scored stored rollup with display
    column names and date labels."""
    from machwatch.functions.calendar import label_format
    from machwatch.operators.export import report_table
    tf = normalize_timeframe(timeframe)
    scored = predict_stored_rollup(spark, root, tf)
    return report_table(scored.withColumn("bucket", F.date_format("bucket", label_format(tf))))


def serve_prediction(spark: SparkSession, rollup_root: str, model_root: str, timeframe: str) -> DataFrame:
    """Score a stored rollup with its timeframe's stored forest. An unknown
    timeframe is a ValueError; a missing rollup or model FileNotFoundError."""
    tf = normalize_timeframe(timeframe)
    stored = read_rollup(spark, rollup_root, tf)
    bundle = FO.load(f"{model_root}/{tf}")
    return score(bundle, stored)


def _reading_rows(spark: SparkSession, root: str) -> DataFrame:
    r = dedupe_log(scan_log(spark, root, ["reading_id", *METRICS, "health"]))
    ok = F.col("health").isNotNull() & is_finite("temperature") & is_finite("humidity") & is_finite("sound")
    return r.where(ok)


def _fit_reading_model(spark: SparkSession, root: str, store: str,
                       fitted_readings: int = FITTED_READINGS) -> tuple[DataFrame, FO.Bundle | None]:
    """The usable readings with their split, and the forest fitted on the train
    part, in about ``fitted_readings`` weighted rows at most, and stored; None if
    there are no usable readings."""
    split = split_column(materialize(_reading_rows(spark, root), "reading_rows"), ["reading_id"])
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        return split, None
    FO.save(fit_by_cell(train, "health", FO.READING_FEATURES, fitted_readings), f"{store}/reading")
    return split, FO.load(f"{store}/reading")


def train_reading_model(spark: SparkSession, root: str, fitted_readings: int = FITTED_READINGS) -> DataFrame:
    """A forest labelling single readings from their three raw metrics, stored;
    returns its predictions for all held-out readings. It is fitted on all others,
    of which like ones are counted in about ``fitted_readings`` weighted rows."""
    store = new_run_dir(spark, "train_reading_model")
    split, bundle = _fit_reading_model(spark, root, store, fitted_readings)
    test = split.where(F.col("split") == "test")
    return label_by_cell(bundle, test, "predicted").select("reading_id", F.col("health").alias("actual"), "predicted")


def reading_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 per label of the single-reading forest on its
    held-out readings; no rows if none are held out."""
    held_out = materialize(train_reading_model(spark, root), "reading_holdout")
    return EV.class_report(EV.confusion_matrix(held_out)).where(F.col("support").isNotNull())


def final_status(spark: SparkSession, root: str, source: str = "model",
                 fitted_readings: int = FITTED_READINGS) -> DataFrame:
    """One final status per reading: the reading model's label (falling back
    to the threshold rule) or the rule's, as configured."""
    if source not in ("model", "rule"):
        raise ValueError("source must be 'model' or 'rule'")
    store = new_run_dir(spark, "final_status")
    _, bundle = _fit_reading_model(spark, root, store, fitted_readings)
    r = dedupe_log(scan_log(spark, root, ["reading_id", *METRICS]))
    finite = is_finite("temperature") & is_finite("humidity") & is_finite("sound")
    scored = label_by_cell(bundle, r, "_model")
    out = scored.select("reading_id", health_rule().alias("rule_health"),
                        F.when(finite, F.col("_model")).alias("model_health"))
    final = F.coalesce("model_health", "rule_health") if source == "model" else F.col("rule_health")
    return out.withColumn("final_health", final)


def rollups_to_learn(readings: DataFrame) -> DataFrame:
    """The complete rows of all four per-machine rollups, staged for training. Empty
    periods, which no forest learns from, are not written down."""
    return materialize(complete_rows(rollup_all(readings, keys=("machine_id",))), "rollups_to_learn")


def save_models(spark: SparkSession, root: str) -> DataFrame:
    """Train and store each timeframe's forest with its label coding, load
    them back and score each rollup: per timeframe the stored path, the
    labels, rows scored and rows whose prediction equals their label."""
    run = new_run_dir(spark, "save_models")
    rollups = materialize(rollup_all(labelled_readings(spark, root), keys=("machine_id",)), "fleet_rollups")

    def stored(tf: str) -> tuple:
        part = rollups.where(F.col("timeframe") == tf).drop("timeframe")
        outcome = train_timeframe(part, tf, f"{run}/models", KEYS)
        if outcome[1] != "trained":
            return (tf, None, [], 0, 0)
        bundle = FO.load(f"{run}/models/{tf}")
        s = score(bundle, part).agg(F.count(F.lit(1)).alias("n"),
                                    F.sum((F.col("predicted_health") == F.col("health_mode")).cast("int")).alias("m")
                                    ).first()
        return (tf, bundle.path, bundle.labels, int(s["n"]), int(s["m"] or 0))

    return spark.createDataFrame(at_once(stored, TIMEFRAMES), "timeframe string, model_path string, labels array<string>, "
                                      "n_scored bigint, n_matching bigint")


def model_status(spark: SparkSession, root: str) -> DataFrame:
    """Which timeframe bundles are stored and load (the service's status
    route), for bundles trained from the log's per-machine rollups."""
    run = new_run_dir(spark, "model_status")
    rollups = rollups_to_learn(labelled_readings(spark, root))
    at_once(lambda tf: train_timeframe(rollups.where(F.col("timeframe") == tf).drop("timeframe"), tf, f"{run}/models", KEYS),
            TIMEFRAMES)
    return status_of(spark, f"{run}/models")


def status_of(spark: SparkSession, model_root: str) -> DataFrame:
    rows = []
    for tf in TIMEFRAMES:
        path = f"{model_root}/{tf}"
        stored = FO.exists(path)
        loads, labels = False, []
        if stored:
            try:
                labels = FO.load(path).labels
                loads = True
            except Exception:
                loads = False
        rows.append((tf, path, stored, loads, labels))
    return spark.createDataFrame(rows, "timeframe string, path string, stored boolean, loaded boolean, "
                                       "labels array<string>")


def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the per-machine timeframe forests as data lands, publishing
    each to a new versioned location and moving the current pointer only
    after the version is complete. Runs twice here: on the rows that had
    landed by the median landing time, then on the whole log."""
    run = new_run_dir(spark, "refresh_models")
    log = scan_log(spark, root, ["reading_id", "machine_id", "ts", "logged_at", *METRICS, "health"])
    cutoff = log.agg(F.percentile_approx("logged_at", 0.5)).first()[0]
    history = []
    for label, part in (("early", log.where(F.col("logged_at") <= F.lit(cutoff))), ("all", log)):
        history += publish_models(spark, part, f"{run}/models", label)
    return spark.createDataFrame(history, "round string, timeframe string, version string, status string, "
                                          "n_rows bigint, accuracy double")


def publish_models(spark: SparkSession, log: DataFrame, model_root: str, label: str) -> list[tuple]:
    readings = null_non_finite(dedupe_log(labelled(log.select(
        "reading_id", "machine_id", "ts", *METRICS, "health"))))
    rollups = rollups_to_learn(readings)

    def publish(tf: str) -> tuple:
        version = f"v-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
        tf_root = f"{model_root}/{tf}"
        res = train_timeframe(rollups.where(F.col("timeframe") == tf).drop("timeframe"), tf,
                              f"{tf_root}/{version}", KEYS)
        if res[1] == "trained":
            set_pointer(spark, tf_root, f"{version}/{tf}")
        return (label, tf, version, res[1], res[2], res[5])

    return at_once(publish, TIMEFRAMES)


def current_model(spark: SparkSession, model_root: str, timeframe: str) -> FO.Bundle:
    """Load the current published version of a timeframe's forest."""
    tf = normalize_timeframe(timeframe)
    pointer = read_pointer(spark, f"{model_root}/{tf}")
    if not pointer:
        raise FileNotFoundError(f"no published {tf} model under {model_root}")
    return FO.load(f"{model_root}/{tf}/{pointer}")


# Reference SQL (DuckDB) for the deterministic model-side jobs.
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in STAT_COLUMNS)

ENCODE_LABELS_SQL = f"""WITH f AS ({FLEET_HOURLY_ROLLUP_SQL})
SELECT health_mode AS label, CAST(row_number() OVER (ORDER BY health_mode) - 1 AS INTEGER) AS code, count(*) AS n
FROM f WHERE {_COMPLETE} GROUP BY health_mode"""

APPLY_ENCODER_SQL = f"""WITH f AS ({FLEET_HOURLY_ROLLUP_SQL}),
coding AS (SELECT health_mode AS label, CAST(row_number() OVER (ORDER BY health_mode) - 1 AS INTEGER) AS code
           FROM f WHERE {_COMPLETE} GROUP BY health_mode),
w AS ({ROLLUP_WEEKLY_SQL})
SELECT machine_id, bucket, health_mode, code FROM w JOIN coding ON w.health_mode = coding.label
WHERE {_COMPLETE}"""

TRAINING_MATRIX_SQL = f"""WITH f AS ({FLEET_HOURLY_ROLLUP_SQL})
SELECT machine_id, bucket, [{', '.join(STAT_COLUMNS)}] AS features, health_mode AS label
FROM f WHERE {_COMPLETE}"""

_STAND_IN = f"""WITH f AS ({FLEET_HOURLY_ROLLUP_SQL}),
s AS (SELECT health_mode AS actual,
             CASE (CASE WHEN temperature_mean > 40 THEN 1 ELSE 0 END + CASE WHEN humidity_mean > 60 THEN 1 ELSE 0 END
                   + CASE WHEN sound_mean > 20 THEN 1 ELSE 0 END)
               WHEN 0 THEN 'Good' WHEN 1 THEN 'Bad' WHEN 2 THEN 'Warning' ELSE 'Critical' END AS predicted
      FROM f WHERE {_COMPLETE})"""

CONFUSION_MATRIX_SQL = f"""{_STAND_IN},
labels AS (SELECT actual AS l FROM s UNION SELECT predicted FROM s),
c AS (SELECT actual, predicted, count(*) AS n FROM s GROUP BY ALL)
SELECT a.l AS actual, p.l AS predicted, coalesce(c.n, 0) AS n
FROM labels a, labels p LEFT JOIN c ON c.actual = a.l AND c.predicted = p.l"""

CLASS_REPORT_SQL = f"""{_STAND_IN},
labels AS (SELECT actual AS l FROM s UNION SELECT predicted FROM s),
per AS (
  SELECT l AS label,
         (SELECT count(*) FROM s WHERE actual = l AND predicted = l) AS tp,
         (SELECT count(*) FROM s WHERE actual = l) AS support,
         (SELECT count(*) FROM s WHERE predicted = l) AS npred
  FROM labels),
m AS (SELECT label, CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support, tp FROM per),
r AS (SELECT label, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
             support, tp FROM m),
t AS (SELECT sum(support) AS n, sum(tp) AS right_n FROM r)
SELECT label, precision, recall, f1, support FROM r
UNION ALL SELECT 'accuracy', NULL, NULL, right_n / n, n FROM t
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM t) FROM r
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM r"""
