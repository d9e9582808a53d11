"""Training, storing, loading and applying condition forests.

A model bundle is a fitted ``PipelineModel`` — zero-fill of missing
features, vector assembly, the random forest and the code → label mapping —
stored with its label list. The label indexer is kept out of the scoring
pipeline, so scoring rows whose own label is unseen (such as 'Unknown'
empty periods) works.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.schema import STAT_COLUMNS
from machwatch.sources.store import path_exists, read_text_file, write_text_file

ROLLUP_FEATURES: list[str] = list(STAT_COLUMNS)
READING_FEATURES: list[str] = ["temperature", "humidity", "sound"]

# Training rows that are worth a task of their own, and the most that one task should hold.
_WORTH_A_TASK, _FILLS_A_TASK = 8_000, 250_000


@dataclass(frozen=True)
class ForestParams:
    """Forest settings: 100 trees, seed 42, Gini impurity, bootstrap samples
    and √features per split. Depth is bounded to keep training affordable on
    large rollups."""

    num_trees: int = 100
    seed: int = 42
    max_depth: int = 12
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    max_memory_mb: int = 1024


@dataclass
class Bundle:
    model: PipelineModel
    labels: list[str]
    features: list[str]
    path: str | None = None


def sorted_labels(df: DataFrame, label_col: str) -> list[str]:
    """Distinct labels in code-point order (a handful of values)."""
    return sorted(r[0] for r in df.select(label_col).distinct().collect())


def encode(df: DataFrame, labels: Sequence[str], label_col: str, out_col: str = "label_code") -> DataFrame:
    """Code labels 0..k-1 by their position in ``labels``; an unseen label
    is an error."""
    indexer = StringIndexerModel.from_labels(list(labels), inputCol=label_col, outputCol=out_col,
                                             handleInvalid="error")
    return indexer.transform(df)


def zero_fill(features: Sequence[str], prefix: str = "_f_") -> SQLTransformer:
    """Adds the numbered features, with 0 for missing and non-finite values."""
    # NaN compares greater than infinity, so only finite values pass.
    cols = ", ".join(f"CASE WHEN abs(CAST(`{f}` AS DOUBLE)) < DOUBLE('Infinity') THEN CAST(`{f}` AS DOUBLE) "
                     f"ELSE 0D END AS `{prefix}{i}`" for i, f in enumerate(features))
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def training_tasks(rows: int, cores: int) -> int:
    """Tasks to fit a forest with. In every pass, each task counts labels for all nodes
    of the level, whatever its rows, so tasks beyond the cores only add work. Large
    inputs get more, so that a task's rows stay in memory: as many for every core, for
    each level waits for its last task."""
    tasks = max(1, min(cores, math.ceil(rows / _WORTH_A_TASK)), math.ceil(rows / _FILLS_A_TASK))
    return tasks if tasks <= cores else cores * math.ceil(tasks / cores)


def alike_together(df: DataFrame, features: Sequence[str], first: str) -> DataFrame:
    """``df`` with like rows side by side in each partition: ordered by ``first``, then by
    the half of its spread that each feature lies in, then by quarters, then by eighths."""
    spread = df.agg(*[g(f).alias(f"{name}_{i}") for i, f in enumerate(features)
                      for name, g in (("mean", F.avg), ("std", F.stddev_samp))]).first()
    ends = [(spread[f"mean_{i}"] or 0.0, spread[f"std_{i}"] or 0.0) for i in range(len(features))]
    eighths = F.zip_with(
        F.array(*[F.col(f).cast("double") for f in features]),
        F.array(*[F.struct(F.lit(mean - std).alias("low"), F.lit(mean + std).alias("high")) for mean, std in ends]),
        lambda value, end: F.coalesce(F.width_bucket(value, end["low"], end["high"], F.lit(6)), F.lit(0).cast("bigint")))
    # A column of its own: a sort works out an expression anew for every comparison.
    order = F.concat(*[F.transform("_eighths", lambda b: b.bitwiseAND(bits)) for bits in (4, 6)], "_eighths")
    return (df.withColumn("_eighths", eighths).withColumn("_order", order)
            .sortWithinPartitions(first, "_order").drop("_eighths", "_order"))


def fit(train: DataFrame, label_col: str, features: Sequence[str] = ROLLUP_FEATURES,
        labels: Sequence[str] | None = None, params: ForestParams = ForestParams(),
        weight_col: str | None = None) -> Bundle:
    """Fit a forest on ``train``; labels are coded in sorted order. A row counts as often
    as ``weight_col`` says, or once."""
    labels = list(labels) if labels is not None else sorted_labels(train, label_col)
    rows = train.count()
    tasks = training_tasks(rows, train.sparkSession.sparkContext.defaultParallelism)
    coded = encode(train, labels, label_col, "_label_code").repartition(tasks)
    if ordered := rows > _FILLS_A_TASK:
        # Like rows pass the same nodes of most trees, whose counts then stay in the processor's cache.
        needed = ["_label_code", *features, *([weight_col] if weight_col else [])]
        coded = alike_together(coded.select(*needed), features, "_label_code").cache()
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label_code", predictionCol="_prediction",
        rawPredictionCol="_raw", probabilityCol="_probability",
        numTrees=params.num_trees, maxDepth=params.max_depth, maxBins=params.max_bins,
        impurity=params.impurity, featureSubsetStrategy=params.feature_subset,
        bootstrap=True, seed=params.seed,
        # Larger node batches mean fewer passes over the data per tree level.
        maxMemoryInMB=params.max_memory_mb, cacheNodeIds=True)
    if weight_col:
        forest.setWeightCol(weight_col)
    pipeline = Pipeline(stages=[
        zero_fill(features),
        VectorAssembler(inputCols=[f"_f_{i}" for i in range(len(features))], outputCol="_features"),
        forest,
        IndexToString(inputCol="_prediction", outputCol="_predicted_label", labels=list(labels)),
    ])
    model = pipeline.fit(coded)
    if ordered:
        coded.unpersist()
    return Bundle(model, list(labels), list(features))


def predict(bundle: Bundle, df: DataFrame, out_col: str = "predicted_health") -> DataFrame:
    """Add the predicted label; missing and non-finite features read as 0."""
    scored = bundle.model.transform(df)
    drop = [c for c in scored.columns if c.startswith("_f_")] + ["_features", "_raw", "_probability", "_prediction"]
    return scored.drop(*drop).withColumnRenamed("_predicted_label", out_col)


def with_label(bundle: Bundle | None, df: DataFrame, out_col: str = "predicted_health") -> DataFrame:
    """As ``predict``; without a model the label is null."""
    return df.withColumn(out_col, F.lit(None).cast("string")) if bundle is None else predict(bundle, df, out_col)


def label_of_no_values(bundle: Bundle | None, spark: SparkSession) -> str | None:
    """The label of every row whose features are all missing: they look the same to a forest."""
    if bundle is None:
        return None
    row = spark.range(1).select(*[F.lit(None).cast("double").alias(f) for f in bundle.features])
    return predict(bundle, row, "label").first()["label"]


def save(bundle: Bundle, path: str) -> str:
    """Store the fitted pipeline and its label coding under ``path``."""
    bundle.model.write().overwrite().save(f"{path}/forest")
    return _write_meta(bundle, path)


def _write_meta(bundle: Bundle, path: str) -> str:
    spark = SparkSession.builder.getOrCreate()
    write_text_file(spark, f"{path}/labels.json", json.dumps({"labels": bundle.labels, "features": bundle.features}))
    bundle.path = path
    return path


def exists(path: str) -> bool:
    spark = SparkSession.builder.getOrCreate()
    return path_exists(spark, f"{path}/forest") and path_exists(spark, f"{path}/labels.json")


def load(path: str) -> Bundle:
    """Load a stored bundle; both parts must exist."""
    spark = SparkSession.builder.getOrCreate()
    if not exists(path):
        raise FileNotFoundError(f"no stored model at {path}")
    meta = json.loads(read_text_file(spark, f"{path}/labels.json"))
    return Bundle(PipelineModel.load(f"{path}/forest"), meta["labels"], meta["features"], path)


def accuracy(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> float | None:
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum((F.col(actual) == F.col(predicted)).cast("int")).alias("right")).first()
    return None if not row["n"] else row["right"] / row["n"]
