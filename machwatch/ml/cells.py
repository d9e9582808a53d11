"""Forests on few features and very many rows.

A forest tells the values of a feature apart only by the cuts between its bins. Rows whose
features all lie between the same cuts, in one cell, look the same to it. So it is fitted
on counted rows instead of single ones, and labels each cell once instead of each row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machwatch.ml import forest as FO


def _cuts(df: DataFrame, features: Sequence[str], bins: int) -> list[list[float]]:
    """Per feature the cuts between at most ``bins`` bins: between all values if these are
    few, else at quantiles."""
    shares = [i / bins for i in range(1, bins)]
    found = df.agg(*[F.approx_count_distinct(f).alias(f"n_{f}") for f in features],
                   *[F.percentile_approx(f, shares, 2_000).alias(f) for f in features]).first()
    cuts = []
    for f in features:
        values = sorted(r[0] for r in df.select(f).distinct().limit(bins + 1).collect()) if found[f"n_{f}"] < 2 * bins else []
        inner = values[1:] if 0 < len(values) <= bins else sorted(set(found[f]))
        # A Bucketizer needs a cut at least; no value lies below the smallest one.
        cuts.append([-math.inf, *(inner or values[:1]), math.inf])
    return cuts


def fit_by_cell(train: DataFrame, label_col: str, features: Sequence[str], rows: int,
                params: FO.ForestParams = FO.ForestParams()) -> FO.Bundle:
    """A forest fitted on all of ``train``. Up to ``rows`` rows are taken as they are. Of
    more, those with equal cell and label are put together in weighted rows, small enough
    that bootstrap samples differ little from those of single rows: about ``rows`` in
    all, besides one per cell and label. The bundle takes the features as they are."""
    total = train.count()
    if total <= rows:
        return FO.fit(train, label_col, features, params=params)
    cells = [f"_f_cell_{i}" for i in range(len(features))]
    inputs = [f"_f_raw_{i}" for i in range(len(features))]
    to_cell = [FO.zero_fill(features, "_f_raw_"),
               Bucketizer(splitsArray=_cuts(train, features, params.max_bins), inputCols=inputs, outputCols=cells)]
    counts = PipelineModel(to_cell).transform(train).groupBy(*cells, label_col).agg(F.count(F.lit(1)).alias("_n")).cache()
    pieces = F.ceil(F.col("_n") / math.ceil(total / rows)).cast("int")
    weighted = counts.select(*cells, label_col, (F.col("_n") / pieces).alias("_weight"),
                             F.explode(F.array_repeat(F.lit(0), pieces)).alias("_piece"))
    forest = FO.fit(weighted, label_col, cells, params=params, weight_col="_weight")
    counts.unpersist()
    return FO.Bundle(PipelineModel([*to_cell, *forest.model.stages]), forest.labels, list(features))


def label_by_cell(bundle: FO.Bundle | None, df: DataFrame, out_col: str) -> DataFrame:
    """As ``forest.with_label``, for a forest of ``fit_by_cell``: every cell is labelled
    once, and the rows take the label of their cell. A forest fitted without cells labels
    the rows themselves."""
    if bundle is None or not isinstance(bundle.model.stages[1], Bucketizer):
        return FO.with_label(bundle, df, out_col)
    zero_fill, bucketizer, *forest = bundle.model.stages
    cells, sizes = bucketizer.getOutputCols(), [len(s) - 1 for s in bucketizer.getSplitsArray()]
    numbers = [F.expr(f"double(id div {math.prod(sizes[:i])} % {n})").alias(c) for i, (c, n) in enumerate(zip(cells, sizes))]
    grid = df.sparkSession.range(math.prod(sizes)).select(*numbers)
    labels = PipelineModel(forest).transform(grid).select(*cells, F.col("_predicted_label").alias(out_col))
    placed = PipelineModel([zero_fill, bucketizer]).transform(df)
    return placed.join(F.broadcast(labels), cells).select(*df.columns, out_col)
