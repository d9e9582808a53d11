"""Document quality by hierarchical empirical Bayes.

A logistic classifier reads a document's form: what share of its bytes are capitals,
digits, symbols and so on. Its evidence is combined with what is known of the
document's host and path: the share of good documents there, shrunk towards the
host's and the overall share where few documents are seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from machwatch.session import broadcast_if_small, materialize

#: Labelled documents that the classifier is fitted on, at most about.
FIT_DOCUMENTS = 20_000
#: Byte classes whose shares the classifier reads.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",",
           b"!?", b"|", b"#$%&*+=@^~", b"<>{}[]()/\\_", b";:'\"-"]


def form_features(text: str | None) -> np.ndarray:
    """Square roots of the byte shares, the size, the average word's size, the
    share of repeated lines and that of repeated words."""
    text = text or ""
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, codes.sum())
    shares = [codes[np.frombuffer(c, np.uint8)].sum() / size for c in CLASSES]
    lines, words = text.split("\n"), text.split()
    return np.array([1.0, *np.sqrt(shares), np.log1p(size) / 10, min(5.0, size / (1 + len(words)) / 10),
                     1 - len(set(lines)) / len(lines), 1 - len(set(words)) / max(1, len(words))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_classifier(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> np.ndarray | None:
    """Fit the document classifier on about ``fit_documents`` labelled documents,
    chosen by a hash of their id. Without labels of both kinds there is none."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    share = int(1e6 * fit_documents / max(1, known.count())) + 1
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)

    @pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([form_features(t) for t in texts])

    # The chosen labels are bounded by fit_documents, so they can go to every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", features("text").alias("x")).toPandas())
    if rows.quality.nunique() < 2:
        return None
    return fit_logistic(np.stack(rows.x), rows.quality.to_numpy(float))


def evidence(text: Column | str, weights: np.ndarray | None) -> Column:
    """The classifier's probability that a text is good; 0.5 without a classifier."""
    @pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            score = np.array([form_features(t) @ weights for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(score, -30, 30))))

    return F.lit(0.5) if weights is None else probability(F.col(text) if isinstance(text, str) else text)


def shrunk_rates(scored: DataFrame, levels: list[str]) -> DataFrame:
    """Posterior share of good documents for each combination of ``levels``
    (coarse to fine, as host and path), from column ``p`` of all documents.

    Returns the levels, ``rate`` and the overall ``prior``. Each level's share is
    shrunk towards its parent's as if ``m`` more documents had that one. m comes
    from the spread between hosts beyond that of chance (method of moments). ``sums``
    has each level's sum of ``p`` and its number of documents, for ``rate_without``.
    """
    finest = materialize(scored.groupBy(*levels).agg(F.sum("p").alias("good"), F.count("p").alias("n")), "site-counts")
    hosts = finest.groupBy(levels[0]).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good"), F.sum("n"), F.sum(F.col("good") ** 2 / F.col("n")), F.count("*")).first()
    good, n, squares, groups = [float(v or 0) for v in total]
    prior = (good + 0.5) / (n + 1)
    chance = prior * (1 - prior)
    between = max((squares - good * good / n - chance * (groups - 1)) / n if n else 0, 1e-9)
    m = min(max(chance / between - 1, 1), 10_000)
    rates, parent, sums = finest, F.lit(prior), []
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        own = finest.groupBy(*keys).agg(F.sum("good").alias("_good"), F.sum("n").alias("_n"))
        rates = null_safe_join(rates, own, keys).withColumn("rate", (F.col("_good") + m * parent) / (F.col("_n") + m))
        rates = rates.withColumnsRenamed({"_good": f"_good_{depth}", "_n": f"_n_{depth}"})
        sums.append(F.struct(F.col(f"_good_{depth}").alias("good"), F.col(f"_n_{depth}").alias("n")))
        parent = F.col("rate")
    return broadcast_if_small(rates.select(*levels, "rate", F.lit(prior).alias("prior"), F.lit(m).alias("m"),
                                           F.array(*sums).alias("sums")), "site-rates")


def rate_without(p: Column, prior: Column, m: Column, sums: Column) -> Column:
    """A site's rate as its other documents make it: one document's own ``p`` is taken
    out of every level, so that it is no witness for itself."""
    return F.aggregate(sums, prior, lambda parent, level: (level["good"] - p + m * parent) / (level["n"] - 1 + m))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join that matches null keys, with the left side's columns once."""
    named = right.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return left.join(named, same).drop(*[f"_key_{k}" for k in keys])


def assess(documents: DataFrame, labels: DataFrame, levels: list[str]) -> DataFrame:
    """Add ``evidence`` (the document alone), ``site_rate`` (the other documents of its
    host and path) and ``quality``, the two combined: the posterior probability that
    the document is good.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). All rows are kept, and all columns
    but those named like a result, which give way; null texts count as empty, and null
    hosts or paths are groups too.
    """
    weights = fit_classifier(documents, labels)
    scored = documents.withColumn("evidence", evidence("text", weights))
    rates = shrunk_rates(scored.select(*levels, F.col("evidence").alias("p")), levels)

    def odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    site = F.struct("prior", "m", "sums").alias("_site")
    joined = null_safe_join(scored, rates.select(*levels, site), levels)
    own, prior = F.col("evidence"), F.col("_site.prior")
    joined = joined.withColumn("site_rate", rate_without(own, prior, F.col("_site.m"), F.col("_site.sums")))
    inside = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), own))
    total = odds(inside) - odds(prior) + odds(F.col("site_rate"))
    return joined.withColumn("quality", 1 / (1 + F.exp(-total))).drop("_site")
