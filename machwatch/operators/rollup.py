"""Time rollups: per key and period, 12 statistics, the modal label and the
reading count, with empty periods filled in.

Two equivalent routes:

* ``rollup`` aggregates readings straight into one timeframe (one shuffle of
  partial aggregates, then the calendar join).
* ``hourly_partials`` + ``merge_partials`` store per key and hour the count,
  mean, sum of squared deviations (m2), min and max of each metric and the
  count per label, and merge them into any coarser timeframe exactly
  (pairwise update of Chan, Golub and LeVeque). Partials are small — one row
  per machine and hour — so every coarser rollup and every refresh works on
  them instead of the raw log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from machwatch.functions.calendar import bucket, normalize_timeframe, period_sequence
from machwatch.schema import EMPTY_LABEL, METRICS, STAT_COLUMNS, TIMEFRAMES

ROLLUP_TAIL = ["health_mode", "n_readings"]
# Columns of hourly partials besides their keys.
PARTIAL_COLUMNS = ["hour", "n_readings", *[f"{m}_{s}" for m in METRICS for s in ("n", "mean", "m2", "min", "max")],
                   "label_counts"]


def rollup_columns(keys: Sequence[str] = ()) -> list[str]:
    return [*keys, "bucket", *STAT_COLUMNS, *ROLLUP_TAIL]


def _stat_aggs(metrics: Sequence[str] = METRICS) -> list[Column]:
    aggs = []
    for m in metrics:
        v = F.col(m)
        aggs += [F.avg(v).alias(f"{m}_mean"), F.max(v).alias(f"{m}_max"),
                 F.min(v).alias(f"{m}_min"), F.stddev_samp(v).alias(f"{m}_std")]
    return aggs


def period_stats(readings: DataFrame, timeframe: str, keys: Sequence[str] = ("machine_id",),
                 label: str = "health", extra: Sequence[Column] = ()) -> DataFrame:
    """Statistics of the periods that hold readings (no gap filling).

    Expects distinct, labelled readings with non-finite metrics as null.
    The modal label breaks ties to the smallest text.
    """
    keyed = readings.withColumn("bucket", bucket("ts", timeframe))
    return keyed.groupBy(*keys, "bucket").agg(
        *_stat_aggs(),
        F.mode(F.col(label), True).alias("health_mode"),
        F.count(F.lit(1)).alias("n_readings"),
        *extra,
    )


def fill_gaps(stats: DataFrame, timeframe: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add every missing period between each key's first and last period.

    Empty periods get null statistics, label 'Unknown' and 0 readings.
    Each period row looks ahead to the key's next period (``lead`` over the
    key's periods in time order) and emits the empty periods in between, so
    no calendar table or second pass over the input is needed. The window
    holds one row per key and period, bounded by the time span, never by the
    number of readings. Null keys are their own group.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("bucket") if keys else Window.orderBy("bucket")
    nxt = F.lead("bucket").over(w)
    span = period_sequence(F.col("bucket"), F.coalesce(F.col("_next"), F.col("bucket")), timeframe)
    # The sequence ends at the next period, which emits itself: drop it.
    upto = F.when(F.col("_next").isNull(), span).otherwise(F.slice(span, 1, F.size(span) - 1))
    withnext = stats.withColumn("_next", nxt)
    exploded = withnext.select("*", F.posexplode(upto).alias("_pos", "_period"))
    others = [x for x in stats.columns if x not in keys and x != "bucket"]
    out = [F.col(k) for k in keys] + [F.col("_period").alias("bucket")]
    own = F.col("_pos") == 0
    for x in others:
        if x == "health_mode":
            out.append(F.when(own, F.col(x)).otherwise(F.lit(EMPTY_LABEL)).alias(x))
        elif x in ("n_readings", "n_machines"):
            out.append(F.when(own, F.col(x)).otherwise(F.lit(0).cast("bigint")).alias(x))
        else:
            out.append(F.when(own, F.col(x)).alias(x))
    return exploded.select(*out)


def rollup(readings: DataFrame, timeframe: str, keys: Sequence[str] = ("machine_id",),
           fill: bool = True) -> DataFrame:
    """Rollup of distinct, labelled readings into one timeframe."""
    stats = period_stats(readings, timeframe, keys)
    out = fill_gaps(stats, timeframe, keys) if fill else stats
    return out.select(*rollup_columns(keys))


# ---------------------------------------------------------------- partials

def hourly_partials(readings: DataFrame, keys: Sequence[str] = ("machine_id",),
                    label: str = "health") -> DataFrame:
    """Mergeable per-key hourly partials of distinct, labelled readings.

    Columns: keys, hour, n_readings, per metric ``_n``, ``_mean``, ``_m2``,
    ``_min``, ``_max`` (null when ``_n`` is 0), and ``label_counts`` mapping
    each label to its row count. First aggregates per (keys, hour, label),
    then merges the few label groups of each hour.
    """
    keys = list(keys)
    grain = readings.withColumn("hour", F.date_trunc("hour", "ts"))
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for m in METRICS:
        v = F.col(m)
        aggs += [F.count(v).alias(f"{m}_n"), F.avg(v).alias(f"{m}_mean"),
                 (F.var_pop(v) * F.count(v)).alias(f"{m}_m2"),
                 F.min(v).alias(f"{m}_min"), F.max(v).alias(f"{m}_max")]
    by_label = grain.groupBy(*keys, "hour", F.col(label).alias("_label")).agg(*aggs)
    return _merge(by_label, keys, "hour", labels="_label")


def _merge(parts: DataFrame, keys: list[str], period: str, labels: str) -> DataFrame:
    """Merge partial rows sharing (keys, period).

    ``labels`` names either a label column (one row per label) or a
    label-count map column to be summed.
    """
    w = Window.partitionBy(*keys, period)
    with_means = parts
    for m in METRICS:
        total = F.sum(F.col(f"{m}_n")).over(w)
        weighted = F.sum(F.col(f"{m}_n") * F.col(f"{m}_mean")).over(w)
        with_means = with_means.withColumn(f"_{m}_gmean", weighted / F.when(total > 0, total))
    aggs = [F.sum("n_readings").alias("n_readings")]
    for m in METRICS:
        n, mean, gmean = F.col(f"{m}_n"), F.col(f"{m}_mean"), F.col(f"_{m}_gmean")
        dev = F.when(n > 0, F.col(f"{m}_m2") + n * (mean - gmean) * (mean - gmean))
        aggs += [F.sum(n).alias(f"{m}_n"), F.first(gmean, ignorenulls=True).alias(f"{m}_mean"),
                 F.sum(dev).alias(f"{m}_m2"), F.min(f"{m}_min").alias(f"{m}_min"),
                 F.max(f"{m}_max").alias(f"{m}_max")]
    if labels in parts.columns and dict(parts.dtypes)[labels].startswith("map"):
        aggs.append(_sum_counts(F.flatten(F.collect_list(F.map_entries(labels)))).alias("label_counts"))
    else:
        aggs.append(F.map_from_entries(F.collect_list(F.struct(F.col(labels), F.col("n_readings"))))
                    .alias("label_counts"))
    merged = with_means.groupBy(*keys, period).agg(*aggs)
    return merged.select(*keys, period, "n_readings",
                         *[F.col(f"{m}_{s}") for m in METRICS for s in ("n", "mean", "m2", "min", "max")],
                         "label_counts")


def _sum_counts(entries: Column) -> Column:
    """Map each label of a list of (key, value) entries to the sum of its values."""
    def total(label: Column) -> Column:
        return F.aggregate(entries, F.lit(0).cast("bigint"),
                           lambda acc, e: acc + F.when(e["key"] == label, e["value"]).otherwise(F.lit(0)))

    labels = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_entries(F.transform(labels, lambda label: F.struct(label, total(label))))


def modal_label(label_counts: Column) -> Column:
    """Most frequent label of a label→count map, ties to the smallest text."""
    entries = F.map_entries(label_counts)
    best = F.reduce(
        entries, F.element_at(entries, 1),
        lambda acc, e: F.when((e["value"] > acc["value"]) |
                              ((e["value"] == acc["value"]) & (e["key"] < acc["key"])), e).otherwise(acc),
    )
    return best["key"]


def coarser_partials(partials: DataFrame, unit: str, keys: Sequence[str] = ("machine_id",)) -> DataFrame:
    """Partials of whole days or months (``unit``) from finer ones, with the same
    columns: ``hour`` is then the period's first hour. Days nest in every coarser
    timeframe, months in years."""
    merged = _merge(partials.withColumn("hour", F.date_trunc(unit, "hour")), list(keys), "hour", labels="label_counts")
    return merged.select(*keys, *PARTIAL_COLUMNS)


def merge_partials(partials: DataFrame, timeframe: str, keys: Sequence[str] = ("machine_id",),
                   fill: bool = True) -> DataFrame:
    """Rollup of one timeframe from hourly partials (hours nest in every
    timeframe, weeks included), or from coarser ones that nest in it. Partials that
    have just these ``keys`` are whole hours already."""
    keys = list(keys)
    tf = normalize_timeframe(timeframe)
    merged = partials.withColumn("bucket", bucket("hour", tf)).drop("hour")
    if tf != "hourly" or set(partials.columns) != {*keys, *PARTIAL_COLUMNS}:
        merged = _merge(merged, keys, "bucket", labels="label_counts")
    stats = [*keys, "bucket"]
    cols = []
    for m in METRICS:
        n, m2 = F.col(f"{m}_n"), F.col(f"{m}_m2")
        std = F.when(n >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
        cols += [F.col(f"{m}_mean"), F.col(f"{m}_max"), F.col(f"{m}_min"), std.alias(f"{m}_std")]
    out = merged.select(*stats, *cols, modal_label(F.col("label_counts")).alias("health_mode"), "n_readings")
    if fill:
        out = fill_gaps(out, tf, keys)
    return out.select(*rollup_columns(keys))


def rollup_all(readings: DataFrame, keys: Sequence[str] = ("machine_id",),
               timeframes: Sequence[str] = TIMEFRAMES) -> DataFrame:
    """All timeframes from one pass over the readings, told apart by a
    ``timeframe`` column. The readings are reduced once to hourly partials,
    which are staged as a table (about one row per key and hour, a small
    fraction of the readings); each timeframe merges those."""
    from machwatch.session import materialize
    partials = materialize(hourly_partials(readings, keys), "hourly_partials")
    parts = [merge_partials(partials, tf, keys).select(F.lit(normalize_timeframe(tf)).alias("timeframe"), "*")
             for tf in timeframes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
