"""Rule labels and label audits over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machwatch.functions.rules import (DEFAULT_LIMITS, DEFAULT_RANGE_LIMITS, Limits, RangeLimits,
                                       health_rule, metric_bands, range_rule)


def classify_health(df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add ``rule_health``: Good, Bad, Warning or Critical by breaches."""
    return df.withColumn("rule_health", health_rule(limits=limits))


def classify_by_range(df: DataFrame, limits: RangeLimits = DEFAULT_RANGE_LIMITS) -> DataFrame:
    """Add ``range_health``: Normal, Warning or Critical by range limits."""
    return df.withColumn("range_health", range_rule(limits=limits))


def with_bands(df: DataFrame, limits: Limits = DEFAULT_LIMITS, factor: float = 1.5) -> DataFrame:
    """Add ``<metric>_band`` (ok, warn, critical) for the three metrics."""
    return df.select("*", *metric_bands(limits, factor))


def label_audit(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per machine, logged label against the recomputed rule label, with the
    number of readings in each pair (a null logged label is its own group)."""
    return (classify_health(readings, limits)
            .groupBy("machine_id", "health", "rule_health")
            .agg(F.count(F.lit(1)).alias("n")))
