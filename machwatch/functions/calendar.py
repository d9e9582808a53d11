"""Period labels for the rollup timeframes (UTC).

Hours are labelled by their start; weeks (Monday to Sunday), months and years
by midnight of their last day, also while unfinished.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from machwatch.schema import TIMEFRAMES


def normalize_timeframe(timeframe: str) -> str:
    """The timeframe's name in lower case; any other name is an error."""
    key = str(timeframe).lower()
    if key not in TIMEFRAMES:
        raise ValueError(f"invalid timeframe {timeframe!r}; expected one of {', '.join(TIMEFRAMES)}")
    return key


def bucket(ts: Column | str, timeframe: str) -> Column:
    """The period label (a TIMESTAMP) that ``ts`` falls in."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    tf = normalize_timeframe(timeframe)
    if tf == "hourly":
        return F.date_trunc("hour", ts)
    if tf == "weekly":
        return F.date_trunc("week", ts) + F.expr("INTERVAL 6 DAYS")
    if tf == "monthly":
        return F.last_day(ts).cast("timestamp")
    return F.make_date(F.year(ts), F.lit(12), F.lit(31)).cast("timestamp")


def period_sequence(first: Column, last: Column, timeframe: str) -> Column:
    """Every period label from ``first`` to ``last`` inclusive, as an array.

    Months are stepped through their first days and then mapped to their last
    day, so that February does not shift later month ends.
    """
    tf = normalize_timeframe(timeframe)
    if tf == "hourly":
        return F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
    if tf == "weekly":
        return F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    if tf == "monthly":
        starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
        return F.transform(starts, lambda d: F.last_day(d).cast("timestamp"))
    return F.sequence(first, last, F.expr("INTERVAL 1 YEAR"))


def label_format(timeframe: str) -> str:
    """Text pattern of a period label: time for hours, date otherwise."""
    return "yyyy-MM-dd HH:mm:ss" if normalize_timeframe(timeframe) == "hourly" else "yyyy-MM-dd"
