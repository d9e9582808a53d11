"""Numeric cleaning: non-finite values, rounding and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A leading decimal number: optional sign, digits, optional fraction.
LEADING_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?"
# A leading whole number: optional sign and digits.
LEADING_INTEGER = r"^[+-]?[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a real number; false for null, NaN and ±infinity."""
    c = _col(c)
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    """The value, with NaN and ±infinity replaced by null."""
    c = _col(c)
    return F.when(is_finite(c), c)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Rounds the value's shortest decimal form (so 40.05 → 40.1); NaN and
    ±infinity pass through unchanged.
    """
    c = _col(c)
    return F.when(is_finite(c), F.round(c, digits)).otherwise(c)


def leading_number(text: Column | str, integer_only: bool = False) -> Column:
    """The longest leading number of the space-trimmed text, as a double.

    ``'31.5C'`` → 31.5, ``' 7 '`` → 7, ``'abc'``/``'NaN'``/``''`` → null. With
    ``integer_only`` only the whole part is read (``'12.9'`` → 12).
    """
    pattern = LEADING_INTEGER if integer_only else LEADING_NUMBER
    token = F.regexp_extract(F.trim(_col(text)), pattern, 0)
    return F.when(token != "", token.try_cast("double"))
