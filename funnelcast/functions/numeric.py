"""Rates, percentages and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL. May exceed 1."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def format_pct(num: Column, den: Column) -> Column:
    """100 * num / den with exactly two decimals, halves rounded up, then '%'.

    Computed in integers (hundredths of a percent = (20000 num + den) div 2 den)
    so ties round the same on every engine; NULL when den is 0.
    """
    num, den = num.cast("long"), den.cast("long")
    hundredths = _floor_div(F.lit(20000) * num + den, F.lit(2) * den)
    text = F.concat(
        _floor_div(hundredths, F.lit(100)).cast("string"), F.lit("."),
        F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"), F.lit("%"),
    )
    return F.when(den > 0, text)


def hours_hundredths_half_up(seconds_sum: Column, n: Column) -> Column:
    """Mean of ``n`` values of seconds/3600, rounded half up to 2 decimals, exactly.

    Hundredths of an hour are (2 * sum + 36 n) div (72 n); NULL when n is 0.
    """
    s, n = seconds_sum.cast("long"), n.cast("long")
    return F.when(n > 0, _floor_div(F.lit(2) * s + F.lit(36) * n, F.lit(72) * n) / F.lit(100.0))
