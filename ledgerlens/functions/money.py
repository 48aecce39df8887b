"""Amount and percentage helpers, kept in decimal arithmetic until the final cast.

Amounts are ``decimal(18,4)`` on input so totals do not depend on how rows are
partitioned. Percentages are rounded to two places with ties to even, computed
from the unrounded totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,4)"
TOTAL = "decimal(28,4)"
#: Room for sums of totals and for ten thousand times a total.
WIDE = "decimal(38,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_sum(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 for an empty or all-null group."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def total(c: Column | str) -> Column:
    """:func:`safe_sum` as ``decimal(28,4)``, the type of every reported total."""
    return safe_sum(c).cast(TOTAL)


def pct(n: Column | str, d: Column | str) -> Column:
    """``n / d × 100`` rounded to 2 places, ties to even; 0 when ``d`` is 0 or null.

    Whole hundredths of a percent come from an exact division without its
    remainder; the remainder then decides the rounding, so that nothing is
    rounded twice.
    """
    d = _col(d).cast(WIDE)
    n = (_col(n).cast(WIDE) * F.lit(10_000)).cast(WIDE)
    rest = F.try_mod(n, d)
    whole = F.try_divide(n - rest, d).cast("decimal(38,0)")
    double = F.abs(rest) * F.lit(2)
    up = (double > F.abs(d)) | ((double == F.abs(d)) & (whole % F.lit(2) != 0))
    rounded = whole + F.when(up, F.signum(n) * F.signum(d)).otherwise(F.lit(0)).cast("int")
    return F.coalesce(rounded.cast("double") / F.lit(100.0), F.lit(0.0))


def variance(actual: Column | str, budget: Column | str) -> Column:
    """Percent over (+) or under (−) budget."""
    return pct(_col(actual) - _col(budget), budget)


def round_amount(c: Column | str) -> Column:
    """Amount rounded to 2 places, ties to even, as a double."""
    return F.bround(_col(c), 2).cast("double")


def pct_sql(n: str, d: str) -> str:
    """SQL twin of :func:`pct` for reference queries (computed in doubles)."""
    return f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE round_even(CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) * 100, 2) END)"


def sum_sql(expr: str) -> str:
    """SQL twin of :func:`safe_sum`."""
    return f"coalesce(sum({expr}), 0)"
