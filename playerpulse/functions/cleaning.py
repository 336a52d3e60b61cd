"""Null-safe numeric helpers shared by every feature and rule.

Spark orders NaN above every number and ``least``/``greatest`` skip nulls, so
the helpers here make the missing-value policy explicit: NaN is treated as a
missing value, and clipping keeps a missing value missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(col: str | Column) -> Column:
    """The column with NaN turned into null (other values unchanged)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def plain_text(column: str) -> Column:
    """Lower-case text without white space at its ends, tabs and no-break spaces included."""
    return F.lower(F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def missing_or_infinite(c: Column) -> Column:
    """True when the value is null, NaN, +inf or -inf."""
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping null as null."""
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c < F.lit(lo), F.lit(float(lo)))
        .when(c > F.lit(hi), F.lit(float(hi)))
        .otherwise(c.cast("double"))
    )


def smaller(a: Column, b: Column | float) -> Column:
    """min(a, b) that is null when either side is null."""
    b = b if isinstance(b, Column) else F.lit(float(b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(a.cast("double"), b.cast("double"))
    )


def larger(a: Column, b: Column | float) -> Column:
    """max(a, b) that is null when either side is null."""
    b = b if isinstance(b, Column) else F.lit(float(b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(a.cast("double"), b.cast("double"))
    )


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero for non-negative values: floor(x * 10^k + 0.5) / 10^k."""
    scale = float(10**places)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (also when it is null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point division that is null on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
