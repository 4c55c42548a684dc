"""Null-safe scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division never raises: a zero or missing denominator gives
NULL, and infinities can be folded into NULL where a result must be finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, infinities included, passes through."""
    return F.nanvl(col(c), null_double())


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col(a), col(b))


def is_finite(c: str | Column) -> Column:
    x = col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def finite_or_null(c: str | Column) -> Column:
    """Turns NaN and +/-infinity into NULL."""
    x = col(c)
    return F.when(is_finite(x), x)


def is_infinite(c: str | Column) -> Column:
    return F.abs(col(c)) == F.lit(INF)


def clip(c: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Clamps to [lo, hi]; a NULL value stays NULL and a NULL bound does not limit."""
    x, lo, hi = col(c), col(lo), col(hi)
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


def log_positive(c: str | Column) -> Column:
    """ln(1 + x) for strictly positive x, NULL otherwise."""
    x = col(c)
    return F.when(x > 0, F.log1p(x))


def predict_label(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is at least the threshold, else 0."""
    return (col(score) >= F.lit(threshold)).cast("int")


def share(num: str | Column, den: str | Column, scale: float = 100.0) -> Column:
    """scale * num / den as a double, NULL when den is 0."""
    return F.try_divide(col(num).cast("double") * F.lit(scale), col(den).cast("double"))


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(c)))
