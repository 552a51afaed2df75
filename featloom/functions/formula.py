"""Column expressions for scores and rates; a null operand gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z) -> Column:
    """The logistic function 1 / (1 + exp(-z))."""
    z = F.col(z) if isinstance(z, str) else z
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; null when either is null or the
    denominator is zero."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def linear_score(a, x, b) -> Column:
    """The logistic function of a*x + b."""
    a, x, b = (F.col(c) if isinstance(c, str) else c for c in (a, x, b))
    return sigmoid(a * x + b)
