"""Probability tails computed on aggregated rows.

Spark has no ``erf``; the JVM already ships Apache Commons Math, reached with
``java_method``.  These helpers run per output row of a test (a handful of
rows), never per input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _erfc(x: Column) -> Column:
    value = F.java_method(F.lit(_ERF), F.lit("erfc"), x.cast("double")).cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x), value)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard normal tail ``P(|Z| >= |z|)``."""
    return _erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def upper_normal_p(z: Column) -> Column:
    """``2 * P(Z >= z)`` capped at 1: the two-sided p of a statistic that is
    already an absolute deviation after continuity correction (it can be
    slightly negative)."""
    return F.least(F.lit(1.0), _erfc(z / F.lit(math.sqrt(2.0))))


def normal_cdf(x: Column, mean: Column, std: Column) -> Column:
    """``P(X <= x)`` for a normal with the given mean and standard deviation; null if std is 0 or null."""
    z = F.try_divide((x - mean).cast("double"), std.cast("double"))
    return F.when(std > 0, F.lit(0.5) * _erfc(-z / F.lit(math.sqrt(2.0))))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student tail ``P(|T| >= |t|)`` with ``df`` degrees of freedom.

    Uses the regularised incomplete beta: ``I_x(df/2, 1/2)`` with ``x = df / (df + t^2)``.
    """
    dfd = df.cast("double")
    x = dfd / (dfd + t * t)
    value = F.java_method(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"),
                          (dfd / F.lit(2.0)).cast("double"), F.lit(0.5)).cast("double")
    return F.when(t.isNotNull() & ~F.isnan(t) & (dfd > 0), value)
