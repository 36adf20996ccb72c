"""Numeric and labelling helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, exact halves to even (NumPy's rule).

    ``rint(x * 10^d) / 10^d`` rounds the binary value the way NumPy does;
    ``bround`` rounds the decimal text and disagrees on values like 1.015.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_sum(c: Column) -> Column:
    """Exact, order-independent sum of money amounts, returned as a double.

    Doubles summed in different orders (different partitionings) can differ in
    the last bits, enough to flip a later rounding to cents.  Amounts are added
    as decimals with 10 places, so the total is the same on every run.
    """
    return F.sum(c.cast("decimal(38,10)")).cast("double")


def ceil_units(c: Column) -> Column:
    """Round usage up to whole units (a 0.1-minute call bills one minute)."""
    return F.ceil(c).cast("long")


def row_sum(cols: Sequence[Column]) -> Column:
    """Sum across columns, treating nulls as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0))
    return total


def bucketize(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bands: ``labels[0]`` below ``edges[0]``, ``labels[i]`` in ``[edges[i-1], edges[i])``,
    the last label from the last edge up.  Null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for i in range(1, len(edges)):
        expr = expr.when(c < F.lit(edges[i]), F.lit(labels[i]))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(labels[-1])))


def equal_width_bin(c: Column, lower: float, upper: float, bins: int) -> Column:
    """1-based equal-width bin of ``[lower, upper]``; the top edge falls in the last bin.

    Values outside the range give null, so a filter on ``isNotNull`` drops them.
    """
    width = (upper - lower) / bins
    inside = (c >= F.lit(lower)) & (c <= F.lit(upper))
    raw = F.floor((c - F.lit(lower)) / F.lit(width)).cast("int") + F.lit(1)
    return F.when(inside, F.least(raw, F.lit(bins)))


def position_label(pos: Column, total: Column) -> Column:
    """``first`` at position 1, ``last`` at the final position, else ``other`` (also when total is null)."""
    return (F.when(pos == F.lit(1), F.lit("first"))
            .when(total.isNotNull() & (pos == total), F.lit("last"))
            .otherwise(F.lit("other")))


def format_percent(ratio: Column, digits: int = 1) -> Column:
    """A ratio as text such as ``12.3%``."""
    return F.format_string(f"%.{digits}f%%", round_half_even(ratio * F.lit(100.0), digits))


def abs_int(c: Column) -> Column:
    """Truncate toward zero and drop the sign."""
    return F.abs(c.cast("long"))


def binary_encode(c: Column, positive) -> Column:
    """1 where the value equals ``positive``, else 0 (null counts as 0)."""
    return c.eqNullSafe(F.lit(positive)).cast("int")


def lower_text(c: Column) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(c))
