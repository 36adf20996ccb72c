"""Aggregation patterns: top-k, modes, shares, extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (give a full tie-break).

    Spark plans ``row_number() <= k`` as a per-group limit before the final
    sort, so each task keeps only k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, numbered 1..k.

    ``orderBy().limit()`` runs as a per-task top-k merged on the driver side of
    the plan, never a full sort; the numbering runs over the k rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def modes(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent values per group, all ties kept: ``(*by, value, count)``."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("count"))
    if by:
        best = counts.groupBy(*by).agg(F.max("count").alias("_best"))
        return counts.join(best, on=list(by)).where(F.col("count") == F.col("_best")).drop("_best")
    best = counts.agg(F.max("count")).scalar()
    return counts.where(F.col("count") == best)


def extreme_rows(df: DataFrame, col: str, largest: bool = True) -> DataFrame:
    """All rows at the maximum (or minimum) of ``col``: a scalar subquery, no join."""
    target = df.agg(F.max(col) if largest else F.min(col)).scalar()
    return df.where(F.col(col) == target)


def share_of_total(df: DataFrame, value: str, out_col: str = "share", by: Sequence[str] = ()) -> DataFrame:
    """``value`` over its total (per ``by`` group, or over the whole frame).

    Meant for aggregated rows.  The whole-frame total is a scalar subquery; a
    per-group total is a window on the grouped rows.
    """
    if by:
        tot = F.sum(value).over(Window.partitionBy(*by))
    else:
        tot = df.agg(F.sum(value)).scalar()
    return df.withColumn(out_col, F.try_divide(F.col(value).cast("double"), tot.cast("double")))


def aggregate_twice(df: DataFrame, inner_keys: Sequence[str], inner: Sequence[Column],
                    outer_keys: Sequence[str], outer: Sequence[Column]) -> DataFrame:
    """Aggregate per inner group, then aggregate those results per outer group
    (an unweighted mean of per-group results)."""
    return df.groupBy(*inner_keys).agg(*inner).groupBy(*outer_keys).agg(*outer)


def quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (), approx: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """Linearly interpolated quantiles per group: ``(*by, n, q)``.

    Exact by default (distributed, see
    :func:`bizlens.operators.windows.exact_quantiles`); ``approx=True`` uses the
    bounded ``percentile_approx`` sketch, whose values are data points with a
    rank error of about ``1 / accuracy``.
    """
    if not approx:
        from bizlens.operators.windows import exact_quantiles
        return exact_quantiles(df, col, probs, by=by)
    return df.groupBy(*by).agg(F.count(col).cast("long").alias("n"),
                               F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("q"))
