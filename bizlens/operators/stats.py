"""Statistical tests and distribution summaries as aggregations.

Every test aggregates its samples in one distributed pass and evaluates the
tail probability only on the resulting rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.distributions import (
    normal_cdf, normal_two_sided_p, student_t_two_sided_p, upper_normal_p,
)
from bizlens.operators.windows import join_null_safe, cumulative_before, exact_quantiles


def t_test(df: DataFrame, value: str, in_a: Column, in_b: Column, by: Sequence[str] = (),
           alpha: float = 0.05) -> DataFrame:
    """Two-sided Student t-test with pooled variance and ``n_a + n_b - 2`` degrees of freedom.

    ``in_a`` and ``in_b`` are row predicates choosing each sample; null values
    are dropped.  Returns ``n_a, n_b, mean_a, mean_b, statistic, p_value,
    reject`` per ``by`` group.
    """
    v = F.col(value).cast("double")
    a = F.when(F.coalesce(in_a, F.lit(False)), v)
    b = F.when(F.coalesce(in_b, F.lit(False)), v)
    agg = df.groupBy(*by).agg(
        F.count(a).alias("n_a"), F.count(b).alias("n_b"),
        F.avg(a).alias("mean_a"), F.avg(b).alias("mean_b"),
        # A sample of one has no variance of its own and adds nothing to the pooled one.
        F.coalesce(F.var_samp(a), F.lit(0.0)).alias("_var_a"), F.coalesce(F.var_samp(b), F.lit(0.0)).alias("_var_b"))
    dof = F.col("n_a") + F.col("n_b") - 2
    pooled = F.try_divide((F.col("n_a") - 1) * F.col("_var_a") + (F.col("n_b") - 1) * F.col("_var_b"),
                          dof.cast("double"))
    se = F.sqrt(pooled * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    t = F.when(se > 0, (F.col("mean_a") - F.col("mean_b")) / se)
    out = agg.withColumn("statistic", t).withColumn("p_value", student_t_two_sided_p(F.col("statistic"), dof))
    return out.select(*by, "n_a", "n_b", "mean_a", "mean_b", "statistic", "p_value",
                      (F.col("p_value") < alpha).alias("reject"))


def proportion_z(x_a: Column, n_a: Column, x_b: Column, n_b: Column) -> Column:
    """Pooled two-proportion z statistic; null when the pooled share is 0 or 1."""
    pa = F.try_divide(x_a.cast("double"), n_a.cast("double"))
    pb = F.try_divide(x_b.cast("double"), n_b.cast("double"))
    p = F.try_divide((x_a + x_b).cast("double"), (n_a + n_b).cast("double"))
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / n_a + F.lit(1.0) / n_b))
    return F.when((p > 0) & (p < 1) & (n_a > 0) & (n_b > 0), (pa - pb) / se)


def proportion_z_test(df: DataFrame, x_a: str = "x_a", n_a: str = "n_a", x_b: str = "x_b",
                      n_b: str = "n_b", alpha: float = 0.05) -> DataFrame:
    """Add ``z``, ``p_value`` (two-sided) and ``reject`` to rows holding counts."""
    z = proportion_z(F.col(x_a), F.col(n_a), F.col(x_b), F.col(n_b))
    return (df.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z")))
            .withColumn("reject", F.col("p_value") < alpha))


def mann_whitney(df: DataFrame, value: str, in_a: Column, in_b: Column, weight: Column | None = None,
                 by: Sequence[str] = (), alpha: float = 0.05, alternative: str = "two-sided") -> DataFrame:
    """Mann-Whitney U test, normal approximation with tie and continuity correction.

    ``alternative`` is ``two-sided`` (default), ``greater`` (sample a tends to
    be larger) or ``less``; one-sided p-values use the continuity correction
    toward the null.

    Each input row is an observation (or ``weight`` identical observations).
    Observations are totalled per distinct value and group first, so the
    ranking works on distinct values only; mid-ranks come from a distributed
    prefix sum.  Returns ``n_a, n_b, mean_a, mean_b, u_statistic, z, p_value,
    reject`` per ``by`` group, with ``u_statistic = U_a``.
    """
    w = (weight if weight is not None else F.lit(1)).cast("long")
    v = F.col(value).cast("double")
    rows = df.select(*by, v.alias("_v"),
                     F.when(F.coalesce(in_a, F.lit(False)), w).otherwise(0).alias("_wa"),
                     F.when(F.coalesce(in_b, F.lit(False)), w).otherwise(0).alias("_wb")).where(
        F.col("_v").isNotNull() & ((F.col("_wa") > 0) | (F.col("_wb") > 0)))
    distinct_values = (rows.groupBy(*by, "_v")
                       .agg(F.sum("_wa").alias("_wa"), F.sum("_wb").alias("_wb"))
                       .withColumn("_t", F.col("_wa") + F.col("_wb")))
    ranked = cumulative_before(distinct_values, "_v", ["_t"], by=by)
    tt = F.col("_t").cast("double")
    midrank = F.col("_t_before").cast("double") + (tt + 1.0) / 2.0
    agg = ranked.groupBy(*by).agg(
        F.sum("_wa").alias("n_a"), F.sum("_wb").alias("n_b"),
        F.sum(F.col("_wa") * midrank).alias("_r_a"),
        F.sum(tt * tt * tt - tt).alias("_ties"),
        F.sum(F.col("_wa") * F.col("_v")).alias("_sum_a"), F.sum(F.col("_wb") * F.col("_v")).alias("_sum_b"))
    na = F.col("n_a").cast("double")
    nb = F.col("n_b").cast("double")
    n = na + nb
    u = F.col("_r_a") - na * (na + 1.0) / 2.0
    var = na * nb / 12.0 * (n + 1.0 - F.try_divide(F.col("_ties"), n * (n - 1.0)))
    out = agg.withColumn("u_statistic", u).withColumn("_sigma", F.sqrt(var))
    dev = F.col("u_statistic") - na * nb / 2.0
    if alternative == "two-sided":
        out = (out.withColumn("z", F.when(F.col("_sigma") > 0, (F.abs(dev) - 0.5) / F.col("_sigma")))
               .withColumn("p_value", upper_normal_p(F.col("z"))))
    elif alternative in ("greater", "less"):
        signed = dev - 0.5 if alternative == "greater" else -(dev + 0.5)
        out = (out.withColumn("z", F.when(F.col("_sigma") > 0, signed / F.col("_sigma")))
               .withColumn("p_value", normal_cdf(-F.col("z"), F.lit(0.0), F.lit(1.0))))
    else:
        raise ValueError(f"unknown alternative {alternative}")
    return out.select(*by, "n_a", "n_b",
                      F.try_divide(F.col("_sum_a"), na).alias("mean_a"),
                      F.try_divide(F.col("_sum_b"), nb).alias("mean_b"),
                      "u_statistic", "z", "p_value", (F.col("p_value") < alpha).alias("reject"))


def normal_fit_cdf(df: DataFrame, value: str, x: float, by: Sequence[str] = ()) -> DataFrame:
    """Fit a normal by mean and sample std per group; ``p_at_or_below`` = P(X <= x)."""
    agg = df.groupBy(*by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                              F.stddev_samp(value).alias("std"))
    return agg.withColumn("p_at_or_below", normal_cdf(F.lit(float(x)), F.col("mean"), F.col("std")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (diagonal included), on
    pairwise-complete rows: ``(col_a, col_b, n, r)``; r is null when a side is constant.

    When the columns hold no nulls (checked with one aggregation) MLlib
    computes the whole matrix in one distributed pass over a vector column.
    Otherwise one aggregation computes pairwise-complete co-moments of the
    upper triangle and the lower triangle mirrors it.
    """
    cols = list(cols)
    nulls = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(f"_z{i}")
                     for i, c in enumerate(cols)],
                   *[(F.min(F.col(c).cast("double")) == F.max(F.col(c).cast("double"))).alias(f"_k{i}")
                     for i, c in enumerate(cols)]).first()
    if all(nulls[f"_z{i}"] == 0 for i in range(len(cols))):
        constant = {c for i, c in enumerate(cols) if nulls[f"_k{i}"] is not False}
        return _correlation_complete(df, cols, int(nulls["_n"]), constant)
    return _correlation_pairwise(df, cols)


def _correlation_complete(df: DataFrame, cols: list[str], n: int, constant: set) -> DataFrame:
    import math as _m

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = df.sparkSession
    if n < 2:
        rows = [(a, b, n, None) for a in cols for b in cols]
    else:
        vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(
            df.select(*[F.col(c).cast("double").alias(c) for c in cols])).select("_v")
        mat = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
        rows = []
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                r = float(mat[i, j])
                if a in constant or b in constant or _m.isnan(r):
                    r = None
                else:
                    r = 1.0 if i == j else max(-1.0, min(1.0, r))
                rows.append((a, b, n, r))
    return spark.createDataFrame(rows, "col_a string, col_b string, n long, r double")


def _correlation_pairwise(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            k = len(pairs)
            pairs.append((a, b))
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(ya, xb).alias(f"n{k}"), F.regr_sxy(ya, xb).alias(f"sxy{k}"),
                     F.regr_sxx(ya, xb).alias(f"sxx{k}"), F.regr_syy(ya, xb).alias(f"syy{k}")]
    wide = df.agg(*aggs)
    entries = []
    for k, (a, b) in enumerate(pairs):
        r = F.when((F.col(f"sxx{k}") > 0) & (F.col(f"syy{k}") > 0),
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                           F.col(f"sxy{k}") / F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}")))))
        if a == b:
            r = F.when(F.col(f"sxx{k}") > 0, F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.col(f"n{k}").cast("long").alias("n"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                    F.col(f"n{k}").cast("long").alias("n"), r.alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``y = slope * x + intercept`` per group, with ``r2``; null when x is constant."""
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    agg = df.groupBy(*by).agg(F.regr_count(yy, xx).alias("n"), F.regr_sxx(yy, xx).alias("_sxx"),
                              F.regr_slope(yy, xx).alias("slope"), F.regr_intercept(yy, xx).alias("intercept"),
                              F.regr_r2(yy, xx).alias("r2"))
    const = ~(F.col("_sxx") > 0)
    return agg.select(*by, F.col("n").cast("long").alias("n"),
                      F.when(const, None).otherwise(F.col("slope")).alias("slope"),
                      F.when(const, None).otherwise(F.col("intercept")).alias("intercept"),
                      F.when(const, None).otherwise(F.col("r2")).alias("r2"))


def histogram(df: DataFrame, value: str, lower: float, upper: float, bins: int,
              by: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Equal-width counts over ``[lower, upper]``; the last bin includes the upper edge and
    values outside the range are left out.  One row per (group, bin) with values."""
    from bizlens.functions.numeric import equal_width_bin
    width = (upper - lower) / bins
    binned = df.select(*by, equal_width_bin(F.col(value).cast("double"), lower, upper, bins).alias("bin"))
    out = binned.where(F.col("bin").isNotNull()).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias(count_name))
    return out.select(*by, "bin",
                      (F.lit(lower) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lower"),
                      (F.lit(lower) + F.col("bin") * F.lit(width)).cast("double").alias("upper"),
                      count_name)


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Box-plot numbers per group: exact linearly interpolated quartiles, 1.5 x IQR
    fences, whiskers (extreme values inside the fences) and the outlier count.

    Quartiles are exact and computed without gathering a group in one task
    (:func:`bizlens.operators.windows.exact_quantiles`); the whiskers need the
    fences, so the per-group fences (one row per group, a modest number of
    groups) are broadcast back to the values.  Without ``by`` the whole table
    is one group.
    """
    keys = list(by)
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    q = exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], by=keys, out_col="_q")
    q = q.select(*keys, F.col("n").alias("rows"), F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr"))
         .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr")))
    whiskers = [F.min(F.when(F.col("_in"), F.col("_v"))).alias("lower_whisker"),
                F.max(F.when(F.col("_in"), F.col("_v"))).alias("upper_whisker"),
                F.count_if(~F.col("_in")).alias("outliers")]
    inside = (F.col("_v") >= F.col("lower_fence")) & (F.col("_v") <= F.col("upper_fence"))
    if by:
        joined = join_null_safe(vals, q.select(*keys, "lower_fence", "upper_fence"), keys).withColumn("_in", inside)
        return join_null_safe(q, joined.groupBy(*keys).agg(*whiskers), keys)
    # One group: its quartile row is one small row, used as literals, so no join is needed.
    cols = q.columns
    row = q.first()
    if row is None:
        return q.select(*cols, *[F.lit(None).cast(t).alias(n) for n, t in
                                 (("lower_whisker", "double"), ("upper_whisker", "double"), ("outliers", "long"))])
    lit = {c: F.lit(row[c]).cast("long" if c == "rows" else "double") for c in cols}
    w = vals.withColumn("_in", (F.col("_v") >= lit["lower_fence"]) & (F.col("_v") <= lit["upper_fence"]))
    return w.agg(*whiskers).select(*[lit[c].alias(c) for c in cols], "lower_whisker", "upper_whisker", "outliers")


def density_curve(df: DataFrame, value: str, grid_start: int = 0, grid_stop: int = 200,
                  bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on the integer grid ``grid_start..grid_stop``.

    Bandwidth defaults to Scott's rule ``s * n^(-1/5)`` with the sample std ``s``.
    Values are first counted per distinct value; each distinct value then adds
    its weighted kernel to every grid point, and the per-point sums are
    combined map-side, so only one row per grid point and task is shuffled.
    """
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_x")).where(F.col("_x").isNotNull())
    if bandwidth is None:
        stats = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("s")).first()
        n, s = stats[0], stats[1]
        if not n or s is None or s == 0:
            return vals.sparkSession.createDataFrame([], "x double, density double")
        bandwidth = s * n ** (-0.2)
    else:
        n = vals.count()
    h = float(bandwidth)
    norm = 1.0 / (h * math.sqrt(2.0 * math.pi) * n)
    grid = F.explode(F.sequence(F.lit(grid_start), F.lit(grid_stop))).alias("_g")
    weighted = vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_w"))
    pts = weighted.select("_x", "_w", grid)
    kern = F.col("_w") * F.exp(-F.pow((F.col("_g") - F.col("_x")) / F.lit(h), 2) / 2.0)
    out = pts.groupBy("_g").agg(F.sum(kern).alias("_k"))
    return out.select(F.col("_g").cast("double").alias("x"), (F.col("_k") * F.lit(norm)).alias("density"))


def mean_interval(df: DataFrame, value: str, by: Sequence[str] = (), z: float = 1.96) -> DataFrame:
    """Mean with a normal confidence band: ``se = s / sqrt(n)``, ``mean -/+ z se`` (se null below 2 rows)."""
    agg = df.groupBy(*by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                              F.stddev_samp(value).alias("_s"))
    se = F.when(F.col("n") >= 2, F.col("_s") / F.sqrt(F.col("n").cast("double")))
    return (agg.withColumn("se", se).withColumn("lower", F.col("mean") - z * F.col("se"))
            .withColumn("upper", F.col("mean") + z * F.col("se")).drop("_s"))
