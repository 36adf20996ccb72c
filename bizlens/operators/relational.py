"""Relational building blocks with explicit null and tie rules.

These are small wrappers over DataFrame calls, written so that every job
applies the same conventions: null keys never match unless asked, an empty
selection matches nothing, sums of nothing are 0, and every ordering ends in
a full tie-break.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Projections and filters ----------------------------------------------------------------------

def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
                   span: tuple[str, str] | None = None) -> DataFrame:
    """Keep columns by list or by an inclusive name range (``span``), or drop a list."""
    cols = df.columns
    if span:
        a, b = cols.index(span[0]), cols.index(span[1])
        cols = cols[a:b + 1]
    if keep:
        cols = [c for c in cols if c in set(keep)]
    if drop:
        cols = [c for c in cols if c not in set(drop)]
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by mapping (old -> new) or by position (a full list of new names)."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    if len(names) != len(df.columns):
        raise ValueError("positional rename needs one name per column")
    return df.toDF(*names)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim, lower-case and replace inner white space with underscores; colliding names are an error."""
    new = [re.sub(r"\s+", "_", c.strip().lower()) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"normalised names collide: {new}")
    return df.toDF(*new)


def filter_range(df: DataFrame, col: str, lo=None, hi=None, closed: str = "both") -> DataFrame:
    """Range filter on numbers, timestamps or zero-padded time-of-day text.

    ``closed`` is ``both``, ``left``, ``right`` or ``neither``; a missing bound is open.
    """
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= F.lit(lo)) if closed in ("both", "left") else (c > F.lit(lo)))
    if hi is not None:
        cond = cond & ((c <= F.lit(hi)) if closed in ("both", "right") else (c < F.lit(hi)))
    return df.where(cond)


def filter_in(df: DataFrame, selections: Mapping[str, Sequence]) -> DataFrame:
    """Multi-select filters as on a dashboard: every listed column must match; an empty selection matches nothing."""
    cond = F.lit(True)
    for col, values in selections.items():
        values = list(values)
        cond = cond & (F.col(col).isin(values) if values else F.lit(False))
    return df.where(cond)


def filter_null(df: DataFrame, col: str, is_null: bool = True) -> DataFrame:
    """Rows where ``col`` is (or is not) null."""
    return df.where(F.col(col).isNull() if is_null else F.col(col).isNotNull())


def not_equal(col: str, value) -> Column:
    """``col != value`` that keeps nulls, as a pandas-style inequality does."""
    return ~F.col(col).eqNullSafe(F.lit(value))


def drop_all_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where every listed column equals 0 (nulls are not zeros)."""
    all_zero = F.lit(True)
    for c in cols:
        all_zero = all_zero & F.col(c).eqNullSafe(F.lit(0))
    return df.where(~all_zero)


def cast_columns(df: DataFrame, types: Mapping[str, str], on_error: str = "null") -> DataFrame:
    """Cast columns; float to int truncates.  ``on_error='null'`` turns unreadable values into nulls,
    ``'raise'`` fails the job on the first one."""
    for col, t in types.items():
        c = F.col(col)
        df = df.withColumn(col, c.try_cast(t) if on_error == "null" else c.cast(t))
    return df


# Joins ------------------------------------------------------------------------------------------

def _keys(on, right_on=None):
    left = [on] if isinstance(on, str) else list(on)
    right = left if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    return left, right


def join_keys(left: DataFrame, right: DataFrame, on, right_on=None, how: str = "inner",
              null_safe: bool = False) -> DataFrame:
    """Equi-join on one or more keys with the same or different names.

    Null keys match only with ``null_safe=True`` (as pandas does); right-side key
    columns with other names are kept, same-name keys appear once.
    """
    lk, rk = _keys(on, right_on)
    if lk == rk and not null_safe:
        return left.join(right, on=lk, how=how)
    conds = [(left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b]) for a, b in zip(lk, rk)]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    out = left.join(right, cond, how)
    if lk == rk:
        for k in rk:
            out = out.drop(right[k])
    return out


def join_natural(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two tables share."""
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("no shared columns")
    return left.join(right, on=shared, how=how)


def join_left_chain(base: DataFrame, tables: Sequence[DataFrame], on) -> DataFrame:
    """Left-join several tables onto ``base`` on the same key."""
    out = base
    for t in tables:
        out = out.join(t, on=on, how="left")
    return out


def has_few_rows(df: DataFrame, most: int = 1_000_000) -> bool:
    """Whether ``df`` has at most ``most`` rows, so that a table of this size may be broadcast."""
    return df.limit(most + 1).count() <= most


def join_lookup(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach a dimension table; it is broadcast only after its row count is checked.

    Above ``max_broadcast_rows`` the join is left to the optimizer (shuffle or
    sort-merge join), so a dimension that grows with the data never exhausts
    executor memory.
    """
    small = has_few_rows(dim, max_broadcast_rows)
    return facts.join(F.broadcast(dim) if small else dim, on=on, how=how)


def semi_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows whose key appears in ``keys`` (each row at most once)."""
    return df.join(keys, on=on, how="left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows whose key does not appear in ``keys``; unlike ``NOT IN`` a null key in ``keys`` removes nothing."""
    return df.join(keys, on=on, how="left_anti")


def align_groups(df: DataFrame, group: str, a: str, b: str, on: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Side-by-side values of groups ``a`` and ``b`` per ``on`` key, keeping keys that have ``a``.

    One conditional aggregation replaces a self join of two filtered slices.
    """
    aggs = [F.max(F.col(group) == a).alias("_has_a")]
    for v in values:
        aggs += [F.max(F.when(F.col(group) == a, F.col(v))).alias(f"{v}_{a}"),
                 F.max(F.when(F.col(group) == b, F.col(v))).alias(f"{v}_{b}")]
    return df.groupBy(*on).agg(*aggs).where(F.col("_has_a")).drop("_has_a")


def aggregate_as_of(spine: DataFrame, facts: DataFrame, keys: Sequence[str], time: str,
                    sums: Sequence[str]) -> DataFrame:
    """For every spine row ``(keys, time)``: the totals of ``facts`` with the same keys up to that time.

    Spine and daily fact totals are stacked and one running window per key
    group replaces the per-row rescans of a theta join.
    """
    zero = [F.lit(0).cast("double").alias(s) for s in sums]
    f = facts.groupBy(*keys, time).agg(*[F.sum(s).cast("double").alias(s) for s in sums]).withColumn("_spine", F.lit(0))
    s = spine.select(*keys, time).distinct().select(*keys, time, *zero).withColumn("_spine", F.lit(1))
    both = f.unionByName(s).groupBy(*keys, time).agg(*[F.sum(c).alias(c) for c in sums],
                                                     F.max("_spine").alias("_spine"))
    w = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sums:
        both = both.withColumn(c, F.sum(c).over(w))
    return both.where(F.col("_spine") == 1).drop("_spine")


# Aggregations -----------------------------------------------------------------------------------

def group_agg(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Sequence[str]],
              dropna: bool = True) -> DataFrame:
    """Grouped ``count`` (non-null), ``sum`` (0 for no values), ``mean``, ``min``, ``max``, ``nunique``.

    ``aggs`` maps a column to the statistics wanted, named ``<column>_<stat>``;
    with ``dropna`` rows with a null key are left out, as pandas does.
    """
    fns = {"count": F.count, "mean": F.avg, "min": F.min, "max": F.max, "nunique": F.count_distinct,
           "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)), "median": F.median,
           "var": F.var_samp, "std": F.stddev_samp}
    if dropna:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    exprs = [fns[stat](col).alias(f"{col}_{stat}") for col, stats in aggs.items() for stat in stats]
    return df.groupBy(*keys).agg(*exprs)


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out_col: str | None = None) -> DataFrame:
    """Exact distinct non-null values of ``col`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out_col or f"{col}_distinct"))


def count_where(df: DataFrame, predicates: Mapping[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Conditional counts for several slices in one pass."""
    return df.groupBy(*by).agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])


def group_means(df: DataFrame, key: str) -> DataFrame:
    """Rows and the mean of every numeric column per group."""
    numeric = [f.name for f in df.schema.fields if f.name != key and f.dataType.typeName() in
               ("integer", "long", "double", "float", "short", "byte", "decimal", "boolean")]
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                               *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in numeric])


def pivot_wide(df: DataFrame, index: Sequence[str], column: str, value: str, agg: str = "sum",
               values: Sequence | None = None) -> DataFrame:
    """Cross-tabulation; empty cells stay null.  Pass ``values`` to skip the pass that finds them."""
    g = df.groupBy(*index)
    p = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    return p.agg({value: agg})


def group_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], predicate: Column) -> DataFrame:
    """Aggregate, then keep groups whose aggregates satisfy ``predicate``."""
    return df.groupBy(*keys).agg(*aggs).where(predicate)


def compare_to_baseline(df: DataFrame, key: str, value: str, baseline: str = "rows") -> DataFrame:
    """Group means against the mean over all rows (``rows``) or the mean of group means (``groups``)."""
    per = df.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias("mean"))
    if baseline == "rows":
        base = df.agg(F.avg(F.col(value).cast("double"))).scalar()
    else:
        base = per.agg(F.avg("mean")).scalar()
    return per.withColumn("baseline", base).withColumn("difference", F.col("mean") - F.col("baseline"))


def series_by_segment(df: DataFrame, x: str, segments: Sequence[str], value: str, agg: str = "mean") -> DataFrame:
    """The numbers behind a line or bar chart: ``agg`` of ``value`` per ``x`` and segment (default mean)."""
    fns = {"mean": F.avg, "sum": F.sum, "count": F.count, "median": F.median, "max": F.max, "min": F.min}
    return df.groupBy(x, *segments).agg(fns[agg](value).alias(value))


def running_distinct(df: DataFrame, keys: Sequence[str], order: str, col: str, out_col: str) -> DataFrame:
    """Cumulative distinct count of ``col`` per key group along ``order``.

    Each value is counted on the first ``order`` value it appears at; daily
    counts of first appearances then get a running sum.
    """
    first = df.groupBy(*keys, col).agg(F.min(order).alias(order))
    new = first.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_new"))
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spine = df.select(*keys, order).distinct()
    return (spine.join(new, on=[*keys, order], how="left").fillna({"_new": 0})
            .withColumn(out_col, F.sum("_new").over(w)).drop("_new"))


# Sorting and top-k ------------------------------------------------------------------------------

def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Sort on several keys, nulls last in both directions."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)])


def top_k_per_measure(df: DataFrame, item: str, measures: Sequence[str], k: int) -> DataFrame:
    """Top ``k`` items by the sum of each measure: ``(measure, rank, item, value)``; ties by item."""
    sums = df.groupBy(item).agg(*[F.sum(m).alias(m) for m in measures])
    long = sums.select(item, F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                                 for m in measures])).alias("e")).select("e.measure", item, "e.value")
    w = Window.partitionBy("measure").orderBy(F.col("value").desc_nulls_last(), F.col(item).asc_nulls_last())
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("measure", "rank", item, "value"))


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """A reproducible sample: the ``n`` rows with the smallest MD5 of ``seed:key``."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn("_h", h).orderBy("_h").limit(n).drop("_h")


# Set operations ---------------------------------------------------------------------------------

def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become null."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def union_distinct(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name and drop exact repeats."""
    return union_all(tables).distinct()
