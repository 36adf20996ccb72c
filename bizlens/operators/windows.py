"""Running totals and global ranks without a single-partition window.

A window with no partition key sends every row to one task.  The helpers
here compute "total of everything ordered before this row" in a distributed
way: rows are sorted over the cluster into ordered parts and stored, running sums
are taken inside each part in parallel, and the totals of earlier parts are
added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import stored

#: Distinct values of a column whose ranks are still broadcast to all executors.
MOST_BROADCAST_ROWS = 1_000_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where a null key matches a null key (group keys may be null).

    Used to attach per-group tables to many rows.  How is left to Spark: small ones are broadcast once their size is known.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def cumulative_before(df: DataFrame, order_col: str, weight_cols: Sequence[str], by: Sequence[str] = (),
                      descending: bool = False, all_suffix: str | None = None) -> DataFrame:
    """Add ``<w>_before``: the total of ``w`` over rows of the same ``by`` group
    whose ``order_col`` is strictly earlier (later when ``descending``), and with ``all_suffix`` also the group's total.

    ``order_col`` must be numeric and unique within each ``by`` group, so
    aggregate to distinct values first.  Rows are sorted by group and value and stored once; a group may span many parts, and
    many groups may share one, so neither large nor numerous groups matter.
    """
    keys = list(by)
    key = F.col(order_col).cast("double")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(df.withColumn("_ord", -key if descending else key).repartitionByRange(parts, *keys, "_ord")
                    .withColumn("_part", F.spark_partition_id()))
    inner = Window.partitionBy("_part", *keys).orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.select("*", *[F.coalesce(F.sum(w).over(inner), F.lit(0)).alias(f"_{w}_in") for w in weight_cols])
    totals = placed.groupBy("_part", *keys).agg(*[F.sum(w).alias(f"_{w}_tot") for w in weight_cols])
    # At most one row per part and one per group.
    group = Window.partitionBy(*keys)
    outer = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *keys, *[F.coalesce(F.sum(f"_{w}_tot").over(outer), F.lit(0)).alias(f"_{w}_off") for w in weight_cols],
                            *[F.sum(f"_{w}_tot").over(group).alias(f"{w}{all_suffix}") for w in weight_cols if all_suffix])
    out = join_null_safe(rows, offsets, ["_part", *keys])
    for w in weight_cols:
        out = out.withColumn(f"{w}_before", F.col(f"_{w}_off") + F.col(f"_{w}_in"))
    return out.drop("_ord", "_part", *[f"_{w}_in" for w in weight_cols], *[f"_{w}_off" for w in weight_cols])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    out_col: str = "q") -> DataFrame:
    """Exact linearly interpolated quantiles (position ``p x (n - 1)``) per group, without
    gathering a group's values in one task: ``(*by, n, q)`` with ``q`` an array in ``probs`` order.

    Values are counted per distinct value, the counts get running totals from
    :func:`cumulative_before`, and each needed order statistic is the value
    whose running interval holds its rank.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    joined = cumulative_before(counts, "_v", ["_c"], by=by, all_suffix="_all").withColumnRenamed("_c_all", "n")
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        holds = lambda k: (F.col("_c_before") <= k) & (k < F.col("_c_before") + F.col("_c"))
        picks += [F.max(F.when(holds(lo), F.col("_v"))).alias(f"_lo{i}"),
                  F.max(F.when(holds(hi), F.col("_v"))).alias(f"_hi{i}"),
                  F.first(pos - lo).alias(f"_f{i}")]
    agg = joined.groupBy(*by, "n").agg(*picks)
    qs = [F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i in range(len(probs))]
    return agg.select(*by, F.col("n").cast("long").alias("n"), F.array(*qs).alias(out_col))


def global_rank(df: DataFrame, value_col: str, out_col: str = "rank", descending: bool = True) -> DataFrame:
    """SQL ``rank()`` over the whole table: 1 + number of rows with a strictly
    better value; ties share a rank and nulls rank last.  Computed over distinct values with
    :func:`cumulative_before`, then joined back, so no task sees all rows."""
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    known = counts.where(F.col(value_col).isNotNull())
    ranked = cumulative_before(known, value_col, ["_n"], descending=descending)
    ranked = ranked.select(value_col, (F.col("_n_before") + 1).cast("int").alias(out_col))
    # Nulls sort last, as in SQL ranking: they follow every non-null row.
    last = known.agg(F.coalesce(F.sum("_n"), F.lit(0)) + 1).scalar()
    return df.join(ranked, on=value_col, how="left").withColumn(
        out_col, F.when(F.col(value_col).isNull(), last.cast("int")).otherwise(F.col(out_col)))


def global_ranks(df: DataFrame, cols: Sequence[str], suffix: str = "_rank", descending: bool = True) -> DataFrame:
    """SQL ``rank()`` of several columns at once (nulls last, ties share a rank).

    The distinct values of every column are stacked as (column, value) counts
    and ranked in a single distributed prefix-sum pass grouped by column, then
    joined back once per column, instead of one full pass per column.
    """
    cols = list(cols)
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val"))
                                            for c in cols])).alias("_e")).select("_e.*")
    counts = stacked.where(F.col("_val").isNotNull()).groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("_n"))
    ranked = cumulative_before(counts, "_val", ["_n"], by=["_col"], descending=descending)
    ranked = ranked.select("_col", "_val", (F.col("_n_before") + 1).cast("int").alias("_rank"))
    # Nulls rank after every non-null value: two counts per column, a bounded result.
    sizes = {r["_col"]: r for r in counts.groupBy("_col").agg(
        (F.sum("_n") + 1).cast("int").alias("last"), F.count(F.lit(1)).alias("distinct")).collect()}
    out = df
    for c in cols:
        r = ranked.where(F.col("_col") == c).select(F.col("_val").alias(f"_v_{c}"), F.col("_rank").alias(f"{c}{suffix}"))
        last, distinct = (sizes[c]["last"], sizes[c]["distinct"]) if c in sizes else (1, 0)
        if distinct <= MOST_BROADCAST_ROWS:  # a frequent value is then not shuffled to one task
            r = F.broadcast(r)
        out = out.join(r, out[c].cast("double") == r[f"_v_{c}"], "left").drop(f"_v_{c}")
        out = out.withColumn(f"{c}{suffix}", F.when(F.col(c).isNull(), F.lit(last))
                             .otherwise(F.col(f"{c}{suffix}")).cast("int"))
    return out


def running_sum(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                suffix: str = "_cum") -> DataFrame:
    """Cumulative totals per key group along ``order``; rows sharing an ``order`` value share a total.

    Meant for pre-aggregated daily or monthly rows: each key group holds one
    row per period, so a window partition stays small.
    """
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        df = df.withColumn(f"{c}{suffix}", F.sum(c).over(w))
    return df


def attach_first_event(df: DataFrame, entity: str, time: str, out_col: str = "first_time") -> DataFrame:
    """Put each entity's earliest ``time`` on all its rows."""
    return df.withColumn(out_col, F.min(time).over(Window.partitionBy(entity)))


def ratio_to_first(df: DataFrame, keys: Sequence[str], order: str, value: str, out_col: str) -> DataFrame:
    """Divide ``value`` by the value on the first row (by ``order``) of its key group."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(out_col, F.try_divide(F.col(value).cast("double"), F.first(value).over(w).cast("double")))


def attach_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, out_col: str) -> DataFrame:
    """Put the last row of ``right`` at or before each row of ``left`` on it, as a struct; null if there is none.

    Both tables are sorted together by time and the last row of ``right`` is carried forward, so nothing is paired.  ``right`` should
    hold one row per key and moment; among several at the same moment the choice is open.  A null key or time matches nothing.
    """
    own, other = F.struct(*left.columns), F.struct(*right.columns)
    before = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_kind"), other.alias("_right"))
    rows = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_kind"), own.alias("_left"))
    both = before.unionByName(rows, allowMissingColumns=True)
    past = Window.partitionBy("_key").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(out_col, F.last("_right", ignorenulls=True).over(past)).where("_kind = 1").select("_left.*", out_col)


def gap_sessions(moments: DataFrame, entity: str, second: str, gap: int, out_col: str = "session_start") -> DataFrame:
    """Add the first second of the session that each distinct ``entity, second`` belongs to.

    A session ends before a silence of more than ``gap`` seconds.
    """
    past = Window.partitionBy(entity).orderBy(second)
    opens = F.when(F.coalesce(F.col(second) - F.lag(second).over(past) > gap, F.lit(True)), F.col(second))
    return moments.withColumn(out_col, opens).withColumn(
        out_col, F.last(out_col, ignorenulls=True).over(past.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
