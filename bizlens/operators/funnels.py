"""Ordered funnels over entities (users, user-days)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import safe_ratio
from bizlens.operators.stats import proportion_z


def ordered_funnel(df: DataFrame, entity: Sequence[str], event: str, time: str, steps: Sequence[str],
                   by: Sequence[str] = ()) -> DataFrame:
    """Entities reaching each step in order, with step and overall conversion.

    An entity reaches step 1 with any ``steps[0]`` event and step k with a
    ``steps[k-1]`` event at or after the first qualifying time of step k-1.
    Events are first reduced map-side to distinct (entity, event, time), so an
    extremely active entity never sends raw rows to one task; the ordered
    conditions are then windows over each entity.  Output per ``by`` group:
    ``step, step_name, entities, step_conversion, overall_conversion``.
    """
    keys = [*by, *entity]
    rows = df.where(F.col(event).isin(list(steps))).select(*keys, F.col(event).alias("_e"),
                                                         F.col(time).alias("_t")).distinct()
    w = Window.partitionBy(*keys)
    prev = None
    for i, s in enumerate(steps):
        cond = F.col("_e") == s
        if prev is not None:
            cond = cond & (F.col("_t") >= F.col(prev))
        rows = rows.withColumn(f"_s{i}", F.min(F.when(cond, F.col("_t"))).over(w))
        prev = f"_s{i}"
    per = rows.groupBy(*keys).agg(*[F.max(F.col(f"_s{i}").isNotNull()).alias(f"r{i}") for i in range(len(steps))])
    grp = per.groupBy(*by).agg(*[F.count_if(f"r{i}").alias(f"n{i}") for i in range(len(steps))])
    entries = []
    for i, s in enumerate(steps):
        step_conv = F.lit(1.0) if i == 0 else safe_ratio(F.col(f"n{i}"), F.col(f"n{i - 1}"))
        entries.append(F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("step_name"),
                                F.col(f"n{i}").cast("long").alias("entities"), step_conv.alias("step_conversion"),
                                safe_ratio(F.col(f"n{i}"), F.col("n0")).alias("overall_conversion")))
    return grp.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*")


def funnel_group_tests(funnel: DataFrame, group: str, a: str, b: str, alpha: float = 0.05,
                       sizes: DataFrame | None = None) -> DataFrame:
    """Per step: two-proportion z-test of the share of entities reaching it between groups.

    Shares are those of the entities at step 1, or of all in ``sizes(<group>, size)``.  A group without entities counts 0.
    """
    from bizlens.functions.distributions import normal_two_sided_p

    def pick(g: str, c: str) -> Column:
        return F.coalesce(F.max(F.when(F.col(group) == g, F.col(c))), F.lit(0)).cast("long")

    first = (funnel.where(F.col("step") == 1).select(group, F.col("entities").alias("_base")) if sizes is None
             else sizes.select(group, F.col("size").alias("_base")))
    wide = funnel.join(first, on=group).groupBy("step", "step_name").agg(
        pick(a, "entities").alias("x_a"), pick(a, "_base").alias("n_a"),
        pick(b, "entities").alias("x_b"), pick(b, "_base").alias("n_b"))
    z = proportion_z(F.col("x_a"), F.col("n_a"), F.col("x_b"), F.col("n_b"))
    return (wide.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z")))
            .withColumn("reject", F.col("p_value") < alpha))
