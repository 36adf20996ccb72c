"""Product analytics: active users, sessions, cohorts, lifetime value and marketing return.

Every cohort computation first reduces events to one row per (user, month)
with map-side partial aggregation, so a very active user never sends raw
rows to a single task; the cohort of a user is then a window minimum over
that user's few monthly rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import money_sum, round_half_even, safe_ratio
from bizlens.operators.windows import exact_quantiles
from bizlens.functions.timefn import elapsed_seconds, month_start, months_apart, week_start, whole_hours_between


def active_users(df: DataFrame, user: str, time: str) -> DataFrame:
    """Distinct active users per day, ISO week (Monday) and month: ``grain, period_start, active_users``.

    Events are first reduced to distinct (user, day); weeks and months are
    derived from the day, so the raw log is read and shuffled once.
    """
    days = df.select(F.col(user).alias("_u"), F.to_date(F.col(time)).alias("_d")).distinct()
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("_d").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_start(F.col("_d")).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start(F.col("_d")).alias("period_start")))
    exploded = days.select("_u", F.explode(periods).alias("p")).select("_u", "p.grain", "p.period_start")
    return exploded.groupBy("grain", "period_start").agg(F.count_distinct("_u").alias("active_users"))


def mean_active_users(active: DataFrame) -> DataFrame:
    """Mean of the daily, weekly and monthly active-user counts over the periods that have activity
    (not truncated): ``grain, periods, mean_active_users``."""
    return active.groupBy("grain").agg(F.count(F.lit(1)).cast("long").alias("periods"),
                                       F.avg(F.col("active_users").cast("double")).alias("mean_active_users"))


def sessions_per_user(sessions: DataFrame, user: str, time: str) -> DataFrame:
    """Per day of ``time``: sessions (rows), distinct users and their ratio.

    Sessions are first counted per (day, user), so the distinct user count is
    a plain count of those pairs and a very active user arrives as one row.
    """
    per_user = sessions.groupBy(F.to_date(F.col(time)).alias("day"), F.col(user)).agg(F.count(F.lit(1)).alias("_n"))
    return (per_user.groupBy("day").agg(F.sum("_n").cast("long").alias("sessions"),
                                        F.count(F.lit(1)).cast("long").alias("users"))
            .withColumn("sessions_per_user", safe_ratio(F.col("sessions"), F.col("users"))))


def session_length_modes(sessions: DataFrame, start: str, end: str) -> DataFrame:
    """All most common session lengths in whole seconds, with the mean length of all sessions."""
    lengths = sessions.select(elapsed_seconds(F.col(start), F.col(end)).alias("_len"))
    counts = lengths.groupBy("_len").agg(F.count(F.lit(1)).alias("mode_sessions"))
    best = counts.agg(F.max("mode_sessions")).scalar()
    mean = lengths.agg(F.avg("_len")).scalar()
    return counts.where(F.col("mode_sessions") == best).select(
        F.col("_len").cast("long").alias("mode_seconds"), F.col("mode_sessions").cast("long").alias("mode_sessions"),
        mean.cast("double").alias("mean_seconds"))


def _user_months(df: DataFrame, user: str, time: str, aggs: list[Column] | None = None) -> DataFrame:
    """One row per (user, month) with optional per-month aggregates, plus the user's cohort
    (first month) and the age in months."""
    base = df.select(F.col(user).alias("_u"), month_start(F.col(time)).alias("_m"), *df.columns)
    grouped = base.groupBy("_u", "_m").agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
    w = Window.partitionBy("_u")
    return (grouped.withColumn("cohort", F.min("_m").over(w))
            .withColumn("age", months_apart(F.col("cohort"), F.col("_m"))))


def cohort_retention(df: DataFrame, user: str, time: str, segment: str | None = None) -> DataFrame:
    """Monthly cohort retention: ``cohort, age, users, cohort_size, retention``.

    A user's cohort is the month of their first event and they are active in
    every month with an event; retention is active users over cohort size.
    With ``segment``, cohorts are split by that column's value at the user's
    first event (the smallest value if several events share the moment).
    """
    keys = [segment, "cohort"] if segment else ["cohort"]
    if segment:
        first = F.when(F.col(time).isNotNull(), F.struct(time, F.col(segment).isNull().alias("unknown"), segment))
        um = _user_months(df, user, time, [F.min(first).alias("_first")])
        um = um.withColumn(segment, F.min("_first").over(Window.partitionBy("_u"))[segment])
    else:
        um = _user_months(df, user, time)
    per_age = um.groupBy(*keys, "age").agg(F.count(F.lit(1)).alias("users"))
    w = Window.partitionBy(*keys)
    return (per_age.withColumn("cohort_size", F.max(F.when(F.col("age") == 0, F.col("users"))).over(w))
            .withColumn("retention", safe_ratio(F.col("users"), F.col("cohort_size")))
            .select(*keys, "age", F.col("users").cast("long"), F.col("cohort_size").cast("long"), "retention"))


def time_to_first_purchase(visits: DataFrame, orders: DataFrame, user: str, visit_time: str,
                           order_time: str) -> DataFrame:
    """Median whole hours (truncated) from first visit to first order, per first-visit month and overall.

    One vote per buyer: both sides are reduced to one row per user before the
    join.  The overall row has a null cohort.
    """
    fv = visits.groupBy(F.col(user).alias("_u")).agg(F.min(visit_time).alias("_fv"))
    fo = orders.groupBy(F.col(user).alias("_u")).agg(F.min(order_time).alias("_fo"))
    both = fv.join(fo, on="_u", how="inner").select(
        month_start(F.col("_fv")).alias("cohort"), whole_hours_between(F.col("_fv"), F.col("_fo")).alias("_h"))
    # Each buyer is counted in its cohort and once more in the all-buyers group, so one quantile pass serves both.
    groups = both.select(F.explode(F.array(
        F.struct(F.lit(False).alias("_all"), F.col("cohort").alias("cohort")),
        F.struct(F.lit(True).alias("_all"), F.lit(None).cast("date").alias("cohort")))).alias("g"), "_h")
    med = exact_quantiles(groups.select("g._all", "g.cohort", "_h"), "_h", [0.5], by=["_all", "cohort"])
    return med.select("cohort", F.col("n").alias("buyers"), F.col("q")[0].alias("median_hours"))


def time_to_first_purchase_by_age(visits: DataFrame, orders: DataFrame, user: str, visit_time: str,
                                  order_time: str) -> DataFrame:
    """Median whole hours from first visit to first order, per first-visit month and month of age with a visit.

    A buyer votes once in every month in which they visited.
    """
    um = _user_months(visits.where(F.col(visit_time).isNotNull()), user, visit_time, [F.min(visit_time).alias("_first")])
    fo = orders.groupBy(F.col(user).alias("_u")).agg(F.min(order_time).alias("_fo"))
    votes = um.withColumn("_fv", F.min("_first").over(Window.partitionBy("_u"))).join(fo, on="_u", how="inner").select(
        "cohort", "age", whole_hours_between(F.col("_fv"), F.col("_fo")).alias("_h"))
    med = exact_quantiles(votes, "_h", [0.5], by=["cohort", "age"])
    return med.select("cohort", "age", F.col("n").alias("buyers"), F.col("q")[0].alias("median_hours"))


def cohort_orders(orders: DataFrame, user: str, time: str, revenue: str | None = None) -> DataFrame:
    """Orders, buyers and (optionally) revenue per first-order cohort and order month.

    Returns ``cohort, order_month, age, orders, buyers, cohort_size`` (and
    ``revenue``).  Every row of ``orders`` is one order.
    """
    aggs = [F.count(F.lit(1)).alias("_orders")]
    if revenue:
        aggs.append(F.sum(F.col(revenue)).alias("_revenue"))
    um = _user_months(orders, user, time, aggs)
    out_aggs = [F.sum("_orders").alias("orders"), F.count(F.lit(1)).alias("buyers")]
    if revenue:
        out_aggs.append(F.sum("_revenue").alias("revenue"))
    per = um.groupBy("cohort", F.col("_m").alias("order_month"), "age").agg(*out_aggs)
    w = Window.partitionBy("cohort")
    return per.withColumn("cohort_size", F.max(F.when(F.col("age") == 0, F.col("buyers"))).over(w))


def cohort_ltv(orders: DataFrame, user: str, time: str, revenue: str, margin: float = 1.0) -> DataFrame:
    """Lifetime value per cohort and age, and its running total over the ages that have orders."""
    per = cohort_orders(orders, user, time, revenue)
    w = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ltv = F.col("revenue") * F.lit(float(margin)) / F.col("cohort_size")
    return (per.select("cohort", "age", F.col("cohort_size").cast("long"), F.col("revenue").cast("double"),
                       ltv.alias("ltv"))
            .withColumn("cum_ltv", F.sum("ltv").over(w)))


def spend_by_month(costs: DataFrame, date: str, amount: str) -> DataFrame:
    """Spend per month, summed exactly so that rounding the cost per buyer is reproducible."""
    return costs.groupBy(month_start(F.col(date)).alias("month")).agg(money_sum(F.col(amount)).alias("costs"))


def new_buyers_by_month(orders: DataFrame, user: str, time: str) -> DataFrame:
    first = orders.groupBy(F.col(user)).agg(F.min(time).alias("_first"))
    return first.groupBy(month_start(F.col("_first")).alias("month")).agg(F.count(F.lit(1)).alias("new_buyers"))


def cac_by_cohort(orders: DataFrame, costs: DataFrame, user: str, time: str, date: str,
                  amount: str) -> DataFrame:
    """The month's spend over its new buyers, rounded to 2 decimals with halves to even."""
    joined = spend_by_month(costs, date, amount).join(new_buyers_by_month(orders, user, time), on="month")
    return joined.select("month", F.col("costs").cast("double"), F.col("new_buyers").cast("long"),
                         round_half_even(F.col("costs") / F.col("new_buyers"), 2).alias("cac"))


def cohort_romi(ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """Cumulative LTV over the cohort's CAC, and the first age at which it reaches 1."""
    joined = ltv.join(cac.select(F.col("month").alias("cohort"), "cac"), on="cohort", how="inner")
    romi = F.when(F.col("cac") != 0, F.col("cum_ltv") / F.col("cac"))
    w = Window.partitionBy("cohort")
    return (joined.withColumn("romi", romi)
            .withColumn("payback_age", F.min(F.when(F.col("romi") >= 1, F.col("age"))).over(w).cast("int"))
            .select("cohort", "age", "cum_ltv", "cac", "romi", "payback_age"))


def buyer_sources(visits: DataFrame, orders: DataFrame, user: str, source: str) -> DataFrame:
    """Distinct (user, source) pairs of users who ordered at least once."""
    pairs = visits.select(F.col(user).alias("_u"), F.col(source).alias("_s")).distinct()
    buyers = orders.select(F.col(user).alias("_u")).distinct()
    return pairs.join(buyers, on="_u", how="left_semi")
