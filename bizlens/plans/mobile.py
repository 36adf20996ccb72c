"""Mobile operator: subscribers, raw usage records (calls, messages, internet sessions) and billing.

Usage is totalled per subscriber and calendar month (year included) in one
aggregation over a tagged union of the three feeds; the bill applies the
fixed tariff table, joined as a two-row broadcast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.numeric import ceil_units, money_sum, round_half_even
from bizlens.functions.timefn import month_start
from bizlens.operators.profile import value_counts
from bizlens.operators.stats import histogram, normal_fit_cdf, t_test
from bizlens.sources.tables import read_table

# Tariffs fixed by the business: monthly fee, included minutes, messages and megabytes,
# then the price per extra minute, per extra message and per extra gigabyte.
TARIFFS = [
    ("smart", 550, 500, 50, 15360, 3, 3, 200),
    ("ultra", 1950, 3000, 1000, 30720, 1, 1, 150),
]
TARIFF_SCHEMA = ("tariff string, fee long, minutes_included long, messages_included long, mb_included long, "
                 "per_minute long, per_message long, per_gb long")


def tariff_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TARIFFS, TARIFF_SCHEMA)


def monthly_usage(subscribers: DataFrame, calls: DataFrame, messages: DataFrame, internet: DataFrame,
                  require_all: bool = False) -> DataFrame:
    """Per (user, month) with any usage: calls, billed minutes, messages and megabytes, with tariff and city.

    Zero-length calls and zero-megabyte sessions are dropped; each remaining
    call is billed in whole minutes rounded up and each session in whole MB.
    ``require_all=True`` keeps only user-months that used all three services
    (what inner joins of the three monthly tables give); otherwise a missing
    service counts 0.
    """
    zero = F.lit(0).cast("long")
    c = calls.where(F.col("duration") != 0).select(
        "user_id", month_start(F.col("call_date")).alias("month"), F.lit(1).cast("long").alias("calls"),
        ceil_units(F.col("duration")).alias("minutes"), zero.alias("messages"), zero.alias("mb_used"))
    m = messages.select("user_id", month_start(F.col("message_date")).alias("month"), zero.alias("calls"),
                        zero.alias("minutes"), F.lit(1).cast("long").alias("messages"), zero.alias("mb_used"))
    i = internet.where(F.col("mb_used") != 0).select(
        "user_id", month_start(F.col("session_date")).alias("month"), zero.alias("calls"), zero.alias("minutes"),
        zero.alias("messages"), ceil_units(F.col("mb_used")).alias("mb_used"))
    usage = c.unionByName(m).unionByName(i).groupBy("user_id", "month").agg(
        *[F.sum(x).cast("long").alias(x) for x in ("calls", "minutes", "messages", "mb_used")])
    if require_all:
        usage = usage.where((F.col("calls") > 0) & (F.col("messages") > 0) & (F.col("mb_used") > 0))
    subs = subscribers.select("user_id", "tariff", "city")
    return usage.join(subs, on="user_id", how="left").select(
        "user_id", "month", "tariff", "city", "calls", "minutes", "messages", "mb_used")


def overage_billing(usage: DataFrame, tariffs: DataFrame) -> DataFrame:
    """``fee + extra minutes x rate + extra messages x rate + extra MB / 1024 x rate per GB``, 2 decimals (halves to even)."""
    t = F.broadcast(tariffs)
    joined = usage.join(t, on="tariff", how="left")
    extra = lambda used, inc: F.greatest(F.col(used) - F.col(inc), F.lit(0))
    revenue = (F.col("fee") + extra("minutes", "minutes_included") * F.col("per_minute")
               + extra("messages", "messages_included") * F.col("per_message")
               + extra("mb_used", "mb_included").cast("double") / 1024.0 * F.col("per_gb"))
    return joined.select("user_id", "month", "tariff", "city", "minutes", "messages", "mb_used",
                         round_half_even(revenue.cast("double"), 2).alias("revenue"))


def tariff_comparison(usage: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per subscriber: what their months cost under each tariff, the cheaper one, and the saving; their own if equal."""
    names = F.array(*[F.lit(t[0]) for t in TARIFFS])
    bills = overage_billing(usage.drop("tariff").withColumn("tariff", F.explode(names)), tariffs)
    # One row per subscriber and tariff at most, so the own tariff can be taken along.
    costs = bills.groupBy("user_id").agg(
        F.count_distinct("month").alias("months"),
        *[F.round(F.coalesce(money_sum(F.when(F.col("tariff") == t[0], F.col("revenue"))), F.lit(0.0)), 2).alias(f"{t[0]}_cost") for t in TARIFFS])
    own = usage.groupBy("user_id").agg(F.first("tariff").alias("tariff"))
    best = F.when(F.col("smart_cost") < F.col("ultra_cost"), "smart").when(F.col("ultra_cost") < F.col("smart_cost"), "ultra").otherwise(F.col("tariff"))
    paid = F.when(F.col("tariff") == "smart", F.col("smart_cost")).when(F.col("tariff") == "ultra", F.col("ultra_cost"))
    return costs.join(own, "user_id").select(
        "user_id", "tariff", "months", "smart_cost", "ultra_cost", best.alias("best_tariff"),
        F.round(paid - F.least("smart_cost", "ultra_cost"), 2).alias("saving"))


def mobile_cheapest_tariff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's real usage billed under both tariffs: who would pay less on the other one, and how much."""
    return tariff_comparison(_usage(spark, tables_dir), tariff_table(spark))


def _usage(spark, tables_dir) -> DataFrame:
    return monthly_usage(read_table(spark, tables_dir, "subscribers"), read_table(spark, tables_dir, "calls"),
                         read_table(spark, tables_dir, "messages"), read_table(spark, tables_dir, "internet"))


def _bills(spark, tables_dir) -> DataFrame:
    return overage_billing(_usage(spark, tables_dir), tariff_table(spark))


def mobile_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber and month: calls, billed minutes, messages and megabytes."""
    return _usage(spark, tables_dir)


def mobile_overage_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bill per subscriber: plan fee plus charges above the allowance."""
    return _bills(spark, tables_dir).select("user_id", "month", "tariff", "revenue")


def mobile_plan_usage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample variance and std of monthly minutes, messages, GB and revenue per tariff and month."""
    bills = _bills(spark, tables_dir).withColumn("gb", F.col("mb_used") / 1024.0)
    aggs = [F.count(F.lit(1)).cast("long").alias("users")]
    for c in ("minutes", "messages", "gb", "revenue"):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}_mean"), F.var_samp(x).alias(f"{c}_var"), F.stddev_samp(x).alias(f"{c}_std")]
    return bills.groupBy("tariff", "month").agg(*aggs)


def mobile_tariff_revenue_t_test(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pooled t-test of monthly revenue: smart against ultra."""
    bills = _bills(spark, tables_dir)
    return t_test(bills, "revenue", F.col("tariff") == "smart", F.col("tariff") == "ultra", alpha=alpha)


def mobile_city_revenue_t_test(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pooled t-test of monthly revenue: the city with most subscribers against all other rows."""
    subs = read_table(spark, tables_dir, "subscribers", ["city"])
    top = (subs.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("city").asc_nulls_last()).limit(1).select("city"))
    city = top.scalar()
    bills = _bills(spark, tables_dir)
    in_a = F.col("city") == city
    res = t_test(bills, "revenue", in_a, ~F.coalesce(in_a, F.lit(False)), alpha=alpha)
    return res.select(city.alias("city"), *res.columns)


def mobile_revenue_normal_fit(spark: SparkSession, tables_dir: str, x: float = 1950.0) -> DataFrame:
    """Normal fit of monthly revenue per tariff and the chance a bill stays at or below ``x``."""
    res = normal_fit_cdf(_bills(spark, tables_dir), "revenue", x, by=["tariff"])
    return res.select("tariff", F.col("n").cast("long"), "mean", "std", "p_at_or_below")


def mobile_usage_zero_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of zero-length calls and zero-megabyte sessions per month."""
    calls = read_table(spark, tables_dir, "calls", ["call_date", "duration"]).select(
        F.lit("calls").alias("source"), month_start(F.col("call_date")).alias("month"), F.col("duration").alias("v"))
    net = read_table(spark, tables_dir, "internet", ["session_date", "mb_used"]).select(
        F.lit("internet").alias("source"), month_start(F.col("session_date")).alias("month"), F.col("mb_used").alias("v"))
    rows = calls.unionByName(net)
    return rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).cast("long").alias("records"), F.count_if(F.col("v") == 0).cast("long").alias("zeros")).withColumn(
        "zero_share", F.col("zeros") / F.col("records").cast("double"))


def mobile_usage_by_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly minutes, messages and GB per tariff and month, with total minutes."""
    usage = _usage(spark, tables_dir)
    return usage.groupBy("tariff", "month").agg(
        F.count(F.lit(1)).cast("long").alias("users"), F.avg(F.col("minutes").cast("double")).alias("mean_minutes"),
        F.avg(F.col("messages").cast("double")).alias("mean_messages"),
        F.avg(F.col("mb_used") / 1024.0).alias("mean_gb"), F.sum("minutes").cast("long").alias("total_minutes"))


def mobile_churned_usage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage records dated outside the subscriber's active period, or from unknown subscribers."""
    recs = (read_table(spark, tables_dir, "calls", ["user_id", "call_date"]).select(
                F.lit("calls").alias("source"), "user_id", F.col("call_date").alias("d"))
            .unionByName(read_table(spark, tables_dir, "messages", ["user_id", "message_date"]).select(
                F.lit("messages").alias("source"), "user_id", F.col("message_date").alias("d")))
            .unionByName(read_table(spark, tables_dir, "internet", ["user_id", "session_date"]).select(
                F.lit("internet").alias("source"), "user_id", F.col("session_date").alias("d"))))
    subs = read_table(spark, tables_dir, "subscribers", ["user_id", "reg_date", "churn_date"]).withColumn(
        "_known", F.lit(True))
    # Records are counted per (source, user, day) first, so a very busy subscriber joins as one row per day.
    daily = recs.groupBy("source", "user_id", "d").agg(F.count(F.lit(1)).alias("_n"))
    joined = daily.join(subs, on="user_id", how="left")
    out = (F.col("_known").isNull() | (F.col("d") < F.col("reg_date"))
           | (F.col("churn_date").isNotNull() & (F.col("d") > F.col("churn_date"))))
    return joined.where(out).groupBy("source", "user_id").agg(
        F.sum("_n").cast("long").alias("records"), F.min("d").alias("first_date"), F.max("d").alias("last_date"))


def mobile_revenue_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per tariff in 30 bins of 200 over [0, 6000]."""
    res = histogram(_bills(spark, tables_dir), "revenue", 0.0, 6000.0, 30, by=["tariff"], count_name="users")
    return res.select("tariff", F.col("bin").cast("int"), "lower", "upper", F.col("users").cast("long"))


def subscribers_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and share of each tariff and each city among subscribers (null kept as a value)."""
    return value_counts(read_table(spark, tables_dir, "subscribers", ["tariff", "city"]), ["tariff", "city"])


_TARIFF_SQL = "(VALUES ('smart', 550, 500, 50, 15360, 3, 3, 200), ('ultra', 1950, 3000, 1000, 30720, 1, 1, 150)) " \
              "t(tariff, fee, mi, si, bi, pm, ps, pg)"

MOBILE_MONTHLY_USAGE_SQL = """
WITH u AS (
  SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS month, 1 AS calls, CAST(ceil(duration) AS BIGINT) AS minutes,
         0 AS messages, 0 AS mb FROM calls WHERE duration <> 0
  UNION ALL SELECT user_id, CAST(date_trunc('month', message_date) AS DATE), 0, 0, 1, 0 FROM messages
  UNION ALL SELECT user_id, CAST(date_trunc('month', session_date) AS DATE), 0, 0, 0, CAST(ceil(mb_used) AS BIGINT)
  FROM internet WHERE mb_used <> 0),
g AS (SELECT user_id, month, sum(calls) AS calls, sum(minutes) AS minutes, sum(messages) AS messages,
             sum(mb) AS mb_used FROM u GROUP BY 1, 2)
SELECT g.user_id, g.month, s.tariff, s.city, CAST(g.calls AS BIGINT) AS calls, CAST(g.minutes AS BIGINT) AS minutes,
       CAST(g.messages AS BIGINT) AS messages, CAST(g.mb_used AS BIGINT) AS mb_used
FROM g LEFT JOIN subscribers s USING (user_id)
"""

_BILLS = f"""(SELECT u.*, round_even((fee + greatest(minutes - mi, 0) * pm + greatest(messages - si, 0) * ps
        + greatest(mb_used - bi, 0) / 1024.0 * pg) * 100, 0) / 100 AS revenue
 FROM ({MOBILE_MONTHLY_USAGE_SQL}) u LEFT JOIN {_TARIFF_SQL} USING (tariff))"""

MOBILE_CHEAPEST_TARIFF_SQL = f"""
WITH b AS (
 SELECT user_id, u.own, month, tariff,
   CAST(round_even((fee + greatest(minutes - mi, 0) * pm + greatest(messages - si, 0) * ps + greatest(mb_used - bi, 0) / 1024.0 * pg) * 100, 0)
        AS BIGINT) AS cents
 FROM (SELECT * EXCLUDE tariff, tariff AS own FROM ({MOBILE_MONTHLY_USAGE_SQL}) m) u CROSS JOIN {_TARIFF_SQL}),
c AS (SELECT user_id, any_value(own) AS tariff, count(DISTINCT month) AS months,
        sum(cents) FILTER (WHERE tariff = 'smart') AS s, sum(cents) FILTER (WHERE tariff = 'ultra') AS u FROM b GROUP BY user_id)
SELECT user_id, tariff, months, s / 100 AS smart_cost, u / 100 AS ultra_cost,
  CASE WHEN s < u THEN 'smart' WHEN u < s THEN 'ultra' ELSE tariff END AS best_tariff,
  (CASE WHEN tariff = 'smart' THEN s WHEN tariff = 'ultra' THEN u END - least(s, u)) / 100 AS saving FROM c
"""

MOBILE_OVERAGE_BILLING_SQL = f"SELECT user_id, month, tariff, revenue FROM {_BILLS} b"

MOBILE_PLAN_USAGE_STATS_SQL = f"""
SELECT tariff, month, count(*) AS users,
  avg(minutes) AS minutes_mean, var_samp(minutes) AS minutes_var, stddev_samp(minutes) AS minutes_std,
  avg(messages) AS messages_mean, var_samp(messages) AS messages_var, stddev_samp(messages) AS messages_std,
  avg(mb_used / 1024.0) AS gb_mean, var_samp(mb_used / 1024.0) AS gb_var, stddev_samp(mb_used / 1024.0) AS gb_std,
  avg(revenue) AS revenue_mean, var_samp(revenue) AS revenue_var, stddev_samp(revenue) AS revenue_std
FROM {_BILLS} b GROUP BY 1, 2
"""

MOBILE_USAGE_ZERO_PROFILE_SQL = """
SELECT 'calls' AS source, CAST(date_trunc('month', call_date) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (WHERE duration = 0) AS zeros, count(*) FILTER (WHERE duration = 0) / count(*) AS zero_share
FROM calls GROUP BY 2
UNION ALL
SELECT 'internet', CAST(date_trunc('month', session_date) AS DATE), count(*), count(*) FILTER (WHERE mb_used = 0),
       count(*) FILTER (WHERE mb_used = 0) / count(*) FROM internet GROUP BY 2
"""

MOBILE_USAGE_BY_MONTH_SERIES_SQL = f"""
SELECT tariff, month, count(*) AS users, avg(minutes) AS mean_minutes, avg(messages) AS mean_messages,
       avg(mb_used / 1024.0) AS mean_gb, sum(minutes) AS total_minutes
FROM ({MOBILE_MONTHLY_USAGE_SQL}) u GROUP BY 1, 2
"""

MOBILE_CHURNED_USAGE_CHECK_SQL = """
WITH r AS (SELECT 'calls' AS source, user_id, call_date AS d FROM calls
           UNION ALL SELECT 'messages', user_id, message_date FROM messages
           UNION ALL SELECT 'internet', user_id, session_date FROM internet)
SELECT source, r.user_id, count(*) AS records, min(d) AS first_date, max(d) AS last_date
FROM r LEFT JOIN subscribers s ON r.user_id = s.user_id
WHERE s.user_id IS NULL OR d < s.reg_date OR (s.churn_date IS NOT NULL AND d > s.churn_date)
GROUP BY 1, 2
"""

MOBILE_REVENUE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT tariff, CAST(least(floor(revenue / 200.0) + 1, 30) AS INTEGER) AS bin FROM {_BILLS} x
           WHERE revenue BETWEEN 0 AND 6000)
SELECT tariff, bin, (bin - 1) * 200.0 AS lower, bin * 200.0 AS upper, count(*) AS users FROM b GROUP BY 1, 2
"""

SUBSCRIBERS_VALUE_COUNTS_SQL = """
SELECT 'tariff' AS column_name, tariff AS value, count(*) AS rows, count(*) / (SELECT count(*) FROM subscribers) AS share
FROM subscribers GROUP BY tariff
UNION ALL
SELECT 'city', city, count(*), count(*) / (SELECT count(*) FROM subscribers) FROM subscribers GROUP BY city
"""
