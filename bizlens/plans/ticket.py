"""Ticket-site product analytics: sessions (``visits``), orders (``purchases``)
and daily ad spend (``ad_costs``).

Conventions shared by the jobs: exact repeated rows count once; device labels
are trimmed and lower-cased; a month is its first day and ages are calendar
months apart; session lengths are true elapsed seconds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.numeric import money_sum, safe_ratio
from bizlens.functions.timefn import elapsed_seconds, month_start
from bizlens.operators import cohorts
from bizlens.operators.cleaning import normalize_text
from bizlens.operators.stats import box_stats, density_curve, histogram, mean_interval
from bizlens.operators.profile import case_variant_report
from bizlens.operators.windows import attach_latest
from bizlens.session import job_dir
from bizlens.sources.loads import load_exports, read_export, read_loaded
from bizlens.sources.sinks import overwrite_table
from bizlens.sources.tables import read_table, read_with_schema, table_path

VISITS_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()), T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("source_id", T.IntegerType()), T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("uid", T.LongType())])


def clean_sessions(visits: DataFrame) -> DataFrame:
    """Normalise device labels, then drop exact repeats (so spelling variants of one session merge)."""
    return visits.withColumn("device", normalize_text(F.col("device"))).distinct()


def _sessions(spark, tables_dir) -> DataFrame:
    return clean_sessions(read_table(spark, tables_dir, "visits"))


def _orders(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "purchases").distinct()


def _costs(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "ad_costs").distinct()


def ticket_visits_clean(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Publish clean sessions.

    Reads ``visits`` with a declared schema, normalises device text, drops
    exact repeats and sends sessions that end before they start to a
    quarantine table.  The clean table gets ``duration_s`` (true elapsed
    seconds) and ``start_date``.  The clean rows are written to ``output_path``
    (replacing an earlier run; a fresh folder under the cluster's shared folder
    when not given) and read back, which also cuts the lineage.
    """
    raw = read_with_schema(spark, table_path(tables_dir, "visits"), VISITS_SCHEMA)
    sessions = clean_sessions(raw)
    valid = F.coalesce(F.col("end_ts") >= F.col("start_ts"), F.lit(False))
    clean = sessions.where(valid).select(
        "uid", "device", "source_id", "start_ts", "end_ts",
        elapsed_seconds(F.col("start_ts"), F.col("end_ts")).cast("long").alias("duration_s"),
        F.to_date("start_ts").alias("start_date"))
    base = job_dir(spark, "ticket_visits_clean")
    overwrite_table(sessions.where(~valid), quarantine_path or f"{base}/quarantine")
    output_path = output_path or f"{base}/clean"
    overwrite_table(clean, output_path)
    return spark.read.parquet(output_path)


def ticket_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly (ISO, Monday) and monthly distinct active users, one row per period with a session."""
    visits = read_table(spark, tables_dir, "visits", ["uid", "start_ts"])
    return cohorts.active_users(visits, "uid", "start_ts")


def ticket_sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, distinct users and sessions per user for every day with sessions."""
    return cohorts.sessions_per_user(_sessions(spark, tables_dir), "uid", "start_ts")


def ticket_session_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All modal session lengths (seconds) with how often each occurs, plus the mean length."""
    return cohorts.session_length_modes(_sessions(spark, tables_dir), "start_ts", "end_ts")


def ticket_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-visit month's users active in each later month."""
    visits = read_table(spark, tables_dir, "visits", ["uid", "start_ts"])
    return cohorts.cohort_retention(visits, "uid", "start_ts")


def ticket_device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention by the device of each visitor's first session, to compare desktop and touch cohorts."""
    visits = read_table(spark, tables_dir, "visits", ["uid", "start_ts", "device"])
    return cohorts.cohort_retention(visits.withColumn("device", normalize_text(F.col("device"))), "uid", "start_ts", "device")


def ticket_time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median hours from first visit to first purchase per first-visit month, plus an overall row."""
    visits = read_table(spark, tables_dir, "visits", ["uid", "start_ts"])
    orders = read_table(spark, tables_dir, "purchases", ["uid", "buy_ts"])
    return cohorts.time_to_first_purchase(visits, orders, "uid", "start_ts", "buy_ts").select(
        "cohort", F.col("buyers").cast("long"), "median_hours")


def ticket_first_purchase_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median hours from first visit to first purchase per first-visit month and month in which the buyers came back."""
    visits = read_table(spark, tables_dir, "visits", ["uid", "start_ts"])
    orders = read_table(spark, tables_dir, "purchases", ["uid", "buy_ts"])
    return cohorts.time_to_first_purchase_by_age(visits, orders, "uid", "start_ts", "buy_ts").select(
        "cohort", F.col("age").cast("int"), F.col("buyers").cast("long"), "median_hours")


def ticket_cohort_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and distinct buyers per first-order month and order month."""
    per = cohorts.cohort_orders(_orders(spark, tables_dir), "uid", "buy_ts")
    return per.select("cohort", "order_month", "age", F.col("orders").cast("long"),
                      F.col("buyers").cast("long"), F.col("cohort_size").cast("long"))


def ticket_cohort_revenue_per_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per buyer and per order for each first-order cohort and month."""
    per = cohorts.cohort_orders(_orders(spark, tables_dir), "uid", "buy_ts", "revenue")
    return per.select("cohort", "order_month", F.col("revenue").cast("double"), F.col("orders").cast("long"),
                      F.col("buyers").cast("long"),
                      safe_ratio(F.col("revenue"), F.col("buyers")).alias("revenue_per_buyer"),
                      safe_ratio(F.col("revenue"), F.col("orders")).alias("revenue_per_order"))


def ticket_cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value per first-order cohort and age, with its running total (margin 1)."""
    return cohorts.cohort_ltv(_orders(spark, tables_dir), "uid", "buy_ts", "revenue")


def ticket_marketing_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad spend per (source, month), per source (month null) and in total (both null)."""
    costs = _costs(spark, tables_dir)
    return (costs.withColumn("month", month_start(F.col("dt")))
            .rollup("source_id", "month").agg(F.sum("costs").cast("double").alias("costs")))


def ticket_overall_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue over total ad spend (1.0 is break-even), in one aggregation over both tables."""
    rev = _orders(spark, tables_dir).select(F.col("revenue").cast("double").alias("revenue"),
                                            F.lit(None).cast("double").alias("costs"))
    spend = _costs(spark, tables_dir).select(F.lit(None).cast("double").alias("revenue"),
                                             F.col("costs").cast("double").alias("costs"))
    tot = rev.unionByName(spend).agg(F.sum("revenue").alias("revenue"), F.sum("costs").alias("costs"))
    return tot.withColumn("romi", F.when(F.col("costs") != 0, F.col("revenue") / F.col("costs")))


def ticket_cac_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's total spend over the distinct buyers who ever had a session from it."""
    visits = read_table(spark, tables_dir, "visits", ["uid", "source_id"])
    pairs = cohorts.buyer_sources(visits, _orders(spark, tables_dir), "uid", "source_id")
    buyers = pairs.groupBy(F.col("_s").alias("source_id")).agg(F.count(F.lit(1)).alias("buyers"))
    spend = _costs(spark, tables_dir).groupBy("source_id").agg(F.sum("costs").alias("costs"))
    return spend.join(buyers, on="source_id").select(
        "source_id", F.col("costs").cast("double"), F.col("buyers").cast("long"),
        safe_ratio(F.col("costs"), F.col("buyers")).alias("cac"))


def _cac_by_cohort(spark, tables_dir) -> DataFrame:
    return cohorts.cac_by_cohort(_orders(spark, tables_dir), _costs(spark, tables_dir), "uid", "buy_ts",
                                 "dt", "costs")


def ticket_cac_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """That month's spend over the buyers whose first order falls in it (2 decimals, halves to even)."""
    return _cac_by_cohort(spark, tables_dir)


def ticket_cohort_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative return on marketing per cohort and age, and the cohort's payback age."""
    return cohorts.cohort_romi(ticket_cohort_ltv(spark, tables_dir), _cac_by_cohort(spark, tables_dir))


def ticket_mean_romi_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cumulative ROMI per age over the cohorts observed at that age."""
    romi = ticket_cohort_romi(spark, tables_dir)
    return romi.groupBy("age").agg(F.count("romi").alias("cohorts"), F.avg("romi").alias("mean_romi"))


def ticket_ltv_by_source(spark: SparkSession, tables_dir: str, fanout: bool = False) -> DataFrame:
    """Revenue per buyer for every ad source its buyers ever came from.

    An order counts once per source of its buyer, however many sessions came
    from that source: sessions reduce to distinct (buyer, source) pairs and
    orders to revenue per buyer before the join.  ``fanout=True`` instead
    repeats each order once per session of the buyer from that source (what a
    plain join of sessions to orders on the user gives).
    """
    visits = read_table(spark, tables_dir, "visits", ["uid", "source_id"])
    orders = _orders(spark, tables_dir)
    per_user = orders.groupBy(F.col("uid").alias("_u")).agg(F.sum("revenue").alias("_rev"))
    pairs = visits.select(F.col("uid").alias("_u"), F.col("source_id").alias("_s"))
    if fanout:
        pairs = pairs.groupBy("_u", "_s").agg(F.count(F.lit(1)).alias("_k"))
        joined = pairs.join(per_user, on="_u", how="inner").withColumn("_rev", F.col("_rev") * F.col("_k"))
        return joined.groupBy(F.col("_s").alias("source_id")).agg(
            F.count(F.lit(1)).cast("long").alias("buyers"), F.sum("_rev").cast("double").alias("revenue")).withColumn(
            "ltv", safe_ratio(F.col("revenue"), F.col("buyers")))
    pairs = pairs.distinct()
    joined = pairs.join(per_user, on="_u", how="inner")
    return joined.groupBy(F.col("_s").alias("source_id")).agg(
        F.count(F.lit(1)).cast("long").alias("buyers"), F.sum("_rev").cast("double").alias("revenue")).withColumn(
        "ltv", safe_ratio(F.col("revenue"), F.col("buyers")))


def _segment_trends(spark: SparkSession, tables_dir: str, segment: str) -> DataFrame:
    sessions = _sessions(spark, tables_dir)
    orders = _orders(spark, tables_dir)
    lengths = sessions.groupBy(segment, month_start(F.col("start_ts")).alias("month")).agg(
        F.avg(elapsed_seconds(F.col("start_ts"), F.col("end_ts"))).alias("mean_session_seconds"))
    visitors = sessions.select("uid", segment).distinct()
    buys = orders.groupBy("uid", month_start(F.col("buy_ts")).alias("month")).agg(F.sum("revenue").alias("_rev"))
    buyer_side = visitors.join(buys, on="uid", how="inner").groupBy(segment, "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_rev").alias("revenue"))
    both = lengths.join(buyer_side, on=[segment, "month"], how="full_outer")
    return both.select(segment, "month", "mean_session_seconds",
                       F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
                       F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"))


def ticket_segment_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and month: mean session seconds, buyers that month who ever used the device, their revenue."""
    return _segment_trends(spark, tables_dir, "device")


def ticket_source_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same per ad source and month, to see which channels bring engaged visitors and buyers over time."""
    return _segment_trends(spark, tables_dir, "source_id")


def ticket_session_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per device in 60 one-minute bins of length over [0, 3600] seconds."""
    s = _sessions(spark, tables_dir).select("device", elapsed_seconds(F.col("start_ts"), F.col("end_ts")).alias("len"))
    return histogram(s, "len", 0.0, 3600.0, 60, by=["device"], count_name="sessions").select(
        "device", F.col("bin").cast("int"), "lower", "upper", F.col("sessions").cast("long"))


def ticket_session_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 session length per device and month (relative rank error ~1/accuracy)."""
    s = _sessions(spark, tables_dir).select(
        "device", month_start(F.col("start_ts")).alias("month"),
        elapsed_seconds(F.col("start_ts"), F.col("end_ts")).alias("len"))
    agg = s.groupBy("device", "month").agg(
        F.count(F.lit(1)).alias("sessions"), F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("device", "month", F.col("sessions").cast("long"),
                      F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                      F.col("q")[2].cast("long").alias("p99"))


def ticket_revenue_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of order revenue per month."""
    orders = _orders(spark, tables_dir).withColumn("month", month_start(F.col("buy_ts")))
    out = box_stats(orders, "revenue", by=["month"])
    return out.select("month", F.col("rows").cast("long").alias("orders"), "q1", "median", "q3",
                      "lower_fence", "upper_fence", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long"))


def ticket_revenue_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of order revenue at 0, 1, ..., 200 with Scott's bandwidth."""
    return density_curve(_orders(spark, tables_dir), "revenue", 0, 200)


def visits_device_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device labels that collapse once case and surrounding spaces are ignored."""
    return case_variant_report(read_table(spark, tables_dir, "visits", ["device"]), "device")


def session_length_mean_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean session length per month with a 95% normal band (distinct raw rows)."""
    visits = read_table(spark, tables_dir, "visits").distinct()
    s = visits.select(month_start(F.col("start_ts")).alias("month"),
                      elapsed_seconds(F.col("start_ts"), F.col("end_ts")).cast("double").alias("len"))
    out = mean_interval(s, "len", by=["month"])
    return out.select("month", F.col("n").cast("long"), "mean", "se", "lower", "upper")


# DuckDB statements over the raw tables that state what the jobs above return.
_S = "(SELECT DISTINCT lower(trim(device)) AS device, end_ts, source_id, start_ts, uid FROM visits)"
_P = "(SELECT DISTINCT * FROM purchases)"
_C = "(SELECT DISTINCT * FROM ad_costs)"
_LEN = "CAST(trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0) AS BIGINT)"
_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

TICKET_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT uid, CAST(start_ts AS DATE) AS d FROM visits)
SELECT 'day' AS grain, d AS period_start, count(DISTINCT uid) AS active_users FROM d GROUP BY 2
UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), count(DISTINCT uid) FROM d GROUP BY 2
UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(DISTINCT uid) FROM d GROUP BY 2
"""

TICKET_SESSIONS_PER_USER_SQL = f"""
SELECT CAST(start_ts AS DATE) AS day, count(*) AS sessions, count(DISTINCT uid) AS users,
       count(*) / count(DISTINCT uid) AS sessions_per_user
FROM {_S} s GROUP BY 1
"""

TICKET_SESSION_LENGTH_SQL = f"""
WITH l AS (SELECT {_LEN} AS len FROM {_S} s),
c AS (SELECT len, count(*) AS n FROM l GROUP BY len)
SELECT len AS mode_seconds, n AS mode_sessions, (SELECT avg(len) FROM l) AS mean_seconds
FROM c WHERE n = (SELECT max(n) FROM c)
"""

TICKET_COHORT_RETENTION_SQL = f"""
WITH um AS (SELECT DISTINCT uid, {_MONTH.format('start_ts')} AS m FROM visits),
c AS (SELECT uid, m, min(m) OVER (PARTITION BY uid) AS cohort FROM um),
a AS (SELECT cohort, CAST((year(m) - year(cohort)) * 12 + month(m) - month(cohort) AS INTEGER) AS age,
             count(*) AS users FROM c GROUP BY 1, 2)
SELECT cohort, age, users, max(CASE WHEN age = 0 THEN users END) OVER (PARTITION BY cohort) AS cohort_size,
       users / max(CASE WHEN age = 0 THEN users END) OVER (PARTITION BY cohort) AS retention
FROM a
"""

TICKET_TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH fv AS (SELECT uid, min(start_ts) AS fv FROM visits GROUP BY uid),
fo AS (SELECT uid, min(buy_ts) AS fo FROM purchases GROUP BY uid),
b AS (SELECT {_MONTH.format('fv')} AS cohort,
             trunc((epoch_us(fo) - epoch_us(fv)) / 3600000000.0) AS h FROM fv JOIN fo USING (uid))
SELECT cohort, count(*) AS buyers, median(h) AS median_hours FROM b GROUP BY cohort
UNION ALL SELECT NULL, count(*), median(h) FROM b
"""

_COHORT_BASE = f"""
WITH p AS (SELECT uid, {_MONTH.format('buy_ts')} AS m, revenue FROM {_P} x),
um AS (SELECT uid, m, count(*) AS n, sum(revenue) AS rev FROM p GROUP BY uid, m),
c AS (SELECT *, min(m) OVER (PARTITION BY uid) AS cohort FROM um),
g AS (SELECT cohort, m AS order_month,
             CAST((year(m) - year(cohort)) * 12 + month(m) - month(cohort) AS INTEGER) AS age,
             sum(n) AS orders, count(*) AS buyers, sum(rev) AS revenue FROM c GROUP BY 1, 2, 3),
s AS (SELECT *, max(CASE WHEN age = 0 THEN buyers END) OVER (PARTITION BY cohort) AS cohort_size FROM g)
"""

TICKET_COHORT_ORDERS_SQL = _COHORT_BASE + """
SELECT cohort, order_month, age, orders, buyers, cohort_size FROM s
"""

TICKET_COHORT_REVENUE_PER_BUYER_SQL = _COHORT_BASE + """
SELECT cohort, order_month, revenue, orders, buyers, revenue / buyers AS revenue_per_buyer,
       revenue / orders AS revenue_per_order FROM s
"""

TICKET_COHORT_LTV_SQL = _COHORT_BASE + """
SELECT cohort, age, cohort_size, revenue, revenue / cohort_size AS ltv,
       sum(revenue / cohort_size) OVER (PARTITION BY cohort ORDER BY age ROWS UNBOUNDED PRECEDING) AS cum_ltv
FROM s
"""

TICKET_MARKETING_SPEND_SQL = f"""
SELECT source_id, {_MONTH.format('dt')} AS month, sum(costs) AS costs FROM {_C} c
GROUP BY ROLLUP (source_id, {_MONTH.format('dt')})
"""

TICKET_OVERALL_ROMI_SQL = f"""
SELECT r.revenue, c.costs, CASE WHEN c.costs <> 0 THEN r.revenue / c.costs END AS romi
FROM (SELECT sum(revenue) AS revenue FROM {_P} p) r, (SELECT sum(costs) AS costs FROM {_C} c) c
"""

TICKET_CAC_BY_SOURCE_SQL = f"""
WITH b AS (SELECT DISTINCT v.uid, v.source_id FROM visits v WHERE v.uid IN (SELECT uid FROM purchases)),
n AS (SELECT source_id, count(*) AS buyers FROM b GROUP BY 1),
s AS (SELECT source_id, sum(costs) AS costs FROM {_C} c GROUP BY 1)
SELECT source_id, costs, buyers, costs / buyers AS cac FROM s JOIN n USING (source_id)
"""

_CAC = f"""
cac AS (
  SELECT month, costs, new_buyers, round_even(costs / new_buyers * 100, 0) / 100 AS cac
  FROM (SELECT {_MONTH.format('dt')} AS month, CAST(sum(CAST(costs AS DECIMAL(38, 10))) AS DOUBLE) AS costs
        FROM {_C} c GROUP BY 1) s
  JOIN (SELECT {_MONTH.format('f')} AS month, count(*) AS new_buyers
        FROM (SELECT uid, min(buy_ts) AS f FROM {_P} p GROUP BY uid) x GROUP BY 1) n USING (month))
"""

TICKET_CAC_BY_COHORT_SQL = "WITH " + _CAC + "SELECT * FROM cac"

_ROMI = _COHORT_BASE + ", " + _CAC + """,
l AS (SELECT cohort, age, sum(revenue / cohort_size) OVER (PARTITION BY cohort ORDER BY age
      ROWS UNBOUNDED PRECEDING) AS cum_ltv FROM s),
r AS (SELECT l.cohort, l.age, l.cum_ltv, cac.cac, CASE WHEN cac.cac <> 0 THEN l.cum_ltv / cac.cac END AS romi
      FROM l JOIN cac ON l.cohort = cac.month)
"""

TICKET_COHORT_ROMI_SQL = _ROMI + """
SELECT *, CAST(min(CASE WHEN romi >= 1 THEN age END) OVER (PARTITION BY cohort) AS INTEGER) AS payback_age FROM r
"""

TICKET_MEAN_ROMI_CURVE_SQL = _ROMI + """
SELECT age, count(romi) AS cohorts, avg(romi) AS mean_romi FROM r GROUP BY age
"""

TICKET_LTV_BY_SOURCE_SQL = f"""
WITH u AS (SELECT uid, sum(revenue) AS rev FROM {_P} p GROUP BY uid),
s AS (SELECT DISTINCT uid, source_id FROM visits)
SELECT source_id, count(*) AS buyers, sum(rev) AS revenue, sum(rev) / count(*) AS ltv
FROM s JOIN u USING (uid) GROUP BY source_id
"""

TICKET_SEGMENT_TRENDS_SQL = f"""
WITH s AS {_S},
l AS (SELECT device, {_MONTH.format('start_ts')} AS month, avg({_LEN}) AS mean_session_seconds FROM s GROUP BY 1, 2),
d AS (SELECT DISTINCT uid, device FROM s),
b AS (SELECT uid, {_MONTH.format('buy_ts')} AS month, sum(revenue) AS rev FROM {_P} p GROUP BY 1, 2),
bs AS (SELECT device, month, count(*) AS buyers, sum(rev) AS revenue FROM d JOIN b USING (uid) GROUP BY 1, 2)
SELECT coalesce(l.device, bs.device) AS device, coalesce(l.month, bs.month) AS month, l.mean_session_seconds,
       coalesce(bs.buyers, 0) AS buyers, coalesce(bs.revenue, 0.0) AS revenue
FROM l FULL OUTER JOIN bs ON l.device = bs.device AND l.month = bs.month
"""

TICKET_SESSION_HISTOGRAM_SQL = f"""
WITH l AS (SELECT device, {_LEN} AS len FROM {_S} s),
b AS (SELECT device, CAST(least(floor(len / 60.0) + 1, 60) AS INTEGER) AS bin FROM l WHERE len BETWEEN 0 AND 3600)
SELECT device, bin, (bin - 1) * 60.0 AS lower, bin * 60.0 AS upper, count(*) AS sessions FROM b GROUP BY 1, 2
"""

TICKET_REVENUE_BOX_STATS_SQL = f"""
WITH p AS (SELECT {_MONTH.format('buy_ts')} AS month, revenue FROM {_P} x),
q AS (SELECT month, count(*) AS orders, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
             quantile_cont(revenue, 0.75) AS q3 FROM p GROUP BY month),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.month, f.orders, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(CASE WHEN revenue BETWEEN lower_fence AND upper_fence THEN revenue END) AS lower_whisker,
       max(CASE WHEN revenue BETWEEN lower_fence AND upper_fence THEN revenue END) AS upper_whisker,
       count(*) FILTER (WHERE revenue < lower_fence OR revenue > upper_fence) AS outliers
FROM f JOIN p USING (month)
GROUP BY ALL
"""

TICKET_REVENUE_DENSITY_SQL = f"""
WITH p AS (SELECT revenue AS x FROM {_P} q),
h AS (SELECT stddev_samp(x) * pow(count(*), -0.2) AS h, count(*) AS n FROM p),
g AS (SELECT CAST(range AS DOUBLE) AS g FROM range(0, 201))
SELECT g.g AS x, sum(exp(-pow((g.g - p.x) / h.h, 2) / 2)) / (h.h * sqrt(2 * pi()) * h.n) AS density
FROM g, p, h GROUP BY g.g, h.h, h.n
"""

VISITS_DEVICE_CASE_VARIANTS_SQL = """
WITH r AS (SELECT device, count(*) AS n FROM visits WHERE device IS NOT NULL GROUP BY device)
SELECT lower(trim(device)) AS normalised, count(*) AS variants, sum(n) AS rows,
       list_sort(list(device)) AS raw_values
FROM r GROUP BY 1
"""

SESSION_LENGTH_MEAN_INTERVAL_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM visits),
l AS (SELECT {_MONTH.format('start_ts')} AS month, CAST({_LEN} AS DOUBLE) AS len FROM v)
SELECT month, count(*) AS n, avg(len) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(len) / sqrt(count(*)) END AS se,
       avg(len) - 1.96 * CASE WHEN count(*) >= 2 THEN stddev_samp(len) / sqrt(count(*)) END AS lower,
       avg(len) + 1.96 * CASE WHEN count(*) >= 2 THEN stddev_samp(len) / sqrt(count(*)) END AS upper
FROM l GROUP BY month
"""

EXPORT_SCHEMA = T.StructType([
    T.StructField("Device", T.StringType()), T.StructField("End Ts", T.TimestampNTZType()),
    T.StructField("Source Id", T.IntegerType()), T.StructField("Start Ts", T.TimestampNTZType()),
    T.StructField("Uid", T.LongType())])


def visits_csv_load(spark: SparkSession, exports: Iterable[tuple[str, str]], table_path: str) -> DataFrame:
    """Append CSV exports of sessions, given as ``(name, path)``, to a stored table, each once; returns all its rows."""
    load_exports(spark, exports, table_path, lambda path: read_export(spark, path, EXPORT_SCHEMA))
    return read_loaded(spark, table_path, VISITS_SCHEMA)


def credited_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every order with the ad source and start of its buyer's last session before it; both null without one.

    Orders are logged to the minute, so a session precedes an order if its minute is not later.  Sessions are first reduced
    to the last one in each minute, of equal ones that with the smallest source, so that a visitor with very many of
    them sends at most one row per minute; visitors who never buy are left out early.
    """
    minute = F.expr("start_ts - make_dt_interval(0, 0, 0, extract(SECOND FROM start_ts))")
    last = F.max(F.struct("start_ts", (-F.col("source_id")).alias("source")))
    buyers = sessions.join(orders.select("uid").distinct(), "uid", "left_semi")
    minutes = buyers.groupBy("uid", minute.alias("minute")).agg(last.alias("last"))
    credited = attach_latest(orders, minutes, "uid", "buy_ts", "minute", "session")
    return credited.select(*orders.columns, (-F.col("session.last.source")).cast("int").alias("source_id"),
                           F.col("session.last.start_ts").alias("session_start"))


def ticket_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order credited to the ad source of the buyer's last session before it, so that channels add up to the total."""
    sessions = read_table(spark, tables_dir, "visits", ["uid", "source_id", "start_ts"])
    orders = _orders(spark, tables_dir).select("uid", "buy_ts", "revenue")
    return credited_orders(orders, sessions)


TICKET_ORDER_ATTRIBUTION_SQL = """
SELECT o.uid, o.buy_ts, o.revenue, s.source_id, s.start_ts AS session_start
FROM (SELECT DISTINCT * FROM purchases) o LEFT JOIN LATERAL (
  SELECT source_id, start_ts FROM visits v
  WHERE v.uid = o.uid AND date_trunc('minute', v.start_ts) <= o.buy_ts
  ORDER BY start_ts DESC, source_id LIMIT 1) s ON true
"""


TICKET_VISITS_CLEAN_SQL = f"""
SELECT uid, device, source_id, start_ts, end_ts, {_LEN} AS duration_s, CAST(start_ts AS DATE) AS start_date
FROM {_S} s WHERE end_ts >= start_ts
"""


def ticket_romi_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on marketing per ad source: revenue of the buyers who came from it over its spend.

    A buyer's orders count once for every source the buyer had a session from
    (as in ``ticket_ltv_by_source``); spend is the source's total over all
    campaigns and days.  One row per source with both spend and buyers.
    """
    ltv = ticket_ltv_by_source(spark, tables_dir)
    spend = _costs(spark, tables_dir).groupBy("source_id").agg(money_sum(F.col("costs")).alias("costs"))
    return ltv.join(spend, on="source_id", how="inner").select(
        "source_id", "buyers", "revenue", "costs",
        F.when(F.col("costs") != 0, F.col("revenue") / F.col("costs")).alias("romi"))


def ticket_source_romi_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on marketing per ad source and month, to follow each channel over time.

    An order counts in its own month, once for every source its buyer ever had
    a session from.  Months with only spend or only orders are kept.
    """
    sources = read_table(spark, tables_dir, "visits", ["uid", "source_id"]).distinct()
    buys = _orders(spark, tables_dir).groupBy("uid", month_start(F.col("buy_ts")).alias("month")).agg(
        F.sum("revenue").alias("revenue"))
    earned = sources.join(buys, "uid").groupBy("source_id", "month").agg(
        F.count(F.lit(1)).alias("buyers"), money_sum(F.col("revenue")).alias("revenue"))
    spent = _costs(spark, tables_dir).groupBy("source_id", month_start(F.col("dt")).alias("month")).agg(
        money_sum(F.col("costs")).alias("costs"))
    # Stacked and added up rather than joined: one row per key whichever side has it.
    both = earned.unionByName(spent, allowMissingColumns=True).groupBy("source_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
          for c, kind in (("buyers", "long"), ("revenue", "double"), ("costs", "double"))])
    return both.withColumn("romi", safe_ratio(F.col("revenue"), F.col("costs")))


TICKET_ROMI_BY_SOURCE_SQL = f"""
WITH u AS (SELECT uid, sum(revenue) AS rev FROM {_P} p GROUP BY uid),
s AS (SELECT DISTINCT uid, source_id FROM visits),
l AS (SELECT source_id, count(*) AS buyers, sum(rev) AS revenue FROM s JOIN u USING (uid) GROUP BY source_id),
c AS (SELECT source_id, CAST(sum(CAST(costs AS DECIMAL(38, 10))) AS DOUBLE) AS costs FROM {_C} x GROUP BY source_id)
SELECT source_id, buyers, revenue, costs, CASE WHEN costs <> 0 THEN revenue / costs END AS romi
FROM l JOIN c USING (source_id)
"""


def ticket_mean_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily, weekly and monthly active users over the periods with activity (not truncated)."""
    return cohorts.mean_active_users(ticket_active_users(spark, tables_dir))


TICKET_MEAN_ACTIVE_USERS_SQL = f"""
SELECT grain, count(*) AS periods, avg(active_users) AS mean_active_users FROM ({TICKET_ACTIVE_USERS_SQL}) a GROUP BY grain
"""
