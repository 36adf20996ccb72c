"""Results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from bizlens.operators import cohorts
from bizlens.operators.windows import exact_quantiles
from bizlens.plans import feed, mobile
from bizlens.sources.tables import read_table

from tests.oracle import _paired


def _same(a, b):
    rows = lambda df: [r for _, r in _paired([tuple(x) for x in df.collect()], 17)]
    assert rows(a) == rows(b)


def test_rollups_and_funnel_ignore_partitioning(spark, odd_dir):
    log = read_table(spark, odd_dir, "feed_log")
    shuffled = log.repartition(11, F.col("user_id"))
    _same(feed.visits_rollup(log), feed.visits_rollup(shuffled))
    _same(feed.engagement_rollup(log), feed.engagement_rollup(shuffled))
    _same(feed.event_funnel(log), feed.event_funnel(log.repartition(3)))
    _same(feed.duplicate_report(log, "event_id"), feed.duplicate_report(shuffled, "event_id"))


def test_cohorts_quantiles_and_billing_ignore_partitioning(spark, odd_dir):
    visits = read_table(spark, odd_dir, "visits")
    _same(cohorts.cohort_retention(visits, "uid", "start_ts"),
          cohorts.cohort_retention(visits.repartition(9, "uid"), "uid", "start_ts"))
    orders = read_table(spark, odd_dir, "purchases").distinct()
    _same(cohorts.cohort_ltv(orders, "uid", "buy_ts", "revenue"),
          cohorts.cohort_ltv(orders.repartition(5), "uid", "buy_ts", "revenue"))
    _same(exact_quantiles(orders, "revenue", [0.1, 0.5, 0.99]),
          exact_quantiles(orders.repartition(13), "revenue", [0.1, 0.5, 0.99]))
    subs = read_table(spark, odd_dir, "subscribers")
    args = [read_table(spark, odd_dir, t) for t in ("calls", "messages", "internet")]
    _same(mobile.monthly_usage(subs, *args), mobile.monthly_usage(subs, *[a.repartition(6) for a in args]))
