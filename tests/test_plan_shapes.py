"""Physical plans: no row-at-a-time Python, filters reach the Parquet scan, pruned reads."""

from bizlens.plans import feed, ticket


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_plans_have_no_python_and_no_cartesian_product(spark, sf_small):
    for df in (feed.feed_visits_rollup(spark, sf_small), feed.feed_engagement_rollup(spark, sf_small),
               ticket.ticket_cohort_retention(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_range_scan_pushes_ts_filter_and_prunes_columns(spark, sf_small):
    log = feed._log(spark, sf_small)
    part = feed.range_scan(log, "2026-02-05 18:00:00", "2026-02-05 19:00:00")
    plan = _plan(feed.visits_rollup(part))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<event_id:bigint,age_segment:string,item_topic:string,source_topic:string,ts:bigint>" in plan


import pytest

from bizlens.plans import call_centre, feed, gym

WRITING_OR_LEARNING = {"call_log_clean", "ticket_visits_clean", "feed_log_ingest", "feed_rollup_refresh",
                       "gym_churn_logistic", "gym_churn_forest", "gym_classification_metrics", "gym_kmeans_segments",
                       "gym_hierarchical_segments", "gym_cluster_profile", "call_agent_clusters",
                       "call_cluster_profile", "gym_correlation_matrix", "ticket_revenue_density"}


@pytest.mark.parametrize("job,most", [ (call_centre.call_duration_box_stats, 20),
                                      (ticket.ticket_revenue_box_stats, 20), (gym.gym_describe_numeric, 20)])
def test_jobs_with_exact_quantiles_shuffle_little(spark, sf_small, job, most):
    plan = _plan(job(spark, sf_small))
    assert sum("Exchange" in line and "Reused" not in line for line in plan.splitlines()) < most
