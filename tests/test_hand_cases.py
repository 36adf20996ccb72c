"""Small hand-computed cases for the business rules."""

import datetime as dt

from bizlens.operators import cohorts
from bizlens.plans.call_centre import penalty_score
from bizlens.plans.mobile import monthly_usage, overage_billing, tariff_table


def test_monthly_usage_bills_rounded_up_minutes(spark):
    subs = spark.createDataFrame([(1, "smart", "Omsk")], "user_id long, tariff string, city string")
    calls = spark.createDataFrame([(1, dt.date(2025, 3, 2), 0.0), (1, dt.date(2025, 3, 3), 0.1),
                                   (1, dt.date(2025, 3, 9), 1.2)], "user_id long, call_date date, duration double")
    msgs = spark.createDataFrame([], "user_id long, message_date date")
    net = spark.createDataFrame([(1, dt.date(2025, 4, 1), 0.0)], "user_id long, session_date date, mb_used double")
    rows = monthly_usage(subs, calls, msgs, net).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.month, r.calls, r.minutes, r.messages, r.mb_used) == (dt.date(2025, 3, 1), 2, 3, 0, 0)


def test_overage_billing_cases(spark):
    usage = spark.createDataFrame([(1, dt.date(2025, 1, 1), "smart", "x", 510, 55, 15872),
                                   (2, dt.date(2025, 1, 1), "smart", "x", 500, 50, 15360),
                                   (3, dt.date(2025, 1, 1), "ultra", "x", 3001, 0, 30720 + 512)],
                                  "user_id long, month date, tariff string, city string, minutes long, messages long, mb_used long")
    got = {r.user_id: r.revenue for r in overage_billing(usage, tariff_table(spark)).collect()}
    assert got == {1: 695.0, 2: 550.0, 3: 1950.0 + 1 + 75.0}


def test_cohort_retention_hand_case(spark):
    rows = [(1, dt.datetime(2025, 1, 3)), (2, dt.datetime(2025, 1, 20)), (1, dt.datetime(2025, 3, 1)),
            (1, dt.datetime(2025, 3, 2))]
    df = spark.createDataFrame(rows, "uid long, ts timestamp_ntz")
    got = {r.age: (r.users, r.cohort_size, r.retention) for r in cohorts.cohort_retention(df, "uid", "ts").collect()}
    assert got == {0: (2, 2, 1.0), 2: (1, 2, 0.5)}


def test_time_to_first_purchase_votes_once_per_buyer(spark):
    visits = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 0)), (1, dt.datetime(2025, 1, 5)),
                                    (2, dt.datetime(2025, 2, 1, 10))], "uid long, start_ts timestamp_ntz")
    orders = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 5, 59)), (1, dt.datetime(2025, 1, 9)),
                                    (2, dt.datetime(2025, 2, 1, 8, 30)), (3, dt.datetime(2025, 2, 1))],
                                   "uid long, buy_ts timestamp_ntz")
    got = {r.cohort: (r.buyers, r.median_hours) for r in
           cohorts.time_to_first_purchase(visits, orders, "uid", "start_ts", "buy_ts").collect()}
    assert got == {dt.date(2025, 1, 1): (1, 5.0), dt.date(2025, 2, 1): (1, -1.0), None: (2, 2.0)}


def test_time_to_first_purchase_by_age_votes_once_per_month(spark):
    visits = spark.createDataFrame([(1, dt.datetime(2025, 1, 1)), (1, dt.datetime(2025, 3, 5)), (1, dt.datetime(2025, 3, 6)),
                                    (2, dt.datetime(2025, 1, 2))], "uid long, start_ts timestamp_ntz")
    orders = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 5, 59)), (2, dt.datetime(2025, 1, 2, 8)), (3, dt.datetime(2025, 2, 1))],
                                   "uid long, buy_ts timestamp_ntz")
    got = {(r.cohort, r.age): (r.buyers, r.median_hours) for r in
           cohorts.time_to_first_purchase_by_age(visits, orders, "uid", "start_ts", "buy_ts").collect()}
    assert got == {(dt.date(2025, 1, 1), 0): (2, 6.5), (dt.date(2025, 1, 1), 2): (1, 5.0)}


def test_penalty_score_hand_case(spark):
    kpis = spark.createDataFrame([(1, 1.5, 0.12, 0.35, None), (2, None, None, None, 3)],
                                 "operator_id long, cpu double, mtc double, wps double, outgoing_calls long")
    got = {r.operator_id: (r.mtc_point, r.wps_point, r.outgoing_point, r.cpu_point, r.score)
           for r in penalty_score(kpis).collect()}
    assert got == {1: (False, True, False, True, 2), 2: (False, False, True, False, 1)}


def test_ltv_by_source_counts_an_order_once_per_source(spark, tmp_path):
    from bizlens.plans import ticket
    d = tmp_path / "tables"
    d.mkdir()
    spark.createDataFrame([("desktop", dt.datetime(2025, 6, 1, 0, 5), 1, dt.datetime(2025, 6, 1), 7)] * 3,
                          "device string, end_ts timestamp_ntz, source_id int, start_ts timestamp_ntz, uid long"
                          ).write.parquet(str(d / "visits.parquet"))
    spark.createDataFrame([(dt.datetime(2025, 6, 2), 10.0, 7)], "buy_ts timestamp_ntz, revenue double, uid long"
                          ).write.parquet(str(d / "purchases.parquet"))
    r = ticket.ticket_ltv_by_source(spark, str(d)).first()
    assert (r.source_id, r.buyers, r.revenue, r.ltv) == (1, 1, 10.0, 10.0)


def test_mean_active_users(spark):
    active = spark.createDataFrame([("day", dt.date(2025, 1, 1), 3), ("day", dt.date(2025, 1, 2), 4),
                                    ("week", dt.date(2024, 12, 30), 6)], "grain string, period_start date, active_users long")
    got = {r.grain: (r.periods, r.mean_active_users) for r in cohorts.mean_active_users(active).collect()}
    assert got == {"day": (2, 3.5), "week": (1, 6.0)}


def test_call_log_cleaning_report_counts(spark):
    from bizlens.plans.call_centre import CALL_LOG_SCHEMA, clean_call_log, cleaning_report
    row = (1, "2025-08-02 00:00:00+03:00", "in", False, 5, False, 2, 10, 20)
    rows = [row, row, (1, "2025-08-02 00:00:00+03:00", "in", None, 5, False, 2, 10, 20),
            (1, "2025-08-03 00:00:00+03:00", "out", True, 6, False, 1, 90000, 90001),
            (2, "2025-08-03 00:00:00+03:00", "out", True, None, True, 1, 0, 5)]
    raw = spark.createDataFrame(rows, CALL_LOG_SCHEMA)
    got = [(r.rule, r.removed, r.rows_left) for r in cleaning_report(raw).orderBy("step").collect()]
    assert got == [("incomplete", 2, 3), ("repeated", 1, 2), ("over_a_day", 1, 1)]
    assert clean_call_log(raw).count() == 1
