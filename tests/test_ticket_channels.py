"""Hand-computed cases for ticket-site trends per ad source and device."""

import datetime as dt

import pytest

from bizlens.plans import gym, ticket

JAN, FEB, MAR = (dt.date(2026, m, 1) for m in (1, 2, 3))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Two visitors, one with sessions from two sources; one session and one order are repeated rows."""
    folder = str(tmp_path_factory.mktemp("shop"))
    at = lambda month, day, second=0: dt.datetime(2026, month, day, 12, 0, second)
    visits = [("desktop", at(1, 5, 30), 1, at(1, 5), 7), ("desktop", at(1, 5, 30), 1, at(1, 5), 7),
              (" Touch", at(2, 3, 10), 2, at(2, 3), 7), ("touch", at(1, 9, 50), 1, at(1, 9), 8)]
    purchases = [(at(1, 6), 10.0, 7), (at(1, 6), 10.0, 7), (at(3, 1), 5.0, 7), (at(1, 9), 2.0, 8), (at(1, 9), 99.0, 9)]
    costs = [(1, JAN, 4.0, 1), (1, dt.date(2026, 1, 8), 2.0, 1), (2, FEB, 3.0, 1)]
    for name, rows, schema in (
            ("visits", visits, "device string, end_ts timestamp_ntz, source_id int, start_ts timestamp_ntz, uid long"),
            ("purchases", purchases, "buy_ts timestamp_ntz, revenue double, uid long"),
            ("ad_costs", costs, "source_id int, dt date, costs double, campaign_id long")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_source_trends(spark, shop):
    assert rows(ticket.ticket_source_trends(spark, shop)) == {
        (1, JAN, 40.0, 2, 12.0), (1, MAR, None, 1, 5.0),
        (2, JAN, None, 1, 10.0), (2, FEB, 10.0, 0, 0.0), (2, MAR, None, 1, 5.0)}


def test_return_per_source_and_month(spark, shop):
    assert rows(ticket.ticket_source_romi_by_month(spark, shop)) == {
        (1, JAN, 2, 12.0, 6.0, 2.0), (1, MAR, 1, 5.0, 0.0, None),
        (2, JAN, 1, 10.0, 0.0, None), (2, FEB, 0, 0.0, 3.0, 0.0), (2, MAR, 1, 5.0, 0.0, None)}


def test_device_retention_uses_the_first_device(spark, shop):
    assert rows(ticket.ticket_device_retention(spark, shop)) == {
        ("desktop", JAN, 0, 1, 1, 1.0), ("desktop", JAN, 1, 1, 1, 1.0), ("touch", JAN, 0, 1, 1, 1.0)}


def test_standardised_features_need_no_join(spark, sf_small):
    plan = gym.gym_standardize(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
