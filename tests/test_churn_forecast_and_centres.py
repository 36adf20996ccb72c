"""Stored churn model with reasons, and how far expensive city centres reach."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.plans import gym, listings


def _exact_fit(x, y):
    """Newton's method on log-loss plus half the squared coefficients, intercept free."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_forecast_is_the_exact_minimum_and_ignores_labels(spark, sf_small):
    members = gym._members(spark, sf_small)
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/model"
    gym.fit_churn_model(members, path)
    rows = members.toPandas()
    train = rows[rows.member_id % 10 >= 3]
    mean, std = train[gym.FEATURES].mean(), train[gym.FEATURES].std(ddof=0)
    scale = lambda r: ((r[gym.FEATURES] - mean) / std.where(std > 0, 1)).to_numpy("float64")
    w = _exact_fit(scale(train), train.churn.to_numpy("float64"))
    effects = scale(rows) * w[:-1]
    want = dict(zip(rows.member_id, zip(1 / (1 + np.exp(-effects.sum(1) - w[-1])), effects)))
    got = gym.forecast_churn(members.withColumn("churn", 1 - F.col("churn")), path).collect()
    assert len(got) == len(rows)
    for r in got:
        p, e = want[r.member_id]
        assert abs(r.probability - p) < 0.01
        assert abs(r.reason_effect - e.max()) < 0.05 and e[gym.FEATURES.index(r.reason)] > e.max() - 0.1
    few = gym.forecast_churn(members.where(F.col("member_id") == got[0].member_id), path).collect()
    assert few == [got[0]]


def test_a_missing_value_counts_as_average(spark, sf_small):
    members = gym._members(spark, sf_small)
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/model"
    gym.fit_churn_model(members, path)
    empty = members.limit(1).select("member_id", *[F.lit(None).cast("double").alias(f) for f in gym.FEATURES])
    r = gym.forecast_churn(empty, path).first()
    assert 0 < r.probability < 1 and r.reason is None and r.reason_effect is None


def test_centre_ends_where_prices_fall_most(spark):
    day = dt.date(1995, 1, 1)
    rows = [("a", 0.0, 9000.0), ("a", 1400.0, 8000.0), ("a", 2500.0, 8000.0), ("a", 6000.0, 3000.0),  # 2,500 m rounds to 2 km
            ("b", 0.0, 2000.0), ("b", 1000.0, 3000.0),  # dearer outside: no centre
            ("c", 0.0, 5000.0), ("c", 1000.0, 4000.0), ("c", 2000.0, 3000.0),  # equal falls: the nearer one
            ("d", 500.0, 4000.0), ("d", None, 9000.0), (None, 0.0, 9000.0), ("d", 0.0, 99000.0)]  # left out but for the first
    data = spark.createDataFrame([(*r, 10.0, day) for r in rows], "locality string, distance double, price double, area double, listed date")
    got = {r.locality: tuple(r)[1:] for r in listings.city_centres(data).collect()}
    assert got["a"] == (2, 4, 7000.0, 3, pytest.approx(25000 / 3), pytest.approx(25000 / 21000 - 1))
    assert got["b"] == (None, 2, 2500.0, None, None, None)
    assert got["c"] == (0, 3, 4000.0, 1, 5000.0, 0.25)
    assert got["d"] == (None, 1, 4000.0, None, None, None) and len(got) == 4
