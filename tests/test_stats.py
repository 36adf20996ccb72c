import math
import random

import numpy as np
from pyspark.sql import functions as F

from bizlens.operators.stats import (
    box_stats, correlation_matrix, density_curve, histogram, linear_trend, mann_whitney, proportion_z_test, t_test,
)
from bizlens.operators.windows import cumulative_before, global_rank


def _mw_textbook(a, b):
    """Textbook Mann-Whitney with mid-ranks, tie-corrected variance and continuity correction."""
    values = sorted(a + b)
    ranks = {}
    i = 0
    while i < len(values):
        j = i
        while j < len(values) and values[j] == values[i]:
            j += 1
        ranks[values[i]] = (i + 1 + j) / 2.0
        i = j
    na, nb = len(a), len(b)
    n = na + nb
    u = sum(ranks[x] for x in a) - na * (na + 1) / 2
    ties = sum(c ** 3 - c for c in (values.count(v) for v in set(values)))
    var = na * nb / 12.0 * (n + 1 - ties / (n * (n - 1)))
    z = (abs(u - na * nb / 2) - 0.5) / math.sqrt(var)
    return u, var, z, min(1.0, math.erfc(z / math.sqrt(2)))


def test_t_test_hand_case(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3)] + [("b", float(x)) for x in (4, 5, 6)],
                               "g string, v double")
    r = t_test(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert (r.n_a, r.n_b) == (3, 3)
    assert abs(r.statistic - (-3.6742)) < 1e-4 and abs(r.p_value - 0.0213) < 1e-4 and r.reject


def test_t_test_drops_nulls_and_handles_constant_samples(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", None), ("b", 1.0), ("b", 1.0)], "g string, v double")
    r = t_test(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert (r.n_a, r.n_b) == (2, 2) and r.statistic is None and r.p_value is None


def test_proportion_z_hand_case(spark):
    df = spark.createDataFrame([(60, 100, 40, 100)], "x_a long, n_a long, x_b long, n_b long")
    r = proportion_z_test(df).first()
    assert abs(r.z - 2.8284) < 1e-4 and abs(r.p_value - 0.0047) < 1e-4 and r.reject


def test_mann_whitney_hand_case(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 0.0), ("a", 1.0), ("b", 0.0), ("b", 2.0), ("b", 3.0)],
                               "g string, v double")
    r = mann_whitney(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert r.u_statistic == 2.0
    assert abs(r.z - 0.9275) < 1e-4 and abs(r.p_value - 0.3537) < 1e-4


def test_mann_whitney_matches_textbook_formula_on_tied_random_samples(spark):
    rng = random.Random(3)
    a = [float(rng.randint(0, 30)) for _ in range(400)]
    b = [float(rng.randint(2, 33)) for _ in range(350)]
    rows = [("a", x) for x in a] + [("b", x) for x in b]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    r = mann_whitney(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    u, _, z, p = _mw_textbook(a, b)
    assert math.isclose(r.u_statistic, u, rel_tol=1e-12)
    assert math.isclose(r.z, z, rel_tol=1e-9) and math.isclose(r.p_value, p, rel_tol=1e-9)
    swapped = mann_whitney(df, "v", F.col("g") == "b", F.col("g") == "a").first()
    assert swapped.u_statistic + r.u_statistic == len(a) * len(b)


def test_weighted_observations_equal_expanded_ones(spark):
    weighted = spark.createDataFrame([("a", 0.0, 7), ("a", 1.0, 2), ("b", 0.0, 5), ("b", 3.0, 1), ("b", 1.0, 2)],
                                     "g string, v double, w long")
    expanded = weighted.select("g", "v", F.explode(F.sequence(F.lit(1), F.col("w"))).alias("_"))
    a = mann_whitney(weighted, "v", F.col("g") == "a", F.col("g") == "b", weight=F.col("w")).first()
    b = mann_whitney(expanded, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert a == b


def test_cumulative_before_matches_brute_force(spark):
    rng = random.Random(5)
    vals = sorted(rng.sample(range(-5000, 5000), 700))
    rows = [(v, rng.randint(1, 9)) for v in vals]
    df = spark.createDataFrame(rows, "v long, w long").repartition(7)
    got = {r.v: r.w_before for r in cumulative_before(df, "v", ["w"]).collect()}
    running = 0
    for v, w in rows:
        assert got[v] == running
        running += w
    desc = {r.v: r.w_before for r in cumulative_before(df, "v", ["w"], descending=True).collect()}
    total = sum(w for _, w in rows)
    for v, w in rows:
        assert desc[v] == total - got[v] - w


def test_global_rank_is_sql_rank_with_nulls_last(spark):
    vals = [3.0, 1.0, 3.0, None, 2.0, 5.0, None, 1.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r.id: r.rank for r in global_rank(df, "v", "rank").collect()}
    known = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        want = len(known) + 1 if v is None else 1 + sum(1 for x in known if x > v)
        assert got[i] == want


def test_histogram_box_stats_and_density_against_numpy(spark):
    rng = np.random.default_rng(1)
    xs = np.round(rng.gamma(2.0, 30.0, 500), 1)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double").repartition(4)
    h = {r.bin: r["count"] for r in histogram(df, "x", 0.0, 300.0, 10).collect()}
    counts, _ = np.histogram(xs[(xs >= 0) & (xs <= 300)], bins=10, range=(0, 300))
    assert [h.get(i + 1, 0) for i in range(10)] == list(counts)
    b = box_stats(df, "x").first()
    q1, med, q3 = np.percentile(xs, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = xs[(xs >= lo) & (xs <= hi)]
    assert math.isclose(b.q1, q1) and math.isclose(b.median, med) and math.isclose(b.q3, q3)
    assert b.lower_whisker == inside.min() and b.upper_whisker == inside.max()
    assert b.outliers == int(((xs < lo) | (xs > hi)).sum())
    dens = {r.x: r.density for r in density_curve(df, "x", 0, 200).collect()}
    h_bw = xs.std(ddof=1) * len(xs) ** -0.2
    for g in (0, 50, 120, 200):
        want = np.mean(np.exp(-((g - xs) / h_bw) ** 2 / 2)) / (h_bw * math.sqrt(2 * math.pi))
        assert math.isclose(dens[float(g)], want, rel_tol=1e-9)


def test_correlation_and_trend_against_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(x, y)], "x double, y double, c double")
    m = {(r.col_a, r.col_b): r for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert len(m) == 9
    assert math.isclose(m[("x", "y")].r, np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    assert m[("x", "y")].r == m[("y", "x")].r and m[("x", "x")].r == 1.0
    assert m[("x", "c")].r is None and m[("c", "c")].r is None
    t = linear_trend(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(t.slope, slope, rel_tol=1e-9) and math.isclose(t.intercept, intercept, rel_tol=1e-9)
    flat = linear_trend(df, "c", "y").first()
    assert flat.slope is None and flat.r2 is None


def test_exact_quantiles_keep_null_groups_and_match_numpy(spark):
    from bizlens.operators.windows import exact_quantiles
    rng = np.random.default_rng(8)
    rows = [(None if i % 7 == 0 else f"g{i % 3}", float(v)) for i, v in enumerate(rng.integers(0, 50, 600))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.q for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], by=["g"]).collect()}
    for g in {r[0] for r in rows}:
        xs = np.array([v for k, v in rows if k == g])
        assert np.allclose(got[g], np.percentile(xs, [0, 25, 50, 90, 100]))


def test_mann_whitney_one_sided_alternatives(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (5, 6, 7, 8, 9)] + [("b", float(x)) for x in (1, 2, 3, 4, 6)],
                               "g string, v double")
    two = mann_whitney(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    greater = mann_whitney(df, "v", F.col("g") == "a", F.col("g") == "b", alternative="greater").first()
    less = mann_whitney(df, "v", F.col("g") == "a", F.col("g") == "b", alternative="less").first()
    assert math.isclose(greater.p_value * 2, two.p_value, rel_tol=1e-9)
    assert greater.p_value < 0.05 < less.p_value


def test_global_ranks_of_several_columns_match_single_ranks(spark):
    from bizlens.operators.windows import global_ranks
    rows = [(i, float(i % 7) if i % 5 else None, float((i * 3) % 11)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, a double, b double").repartition(4)
    many = {r.id: (r.a_rank, r.b_rank) for r in global_ranks(df, ["a", "b"]).collect()}
    one_a = {r.id: r.rank for r in global_rank(df, "a", "rank").collect()}
    one_b = {r.id: r.rank for r in global_rank(df, "b", "rank").collect()}
    assert many == {i: (one_a[i], one_b[i]) for i in one_a}
