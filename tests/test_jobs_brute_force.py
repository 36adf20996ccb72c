"""Jobs whose results SQL cannot state (tail probabilities, learned models) against plain Python
computations over the same small tables."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bizlens.plans import call_centre, gym, mobile
from bizlens.sources.tables import read_table

from tests.conftest import data_root


def _betacf(a, b, x):
    tiny, qab, qap, qam = 1e-300, a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a, b, x):
    if x <= 0 or x >= 1:
        return 0.0 if x <= 0 else 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def _t_test(a, b):
    na, nb = len(a), len(b)
    ma, mb = sum(a) / na, sum(b) / nb
    va = sum((x - ma) ** 2 for x in a) / (na - 1)
    vb = sum((x - mb) ** 2 for x in b) / (nb - 1)
    dof = na + nb - 2
    t = (ma - mb) / math.sqrt(((na - 1) * va + (nb - 1) * vb) / dof * (1 / na + 1 / nb))
    return na, nb, ma, mb, t, _betainc(dof / 2, 0.5, dof / (dof + t * t))


def _mw(a, b):
    values = sorted(a + b)
    ranks, i = {}, 0
    while i < len(values):
        j = i
        while j < len(values) and values[j] == values[i]:
            j += 1
        ranks[values[i]] = (i + 1 + j) / 2.0
        i = j
    na, nb = len(a), len(b)
    n = na + nb
    counts = defaultdict(int)
    for v in values:
        counts[v] += 1
    u = sum(ranks[x] for x in a) - na * (na + 1) / 2
    ties = sum(c ** 3 - c for c in counts.values())
    z = (abs(u - na * nb / 2) - 0.5) / math.sqrt(na * nb / 12.0 * (n + 1 - ties / (n * (n - 1))))
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def _close(a, b, rel=1e-9):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def _orders_and_visitors(spark, d):
    orders = [r.asDict() for r in read_table(spark, d, "ab_orders").collect()]
    visitors = defaultdict(int)
    for r in read_table(spark, d, "ab_visitors").collect():
        visitors[r["group"]] += r.visitors
    return orders, visitors


def _abnormal(orders):
    per = defaultdict(set)
    bad = set()
    for o in orders:
        per[(o["visitor_id"], o["group"])].add(o["transaction_id"])
        if o["revenue"] > 28000:
            bad.add(o["visitor_id"])
    return bad | {v for (v, _), tx in per.items() if len(tx) > 4}


def test_mobile_t_tests_and_normal_fit(spark, sf_small):
    bills = mobile._bills(spark, sf_small).collect()
    smart = [r.revenue for r in bills if r.tariff == "smart"]
    ultra = [r.revenue for r in bills if r.tariff == "ultra"]
    r = mobile.mobile_tariff_revenue_t_test(spark, sf_small).first()
    want = _t_test(smart, ultra)
    assert (r.n_a, r.n_b) == want[:2] and _close(r.statistic, want[4]) and _close(r.p_value, want[5], 1e-7)
    subs = read_table(spark, sf_small, "subscribers").collect()
    counts = defaultdict(int)
    for s in subs:
        counts[s.city] += 1
    city = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    r = mobile.mobile_city_revenue_t_test(spark, sf_small).first()
    want = _t_test([b.revenue for b in bills if b.city == city], [b.revenue for b in bills if b.city != city])
    assert r.city == city and _close(r.statistic, want[4]) and _close(r.p_value, want[5], 1e-7)
    fit = {f.tariff: f for f in mobile.mobile_revenue_normal_fit(spark, sf_small).collect()}
    for name, xs in (("smart", smart), ("ultra", ultra)):
        m = sum(xs) / len(xs)
        s = math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))
        want_p = 0.5 * math.erfc(-(1950 - m) / (s * math.sqrt(2))) if s > 0 else None
        assert _close(fit[name].p_at_or_below, want_p)


def test_call_share_tests(spark, sf_small):
    clean = call_centre._clean(spark, sf_small).collect()
    scores = {r.operator_id: r.score for r in call_centre.call_penalty_score(spark, sf_small).collect()}
    flags = defaultdict(lambda: {"int_a": False, "int_b": False, "dir_a": False, "dir_b": False})
    for r in clean:
        f = flags[r.operator_id]
        f["int_a"] |= r.internal is False
        f["int_b"] |= r.internal is True
        f["dir_a"] |= r.direction == "in"
        f["dir_b"] |= r.direction == "out"
    got = {(r.dimension, r.score): r for r in call_centre.call_share_tests(spark, sf_small).collect()}
    assert len(got) == 10
    for dim, a, b in (("internal", "int_a", "int_b"), ("direction", "dir_a", "dir_b")):
        na = sum(1 for f in flags.values() if f[a])
        nb = sum(1 for f in flags.values() if f[b])
        for s in range(5):
            xa = sum(1 for o, f in flags.items() if f[a] and scores[o] == s)
            xb = sum(1 for o, f in flags.items() if f[b] and scores[o] == s)
            r = got[(dim, s)]
            assert (r.x_a, r.n_a, r.x_b, r.n_b) == (xa, na, xb, nb)
            p = (xa + xb) / (na + nb)
            if 0 < p < 1:
                z = (xa / na - xb / nb) / math.sqrt(p * (1 - p) * (1 / na + 1 / nb))
                assert _close(r.z, z) and _close(r.p_value, math.erfc(abs(z) / math.sqrt(2)))
            else:
                assert r.z is None and r.p_value is None


def test_cluster_profiles_follow_the_assignment(spark, sf_small):
    seg = {r.operator_id: r.cluster for r in call_centre.call_agent_clusters(spark, sf_small).collect()}
    feats = {r.operator_id: r for r in call_centre.call_agent_features(spark, sf_small).collect()}
    prof = {r.cluster: r for r in call_centre.call_cluster_profile(spark, sf_small).collect()}
    assert set(prof) == set(range(4)) and sum(p.operators for p in prof.values()) == len(seg)
    for c, p in prof.items():
        members = [feats[o] for o, k in seg.items() if k == c]
        assert p.operators == len(members)
        assert _close(p.mean_calls, sum(m.mean_calls for m in members) / len(members))
    gseg = {r.member_id: r.cluster for r in gym.gym_kmeans_segments(spark, sf_small).collect()}
    members = {r.member_id: r for r in read_table(spark, sf_small, "gym_members").collect()}
    gprof = {r.cluster: r for r in gym.gym_cluster_profile(spark, sf_small).collect()}
    for c, p in gprof.items():
        ms = [members[m] for m, k in gseg.items() if k == c]
        assert p.members == len(ms) and _close(p.churn_rate, sum(m.churn for m in ms) / len(ms))
        assert _close(p.age_mean, sum(m.age for m in ms) / len(ms))


@pytest.mark.skipif(not os.path.isdir(os.path.join(data_root(), "sf0.1")), reason="needs the sf0.1 tables")
def test_churn_models_meet_the_quality_bar_and_metrics_match_predictions(spark):
    d = os.path.join(data_root(), "sf0.1")
    labels = {r.member_id: r.churn for r in read_table(spark, d, "gym_members").collect()}
    metrics = {r.model: r for r in gym.gym_classification_metrics(spark, d).collect()}
    for model, job in (("logistic", gym.gym_churn_logistic), ("forest", gym.gym_churn_forest)):
        preds = job(spark, d).collect()
        assert len(preds) >= 1000 and all(0.0 <= p.probability <= 1.0 for p in preds)
        tp = sum(1 for p in preds if p.prediction == 1 and labels[p.member_id] == 1)
        fn = sum(1 for p in preds if p.prediction == 0 and labels[p.member_id] == 1)
        acc = sum(1 for p in preds if p.prediction == labels[p.member_id]) / len(preds)
        assert acc >= 0.80 and tp / (tp + fn) >= 0.5
        m = metrics[model]
        assert (m.test_rows, m.tp, m.fn) == (len(preds), tp, fn) and _close(m.accuracy, acc)
