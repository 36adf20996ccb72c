"""Laws of the learned jobs: split stability, standardisation, k-means fixed point, metrics, merge tree."""

import math

import numpy as np
from pyspark.sql import functions as F

from bizlens.operators.ml import classification_metrics, kmeans_segments, standardize, ward_tree
from bizlens.plans import gym


def test_split_is_stable_and_near_thirty_percent(spark, sf_small):
    a = {r.member_id: r.is_test for r in gym.gym_train_test_split(spark, sf_small).collect()}
    b = {r.member_id: r.is_test for r in gym.gym_train_test_split(spark, sf_small).repartition(7).collect()}
    assert a == b
    assert 0.2 < sum(a.values()) / len(a) < 0.4


def test_standardized_training_rows_have_zero_mean_unit_std(spark, sf_small):
    z = gym.gym_standardize(spark, sf_small)
    split = gym.gym_train_test_split(spark, sf_small).where(~F.col("is_test")).select("member_id")
    stats = z.join(split, "member_id").groupBy("feature").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).collect()
    assert len(stats) == 13
    for r in stats:
        assert abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9


def _check_kmeans_laws(rows, k):
    feats = np.array([r[1] for r in rows])
    labels = np.array([r[0] for r in rows])
    assert set(labels) == set(range(k))
    centers = np.array([feats[labels == j].mean(axis=0) for j in range(k)])
    assert list(np.argsort(centers[:, 0], kind="stable")) == list(range(k))
    d = ((feats[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    assert np.all(d[np.arange(len(labels)), labels] <= best + 1e-9)
    return centers


def test_kmeans_assignment_is_a_fixed_point(spark):
    rng = np.random.default_rng(4)
    pts = np.vstack([rng.normal(c, 0.3, size=(60, 2)) for c in ((0, 0), (3, 3), (0, 4))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    out = kmeans_segments(df, "id", ["x", "y"], k=3, seed=7)
    got = {r.id: (r.cluster, r.distance) for r in out.collect()}
    rows = [(got[i][0], pts[i]) for i in range(len(pts))]
    centers = _check_kmeans_laws(rows, 3)
    for i in range(len(pts)):
        assert math.isclose(got[i][1], float(np.linalg.norm(pts[i] - centers[got[i][0]])), rel_tol=1e-9, abs_tol=1e-12)
    again = {r.id: r.cluster for r in kmeans_segments(df, "id", ["x", "y"], k=3, seed=7).collect()}
    assert again == {i: got[i][0] for i in got}


def test_gym_segments_follow_the_laws(spark, sf_small):
    seg = {r.member_id: r.cluster for r in gym.gym_kmeans_segments(spark, sf_small).collect()}
    z = gym._segment_features(spark, sf_small).collect()
    rows = [(seg[r.member_id], [r[c] for c in gym.FEATURES]) for r in z]
    _check_kmeans_laws(rows, 5)


def test_classification_metrics_hand_case(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "y int, p int")
    r = classification_metrics(df, "y", "p").first()
    assert (r.tp, r.fp, r.tn, r.fn, r.test_rows) == (1, 1, 2, 1, 5)
    assert (r.accuracy, r.precision, r.recall) == (0.6, 0.5, 0.5)
    none = classification_metrics(df.where(F.col("p") == 0), "y", "p").first()
    assert none.precision is None


def test_ward_tree_merges_everything_once(spark, sf_small):
    tree = gym.gym_hierarchical_segments(spark, sf_small, leaves=16).orderBy("step").collect()
    n_leaves = len(tree) + 1
    assert tree[-1].size == 200
    seen = set()
    for r in tree:
        assert r.left not in seen and r.right not in seen
        seen.update((r.left, r.right))
    assert all(a.distance <= b.distance + 1e-9 for a, b in zip(tree, tree[1:]))
    assert max(seen) < n_leaves + len(tree) - 1


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = standardize(df, ["a", "b"], constant_value=None).collect()
    assert [(r.a, r.b) for r in got] == [(-1.0, None), (1.0, None)]


def test_seeded_split_and_cluster_profile(spark):
    from bizlens.operators.ml import cluster_profile, seeded_split_flag
    df = spark.range(20000).withColumn("t", seeded_split_flag(F.col("id"), 0.3, seed=9))
    share = df.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.28 < share < 0.32
    again = spark.range(20000).repartition(3).withColumn("t", seeded_split_flag(F.col("id"), 0.3, seed=9))
    assert df.exceptAll(again).count() == 0
    rows = spark.createDataFrame([(0, 1.0, 1), (0, 3.0, 0), (1, 5.0, 1)], "c int, x double, y int")
    got = {r.c: (r.size, r.x_mean, r.y_mean) for r in cluster_profile(rows, "c", ["x"], "y").collect()}
    assert got == {0: (2, 2.0, 0.5), 1: (1, 5.0, 1.0)}


def test_operator_clusters_follow_the_laws(spark, sf_small):
    from bizlens.operators.ml import fit_standardizer, standardized
    from bizlens.plans import call_centre
    seg = {r.operator_id: r.cluster for r in call_centre.call_agent_clusters(spark, sf_small).collect()}
    feats = call_centre.call_agent_features(spark, sf_small)
    stats = fit_standardizer(feats, call_centre.FEATURES)
    z = feats.select("operator_id", *[standardized(c, stats, 0.0).alias(c) for c in call_centre.FEATURES]).collect()
    rows = [(seg[r.operator_id], [r[c] for c in call_centre.FEATURES]) for r in z]
    _check_kmeans_laws(rows, 4)
