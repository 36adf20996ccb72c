"""Results that must not depend on how rows are laid out, and single cases that once went wrong."""

import pytest
from pyspark.sql import functions as F

from bizlens.operators import ml, stats, text
from bizlens.plans import feed
from bizlens.plans.gym import FEATURES
from bizlens.sources.sinks import overwrite_table, replace_partitions
from bizlens.sources.tables import read_table
from bizlens.streaming.feed_rollups import default_checkpoint


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_models_depend_on_rows_and_seed_only(spark, sf_small):
    members = read_table(spark, sf_small, "gym_members")
    other = members.repartition(13, "age")
    scaled = [ml.standardize(m, FEATURES[:3]) for m in (members, other)]
    first, second = (ml.kmeans_segments(m.select("member_id", *[F.round(f, 9).alias(f) for f in FEATURES[:3]]), "member_id", FEATURES[:3], 4, 1) for m in scaled)
    assert rows(first) == rows(second) and first.select("cluster").distinct().count() == 4
    forests = [ml.forest_churn(m, members, "member_id", FEATURES, "churn", 1, num_trees=5) for m in (members, other)]
    assert rows(forests[0]) == rows(forests[1])


def test_panels_scan_only_their_time_range(spark, sf_small):
    for panel in (feed.feed_topic_history, feed.feed_source_share, feed.feed_engagement_funnel):
        plan = panel(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan


def test_t_test_with_a_sample_of_one(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("b", 2.0), ("b", 3.0)], "g string, v double")
    row = stats.t_test(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    # Pooled variance 2 / 2 = 1, so t = (5 - 2) / sqrt(1 + 1/3).
    assert row.statistic == pytest.approx(3 / (4 / 3) ** 0.5)


def test_words_keep_a_dotted_capital_i(spark):
    found = spark.createDataFrame([("İzmir, Ev",)], "t string").select(text.words("t")).first()[0]
    assert len(found) == 2 and found[1] == "ev"


def test_failed_replacement_keeps_the_staged_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    old = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "v int, p string")
    overwrite_table(old, path, ["p"])
    replace_partitions(spark, old.where("v = 1"), path, "p", ["x"])
    assert {r.v for r in spark.read.parquet(path).collect()} == {1, 3}
    from bizlens.sources import sinks
    monkeypatch.setattr(sinks, "path_exists", lambda *a: True)
    (tmp_path / "file").write_text("no folder")
    with pytest.raises(RuntimeError, match="staging"):
        replace_partitions(spark, old, str(tmp_path / "file"), "p", ["x", "y"])
    assert [p for p in tmp_path.iterdir() if ".staging-" in p.name]


def test_each_stream_table_has_its_own_checkpoint():
    assert default_checkpoint("/t/a/") != default_checkpoint("/t/b")
