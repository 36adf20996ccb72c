import datetime as dt

from pyspark.sql import functions as F

from bizlens.functions.timefn import elapsed, parse_timestamp, spark_pattern
from bizlens.operators import relational as R
from bizlens.operators.funnels import funnel_group_tests, ordered_funnel
from bizlens.plans.listings import distance_profile, listing_features


def test_projection_and_filter_helpers(spark):
    df = spark.createDataFrame([(1, 0, 0, "a"), (2, 0, None, "b"), (3, 5, 0, None)], "id int, x int, y int, t string")
    assert R.select_columns(df, span=("x", "y")).columns == ["x", "y"]
    assert R.select_columns(df, drop=["t"]).columns == ["id", "x", "y"]
    assert R.rename_columns(df, {"t": "text"}).columns[-1] == "text"
    assert R.normalize_column_names(df.toDF(" Id", "X  Val", "y", "T")).columns == ["id", "x_val", "y", "t"]
    assert [r.id for r in R.drop_all_zero(df, ["x", "y"]).collect()] == [2, 3]
    assert R.filter_in(df, {"t": []}).count() == 0
    assert [r.id for r in R.filter_in(df, {"t": ["a", "b"]}).collect()] == [1, 2]
    assert [r.id for r in R.filter_range(df, "id", 1, 3, closed="neither").collect()] == [2]
    assert [r.id for r in df.where(R.not_equal("t", "a")).collect()] == [2, 3]
    assert R.cast_columns(spark.createDataFrame([("1",), ("x",)], "s string"), {"s": "int"}).collect()[1].s is None


def test_join_family_null_rules(spark):
    a = spark.createDataFrame([(1, "x"), (None, "n")], "k int, va string")
    b = spark.createDataFrame([(1, "y"), (None, "m")], "k int, vb string")
    assert R.join_keys(a, b, "k").count() == 1
    assert R.join_keys(a, b, "k", null_safe=True).count() == 2
    assert R.join_lookup(a, b, "k").count() == 2
    assert [r.va for r in R.anti_join(a, b.where(F.col("k").isNotNull()), "k").collect()] == ["n"]
    assert R.semi_join(a, b, "k").count() == 1


def test_as_of_totals_and_running_distinct(spark):
    facts = spark.createDataFrame([("A", dt.date(2025, 8, 1), 2.0), ("A", dt.date(2025, 8, 3), 3.0)],
                                  "g string, d date, v double")
    spine = spark.createDataFrame([("A", dt.date(2025, 8, 2)), ("A", dt.date(2025, 8, 3))], "g string, d date")
    got = {r.d: r.v for r in R.aggregate_as_of(spine, facts, ["g"], "d", ["v"]).collect()}
    assert got == {dt.date(2025, 8, 2): 2.0, dt.date(2025, 8, 3): 5.0}
    ev = spark.createDataFrame([("A", 1, 10), ("A", 1, 11), ("A", 2, 10), ("A", 3, 12)], "g string, d int, u int")
    got = {r.d: r.n for r in R.running_distinct(ev, ["g"], "d", "u", "n").collect()}
    assert got == {1: 2, 2: 2, 3: 3}


def test_top_k_per_measure_and_unions(spark):
    df = spark.createDataFrame([("p1", 5.0, 1.0), ("p2", 3.0, 9.0), ("p3", 3.0, 2.0)], "item string, na double, eu double")
    got = [(r.measure, r.rank, r.item) for r in R.top_k_per_measure(df, "item", ["na", "eu"], 2).orderBy("measure", "rank").collect()]
    assert got == [("eu", 1, "p2"), ("eu", 2, "p3"), ("na", 1, "p1"), ("na", 2, "p2")]
    u = R.union_distinct([df, df.select("item", "na")])
    assert u.count() == 6 and R.union_all([df, df]).count() == 6


def test_group_agg_and_baseline(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 3.0), (None, 7.0)], "k string, v double")
    got = {r.k: (r.v_count, r.v_sum) for r in R.group_agg(df, ["k"], {"v": ["count", "sum"]}).collect()}
    assert got == {"a": (1, 1.0), "b": (1, 3.0)}
    base = {r.k: r.baseline for r in R.compare_to_baseline(df.where(F.col("k").isNotNull()), "k", "v", "groups").collect()}
    assert base["a"] == 2.0


def test_time_helpers(spark):
    assert spark_pattern("%Y-%m-%dT%H:%M:%S") == "yyyy-MM-dd'T'HH:mm:ss"
    df = spark.createDataFrame([("2018-03-01T10:20:30",), ("junk",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"), "%Y-%m-%dT%H:%M:%S")).collect()]
    assert got == [dt.datetime(2018, 3, 1, 10, 20, 30), None]
    t = spark.createDataFrame([(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = t.select(elapsed(F.col("a"), F.col("b")), elapsed(F.col("a"), F.col("b"), wrap_days=True)).first()
    assert tuple(r) == (90000, 3600)


def test_ordered_funnel_and_group_tests(spark):
    rows = [("A", 1, "show", 1), ("A", 1, "click", 2), ("A", 1, "view", 3), ("A", 2, "click", 1), ("A", 2, "show", 2),
            ("B", 3, "show", 1), ("B", 3, "view", 2), ("B", 3, "click", 3)]
    df = spark.createDataFrame(rows, "grp string, u int, e string, t int")
    f = ordered_funnel(df, ["u"], "e", "t", ["show", "click", "view"], by=["grp"])
    got = {(r.grp, r.step): r.entities for r in f.collect()}
    assert got == {("A", 1): 2, ("A", 2): 1, ("A", 3): 1, ("B", 1): 1, ("B", 2): 1, ("B", 3): 0}
    tests = {r.step: r for r in funnel_group_tests(f, "grp", "A", "B").collect()}
    assert tests[1].z is None and (tests[2].x_a, tests[2].n_a, tests[2].x_b, tests[2].n_b) == (1, 2, 1, 1)


def test_listing_features_and_distance(spark):
    df = spark.createDataFrame([(5_000_000.0, 50.0, 30.0, 1, 5, dt.datetime(2019, 3, 4), 1200.0),
                                (3_000_000.0, 0.0, None, 5, 5, dt.datetime(2019, 3, 5), 9800.0)],
                               "price double, area double, living_area double, floor int, floors_total int, listed timestamp_ntz, dist double")
    f = listing_features(df.withColumn("kitchen_area", F.lit(7.126))).collect()
    assert f[0].unit_price == 100000.0 and f[1].unit_price is None and f[0].living_share == 0.6
    assert (f[0].floor_group, f[1].floor_group, f[0].weekday, f[0].kitchen_share) == ("first", "last", 0, 0.14)
    per_km, summary = distance_profile(df, "dist", "price", 3.0)
    assert {r.km for r in per_km.collect()} == {1, 10}
    assert {r.scope: r["count"] for r in summary.collect()} == {"all": 2, "centre": 1}


def test_quantiles_exact_and_approximate(spark):
    from bizlens.operators.aggregates import quantiles
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 10)], "v double")
    import math
    q = quantiles(df, "v", [0.5, 0.95]).first().q
    assert q[0] == 2.5 and math.isclose(q[1], 8.95, rel_tol=1e-12)
    assert quantiles(df, "v", [0.5], approx=True).first().q == [2.0]


def test_more_relational_helpers(spark):
    df = spark.createDataFrame([("a", "A", 1.0), ("a", "B", 3.0), ("b", "A", None), ("c", "B", 5.0)],
                               "k string, g string, v double")
    assert [r.k for r in R.sort_rows(df, ["v", "k"], [False, True]).collect()] == ["c", "a", "a", "b"]
    wide = {r.k: (r.A, r.B) for r in R.pivot_wide(df, ["k"], "g", "v", "sum", values=["A", "B"]).collect()}
    assert wide == {"a": (1.0, 3.0), "b": (None, None), "c": (None, 5.0)}
    having = R.group_having(df, ["k"], [F.count("v").alias("n")], F.col("n") >= 2)
    assert [r.k for r in having.collect()] == ["a"]
    series = {(r.g, r.k): r.v for r in R.series_by_segment(df, "g", ["k"], "v", "sum").collect()}
    assert series[("B", "a")] == 3.0
    counts = R.count_where(df, {"big": F.col("v") > 2, "null_v": F.col("v").isNull()}).first()
    assert (counts.big, counts.null_v) == (2, 1)
    means = {r.k: r.v_mean for r in R.group_means(df.drop("g"), "k").collect()}
    assert means == {"a": 2.0, "b": None, "c": 5.0}
    other = spark.createDataFrame([("a", 10), ("c", 30)], "k string, w int")
    assert R.join_natural(df, other).count() == 3
    assert R.join_left_chain(df, [other, other.withColumnRenamed("w", "w2")], "k").count() == 4
    aligned = {r.k: (r.v_A, r.v_B) for r in R.align_groups(df, "g", "A", "B", ["k"], ["v"]).collect()}
    assert aligned == {"a": (1.0, 3.0), "b": (None, None)}
    assert {r.k: r.v_distinct for r in R.count_distinct_by(df, ["k"], "v").collect()} == {"a": 2, "b": 0, "c": 1}
    s1 = [r.k for r in R.sample_rows(df, 2, "v", seed=1).collect()]
    s2 = [r.k for r in R.sample_rows(df.repartition(3), 2, "v", seed=1).collect()]
    assert s1 == s2 and len(s1) == 2


def test_csv_append_and_literal_tables(spark):
    import os
    import tempfile
    from pyspark.sql import types as T
    from bizlens.sources.files import read_csv
    from bizlens.sources.sinks import append_table
    from bizlens.sources.tables import from_rows
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write(",name,score\n0,x,1.5\n1,y,oops\n")
    inferred = read_csv(spark, d, drop_index=True)
    assert inferred.columns == ["name", "score"] and inferred.count() == 2
    schema = T.StructType([T.StructField("idx", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    typed = sorted((r.name, r.score) for r in read_csv(spark, d, schema=schema).collect())
    assert typed == [("x", 1.5), ("y", None)]
    t = from_rows(spark, [("smart", 550), ("ultra", 1950)], "tariff string, fee long")
    out = os.path.join(d, "tbl")
    append_table(t, out, partition_by=["tariff"])
    append_table(t, out, partition_by=["tariff"])
    assert spark.read.parquet(out).count() == 4
