import datetime as dt
import math

from pyspark.sql import functions as F

from bizlens.functions.distributions import normal_cdf, normal_two_sided_p, student_t_two_sided_p
from bizlens.functions.numeric import bucketize, ceil_units, equal_width_bin, position_label, round_half_even
from bizlens.functions.timefn import (
    elapsed_seconds, minute_bucket_seconds, months_apart, ntz_from_epoch_seconds, wall_clock_date, week_start,
    whole_hours_between,
)


def test_round_half_even_matches_numpy_rule(spark):
    df = spark.createDataFrame([(2.5, 1.015, 0.545)], "a double, b double, c double")
    r = df.select(round_half_even(F.col("a"), 0), round_half_even(F.col("b"), 2), round_half_even(F.col("c"), 2)).first()
    assert tuple(r) == (2.0, 1.01, 0.55)


def test_minute_buckets_round_half_to_even(spark):
    df = spark.createDataFrame([(30,), (90,), (150,), (29,), (31,)], "s long")
    got = [r[0] for r in df.select(minute_bucket_seconds(F.col("s"))).collect()]
    assert got == [0, 120, 120, 0, 60]


def test_naive_timestamps_from_epoch_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        ts = spark.range(1).select(ntz_from_epoch_seconds(F.lit(1770000000)).alias("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert ts == dt.datetime(2026, 2, 2, 2, 40)


def test_elapsed_time_keeps_days_and_sign(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 2, 1, 0)),
                                (dt.datetime(2025, 1, 1, 0, 1), dt.datetime(2025, 1, 1, 0, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = df.select(elapsed_seconds(F.col("a"), F.col("b")), whole_hours_between(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(90000, 25), (-60, 0)]


def test_wall_clock_date_ignores_offset(spark):
    df = spark.createDataFrame([("2025-08-02 00:00:00+03:00",), ("bad",), (None,)], "d string")
    got = [r[0] for r in df.select(wall_clock_date(F.col("d"))).collect()]
    assert got == [dt.date(2025, 8, 2), None, None]


def test_week_start_and_months_apart(spark):
    df = spark.createDataFrame([(dt.date(2026, 2, 5), dt.date(2025, 11, 30))], "a date, b date")
    r = df.select(week_start(F.col("a")), months_apart(F.col("b"), F.col("a"))).first()
    assert r[0] == dt.date(2026, 2, 2) and r[1] == 3


def test_bands_have_closed_lower_edges(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (2499.99,), (7500.0,), (45643.0,), (None,)], "x double")
    got = [r[0] for r in df.select(bucketize(F.col("x"), [0, 2500, 5000, 7500], list("EDCBA"))).collect()]
    assert got == ["E", "D", "D", "A", "A", None]


def test_equal_width_bins_include_top_edge_and_drop_outside(spark):
    df = spark.createDataFrame([(0.0,), (199.9,), (200.0,), (6000.0,), (6000.1,), (-1.0,)], "x double")
    got = [r[0] for r in df.select(equal_width_bin(F.col("x"), 0.0, 6000.0, 30)).collect()]
    assert got == [1, 1, 2, 30, None, None]


def test_position_label(spark):
    df = spark.createDataFrame([(1, 1), (5, 5), (3, None)], "p int, t int")
    got = [r[0] for r in df.select(position_label(F.col("p"), F.col("t"))).collect()]
    assert got == ["first", "last", "other"]


def test_ceil_units(spark):
    df = spark.createDataFrame([(0.1,), (1.2,), (2.0,)], "x double")
    assert [r[0] for r in df.select(ceil_units(F.col("x"))).collect()] == [1, 2, 2]


def test_tail_probabilities_match_known_values(spark):
    r = spark.range(1).select(
        normal_two_sided_p(F.lit(2.8284271247)).alias("z"),
        student_t_two_sided_p(F.lit(-3.6742346), F.lit(4)).alias("t"),
        normal_cdf(F.lit(1.0), F.lit(0.0), F.lit(1.0)).alias("c"),
        normal_cdf(F.lit(1.0), F.lit(0.0), F.lit(0.0)).alias("c0")).first()
    assert math.isclose(r["z"], math.erfc(2.8284271247 / math.sqrt(2)), rel_tol=1e-12)
    assert abs(r["t"] - 0.0213) < 5e-5
    assert math.isclose(r["c"], 0.5 * math.erfc(-1 / math.sqrt(2)), rel_tol=1e-12)
    assert r["c0"] is None


def test_elapsed_time_ignores_daylight_saving_in_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 1, 0), dt.datetime(2025, 3, 9, 3, 0, 0, 500000))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(elapsed_seconds(F.col("a"), F.col("b")), whole_hours_between(F.col("a"), F.col("b")),
                      elapsed_seconds(F.col("b"), F.col("a"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(r) == (7200, 2, -7200)
