"""Stored reader summaries answer any range; reading sessions stay right while rows arrive late."""

import tempfile

import pytest
from pyspark.sql import functions as F

from bizlens.plans import feed, topic_reach
from bizlens.sources.tables import read_table
from bizlens.streaming import reader_sessions

from tests.test_feed_jobs import _chunks, _rows


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


RANGES = [("2026-02-03 07:30:00", "2026-02-12 19:45:00"), ("2026-02-05 10:59:00", "2026-02-05 11:00:00"),
          ("2026-02-04 00:00:00", "2026-02-04 23:59:00"), ("2026-02-04 00:01:00", "2026-02-06 00:00:00")]


def test_reach_is_near_the_exact_number_however_the_log_was_added(spark, odd_dir):
    log = read_table(spark, odd_dir, "feed_log")
    table = f"{_scratch()}/readers"
    portions = log.withColumn("_p", F.pmod(F.xxhash64("event_id", "ts"), F.lit(3)))
    for p in (2, 0, 1, 2):  # the last portion comes twice
        topic_reach.summarise_readers(portions.where(F.col("_p") == p).drop("_p"), table)
    segments = ["18-25", "26-30"]
    minute = feed.ntz_from_epoch_seconds(feed.minute_bucket_seconds(feed.epoch_ms_to_seconds(F.col("ts"))))
    for start, end in RANGES:
        passing = log.where(F.col("age_segment").isin(segments) & F.col("item_topic").isNotNull()
                            & minute.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
        exact = {r.item_topic: r.n for r in passing.groupBy("item_topic").agg(F.count_distinct("user_id").alias("n")).collect()}
        got = {r.item_topic: r.readers_estimate for r in topic_reach.topic_reach(spark.read.parquet(table), segments, start, end).collect()}
        assert exact and got.keys() == exact.keys()
        assert all(abs(got[t] - n) <= max(2, 0.05 * n) for t, n in exact.items())
    assert topic_reach.topic_reach(spark.read.parquet(table), [], *RANGES[0]).count() == 0


def _events(spark, rows):
    """Made-up clicks of reader 1: (event id, minutes after the start, item)."""
    return spark.createDataFrame([(i, None, "click", item, None, None, None, None, None, 1_770_000_000_000 + int(m * 60_000), 1)
                                  for i, m, item in rows], feed.FEED_SCHEMA)


def test_late_event_joins_two_sessions(spark):
    base = _scratch()

    def run(name, rows):
        _events(spark, rows).coalesce(1).write.parquet(f"{base}/in/{name}")
        reader_sessions.stream_reader_sessions(spark, f"{base}/in/*", f"{base}/out").awaitTermination()
        return sorted((r.duration_s, r.events, r["items"]) for r in spark.read.parquet(f"{base}/out").collect())

    assert run("a", [(1, 0, 7), (2, 50, 7)]) == [(0, 1, 1), (0, 1, 1)]
    assert run("b", [(3, 25, 8), (1, 0, 7)]) == [(3000, 3, 2)]  # event 1 is delivered again
    assert run("c", [(4, 80, 7), (5, 110 + 1 / 60, 7)]) == [(0, 1, 1), (4800, 4, 2)]  # exactly 30 minutes, and a second more


def test_sessions_equal_batch_after_restarts(spark, sf_small):
    base = _scratch()
    chunks = _chunks(spark, f"{sf_small}/feed_log.parquet", 3)
    for k in (2, 0, 1):
        chunks[k].repartition(2).write.parquet(f"{base}/in/c{k}")
        reader_sessions.stream_reader_sessions(spark, f"{base}/in/*", f"{base}/out", max_files_per_trigger=1).awaitTermination()
    assert _rows(spark.read.parquet(f"{base}/out")) == _rows(feed.feed_reader_sessions(spark, sf_small))


def test_closed_sessions_are_appended_once(spark):
    base = _scratch()
    for name, rows in (("a", [(1, 0, 7), (2, 20, 7)]), ("b", [(3, 500, 7), (2, 20, 7)]), ("c", [(4, 900, 7)])):
        _events(spark, rows).coalesce(1).write.parquet(f"{base}/in/{name}")
        reader_sessions.stream_reader_sessions(spark, f"{base}/in/*", f"{base}/out", delay="1 hour").awaitTermination()
    got = sorted((r.duration_s, r.events) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(0, 1), (1200, 2)]  # the newest session is still open
