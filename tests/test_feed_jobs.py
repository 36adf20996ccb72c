"""Laws of the feed jobs that write tables: refresh, ingest and the streaming rollups."""

import os
import tempfile

from pyspark.sql import functions as F

from bizlens.plans import feed
from bizlens.sources.tables import read_table
from bizlens.streaming import feed_rollups

from tests.oracle import _paired


def _rows(df):
    return [r for _, r in _paired([tuple(x) for x in df.collect()], 17)]


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refresh_replaces_only_the_range_and_is_idempotent(spark, sf_small):
    base = _scratch()
    visits, eng = os.path.join(base, "visits"), os.path.join(base, "eng")
    log = read_table(spark, sf_small, "feed_log")
    full_v = feed.visits_rollup(log)
    full_e = feed.engagement_rollup(log)
    # Start from tables that are wrong inside the range: every count doubled.
    full_v.withColumn("visits", F.col("visits") * 2).withColumn("dt_date", F.to_date("dt")).write.partitionBy(
        "dt_date").parquet(visits)
    full_e.withColumn("dt_date", F.to_date("dt")).write.partitionBy("dt_date").parquet(eng)
    start, end = "2026-02-05 18:00:00", "2026-02-05 19:00:00"
    returned = feed.refresh_rollups(spark, log, start, end, visits, eng)
    in_range = (F.col("dt") >= F.lit(start).cast("timestamp_ntz")) & (F.col("dt") <= F.lit(end).cast("timestamp_ntz"))
    stored = spark.read.parquet(visits).select(*full_v.columns)
    assert _rows(stored.where(in_range)) == _rows(full_v.where(in_range)) == _rows(returned)
    outside_before = full_v.withColumn("visits", F.col("visits") * 2).where(~in_range)
    assert _rows(stored.where(~in_range)) == _rows(outside_before)
    assert _rows(spark.read.parquet(eng).select(*full_e.columns)) == _rows(full_e)
    snapshot = _rows(spark.read.parquet(visits).select(*full_v.columns))
    feed.refresh_rollups(spark, log, start, end, visits, eng)
    assert _rows(spark.read.parquet(visits).select(*full_v.columns)) == snapshot


def test_adjoining_refreshes_equal_one_refresh_of_their_union(spark, sf_small):
    log = read_table(spark, sf_small, "feed_log")
    a, b = _scratch(), _scratch()
    feed.refresh_rollups(spark, log, "2026-02-03 22:00:00", "2026-02-03 23:59:00", f"{a}/v", f"{a}/e")
    feed.refresh_rollups(spark, log, "2026-02-04 00:00:00", "2026-02-04 02:00:00", f"{a}/v", f"{a}/e")
    feed.refresh_rollups(spark, log, "2026-02-03 22:00:00", "2026-02-04 02:00:00", f"{b}/v", f"{b}/e")
    for t in ("v", "e"):
        cols = [c for c in spark.read.parquet(f"{a}/{t}").columns]
        assert _rows(spark.read.parquet(f"{a}/{t}").select(*cols)) == _rows(spark.read.parquet(f"{b}/{t}").select(*cols))


def test_ingest_has_unique_events_and_reruns_identically(spark, odd_dir):
    base = _scratch()
    out, bad = os.path.join(base, "events"), os.path.join(base, "bad")
    first = _rows(feed.feed_log_ingest(spark, odd_dir, out, bad))
    again = feed.feed_log_ingest(spark, odd_dir, out, bad)
    assert _rows(again) == first
    assert again.select("event_id").distinct().count() == again.count()
    raw = read_table(spark, odd_dir, "feed_log")
    assert spark.read.parquet(bad).count() + raw.dropDuplicates(["event_id"]).count() >= again.count()
    assert os.path.isdir(out) and any(p.startswith("event_date=") for p in os.listdir(out))


def _chunks(spark, path, parts):
    log = spark.read.parquet(path).coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = log.count()
    return [log.where((F.col("_i") >= n * k // parts) & (F.col("_i") < n * (k + 1) // parts)).drop("_i")
            for k in range(parts)]


def test_streams_survive_restart_and_equal_batch(spark, sf_small):
    base = _scratch()
    src = os.path.join(base, "incoming")
    path = os.path.join(sf_small, "feed_log.parquet")
    chunks = _chunks(spark, path, 4)
    chunks[0].coalesce(1).write.parquet(os.path.join(src, "c0"))
    for name, start, table_cols in (
            ("visits", feed_rollups.stream_visits_rollup, [*feed.VISITS_KEYS, "dt", "visits"]),
            ("eng", feed_rollups.stream_engagement_rollup, ["dt", *feed.ENGAGEMENT_KEYS, "unique_users"])):
        q = start(spark, src + "/*", os.path.join(base, name), os.path.join(base, name + "_ck"), max_files_per_trigger=1)
        q.awaitTermination()
    # After the restart a batch repeats recent rows already counted (re-deliveries); late rows come along.
    redelivered = chunks[0].orderBy(F.col("ts").desc()).limit(50)
    chunks[1].unionByName(redelivered).coalesce(1).write.parquet(os.path.join(src, "c1"))
    for k in (2, 3):
        chunks[k].coalesce(1).write.parquet(os.path.join(src, f"c{k}"))
    full = spark.read.parquet(path)
    for name, start, table_cols, batch in (
            ("visits", feed_rollups.stream_visits_rollup, [*feed.VISITS_KEYS, "dt", "visits"], feed.visits_rollup(full)),
            ("eng", feed_rollups.stream_engagement_rollup, ["dt", *feed.ENGAGEMENT_KEYS, "unique_users"],
             feed.engagement_rollup(full))):
        q = start(spark, src + "/*", os.path.join(base, name), os.path.join(base, name + "_ck"), max_files_per_trigger=1)
        q.awaitTermination()
        assert _rows(feed_rollups.read_rollup(spark, os.path.join(base, name), table_cols)) == _rows(batch)


def test_late_row_rewrites_one_hour(spark, sf_small):
    base = _scratch()
    log = read_table(spark, sf_small, "feed_log")
    log.coalesce(1).write.parquet(f"{base}/in/a")
    files = lambda: {(d, f) for d in os.listdir(f"{base}/out") if "=" in d for f in os.listdir(f"{base}/out/{d}") if f.endswith(".parquet")}
    run = lambda: feed_rollups.stream_visits_rollup(spark, f"{base}/in/*", f"{base}/out").awaitTermination()
    run()
    before = files()
    newest = log.where("item_topic is not null and source_topic is not null and age_segment is not null").orderBy(F.desc("ts")).limit(1)
    late = newest.withColumn("event_id", F.lit(-1).cast("long")).withColumn("ts", F.col("ts") - 86_400_000)
    late.write.parquet(f"{base}/in/b")
    run()
    assert len(before) > 50 and len({d for d, _ in before ^ files()}) == 1
    assert _rows(feed_rollups.read_rollup(spark, f"{base}/out", [*feed.VISITS_KEYS, "dt", "visits"])) == _rows(
        feed.visits_rollup(log.unionByName(late)))


def test_approximate_readers_stay_within_tolerance(spark, odd_dir):
    from bizlens.functions.timefn import epoch_ms_to_seconds
    got = {(r.item_topic, r.day): (r.readers_estimate, r.events) for r in feed.feed_topic_readers_approx(spark, odd_dir).collect()}
    log = read_table(spark, odd_dir, "feed_log").where(F.col("item_topic").isNotNull() & F.col("user_id").isNotNull())
    day = F.date_from_unix_date(F.floor(epoch_ms_to_seconds(F.col("ts")) / 86400).cast("int"))
    exact = log.groupBy("item_topic", day.alias("day")).agg(F.count_distinct("user_id").alias("u"),
                                                            F.count_distinct("event_id").alias("e")).collect()
    assert len(exact) == len(got)
    for r in exact:
        est, events = got[(r.item_topic, r.day)]
        assert events == r.e
        assert abs(est - r.u) <= (2 if r.u < 20 else 0.1 * r.u)


def test_approximate_session_percentiles_rank_within_one_percent(spark, sf_small):
    import math
    from bizlens.plans import ticket
    from bizlens.functions.timefn import elapsed_seconds, month_start
    got = {(r.device, r.month): r for r in ticket.ticket_session_quantiles_approx(spark, sf_small).collect()}
    s = ticket._sessions(spark, sf_small).select("device", month_start(F.col("start_ts")).alias("month"),
                                               elapsed_seconds(F.col("start_ts"), F.col("end_ts")).alias("len"))
    groups = {}
    for r in s.collect():
        groups.setdefault((r.device, r.month), []).append(r.len)
    assert set(groups) == set(got)
    for k, lens in groups.items():
        lens.sort()
        n = len(lens)
        assert got[k].sessions == n
        for p, est in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(lens) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_replace_time_range_keeps_rows_outside(spark):
    import datetime as dt
    from bizlens.sources.sinks import replace_time_range
    base = _scratch()
    path = os.path.join(base, "t")
    rows = [(dt.datetime(2026, 2, 5, h, 0), h) for h in range(24)]
    df = spark.createDataFrame(rows, "dt timestamp_ntz, v long").withColumn("dt_date", F.to_date("dt"))
    df.write.partitionBy("dt_date").parquet(path)
    new = spark.createDataFrame([(dt.datetime(2026, 2, 5, 10, 0), 100)], "dt timestamp_ntz, v long").withColumn(
        "dt_date", F.to_date("dt"))
    for _ in range(2):
        replace_time_range(spark, new, path, "dt", "2026-02-05 09:30:00", "2026-02-05 11:00:00")
        got = {r.dt.hour: r.v for r in spark.read.parquet(path).collect()}
        assert got == {**{h: h for h in range(24) if h not in (10, 11)}, 10: 100}
