"""Orders credited to sessions, reading sessions, item neighbours, file loads and the Ward tree, on hand-made rows."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.operators.ml import ward_merges
from bizlens.plans import feed, gym, ticket
from bizlens.sources import loads

START = dt.datetime(2026, 2, 2)


def test_orders_of_a_busy_visitor(spark):
    # One buyer has a session every ten seconds, from three sources at once, and one has none.
    sessions = [(1, source, START + dt.timedelta(seconds=10 * i)) for i in range(2000) for source in (3, 1, 2)]
    orders = [(1, START + dt.timedelta(minutes=m), float(m)) for m in range(-2, 340, 20)] + [(2, START, 5.0)]
    found = ticket.credited_orders(spark.createDataFrame(orders, "uid long, buy_ts timestamp_ntz, revenue double"),
                                   spark.createDataFrame(sessions, "uid long, source_id int, start_ts timestamp_ntz")).collect()
    assert len(found) == len(orders)
    for r in found:
        past = [s for u, _, s in sessions if u == r.uid and s.replace(second=0) <= r.buy_ts]
        assert (r.session_start, r.source_id) == ((max(past), 1) if past else (None, None))


def test_silence_of_exactly_half_an_hour(spark):
    seconds = [0, 1800, 3601, 3601, 5402]
    rows = [(i, 7, ("show", "click", "view", "show", "like")[i], i % 3, 1000 * s + 999 * (i < 4)) for i, s in enumerate(seconds)]
    log = spark.createDataFrame(rows + rows[:2], "event_id long, user_id long, event string, item_id long, ts long")
    found = feed.reader_sessions(log).orderBy("session_start").collect()
    assert [(r.duration_s, r.events, r.shows, r.clicks, r.views, r["items"]) for r in found] == [
        (1800, 2, 1, 1, 0, 2), (0, 2, 1, 0, 1, 2), (0, 1, 0, 0, 0, 1)]


@pytest.mark.parametrize("block", [7, 1000])
def test_neighbours_through_a_reader_of_everything(spark, block):
    rng = random.Random(3)
    clicks = [(0, i) for i in range(80)] + [(rng.randint(1, 40), rng.randint(0, 79)) for _ in range(500)] + [(99, 500)]
    found = feed.item_neighbours(spark.createDataFrame(clicks + clicks[:9] + [(None, 1), (3, None)], "user_id long, item_id long"), block=block).collect()
    readers = defaultdict(set)
    for user, item in clicks:
        readers[item].add(user)
    for item, own in readers.items():
        near = sorted((-len(own & r) / len(own | r), -len(own & r), other) for other, r in readers.items() if other != item and own & r)[:10]
        assert [(r.neighbour_id, r.common_readers) for r in sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])] == [
            (other, -n) for _, n, other in near]


def test_exports_load_once_even_after_a_failure(spark, tmp_path):
    texts = {"first": 'Device,End Ts,Source Id,Start Ts,Uid\n" a,""b""\r\nc ",2026-01-01 00:00:05.25,1,2026-01-01 00:00:00,9\n"",,2,2026-01-01 00:00:00,9\n',
             "second": "Device,End Ts,Source Id,Start Ts,Uid\n x ,2026-02-01 00:00:05,3,2026-02-01 00:00:00,8\n x ,2026-02-01 00:00:05,3,2026-02-01 00:00:00,8\n"}
    exports = []
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
        exports.append((name, str(tmp_path / f"{name}.csv")))
    table = str(tmp_path / "table")
    read = lambda path: loads.read_export(spark, path, ticket.EXPORT_SCHEMA)

    def broken(path):
        # The second export breaks after some of its rows were written.
        bad = F.when(F.rand() >= 0, F.raise_error(F.lit("cut off"))).otherwise(F.col("device"))
        return read(path).withColumn("device", bad) if "second" in path else read(path)

    with pytest.raises(Exception, match="cut off"):
        loads.load_exports(spark, exports, table, broken)
    assert loads.read_loaded(spark, table, ticket.VISITS_SCHEMA).count() == 2
    assert loads.load_exports(spark, exports, table, read) == ["second"]
    assert loads.load_exports(spark, exports, table, read) == []
    rows = loads.read_loaded(spark, table, ticket.VISITS_SCHEMA).orderBy("source_id").collect()
    assert [(r.device, r.source_id) for r in rows] == [(' a,"b"\r\nc ', 1), ("", 2), (" x ", 3), (" x ", 3)]
    assert rows[0].end_ts == dt.datetime(2026, 1, 1, 0, 0, 5, 250000) and rows[1].end_ts is None
    (tmp_path / "other.csv").write_text("Device,Uid\nx,1\n")
    with pytest.raises(Exception):
        read(str(tmp_path / "other.csv")).collect()


def test_ward_merges_equal_a_search_for_the_nearest_pair():
    rng = np.random.default_rng(5)
    points, weights = rng.normal(size=(40, 3)), rng.integers(1, 9, 40)
    active, want = {i: (p, float(w)) for i, (p, w) in enumerate(zip(points, weights))}, []
    while len(active) > 1:
        rise = lambda a, b: active[a][1] * active[b][1] / (active[a][1] + active[b][1]) * ((active[a][0] - active[b][0]) ** 2).sum()
        least, a, b = min((rise(a, b), a, b) for a in active for b in active if a < b)
        (p, n), (q, m) = active.pop(a), active.pop(b)
        active[40 + len(want)] = ((p * n + q * m) / (n + m), n + m)
        want.append((a, b, pytest.approx(np.sqrt(2 * least)), n + m))
    assert ward_merges(points, weights) == want


def test_ward_tree_is_the_same_for_any_layout(spark, sf_small, tmp_path):
    members = spark.read.parquet(f"{sf_small}/gym_members.parquet")
    members.orderBy(F.desc("member_id")).repartition(7).write.parquet(str(tmp_path / "gym_members.parquet"))
    trees = [gym.gym_hierarchical_segments(spark, folder, leaves=64).collect() for folder in (sf_small, str(tmp_path))]
    assert len(trees[0]) == 63 and trees[0] == trees[1]


def test_missed_calls_between_first_and_last_week(spark):
    from bizlens.plans.call_centre import missed_share_trend
    rows = [(1, f"2025-08-{day:02} 00:00:00+03:00", "in", n, n < missed) for day, missed in ((4, 40), (13, 5), (24, 60)) for n in range(100)]
    rows += [(2, "2025-08-04 00:00:00+03:00", "in", 0, True), (1, "2025-09-24 00:00:00+03:00", "out", 0, True)]
    log = spark.createDataFrame(rows + rows[:50], "user_id long, date string, direction string, n int, is_missed_call boolean")
    found = missed_share_trend(log).orderBy("user_id", "week").collect()
    assert [(r.week, r.records, r.missed) for r in found[:3]] == [(dt.date(2025, 8, d), 100, m) for d, m in ((4, 40), (11, 5), (18, 60))]
    assert {round(r.z, 4) for r in found[:3]} == {2.8284} and found[0].reject and found[3].z is None


def test_funnel_of_two_groups(spark):
    rng = random.Random(6)
    rows = [(rng.randint(1, 60), rng.choice(["show", "click", "view", "like"]), 1000 * rng.randint(0, 50)) for _ in range(300)]
    table = spark.createDataFrame([(u, "ab"[u % 2], e, t) for u, e, t in rows], "user_id long, group string, event string, ts long")
    reached = [set(), set(), set()]
    for user in {r[0] for r in rows}:
        since = -1
        for step, name in enumerate(("show", "click", "view")):
            since = min((t for u, e, t in rows if u == user and e == name and t >= since), default=None)
            if since is None:
                break
            reached[step].add(user)
    sizes = [len({u for u, *_ in rows if u % 2 == g}) for g in (0, 1)]
    for r in feed.funnel_experiment(table).collect():
        x = [sum(u % 2 == g for u in reached[r.step - 1]) for g in (0, 1)]
        p = sum(x) / sum(sizes)
        assert (r.x_a, r.n_a, r.x_b, r.n_b) == (x[0], sizes[0], x[1], sizes[1])
        assert r.z == pytest.approx((x[0] / sizes[0] - x[1] / sizes[1]) / (p * (1 - p) * (1 / sizes[0] + 1 / sizes[1])) ** 0.5)
    alone = feed.funnel_experiment(table.where("group = 'a'")).collect()
    assert len(alone) == 3 and all(r.n_b == 0 and r.z is None for r in alone)
