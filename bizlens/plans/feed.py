"""Content-feed event log (``feed_log``): ingest, minute rollups, refresh and dashboard datasets.

An event's time is its UTC second ``floor(ts / 1000)``; its bucket is that
time rounded to the nearest minute, exact halves to the even minute.  Rows
sharing an ``event_id`` are re-deliveries of one event and count once.
Bucketing works on epoch seconds, so no step depends on the session time
zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.numeric import round_half_even, safe_ratio
from bizlens.functions.timefn import epoch_ms_to_seconds, minute_bucket_seconds, ntz_from_epoch_seconds, seconds_since_epoch
from bizlens.operators.aggregates import top_k_per_group
from bizlens.operators.funnels import funnel_group_tests, ordered_funnel
from bizlens.operators.profile import cardinality_profile, describe_categorical
from bizlens.operators.windows import gap_sessions
from bizlens.session import job_dir
from bizlens.sources.sinks import overwrite_table, replace_partitions
from bizlens.sources.tables import read_table, read_with_schema, table_path

FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("age_segment", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("item_id", T.LongType()),
    T.StructField("item_topic", T.StringType()), T.StructField("item_type", T.StringType()),
    T.StructField("source_id", T.LongType()), T.StructField("source_topic", T.StringType()),
    T.StructField("source_type", T.StringType()), T.StructField("ts", T.LongType()),
    T.StructField("user_id", T.LongType())])

EVENTS = ("show", "click", "view")
TEXT_COLUMNS = ["age_segment", "event", "item_topic", "item_type", "source_topic", "source_type"]
VISITS_KEYS = ["item_topic", "source_topic", "age_segment"]
ENGAGEMENT_KEYS = ["item_topic", "event", "age_segment"]

# Dashboard defaults: the filter values the panels open with.
DEFAULT_TOPICS = ("Science", "Travel", "Humor")
DEFAULT_SEGMENTS = ("18-25", "26-30")
DEFAULT_RANGE = ("2026-02-02 00:00:00", "2026-02-15 23:59:00")


def _log(spark, tables_dir, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "feed_log", columns)


def visits_rollup(log: DataFrame) -> DataFrame:
    """Distinct events per (item topic, source topic, age segment, minute bucket); null keys left out."""
    keyed = log.where(F.col("item_topic").isNotNull() & F.col("source_topic").isNotNull()
                      & F.col("age_segment").isNotNull())
    keyed = keyed.select(*VISITS_KEYS, minute_bucket_seconds(epoch_ms_to_seconds(F.col("ts"))).alias("_b"), "event_id")
    agg = keyed.groupBy(*VISITS_KEYS, "_b").agg(F.count_distinct("event_id").alias("visits"))
    return agg.select(*VISITS_KEYS, ntz_from_epoch_seconds(F.col("_b")).alias("dt"), F.col("visits").cast("long"))


def engagement_rollup(log: DataFrame) -> DataFrame:
    """Distinct readers per (minute bucket, item topic, event, age segment); null keys or readers left out."""
    keyed = log.where(F.col("item_topic").isNotNull() & F.col("event").isNotNull()
                      & F.col("age_segment").isNotNull() & F.col("user_id").isNotNull())
    keyed = keyed.select(minute_bucket_seconds(epoch_ms_to_seconds(F.col("ts"))).alias("_b"), *ENGAGEMENT_KEYS, "user_id")
    agg = keyed.groupBy("_b", *ENGAGEMENT_KEYS).agg(F.count_distinct("user_id").alias("unique_users"))
    return agg.select(ntz_from_epoch_seconds(F.col("_b")).alias("dt"), *ENGAGEMENT_KEYS,
                      F.col("unique_users").cast("long"))


def feed_visits_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's visits table over the whole log."""
    return visits_rollup(_log(spark, tables_dir, ["event_id", *VISITS_KEYS, "ts"]))


def feed_engagement_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's engagement table over the whole log."""
    return engagement_rollup(_log(spark, tables_dir, [*ENGAGEMENT_KEYS, "ts", "user_id"]))


def range_scan(log: DataFrame, start, end) -> DataFrame:
    """Rows that can round into buckets ``start..end``, selected on the raw ``ts`` column.

    A bucket collects seconds up to 30 s on either side, so the scan is
    widened by 30 s; the condition is a plain range on ``ts`` and reaches the
    Parquet reader as a pushed filter.
    """
    lo, hi = seconds_since_epoch(start) - 30, seconds_since_epoch(end) + 30
    return log.where((F.col("ts") >= F.lit(lo * 1000)) & (F.col("ts") < F.lit((hi + 1) * 1000)))


def _ntz_literal(seconds: int) -> Column:
    text = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def _in_range(col: Column, start, end) -> Column:
    """``start <= col <= end`` on naive timestamps; literals are built from text, so no zone is involved."""
    return (col >= _ntz_literal(seconds_since_epoch(start))) & (col <= _ntz_literal(seconds_since_epoch(end)))


def _range_dates(start, end) -> list[dt.date]:
    s, e = seconds_since_epoch(start) // 86400, seconds_since_epoch(end) // 86400
    return [dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in range(s, e + 1)]


def refresh_rollups(spark: SparkSession, log: DataFrame, start, end, visits_path: str,
                    engagement_path: str) -> DataFrame:
    """Recompute both rollups for buckets ``start..end`` and replace exactly that range in the stored tables.

    The stored tables are Parquet partitioned by ``dt_date``.  Only the date
    partitions that overlap the range are rewritten: their rows outside the
    range are carried over and the recomputed buckets replace the rest, so a
    second run leaves both tables unchanged and adjoining ranges compose.
    Returns the recomputed visits rows.
    """
    part = range_scan(log, start, end)
    visits = visits_rollup(part).where(_in_range(F.col("dt"), start, end))
    engagement = engagement_rollup(part).where(_in_range(F.col("dt"), start, end))
    dates = _range_dates(start, end)
    outside = ~_in_range(F.col("dt"), start, end)
    replace_partitions(spark, visits.withColumn("dt_date", F.to_date("dt")), visits_path, "dt_date", dates, outside)
    replace_partitions(spark, engagement.withColumn("dt_date", F.to_date("dt")), engagement_path, "dt_date", dates,
                       outside)
    return spark.read.parquet(visits_path).where(_in_range(F.col("dt"), start, end)).select(
        *VISITS_KEYS, "dt", F.col("visits").cast("long"))


def feed_rollup_refresh(spark: SparkSession, tables_dir: str, visits_path: str | None = None,
                        engagement_path: str | None = None, start="2026-02-05 18:00:00",
                        end="2026-02-05 19:00:00") -> DataFrame:
    """Refresh both stored rollups for a range of buckets (whole minutes, naive UTC); safe to rerun.

    Without table paths, new tables are started in a fresh folder under the
    cluster's shared folder.
    """
    if not visits_path or not engagement_path:
        base = job_dir(spark, "feed_rollups")
        visits_path, engagement_path = visits_path or f"{base}/visits", engagement_path or f"{base}/engagement"
    return refresh_rollups(spark, _log(spark, tables_dir), start, end, visits_path, engagement_path)


def validate_events(log: DataFrame, start="2026-02-02 00:00:00", end="2026-02-16 00:00:00") -> Column:
    """Row validity: required fields present, a known event name, ``ts`` inside ``[start, end)``."""
    lo, hi = seconds_since_epoch(start) * 1000, seconds_since_epoch(end) * 1000
    present = F.lit(True)
    for c in ("event_id", "event", "item_id", "ts", "user_id"):
        present = present & F.col(c).isNotNull()
    return present & F.col("event").isin(*EVENTS) & (F.col("ts") >= lo) & (F.col("ts") < hi)


def clean_events(log: DataFrame, valid: Column) -> DataFrame:
    """Valid rows, one per ``event_id``, with the event second as a naive UTC timestamp and its date."""
    kept = log.where(F.coalesce(valid, F.lit(False))).dropDuplicates(["event_id"])
    t = ntz_from_epoch_seconds(epoch_ms_to_seconds(F.col("ts")))
    return kept.select("event_id", t.alias("event_time"), F.to_date(t).alias("event_date"), "age_segment", "event",
                       "item_id", "item_topic", "item_type", "source_id", "source_topic", "source_type", "user_id")


def feed_log_ingest(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                    quarantine_path: str | None = None, start="2026-02-02 00:00:00",
                    end="2026-02-16 00:00:00") -> DataFrame:
    """Publish clean feed events: declared schema, validation with quarantine, re-deliveries dropped.

    The clean table is written partitioned by ``event_date`` and replaced on
    every run; invalid rows go to the quarantine table as they came.  Without
    paths both go to a fresh folder under the cluster's shared folder.
    """
    raw = read_with_schema(spark, table_path(tables_dir, "feed_log"), FEED_SCHEMA)
    valid = validate_events(raw, start, end)
    clean = clean_events(raw, valid)
    base = job_dir(spark, "feed_log_ingest")
    overwrite_table(raw.where(~F.coalesce(valid, F.lit(False))), quarantine_path or f"{base}/quarantine")
    output_path = output_path or f"{base}/events"
    overwrite_table(clean, output_path, partition_by=["event_date"])
    return spark.read.parquet(output_path).select(*clean.columns)


def _filtered(rollup: DataFrame, topics: Sequence[str], segments: Sequence[str], start, end) -> DataFrame:
    if not topics or not segments:
        return rollup.where(F.lit(False))
    return rollup.where(F.col("item_topic").isin(list(topics)) & F.col("age_segment").isin(list(segments))
                        & _in_range(F.col("dt"), start, end))


def feed_topic_history(spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS,
                       segments: Sequence[str] = DEFAULT_SEGMENTS, start=DEFAULT_RANGE[0],
                       end=DEFAULT_RANGE[1]) -> DataFrame:
    """Dashboard series: visits per item topic and minute under topic, segment and time filters."""
    log = range_scan(_log(spark, tables_dir, ["event_id", *VISITS_KEYS, "ts"]), start, end)
    rows = _filtered(visits_rollup(log), topics, segments, start, end)
    return rows.groupBy("item_topic", "dt").agg(F.sum("visits").cast("long").alias("visits"))


def feed_source_share(spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS,
                      segments: Sequence[str] = DEFAULT_SEGMENTS, start=DEFAULT_RANGE[0],
                      end=DEFAULT_RANGE[1]) -> DataFrame:
    """Dashboard pie: visits and share per source topic under the filters."""
    log = range_scan(_log(spark, tables_dir, ["event_id", *VISITS_KEYS, "ts"]), start, end)
    rows = _filtered(visits_rollup(log), topics, segments, start, end)
    per = rows.groupBy("source_topic").agg(F.sum("visits").cast("long").alias("visits"))
    total = per.agg(F.sum("visits")).scalar()
    return per.withColumn("share", F.col("visits") / total.cast("double"))


def feed_engagement_funnel(spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS,
                           segments: Sequence[str] = DEFAULT_SEGMENTS, start=DEFAULT_RANGE[0],
                           end=DEFAULT_RANGE[1]) -> DataFrame:
    """Dashboard funnel: mean distinct readers per event, relative to the largest (2 decimals, halves to even)."""
    log = range_scan(_log(spark, tables_dir, [*ENGAGEMENT_KEYS, "ts", "user_id"]), start, end)
    rows = _filtered(engagement_rollup(log), topics, segments, start, end)
    per = rows.groupBy("event").agg(F.avg(F.col("unique_users").cast("double")).alias("avg_unique_users"))
    top = per.agg(F.max("avg_unique_users")).scalar()
    return per.withColumn("share", round_half_even(F.col("avg_unique_users") / top, 2))


def event_funnel(log: DataFrame) -> DataFrame:
    """Show -> click -> view funnel over reader-days (reader, UTC date) per age segment.

    A reader-day reaches step 2 with a click at or after its first show, and
    step 3 with a view at or after that first such click; see
    :func:`bizlens.operators.funnels.ordered_funnel`.
    """
    rows = log.where(F.col("age_segment").isNotNull() & F.col("user_id").isNotNull()).select(
        "age_segment", "user_id", "event", epoch_ms_to_seconds(F.col("ts")).alias("_t"))
    rows = rows.withColumn("_day", F.floor(F.col("_t") / 86400))
    out = ordered_funnel(rows, ["user_id", "_day"], "event", "_t", list(EVENTS), by=["age_segment"])
    return out.withColumnRenamed("entities", "reader_days")


def feed_event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show-click-view funnel over reader-days per age segment, with step and overall conversion."""
    return event_funnel(_log(spark, tables_dir, ["age_segment", "user_id", "event", "ts"]))


def feed_topic_readers_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct readers (HyperLogLog++, relative std ``rsd``) and exact events per topic and day.

    The sketch and the exact distinct count run as two aggregations joined on
    (topic, day): mixing them in one aggregation makes Spark expand every row
    for the distinct count and carry the sketch through that expansion.
    """
    log = _log(spark, tables_dir, ["item_topic", "user_id", "event_id", "ts"])
    keyed = log.where(F.col("item_topic").isNotNull() & F.col("user_id").isNotNull())
    day = F.date_from_unix_date(F.floor(epoch_ms_to_seconds(F.col("ts")) / 86400).cast("int"))
    rows = keyed.select("item_topic", day.alias("day"), "user_id", "event_id")
    readers = rows.groupBy("item_topic", "day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("readers_estimate"))
    events = rows.groupBy("item_topic", "day").agg(F.count_distinct("event_id").cast("long").alias("events"))
    return readers.join(events, on=["item_topic", "day"])


def feed_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values and nulls of every feed column."""
    return cardinality_profile(_log(spark, tables_dir))


def feed_describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, distinct, top value and its frequency for each text column of the feed log."""
    return describe_categorical(_log(spark, tables_dir, TEXT_COLUMNS), TEXT_COLUMNS)


def duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Surplus copies of whole rows and of ``key``, and keys whose copies disagree.

    Rows are first counted per distinct whole row (nulls equal), then per key,
    so the result needs two shuffles of already reduced data.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows"))
    tot = per_key.agg(F.sum("_rows").alias("rows"), F.sum("_variants").alias("groups_all"),
                      F.count(F.lit(1)).alias("groups_key"), F.count_if(F.col("_variants") > 1).alias("conflicting"))
    entries = [F.struct(F.lit(name).alias("subset"), F.col("rows").cast("long").alias("rows"),
                        F.col(g).cast("long").alias("distinct_groups"),
                        (F.col("rows") - F.col(g)).cast("long").alias("surplus"),
                        F.try_divide((F.col("rows") - F.col(g)).cast("double"), F.col("rows").cast("double")).alias("surplus_share"),
                        F.col("conflicting").cast("long").alias("conflicting"))
               for name, g in (("all", "groups_all"), (key, "groups_key"))]
    return tot.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def feed_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of surplus copies in the feed log, whole rows and by event id."""
    return duplicate_report(_log(spark, tables_dir), "event_id")


_SEC = "CAST(floor(ts / 1000.0) AS BIGINT)"
_BUCKET = f"CAST(round_even({_SEC} / 60.0, 0) * 60 AS BIGINT)"
_TS = "(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({}))"

SESSION_GAP = 1800


def reader_sessions(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per reader and session; a session ends before more than ``gap`` seconds of silence.

    Only the distinct seconds of a reader are put in order, so a very active reader sends at most one row per second to one
    task; events and items are then counted per session with partial aggregation.
    """
    events = log.select("event_id", "user_id", "event", "item_id", epoch_ms_to_seconds(F.col("ts")).alias("second")).dropDuplicates(["event_id"])
    starts = gap_sessions(events.select("user_id", "second").distinct(), "user_id", "second", gap)
    sessions = events.join(starts, ["user_id", "second"]).groupBy("user_id", "session_start").agg(
        F.max("second").alias("session_end"), F.count("*").alias("events"),
        *[F.count_if(F.col("event") == e).alias(f"{e}s") for e in EVENTS], F.count_distinct("item_id").alias("items"))
    return sessions.select(
        "user_id", ntz_from_epoch_seconds(F.col("session_start")).alias("session_start"),
        ntz_from_epoch_seconds(F.col("session_end")).alias("session_end"), (F.col("session_end") - F.col("session_start")).alias("duration_s"),
        "events", "shows", "clicks", "views", "items")


def feed_reader_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long and how actively people read: their events grouped into sessions split by 30 minutes of silence."""
    return reader_sessions(_log(spark, tables_dir))


FEED_READER_SESSIONS_SQL = """
WITH e AS (SELECT event_id, any_value(user_id) AS user_id, any_value(event) AS event, any_value(item_id) AS item_id,
                  CAST(floor(any_value(ts) / 1000) AS BIGINT) AS s FROM feed_log GROUP BY event_id),
g AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY user_id ORDER BY s, event_id) <= 1800 THEN 0 ELSE 1 END AS opens FROM e),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY s, event_id) AS number FROM g)
SELECT user_id, CAST(make_timestamp(min(s) * 1000000) AS TIMESTAMP) AS session_start,
       CAST(make_timestamp(max(s) * 1000000) AS TIMESTAMP) AS session_end, max(s) - min(s) AS duration_s, count(*) AS events,
       count(*) FILTER (WHERE event = 'show') AS shows, count(*) FILTER (WHERE event = 'click') AS clicks,
       count(*) FILTER (WHERE event = 'view') AS views, count(DISTINCT item_id) AS items
FROM n GROUP BY user_id, number
"""

def funnel_experiment(log: DataFrame) -> DataFrame:
    """Readers of groups ``a`` and ``b`` who saw, then clicked, then viewed cards, and whether the groups differ at each step.

    ``log(user_id, group, event, ts)``; shares are those of all readers of a group.
    """
    events = log.select("user_id", "group", "event", epoch_ms_to_seconds(F.col("ts")).alias("second"))
    funnel = ordered_funnel(events, ["user_id"], "event", "second", EVENTS, by=["group"])
    sizes = events.groupBy("group").agg(F.count_distinct("user_id").alias("size"))
    tests = funnel_group_tests(funnel, "group", "a", "b", sizes=sizes)
    share = lambda g: safe_ratio(F.col(f"x_{g}"), F.col(f"n_{g}")).alias(f"share_{g}")
    return tests.select("step", "step_name", "x_a", "n_a", "x_b", "n_b", share("a"), share("b"), "z", "p_value", "reject")


ITEMS_PER_BLOCK = 1000


def item_neighbours(clicks: DataFrame, k: int = 10, block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The ``k`` items whose readers overlap most with those of each item of ``clicks(user_id, item_id)``.

    Items meet through their common readers.  The items of a reader with very many are split into blocks that meet pairwise
    in tasks of their own, each with at most about ``block`` times ``block`` pairs; pairs are counted where they
    arise, so only totals are shuffled.
    """
    clicks = clicks.where("user_id is not null and item_id is not null").distinct()
    readers = clicks.groupBy("item_id").agg(F.count("*").alias("readers"))
    blocks = clicks.groupBy("user_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = clicks.join(blocks, "user_id").withColumn("part", F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = placed.select("user_id", F.col("part").alias("a"), F.explode(others).alias("b"), "item_id")
    right = placed.select("user_id", F.explode(others).alias("a"), F.col("part").alias("b"), F.col("item_id").alias("neighbour_id"))
    pairs = left.join(right, ["user_id", "a", "b"]).where("item_id < neighbour_id").groupBy("item_id", "neighbour_id").agg(
        F.count("*").alias("common_readers"))
    total = F.col("readers") + F.col("other_readers") - F.col("common_readers")
    scored = (pairs.join(readers, "item_id")
              .join(readers.select(F.col("item_id").alias("neighbour_id"), F.col("readers").alias("other_readers")), "neighbour_id")
              .select("item_id", "neighbour_id", "common_readers", (F.col("common_readers") / total).alias("similarity")))
    back = scored.select(F.col("neighbour_id").alias("item_id"), F.col("item_id").alias("neighbour_id"), "common_readers", "similarity")
    top = top_k_per_group(scored.unionByName(back), ["item_id"],
                          [F.desc("similarity"), F.desc("common_readers"), F.asc("neighbour_id")], k)
    return top.select("item_id", F.col("rank").cast("int"), "neighbour_id", "common_readers", "similarity")


def feed_item_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to show next: for each item, the ten whose clicking readers overlap most with its own."""
    clicks = _log(spark, tables_dir, ["user_id", "item_id", "event"]).where("event = 'click'").select("user_id", "item_id")
    return item_neighbours(clicks)


FEED_ITEM_NEIGHBOURS_SQL = """
WITH c AS (SELECT DISTINCT user_id, item_id FROM feed_log WHERE event = 'click'),
n AS (SELECT item_id, count(*) AS n FROM c GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS common_readers
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT p.*, common_readers / (x.n + y.n - common_readers) AS similarity
      FROM p JOIN n x ON p.item_id = x.item_id JOIN n y ON p.neighbour_id = y.item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common_readers DESC, neighbour_id) AS rank FROM s)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbour_id, common_readers, similarity FROM r WHERE rank <= 10
"""


FEED_VISITS_ROLLUP_SQL = f"""
SELECT item_topic, source_topic, age_segment, {_TS.format('b')} AS dt, count(DISTINCT event_id) AS visits
FROM (SELECT *, {_BUCKET} AS b FROM feed_log) x
WHERE item_topic IS NOT NULL AND source_topic IS NOT NULL AND age_segment IS NOT NULL
GROUP BY item_topic, source_topic, age_segment, b
"""

FEED_ENGAGEMENT_ROLLUP_SQL = f"""
SELECT {_TS.format('b')} AS dt, item_topic, event, age_segment, count(DISTINCT user_id) AS unique_users
FROM (SELECT *, {_BUCKET} AS b FROM feed_log) x
WHERE item_topic IS NOT NULL AND event IS NOT NULL AND age_segment IS NOT NULL AND user_id IS NOT NULL
GROUP BY b, item_topic, event, age_segment
"""

_FILTER = ("item_topic IN ('Science', 'Travel', 'Humor') AND age_segment IN ('18-25', '26-30') "
           "AND dt BETWEEN TIMESTAMP '2026-02-02 00:00:00' AND TIMESTAMP '2026-02-15 23:59:00'")

FEED_TOPIC_HISTORY_SQL = f"""
SELECT item_topic, dt, sum(visits) AS visits FROM ({FEED_VISITS_ROLLUP_SQL}) r WHERE {_FILTER} GROUP BY 1, 2
"""

FEED_SOURCE_SHARE_SQL = f"""
WITH r AS (SELECT source_topic, sum(visits) AS visits FROM ({FEED_VISITS_ROLLUP_SQL}) r WHERE {_FILTER} GROUP BY 1)
SELECT source_topic, visits, visits / (SELECT sum(visits) FROM r) AS share FROM r
"""

FEED_ENGAGEMENT_FUNNEL_SQL = f"""
WITH r AS (SELECT event, avg(unique_users) AS avg_unique_users FROM ({FEED_ENGAGEMENT_ROLLUP_SQL}) e
           WHERE {_FILTER} GROUP BY 1)
SELECT event, avg_unique_users, round_even(avg_unique_users / (SELECT max(avg_unique_users) FROM r) * 100, 0) / 100 AS share
FROM r
"""

FEED_EVENT_FUNNEL_SQL = f"""
WITH r AS (SELECT age_segment, user_id, event, {_SEC} AS t, {_SEC} // 86400 AS d FROM feed_log
           WHERE age_segment IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT age_segment, user_id, d, min(t) AS fs FROM r WHERE event = 'show' GROUP BY 1, 2, 3),
c AS (SELECT s.age_segment, s.user_id, s.d, min(r.t) AS fc FROM s JOIN r USING (age_segment, user_id, d)
      WHERE r.event = 'click' AND r.t >= s.fs GROUP BY 1, 2, 3),
v AS (SELECT DISTINCT c.age_segment, c.user_id, c.d FROM c JOIN r USING (age_segment, user_id, d)
      WHERE r.event = 'view' AND r.t >= c.fc),
n AS (SELECT seg.age_segment,
             (SELECT count(*) FROM s WHERE s.age_segment = seg.age_segment) AS n1,
             (SELECT count(*) FROM c WHERE c.age_segment = seg.age_segment) AS n2,
             (SELECT count(*) FROM v WHERE v.age_segment = seg.age_segment) AS n3
      FROM (SELECT DISTINCT age_segment FROM r) seg)
SELECT age_segment, 1 AS step, 'show' AS step_name, n1 AS reader_days, 1.0 AS step_conversion,
       n1 / nullif(n1, 0) AS overall_conversion FROM n
UNION ALL SELECT age_segment, 2, 'click', n2, n2 / nullif(n1, 0), n2 / nullif(n1, 0) FROM n
UNION ALL SELECT age_segment, 3, 'view', n3, n3 / nullif(n2, 0), n3 / nullif(n1, 0) FROM n
"""

FEED_CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS \"distinct\", count(*) - count({c}) AS nulls FROM feed_log"
    for c in [f.name for f in FEED_SCHEMA.fields])

FEED_DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name, (SELECT count({c}) FROM feed_log) AS count,
        (SELECT count(DISTINCT {c}) FROM feed_log) AS "distinct", {c} AS top, count(*) AS freq
        FROM feed_log WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"""
    for c in TEXT_COLUMNS)

FEED_DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM feed_log GROUP BY ALL),
k AS (SELECT event_id, count(*) AS variants, sum(n) AS rows FROM r GROUP BY event_id),
t AS (SELECT sum(rows) AS rows, sum(variants) AS ga, count(*) AS gk, count(*) FILTER (WHERE variants > 1) AS c FROM k)
SELECT 'all' AS subset, rows, ga AS distinct_groups, rows - ga AS surplus, (rows - ga) / rows AS surplus_share,
       c AS conflicting FROM t
UNION ALL SELECT 'event_id', rows, gk, rows - gk, (rows - gk) / rows, c FROM t
"""

FEED_LOG_INGEST_SQL = f"""
SELECT DISTINCT ON (event_id) event_id, {_TS.format(_SEC)} AS event_time, CAST({_TS.format(_SEC)} AS DATE) AS event_date,
       age_segment, event, item_id, item_topic, item_type, source_id, source_topic, source_type, user_id
FROM feed_log
WHERE event_id IS NOT NULL AND event IN ('show', 'click', 'view') AND item_id IS NOT NULL AND user_id IS NOT NULL
  AND ts >= epoch_ms(TIMESTAMP '2026-02-02 00:00:00') AND ts < epoch_ms(TIMESTAMP '2026-02-16 00:00:00')
"""


def feed_log_from_database(spark: SparkSession, url: str, table: str, num_partitions: int = 8,
                           properties: dict | None = None) -> DataFrame:
    """Read the raw feed log from a database table in parallel slices of ``event_id``.

    Column names come back in the log's own spelling and types, whatever the
    database reports (some databases upper-case names and widen text types).
    """
    from bizlens.sources.jdbc import read_jdbc
    df = read_jdbc(spark, url, table, partition_column="event_id", num_partitions=num_partitions,
                   properties=properties)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])

FEED_ROLLUP_REFRESH_SQL = f"""
SELECT * FROM ({FEED_VISITS_ROLLUP_SQL}) r
WHERE dt BETWEEN TIMESTAMP '2026-02-05 18:00:00' AND TIMESTAMP '2026-02-05 19:00:00'
"""


def feed_topic_hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per item topic and UTC hour, with the same hour one day earlier and the relative change.

    The previous day's value comes from an equi-join on the hour shifted by
    24 hours (no window over the whole series); hours without events have no
    row, and a missing previous hour gives null.
    """
    log = _log(spark, tables_dir, ["event_id", "item_topic", "ts"]).where(F.col("item_topic").isNotNull())
    hour = (F.floor(epoch_ms_to_seconds(F.col("ts")) / 3600) * 3600).cast("long")
    per = log.groupBy("item_topic", hour.alias("_h")).agg(F.count_distinct("event_id").alias("visits"))
    prev = per.select("item_topic", (F.col("_h") + 86400).alias("_h"), F.col("visits").alias("previous_day_visits"))
    out = per.join(prev, on=["item_topic", "_h"], how="left")
    return out.select("item_topic", ntz_from_epoch_seconds(F.col("_h")).alias("hour"),
                      F.col("visits").cast("long"), F.col("previous_day_visits").cast("long"),
                      (safe_ratio(F.col("visits"), F.col("previous_day_visits")) - 1).alias("change"))


FEED_TOPIC_HOURLY_TREND_SQL = """
WITH p AS (SELECT item_topic, CAST(floor(floor(ts / 1000.0) / 3600) * 3600 AS BIGINT) AS h,
                  count(DISTINCT event_id) AS visits FROM feed_log WHERE item_topic IS NOT NULL GROUP BY 1, 2)
SELECT a.item_topic, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(a.h) AS hour, a.visits,
       b.visits AS previous_day_visits, a.visits / nullif(b.visits, 0) - 1 AS change
FROM p a LEFT JOIN p b ON a.item_topic = b.item_topic AND b.h = a.h - 86400
"""
