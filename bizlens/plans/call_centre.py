"""Call-centre statistics of a virtual telephony service (``call_log``).

The export has one row per client, day, direction, internal flag, operator
and missed flag.  ``call_log_clean`` defines the rows the operator analyses
work on; the dashboard panels use their own lighter cleaning (every row with
a null removed, exact repeats once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.distributions import normal_two_sided_p
from bizlens.functions.numeric import safe_ratio
from bizlens.functions.timefn import wall_clock_date, week_start
from bizlens.operators.cleaning import check_rules
from bizlens.operators.ml import fit_standardizer, kmeans_segments, standardized
from bizlens.operators.profile import cast_report, null_profile
from bizlens.operators.stats import box_stats, proportion_z
from bizlens.session import job_dir
from bizlens.sources.sinks import overwrite_table
from bizlens.sources.tables import read_table, read_with_schema, table_path

CALL_LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("date", T.StringType()),
    T.StructField("direction", T.StringType()), T.StructField("internal", T.BooleanType()),
    T.StructField("operator_id", T.LongType()), T.StructField("is_missed_call", T.BooleanType()),
    T.StructField("calls_count", T.IntegerType()), T.StructField("call_duration", T.IntegerType()),
    T.StructField("total_call_duration", T.IntegerType())])

DAY_SECONDS = 86400
FEATURES = ["records", "in_share", "internal_share", "missed_share", "mean_calls", "mean_total_duration"]

# Penalty thresholds: a point for missed records per call above, waiting share above,
# outgoing calls below and calls per record below these values.
MTC_MAX, WPS_MAX, OUTGOING_MIN, CPU_MIN = 0.12, 0.34, 11, 1.6


def _raw(spark, tables_dir) -> DataFrame:
    return read_with_schema(spark, table_path(tables_dir, "call_log"), CALL_LOG_SCHEMA)


def clean_call_log(raw: DataFrame) -> DataFrame:
    """Rows with an operator and an internal flag, exact repeats once, durations within a day.

    ``call_date`` is the wall-clock date written in the date text (its offset is
    dropped, not converted) and ``waiting_time = total - talk``.
    """
    kept = raw.where(F.col("operator_id").isNotNull() & F.col("internal").isNotNull()).distinct()
    kept = kept.where((F.col("call_duration") <= DAY_SECONDS) & (F.col("total_call_duration") <= DAY_SECONDS))
    return kept.select("user_id", wall_clock_date(F.col("date")).alias("call_date"), "direction", "internal",
                       "operator_id", "is_missed_call", "calls_count", "call_duration", "total_call_duration",
                       (F.col("total_call_duration") - F.col("call_duration")).cast("int").alias("waiting_time"))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, in rule order: ``(step, rule, removed, rows_left)``.

    Complete rows are counted per distinct row (their multiplicity), so one
    aggregation over those groups gives the rows before and after removing
    repeats and the over-a-day rows among the distinct ones.
    """
    complete = raw.where(F.col("operator_id").isNotNull() & F.col("internal").isNotNull())
    groups = complete.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    in_day = (F.col("call_duration") <= DAY_SECONDS) & (F.col("total_call_duration") <= DAY_SECONDS)
    c = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("c1"), F.count(F.lit(1)).alias("c2"),
                   F.count_if(in_day).alias("c3"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = c.withColumn("c0", total)
    names = ["incomplete", "repeated", "over_a_day"]
    entries = [F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("rule"),
                        (F.col(f"c{i}") - F.col(f"c{i + 1}")).cast("long").alias("removed"),
                        F.col(f"c{i + 1}").cast("long").alias("rows_left")) for i, n in enumerate(names)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _clean(spark, tables_dir) -> DataFrame:
    return clean_call_log(_raw(spark, tables_dir))


def call_log_clean(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                   report_path: str | None = None) -> DataFrame:
    """Load the export with a declared schema, clean it, write the clean table and the removal report.

    Without paths both go to a fresh folder under the cluster's shared folder.
    Returns the clean table as written.
    """
    raw = _raw(spark, tables_dir)
    clean = clean_call_log(raw)
    base = job_dir(spark, "call_log_clean")
    overwrite_table(cleaning_report(raw), report_path or f"{base}/report")
    output_path = output_path or f"{base}/clean"
    overwrite_table(clean, output_path)
    return spark.read.parquet(output_path)


def agent_kpis(clean: DataFrame) -> DataFrame:
    """Per operator: records, calls, missed records, durations and the ratios CPU, MTC, WPS, outgoing calls."""
    agg = clean.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("calls_count").alias("calls"),
        F.count_if("is_missed_call").alias("missed_records"),
        F.sum("total_call_duration").alias("total_duration"), F.sum("call_duration").alias("talk_duration"),
        F.sum("waiting_time").alias("waiting_time"),
        F.sum(F.when(F.col("direction") == "out", F.col("calls_count"))).alias("outgoing_calls"))
    return agg.select(
        "operator_id", *[F.col(c).cast("long").alias(c) for c in
                         ("records", "calls", "missed_records", "total_duration", "talk_duration", "waiting_time")],
        safe_ratio(F.col("calls"), F.col("records")).alias("cpu"),
        safe_ratio(F.col("missed_records"), F.col("calls")).alias("mtc"),
        safe_ratio(F.col("waiting_time"), F.col("total_duration")).alias("wps"),
        F.col("outgoing_calls").cast("long"))


def call_agent_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator: records, calls, calls per record, missed records per call, waiting share, outgoing calls."""
    return agent_kpis(_clean(spark, tables_dir))


def penalty_score(kpis: DataFrame) -> DataFrame:
    """One point per broken rule; a missing ratio breaks no rule."""
    pts = {"mtc_point": F.col("mtc") > MTC_MAX, "wps_point": F.col("wps") > WPS_MAX,
           "outgoing_point": F.col("outgoing_calls") < OUTGOING_MIN, "cpu_point": F.col("cpu") < CPU_MIN}
    out = kpis.select("operator_id", *[F.coalesce(v, F.lit(False)).alias(k) for k, v in pts.items()])
    score = sum((F.col(k).cast("int") for k in pts), F.lit(0))
    return out.withColumn("score", score.cast("int"))


def call_penalty_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalty score 0-4 per operator."""
    return penalty_score(call_agent_kpis(spark, tables_dir))


def call_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators breaking each rule, and operators per score, with shares of all operators."""
    scores = call_penalty_score(spark, tables_dir)
    rules = ["mtc", "wps", "outgoing", "cpu"]
    agg = scores.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(f"{r}_point").alias(r) for r in rules],
                     *[F.count_if(F.col("score") == s).alias(f"s{s}") for s in range(5)])
    entries = [F.struct(F.lit("rule").alias("kind"), F.lit(r).alias("value"), F.col(r).cast("long").alias("operators"))
               for r in rules]
    entries += [F.struct(F.lit("score").alias("kind"), F.lit(str(s)).alias("value"),
                         F.col(f"s{s}").cast("long").alias("operators")) for s in range(5)]
    long = agg.select(F.explode(F.array(*entries)).alias("e"), "_n").select(
        "e.*", F.try_divide(F.col("e.operators").cast("double"), F.col("_n").cast("double")).alias("share"))
    return long.where((F.col("kind") == "rule") | (F.col("operators") > 0))


def call_share_tests(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Per dimension (internal, direction) and score 0-4: z-test of the share of operators at that score."""
    clean = _clean(spark, tables_dir)
    scores = penalty_score(agent_kpis(clean))
    flags = clean.groupBy("operator_id").agg(
        F.max(~F.col("internal")).alias("int_a"), F.max(F.col("internal")).alias("int_b"),
        F.max(F.col("direction") == "in").alias("dir_a"), F.max(F.col("direction") == "out").alias("dir_b"))
    ops = flags.join(scores.select("operator_id", "score"), on="operator_id", how="inner")
    aggs = []
    for f in ("int_a", "int_b", "dir_a", "dir_b"):
        aggs.append(F.count_if(F.col(f)).alias(f"n_{f}"))
        aggs += [F.count_if(F.col(f) & (F.col("score") == s)).alias(f"x_{f}_{s}") for s in range(5)]
    wide = ops.agg(*aggs)
    entries = []
    for dim, pre in (("internal", "int"), ("direction", "dir")):
        for s in range(5):
            entries.append(F.struct(F.lit(dim).alias("dimension"), F.lit(s).alias("score"),
                                    F.col(f"x_{pre}_a_{s}").cast("long").alias("x_a"), F.col(f"n_{pre}_a").cast("long").alias("n_a"),
                                    F.col(f"x_{pre}_b_{s}").cast("long").alias("x_b"), F.col(f"n_{pre}_b").cast("long").alias("n_b")))
    long = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    z = proportion_z(F.col("x_a"), F.col("n_a"), F.col("x_b"), F.col("n_b"))
    return (long.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z")))
            .withColumn("reject", F.col("p_value") < alpha))


def agent_features(clean: DataFrame) -> DataFrame:
    """One feature row per operator: records and the means of direction, internal, missed, calls, duration."""
    return clean.groupBy("operator_id").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.avg((F.col("direction") == "in").cast("double")).alias("in_share"),
        F.avg(F.col("internal").cast("double")).alias("internal_share"),
        F.avg(F.col("is_missed_call").cast("double")).alias("missed_share"),
        F.avg(F.col("calls_count").cast("double")).alias("mean_calls"),
        F.avg(F.col("total_call_duration").cast("double")).alias("mean_total_duration"))


def call_agent_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering features per operator."""
    return agent_features(_clean(spark, tables_dir))


def call_agent_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means segments of operators on population-standardised features (a constant feature becomes 0)."""
    feats = call_agent_features(spark, tables_dir)
    stats = fit_standardizer(feats, FEATURES)
    z = feats.select("operator_id", *[standardized(c, stats, 0.0).alias(c) for c in FEATURES])
    return kmeans_segments(z, "operator_id", FEATURES, k=k, seed=seed)


def call_cluster_profile(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Operators, mean raw features and mean penalty score per cluster."""
    clusters = call_agent_clusters(spark, tables_dir, k=k, seed=seed)
    clean = _clean(spark, tables_dir)
    feats = agent_features(clean)
    scores = penalty_score(agent_kpis(clean)).select("operator_id", "score")
    joined = clusters.join(feats, on="operator_id").join(scores, on="operator_id")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("operators"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES],
        F.avg(F.col("score").cast("double")).alias("mean_score"))


def _dashboard_rows(spark, tables_dir) -> DataFrame:
    raw = read_table(spark, tables_dir, "call_log")
    return raw.dropna(how="any").distinct().withColumn("day", wall_clock_date(F.col("date")))


def duration_panel(rows: DataFrame, directions: Sequence[str]) -> DataFrame:
    """Daily talk time per chosen direction, and record counts and shares per internal flag."""
    sel = rows.where(F.col("direction").isin(list(directions))) if directions else rows.where(F.lit(False))
    daily = sel.groupBy("day", "direction").agg(F.sum("call_duration").cast("long").alias("value")).select(
        F.lit("duration").alias("kind"), "day", "direction", F.lit(None).cast("boolean").alias("internal"),
        "value", F.lit(None).cast("double").alias("share"))
    split = sel.groupBy("internal").agg(F.count(F.lit(1)).cast("long").alias("value"))
    total = sel.agg(F.count(F.lit(1))).scalar()
    pie = split.select(F.lit("internal").alias("kind"), F.lit(None).cast("date").alias("day"),
                       F.lit(None).cast("string").alias("direction"), "internal", "value",
                       (F.col("value") / total.cast("double")).alias("share"))
    return daily.unionByName(pie)


def call_duration_panel(spark: SparkSession, tables_dir: str, directions: Sequence[str] = ("in", "out")) -> DataFrame:
    """Dashboard panel: daily talk time per direction; internal against external record counts."""
    return duration_panel(_dashboard_rows(spark, tables_dir), directions)


def volume_panel(rows: DataFrame, internal_values: Sequence[bool]) -> DataFrame:
    """Daily record count per chosen internal flag, and records and shares per direction."""
    sel = rows.where(F.col("internal").isin(list(internal_values))) if internal_values else rows.where(F.lit(False))
    daily = sel.groupBy("day", "internal").agg(F.count(F.lit(1)).cast("long").alias("value")).select(
        F.lit("daily").alias("kind"), "day", "internal", F.lit(None).cast("string").alias("direction"),
        "value", F.lit(None).cast("double").alias("share"))
    split = sel.groupBy("direction").agg(F.count(F.lit(1)).cast("long").alias("value"))
    total = sel.agg(F.count(F.lit(1))).scalar()
    pie = split.select(F.lit("direction").alias("kind"), F.lit(None).cast("date").alias("day"),
                       F.lit(None).cast("boolean").alias("internal"), "direction", "value",
                       (F.col("value") / total.cast("double")).alias("share"))
    return daily.unionByName(pie)


def call_volume_panel(spark: SparkSession, tables_dir: str, internal_values: Sequence[bool] = (True, False)) -> DataFrame:
    """Dashboard panel: daily records per internal flag; inbound against outbound record counts."""
    return volume_panel(_dashboard_rows(spark, tables_dir), internal_values)


def call_duration_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of talk and total durations per direction, before trimming long rows."""
    raw = read_table(spark, tables_dir, "call_log")
    rows = raw.where(F.col("operator_id").isNotNull() & F.col("internal").isNotNull()).distinct()
    long = rows.select("direction", F.explode(F.array(
        F.struct(F.lit("call_duration").alias("measure"), F.col("call_duration").cast("double").alias("v")),
        F.struct(F.lit("total_call_duration").alias("measure"), F.col("total_call_duration").cast("double").alias("v")),
    )).alias("e")).select("e.measure", "direction", "e.v")
    stats = box_stats(long, "v", by=["measure", "direction"])
    over = long.groupBy("measure", "direction").agg(F.count_if(F.col("v") > DAY_SECONDS).alias("over_day"))
    return stats.join(over, on=["measure", "direction"]).select(
        "measure", "direction", F.col("rows").cast("long"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long"), F.col("over_day").cast("long"))


def call_log_cast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text fields of the export convert to their intended types, with failure counts."""
    raw = read_table(spark, tables_dir, "call_log")
    text = lambda c: F.col(c).cast("string")
    casts = {
        "date": ("timestamp", F.try_to_timestamp(text("date"), F.lit("yyyy-MM-dd HH:mm:ssXXX"))),
        "direction": ("boolean", F.when(text("direction") == "in", F.lit(True)).when(text("direction") == "out", F.lit(False))),
    }
    # Integer columns are those of Spark type int; the 64-bit ids are bigint and keep that type.
    for f in raw.schema.fields:
        if f.dataType.simpleString() == "int":
            casts[f.name] = ("int", text(f.name).try_cast("int"))
    return cast_report(raw, casts)


def call_log_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the export: type, rows, nulls and null share."""
    return null_profile(read_table(spark, tables_dir, "call_log"))


def call_log_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the export's domain rules in one pass (a null in a tested column violates)."""
    raw = read_table(spark, tables_dir, "call_log")
    rules = {
        "direction_valid": F.col("direction").isin("in", "out"),
        "count_positive": F.col("calls_count") >= 1,
        "talk_within_total": F.col("call_duration") <= F.col("total_call_duration"),
        "total_within_day": F.col("total_call_duration") <= DAY_SECONDS,
        "missed_no_talk": ~F.col("is_missed_call") | (F.col("call_duration") == 0),
        "operator_present": F.col("operator_id").isNotNull(),
    }
    return check_rules(raw, rules)


_CLEAN = """(SELECT user_id, CAST(substr(date, 1, 10) AS DATE) AS call_date, direction, internal, operator_id,
        is_missed_call, calls_count, call_duration, total_call_duration,
        CAST(total_call_duration - call_duration AS INTEGER) AS waiting_time
 FROM (SELECT DISTINCT * FROM call_log WHERE operator_id IS NOT NULL AND internal IS NOT NULL)
 WHERE call_duration <= 86400 AND total_call_duration <= 86400)"""

def missed_share_trend(log: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share of missed inbound records per client and week, with a test between the client's first and last week."""
    weeks = log.distinct().where("direction = 'in'").groupBy(
        "user_id", week_start(wall_clock_date(F.col("date"))).alias("week")).agg(
        F.count("*").alias("records"), F.count_if("is_missed_call").alias("missed"))
    client = Window.partitionBy("user_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    both = weeks.withColumns({f"{c}_{end}": pick(c).over(client) for c in ("week", "records", "missed")
                              for end, pick in (("f", F.first), ("l", F.last))})
    z = F.when(F.col("week_f") < F.col("week_l"), proportion_z(*map(F.col, ("missed_l", "records_l", "missed_f", "records_f"))))
    return (both.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z")))
            .select("user_id", "week", "records", "missed", (F.col("missed") / F.col("records")).alias("missed_share"), "z", "p_value",
                    (F.col("p_value") < alpha).alias("reject")))


def call_missed_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of missed inbound records per client, and whether it changed from the first to the last week."""
    return missed_share_trend(_raw(spark, tables_dir))


CALL_LOG_CLEAN_SQL = "SELECT * FROM " + _CLEAN

_KPIS = f"""(SELECT operator_id, count(*) AS records, sum(calls_count) AS calls,
        count(*) FILTER (WHERE is_missed_call) AS missed_records, sum(total_call_duration) AS total_duration,
        sum(call_duration) AS talk_duration, sum(waiting_time) AS waiting_time,
        sum(calls_count) / count(*) AS cpu,
        count(*) FILTER (WHERE is_missed_call) / nullif(sum(calls_count), 0) AS mtc,
        sum(waiting_time) / nullif(sum(total_call_duration), 0) AS wps,
        sum(calls_count) FILTER (WHERE direction = 'out') AS outgoing_calls
 FROM {_CLEAN} c GROUP BY operator_id)"""

CALL_AGENT_KPIS_SQL = "SELECT * FROM " + _KPIS

_SCORES = f"""(SELECT operator_id, coalesce(mtc > 0.12, false) AS mtc_point, coalesce(wps > 0.34, false) AS wps_point,
        coalesce(outgoing_calls < 11, false) AS outgoing_point, coalesce(cpu < 1.6, false) AS cpu_point
 FROM {_KPIS} k)"""

CALL_PENALTY_SCORE_SQL = f"""
SELECT *, CAST(mtc_point::INT + wps_point::INT + outgoing_point::INT + cpu_point::INT AS INTEGER) AS score
FROM {_SCORES} s
"""

CALL_SCORE_DISTRIBUTION_SQL = f"""
WITH s AS ({CALL_PENALTY_SCORE_SQL}), n AS (SELECT count(*) AS n FROM s)
SELECT 'rule' AS kind, 'mtc' AS value, count(*) FILTER (WHERE mtc_point) AS operators,
       count(*) FILTER (WHERE mtc_point) / (SELECT n FROM n) AS share FROM s
UNION ALL SELECT 'rule', 'wps', count(*) FILTER (WHERE wps_point), count(*) FILTER (WHERE wps_point) / (SELECT n FROM n) FROM s
UNION ALL SELECT 'rule', 'outgoing', count(*) FILTER (WHERE outgoing_point),
       count(*) FILTER (WHERE outgoing_point) / (SELECT n FROM n) FROM s
UNION ALL SELECT 'rule', 'cpu', count(*) FILTER (WHERE cpu_point), count(*) FILTER (WHERE cpu_point) / (SELECT n FROM n) FROM s
UNION ALL SELECT 'score', CAST(score AS VARCHAR), count(*), count(*) / (SELECT n FROM n) FROM s GROUP BY score
"""

CALL_AGENT_FEATURES_SQL = f"""
SELECT operator_id, count(*) AS records, avg(CASE WHEN direction = 'in' THEN 1.0 ELSE 0.0 END) AS in_share,
       avg(CAST(internal AS DOUBLE)) AS internal_share, avg(CAST(is_missed_call AS DOUBLE)) AS missed_share,
       avg(CAST(calls_count AS DOUBLE)) AS mean_calls, avg(CAST(total_call_duration AS DOUBLE)) AS mean_total_duration
FROM {_CLEAN} c GROUP BY operator_id
"""

_DASH = """(SELECT *, CAST(substr(date, 1, 10) AS DATE) AS day FROM (SELECT DISTINCT * FROM call_log
 WHERE user_id IS NOT NULL AND date IS NOT NULL AND direction IS NOT NULL AND internal IS NOT NULL
   AND operator_id IS NOT NULL AND is_missed_call IS NOT NULL AND calls_count IS NOT NULL
   AND call_duration IS NOT NULL AND total_call_duration IS NOT NULL))"""

CALL_DURATION_PANEL_SQL = f"""
WITH d AS (SELECT * FROM {_DASH} x WHERE direction IN ('in', 'out'))
SELECT 'duration' AS kind, day, direction, CAST(NULL AS BOOLEAN) AS internal, sum(call_duration) AS value,
       CAST(NULL AS DOUBLE) AS share FROM d GROUP BY day, direction
UNION ALL
SELECT 'internal', NULL, NULL, internal, count(*), count(*) / (SELECT count(*) FROM d) FROM d GROUP BY internal
"""

CALL_VOLUME_PANEL_SQL = f"""
WITH d AS (SELECT * FROM {_DASH} x WHERE internal IN (true, false))
SELECT 'daily' AS kind, day, internal, CAST(NULL AS VARCHAR) AS direction, count(*) AS value,
       CAST(NULL AS DOUBLE) AS share FROM d GROUP BY day, internal
UNION ALL
SELECT 'direction', NULL, NULL, direction, count(*), count(*) / (SELECT count(*) FROM d) FROM d GROUP BY direction
"""

CALL_DURATION_BOX_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM call_log WHERE operator_id IS NOT NULL AND internal IS NOT NULL),
l AS (SELECT 'call_duration' AS measure, direction, CAST(call_duration AS DOUBLE) AS v FROM r
      UNION ALL SELECT 'total_call_duration', direction, CAST(total_call_duration AS DOUBLE) FROM r),
q AS (SELECT measure, direction, count(*) AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.measure, f.direction, f.rows, f.q1, f.median, f.q3,
       min(v) FILTER (WHERE v BETWEEN lo AND hi) AS lower_whisker, max(v) FILTER (WHERE v BETWEEN lo AND hi) AS upper_whisker,
       count(*) FILTER (WHERE v < lo OR v > hi) AS outliers, count(*) FILTER (WHERE v > 86400) AS over_day
FROM f JOIN l USING (measure, direction) GROUP BY ALL
"""

CALL_LOG_NULL_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS rows, count(*) - count(user_id) AS c1, count(*) - count(date) AS c2,
                  count(*) - count(direction) AS c3, count(*) - count(internal) AS c4, count(*) - count(operator_id) AS c5,
                  count(*) - count(is_missed_call) AS c6, count(*) - count(calls_count) AS c7,
                  count(*) - count(call_duration) AS c8, count(*) - count(total_call_duration) AS c9 FROM call_log)
SELECT * FROM (
  SELECT 1 AS position, 'user_id' AS column_name, 'bigint' AS spark_type, rows, c1 AS nulls, c1 / rows AS null_share FROM n
  UNION ALL SELECT 2, 'date', 'string', rows, c2, c2 / rows FROM n
  UNION ALL SELECT 3, 'direction', 'string', rows, c3, c3 / rows FROM n
  UNION ALL SELECT 4, 'internal', 'boolean', rows, c4, c4 / rows FROM n
  UNION ALL SELECT 5, 'operator_id', 'bigint', rows, c5, c5 / rows FROM n
  UNION ALL SELECT 6, 'is_missed_call', 'boolean', rows, c6, c6 / rows FROM n
  UNION ALL SELECT 7, 'calls_count', 'int', rows, c7, c7 / rows FROM n
  UNION ALL SELECT 8, 'call_duration', 'int', rows, c8, c8 / rows FROM n
  UNION ALL SELECT 9, 'total_call_duration', 'int', rows, c9, c9 / rows FROM n)
"""

CALL_LOG_RULE_CHECK_SQL = """
WITH r AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE NOT coalesce(direction IN ('in', 'out'), false)) AS v1,
  count(*) FILTER (WHERE NOT coalesce(calls_count >= 1, false)) AS v2,
  count(*) FILTER (WHERE NOT coalesce(call_duration <= total_call_duration, false)) AS v3,
  count(*) FILTER (WHERE NOT coalesce(total_call_duration <= 86400, false)) AS v4,
  count(*) FILTER (WHERE NOT coalesce(NOT is_missed_call OR call_duration = 0, false)) AS v5,
  count(*) FILTER (WHERE operator_id IS NULL) AS v6 FROM call_log)
SELECT 'direction_valid' AS rule, v1 AS violations, v1 / n AS share FROM r
UNION ALL SELECT 'count_positive', v2, v2 / n FROM r
UNION ALL SELECT 'talk_within_total', v3, v3 / n FROM r
UNION ALL SELECT 'total_within_day', v4, v4 / n FROM r
UNION ALL SELECT 'missed_no_talk', v5, v5 / n FROM r
UNION ALL SELECT 'operator_present', v6, v6 / n FROM r
"""

CALL_LOG_CAST_REPORT_SQL = """
WITH f AS (SELECT count(*) FILTER (WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S%z') IS NULL) AS f_date,
                  count(*) FILTER (WHERE direction IS NULL OR direction NOT IN ('in', 'out')) AS f_direction,
                  count(*) FILTER (WHERE try_cast(calls_count AS INTEGER) IS NULL) AS f_calls_count,
                  count(*) FILTER (WHERE try_cast(call_duration AS INTEGER) IS NULL) AS f_call_duration,
                  count(*) FILTER (WHERE try_cast(total_call_duration AS INTEGER) IS NULL) AS f_total_call_duration
           FROM call_log)
SELECT 'date' AS column_name, 'timestamp' AS target_type, f_date AS failures, f_date = 0 AS castable FROM f
UNION ALL SELECT 'direction', 'boolean', f_direction, f_direction = 0 FROM f
UNION ALL SELECT 'calls_count', 'int', f_calls_count, f_calls_count = 0 FROM f
UNION ALL SELECT 'call_duration', 'int', f_call_duration, f_call_duration = 0 FROM f
UNION ALL SELECT 'total_call_duration', 'int', f_total_call_duration, f_total_call_duration = 0 FROM f
"""


def call_operator_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, records, talk and waiting time per operator and day, with the operator's share of the day's calls."""
    clean = _clean(spark, tables_dir)
    per = clean.groupBy("operator_id", "call_date").agg(
        F.count(F.lit(1)).cast("long").alias("records"), F.sum("calls_count").cast("long").alias("calls"),
        F.sum("call_duration").cast("long").alias("talk_duration"),
        F.sum("waiting_time").cast("long").alias("waiting_time"))
    day = per.groupBy("call_date").agg(F.sum("calls").alias("_day_calls"))
    return per.join(day, on="call_date").select(
        "operator_id", "call_date", "records", "calls", "talk_duration", "waiting_time",
        safe_ratio(F.col("calls"), F.col("_day_calls")).alias("share_of_day"))


CALL_OPERATOR_DAILY_LOAD_SQL = f"""
WITH p AS (SELECT operator_id, call_date, count(*) AS records, sum(calls_count) AS calls,
                  sum(call_duration) AS talk_duration, sum(waiting_time) AS waiting_time FROM {_CLEAN} c GROUP BY 1, 2)
SELECT operator_id, call_date, records, calls, talk_duration, waiting_time,
       calls / sum(calls) OVER (PARTITION BY call_date) AS share_of_day FROM p
"""
