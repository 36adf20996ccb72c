"""Time coverage of every timestamped raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.timefn import epoch_ms_to_seconds, ntz_from_epoch_seconds, wall_clock_date
from bizlens.operators.profile import time_coverage
from bizlens.sources.tables import read_table


def tables_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last moment, span in days and non-null values per (table, time column)."""
    specs = [
        ("feed_log", "ts", lambda c: ntz_from_epoch_seconds(epoch_ms_to_seconds(c))),
        ("visits", "start_ts", None), ("purchases", "buy_ts", None), ("ad_costs", "dt", None),
        ("ab_orders", "date", None), ("call_log", "date", wall_clock_date), ("calls", "call_date", None),
        ("messages", "message_date", None), ("internet", "session_date", None),
    ]
    parts = []
    for table, col, conv in specs:
        df = read_table(spark, tables_dir, table, [col])
        t = conv(F.col(col)) if conv else F.col(col)
        parts.append(time_coverage(df, t, table, col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLES_TIME_COVERAGE_SQL = """
SELECT 'feed_log' AS table_name, 'ts' AS column_name,
       TIMESTAMP '1970-01-01' + to_seconds(min(floor(ts / 1000.0))) AS first,
       TIMESTAMP '1970-01-01' + to_seconds(max(floor(ts / 1000.0))) AS last,
       CAST(date_diff('day', CAST(TIMESTAMP '1970-01-01' + to_seconds(min(floor(ts / 1000.0))) AS DATE),
                      CAST(TIMESTAMP '1970-01-01' + to_seconds(max(floor(ts / 1000.0))) AS DATE)) AS INTEGER) AS span_days,
       count(ts) AS rows FROM feed_log
UNION ALL SELECT 'visits', 'start_ts', min(start_ts), max(start_ts),
       CAST(date_diff('day', CAST(min(start_ts) AS DATE), CAST(max(start_ts) AS DATE)) AS INTEGER), count(start_ts) FROM visits
UNION ALL SELECT 'purchases', 'buy_ts', min(buy_ts), max(buy_ts),
       CAST(date_diff('day', CAST(min(buy_ts) AS DATE), CAST(max(buy_ts) AS DATE)) AS INTEGER), count(buy_ts) FROM purchases
UNION ALL SELECT 'ad_costs', 'dt', CAST(min(dt) AS TIMESTAMP), CAST(max(dt) AS TIMESTAMP),
       CAST(date_diff('day', min(dt), max(dt)) AS INTEGER), count(dt) FROM ad_costs
UNION ALL SELECT 'ab_orders', 'date', CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
       CAST(date_diff('day', min(date), max(date)) AS INTEGER), count(date) FROM ab_orders
UNION ALL SELECT 'call_log', 'date', CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP),
       CAST(date_diff('day', min(d), max(d)) AS INTEGER), count(d)
       FROM (SELECT try_cast(substr(date, 1, 10) AS DATE) AS d FROM call_log)
UNION ALL SELECT 'calls', 'call_date', CAST(min(call_date) AS TIMESTAMP), CAST(max(call_date) AS TIMESTAMP),
       CAST(date_diff('day', min(call_date), max(call_date)) AS INTEGER), count(call_date) FROM calls
UNION ALL SELECT 'messages', 'message_date', CAST(min(message_date) AS TIMESTAMP), CAST(max(message_date) AS TIMESTAMP),
       CAST(date_diff('day', min(message_date), max(message_date)) AS INTEGER), count(message_date) FROM messages
UNION ALL SELECT 'internet', 'session_date', CAST(min(session_date) AS TIMESTAMP), CAST(max(session_date) AS TIMESTAMP),
       CAST(date_diff('day', min(session_date), max(session_date)) AS INTEGER), count(session_date) FROM internet
"""
