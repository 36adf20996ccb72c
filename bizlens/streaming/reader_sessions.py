"""Reading sessions kept up to date from the event log read as a stream.

Sessions are merging windows in streaming state: an event joins a session, opens one, or closes the gap between two.  Progress and
state lie in a checkpoint, so a stopped job goes on where it stopped.

There are two modes:

* Without ``delay``, a row counts however late it comes.  All sessions and event ids stay in the state, and every batch writes the
  whole table anew, which suits long triggers.
* With ``delay``, a session is appended once it can no longer change, and the state keeps recent readers only.  Rows later than
  ``delay`` are lost.  This suits an endless log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.timefn import epoch_ms_to_seconds, ntz_from_epoch_seconds
from bizlens.plans.feed import EVENTS, FEED_READER_SESSIONS_SQL, FEED_SCHEMA, SESSION_GAP
from bizlens.session import job_dir
from bizlens.sources.sinks import overwrite_table
from bizlens.sources.tables import stream_source_path, table_path as source_table
from bizlens.streaming.feed_rollups import default_checkpoint, use_rocksdb


def session_updates(log: DataFrame, gap: int = SESSION_GAP, delay: str | None = None) -> DataFrame:
    """Streaming sessions of ``log``; events more than ``gap`` seconds apart lie in different ones."""
    events = log.where("user_id is not null and ts is not null").select(
        "event_id", "user_id", "event", "item_id", F.timestamp_seconds(epoch_ms_to_seconds(F.col("ts"))).alias("at"))
    events = events.withWatermark("at", delay).dropDuplicates(["event_id", "at"]) if delay else events.dropDuplicates(["event_id"])
    sessions = events.groupBy("user_id", F.session_window("at", f"{gap} seconds").alias("window")).agg(
        F.count("*").alias("events"), *[F.count_if(F.col("event") == e).alias(f"{e}s") for e in EVENTS],
        F.size(F.collect_set("item_id")).cast("long").alias("items"))
    start, end = F.unix_seconds("window.start"), F.unix_seconds("window.end") - gap
    return sessions.select("user_id", ntz_from_epoch_seconds(start).alias("session_start"), ntz_from_epoch_seconds(end).alias("session_end"),
                           (end - start).alias("duration_s"), "events", *[f"{e}s" for e in EVENTS], "items")


def stream_reader_sessions(spark: SparkSession, source_path: str, table_path: str, checkpoint: str | None = None, gap: int = SESSION_GAP,
                           delay: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Start the stream; returns the running query.  By default it stops once everything new is processed."""
    use_rocksdb(spark)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sessions = session_updates(reader.parquet(stream_source_path(spark, source_path)), gap, delay)
    writer = sessions.writeStream.option("checkpointLocation", checkpoint or default_checkpoint(table_path)).queryName("feed_sessions_stream")
    if delay:
        writer = writer.outputMode("append").format("parquet").option("path", table_path)
    else:
        writer = writer.outputMode("complete").foreachBatch(lambda table, batch_id: overwrite_table(table, table_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def feed_sessions_stream(spark: SparkSession, tables_dir: str, table_path: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the table of reading sessions up to date from the feed log read as a stream; returns the table."""
    table_path = table_path or f"{job_dir(spark, 'feed_sessions_stream')}/sessions"
    stream_reader_sessions(spark, source_table(tables_dir, "feed_log"), table_path, checkpoint,
                           max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return spark.read.parquet(table_path)


# Once every row has been processed, the table equals the sessions of the whole log.
FEED_SESSIONS_STREAM_SQL = FEED_READER_SESSIONS_SQL
