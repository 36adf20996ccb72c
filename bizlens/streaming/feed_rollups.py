"""Feed rollups kept up to date from the event log read as a stream.

Design:

* The log is read with a declared schema by the file stream source; progress
  lives in a checkpoint, so a stopped job resumes where it stopped.
* Each event is placed in its minute bucket first and the watermark is set
  on that bucket (watermarks need instants, so the bucket is an instant).
  Late rows up to ``delay`` behind the newest bucket still count in their own
  bucket; state older than the watermark is dropped.
* Re-delivered events (visits) and repeated readers (engagement) are removed
  by streaming deduplication keyed on the bucket, so a copy arriving in a later
  batch never counts twice.
* The aggregate runs in update mode: every micro-batch emits the current
  totals of the buckets it touched.  ``foreachBatch`` merges them into a
  Parquet table partitioned by hour, replacing the touched keys, so that a late
  row rewrites one hour.  A replayed batch writes the same totals again, so
  recovery after a failure is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.timefn import epoch_ms_to_seconds, minute_bucket_seconds, ntz_from_epoch_seconds
from bizlens.plans.feed import (
    ENGAGEMENT_KEYS, FEED_ENGAGEMENT_ROLLUP_SQL, FEED_SCHEMA, FEED_VISITS_ROLLUP_SQL, VISITS_KEYS,
)
from bizlens.sources.sinks import path_exists, replace_partitions
from bizlens.sources.tables import stream_source_path

DEFAULT_DELAY = "3 days"


def _events(spark: SparkSession, source_path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    log = reader.parquet(stream_source_path(spark, source_path))
    return log.withColumn("bucket", F.timestamp_seconds(minute_bucket_seconds(epoch_ms_to_seconds(F.col("ts")))))


def visits_updates(log: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming counts of distinct events per (keys, bucket), emitted in update mode."""
    keyed = log.where(F.col("item_topic").isNotNull() & F.col("source_topic").isNotNull()
                      & F.col("age_segment").isNotNull()).select(*VISITS_KEYS, "bucket", "event_id")
    once = keyed.withWatermark("bucket", delay).dropDuplicates(["event_id", "bucket"])
    return once.groupBy(*VISITS_KEYS, "bucket").agg(F.count(F.lit(1)).alias("visits"))


def engagement_updates(log: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming counts of distinct readers per (bucket, keys), emitted in update mode."""
    keyed = log.where(F.col("item_topic").isNotNull() & F.col("event").isNotNull()
                      & F.col("age_segment").isNotNull() & F.col("user_id").isNotNull()).select(
        "bucket", *ENGAGEMENT_KEYS, "user_id")
    once = keyed.withWatermark("bucket", delay).dropDuplicates(["bucket", *ENGAGEMENT_KEYS, "user_id"])
    return once.groupBy("bucket", *ENGAGEMENT_KEYS).agg(F.count(F.lit(1)).alias("unique_users"))


def _hour(t: Column) -> Column:
    """The hour of a naive time as a number, such as 2026020518."""
    return ((F.year(t) * 100 + F.month(t)) * 100 + F.day(t)) * 100 + F.hour(t)


def _merger(table_path: str, keys: list[str], value: str, columns: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*keys, ntz_from_epoch_seconds(F.unix_seconds("bucket")).alias("dt"),
                            F.col(value).cast("long").alias(value))
        rows = rows.select(*columns).withColumn("dt_hour", _hour(F.col("dt"))).persist()
        try:
            hours = [r[0] for r in rows.select("dt_hour").distinct().collect()]
            if not hours:
                return
            # A few tasks at a time write the hours, however little each holds.
            tasks = min(len(hours), spark.sparkContext.defaultParallelism)
            if not path_exists(spark, table_path):
                (rows.repartition(tasks, "dt_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("dt_hour").parquet(table_path))
                return
            stored = spark.read.schema(rows.schema).parquet(table_path).where(F.col("dt_hour").isin(hours))
            kept = stored.join(rows.select(*keys, "dt"), on=[*keys, "dt"], how="left_anti").select(*columns, "dt_hour")
            replace_partitions(spark, rows.unionByName(kept), table_path, "dt_hour", hours)
        finally:
            rows.unpersist()
    return merge


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed) unless the
    cluster already chose a provider: deduplication state covers days of event ids."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _run(updates: DataFrame, merge, checkpoint: str, available_now: bool, name: str):
    use_rocksdb(updates.sparkSession)
    writer = (updates.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def default_checkpoint(table_path: str) -> str:
    """A stream's progress lies beside its table, so each table has its own."""
    return f"{table_path.rstrip('/')}.checkpoint"


def stream_visits_rollup(spark: SparkSession, source_path: str, table_path: str, checkpoint: str | None = None,
                         delay: str = DEFAULT_DELAY, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the visits rollup stream; returns the running query (``awaitTermination`` to wait)."""
    checkpoint = checkpoint or default_checkpoint(table_path)
    updates = visits_updates(_events(spark, source_path, max_files_per_trigger), delay)
    merge = _merger(table_path, VISITS_KEYS, "visits", [*VISITS_KEYS, "dt", "visits"])
    return _run(updates, merge, checkpoint, available_now, "feed_visits_stream")


def stream_engagement_rollup(spark: SparkSession, source_path: str, table_path: str, checkpoint: str | None = None,
                             delay: str = DEFAULT_DELAY, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the engagement rollup stream; returns the running query."""
    checkpoint = checkpoint or default_checkpoint(table_path)
    updates = engagement_updates(_events(spark, source_path, max_files_per_trigger), delay)
    merge = _merger(table_path, ENGAGEMENT_KEYS, "unique_users", ["dt", *ENGAGEMENT_KEYS, "unique_users"])
    return _run(updates, merge, checkpoint, available_now, "feed_engagement_stream")


def read_rollup(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path).select(*columns)


def _run_to_end(spark, tables_dir, table_path, checkpoint, start, name, columns, max_files_per_trigger):
    from bizlens.session import job_dir
    from bizlens.sources.tables import table_path as source_table
    base = job_dir(spark, name)
    table_path = table_path or f"{base}/rollup"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start(spark, source_table(tables_dir, "feed_log"), table_path, checkpoint,
                  max_files_per_trigger=max_files_per_trigger, available_now=True)
    query.awaitTermination()
    return read_rollup(spark, table_path, columns)


def feed_visits_stream(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the visits rollup table up to date from the feed log read as a stream; returns the table.

    Runs with ``availableNow``: everything new since the checkpoint is
    processed, then the query stops; running it again resumes from the
    checkpoint.
    """
    return _run_to_end(spark, tables_dir, table_path, checkpoint, stream_visits_rollup, "feed_visits_stream",
                       [*VISITS_KEYS, "dt", "visits"], max_files_per_trigger)


def feed_engagement_stream(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the engagement rollup table up to date from the feed log read as a stream; returns the table."""
    return _run_to_end(spark, tables_dir, table_path, checkpoint, stream_engagement_rollup, "feed_engagement_stream",
                       ["dt", *ENGAGEMENT_KEYS, "unique_users"], max_files_per_trigger)


# Once every row has been processed, the stream tables equal the batch rollups.
FEED_VISITS_STREAM_SQL = FEED_VISITS_ROLLUP_SQL

FEED_ENGAGEMENT_STREAM_SQL = FEED_ENGAGEMENT_ROLLUP_SQL
