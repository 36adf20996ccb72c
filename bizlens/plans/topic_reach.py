"""How many different readers item topics reach, answered from stored summaries of the feed log.

Readers of single minutes cannot be added up, since many return.  Each (topic, age segment, period) therefore keeps a HyperLogLog
sketch of its readers, and sketches can be merged.  Periods are minutes, hours and days, so a long range is answered from few days
and the hours and minutes at its ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.timefn import epoch_ms_to_seconds, minute_bucket_seconds, seconds_since_epoch
from bizlens.session import job_dir, stored
from bizlens.sources.sinks import append_table
from bizlens.sources.tables import read_table

PERIODS = (60, 3600, 86400)
SKETCH_BITS = 13  # about 1% standard error, at most 8 KB a sketch


def summarise_readers(log: DataFrame, table_path: str) -> None:
    """Add log rows to the stored summaries.

    New sketches are appended and meet the older ones when they are read, so a portion may come late, in any order, or twice.
    """
    keyed = log.where("item_topic is not null and age_segment is not null and ts is not null")
    minute = minute_bucket_seconds(epoch_ms_to_seconds(F.col("ts")))
    cells = keyed.groupBy("item_topic", "age_segment", minute.alias("start")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"))
    cells = stored(cells)
    levels = cells.withColumn("period", F.lit(PERIODS[0]))
    for period in PERIODS[1:]:
        start = (F.col("start") - F.pmod("start", F.lit(period))).alias("start")
        cells = cells.groupBy("item_topic", "age_segment", start).agg(F.hll_union_agg("readers").alias("readers"))
        levels = levels.unionByName(cells.withColumn("period", F.lit(period)))
    append_table(levels, table_path, ["period"])


def topic_reach(summaries: DataFrame, segments: Sequence[str], start: str, end: str) -> DataFrame:
    """Estimated distinct readers per item topic in the minutes ``start`` to ``end``, both included; no segments match nothing."""
    first, last = seconds_since_epoch(start), seconds_since_epoch(end)

    def inside(period: int):
        begin = F.col("start") - F.pmod("start", F.lit(period))
        return (begin >= first) & (begin + period - PERIODS[0] <= last)

    # A period counts if it lies in the range and the next longer one around it does not.
    chosen = F.lit(False)
    for period, longer in zip(PERIODS, (*PERIODS[1:], None)):
        chosen |= (F.col("period") == period) & inside(period) & (~inside(longer) if longer else F.lit(True))
    near = F.col("start").between(first - first % PERIODS[-1], last)
    rows = summaries.where(F.col("age_segment").isin(list(segments)) & near & chosen)
    return rows.groupBy("item_topic").agg(F.hll_sketch_estimate(F.hll_union_agg("readers")).cast("double").alias("readers_estimate"))


def feed_topic_reach(spark: SparkSession, tables_dir: str, table_path: str | None = None, segments: Sequence[str] = ("18-25", "26-30"),
                     start: str = "2026-02-03 07:30:00", end: str = "2026-02-12 19:45:00") -> DataFrame:
    """Dashboard panel: readers per item topic under segment and time filters.  Summarises the log first if ``table_path`` is not given."""
    if not table_path:
        table_path = f"{job_dir(spark, 'topic_reach')}/readers"
        summarise_readers(read_table(spark, tables_dir, "feed_log", ["item_topic", "age_segment", "ts", "user_id"]), table_path)
    return topic_reach(spark.read.parquet(table_path), segments, start, end)
