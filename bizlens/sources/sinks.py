"""Table writers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _partitioned_writer(df: DataFrame, mode: str, partition_by: Sequence[str]):
    if not partition_by:
        return df.write.mode(mode)
    # Cluster rows by partition value before writing so each task writes few partitions (no
    # tasks x partitions small files); adaptive execution splits an oversized partition value
    # into several tasks and merges small ones.
    return df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table."""
    _partitioned_writer(df, "append", partition_by).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole Parquet table; rerunning a full load gives the same table."""
    _partitioned_writer(df, "overwrite", partition_by).option("partitionOverwriteMode", "static").parquet(path)


def _delete_own(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def replace_partitions(spark: SparkSession, new_rows: DataFrame, path: str, partition_col: str,
                       partitions: Sequence, keep_existing=None) -> None:
    """Replace some partitions of a partitioned Parquet table.

    ``partitions`` lists the partition values being replaced.  For each of
    them, the stored rows for which ``keep_existing`` (a Column over the
    stored rows) holds are carried over and ``new_rows`` are added.  The result
    is staged first, because Spark cannot overwrite files it is reading in the
    same job, and then written with dynamic partition overwrite, which touches
    only those partitions.  A partition left with no rows is overwritten by an
    empty file set.  The staging folder is made by this call and removed by it,
    unless the write fails: then it may hold the only copy of the carried-over rows, and the error names it.
    """
    from pyspark.sql import functions as F

    values = list(partitions)
    if not values:
        return
    exists = path_exists(spark, path)
    combined = new_rows
    if exists and keep_existing is not None:
        stored = spark.read.parquet(path).where(F.col(partition_col).isin(values)).where(keep_existing)
        combined = new_rows.unionByName(stored.select(*new_rows.columns))
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    _partitioned_writer(combined, "overwrite", [partition_col]).parquet(staging)
    try:
        staged = spark.read.parquet(staging).select(*new_rows.columns)
        present = {r[0] for r in staged.select(partition_col).distinct().collect()}
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
         .parquet(path))
        for value in values:
            if value not in present and exists:
                empty = staged.where(F.lit(False)).drop(partition_col)
                empty.write.mode("overwrite").parquet(os.path.join(path, f"{partition_col}={value}"))
    except Exception as error:
        raise RuntimeError(f"{path} may be incomplete; all its new and carried-over rows are kept in {staging}") from error
    _delete_own(spark, staging)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def replace_time_range(spark: SparkSession, new_rows: DataFrame, path: str, time_col: str, start, end,
                       partition_col: str = "dt_date") -> None:
    """Replace the rows with ``start <= time_col <= end`` of a date-partitioned table by ``new_rows``.

    ``new_rows`` must hold exactly the recomputed rows of the range (with the
    partition column).  Stored rows of the touched dates outside the range are
    kept; rerunning with the same rows leaves the table unchanged.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    def parse(v):
        return dt.datetime.fromisoformat(v) if isinstance(v, str) else v

    s, e = parse(start), parse(end)
    lo = F.lit(s.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(e.isoformat(sep=" ")).cast("timestamp_ntz")
    days = [(s.date() + dt.timedelta(days=i)) for i in range((e.date() - s.date()).days + 1)]
    outside = ~((F.col(time_col) >= lo) & (F.col(time_col) <= hi))
    replace_partitions(spark, new_rows, path, partition_col, days, outside)
