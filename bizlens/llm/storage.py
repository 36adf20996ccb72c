"""Intermediate tables on the cluster's shared storage, and ordered placement of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from the shared checkpoint folder.

    Later steps read files instead of recomputing the plan, so a lost executor
    costs only the tasks it ran, and values such as partition numbers stay fixed.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def placed_in_order(df: DataFrame, *keys: str) -> DataFrame:
    """Stored rows with a column ``part``: all keys of a part sort before those of the next one.

    Name enough keys to tell frequent values apart, so that they spread over several parts.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(parts, *keys).withColumn("part", F.spark_partition_id()))
