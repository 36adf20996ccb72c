"""Parquet tables by name inside a folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; naming ``columns`` keeps the scan narrow."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema instead of trusting the file footer.

    Columns missing from the files come back null and extra columns are
    ignored, so downstream code always sees the declared layout.
    """
    return spark.read.schema(schema).parquet(path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The streaming file source lists a folder; a single file is named through a
    one-file glob (``feed_log.parque[t]``), which matches exactly that file.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(hpath) and store.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def from_rows(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    """A small literal table (such as a tariff list) with a declared schema."""
    return spark.createDataFrame(list(rows), schema)
