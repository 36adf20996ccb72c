"""Tables that grow by loading files, each exactly once."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.operators.relational import normalize_column_names
from bizlens.sources.sinks import append_table, path_exists

RECORD = "export string, folder string"


def read_export(spark: SparkSession, path: str, schema: StructType, timestamps: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]") -> DataFrame:
    """CSV with a header equal to the names in ``schema``, which are normalised afterwards.

    Quoted fields may hold separators, doubled quotes and line breaks; spaces are kept, and an empty quoted field is
    empty text, while an empty bare one is null.  A file is read by one task, since a line break may be part of a field;
    a header or field that doesn't fit the schema is an error.
    """
    rows = (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("escape", '"').option("nullValue", "\0").option("emptyValue", "").option("mode", "FAILFAST")
            .option("timestampNTZFormat", timestamps).csv(path))
    return normalize_column_names(rows)


def loaded_exports(spark: SparkSession, table: str) -> dict[str, str]:
    """Names of the exports in a table and the folders that hold their rows."""
    record = os.path.join(table, "loaded")
    if not path_exists(spark, record):
        return {}
    # If two runs loaded one export at the same time, the first folder by name counts for all readers.
    rows = spark.read.schema(RECORD).parquet(record).groupBy("export").agg(F.min("folder").alias("folder")).collect()
    return {r.export: r.folder for r in rows}


def load_exports(spark: SparkSession, exports: Iterable[tuple[str, str]], table: str, read: Callable[[str], DataFrame]) -> list[str]:
    """Append the rows of every ``(name, path)`` not loaded before, in the order given; returns the names that were new.

    Rows go to a folder of their own, and one line in the table's record then makes them part of it.  A run that fails
    halfway leaves only rows that no line names, and the next run loads that export anew.
    """
    done, new = loaded_exports(spark, table), []
    for name, path in exports:
        if name in done:
            continue
        folder = f"rows-{uuid.uuid4().hex}"
        append_table(read(path), os.path.join(table, folder))
        append_table(spark.createDataFrame([(name, folder)], RECORD).coalesce(1), os.path.join(table, "loaded"))
        done[name] = folder
        new.append(name)
    return new


def read_loaded(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of the exports loaded so far."""
    folders = [os.path.join(table, folder) for folder in loaded_exports(spark, table).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
