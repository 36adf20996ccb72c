"""Delimited text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             drop_index: bool = False, sep: str = ",") -> DataFrame:
    """Header CSV.  With a ``schema`` nothing is inferred; without one types are
    inferred (a slow extra pass, meant for exploration).  ``drop_index`` removes a
    leading unnamed index column written by tools that export row labels."""
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is not None:
        if drop_index:
            raise ValueError("declare the index column in the schema instead of drop_index")
        df = reader.schema(schema).option("mode", "PERMISSIVE").csv(path)
    else:
        df = reader.option("inferSchema", "true").csv(path)
        if drop_index:
            df = df.drop(df.columns[0])
    return df


def read_delimited(spark: SparkSession, path: str, schema: StructType,
                   sep_pattern: str = "[,\t]", header: bool = True) -> DataFrame:
    """Text whose fields are split by a regular expression (any line may use any separator).

    The CSV reader only accepts one literal separator; here each line is split
    by ``sep_pattern`` and every field is converted with ``try_cast``, so a field
    that cannot be read becomes null instead of failing the job.  Header lines
    (the schema's names joined by any separator) are skipped wherever they
    occur, so files may be concatenated or written in parallel.
    """
    lines = spark.read.text(path)
    fields = F.split(F.col("value"), sep_pattern)
    if header:
        header_re = "^" + sep_pattern.join(re.escape(f.name) for f in schema.fields) + r"\s*$"
        lines = lines.where(~F.col("value").rlike(header_re))
    lines = lines.where(F.length(F.trim(F.col("value"))) > 0)
    cols = [F.trim(fields.getItem(i)).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    return lines.select(*cols)
