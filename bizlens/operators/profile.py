"""Profiling: nulls, zeros, duplicates, distinct values and numeric summaries.

Each profile is one aggregation over the table whose single wide result row
is turned into one row per column with ``explode`` of an array of structs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long_rows(wide: DataFrame, entries: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column in table order: ``position, column_name, spark_type, rows, nulls, null_share``."""
    cols = list(cols) if cols else df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("spark_type"), F.col("_rows").cast("long").alias("rows"),
                        F.col(f"_n{i}").cast("long").alias("nulls"),
                        F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows").cast("double")).alias("null_share"))
               for i, c in enumerate(cols)]
    return _long_rows(wide, entries)


def zero_profile(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count and share of exact zeros per column (and group): ``column_name, records, zeros, zero_share``."""
    agg = df.groupBy(*by).agg(*[F.count(c).alias(f"_r{i}") for i, c in enumerate(cols)],
                              *[F.count_if(F.col(c) == 0).alias(f"_z{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_r{i}").cast("long").alias("records"),
                        F.col(f"_z{i}").cast("long").alias("zeros"),
                        F.try_divide(F.col(f"_z{i}").cast("double"), F.col(f"_r{i}").cast("double")).alias("zero_share"))
               for i, c in enumerate(cols)]
    return agg.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*")


def describe_numeric(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column (and ``by`` group).

    Moments come from one aggregation of the (group, column, value) triples;
    quartiles from the distributed exact quantile over the same triples.
    """
    from bizlens.operators.windows import exact_quantiles

    by = list(by)
    long = df.select(*by, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                                              for c in cols])).alias("e")).select(*by, "e.*")
    keys = [*by, "column_name"]
    moments = long.groupBy(*keys).agg(F.count("x").cast("long").alias("count"), F.avg("x").alias("mean"),
                                      F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    quart = exact_quantiles(long, "x", [0.25, 0.5, 0.75], by=keys)
    out = moments.join(quart.select(*keys, "q"), on=keys, how="left")
    return out.select(*keys, "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max")


def unpivot_text(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                 value_col: str = "value") -> DataFrame:
    """Long ``(column_name, value)`` rows of text columns (values cast to string)."""
    entries = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in cols]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count (non-null), distinct, top value (ties: smallest) and its frequency per column.

    Values are counted per (column, value) with map-side partial counts, so a
    dominant value never lands on one task as raw rows.
    """
    counts = (unpivot_text(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    out = counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value"))).alias("_top"))
    return out.select("column_name", "count", "distinct", F.col("_top.value").alias("top"),
                      F.col("_top.n").cast("long").alias("freq"))


def cardinality_profile(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False) -> DataFrame:
    """Distinct non-null values and nulls per column, in table order."""
    cols = list(cols) if cols else df.columns
    if approx:
        wide = df.agg(*[F.approx_count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)],
                      *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("long").alias("distinct"),
                            F.col(f"n{i}").cast("long").alias("nulls")) for i, c in enumerate(cols)]
        return _long_rows(wide, entries)
    # Exact: one grouping per column (each reads only its own column and shuffles its distinct
    # values after a map-side reduction), instead of expanding every row once per column.
    parts = [df.select(c).distinct().agg(F.count(F.col(c)).cast("long").alias("distinct")).select(
        F.lit(c).alias("column_name"), "distinct") for c in cols]
    distinct = parts[0]
    for p in parts[1:]:
        distinct = distinct.unionByName(p)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    nulls = _long_rows(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("nulls"))
                              for i, c in enumerate(cols)])
    return distinct.join(nulls, on="column_name").select("column_name", "distinct", "nulls")


def case_variant_report(df: DataFrame, col: str) -> DataFrame:
    """Raw spellings grouped by their normalised form (trimmed, lower-cased).

    ``normalised, variants, rows, raw_values`` where ``raw_values`` is the sorted
    list of distinct raw spellings (a short list per label).
    """
    raw = df.groupBy(col).agg(F.count(F.lit(1)).alias("_rows")).where(F.col(col).isNotNull())
    return raw.groupBy(F.lower(F.trim(F.col(col))).alias("normalised")).agg(
        F.count(F.lit(1)).cast("long").alias("variants"), F.sum("_rows").cast("long").alias("rows"),
        F.sort_array(F.collect_list(col)).alias("raw_values"))


def cast_report(df: DataFrame, casts: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Which columns convert cleanly: ``(column_name, target_type, failures, castable)``.

    ``casts`` maps a column to ``(target type name, converted value)`` where the
    converted value is null on failure (``try_cast`` and friends).  A null input
    counts as a failure.
    """
    names = list(casts)
    wide = df.agg(*[F.count_if(casts[c][1].isNull()).alias(f"f{i}") for i, c in enumerate(names)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(casts[c][0]).alias("target_type"),
                        F.col(f"f{i}").cast("long").alias("failures"), (F.col(f"f{i}") == 0).alias("castable"))
               for i, c in enumerate(names)]
    return _long_rows(wide, entries)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency and share of every value (null included) of each column:
    ``column_name, value, rows, share``."""
    counts = unpivot_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select("column_name", "value", F.col("rows").cast("long").alias("rows"),
                         (F.col("rows") / total.cast("double")).alias("share"))


def time_coverage(df: DataFrame, time: Column, table_name: str, column_name: str) -> DataFrame:
    """First and last moment, whole days between their dates, and non-null values of one time column."""
    t = time.cast("timestamp_ntz")
    agg = df.agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count(t).alias("rows"))
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                      "first", "last", F.datediff(F.to_date("last"), F.to_date("first")).cast("int").alias("span_days"),
                      F.col("rows").cast("long").alias("rows"))
