"""Video-game sales: regional top platforms, platform lifespans and genre series.

Expected input ``sales(platform, genre, year, sales, region)``, one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.aggregates import top_k_per_group


def top_platforms_by_region(sales: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` platforms of each region by summed sales, with their share of the region's total."""
    per = sales.groupBy("region", "platform").agg(F.sum("sales").alias("sales"))
    per = per.withColumn("_total", F.sum("sales").over(Window.partitionBy("region")))
    top = top_k_per_group(per, ["region"], [F.col("sales").desc(), F.col("platform").asc()], k)
    return top.select("region", F.col("rank").cast("int"), "platform", F.col("sales").cast("double"),
                      (F.col("sales") / F.col("_total")).alias("share"))


def platform_lifespan(sales: DataFrame) -> DataFrame:
    """First and last year with sales per platform, the span, and the mean span over platforms."""
    per = sales.where(F.col("year").isNotNull()).groupBy("platform").agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))
    per = per.withColumn("lifespan", (F.col("last_year") - F.col("first_year")).cast("int"))
    mean = per.agg(F.avg("lifespan")).scalar()
    return per.withColumn("mean_lifespan", mean.cast("double"))


def platform_recent_active(sales: DataFrame, years: int = 4) -> DataFrame:
    """Sales per (platform, year) over the last ``years`` years, for platforms selling in the final year."""
    final = sales.agg(F.max("year")).scalar()
    active = sales.where(F.col("year") == final).select("platform").distinct()
    recent = sales.where((F.col("year") >= final - (years - 1)) & (F.col("year") <= final))
    return recent.join(active, on="platform", how="left_semi").groupBy("platform", "year").agg(
        F.sum("sales").cast("double").alias("sales")).select("platform", F.col("year").cast("int"), "sales")


def genre_sales_by_year(sales: DataFrame) -> DataFrame:
    """Total, mean and count of sales per genre and year."""
    return sales.groupBy("genre", F.col("year").cast("int").alias("year")).agg(
        F.sum("sales").cast("double").alias("sales_total"), F.avg("sales").cast("double").alias("sales_mean"),
        F.count(F.lit(1)).cast("long").alias("sales_count"))
