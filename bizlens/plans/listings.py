"""Real-estate listings: top localities and ordered outlier trimming.

Expected input ``listings(locality, price, area, listed)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import money_sum, position_label, round_half_even, safe_ratio
from bizlens.functions.timefn import date_parts
from bizlens.operators.aggregates import top_k
from bizlens.operators.cleaning import trim_outliers
from bizlens.operators.windows import exact_quantiles, join_null_safe


def top_localities(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` localities with most listings and their mean price per unit of area."""
    per = listings.groupBy("locality").agg(F.count(F.lit(1)).alias("listings"),
                                           F.avg(safe_ratio(F.col("price"), F.col("area"))).alias("mean_unit_price"))
    top = top_k(per, [F.col("listings").desc(), F.col("locality").asc()], k)
    return top.select(F.col("rank").cast("int"), "locality", F.col("listings").cast("long"), "mean_unit_price")


# Bounds applied in order, each closed: area, price, year listed.
DEFAULT_BOUNDS = [("area", 2.0, 49.0), ("price", 1500.0, 90000.0), ("listed", 1993, 1998)]


def _bounds(bounds):
    column = lambda name: F.year(F.col(name)) if name == "listed" else F.col(name)
    return [(name, column(name).between(low, high)) for name, low, high in bounds]


def outlier_trim_audit(listings: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Rows left after each bound, in order (a null fails a bound)."""
    _, audit = trim_outliers(listings, _bounds(bounds))
    return audit.select(F.col("step").cast("int"), "bound", "rows_left", "share_left")


def listing_features(listings: DataFrame) -> DataFrame:
    """``listings`` with the derived columns of a property study.

    ``unit_price``, ``living_share`` and ``kitchen_share`` divide ``price``, ``living_area`` and ``kitchen_area`` by ``area``,
    to two decimals; ``weekday`` (Monday 0), ``month`` and ``year`` are those of ``listed``; ``floor_group`` is first, last or
    other.  A null gives null in what is made from it, but leaves the floor group at other.
    """
    parts = date_parts(F.col("listed"))
    share = lambda part: F.round(safe_ratio(F.col(part), F.col("area")), 2)
    return listings.withColumns({
        "unit_price": share("price"), "living_share": share("living_area"), "kitchen_share": share("kitchen_area"),
        **{p: parts[p] for p in ("weekday", "month", "year")}, "floor_group": position_label(F.col("floor"), F.col("floors_total"))})


FACTORS = ("floor_group", "weekday", "month", "year")


def price_drivers(listings: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Number, mean, median and total of prices for every value of each factor, over listings within all bounds.

    All factors are grouped in one pass: each listing counts once for each of them.
    """
    kept, _ = trim_outliers(listing_features(listings), _bounds(bounds))
    factors = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in FACTORS])
    rows = kept.select(F.explode(factors).alias("f"), F.col("price").cast("double").alias("price")).select("f.*", "price")
    stats = rows.groupBy("factor", "value").agg(F.count("*").alias("listings"), F.avg("price").alias("mean_price"), money_sum(F.col("price")).alias("total_price"))
    medians = exact_quantiles(rows, "price", [0.5], by=["factor", "value"]).select("factor", "value", F.col("q")[0].alias("median_price"))
    return join_null_safe(stats, medians, ["factor", "value"]).select("factor", "value", "listings", "mean_price", "median_price", "total_price")


def city_centres(listings: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """How far each locality's expensive centre reaches, and how much more its listings cost than the locality's average.

    ``listings`` also has ``distance``, in metres from the centre.  The centre ends at the whole kilometre after which the mean
    price falls most, the nearer one of equals; without any fall there is none.  Listings outside ``bounds`` or without locality or
    distance are left out.  Only totals per kilometre are put in order.
    """
    kept, _ = trim_outliers(listings.where("locality is not null and distance is not null"), _bounds(bounds))
    km = round_half_even(F.col("distance") / 1000, 0).cast("int")
    rings = kept.groupBy("locality", km.alias("km")).agg(F.count("*").alias("n"), money_sum(F.col("price")).alias("total"))
    outward = Window.partitionBy("locality").orderBy("km")
    mean = F.col("total") / F.col("n")
    rings = rings.withColumn("fall", mean - F.lead(mean).over(outward))
    steepest = F.max(F.when(F.col("fall") > 0, F.struct("fall", (-F.col("km")).alias("nearest")))).over(Window.partitionBy("locality"))
    rings = rings.withColumn("border_km", -steepest["nearest"])
    inside = lambda c: F.sum(F.when(F.col("km") <= F.col("border_km"), F.col(c)))
    per = rings.groupBy("locality", "border_km").agg(
        F.sum("n").alias("listings"), (F.sum("total") / F.sum("n")).alias("mean_price"),
        inside("n").alias("centre_listings"), (inside("total") / inside("n")).alias("centre_mean_price"))
    return per.withColumn("premium", safe_ratio(F.col("centre_mean_price"), F.col("mean_price")) - 1)


def distance_profile(listings: DataFrame, distance_m: str, value: str, radius_km: float) -> tuple[DataFrame, DataFrame]:
    """Mean ``value`` per whole kilometre of distance, and summary statistics inside ``radius_km``
    against all listings (``scope`` = centre or all)."""
    km = round_half_even(F.col(distance_m) / 1000.0, 0).cast("int")
    per_km = listings.where(F.col(distance_m).isNotNull()).groupBy(km.alias("km")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg(F.col(value).cast("double")).alias("mean_value"))
    scoped = (listings.select(F.lit("all").alias("scope"), F.col(value).cast("double").alias("v"))
              .unionByName(listings.where(F.col(distance_m) <= radius_km * 1000.0)
                           .select(F.lit("centre").alias("scope"), F.col(value).cast("double").alias("v"))))
    summary = scoped.groupBy("scope").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                          F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                          F.max("v").alias("max"))
    return per_km, summary
