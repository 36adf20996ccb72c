"""Music streaming plays: cleaning and top genres per city and time slot.

Expected input ``plays(user_id, genre, city, weekday, time, ...)`` where
``time`` is ``HH:mm:ss`` text (zero padded, so text order is time order).
Exact repeated rows are one play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.aggregates import top_k_per_group

# Genre spellings that name the same genre, mapped to the kept spelling.
GENRE_SYNONYMS = {"sign_up": "signup"}


def clean_plays(plays: DataFrame, synonyms: dict[str, str] = GENRE_SYNONYMS) -> DataFrame:
    """Fill missing text with ``unknown``, trim and lower-case genres, unify synonyms, drop exact repeats."""
    text_cols = [f.name for f in plays.schema.fields if f.dataType.simpleString() == "string"]
    filled = plays.fillna({c: "unknown" for c in text_cols})
    genre = F.lower(F.trim(F.col("genre")))
    for src, dst in synonyms.items():
        genre = F.when(genre == F.lit(src), F.lit(dst)).otherwise(genre)
    return filled.withColumn("genre", genre).distinct()


def plays_by_city_weekday(plays: DataFrame) -> DataFrame:
    """Distinct plays per (city, weekday) after cleaning."""
    return clean_plays(plays).groupBy("city", "weekday").agg(F.count(F.lit(1)).cast("long").alias("plays"))


def top_genres(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played genres of each city (ties by genre), exact repeats counted once."""
    counts = plays.distinct().groupBy("city", "genre").agg(F.count(F.lit(1)).alias("plays"))
    top = top_k_per_group(counts, ["city"], [F.col("plays").desc(), F.col("genre").asc()], k)
    return top.select("city", F.col("rank").cast("int"), "genre", F.col("plays").cast("long"))


def top_genres_in_time_slot(plays: DataFrame, weekday: str, t1: str, t2: str, k: int = 10) -> DataFrame:
    """Top genres per city among plays on ``weekday`` strictly between times ``t1`` and ``t2``."""
    slot = plays.where((F.col("weekday") == weekday) & (F.col("time") > t1) & (F.col("time") < t2))
    return top_genres(slot, k)
