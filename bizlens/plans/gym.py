"""Fitness-club churn: member profiles, correlations, churn classifiers and segments (``gym_members``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.ml import (
    classification_metrics, fit_logistic, fit_standardizer, forest_churn, hash_split_flag, kmeans_segments, logistic_churn,
    standardize, standardized, ward_tree,
)
from bizlens.operators.profile import describe_numeric
from bizlens.operators.stats import correlation_matrix, linear_trend
from bizlens.session import job_dir
from bizlens.sources.sinks import overwrite_table
from bizlens.sources.tables import read_table

FEATURES = ["gender", "near_location", "partner", "promo_friends", "phone", "contract_period", "group_visits",
            "age", "avg_additional_charges_total", "month_to_end_contract", "lifetime",
            "avg_class_frequency_total", "avg_class_frequency_current_month"]
LABEL = "churn"
KEY = "member_id"
SEED = 42


def _members(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "gym_members")


def _split(members: DataFrame) -> DataFrame:
    return members.withColumn("is_test", hash_split_flag(F.col(KEY), 10, 3))


def gym_group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and the mean of every feature for churned and retained members."""
    m = _members(spark, tables_dir)
    return m.groupBy(F.col(LABEL).cast("int").alias(LABEL)).agg(
        F.count(F.lit(1)).cast("long").alias("members"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in FEATURES])


def gym_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the features and the label."""
    return correlation_matrix(_members(spark, tables_dir), FEATURES + [LABEL])


def gym_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 30% of members held out for testing, fixed by member id."""
    return _split(_members(spark, tables_dir)).select(KEY, "is_test", F.col(LABEL).cast("int"))


def gym_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long table of raw and z-scored features for all members; statistics from training rows only."""
    m = _split(_members(spark, tables_dir))
    stats = fit_standardizer(m.where(~F.col("is_test")), FEATURES)
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                      standardized(c, stats, None).alias("z")) for c in FEATURES]
    return m.select(KEY, F.explode(F.array(*cells)).alias("e")).select(KEY, "e.*")


def gym_churn_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of held-out members from L2 logistic regression (C = 1) on standardised features."""
    m = _split(_members(spark, tables_dir))
    z = standardize(m.select(KEY, "is_test", F.col(LABEL).cast("int").alias(LABEL), *FEATURES), FEATURES,
                    fit_on=m.where(~F.col("is_test")))
    return logistic_churn(z.where(~F.col("is_test")), z.where(F.col("is_test")), KEY, FEATURES, LABEL, c=1.0)


def fit_churn_model(members: DataFrame, model_path: str) -> None:
    """Fit the churn model of :func:`gym_churn_logistic` and store it: one row per feature with its mean, spread and coefficient.

    The row without a feature holds the intercept.
    """
    train = members.where(~hash_split_flag(F.col(KEY), 10, 3) & F.col(LABEL).isNotNull())
    stats = fit_standardizer(train, FEATURES)
    z = train.select(KEY, F.col(LABEL).cast("int").alias(LABEL), *[F.coalesce(standardized(f, stats), F.lit(0.0)).alias(f) for f in FEATURES])
    model = fit_logistic(z, KEY, FEATURES, LABEL)
    rows = [(f, *stats[f], float(b)) for f, b in zip(FEATURES, model.coefficients)] + [(None, None, None, float(model.intercept))]
    overwrite_table(members.sparkSession.createDataFrame(rows, "feature string, mean double, std double, coefficient double").coalesce(1), model_path)


def forecast_churn(members: DataFrame, model_path: str) -> DataFrame:
    """Every member's probability of churn under a stored model, and the feature that raises it most.

    A feature's effect is its coefficient times the member's standardised value; a missing value counts as average.  Without any
    effect above 0 there is no reason.
    """
    model = {r.feature: r for r in members.sparkSession.read.parquet(model_path).collect()}
    intercept = model.pop(None).coefficient
    stats = {f: (r.mean, r.std) for f, r in model.items()}
    effects = [F.coalesce(standardized(f, stats), F.lit(0.0)) * r.coefficient for f, r in model.items()]
    top = F.array_max(F.array(*[F.struct(e.alias("effect"), F.lit(f).alias("feature")) for f, e in zip(model, effects)]))
    scored = members.select(KEY, (1 / (1 + F.exp(-sum(effects, F.lit(intercept))))).alias("probability"), top.alias("top"))
    raises = F.col("top.effect") > 0
    return scored.select(KEY, "probability", F.when(raises, F.col("top.feature")).alias("reason"),
                         F.when(raises, F.col("top.effect")).alias("reason_effect"))


def gym_churn_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Whom to approach and why: fit and store a churn model, then score all members with it."""
    model_path = model_path or job_dir(spark, "gym_churn_model")
    fit_churn_model(_members(spark, tables_dir), model_path)
    return forecast_churn(_members(spark, tables_dir), model_path)


def gym_churn_forest(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Churn probability of held-out members from a seeded random forest of 100 trees on raw features."""
    m = _split(_members(spark, tables_dir))
    return forest_churn(m.where(~F.col("is_test")), m.where(F.col("is_test")), KEY, FEATURES, LABEL, seed=seed)


def gym_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall of churn class 1 for both models on the held-out members."""
    labels = _members(spark, tables_dir).select(KEY, F.col(LABEL).cast("int").alias(LABEL))
    scored = (gym_churn_logistic(spark, tables_dir).withColumn("model", F.lit("logistic"))
              .unionByName(gym_churn_forest(spark, tables_dir).withColumn("model", F.lit("forest"))))
    return classification_metrics(scored.join(labels, on=KEY), LABEL, "prediction", by=["model"])


def _segment_features(spark, tables_dir) -> DataFrame:
    m = _members(spark, tables_dir)
    stats = fit_standardizer(m, FEATURES)
    return m.select(KEY, *[standardized(c, stats, 0.0).alias(c) for c in FEATURES])


def gym_kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """K-means segments of members (k = 5) on standardised features, label excluded."""
    return kmeans_segments(_segment_features(spark, tables_dir), KEY, FEATURES, k=k, seed=seed)


def gym_hierarchical_segments(spark: SparkSession, tables_dir: str, leaves: int = 256, seed: int = SEED) -> DataFrame:
    """Ward merge tree over standardised member features (k-means leaves merged by Ward's rule)."""
    return ward_tree(_segment_features(spark, tables_dir), KEY, FEATURES, leaves=leaves, seed=seed)


def gym_cluster_profile(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Members, churn rate and mean raw features of each segment."""
    seg = gym_kmeans_segments(spark, tables_dir, k=k, seed=seed)
    joined = seg.join(_members(spark, tables_dir), on=KEY)
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("members"), F.avg(F.col(LABEL).cast("double")).alias("churn_rate"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in FEATURES])


def gym_churn_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of current class frequency against lifetime, per churn value."""
    m = _members(spark, tables_dir).withColumn(LABEL, F.col(LABEL).cast("int"))
    return linear_trend(m, "lifetime", "avg_class_frequency_current_month", by=[LABEL])


def gym_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column except the id."""
    return describe_numeric(_members(spark, tables_dir), FEATURES + [LABEL])


GYM_GROUP_MEANS_SQL = ("SELECT CAST(churn AS INTEGER) AS churn, count(*) AS members, "
                       + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}_mean" for c in FEATURES)
                       + " FROM gym_members GROUP BY 1")

GYM_TRAIN_TEST_SPLIT_SQL = "SELECT member_id, (member_id % 10 + 10) % 10 < 3 AS is_test, churn FROM gym_members"

GYM_DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
        CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
        quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM gym_members"""
    for c in FEATURES + [LABEL])

GYM_CHURN_TREND_SQL = """
SELECT CAST(churn AS INTEGER) AS churn, regr_count(avg_class_frequency_current_month, lifetime) AS n,
       CASE WHEN var_pop(lifetime) > 0 THEN regr_slope(avg_class_frequency_current_month, lifetime) END AS slope,
       CASE WHEN var_pop(lifetime) > 0 THEN regr_intercept(avg_class_frequency_current_month, lifetime) END AS intercept,
       CASE WHEN var_pop(lifetime) > 0 THEN regr_r2(avg_class_frequency_current_month, lifetime) END AS r2
FROM gym_members GROUP BY 1
"""

GYM_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n,
        CASE WHEN '{a}' = '{b}' THEN (CASE WHEN var_pop({a}) > 0 THEN 1.0 END)
             WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r
        FROM gym_members"""
    for a in FEATURES + [LABEL] for b in FEATURES + [LABEL])

GYM_STANDARDIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) FILTER (WHERE (member_id % 10 + 10) % 10 >= 3) AS m_{c}, "
    f"stddev_pop({c}) FILTER (WHERE (member_id % 10 + 10) % 10 >= 3) AS s_{c}" for c in FEATURES
) + " FROM gym_members) " + " UNION ALL ".join(
    f"SELECT member_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value, "
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS z FROM gym_members, s" for c in FEATURES)
