"""Machine learning on Spark: hold-out split, standardisation, classifiers, metrics, segmentation.

Models train with Spark MLlib on the whole table.  Only fitted parameters
of bounded size (means, standard deviations, k centroids, leaf centroids of a
merge tree) are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_split_flag(key: Column, modulus: int = 10, test_buckets: int = 3) -> Column:
    """Hold-out flag stable across runs, row order and partitioning: ``pmod(key, modulus) < test_buckets``."""
    return F.pmod(key, F.lit(modulus)) < F.lit(test_buckets)


def seeded_split_flag(key: Column, test_size: float = 0.3, seed: int = 0) -> Column:
    """Random, unstratified hold-out flag from a hash of ``(seed, key)``: stable across runs and partitionings."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return bucket < F.lit(int(round(test_size * 1_000_000)))


def cluster_profile(df: DataFrame, cluster: str, features: Sequence[str], target: str | None = None) -> DataFrame:
    """Size and mean features per cluster, plus the mean of ``target`` (churn rate or mean score)."""
    aggs = [F.count(F.lit(1)).cast("long").alias("size"),
            *[F.avg(F.col(f).cast("double")).alias(f"{f}_mean") for f in features]]
    if target:
        aggs.append(F.avg(F.col(target).cast("double")).alias(f"{target}_mean"))
    return df.groupBy(cluster).agg(*aggs)


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column (one aggregation, one small row)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def standardized(col: str, stats: dict, constant_value: float | None = 0.0) -> Column:
    """``(x - mean) / std`` with fitted statistics; a constant column gives ``constant_value``."""
    mean, std = stats[col]
    x = F.col(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(constant_value).cast("double"))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                constant_value: float | None = 0.0, suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) z-scores of ``cols`` using population statistics of ``fit_on``."""
    stats = fit_standardizer(fit_on if fit_on is not None else df, cols)
    for c in cols:
        df = df.withColumn(f"{c}{suffix}", standardized(c, stats, constant_value))
    return df


ROWS_PER_PART = 50_000


def laid_out(df: DataFrame, key: str) -> DataFrame:
    """The rows in an order and partitioning that depend on the data only.

    MLlib draws random numbers per partition and adds doubles in row order, so
    fits on the same rows agree only if the rows lie in the same places.
    """
    parts = max(1, -(-df.count() // ROWS_PER_PART))
    return df.repartition(parts, key).sortWithinPartitions(*[key, *[c for c in df.columns if c != key]])


def _assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def _nearest(features: Sequence[str], centers) -> Column:
    """Struct (squared distance, index) of the nearest centre; ties go to the lower index.

    The centres are one array literal, which generated code holds by
    reference: successive Lloyd steps reuse the same compiled code instead of
    compiling new code for every set of centre values.
    """
    x = F.array(*[F.col(f).cast("double") for f in features])
    cs = F.lit([[float(v) for v in c] for c in centers]).cast("array<array<double>>")
    d2 = F.transform(cs, lambda c, j: F.struct(
        F.aggregate(F.zip_with(c, x, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v).alias("d2"),
        j.alias("j")))
    return F.array_min(d2)


def kmeans_segments(df: DataFrame, key: str, features: Sequence[str], k: int, seed: int,
                    max_iter: int = 40, refine_iter: int = 10_000) -> DataFrame:
    """K-means clusters ``(key, cluster, distance)`` on already scaled feature columns.

    MLlib trains from its seeded k-means|| start; Lloyd steps then continue on
    the DataFrame until the assignment is a fixed point, so every centroid is
    exactly the mean of its members and every row sits in the cluster of its
    nearest centroid (ties to the lower number).  Clusters are numbered by the
    ascending first coordinate of their centroid, which makes labels
    reproducible.  Each Lloyd step is one aggregation returning k rows.
    Coordinates are added as decimals, so the result depends on the rows and
    the seed only.  A cluster that loses all rows restarts at the row farthest
    from its centre.  Steps that do not settle within ``refine_iter`` raise an error.
    """
    from pyspark.ml.clustering import KMeans

    features = list(features)
    data = laid_out(df.select(key, *[F.col(f).cast("double").alias(f) for f in features]), key).persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(_assemble(data, features))
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        for _ in range(refine_iter):
            assigned = data.withColumn("_n", _nearest(features, centers)).withColumn("_c", F.col("_n.j"))
            rows = assigned.groupBy("_c").agg(
                F.count(F.lit(1)).alias("_rows"), *[F.sum(F.col(f).cast("decimal(28,12)")).alias(f) for f in features]).collect()
            new = [list(c) for c in centers]
            for r in rows:
                new[r["_c"]] = [float(r[f]) / r["_rows"] if r[f] is not None else float("nan") for f in features]
            empty = sorted(set(range(len(centers))) - {r["_c"] for r in rows})
            if empty:
                far = assigned.where("_n.d2 > 0").orderBy(F.col("_n.d2").desc(), key).limit(len(empty)).collect()
                for c, r in zip(empty, far):
                    new[c] = [float(r[f]) for f in features]
            if new == centers:
                break
            centers = new
        else:
            raise RuntimeError(f"k-means did not settle within {refine_iter} steps")
        order = sorted(range(len(centers)), key=lambda j: (centers[j][0], j))
        centers = [centers[j] for j in order]
        near = _nearest(features, centers)
        out = data.select(key, near.alias("_n"))
        return out.select(key, F.col("_n.j").cast("int").alias("cluster"), F.sqrt(F.col("_n.d2")).alias("distance"))
    finally:
        data.unpersist()


def fit_logistic(train: DataFrame, key: str, features: Sequence[str], label: str, c: float = 1.0, max_iter: int = 200):
    """L2 logistic regression with an unpenalised intercept, as an MLlib model.

    An inverse regularisation ``C`` on the summed log-loss equals MLlib's mean
    log-loss with ``regParam = 1 / (C n)`` (``n`` training rows); features are
    used as given (standardise them first).
    """
    from pyspark.ml.classification import LogisticRegression

    data = _assemble(laid_out(train.select(key, *features, label), key), features).withColumn(
        "_label", F.col(label).cast("double")).select("features", "_label")
    data = data.persist()
    try:
        n = data.count()
        lr = LogisticRegression(featuresCol="features", labelCol="_label", regParam=1.0 / (c * max(n, 1)),
                                elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter,
                                tol=1e-9)
        return lr.fit(data)
    finally:
        data.unpersist()


def logistic_churn(train: DataFrame, test: DataFrame, key: str, features: Sequence[str], label: str,
                   c: float = 1.0, max_iter: int = 200) -> DataFrame:
    """Fits :func:`fit_logistic` to ``train`` and scores ``test``: ``(key, probability, prediction)``."""
    from pyspark.ml.functions import vector_to_array

    model = fit_logistic(train, key, features, label, c, max_iter)
    scored = model.transform(_assemble(test, features))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(key, prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction"))


def forest_churn(train: DataFrame, test: DataFrame, key: str, features: Sequence[str], label: str,
                 seed: int, num_trees: int = 100, max_depth: int = 12) -> DataFrame:
    """Random forest of ``num_trees`` classification trees; scores ``test``: ``(key, probability, prediction)``.

    The probability is the mean of the trees' leaf class shares.  Trees grow
    deeper than MLlib's default of 5; all trees are built level by level in
    the same passes over the cached training rows, with node ids cached so a
    level does not re-walk the trees.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    rf = RandomForestClassifier(featuresCol="features", labelCol="_label", numTrees=num_trees, maxDepth=max_depth,
                                seed=seed, featureSubsetStrategy="sqrt", minInstancesPerNode=1, cacheNodeIds=True,
                                maxMemoryInMB=1024)
    data = _assemble(laid_out(train.select(key, *features, label), key), features).withColumn(
        "_label", F.col(label).cast("double")).select("features", "_label")
    data = data.persist()
    try:
        model = rf.fit(data)
    finally:
        data.unpersist()
    scored = model.transform(_assemble(test, features))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(key, prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction"))


def classification_metrics(scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts for class 1 and accuracy, precision and recall (null where a divisor is 0)."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    agg = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(y & p).alias("tp"),
                                  F.count_if(~y & p).alias("fp"), F.count_if(~y & ~p).alias("tn"),
                                  F.count_if(y & ~p).alias("fn"))
    d = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    return agg.select(*by, *[F.col(c).cast("long").alias(c) for c in ("test_rows", "tp", "fp", "tn", "fn")],
                      d(F.col("tp") + F.col("tn"), F.col("test_rows")).alias("accuracy"),
                      d(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      d(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def ward_merges(centers: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float, int]]:
    """``left, right, distance, size`` of all merges of weighted points by Ward's rule, the nearest first.

    Follows a chain of nearest neighbours until two clusters are nearest to each other, and merges them.  That finds the
    same tree as looking for the nearest pair each time, in time quadratic in the points.  New clusters are
    numbered on from the points, in order of distance.
    """
    n = len(weights)
    centers, sizes, alive = centers.astype(float), weights.astype(float), np.ones(n, bool)
    found, chain = [], []
    while len(found) < n - 1:
        chain = chain or [int(alive.argmax())]
        last = chain[-1]
        rise = sizes * sizes[last] / (sizes + sizes[last]) * ((centers - centers[last]) ** 2).sum(1)
        rise[~alive] = np.inf
        rise[last] = np.inf
        near = int(rise.argmin())
        if len(chain) == 1 or rise[near] < rise[chain[-2]]:
            chain.append(near)
            continue
        near = chain[-2]
        del chain[-2:]
        found.append((float(np.sqrt(2 * rise[near])), last, near))
        centers[near] = (centers[last] * sizes[last] + centers[near] * sizes[near]) / (sizes[last] + sizes[near])
        sizes[near] += sizes[last]
        alive[last] = False

    # Each merge was noted by one point of either side; look up the clusters that hold them now.
    cluster, weight, merges = np.arange(n), list(map(float, weights)), []
    for distance, one, other in sorted(found, key=lambda f: f[0]):
        left, right = sorted((int(cluster[one]), int(cluster[other])))
        cluster[(cluster == left) | (cluster == right)] = n + len(merges)
        weight.append(weight[left] + weight[right])
        merges.append((left, right, distance, int(weight[-1])))
    return merges


def ward_tree(df: DataFrame, key: str, features: Sequence[str], leaves: int = 256, seed: int = 0) -> DataFrame:
    """Ward merge tree used to choose a number of segments.

    All rows are first grouped into at most ``leaves`` k-means leaves on
    Spark; Ward's method then merges the leaf centroids weighted by leaf size
    (the increase in within-cluster sum of squares is exact for merges of
    whole leaves).  Output, one row per merge in order: ``step, left, right,
    distance, size`` where ids below the leaf count are leaves and larger ids
    are earlier merges (``leaf count + step - 1``); ``distance`` is
    ``sqrt(2 * increase)``.  Features are rounded to nine decimals, and the rows
    laid out by ``key``, so that the tree depends on the data only.
    """
    from pyspark.ml.clustering import KMeans

    rounded = df.select(key, *[F.round(F.col(f).cast("double"), 9).alias(f) for f in features])
    data = _assemble(laid_out(rounded, key), features).persist()
    try:
        k = max(1, min(leaves, data.count()))
        model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=20).fit(data)
        sizes = {r["prediction"]: r["count"] for r in model.transform(data).groupBy("prediction").count().collect()}
    finally:
        data.unpersist()
    filled = sorted(sizes)
    merges = ward_merges(np.array(model.clusterCenters())[filled], np.array([sizes[i] for i in filled]))
    return df.sparkSession.createDataFrame(
        [(step, *merge) for step, merge in enumerate(merges, 1)], "step int, left int, right int, distance double, size long")
