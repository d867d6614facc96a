"""Place types of stops by k-means on residents, shops and employed people.

Features are standardized with their mean and population standard
deviation; k-means (MLlib, k-means|| start) runs from several seeds, a few
concurrent jobs at a time, and the fit with the least within-cluster sum of
squares wins (the earlier seed on a tie). Clusters are then renamed by their
centroids so the numbers carry meaning: most shops is 1 'Urban/City'; of the
other two, more residents is 2 'High-Density Residential' and the last 0
'Low-Density Residential/Rural'.

The saved model is a small table: one row per cluster with its standardized
centroid and category, plus the standardization of every feature. Assigning
points compares each point with the k centroids held as literals, so it is a
narrow projection with no join.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.operators.features import CLUSTER_FEATURES, moments, standardized

# Category names of the three renumbered clusters.
CATEGORY_NAMES = {0: "Low-Density Residential/Rural", 1: "Urban/City",
                  2: "High-Density Residential"}

K = 3
SEED = 42
STARTS = 10
PARALLEL_STARTS = 4


def _complete() -> F.Column:
    ok = F.lit(True)
    for c in CLUSTER_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return ok


def fit_clusters(imputed: DataFrame, k: int = K, seed: int = SEED, starts: int = STARTS,
                 max_iter: int = 300, tol: float = 1e-4):
    """Fit k-means on the standardized clustering features.

    Returns ``(model_rows, scaling)``: ``model_rows`` is a list of
    ``(cluster, category, centroid)`` with renumbered clusters and centroids
    in standardized units, ``scaling`` maps feature -> (mean, sd).
    """
    rows = imputed.where(_complete())
    scaling = moments(rows, CLUSTER_FEATURES)
    scaled = rows.select(*[standardized(c, *scaling[c]) for c in CLUSTER_FEATURES],
                         *[F.col(c).cast("double").alias(f"raw_{c}") for c in CLUSTER_FEATURES])
    vectors = VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="features") \
        .transform(scaled).cache()
    distinct_points = vectors.select(*CLUSTER_FEATURES).distinct().limit(k).count()
    if distinct_points == 0:
        vectors.unpersist()
        return [], scaling
    k_eff = min(k, distinct_points)

    def fit(i):
        model = KMeans(k=k_eff, seed=seed + i, maxIter=max_iter, tol=tol,
                       initMode="k-means||").fit(vectors)
        return model.summary.trainingCost, i, model

    # The starts are independent Spark jobs; submitting them from a few
    # driver threads lets their small stages share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(starts, PARALLEL_STARTS))) as pool:
        fits = list(pool.map(inheritable_thread_target(fit), range(starts)))
    model = min(fits, key=lambda f: (f[0], f[1]))[2]
    assigned = model.transform(vectors)
    profile = {r["prediction"]: r for r in assigned.groupBy("prediction").agg(
        F.avg("raw_shops_nearby_count").alias("shops"),
        F.avg("raw_oa21pop").alias("residents")).collect()}
    vectors.unpersist()
    centers = model.clusterCenters()
    order = sorted(range(len(centers)),
                   key=lambda i: (-(profile[i]["shops"] if i in profile else float("-inf")), i))
    renumber = {}
    if order:
        renumber[order[0]] = 1
        rest = sorted(order[1:], key=lambda i: (-(profile[i]["residents"]
                                                  if i in profile else float("-inf")), i))
        for i, label in zip(rest, (2, 0)):
            renumber[i] = label
    model_rows = [(renumber[i], CATEGORY_NAMES[renumber[i]], [float(x) for x in centers[i]])
                  for i in range(len(centers))]
    return sorted(model_rows), scaling


def save_cluster_model(spark: SparkSession, path: str, model_rows, scaling) -> None:
    """Centroid and label table at ``path/centroids``, standardization at
    ``path/scaling``; both replace earlier copies."""
    spark.createDataFrame(model_rows, "cluster int, cluster_category string, "
                          "centroid array<double>") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")
    spark.createDataFrame([(c, scaling[c][0], scaling[c][1]) for c in CLUSTER_FEATURES],
                          "feature string, mean double, sd double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/scaling")


def load_cluster_model(spark: SparkSession, path: str):
    rows = [(r["cluster"], r["cluster_category"], list(r["centroid"]))
            for r in spark.read.parquet(f"{path}/centroids").collect()]
    scaling = {r["feature"]: (r["mean"], r["sd"])
               for r in spark.read.parquet(f"{path}/scaling").collect()}
    return sorted(rows), scaling


def nearest_cluster(model_rows, scaling) -> tuple[F.Column, F.Column]:
    """Cluster and category columns for points with the clustering features
    (already imputed); NULL when a feature is NULL. Ties go to the smaller
    cluster number."""
    if not model_rows:
        return F.lit(None).cast("int"), F.lit(None).cast("string")
    z = [standardized(c, *scaling[c]) for c in CLUSTER_FEATURES]
    candidates = []
    for cluster, _, centroid in model_rows:
        d2 = None
        for zc, cc in zip(z, centroid):
            term = (zc - F.lit(cc)) * (zc - F.lit(cc))
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(cluster).alias("cluster")))
    best = F.array_min(F.array(*candidates))
    known = _complete()
    cluster = F.when(known, best["cluster"]).cast("int")
    names = F.create_map(*[x for cl, name, _ in model_rows for x in (F.lit(cl), F.lit(name))])
    category = F.when(known, F.coalesce(names[cluster],
                                        F.concat(F.lit("Cluster "), cluster.cast("string"))))
    return cluster, category


def assign_clusters(points: DataFrame, model_rows, scaling, key=("stop_id",)) -> DataFrame:
    """Nearest saved centroid for every point: a shop count of -1 counts as
    0; a point missing residents or employed gets NULL."""
    prepared = points.select(
        *key,
        F.when(F.col("shops_nearby_count") == -1, F.lit(0.0))
        .otherwise(F.col("shops_nearby_count").cast("double")).alias("shops_nearby_count"),
        F.col("oa21pop").cast("double").alias("oa21pop"),
        F.col("employed_total").cast("double").alias("employed_total"))
    cluster, category = nearest_cluster(model_rows, scaling)
    return prepared.select(*key, cluster.alias("cluster"), category.alias("cluster_category"))
