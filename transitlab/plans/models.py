"""Model jobs over the enriched stop table: place-type clusters, the
frequency model, and a comparison of five regressors.

Every job writes its tables and models below ``output_dir`` (replacing
earlier copies) and returns the written table read back, so later steps
and reruns start from stored data rather than re-running the spatial
joins. Saved models are small tables of parameters plus the MLlib model:

* ``models/clusters``: centroids with category names, standardization;
* ``models/frequency``: fill means, standardization, target bounds and the
  boosted trees;
* ``models/score_bounds``: log bounds for scoring new points;
* ``models/sgd_linear``, ``models/mlp``: fitted network parameters.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.operators import clustering, features, regression
from transitlab.operators.features import MODEL_FEATURES, TARGET
from transitlab.operators.scores import score_bounds_saved
from transitlab.sources.writers import replace_table

SPLIT_SEED = 0
NETWORK_SEED = 0
SHARD_BATCH = 128 // regression.SHARDS  # 128 rows a step over all partitions
LINEAR_STEPS = regression.Optimizer("sgd", 0.03, momentum=0.9, decay_steps=-1, longest=5.0)
NETWORK_STEPS = regression.Optimizer("adam", 0.01, decay_steps=-1, shrink=1.0, longest=5.0)


def _small_table(spark: SparkSession, rows, schema: str, path: str) -> DataFrame:
    return replace_table(spark.createDataFrame(rows, schema).coalesce(1), path)


# Clusters -----------------------------------------------------------------

def cluster_stops_job(enriched: DataFrame, output_dir: str) -> DataFrame:
    """Median-impute the clustering inputs, fit k-means, save the model and
    the label table, and write the clustered stop table (every enriched
    column, imputed inputs as double, cluster and category)."""
    spark = enriched.sparkSession
    imputed, _ = features.impute_median(enriched)
    model_rows, scaling = clustering.fit_clusters(imputed)
    path = f"{output_dir}/models/clusters"
    clustering.save_cluster_model(spark, path, model_rows, scaling)
    _small_table(spark, [(c, name) for c, name, _ in model_rows],
                 "cluster int, cluster_category string", f"{path}/labels")
    cluster, category = clustering.nearest_cluster(model_rows, scaling)
    clustered = imputed.select("*", cluster.alias("cluster"), category.alias("cluster_category"))
    return replace_table(clustered, f"{output_dir}/stops_clustered")


def cluster_profile(clustered: DataFrame) -> DataFrame:
    return (clustered.where(F.col("cluster").isNotNull())
            .groupBy("cluster")
            .agg(F.first("cluster_category").alias("cluster_category"),
                 F.count(F.lit(1)).alias("stops"),
                 F.avg("oa21pop").alias("mean_oa21pop"),
                 F.avg("shops_nearby_count").alias("mean_shops"),
                 F.avg("employed_total").alias("mean_employed")))


def assign_saved_clusters(points: DataFrame, output_dir: str, key=("stop_id",)) -> DataFrame:
    rows, scaling = clustering.load_cluster_model(points.sparkSession,
                                                  f"{output_dir}/models/clusters")
    return clustering.assign_clusters(points, rows, scaling, key)


# Prepared rows -------------------------------------------------------------

def fill_means(clustered: DataFrame) -> dict:
    return features.column_means(clustered, (*MODEL_FEATURES, TARGET))


def mean_imputed(clustered: DataFrame, means=None) -> DataFrame:
    return features.impute_mean(clustered, means or fill_means(clustered))


def scaled_rows(imputed: DataFrame) -> tuple[DataFrame, dict]:
    mm = features.bounds(imputed, (*MODEL_FEATURES, TARGET))
    return features.minmax_scale(imputed, mm), mm


# Frequency model ------------------------------------------------------------

PARAMS_SCHEMA = "column string, fill double, center double, scale double, lo double, hi double"


def train_frequency_job(clustered: DataFrame, output_dir: str) -> DataFrame:
    """Fit boosted trees on the training part and save everything needed to
    score any table of points; writes one prediction per clustered stop."""
    spark = clustered.sparkSession
    means = fill_means(clustered)
    imputed = mean_imputed(clustered, means)
    std = features.moments(imputed, MODEL_FEATURES)
    lo, hi = features.bounds(imputed, [TARGET])[TARGET]
    path = f"{output_dir}/models/frequency"
    params = [(c, means[c], std[c][0], std[c][1], None, None) for c in MODEL_FEATURES]
    params.append((TARGET, means[TARGET], None, None, lo, hi))
    _small_table(spark, params, PARAMS_SCHEMA, f"{path}/params")
    replace_table(score_bounds_saved(clustered).coalesce(1), f"{output_dir}/models/score_bounds")

    prepared = imputed.select("stop_id", *[features.standardized(c, *std[c]) for c in MODEL_FEATURES],
                              features.minmax_scaled(TARGET, lo, hi))
    split = features.split_dataset(clustered, SPLIT_SEED, "80_20")
    train = prepared.join(split.where(F.col("part") == "train"), "stop_id", "left_semi") \
        .where(F.col(TARGET).isNotNull())
    model = regression.fit_boosted_trees(train)
    model.write().overwrite().save(f"{path}/trees")

    predicted = predict_frequency(clustered, output_dir)
    out = split.join(predicted, "stop_id", "left").select(
        "stop_id", "part", "predicted_avg_weekly_frequency_per_hour")
    return replace_table(out, f"{output_dir}/frequency_predictions")


def _frequency_params(spark: SparkSession, output_dir: str):
    path = f"{output_dir}/models/frequency"
    rows = {r["column"]: r for r in spark.read.parquet(f"{path}/params").collect()}
    model = GBTRegressionModel.load(f"{path}/trees")
    return rows, model


def predict_frequency(points: DataFrame, output_dir: str, key=("stop_id",)) -> DataFrame:
    """Buses per hour for every point with the saved frequency model:
    missing features take the saved means, then the saved standardization,
    the trees and the inverse target scaling. Fails when no model is saved."""
    params, model = _frequency_params(points.sparkSession, output_dir)
    cols = []
    for c in MODEL_FEATURES:
        p = params[c]
        v = F.col(c).cast("double")
        filled = F.when(v.isNull() | F.isnan(v), F.lit(p["fill"])).otherwise(v)
        if p["scale"] is None or p["center"] is None:
            z = F.lit(0.0)
        elif p["scale"] == 0:
            z = F.lit(0.0)
        else:
            z = (filled - F.lit(p["center"])) / F.lit(p["scale"])
        cols.append(F.coalesce(z, F.lit(0.0)).alias(c))
    prepared = points.select(*key, *cols)
    t = params[TARGET]
    scored = regression.boosted_prediction(model, prepared, out="__scaled")
    return scored.select(*key, features.unscale(F.col("__scaled"), t["lo"], t["hi"])
                         .alias("predicted_avg_weekly_frequency_per_hour"))


def predicted_vs_actual(clustered: DataFrame, predictions: DataFrame) -> DataFrame:
    actual = mean_imputed(clustered).select("stop_id", F.col(TARGET).alias("actual"))
    test = predictions.where(F.col("part") == "test")
    return test.join(actual, "stop_id").select(
        "stop_id", "actual", F.col("predicted_avg_weekly_frequency_per_hour").alias("predicted"),
        (F.col("actual") - F.col("predicted_avg_weekly_frequency_per_hour")).alias("residual"))


def regression_metrics(pva: DataFrame, model: str = "gradient_boosting") -> DataFrame:
    return regression.error_metrics(pva, "actual", "predicted") \
        .select(F.lit(model).alias("model"), "n", "mae", "mse", "rmse")


# Model comparison -----------------------------------------------------------

def _network_table(spark, net: regression.Network, path: str) -> None:
    _small_table(spark, [(list(net.sizes), net.dropout_after_first, net.flat().tolist())],
                 "sizes array<int>, dropout double, params array<double>", path)


def load_network(spark: SparkSession, path: str) -> regression.Network:
    row = spark.read.parquet(path).first()
    shell = regression.Network.glorot(tuple(row["sizes"]), 0, row["dropout"])
    return shell.with_flat(np.array(row["params"]))


def compare_models_job(clustered: DataFrame, output_dir: str,
                       sgd_epochs: int = 150, mlp_epochs: int = 50) -> DataFrame:
    """Fit the linear, degree-2, gradient-descent linear and neural models
    on min-max-scaled rows, score the boosted trees saved by
    ``train_frequency_job``, and write per-model errors of the scaled target
    on the shared test stops (plus coefficients, loss histories and fitted
    networks)."""
    spark = clustered.sparkSession
    imputed = mean_imputed(clustered)
    scaled, _ = scaled_rows(imputed)
    split80 = features.split_dataset(clustered, SPLIT_SEED, "80_20")
    split60 = features.split_dataset(clustered, SPLIT_SEED, "60_20_20")
    rows80 = scaled.join(split80, "stop_id").where(F.col(TARGET).isNotNull()).cache()
    train80 = rows80.where(F.col("part") == "train")
    test = rows80.where(F.col("part") == "test")

    names = list(MODEL_FEATURES)
    lin = regression.least_squares(train80, names, TARGET)
    _small_table(spark, regression.coefficient_rows(names, lin), "term string, coefficient double",
                 f"{output_dir}/models/linear")
    terms = regression.degree2_terms()
    term_names = [n for n, _ in terms]
    expanded = train80.select(*[c.alias(n) for n, c in terms], TARGET)
    poly = regression.least_squares(expanded, term_names, TARGET)
    _small_table(spark, regression.coefficient_rows(term_names, poly),
                 "term string, coefficient double", f"{output_dir}/models/polynomial")

    rows60 = scaled.join(split60, "stop_id").where(F.col(TARGET).isNotNull())
    # both start as the mean predictor
    linear_unit = regression.Network.glorot((7, 1), NETWORK_SEED).zero_weights()
    sgd_net, sgd_hist = regression.train_standardized(
        rows60, linear_unit, LINEAR_STEPS, sgd_epochs, SHARD_BATCH, NETWORK_SEED)
    _network_table(spark, sgd_net, f"{output_dir}/models/sgd_linear")
    network = regression.Network.glorot((7, 32, 16, 8, 1), NETWORK_SEED, 0.2).zero_output_weights()
    mlp_net, mlp_hist = regression.train_standardized(
        rows60, network, NETWORK_STEPS, mlp_epochs, SHARD_BATCH, NETWORK_SEED)
    _network_table(spark, mlp_net, f"{output_dir}/models/mlp")
    hist_schema = "epoch int, train_mse double, validation_mse double"
    _small_table(spark, sgd_hist, hist_schema, f"{output_dir}/sgd_linear_history")
    _small_table(spark, mlp_hist, hist_schema, f"{output_dir}/mlp_history")

    params, trees = _frequency_params(spark, output_dir)
    std_test = imputed.join(test.select("stop_id"), "stop_id", "left_semi").select(
        "stop_id", *[features.standardized(c, params[c]["center"], params[c]["scale"])
                     for c in MODEL_FEATURES])
    gb = regression.boosted_prediction(trees, std_test, out="pred").select("stop_id", "pred")

    expanded_test = test.select("stop_id", TARGET, *[c.alias(n) for n, c in terms])
    preds = {
        "linear": test.select("stop_id", regression.linear_prediction(names, lin).alias("pred")),
        "polynomial": expanded_test.select(
            "stop_id", regression.linear_prediction(term_names, poly).alias("pred")),
        "sgd_linear": regression.network_prediction(sgd_net, test, out="pred"),
        "mlp": regression.network_prediction(mlp_net, test, out="pred"),
        "gradient_boosting": gb,
    }
    actual = test.select("stop_id", TARGET)
    metrics = None
    for name, pred in preds.items():
        m = regression.error_metrics(actual.join(pred, "stop_id"), TARGET, "pred") \
            .select(F.lit(name).alias("model"), "n", "mae", "mse", "rmse")
        metrics = m if metrics is None else metrics.unionByName(m)
    result = replace_table(metrics.coalesce(1), f"{output_dir}/model_comparison")
    rows80.unpersist()
    return result
