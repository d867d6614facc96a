"""Model inputs from the stop table: exact quantiles, imputation, scaling,
a repeatable train/test split and column profiles.

Statistics are Spark aggregates over the whole table. Exact quantiles come from
running totals over the counts of distinct values, so a value shared by a third
of all rows is a single entry.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlab.session import checkpoint_root

MODEL_FEATURES = ("shops_nearby_count", "population_density", "oa21pop", "employed_total",
                  "bus_commute_total", "customer_convenience_score", "commute_opportunity_score")
TARGET = "avg_weekly_frequency_per_hour"
CLUSTER_FEATURES = ("oa21pop", "shops_nearby_count", "employed_total")


def _clean(df: DataFrame, col: str) -> DataFrame:
    v = F.col(col).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def values_at_ranks(df: DataFrame, col: str, ranks: list[int]) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of the sorted non-NULL, non-NaN
    values of ``col``.

    The rows of each distinct value are counted, the counts are sorted by range
    and each range adds up its own; what lies below a range comes from a table
    with one row per range. Only the wanted values reach the driver.
    """
    checkpoint_root(df.sparkSession)
    counts = (_clean(df, col).groupBy("v").agg(F.count("*").alias("n")).repartitionByRange("v")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    below = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(below), F.lit(0)).alias("below"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    placed = counts.join(parts, "part").withColumn("upto", upto)
    wanted = F.filter(F.array(*(F.lit(r).cast("long") for r in sorted(set(ranks)))),
                      lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n")))
    return {row["r"]: row["v"] for row in placed.select("v", F.explode(wanted).alias("r")).collect()}


def count_values(df: DataFrame, col: str) -> int:
    return _clean(df, col).count()


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> tuple[int, list]:
    """Quantiles with linear interpolation between sorted values (position
    p * (n - 1), 0-based); ``(n, [None...])`` when there are no values."""
    n = count_values(df, col)
    if n == 0:
        return 0, [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = []
    for pos in positions:
        ranks += [math.floor(pos), min(n - 1, math.floor(pos) + 1)]
    at = values_at_ranks(df, col, ranks)
    result = []
    for pos in positions:
        i = math.floor(pos)
        a, b = at[i], at[min(n - 1, i + 1)]
        result.append(a + (pos - i) * (b - a))
    return n, result


def median(df: DataFrame, col: str):
    return exact_quantiles(df, col, [0.5])[1][0]


def impute_median(enriched: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Clustering inputs with gaps filled by medians: a shop count of -1
    takes the median of the other non-NULL counts; NULL residents and
    employed counts take their column's median. Returns the rows (every
    enriched column, the three inputs as double) and the medians used."""
    shops = enriched.where(F.col("shops_nearby_count") != -1)
    medians = {
        "shops_nearby_count": median(shops, "shops_nearby_count"),
        "oa21pop": median(enriched, "oa21pop"),
        "employed_total": median(enriched, "employed_total"),
    }

    def fill(col: str, missing):
        m = medians[col]
        v = F.col(col).cast("double")
        return F.when(missing, F.lit(m).cast("double")).otherwise(v).alias(col)

    out = enriched.select(
        *[c for c in enriched.columns if c not in CLUSTER_FEATURES],
        fill("shops_nearby_count", F.col("shops_nearby_count") == -1),
        fill("oa21pop", F.col("oa21pop").isNull()),
        fill("employed_total", F.col("employed_total").isNull()))
    return out.select(*enriched.columns), medians


def _mean_of(df: DataFrame, col: str) -> F.Column:
    v = F.col(col).cast("double")
    return F.avg(F.when(~F.isnan(v), v)).alias(col)


def column_means(df: DataFrame, cols) -> dict[str, float | None]:
    row = df.agg(*[_mean_of(df, c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Replace NULL or NaN by the saved column mean; all columns as double."""
    cols = []
    for c, m in means.items():
        v = F.col(c).cast("double")
        cols.append(F.when(v.isNull() | F.isnan(v), F.lit(m).cast("double")).otherwise(v).alias(c))
    return df.select("stop_id", *cols)


def moments(df: DataFrame, cols) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in cols}


def standardized(col: str, mean, sd) -> F.Column:
    v = F.col(col).cast("double")
    if sd is None or mean is None:
        return F.lit(None).cast("double").alias(col)
    if sd == 0:
        return F.when(v.isNotNull(), F.lit(0.0)).alias(col)
    return ((v - F.lit(mean)) / F.lit(sd)).alias(col)


def standardize(df: DataFrame, params: dict[str, tuple]) -> DataFrame:
    return df.select("stop_id", *[standardized(c, *params[c]) for c in params])


def bounds(df: DataFrame, cols) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[x for c in cols for x in (F.min(c).alias(f"{c}__min"),
                                              F.max(c).alias(f"{c}__max"))]).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def minmax_scaled(col: str, lo, hi) -> F.Column:
    v = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double").alias(col)
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0.0)).alias(col)
    return ((v - F.lit(lo)) / F.lit(hi - lo)).alias(col)


def minmax_scale(df: DataFrame, params: dict[str, tuple]) -> DataFrame:
    return df.select("stop_id", *[minmax_scaled(c, *params[c]) for c in params])


def unscale(col: F.Column, lo: float, hi: float) -> F.Column:
    """Inverse of min-max scaling: y * (max - min) + min."""
    return col * F.lit(hi - lo) + F.lit(lo)


SPLIT_SCHEMES = {"80_20": (("train", 0.8), ("test", 1.0)),
                 "60_20_20": (("train", 0.6), ("validation", 0.8), ("test", 1.0))}


def split_dataset(df: DataFrame, seed: int = 0, scheme: str = "80_20") -> DataFrame:
    """Assign every stop to a part by a seeded hash of its id.

    The hash gives each stop a fixed number u in [0, 1); parts are ranges of
    u. The result depends only on stop id, seed and scheme, never on row
    order or partitioning, and the test range is the same in both schemes,
    so every model is judged on the same held-out stops.
    """
    if scheme not in SPLIT_SCHEMES:
        raise ValueError(f"unknown split scheme {scheme!r}")
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("stop_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    part = None
    for name, upper in SPLIT_SCHEMES[scheme]:
        part = (F.when(u < upper, F.lit(name)) if part is None
                else part.when(u < upper, F.lit(name)))
    return df.select("stop_id", part.alias("part"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, missing values (NULL, or NaN in double columns) and
    the missing percentage, from one aggregate pass."""
    dtypes = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        miss = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.sum(F.when(miss, 1).otherwise(0)).alias(c))
    wide = df.agg(*aggs)
    stacked = wide.select(F.col("__rows").alias("total_rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"`{c}`"), F.lit(0))
                 .cast("bigint").alias("missing")) for c in df.columns])).alias("s"))
    return stacked.select(
        "s.column_name", F.col("total_rows").cast("bigint").alias("total_rows"), "s.missing",
        F.when(F.col("total_rows") > 0, F.col("s.missing") * 100.0 / F.col("total_rows"))
        .alias("missing_pct"))


def _fence_stats(df: DataFrame, col: str, q1, q3):
    """Whiskers and outlier count for the fences of quartiles q1, q3."""
    v = F.col("v")
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    row = _clean(df, col).agg(
        F.min(F.when(v >= lo_f, v)).alias("lw"), F.max(F.when(v <= hi_f, v)).alias("uw"),
        F.sum(F.when((v < lo_f) | (v > hi_f), 1).otherwise(0)).alias("out")).first()
    return row["lw"], row["uw"], int(row["out"] or 0)


BOX_SCHEMA = ("feature string, n bigint, q1 double, median double, q3 double, iqr double, "
              "lower_whisker double, upper_whisker double, outliers bigint")


def feature_distribution(df: DataFrame, features) -> DataFrame:
    """Exact box-plot statistics per feature (NULL and NaN skipped)."""
    rows = []
    for c in features:
        n, (q1, med, q3) = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        if n == 0:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        lw, uw, out = _fence_stats(df, c, q1, q3)
        rows.append((c, n, q1, med, q3, q3 - q1, lw, uw, out))
    return df.sparkSession.createDataFrame(rows, BOX_SCHEMA)


def feature_distribution_approx(df: DataFrame, features, accuracy: int = 1000) -> DataFrame:
    """Box-plot statistics from one sketch pass: quartiles are actual values
    within rank error n / accuracy; whiskers and outliers are exact for the
    fences of those quartiles (a second pass)."""
    aggs = []
    for c in features:
        v = F.col(c).cast("double")
        ok = F.when(~F.isnan(v), v)
        aggs += [F.count(ok).alias(f"{c}__n"),
                 F.percentile_approx(ok, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    row = df.agg(*aggs).first()
    rows = []
    for c in features:
        n, q = row[f"{c}__n"], row[f"{c}__q"]
        if not n:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        q1, med, q3 = (float(x) for x in q)
        lw, uw, out = _fence_stats(df, c, q1, q3)
        rows.append((c, n, q1, med, q3, q3 - q1, lw, uw, out))
    return df.sparkSession.createDataFrame(rows, BOX_SCHEMA)


def ranked(metrics: DataFrame, cols=("mae", "mse", "rmse")) -> DataFrame:
    """Long table (metric, model, value, rank); rank = 1 + models with a
    strictly smaller value (ties share a rank)."""
    long = metrics.select("model", F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in cols])).alias("m"))
    w = Window.partitionBy("metric").orderBy(F.col("value").asc_nulls_last())
    return long.select("m.metric", "model", "m.value").withColumn(
        "rank", F.rank().over(w).cast("int"))
