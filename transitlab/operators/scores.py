"""Convenience and commute scores of stops.

A score is the mean of min-max-scaled ``ln(1 + x)`` features. Two bound
sets exist:

* batch bounds over the enriched stop table, a missing value counted as 0;
  scores rounded half away from zero to four decimals (``decimal(5,4)``);
* saved bounds over the clustered table, missing values skipped, used to
  score new points without rounding or clamping.

A feature whose bounds coincide carries no information and is left out of
both the sum and the count. Bounds are one global aggregate row; it is joined
to the stop rows on a constant key, which plans as a broadcast hash join of
a single row instead of a cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONVENIENCE_FEATURES = ("shops_nearby_count", "employed_total", "bus_commute_total",
                        "avg_weekly_frequency_per_hour", "population_density")
COMMUTE_FEATURES = ("employed_total", "bus_commute_total")


def _log_feature(name: str, missing_as_zero: bool):
    x = F.col(name).cast("double")
    if missing_as_zero:
        x = F.coalesce(x, F.lit(0.0))
    return F.log1p(x)


def _wide_bounds(rows: DataFrame, features, missing_as_zero: bool) -> DataFrame:
    aggs = []
    for f in features:
        lg = _log_feature(f, missing_as_zero)
        aggs += [F.min(lg).alias(f"{f}__min"), F.max(lg).alias(f"{f}__max")]
    return rows.agg(*aggs)


def _long_bounds(wide: DataFrame, features, empty_as_zero: bool) -> DataFrame:
    items = []
    for f in features:
        lo, hi = F.col(f"{f}__min"), F.col(f"{f}__max")
        if empty_as_zero:
            lo, hi = F.coalesce(lo, F.lit(0.0)), F.coalesce(hi, F.lit(0.0))
        items.append(F.struct(F.lit(f).alias("feature"), lo.alias("min_log"),
                              hi.alias("max_log")))
    return wide.select(F.explode(F.array(*items)).alias("b")).select("b.*")


def score_bounds_batch(enriched: DataFrame) -> DataFrame:
    """Network-wide min and max of ln(1 + x) per score feature, NULL as 0."""
    return _long_bounds(_wide_bounds(enriched, CONVENIENCE_FEATURES, True),
                        CONVENIENCE_FEATURES, False)


def score_bounds_saved(clustered: DataFrame) -> DataFrame:
    """Min and max of ln(1 + x) per feature with NULL skipped; 0 when empty."""
    return _long_bounds(_wide_bounds(clustered, CONVENIENCE_FEATURES, False),
                        CONVENIENCE_FEATURES, True)


def _bounds_row(bounds: DataFrame) -> DataFrame:
    """Long bounds table -> one row with ``<feature>__min/__max`` columns."""
    return bounds.groupBy().pivot("feature", list(CONVENIENCE_FEATURES)).agg(
        F.first("min_log").alias("min"), F.first("max_log").alias("max")) \
        .select(*[F.col(f"{f}_min").alias(f"{f}__min") for f in CONVENIENCE_FEATURES],
                *[F.col(f"{f}_max").alias(f"{f}__max") for f in CONVENIENCE_FEATURES])


def _mean_scaled(features, missing_as_zero: bool):
    total, count = F.lit(0.0), F.lit(0)
    for f in features:
        lo, hi = F.col(f"{f}__min"), F.col(f"{f}__max")
        usable = hi != lo
        scaled = (_log_feature(f, missing_as_zero) - lo) / (hi - lo)
        total = total + F.when(usable, scaled).otherwise(F.lit(0.0))
        count = count + F.when(usable, F.lit(1)).otherwise(F.lit(0))
    return total, count


def with_scores(rows: DataFrame, bounds: DataFrame, batch: bool = True) -> DataFrame:
    """Add ``customer_convenience_score`` and ``commute_opportunity_score``.

    ``batch=True``: missing features count as 0, scores are rounded to four
    decimals and NULL when every feature is constant. ``batch=False``:
    missing features count as ln(1) = 0 as well, but the score is unrounded,
    unclamped and 0 when no feature is usable.
    """
    wide = _bounds_row(bounds).withColumn("__k", F.lit(1))
    joined = rows.withColumn("__k", F.lit(1)).join(F.broadcast(wide), "__k")
    out = []
    for name, feats in (("customer_convenience_score", CONVENIENCE_FEATURES),
                        ("commute_opportunity_score", COMMUTE_FEATURES)):
        total, count = _mean_scaled(feats, True)
        if batch:
            score = F.when(count > 0, F.round(total / count, 4)).cast("decimal(5,4)")
        else:
            score = F.when(count > 0, total / count).otherwise(F.lit(0.0))
        out.append(score.alias(name))
    drop = {"__k", *[f"{f}__min" for f in CONVENIENCE_FEATURES],
            *[f"{f}__max" for f in CONVENIENCE_FEATURES]}
    keep = [c for c in rows.columns if c not in
            ("customer_convenience_score", "commute_opportunity_score")]
    return joined.select(*keep, *out).select(*[c for c in keep if c not in drop],
                                              "customer_convenience_score",
                                              "commute_opportunity_score")
