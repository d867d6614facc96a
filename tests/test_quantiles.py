import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlab.operators import features


def test_median_at_the_edge_of_a_very_common_value(spark):
    df = spark.range(300_000).select(F.when(F.col("id") < 150_001, 0.0).otherwise(1.0).alias("x"))
    assert features.exact_quantiles(df, "x", [0.5, 0.75]) == (300_000, [0.0, 1.0])


def test_quantiles_equal_numpy(spark):
    values = [float(v) for v in np.random.default_rng(1).integers(-50, 50, 999)]
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "x double")
    n, got = features.exact_quantiles(df, "x", [0, 0.1, 0.25, 0.5, 0.9, 1])
    assert n == 999 and got == pytest.approx(np.quantile(values, [0, 0.1, 0.25, 0.5, 0.9, 1]))
