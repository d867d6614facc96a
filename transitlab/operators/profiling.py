"""Summaries of the enriched stop table: coverage by area, missing values
and feature distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def area_service_summary(enriched: DataFrame) -> DataFrame:
    """Per LSOA: stops, served stops, mean buses per hour, mean convenience."""
    freq = F.col("avg_weekly_frequency_per_hour")
    return (enriched.where(F.col("lsoa21cd").isNotNull())
            .groupBy("lsoa21cd")
            .agg(F.min("lsoa21nm").alias("lsoa21nm"),
                 F.count(F.lit(1)).alias("stops"),
                 F.count(freq).alias("served_stops"),
                 F.avg(freq).alias("mean_frequency"),
                 F.avg(F.col("customer_convenience_score").cast("double"))
                 .alias("mean_convenience")))
