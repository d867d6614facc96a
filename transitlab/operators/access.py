"""Residents within reach of a frequent bus stop, per LSOA.

A stop counts as frequent when its mean buses per hour over the weekdays
with timed service (``timetable.stop_frequency``) is at least
``FREQUENT_PER_HOUR``. A postcode is within reach when its point lies within
``ACCESS_RADIUS_M`` metres (straight line) of such a stop. Residents come
from the postcode estimates and areas from the postcode directory.

The radius search is the grid join of ``spatial.pairs_within`` with the
frequent stops as the exploded side, so the large postcode table is keyed
by one cell per row and never multiplied. Reachability is reduced to one
row per postcode before it meets the postcode table again, and the final
grouping by LSOA combines partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.operators.areas import areas_for_postcodes, postcode_population
from transitlab.operators.spatial import pairs_within, stop_points

ACCESS_RADIUS_M = 400.0
FREQUENT_PER_HOUR = 4.0


def frequent_stops(frequency: DataFrame, stops: DataFrame,
                   min_per_hour: float = FREQUENT_PER_HOUR) -> DataFrame:
    """Located stops whose mean buses per hour reach ``min_per_hour``."""
    busy = frequency.where(F.col("avg_weekly_frequency_per_hour") >= min_per_hour) \
        .select("stop_id")
    return stop_points(stops).join(busy, "stop_id", "left_semi")


def frequent_stop_access(frequency: DataFrame, stops: DataFrame, postcode_points: DataFrame,
                         oa_lookup: DataFrame, postcode_estimates: DataFrame,
                         radius_m: float = ACCESS_RADIUS_M,
                         min_per_hour: float = FREQUENT_PER_HOUR) -> DataFrame:
    """Per LSOA (NULL for postcodes without a directory area): postcodes,
    postcodes near a frequent stop, residents, residents near a frequent
    stop and their share (NULL when the area has no counted residents)."""
    places = postcode_points.where(F.col("postcode").isNotNull()) \
        .select("postcode", "lat", "lon")
    pairs = pairs_within(frequent_stops(frequency, stops, min_per_hour), ["stop_id"],
                         "stop_lat", "stop_lon", places, "lat", "lon",
                         ["postcode", "lat", "lon"], radius_m)
    near = pairs.groupBy("postcode", "lat", "lon").agg(F.lit(True).alias("near"))
    flagged = areas_for_postcodes(postcode_population(places, postcode_estimates), oa_lookup) \
        .join(near, ["postcode", "lat", "lon"], "left")
    is_near = F.col("near").isNotNull()
    counted = flagged.groupBy("lsoa21cd").agg(
        F.min("lsoa21nm").alias("lsoa21nm"),
        F.count(F.lit(1)).alias("postcodes"),
        F.count(F.when(is_near, 1)).alias("postcodes_near_frequent_stop"),
        F.coalesce(F.sum("postcode_pop"), F.lit(0)).cast("bigint").alias("residents"),
        F.coalesce(F.sum(F.when(is_near, F.col("postcode_pop"))), F.lit(0)).cast("bigint")
        .alias("residents_near_frequent_stop"))
    return counted.withColumn(
        "resident_share",
        F.when(F.col("residents") > 0,
               F.col("residents_near_frequent_stop") / F.col("residents")))
