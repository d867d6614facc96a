"""Service frequency from the weekly timetable.

The chain is: clock texts to seconds, trips expanded to the weekdays their
service runs, visits summarised per stop and weekday, buses per hour per day,
and the mean over the days with service.

Scale notes. ``stop_times`` is the fact table (billions of rows on a national
feed) and one interchange stop may hold a large share of it. The summary
therefore joins visits to trips once, pre-aggregates by ``(stop_id,
service_id)`` (partial aggregation combines map-side, so a hot stop costs one
row per service and task), and only then fans out to weekdays through the
small calendar. Counts, minima and maxima combine exactly across that split,
and repeated input rows are carried as multiplicities instead of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.functions.timetable import WEEKDAYS, clock_to_seconds

# Daily rates are held as integer ten-thousandths of a bus per hour, so the
# half-up rounding to four decimals and the weekly mean are exact.
RATE_SCALE = 10000


def timetable_seconds(stop_times: DataFrame) -> DataFrame:
    """Every stop visit with its arrival and departure as seconds."""
    return stop_times.select(
        "trip_id", "stop_id", "stop_sequence",
        clock_to_seconds("arrival_time").alias("arrival_s"),
        clock_to_seconds("departure_time").alias("departure_s"),
    )


def service_weekdays(calendar: DataFrame) -> DataFrame:
    """One row per (service, weekday it runs) with the number of calendar
    rows that say so; a service listed twice counts twice."""
    days = calendar.select(
        "service_id",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("day_of_week"), F.col(d).alias("runs"))
            for d in WEEKDAYS])).alias("d"))
    return (days.where(F.col("d.runs") == 1)
            .groupBy("service_id", F.col("d.day_of_week").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("calendar_rows")))


def trip_service_days(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each trip once per weekday its service runs (bag semantics)."""
    days = service_weekdays(calendar)
    expanded = (trips.select("trip_id", "service_id")
                .join(days, "service_id")
                .select("trip_id", "day_of_week",
                        F.explode(F.array_repeat(F.lit(1), F.col("calendar_rows").cast("int")))
                        .alias("_")))
    return expanded.select("trip_id", "day_of_week")


def trip_day_counts(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (trip, weekday): how many rows ``trip_service_days`` would list,
    computed from multiplicities without expanding them."""
    return (_trip_services(trips).join(service_weekdays(calendar), "service_id")
            .groupBy("trip_id", "day_of_week")
            .agg(F.sum(F.col("trip_rows") * F.col("calendar_rows")).alias("day_rows")))


def visits_by_day(stop_times: DataFrame, trips: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    """Every stop visit repeated once per weekday its trip runs."""
    visits = timetable_seconds(stop_times).select("trip_id", "stop_id", "arrival_s")
    return (visits.join(trip_service_days(trips, calendar), "trip_id")
            .select("stop_id", "trip_id", "day_of_week", "arrival_s"))


def _trip_services(trips: DataFrame) -> DataFrame:
    """Distinct (trip, service) pairs with their repeat count."""
    return (trips.where(F.col("trip_id").isNotNull() & F.col("service_id").isNotNull())
            .groupBy("trip_id", "service_id")
            .agg(F.count(F.lit(1)).alias("trip_rows")))


def daily_service_summary(stop_times: DataFrame, trips: DataFrame,
                          calendar: DataFrame) -> DataFrame:
    """Per stop and weekday: timed arrivals, first and last arrival (s)."""
    visits = timetable_seconds(stop_times).select("trip_id", "stop_id", "arrival_s")
    per_service = (
        visits.join(_trip_services(trips), "trip_id")
        .groupBy("stop_id", "service_id")
        .agg(F.sum(F.when(F.col("arrival_s").isNotNull(), F.col("trip_rows"))
                   .otherwise(0)).alias("timed"),
             F.min("arrival_s").alias("first_s"),
             F.max("arrival_s").alias("last_s")))
    return (per_service.join(service_weekdays(calendar), "service_id")
            .groupBy("stop_id", "day_of_week")
            .agg(F.sum(F.col("timed") * F.col("calendar_rows")).cast("bigint").alias("num_trips"),
                 F.min("first_s").alias("first_arrival_s"),
                 F.max("last_s").alias("last_arrival_s")))


def with_daily_rate(summary: DataFrame) -> DataFrame:
    """Add the service window and the daily rate in ten-thousandths."""
    n = F.col("num_trips")
    window = F.col("last_arrival_s") - F.col("first_arrival_s")
    # Half-up rounding in integers: (2 n 3600e4 + w) div (2 w).
    rounded = F.expr(
        f"(2 * num_trips * {3600 * RATE_SCALE} + (last_arrival_s - first_arrival_s))"
        " div (2 * (last_arrival_s - first_arrival_s))")
    rate = (F.when(n == 0, F.lit(None).cast("bigint"))
            .when(window == 0, n * RATE_SCALE)
            .otherwise(rounded))
    return (summary
            .withColumn("service_window_s", F.when(n > 0, window))
            .withColumn("rate_e4", rate))


def daily_frequency(stop_times: DataFrame, trips: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Per stop and weekday, arrivals divided by the first-to-last span in
    hours, rounded half up to 4 decimals; the count itself when the span is
    zero. This is arrivals over span, not the inverse headway."""
    rated = with_daily_rate(daily_service_summary(stop_times, trips, calendar))
    return rated.select(
        "stop_id", "day_of_week", "service_window_s",
        (F.col("rate_e4") / F.lit(float(RATE_SCALE))).alias("daily_frequency_per_hour"))


def distinct_stop_ids(stops: DataFrame) -> DataFrame:
    return stops.select("stop_id").where(F.col("stop_id").isNotNull()).distinct()


def stop_frequency(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                   stops: DataFrame) -> DataFrame:
    """Mean buses per hour over the weekdays with timed service.

    Days without timed service are left out of the mean, and a stop with
    none keeps a row with NULL. Visits to unknown stops are ignored.
    """
    rated = with_daily_rate(daily_service_summary(stop_times, trips, calendar))
    weekly = (rated.groupBy("stop_id")
              .agg((F.try_divide(F.sum("rate_e4"), F.count("rate_e4"))
                    / F.lit(float(RATE_SCALE))).alias("avg_weekly_frequency_per_hour")))
    return distinct_stop_ids(stops).join(weekly, "stop_id", "left")


def scheduled_idle(stop_times: DataFrame) -> DataFrame:
    """Per trip, the sum of departure minus arrival over its timed visits."""
    secs = timetable_seconds(stop_times)
    both = F.col("arrival_s").isNotNull() & F.col("departure_s").isNotNull()
    return (secs.where(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(F.sum(F.when(both, F.col("departure_s") - F.col("arrival_s")))
                 .cast("double").alias("scheduled_total_idle_seconds")))
