"""Figures for planners: buses a timetable needs, and what a new one changes.

Repeated rows and hot keys are settled by aggregation before anything is joined
or sorted: a route's day is at most one row per second, a stop's calls are
numbers per trip.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlab.functions.timetable import WEEKDAYS
from transitlab.operators.timetable import service_weekdays, timetable_seconds


def vehicles_needed(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per route and weekday: trips, the most under way at once, the second when
    that many are first reached, and the hours they run in total.

    A trip is under way from its first time to its last, end excluded, so a bus
    can leave again in the second it arrives. Trips without two different times
    are left out; a trip listed repeatedly counts once.
    """
    times = timetable_seconds(stop_times)
    spans = times.groupBy("trip_id").agg(
        F.least(F.min("arrival_s"), F.min("departure_s")).alias("start"),
        F.greatest(F.max("arrival_s"), F.max("departure_s")).alias("end")).where("start < end")
    runs = (trips.where("route_id IS NOT NULL").select("route_id", "trip_id", "service_id")
            .join(service_weekdays(calendar), "service_id")
            .select("route_id", "trip_id", "day_of_week").distinct().join(spans, "trip_id"))
    event = lambda second, started, change: F.struct(
        F.col(second).cast("long").alias("second"), F.lit(started).alias("started"), F.lit(change).alias("change"))
    changes = (runs.select("route_id", "day_of_week", F.inline(F.array(
        event("start", 1, 1), event("end", 0, -1))))
        .groupBy("route_id", "day_of_week", "second")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change")))
    so_far = Window.partitionBy("route_id", "day_of_week").orderBy("second").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("under_way", (-F.col("second")).alias("earlier")))
    return (changes.withColumn("under_way", F.sum("change").over(so_far))
            .groupBy("route_id", "day_of_week")
            .agg(F.sum("started").alias("trips"), peak.alias("peak"),
                 F.sum(-F.col("change") * F.col("second")).alias("seconds"))
            .select("route_id", "day_of_week", "trips", F.col("peak.under_way").alias("peak_vehicles"),
                    (-F.col("peak.earlier")).alias("peak_from_s"), (F.col("seconds") / 3600.0).alias("service_hours")))


def _days_run(first: date) -> Column:
    """On how many of the seven days from ``first`` a calendar row runs."""
    total = F.lit(0)
    for day in (first + timedelta(days=i) for i in range(7)):
        runs = F.lit(int(f"{day:%Y%m%d}")).between(F.col("start_date"), F.col("end_date")) & (
            F.col(WEEKDAYS[day.weekday()]) == 1)
        total = total + F.when(runs, 1).otherwise(0)
    return total


def timetable_change(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, stops: DataFrame, *,
                     before: date = date(2025, 6, 16), after: date = date(2025, 7, 7)) -> DataFrame:
    """Bus calls at every stop in the seven days from ``before`` and from
    ``after``, and the difference. Untimed visits count, repeated rows repeat
    calls, and a stop without calls has 0."""
    weeks = ("calls_before", "calls_after")
    totals = [F.sum(c).alias(c) for c in weeks]
    services = calendar.select("service_id", _days_run(before).alias(weeks[0]),
                               _days_run(after).alias(weeks[1])).groupBy("service_id").agg(*totals)
    per_trip = trips.select("trip_id", "service_id").join(services, "service_id").groupBy("trip_id").agg(*totals)
    calls = stop_times.select("trip_id", "stop_id").join(per_trip, "trip_id").groupBy("stop_id").agg(*totals)
    return (stops.select("stop_id").distinct().join(calls, "stop_id", "left")
            .select("stop_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in weeks))
            .withColumn("change", F.col("calls_after") - F.col("calls_before")))
