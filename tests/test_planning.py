from datetime import date

import pytest

from helpers import assert_same_rows
from transitlab.operators import planning, reference_sql
from transitlab.plans import from_folder

CALENDAR = ("service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, "
            "saturday int, sunday int, start_date int, end_date int")
VISITS = "trip_id string, stop_id string, stop_sequence int, arrival_time string, departure_time string"
TRIPS = "route_id string, trip_id string, service_id string"


@pytest.mark.parametrize("name", ["vehicles_needed", "timetable_change"])
@pytest.mark.parametrize("place", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, name, place):
    folder = request.getfixturevalue(place)
    assert_same_rows(getattr(from_folder, name)(spark, folder), folder, reference_sql(name))


def test_a_bus_can_leave_again_when_it_arrives(spark):
    calendar = spark.createDataFrame([("s", 1, 0, 0, 0, 0, None, 0, 20250101, 20251231)], CALENDAR)
    spans = [("a", "08:00:00", "09:00:00"), ("b", "08:30:00", "09:30:00"), ("c", "09:00:00", "10:00:00"),
             ("still", "08:40:00", "08:40:00"), ("untimed", None, "")]
    visits = spark.createDataFrame([(t, "x", i, time, None) for t, *times in spans
                                    for i, time in enumerate(times)], VISITS)
    trips = spark.createDataFrame([("r", t, "s") for t, *_ in spans] + [("r", "a", "s"), (None, "b", "s")], TRIPS)
    got = planning.vehicles_needed(visits, trips, calendar).collect()
    assert [tuple(r) for r in got] == [("r", "monday", 3, 2, 30600, 3.0)]


def test_swapping_the_weeks_negates_the_change(spark):
    calendar = spark.createDataFrame([("old", 1, 1, 0, 0, 0, 0, 0, 20250101, 20250616),
                                      ("new", 0, 0, 0, 0, 0, 0, 1, 20250713, 20251231)], CALENDAR)
    trips = spark.createDataFrame([("r", "a", "old"), ("r", "b", "new"), ("r", "b", "new")], TRIPS)
    visits = spark.createDataFrame([("a", "x", 1, None, None), ("b", "x", 1, None, None),
                                    ("b", "gone", 2, None, None)], VISITS)
    stops = spark.createDataFrame([("x",), ("x",), ("unserved",)], "stop_id string")
    rows = lambda **weeks: sorted(map(tuple, planning.timetable_change(
        visits, trips, calendar, stops, **weeks).collect()))
    assert rows() == [("unserved", 0, 0, 0), ("x", 1, 2, 1)]
    assert rows(before=date(2025, 7, 7), after=date(2025, 6, 16)) == [("unserved", 0, 0, 0), ("x", 2, 1, -1)]
