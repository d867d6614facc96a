import pytest
from pyspark.sql import Row
from transitlab.operators import timetable

ORACLE_QUERIES = ["timetable_seconds", "trip_service_days", "daily_service_summary",
                  "daily_frequency", "stop_frequency", "scheduled_idle"]


def _calendar(spark, rows):
    cols = ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday",
            "saturday", "sunday", "start_date", "end_date"]
    return spark.createDataFrame(rows, cols)


def _stop_times(spark, rows):
    return spark.createDataFrame(
        rows, "trip_id string, arrival_time string, departure_time string, stop_id string, "
              "stop_sequence int")


def test_clock_texts(spark):
    st = _stop_times(spark, [
        ("t", "25:10:00", "8:05:00", "s", 1),
        ("t", "", None, "s", 2),
        ("t", " 07:00:00", "--:--", "s", 3),
        ("t", "8.30", "07:60:00", "s", 4),
        ("t", "123:00:01", "7:5:00", "s", 5),
    ])
    got = {r.stop_sequence: (r.arrival_s, r.departure_s)
           for r in timetable.timetable_seconds(st).collect()}
    assert got == {1: (90600, 29100), 2: (None, None), 3: (25200, None),
                   4: (None, None), 5: (442801, None)}


def test_frequency_edge_cases(spark):
    cal = _calendar(spark, [
        ("WK", 1, 0, 0, 0, 0, 1, 0, 20250101, 20251231),
        ("NONE", 0, 0, 0, 0, 0, 0, None, 20250101, 20251231),
    ])
    trips = spark.createDataFrame(
        [("a", "WK"), ("b", "WK"), ("c", "WK"), ("d", "WK"), ("e", "NONE")],
        "trip_id string, service_id string")
    # Monday 08:00, 09:00, 10:00 and Saturday 12:00: (1.5 + 1) / 2 = 1.25 is not
    # reachable with one calendar, so the stop runs Monday and Saturday alike;
    # its three visits give 3 / 2 h = 1.5 on both days.
    st = _stop_times(spark, [
        ("a", "08:00:00", "08:00:00", "S1", 1),
        ("b", "09:00:00", "09:00:00", "S1", 1),
        ("c", "10:00:00", "10:00:00", "S1", 1),
        ("a", "23:30:00", "23:30:00", "S2", 2),
        ("b", "25:30:00", "25:30:00", "S2", 2),
        ("a", "10:00:00", "10:00:00", "S3", 3),
        ("b", "10:00:00", "10:00:00", "S3", 3),
        ("a", "10:00:00", "10:00:00", "S4", 4),
        ("b", "10:01:00", "10:01:00", "S4", 4),
        ("d", "", "", "S5", 1),
        ("e", "10:00:00", "10:00:00", "S6", 1),
    ])
    stops = spark.createDataFrame([(s,) for s in ["S1", "S2", "S3", "S4", "S5", "S6", "S7"]],
                                  "stop_id string")
    daily = {(r.stop_id, r.day_of_week): r.daily_frequency_per_hour
             for r in timetable.daily_frequency(st, trips, cal).collect()}
    assert daily[("S1", "monday")] == 1.5
    assert daily[("S2", "saturday")] == 1.0
    assert daily[("S3", "monday")] == 2.0
    assert daily[("S4", "monday")] == 120.0
    assert daily[("S5", "monday")] is None
    freq = {r.stop_id: r.avg_weekly_frequency_per_hour
            for r in timetable.stop_frequency(st, trips, cal, stops).collect()}
    assert freq["S1"] == 1.5 and freq["S4"] == 120.0
    assert freq["S5"] is None and freq["S6"] is None and freq["S7"] is None


def test_mean_over_days_with_service(spark):
    cal = _calendar(spark, [
        ("MON", 1, 0, 0, 0, 0, 0, 0, 20250101, 20251231),
        ("SAT", 0, 0, 0, 0, 0, 1, 0, 20250101, 20251231),
    ])
    trips = spark.createDataFrame([("a", "MON"), ("b", "MON"), ("c", "MON"), ("d", "SAT")],
                                  "trip_id string, service_id string")
    st = _stop_times(spark, [
        ("a", "08:00:00", "08:00:00", "S", 1), ("b", "09:00:00", "09:00:00", "S", 1),
        ("c", "10:00:00", "10:00:00", "S", 1), ("d", "12:00:00", "12:00:00", "S", 1)])
    stops = spark.createDataFrame([Row(stop_id="S")])
    [row] = timetable.stop_frequency(st, trips, cal, stops).collect()
    assert row.avg_weekly_frequency_per_hour == 1.25


def test_repeated_rows_are_bags(spark):
    cal = _calendar(spark, [
        ("X", 1, 0, 0, 0, 0, 0, 0, 20250101, 20251231),
        ("X", 1, 0, 0, 0, 0, 0, 0, 20250101, 20251231),
    ])
    trips = spark.createDataFrame([("a", "X"), ("a", "X")], "trip_id string, service_id string")
    st = _stop_times(spark, [("a", "08:00:00", "08:00:30", "S", 1),
                             ("a", "08:00:00", "08:00:30", "S", 1)])
    rows = timetable.trip_service_days(trips, cal).collect()
    assert len(rows) == 4
    [summary] = timetable.daily_service_summary(st, trips, cal).collect()
    assert summary.num_trips == 8
    [idle] = timetable.scheduled_idle(st).collect()
    assert idle.scheduled_total_idle_seconds == 60.0
