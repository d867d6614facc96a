"""Small tables whose results are worked out by hand."""

import functools
import math

import pytest

from transitlab.operators import profiling, scores, timetable
from transitlab.operators.features import MODEL_FEATURES, TARGET
from transitlab.plans import models

L = math.log(2)  # ln(1 + x) is 0, L and 2L for x = 0, 1 and 3
FEATURES = ("stop_id string, shops_nearby_count int, employed_total int, bus_commute_total int, "
            "avg_weekly_frequency_per_hour double, population_density double")
DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
CALENDAR = "service_id string, " + ", ".join(f"{d} int" for d in DAYS)
VISITS = "trip_id string, stop_id string, stop_sequence int, arrival_time string, departure_time string"


@pytest.fixture(scope="module")
def featured(spark):
    return spark.createDataFrame([("a", 0, None, 3, 1.0, 7.0), ("b", 3, 1, 3, None, 7.0),
                                  ("c", 1, 3, 3, 3.0, 7.0)], FEATURES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_score_bounds_count_a_gap_as_zero_or_skip_it(spark, featured):
    batch = {r[0]: r[1:] for r in _rows(scores.score_bounds_batch(featured))}
    saved = {r[0]: r[1:] for r in _rows(scores.score_bounds_saved(featured))}
    same = {"shops_nearby_count": (0, 2 * L), "bus_commute_total": (2 * L, 2 * L),
            "population_density": (3 * L, 3 * L)}
    for name, want in {**same, "employed_total": (0, 2 * L), TARGET: (0, 2 * L)}.items():
        assert batch.pop(name) == pytest.approx(want)
    for name, want in {**same, "employed_total": (L, 2 * L), TARGET: (L, 2 * L)}.items():
        assert saved.pop(name) == pytest.approx(want)
    assert not batch and not saved
    empty = scores.score_bounds_saved(featured.limit(0)).collect()
    assert len(empty) == 5 and all(r[1:] == (0.0, 0.0) for r in empty)


def test_scores_leave_constant_features_out(spark, featured):
    names = ("stop_id", "customer_convenience_score", "commute_opportunity_score")
    batch = scores.with_scores(featured, scores.score_bounds_batch(featured)).select(*names)
    # shops, employed and frequency count: (0 + 0 + 1/2) / 3, (1 + 1/2 + 0) / 3, (1/2 + 1 + 1) / 3
    assert [(s, str(x), str(y)) for s, x, y in _rows(batch)] == [
        ("a", "0.1667", "0.0000"), ("b", "0.5000", "0.5000"), ("c", "0.8333", "1.0000")]
    new = scores.with_scores(featured, scores.score_bounds_saved(featured), batch=False).select(*names)
    # neither rounded nor clamped: a gap lies below the least value seen
    assert [v for r in _rows(new) for v in r[1:]] == pytest.approx([-1 / 3, -1, 0, 0, 5 / 6, 1])
    alone = featured.where("stop_id = 'a'")
    assert _rows(scores.with_scores(alone, scores.score_bounds_batch(alone)).select(*names)) == [("a", None, None)]
    assert _rows(scores.with_scores(alone, scores.score_bounds_batch(alone), batch=False)
                 .select(*names)) == [("a", 0.0, 0.0)]


def test_visits_repeat_with_trips_and_services(spark):
    calendar = spark.createDataFrame([("s", 1, 0, 0, 0, 0, 0, 1), ("s", 1, 0, 0, 0, 0, 0, None),
                                      ("never", 0, 0, 0, 0, 0, 0, 0)], CALENDAR)
    services = spark.createDataFrame([("t", "s"), ("u", "never"), ("T", None)], "trip_id string, service_id string")
    visits = spark.createDataFrame([("t", "x", 1, "24:00:01", None), ("u", "x", 1, "08:00:00", None),
                                    ("T", "x", 1, "08:00:00", None)], VISITS)
    assert _rows(timetable.visits_by_day(visits, services, calendar)) == [
        ("x", "t", "monday", 86401), ("x", "t", "monday", 86401), ("x", "t", "sunday", 86401)]


def test_area_and_cluster_summaries(spark):
    stops = spark.createDataFrame([("E1", "North", 2.0, 0.5), ("E1", "Mid", None, 0.1), ("E2", None, None, None),
                                   (None, "Lost", 9.0, 0.9)],
                                  f"lsoa21cd string, lsoa21nm string, {TARGET} double, customer_convenience_score double")
    assert _rows(profiling.area_service_summary(stops)) == [
        ("E1", "Mid", 2, 1, 2.0, pytest.approx(0.3)), ("E2", None, 1, 0, None, None)]
    clustered = spark.createDataFrame([(0, "busy", 10.0, 1.0, 4.0), (0, "busy", 20.0, 2.0, 4.0), (2, "quiet", 1.0, 0.0, 0.0),
                                       (None, None, 5.0, 5.0, 5.0)],
                                      "cluster int, cluster_category string, oa21pop double, shops_nearby_count double, "
                                      "employed_total double")
    assert _rows(models.cluster_profile(clustered)) == [(0, "busy", 2, 15.0, 1.5, 4.0), (2, "quiet", 1, 1.0, 0.0, 0.0)]
