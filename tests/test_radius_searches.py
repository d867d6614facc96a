import math
import random

import pytest

from transitlab.operators import spatial

POINTS = "k string, lat double, lon double"


def metres(a, b, c, d):
    p, q = math.radians(a), math.radians(c)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def scattered(rng, lat, lon, spread_m, n):
    """Made-up places around a centre, denser towards it."""
    for _ in range(n):
        north, east = (rng.gauss(0, spread_m) * rng.random() ** 2 for _ in range(2))
        yield (min(90.0, max(-90.0, lat + math.degrees(north / 6371000))),
               (lon + math.degrees(east / 6371000 / max(1e-6, math.cos(math.radians(lat)))) + 180) % 360 - 180)


@pytest.mark.parametrize("lat, lon", [(53.6, -1.0), (0.0, 0.0), (-17.2, 179.999), (79.99, 20.0), (89.999, 0.0)])
def test_searches_equal_measuring_every_distance(spark, lat, lon):
    rng = random.Random(9)
    stops = [(f"S{i}", *p) for i, p in enumerate(scattered(rng, lat, lon, 3000, 150))] + [(None, lat, lon), ("none", None, lon)]
    others = list(scattered(rng, lat, lon, 4000, 1500)) + [stops[0][1:]] * 2 + [(lat - math.degrees(500 / 6371000 * f), lon)
                                                                               for f in (0.99999, 1.00001)]
    codes = spark.createDataFrame([(f"P{i:04}", *p) for i, p in enumerate(others)], "postcode string, lat double, lon double")
    pois = spark.createDataFrame([(i, "vacant" if i % 3 else None, *p) for i, p in enumerate(others)],
                                 "poi_id long, shop string, lat double, lon double")
    points = spark.createDataFrame(stops, POINTS)
    nearest = {r["k"]: (r["postcode"], r["distance_m"]) for r in spatial.nearest_point(
        points, ["k"], "lat", "lon", codes, 2000.0).collect()}
    counts = {r["k"]: r["shops_nearby_count"] for r in spatial.count_shops_near(
        points, ["k"], "lat", "lon", pois, 500.0).collect()}
    for k, a, b in stops:
        away = [math.inf if a is None else metres(a, b, *p) for p in others]
        best = min(away)
        if best <= 2000:
            assert nearest[k][1] == pytest.approx(best, abs=1e-5)
            assert away[int(nearest[k][0][1:])] == pytest.approx(best, abs=1e-5)
        else:
            assert k not in nearest
        assert counts.get(k, 0) == sum(d <= 500 for i, d in enumerate(away) if i % 3), sorted(away, key=lambda d: abs(d - 500))[:2]


def test_denser_postcodes_do_not_add_pairs(spark):
    """Sixteen times the postcodes over the same area."""
    found = []
    for n in (2000, 32000):
        rng = random.Random(1)
        place = lambda: (53.5 + rng.random() * 0.1, -1.0 + rng.random() * 0.1)
        codes = spark.createDataFrame([(f"P{i}", *place()) for i in range(n)], "postcode string, lat double, lon double")
        stops = spark.createDataFrame([(f"S{i}", *place()) for i in range(300)], POINTS)
        found.append(spatial.ring_pairs(stops, ["k"], "lat", "lon", codes, 2000.0).count() / 300)
    assert found[1] < 2 * found[0] < 200


def test_rows_per_cell_are_not_sent_to_every_executor(spark):
    """A table looks small to the planner however many cells its rows become."""
    stops = spark.createDataFrame([("S", 53.5, -1.0)], POINTS)
    codes = spark.createDataFrame([("P", 53.5, -1.0)], "postcode string, lat double, lon double")
    pois = spark.createDataFrame([(1, "vacant", 53.5, -1.0)], "poi_id long, shop string, lat double, lon double")
    for found in (spatial.count_shops_near(stops, ["k"], "lat", "lon", pois, 500.0),
                  spatial.ring_pairs(stops, ["k"], "lat", "lon", codes, 2000.0)):
        assert found.count() == 1
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
