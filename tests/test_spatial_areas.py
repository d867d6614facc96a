import math
import random

import pytest
from pyspark.sql import functions as F
from transitlab.functions.geo import haversine_m, with_british_grid, with_geodesic_km, \
    with_grid_from_osgb36
from transitlab.operators import access, areas, spatial
from transitlab.plans import from_folder

ORACLE_QUERIES = ["postcode_keys", "nearest_postcode", "shops_within_radius", "attach_areas",
                  "lookup_areas_canonical", "unmatched_stops", "census_by_area",
                  "bus_commute_share", "density_grid_cells", "frequent_stop_access"]


def _north(lat, metres):
    return lat + math.degrees(metres / 6371000.0)


def test_postcode_key_examples(spark):
    df = spark.createDataFrame([("ab12 3cd",), ("AB1 2CD",), ("A1",), (None,)], "postcode string")
    got = {r.postcode: (r.compact_key, r.canonical_key, r.estimate_key)
           for r in areas.postcode_keys(df).collect()}
    assert got["ab12 3cd"] == ("AB123CD", "AB12 3CD", "AB123CD")
    assert got["AB1 2CD"] == ("AB12CD", "AB1 2CD", "AB1 2CD")
    assert got["A1"] == ("A1", "A1", "A1")
    assert got[None] == (None, None, None)


def test_nearest_postcode_ties_and_range(spark):
    stops = spark.createDataFrame(
        [("s1", "one", 53.7, -0.5), ("s2", "two", 10.0, 10.0), ("s3", "three", None, -0.5)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double")
    pts = spark.createDataFrame(
        # East and west by exactly 2**-8 degrees: bit-identical distances.
        [("ZZ1 1AA", 53.7, -0.5 + 2 ** -8), ("AA1 1AA", 53.7, -0.5 - 2 ** -8),
         ("BB1 1BB", _north(53.7, 1999.9), -0.5)], "postcode string, lat double, lon double")
    got = {r.stop_id: r.postcode for r in spatial.nearest_postcode(stops, pts).collect()}
    assert got == {"s1": "AA1 1AA", "s2": None, "s3": None}


def test_shop_radius_is_inclusive_and_needs_a_tag(spark):
    stops = spark.createDataFrame([("s", "x", 53.7, -0.5)],
                                  "stop_id string, stop_name string, stop_lat double, stop_lon double")
    pois = spark.createDataFrame(
        [(1, "bakery", _north(53.7, 499), -0.5), (2, "vacant", _north(53.7, 501), -0.5),
         (3, None, _north(53.7, 10), -0.5), (4, "Clothes", 53.7, -0.5)],
        "poi_id bigint, shop string, lat double, lon double")
    [row] = spatial.shops_within_radius(stops, pois).collect()
    assert row.shops_nearby_count == 2


def test_frequent_stop_access_counts_residents_per_area(spark):
    freq = spark.createDataFrame([("A", 4.0), ("B", 3.99), ("C", None)],
                                 "stop_id string, avg_weekly_frequency_per_hour double")
    # Stop A appears twice; the located row is the one that counts.
    stops = spark.createDataFrame(
        [("A", "a", 53.5, -1.5), ("A", "a", None, None), ("B", "b", 53.6, -1.5),
         ("C", "c", 53.7, -1.5)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double")
    pts = spark.createDataFrame(
        [("QA1 1AA", _north(53.5, 390), -1.5), ("qa1 1ab", _north(53.5, 410), -1.5),
         ("QA2 1AA", _north(53.6, 50), -1.5), ("QA2 1AB", _north(53.7, 50), -1.5),
         ("QA2 1AC", None, -1.5), ("QA9 9ZZ", 53.5, -1.5)],
        "postcode string, lat double, lon double")
    directory = spark.createDataFrame(
        [("QA1 1AA", "O1", "L1", "Area one"), ("QA1 1AB", "O1", "L1", "Area one"),
         ("QA2 1AA", "O2", "L2", "Area two"), ("QA2 1AB", "O2", "L2", "Area two"),
         ("QA2 1AC", "O2", "L2", "Area two")],
        "pcds string, oa21cd string, lsoa21cd string, lsoa21nm string")
    estimates = spark.createDataFrame(
        [("QA1 1AA", 10), ("QA1 1AA", 10), ("QA1 1AB", 20), ("QA2 1AA", 5), ("QA2 1AB", 7),
         ("QA2 1AC", 100)], "postcode string, total int")
    got = {r.lsoa21cd: tuple(r)[1:] for r in
           access.frequent_stop_access(freq, stops, pts, directory, estimates).collect()}
    assert got == {"L1": ("Area one", 2, 1, 30, 10, 1 / 3),
                   "L2": ("Area two", 3, 0, 112, 0, 0.0),
                   None: (None, 1, 1, 0, 0, None)}


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    pts, cands = [], []
    for i in range(300):
        # Around the date line, at high latitude and at mid latitude.
        centre = rng.choice([(0.0, 179.99), (70.0, -179.99), (53.6, -1.0), (-45.0, 0.0)])
        pts.append((f"p{i}", centre[0] + rng.uniform(-0.05, 0.05),
                    ((centre[1] + rng.uniform(-0.05, 0.05) + 180) % 360) - 180))
        cands.append((i, centre[0] + rng.uniform(-0.05, 0.05),
                      ((centre[1] + rng.uniform(-0.05, 0.05) + 180) % 360) - 180))
    p = spark.createDataFrame(pts, "k string, lat double, lon double")
    c = spark.createDataFrame(cands, "cid bigint, clat double, clon double")
    radius = 2500.0
    fast = spatial.pairs_within(p, ["k"], "lat", "lon", c, "clat", "clon", ["cid"], radius)
    brute = (p.crossJoin(c)
             .select("k", "cid", haversine_m("lat", "lon", "clat", "clon").alias("d"))
             .where(F.col("d") <= radius))
    got = sorted((r.k, r.cid) for r in fast.collect())
    want = sorted((r.k, r.cid) for r in brute.collect())
    assert got == want and len(got) > 50


def test_geodesic_distance(spark):
    df = spark.createDataFrame([(53.7, -0.5, 53.707, -0.493), (53.7, -0.5, 53.7, -0.5),
                                (None, -0.5, 53.7, -0.5)],
                               "a double, b double, c double, d double")
    got = [r.geodesic_km for r in with_geodesic_km(df, "a", "b", "c", "d").collect()]
    assert abs(got[0] - 0.90592464) < 1e-8
    assert got[1] == 0.0 and got[2] is None


def test_national_grid_projection_worked_example(spark):
    # Transverse Mercator worked example on the Airy ellipsoid:
    # 52 39' 27.2531" N, 1 43' 4.5177" E -> E 651409.903, N 313177.270.
    lat = 52 + 39 / 60 + 27.2531 / 3600
    lon = 1 + 43 / 60 + 4.5177 / 3600
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    [r] = with_grid_from_osgb36(df, "lat", "lon").collect()
    assert abs(r.easting - 651409.903) < 0.01
    assert abs(r.northing - 313177.270) < 0.01


def test_datum_shift_moves_points_by_metres(spark):
    df = spark.createDataFrame([(53.7, -0.5)], "lat double, lon double")
    [shifted] = with_british_grid(df, "lat", "lon").collect()
    [plain] = with_grid_from_osgb36(df, "lat", "lon").collect()
    moved = math.hypot(shifted.easting - plain.easting, shifted.northing - plain.northing)
    assert 50 < moved < 150


def test_density_misses_give_zero(spark):
    grid = spatial.RasterGrid(left=0.0, top=1_000_000.0, cell=1_000_000.0, n_cols=1, n_rows=1)
    stops = spark.createDataFrame(
        [("in", "a", 53.7, -0.5), ("none", "b", None, None), ("out", "c", 53.7, 40.0)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double")
    for value, expected in [(5.0, 5.0), (-9999.0, 0.0), (float("nan"), 0.0)]:
        cells = spark.createDataFrame([(0, 0, value)], "row int, col int, value double")
        got = {r.stop_id: r.population_density
               for r in spatial.sample_density(stops, cells, grid).collect()}
        assert got == {"in": expected, "none": 0.0, "out": 0.0}


def test_duplicate_directory_rows_do_not_multiply_stops(spark, sf01):
    df = from_folder.attach_areas(spark, sf01)
    assert df.count() == df.select("stop_id").distinct().count()


def test_postcode_tables_are_not_sent_to_every_executor(spark):
    """Their compressed files look small to the planner, their rows are not."""
    rows = spark.createDataFrame([("QA1 0AA",)], "postcode string")
    directory = spark.createDataFrame([("QA1 0AA", "Z1", "Z2", "Ashmere 1A")],
                                      "pcds string, oa21cd string, lsoa21cd string, lsoa21nm string")
    estimates = spark.createDataFrame([("QA1 0AA", 61)], "postcode string, total int")
    found = areas.postcode_population(areas.areas_for_postcodes(rows, directory), estimates)
    assert [r.asDict() for r in found.collect()] == [{
        "postcode": "QA1 0AA", "oa21cd": "Z1", "lsoa21cd": "Z2", "lsoa21nm": "Ashmere 1A", "postcode_pop": 61}]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
