import math

import pytest
from transitlab.plans import from_folder

ORACLE_QUERIES = ["distinct_route_shapes", "representative_trip", "shape_metadata",
                  "route_catalogue", "shape_stop_array", "shape_polyline", "estimated_dwell"]


def _vincenty_km(lat1, lon1, lat2, lon2):
    """Plain-Python Vincenty inverse on WGS84, iterated to convergence."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        if ss == 0:
            return 0.0
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * sU1 * sU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, L + (1 - C) * f * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2m + B / 4 * (cs * (-1 + 2 * c2m * c2m) - B / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * A * (sig - ds) / 1000.0


def test_enriched_trips_keep_every_trip_row(spark, odd_dir):
    t = from_folder.enrich_trips(spark, odd_dir)
    assert t.count() == spark.read.parquet(f"{odd_dir}/trips.parquet").count()


def test_route_layers_write_documents(spark, sf001):
    import glob
    import os
    layers = from_folder.route_layers(spark, sf001)
    out = from_folder.output_dir(spark, sf001)
    n = layers.count()
    assert n > 0
    for name in ("stop_documents", "polyline_documents", "metadata_index"):
        docs = spark.read.json(os.path.join(out, "layers", name))
        assert docs.count() == n
    assert glob.glob(os.path.join(out, "layers", "metadata_index", "part-*"))
