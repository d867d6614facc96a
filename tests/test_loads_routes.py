import datetime as dt
import math
import os
import struct
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def _scratch():
    return tempfile.mkdtemp(prefix="transitlab-test-")


T0 = dt.datetime(2025, 3, 1, 8, 0)
UPLOAD_COLUMNS = ("file_name string, shape_id string, shape_pt_sequence int, stop_id string, "
                  "lat double, lon double, uploaded_at timestamp")


def _route(route, lon0, when, stops=True, shape=True, shape_id=None):
    sid = shape_id or f"SH_{route}"
    rows = []
    if shape:
        rows += [(f"{route}_generated_shape.csv", sid, i, None, 53.0, lon0 + 0.01 * i, when)
                 for i in range(5)]
    if stops:
        rows += [(f"{route}_generated_stops.csv", sid, None, f"STOP_{i + 1}", 53.0,
                  lon0 + 0.015 * i, when) for i in range(3)]
    return rows


def _no_shops(spark):
    return spark.createDataFrame([], "poi_id string, lat double, lon double, shop string")


class _Tables:
    """Network tables with a made-up empty map-feature table."""

    def __init__(self, spark):
        self.spark = spark
        self.pois = _no_shops(spark)


def test_fuel_of_the_documented_sample():
    idle = 3 * 5 + 5 * (math.log1p(2) + math.log1p(0) + math.log1p(2))
    assert 1.8875088085464293 * 0.47 + idle / 3600 * 2 == pytest.approx(0.9015658749538668)


UPLOAD_ARROW = pa.schema([("file_name", pa.string()), ("shape_id", pa.string()),
                          ("shape_pt_sequence", pa.int32()), ("stop_id", pa.string()),
                          ("lat", pa.float64()), ("lon", pa.float64()),
                          ("uploaded_at", pa.timestamp("us", tz="UTC"))])


def _write_upload_file(folder, i, rows):
    """One upload as one Parquet file in the watched folder."""
    rows = [(*r[:6], r[6].replace(tzinfo=dt.timezone.utc)) for r in rows]
    table = pa.Table.from_pylist([dict(zip(UPLOAD_ARROW.names, r)) for r in rows],
                                 schema=UPLOAD_ARROW)
    pq.write_table(table, os.path.join(folder, f"upload-{i:03d}.parquet"))
