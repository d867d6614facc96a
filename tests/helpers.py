"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("calendar", "trips", "stop_times", "stops", "shapes", "oa_lookup",
          "postcode_points", "postcode_estimates", "census_oa", "pois",
          "density_cells", "proposal_points", "route_uploads")


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if v is None:
        return (1, "")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "")
        return (0, f"{round(v, digits):.{digits}f}")
    if isinstance(v, (list, tuple)):
        return (0, repr([_norm(x, digits) for x in v]))
    if isinstance(v, dict):
        return (0, repr(sorted((k, _norm(x, digits)) for k, x in v.items())))
    return (0, str(v))


def normalise(rows, digits=6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(folder, sql):
    return duck(folder).execute(sql).fetchall()


def assert_same_rows(df, folder, sql, digits=6):
    got = normalise(spark_rows(df), digits)
    want = normalise(duck_rows(folder, sql), digits)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
