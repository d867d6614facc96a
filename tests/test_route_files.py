import datetime as dt
import random

import pytest

from helpers import assert_same_rows
from transitlab.operators import reference_sql
from transitlab.plans import from_folder
from transitlab.streaming import route_files

SCHEMA = "upload_id long, file_name string, uploaded_at timestamp, content string"
SHAPE, STOPS = route_files.SHAPE_HEADER, route_files.STOPS_HEADER


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(from_folder.ingest_route_uploads(spark, folder), folder, reference_sql("ingest_route_uploads"))


#: Uploads made up for the test, damaged in every way, with what is wrong.
CASES = [
    ("shape", f"{SHAPE}\nS,0,1.5,2\nS,1,-90,180\n", None), ("shape", f"{SHAPE}\r\n\r\nS,0,1,2\r\nS,1,1,2", None),
    ("stops", f"{STOPS}\nSTOP_1,S,,1,2", "sequence is no whole number"), ("stops", f"{STOPS}\nSTOP_1,S,1,1,2", None),
    ("shape", None, "no content"), ("shape", "", "another first line"), ("shape", f"{STOPS}\na,S,1,1,2", "another first line"),
    ("shape", SHAPE, "too few points"), ("shape", f"{SHAPE}\nS,0,1,2", "too few points"), ("stops", STOPS + "\n\n", "too few points"),
    ("shape", f"{SHAPE}\nS,0,1,2\nS,1,1", "wrong number of fields"), ("shape", f"{SHAPE}\nS,0,1,2\nS,1,1,2,", "wrong number of fields"),
    ("shape", f"{SHAPE}\nS,0,1,2\nS,1.0,1,2", "sequence is no whole number"),
    ("shape", f"{SHAPE}\nS,0,1,2\nS,9999999999,1,2", "sequence is no whole number"),
    *(("shape", f"{SHAPE}\nS,0,1,2\nS,1,{c}", "coordinate is no number or out of range")
      for c in ("90.1,2", "1,-181", "1,", "1e1,2", "NaN,2", "1, 2", "0x1,2"))]


def test_damaged_files_get_their_reason(spark):
    rows = [(i, f"R{i}_generated_{kind}.csv", dt.datetime(2025, 1, 1), text) for i, (kind, text, _) in enumerate(CASES)]
    rows += [(99, "R_generated_shape (1).csv", dt.datetime(2025, 1, 1), CASES[0][1])]
    got = {r["upload_id"]: r["reason"] for r in route_files.judged_uploads(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: reason for i, (_, _, reason) in enumerate(CASES)}


def test_any_order_of_arrival_and_a_restart_give_the_same_points(spark, tmp_path):
    rng = random.Random(6)
    uploads, newest = [], {}
    for i in range(60):
        name = rng.choice(["A é_generated_shape.csv", "B_generated_shape.csv", "B_generated_stops.csv", "../C_generated_stops.csv"])
        at, good = dt.datetime(2025, 1, rng.randrange(1, 9)), rng.random() < 0.7
        lines = ([f"S{i},{k},{k},{i}" for k in range(rng.randrange(2, 5))] if "shape" in name
                 else [f"STOP_{k},S{i},0,{k},{i}" for k in range(rng.randrange(1, 4))])
        uploads.append((i, name, at, "\n".join([SHAPE if "shape" in name else STOPS, *lines, *([] if good else ["broken"])])))
        if good and (at, i) > newest.get(name, ((dt.datetime.min, 0), 0))[0]:
            newest[name] = (at, i), len(lines)
    for order in range(2):
        rng.shuffle(uploads)
        state, source = f"{tmp_path}/state{order}", f"{tmp_path}/uploads{order}"
        for part in (uploads[:25], uploads[25:40], uploads[40:]):
            spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
            if part is not uploads[25:40]:
                stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
                route_files.ingest_route_uploads(stream, state)
        got = {}
        for r in route_files.current_points(spark, state).collect():
            got[r["upload_id"]] = got.get(r["upload_id"], 0) + 1
        assert got == {i: n for (_, i), n in newest.values()}
        rejected = [r["upload_id"] for r in route_files.rejected_uploads(spark, state).collect()]
        assert sorted(rejected) == sorted(i for i, _, _, text in uploads if text.endswith("broken"))


def test_folders_do_not_grow_with_the_number_of_files(spark, tmp_path):
    # uploads made up for the test
    rows = [(i, f"R{i}_generated_shape.csv", dt.datetime(2025, 1, 1), CASES[0][1]) for i in range(40)]
    source, state = f"{tmp_path}/uploads", f"{tmp_path}/state"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(source)
    route_files.ingest_route_uploads(spark.readStream.schema(SCHEMA).parquet(source), state)
    assert route_files.current_points(spark, state).count() == 80
    assert len([f for f in (tmp_path / "state" / "points").iterdir() if f.is_dir()]) == 1
