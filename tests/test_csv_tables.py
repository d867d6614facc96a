import csv
import io
import os
from collections import Counter

import pytest

from transitlab.sources.csv_tables import (CSV_COLUMNS, OPTIONAL, import_csv_tables, read_csv_table,
                                           records_span_lines)
from transitlab.sources.tables import read_table


def deliver(folder, name, header, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end, quoting=quoting)
    writer.writerows([header, *rows])
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as f:
        f.write(out.getvalue())


#: Estimates and notes made up for the test: every character that CSV treats apart.
NOTES = [("a,b", "1"), ('said "no"', "2"), ("two\nlines", "3"), ("", "4"), ("  padded ", "5"), ("007", ""),
         ("one\r\ntwo", "6"), ('"', "7"), ("#hash", "8"), ("é漢🙂", "-9"), ("\\", "10"), (" \t ", "11")]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_text_keeps_every_character(spark, tmp_path, end, quoting):
    deliver(str(tmp_path), "notes", ["other", "names"], NOTES, end, quoting)
    got = read_csv_table(spark, f"{tmp_path}/notes.csv", "note string, n int").collect()
    assert Counter((r["note"] or "", r["n"]) for r in got) == Counter(
        (note, int(n) if n else None) for note, n in NOTES)


def test_only_records_over_several_lines_need_whole_files(spark, tmp_path):
    deliver(str(tmp_path), "plain", ["a", "b"], [NOTES[0], NOTES[1]], quoting=csv.QUOTE_ALL)
    deliver(str(tmp_path), "long", ["a", "b"], NOTES[:3])
    assert not records_span_lines(spark, f"{tmp_path}/plain.csv")
    assert records_span_lines(spark, f"{tmp_path}/long.csv")


@pytest.mark.parametrize("row", [["text", "x1", "1"], ["text", "1", "x1"], ["text", "1"], ["text", "1", "2", "3"]])
def test_damaged_rows_fail_the_load(spark, tmp_path, row):
    deliver(str(tmp_path), "notes", ["a", "b", "c"], [["fine", "1", "2"], row])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_table(spark, f"{tmp_path}/notes.csv", "note string, n int, m int").collect()


def rows_of(table):
    """Rows with blank text as NULL, however often they occur."""
    return Counter(tuple(None if v is None or isinstance(v, str) and not v.strip() else repr(v) for v in r)
                   for r in table.collect())


@pytest.mark.parametrize("end, quoting", [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)])
def test_imported_tables_equal_the_sources(spark, sf001, odd_dir, tmp_path, end, quoting):
    for folder in (sf001, odd_dir):
        sources = {n: read_table(spark, folder, n) for n in CSV_COLUMNS if n not in OPTIONAL}
        delivered, target = f"{tmp_path}/{os.path.basename(folder)}", f"{tmp_path}/tables"
        for name, table in sources.items():
            deliver(delivered, name, table.columns,
                    [["" if v is None else v for v in r] for r in table.collect()], end, quoting)
        deliver(delivered, "routes", ["id"] * 9, [["R1", "A", "X12", "", "", "3", "", "", ""]])
        report = import_csv_tables(spark, delivered, target).collect()
        for name, table in sources.items():
            loaded = spark.read.parquet(f"{target}/{name}")
            assert loaded.dtypes == table.dtypes
            want = rows_of(table)
            assert rows_of(loaded) == want
            counts = {r["column_name"]: (r["row_count"], r["filled_count"]) for r in report if r["table_name"] == name}
            assert counts == {c: (sum(want.values()), sum(n for r, n in want.items() if r[i] is not None))
                              for i, c in enumerate(table.columns)}
        assert {r["table_name"] for r in report} == {*sources, "routes"}


def test_a_missing_table_is_an_error(spark, tmp_path):
    deliver(str(tmp_path), "agency", ["id"] * 7, [])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_csv_tables(spark, str(tmp_path), f"{tmp_path}/tables")
