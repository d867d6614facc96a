import os

import pytest

from transitlab.operators.areas import areas_for_postcodes
from transitlab.session import checkpoint_root
from transitlab.sources.writers import replace_table, staged


def test_replaced_table_drops_old_partitions_and_keeps_text_ids(spark, tmp_path):
    path = str(tmp_path / "routes")
    build = lambda rows: spark.createDataFrame(rows, "route_id string, n int")
    replace_table(build([("1", 1), ("7", 7)]), path, ["route_id"])
    back = replace_table(build([("1", 2), ("01", 3)]), path, ["route_id"])
    assert back.columns == ["route_id", "n"]
    assert sorted(map(tuple, back.collect())) == [("01", 3), ("1", 2)]


def test_partitions_tell_empty_text_from_null(spark, tmp_path):
    rows = [("", 1), (None, 2), ("a/b=c", 3), ("__HIVE_DEFAULT_PARTITION__", 4)]
    table = spark.createDataFrame(rows, "route_id string, n int")
    back = replace_table(table, str(tmp_path / "routes"), ["route_id"])
    assert back.schema == table.schema
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_staged_rows_are_deleted_after_use_and_after_errors(spark):
    left = lambda: [f for f in os.listdir(checkpoint_root(spark)) if f.startswith("staging-test")]
    with staged(spark.range(5), "staging-test") as rows:
        assert rows.count() == 5 and len(left()) == 1
    assert not left()
    with pytest.raises(ValueError):
        with staged(spark.range(5), "staging-test"):
            raise ValueError
    assert not left()


def test_canonical_lookup_takes_directory_postcodes_as_stored(spark):
    # made-up postcodes; the second is stored in lower case
    directory = spark.createDataFrame(
        [("AB1 2CD", "E1", "L1", "One"), ("ab1 2ce", "E2", "L2", "Two")],
        "pcds string, oa21cd string, lsoa21cd string, lsoa21nm string")
    rows = spark.createDataFrame([("AB12CD",), ("AB1 2CE",), (None,)], "postcode string")
    found = lambda key: {r["postcode"]: r["oa21cd"] for r in areas_for_postcodes(rows, directory, key).collect()}
    assert found("canonical") == {"AB12CD": "E1", "AB1 2CE": None, None: None}
    assert found("compact") == {"AB12CD": "E1", "AB1 2CE": "E2", None: None}
