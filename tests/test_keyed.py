"""Keyed tables: merges touch only their buckets, tell what changed, and survive writes that died."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freightline.sources.keyed import KeyedTable, least_row

COLUMNS = "id long, weight double, note string"


def merge(table, rows):
    incoming = table.spark.createDataFrame(rows, COLUMNS)
    return table.merge(incoming, least_row(["weight", "note"], [F.col("weight")]))


def rows_of(df):
    return sorted(map(tuple, df.select("id", "weight", "note").collect()), key=str)


def files_of(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, names in os.walk(path) for f in names}


def test_least_row_per_key_whatever_the_portions(spark, tmp_path):
    rows = [(1, 5.0, "a"), (2, 1.0, None), (1, 3.0, "b"), (None, 2.0, "n"), (None, 4.0, "m"), (3, float("nan"), "x"), (1, 3.0, "b")]
    whole, parts = (KeyedTable(spark, str(tmp_path / name), ["id"], 4) for name in ("whole", "parts"))
    merge(whole, rows)
    for row in rows:
        merge(parts, [row])
    expected = sorted([(1, 3.0, "b"), (2, 1.0, None), (None, 2.0, "n"), (3, float("nan"), "x")], key=str)
    assert str(rows_of(whole.read())) == str(rows_of(parts.read())) == str(expected)


def test_a_small_merge_leaves_other_buckets_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], 16)
    merge(table, [(i, 1.0, "old") for i in range(200)])
    before, folders = files_of(tmp_path), table.latest()["folders"]
    merge(table, [(7, 0.5, "new")])
    assert before.items() <= files_of(tmp_path).items()
    assert sum(a != b for a, b in zip(folders, table.latest()["folders"])) == 1
    assert table.read().count() == 200 and table.read().where("note = 'new'").count() == 1


def test_changes_name_the_row_before_and_after(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], 2)
    merge(table, [(1, 5.0, "a"), (2, 5.0, "b")])
    version = merge(table, [(1, 4.0, "c"), (2, 9.0, "d"), (3, 1.0, "e")])
    found = {r.id: (r.before and r.before.note, r.after.note) for r in table.changes(version).collect()}
    assert found == {1: ("a", "c"), 3: (None, "e")}
    again = merge(table, [(1, 4.0, "c"), (3, 1.0, "e")])
    assert table.changes(again).isEmpty()


def test_unfinished_merges_leave_no_trace(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], 2)
    for i in range(5):
        merge(table, [(i, 1.0, "a")])
    os.makedirs(tmp_path / "_commits" / "6" / "_temporary")  # as left by a commit that died
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert table.version == 5 and table.read().count() == 5
    assert merge(table, [(9, 1.0, "a")]) == 6
    assert KeyedTable(spark, str(tmp_path), ["id"]).read().count() == 6


def test_empty_merges_and_reserved_names(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], 2)
    assert table.read() is None and table.version == table.taken == 0
    assert table.changes(merge(table, [])).isEmpty()
    assert table.read().count() == 0 and table.read().columns == ["id", "weight", "note"]
    with pytest.raises(ValueError, match="_old"):
        table.merge(spark.createDataFrame([(1, 2)], "id long, _old long"), F.max("_old"))
