"""Stored tables after interrupted publishes, deep team trees, and row versions (all rows made up for the test)."""

import datetime as dt
import os

import pytest

from ledgerlake.operators import table_store
from ledgerlake.operators.table_store import TableStore
from ledgerlake.plans.org import flatten_teams


def test_interrupted_publishes_leave_the_table_in_force(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t") is None
    spark.range(3).write.parquet(f"{scratch}/t/unfinished")
    assert store.read("t") is None
    store.publish("t", spark.range(5))
    spark.range(9).write.parquet(f"{scratch}/t/99991231T000000000000-late")  # written, never listed
    os.makedirs(f"{scratch}/t/_versions/_temporary/0")  # stopped while it was being listed
    assert store.read("t").count() == 5
    store.publish("t", spark.range(7))
    assert store.read("t").count() == 7


def test_an_unreadable_version_list_is_an_error(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("t", spark.range(5))
    with open(f"{scratch}/t/_versions/part-x.json", "w") as file:
        file.write("{not json")
    with pytest.raises(Exception, match="(?i)malformed"):
        store.read("t")


def test_deep_trees_and_cycles(spark):
    rows = [(i, f"t{i}", i - 1 if i > 1 else None) for i in range(1, 131)] + [(500, "a", 501), (501, "b", 500), (502, "c", 500)]
    got = {r.id_estrutura: r for r in flatten_teams(spark, spark.createDataFrame(rows, "id_estrutura long, nome_estrutura string, estrutura_pai long")).collect()}
    assert set(got) == set(range(1, 131))
    assert all(r.root_id == 1 and r.depth == i - 1 and r.path == ">".join(map(str, range(1, i + 1))) for i, r in got.items())


def data_files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_only_changed_parts_are_written(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [(month, i, f"v{i}") for month in ("2025-01", "2025-02", None) for i in range(5)]
    make = lambda rows: spark.createDataFrame(rows, "month string, k int, v string")
    read = lambda: sorted(map(tuple, store.read("t").collect()), key=str)
    store.publish("t", make(rows), "month")
    first = data_files(scratch)
    store.publish("t", make(rows[::-1]), "month")
    assert data_files(scratch) == first and read() == sorted(rows, key=str)
    changed = [("2025-02", 9, "new")]
    store.replace_parts("t", make(changed), "month")
    new = data_files(scratch) - first
    assert new and all("_part=2025-02" in f for f in new)
    assert read() == sorted([r for r in rows if r[0] != "2025-02"] + changed, key=str)
    store.replace_parts("t", make([]), "month", emptied=["2025-01"])
    assert sorted(store.parts("t")) == ["2025-02", "none"] and data_files(scratch) - first == new
    unused = store.unused_folders("t", keep=1)
    assert len(unused) == 2 and not any(f.endswith("none") for f in unused)
    assert [r.k for r in store.read("t", ["2025-02"]).collect()] == [9]
    with pytest.raises(ValueError, match="parts are named"):
        store.publish("t", make([("a/b", 1, "x")]), "month")


def test_appended_rows_are_compacted(spark, scratch, monkeypatch):
    monkeypatch.setattr(table_store, "MOST_APPENDED", 3)
    store = TableStore(spark, scratch)
    for i in range(5):
        store.append("t", spark.range(i, i + 1))
    assert sorted(r.id for r in store.read("t").collect()) == list(range(5)) and len(store.parts("t")) == 2
