import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators.changes import delete_where, upsert
from pitwall.operators.storage import TableStore
from effort import jobs_of


def _files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if "=" in d:
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def test_merge_rewrites_only_touched_partitions(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    first = spark.createDataFrame([(k, k % 3, f"v{k}") for k in range(30)], "k int, b int, v string")
    store.merge_partitions("t", "x", "b", first, lambda s, i: upsert(s, i, ["k"]))
    before = _files(store.path("t", "x"))
    change = spark.createDataFrame([(1, 1, "new"), (100, 1, "ins")], "k int, b int, v string")
    stats = store.merge_partitions("t", "x", "b", change, lambda s, i: upsert(s, i, ["k"]))
    after = _files(store.path("t", "x"))
    assert stats.partitions == [1]
    assert after["b=0"] == before["b=0"] and after["b=2"] == before["b=2"]
    assert after["b=1"] != before["b=1"]
    rows = {r.k: r.v for r in store.read("t", "x").collect()}
    assert len(rows) == 31 and rows[1] == "new" and rows[100] == "ins"
    assert stats.rows_before == 10 and stats.rows_after == 11


def test_replaying_a_merge_changes_nothing(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    df = spark.createDataFrame([(k, k % 2, k * 1.5) for k in range(10)], "k int, b int, v double")
    for _ in range(2):
        store.merge_partitions("t", "y", "b", df, lambda s, i: upsert(s, i, ["k"]))
    assert store.read("t", "y").count() == 10


def test_emptied_partitions_disappear(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    df = spark.createDataFrame([(k, k % 3) for k in range(9)], "k int, b int")
    store.overwrite(df, "t", "z", ["b"])
    store.rewrite("t", "z", lambda cur: delete_where(cur, F.col("b") == 2), ["b"])
    assert sorted(d for d in os.listdir(store.path("t", "z")) if "=" in d) == ["b=0", "b=1"]
    assert store.read("t", "z").count() == 6


def test_a_stop_between_deleting_and_replacing_loses_nothing(spark, tmp_root, monkeypatch):
    store = TableStore(spark, tmp_root)
    old = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (9, "c", 1)], "k int, v string, b int")
    store.overwrite(old, "t", "x", ["b"])

    def stop(self, pending):
        emptied = old.filter("b = 1")
        emptied.write.mode("overwrite").partitionBy("b").parquet(self.path("t", "x"))  # partition 0 is gone
        raise KeyboardInterrupt

    change = spark.createDataFrame([(2, "B", 0), (3, "d", 0)], old.schema)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "_swap_in", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge_partitions("t", "x", "b", change, lambda s, i: upsert(s, i, ["k"]), schema=old.schema)
    found = TableStore(spark, tmp_root).read("t", "x", old.schema).collect()
    assert sorted(map(tuple, found)) == [(1, "a", 0), (2, "B", 0), (3, "d", 0), (9, "c", 1)]


def test_staged_rows_are_put_in_place_without_a_shuffle(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    rows = spark.range(100).selectExpr("id", "id % 4 AS part")
    store.overwrite(rows, "work", "t", ["part"])
    # Gather and write the new rows, put them in place, count them.
    jobs = jobs_of(spark, lambda: store.rewrite("work", "t", lambda t: t.filter("part < 2"), ["part"]))
    assert jobs <= 6
    assert sorted(r.id for r in store.read("work", "t").collect()) == [i for i in range(100) if i % 4 < 2]
