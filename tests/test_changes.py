from pyspark.sql import functions as F

import pytest

from pitwall.operators.changes import (DuplicateKeyError, assert_unique_keys, delete_where,
                                       insert_missing, merge_columns, update_where, upsert)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, n int")
    source = spark.createDataFrame([(2, "B", None), (3, "c", 30), (None, "z", 0)],
                                   "k int, v string, n int")
    out = upsert(target, source, ["k"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "a", 10), (2, "B", None), (3, "c", 30), (None, "z", 0)], key=str)
    # A NULL key never matches: upserting the same source again adds it again.
    again = upsert(out, source, ["k"])
    assert again.filter(F.col("k").isNull()).count() == 2


def test_merge_three_days(spark):
    # Day 1 inserts ids 1-10, day 2 sends 6-15 in upper case, day 3 sends 1-5 and 16-20.
    cols = ["id", "name", "created", "updated"]

    def day(ids, upper, n):
        return spark.createDataFrame(
            [(i, (f"d{i}".upper() if upper else f"d{i}")) for i in ids], "id int, name string"
        ).withColumn("day", F.lit(n))

    target = None
    for n, (ids, upper) in enumerate([(range(1, 11), False), (range(6, 16), True),
                                      (list(range(1, 6)) + list(range(16, 21)), True)], 1):
        src = day(ids, upper, n)
        target = merge_columns(
            target, src, ["id"],
            update={"name": F.col("s.name"), "updated": F.col("s.day")},
            insert={"id": F.col("s.id"), "name": F.col("s.name"), "created": F.col("s.day")},
            columns=cols)
        target = spark.createDataFrame(target.collect(), "id int, name string, created int, updated int")
        assert target.count() == [10, 15, 20][n - 1]
    got = {r.id: r for r in target.collect()}
    assert all(r.name == r.name.upper() for r in got.values())
    assert {i for i, r in got.items() if r.updated is not None} == set(range(1, 11))


def test_update_and_delete_keep_unknown_rows(spark):
    df = spark.createDataFrame([(1, 1, 25.0), (2, 11, 0.0), (3, None, 0.0), (4, 12, 1.0)],
                               "id int, position int, points double")
    up = update_where(df, F.col("position") <= 10, {"points": 11 - F.col("position")})
    assert rows(up, "id", "points") == [(1, 10.0), (2, 0.0), (3, 0.0), (4, 1.0)]
    step1 = delete_where(df, F.col("position") > 10)
    assert rows(step1, "id") == [(1,), (3,)]
    step2 = delete_where(step1, F.col("points") == 0)
    assert rows(step2, "id") == [(1,)]


def test_insert_missing_changes_nothing_else(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (2, "two")], "k int, v string")
    assert rows(insert_missing(target, source, ["k"]), "k", "v") == [(1, "old"), (2, "two")]


def test_duplicate_source_keys_are_rejected(spark):
    src = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        assert_unique_keys(src, ["k"])
    assert_unique_keys(src.filter("k is null"), ["k"])
