import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators import history

SCHEMA = "id int, name string"


def _log(spark):
    # Three made-up snapshots: v0 inserts 1-3, v1 renames 2 and drops 3, v2 adds 4.
    snaps = [[(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (2, "B")], [(1, "a"), (2, "B"), (4, None)]]
    log, before = None, None
    for v, rows in enumerate(snaps):
        after = spark.createDataFrame(rows, SCHEMA)
        stamped = history.stamp(history.diff(before, after, ["id"]), v,
                                dt.datetime(2024, 1 + v, 1), "WRITE")
        log = stamped if log is None else log.unionByName(stamped)
        before = after
    return spark.createDataFrame(log.collect(), log.schema)


def _state(df):
    return sorted((r.id, r.name) for r in df.collect())


def test_diff_and_summary(spark):
    log = _log(spark)
    summary = {r._version: (r.rows_inserted, r.rows_updated, r.rows_deleted)
               for r in history.summary(log).collect()}
    assert summary == {0: (3, 0, 0), 1: (0, 1, 1), 2: (1, 0, 0)}
    deleted = log.filter("_change = 'delete'").collect()[0]
    assert (deleted.id, deleted.name) == (3, "c")


def test_states_by_version_equal_each_snapshot(spark):
    log = _log(spark)
    assert _state(history.state_at(log, ["id"], 0)) == [(1, "a"), (2, "b"), (3, "c")]
    assert _state(history.state_at(log, ["id"], 1)) == [(1, "a"), (2, "B")]
    every = history.states_by_version(log, ["id"])
    for v in range(3):
        assert _state(every.filter(F.col("as_of_version") == v)) == \
            _state(history.state_at(log, ["id"], v))


def test_state_at_time(spark):
    log = _log(spark)
    assert _state(history.state_at_time(log, ["id"], dt.datetime(2024, 2, 15))) == \
        [(1, "a"), (2, "B")]
    assert history.state_at_time(log, ["id"], dt.datetime(2023, 1, 1)).count() == 0


def test_purge_keeps_recent_states_and_refuses_old_reads(spark):
    log = _log(spark)
    purged = history.purge(log, ["id"], dt.datetime(2024, 3, 10), dt.timedelta(days=20))
    purged = spark.createDataFrame(purged.collect(), purged.schema)
    assert sorted(purged.select("_version").distinct().toPandas()["_version"]) == [1, 2]
    for v in (1, 2):
        assert _state(history.state_at(purged, ["id"], v)) == _state(history.state_at(log, ["id"], v))
    with pytest.raises(history.HistoryUnavailable):
        history.state_at(purged, ["id"], 0)


def test_adopt_rejects_repeated_keys(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    assert history.adopt(ok, ["id"], dt.datetime(2025, 1, 1)).filter(
        "_version = 0 AND _change = 'snapshot'").count() == 2
    with pytest.raises(ValueError):
        history.adopt(ok.union(ok), ["id"], dt.datetime(2025, 1, 1))
