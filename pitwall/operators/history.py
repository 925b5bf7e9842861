"""Row history for keyed tables: a change table instead of table versions.

A change table holds the keyed table's columns plus ``_version``,
``_committed_at``, ``_operation`` and ``_change`` (``snapshot``, ``insert``,
``update`` or ``delete``).  Each write that changes at least one row adds one
version with the rows it inserted, updated (new values) or deleted (last
values); a write that changes nothing adds no version.  The state at version
``v`` is, per key, the latest row at or before ``v`` unless that row is a
delete.  All functions are pure DataFrame transformations; they never bring
rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.racing import instant
from pitwall.operators.changes import assert_unique_keys

META = ("_version", "_committed_at", "_operation", "_change")


class HistoryUnavailable(ValueError):
    """Raised when a read asks for a version that purging has erased."""


def utc_midnight(date_text) -> F.Column:
    """'yyyy-MM-dd' text as that day's 00:00 UTC (independent of the session zone)."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    parts = F.split(c, "-")
    return F.make_timestamp(parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
                            parts.getItem(2).cast("int"), F.lit(0), F.lit(0), F.lit(0),
                            F.lit("UTC"))


def diff(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of one write: inserts and updates carry new values, deletes old ones.

    Values compare NULL-safely, so NULL equals NULL.
    """
    cols = [c for c in after.columns]
    others = [c for c in cols if c not in keys]
    if before is None:
        return after.select(*cols, F.lit("insert").alias("_change"))
    b = before.select(*keys, F.struct(*others).alias("__b"))
    a = after.select(*keys, F.struct(*others).alias("__a"))
    j = a.join(b, list(keys), "full_outer")
    change = (F.when(F.col("__b").isNull(), F.lit("insert"))
              .when(F.col("__a").isNull(), F.lit("delete"))
              .when(~F.col("__a").eqNullSafe(F.col("__b")), F.lit("update")))
    j = j.withColumn("_change", change).filter(F.col("_change").isNotNull())
    row = F.when(F.col("_change") == "delete", F.col("__b")).otherwise(F.col("__a"))
    return j.select(*keys, *[row[c].alias(c) for c in others], "_change").select(*cols, "_change")


def stamp(changes: DataFrame, version: int, committed_at, operation: str) -> DataFrame:
    """Give one write's changed rows their version, commit time and operation."""
    ts = committed_at if isinstance(committed_at, F.Column) else instant(committed_at)
    cols = [c for c in changes.columns if c != "_change"]
    return changes.select(*cols, F.lit(version).cast("int").alias("_version"),
                          ts.alias("_committed_at"), F.lit(operation).alias("_operation"),
                          "_change")


def summary(changes: DataFrame) -> DataFrame:
    """One row per version: commit time, operation and rows inserted, updated, deleted."""
    ch = F.col("_change")
    return changes.groupBy("_version", "_committed_at", "_operation").agg(
        F.count_if(ch == "insert").alias("rows_inserted"),
        F.count_if(ch == "update").alias("rows_updated"),
        F.count_if(ch == "delete").alias("rows_deleted"))


def earliest_readable(changes: DataFrame) -> int | None:
    """The first version whose state can be rebuilt (a purge snapshot's version)."""
    row = changes.filter(F.col("_change") == "snapshot").agg(F.min("_version")).collect()[0][0]
    return row


def state_at(changes: DataFrame, keys: Sequence[str], version: int,
             check: bool = True) -> DataFrame:
    """The table as it stood at ``version`` (latest row per key, deletes dropped)."""
    if check:
        first = earliest_readable(changes)
        if first is not None and version < first:
            raise HistoryUnavailable(
                f"version {version} was purged; the earliest readable version is {first}")
    data = [c for c in changes.columns if c not in META]
    others = [c for c in data if c not in keys]
    latest = (changes.filter(F.col("_version") <= version)
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*others, "_change"), "_version").alias("__r")))
    return (latest.filter(F.col("__r._change") != "delete")
            .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others]).select(*data))


def state_at_time(changes: DataFrame, keys: Sequence[str], ts: dt.datetime) -> DataFrame:
    """The table at the latest version committed at or before ``ts``.

    Empty if the history began later; an error if that version was purged.
    """
    cutoff = instant(ts)
    v = changes.filter(F.col("_committed_at") <= cutoff).agg(F.max("_version")).collect()[0][0]
    if v is None:
        purged = changes.filter("_operation = 'PURGE'").agg(F.min("_committed_at")).collect()[0][0]
        if purged is not None:
            raise HistoryUnavailable(f"versions before {purged} were purged, so {ts} can't be read")
        data = [c for c in changes.columns if c not in META]
        return changes.limit(0).select(*data)
    return state_at(changes, keys, v)


def states_by_version(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The state at every version, as (as_of_version, row) pairs.

    Each change row is live from its version until the key's next change; that
    range of versions is expanded directly, so the output is exactly the
    answer, with no pairing of every key with every version.
    """
    data = [c for c in changes.columns if c not in META]
    versions = changes.select("_version").distinct()
    last = changes.agg(F.max("_version")).collect()[0][0]
    w = Window.partitionBy(*keys).orderBy("_version")
    live = (changes.withColumn("__next", F.lead("_version").over(w))
            .filter(F.col("_change") != "delete")
            .withColumn("__until", F.coalesce(F.col("__next") - 1, F.lit(last))))
    expanded = live.select(*data, F.explode(F.sequence("_version", "__until"))
                           .alias("as_of_version"))
    # Keep only versions that exist (a purge can leave gaps below its snapshot).
    return (expanded.join(versions.withColumnRenamed("_version", "as_of_version"),
                          "as_of_version", "left_semi")
            .select(F.col("as_of_version").cast("int"), *data))


def purge(changes: DataFrame, keys: Sequence[str], now: dt.datetime,
          retention: dt.timedelta) -> DataFrame:
    """Collapse versions older than the retention horizon into one snapshot.

    ``h`` is the latest version committed before ``now - retention``.  Versions
    up to ``h`` become one 'snapshot' row per key live at ``h`` (version ``h``,
    its commit time, operation 'PURGE'); later versions are kept as they are.
    If no version precedes the horizon, nothing changes.
    """
    horizon = instant(now - retention)
    head = (changes.filter(F.col("_committed_at") < horizon)
            .agg(F.max("_version").alias("h"), F.max_by("_committed_at", "_version").alias("t"))
            .collect()[0])
    if head["h"] is None:
        return changes
    h, t = head["h"], head["t"]
    snap = state_at(changes, keys, h, check=False)
    snapshot = snap.select(*snap.columns, F.lit(h).cast("int").alias("_version"),
                           F.lit(t).cast("timestamp").alias("_committed_at"),
                           F.lit("PURGE").alias("_operation"), F.lit("snapshot").alias("_change"))
    return snapshot.unionByName(changes.filter(F.col("_version") > h))


def adopt(table: DataFrame, keys: Sequence[str], now: dt.datetime) -> DataFrame:
    """Version 0 of a new change table holding every current row of ``table``."""
    assert_unique_keys(table, keys, "adopted table")
    return table.select(*table.columns, F.lit(0).cast("int").alias("_version"),
                        instant(now).alias("_committed_at"), F.lit("CONVERT").alias("_operation"),
                        F.lit("snapshot").alias("_change"))
