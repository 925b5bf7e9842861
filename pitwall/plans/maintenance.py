"""Maintenance jobs on stored tables: in-place updates and deletes, audited
merges, insert-only loads, partition replacement and row-history upkeep.

Jobs that change a table first append what they change to the table's change
log (computed from the current rows and the new rows), then rewrite the table
from a staged copy, so the log never misses a write that became visible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitwall.functions.racing import instant, place_score
from pitwall.operators import changes as ch
from pitwall.operators import history
from pitwall.operators.storage import TableStore
from pitwall.plans import ingest
from pitwall.plans.lakehouse import (BUCKET, PARTITION_COLUMN, TABLE_COLUMNS, TABLE_SCHEMAS,
                                     Lakehouse, utc_now)

RESULT_KEYS = ["result_id", "race_id"]


class ChangeLog:
    """An append-only change table for one stored table (versions 0, 1, ...)."""

    def __init__(self, store: TableStore, name: str, keys: list[str]):
        self.store, self.name, self.keys = store, name, keys
        self.version = -1

    def record(self, before: DataFrame | None, after: DataFrame, operation: str,
               when: dt.datetime | None = None) -> int | None:
        """Append the rows that differ between ``before`` and ``after`` as one version.

        A change of no row adds no version.  Returns the version, if any.
        """
        version = self.version + 1
        stamped = history.stamp(history.diff(before, after, self.keys), version,
                                when or utc_now(), operation)
        obs = Observation(f"log_{self.name}_{uuid.uuid4().hex[:8]}")
        self.store.append(stamped.observe(obs, F.count(F.lit(1)).alias("n")), "changes",
                          self.name)
        if obs.get["n"]:
            self.version = version
            return version
        return None

    def write_snapshot(self, rows: DataFrame, operation: str, when: dt.datetime) -> None:
        """Start the log with every current row as version 0 ('snapshot')."""
        snap = rows.select(*rows.columns, F.lit(0).cast("int").alias("_version"),
                           instant(when).alias("_committed_at"), F.lit(operation).alias("_operation"),
                           F.lit("snapshot").alias("_change"))
        self.store.overwrite(snap, "changes", self.name)
        self.version = 0

    def read(self) -> DataFrame:
        return self.store.read("changes", self.name)


def _working_copy(lake: Lakehouse, table: str, work: TableStore) -> None:
    part = [PARTITION_COLUMN[table]] if PARTITION_COLUMN[table] else []
    df = lake.raw_table(table)
    work.overwrite(df.select(*[c for c in df.columns if c not in part], *part),
                   "work", table, part, gathered=True)


def _change_table(work: TableStore, table: str, log: ChangeLog, where: Column,
                  change, operation: str) -> None:
    """Log and apply a change of the rows that ``where`` names to the working copy of ``table``."""
    cols = TABLE_COLUMNS[table]
    part = [PARTITION_COLUMN[table]] if PARTITION_COLUMN[table] else []
    current = work.read("work", table, TABLE_SCHEMAS[table])
    named = current.filter(where)
    log.record(named.select(*cols), change(named).select(*cols), operation)
    work.rewrite("work", table, lambda cur: change(cur).select(
        *[c for c in cur.columns if c not in part], *part), part, TABLE_SCHEMAS[table])


def _results_log(lake: Lakehouse, work: TableStore) -> ChangeLog:
    """A change log of results whose version 0 holds every current row."""
    log = ChangeLog(work, "results", RESULT_KEYS)
    log.write_snapshot(lake.table("results"), "SNAPSHOT", utc_now())
    return log


def rescore_top_ten(lake: Lakehouse, work: TableStore) -> tuple[DataFrame, DataFrame]:
    """Set points = 11 - position on every top-ten finish of a copy of results.

    Returns the updated table and its change log.
    """
    _working_copy(lake, "results", work)
    log = _results_log(lake, work)
    top_ten = F.col("position") <= 10

    def change(df: DataFrame) -> DataFrame:
        return ch.update_where(df, top_ten, {"points": place_score("position").cast("float")})

    _change_table(work, "results", log, top_ten, change, "UPDATE")
    return work.read("work", "results", TABLE_SCHEMAS["results"]), log.read()


def delete_unscored_results(lake: Lakehouse, work: TableStore) -> tuple[DataFrame, DataFrame]:
    """Delete finishes below tenth, then zero-point rows, from a copy of results.

    Rows where a condition is NULL stay.  Each delete is one logged version,
    and race buckets left empty disappear with the rewrite.
    """
    _working_copy(lake, "results", work)
    log = _results_log(lake, work)
    for cond in (F.col("position") > 10, F.col("points") == 0):
        _change_table(work, "results", log, cond,
                      lambda df, c=cond: ch.delete_where(df, c), "DELETE")
    return work.read("work", "results", TABLE_SCHEMAS["results"]), log.read()


DRIVERS_MERGE_SCHEMA = ("driver_id BIGINT, dob DATE, forename STRING, surname STRING, "
                        "created_date DATE, updated_date DATE")


def merge_driver_snapshots(work: TableStore, deliveries, dates: list[str]) -> DataFrame:
    """Merge each delivery's raw drivers into an audited drivers_merge table.

    One merge per delivery in date order: a match sets dob and the name parts
    and stamps updated_date with the delivery date; a new driver is inserted
    with created_date the delivery date.  Drivers missing from a delivery stay.
    """
    cols = [c.split(" ")[0] for c in DRIVERS_MERGE_SCHEMA.split(", ")]
    if not work.exists("work", "drivers_merge"):
        empty = work.spark.createDataFrame([], DRIVERS_MERGE_SCHEMA)
        work.overwrite(empty, "work", "drivers_merge")
    for d in dates:
        src = deliveries.read("drivers", d).select(
            F.col("driverId").alias("driver_id"), "dob",
            F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"))
        day = F.lit(d).cast("date")
        update = {"dob": F.col("s.dob"), "forename": F.col("s.forename"),
                  "surname": F.col("s.surname"), "updated_date": day}
        insert = {"driver_id": F.col("s.driver_id"), "dob": F.col("s.dob"),
                  "forename": F.col("s.forename"), "surname": F.col("s.surname"),
                  "created_date": day, "updated_date": F.lit(None).cast("date")}
        work.rewrite("work", "drivers_merge",
                     lambda t, s=src, u=update, i=insert: ch.merge_columns(
                         t, s, ["driver_id"], u, i, cols),
                     schema=DRIVERS_MERGE_SCHEMA)
    return work.read("work", "drivers_merge", DRIVERS_MERGE_SCHEMA).select(*cols)


def add_new_drivers_only(deliveries, first: str, latest: str, now: dt.datetime) -> DataFrame:
    """Drivers as first loaded, plus the latest delivery's drivers they lacked."""
    cols = ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
            "file_date"]
    target = ingest.prepare("drivers", deliveries.read("drivers", first), first,
                            "archive_feed", now).select(*cols)
    source = ingest.prepare("drivers", deliveries.read("drivers", latest), latest,
                            "archive_feed", now).select(*cols)
    return ch.insert_missing(target, source, ["driver_id"])


def results_by_race_replacement(lake: Lakehouse, work: TableStore, dates: list[str]) -> DataFrame:
    """Load results by replacing whole races instead of upserting keys.

    For each delivery in date order, every stored row of a race the delivery
    holds is replaced by the delivery's rows for that race; other races keep
    their rows.  Only the race buckets the delivery touches are rewritten.
    """
    now = utc_now()
    for d in dates:
        prepared = ingest.prepare("results", lake.deliveries.read("results", d), d,
                                  lake.data_source, now)
        incoming = prepared.withColumn(BUCKET, lake.bucket())

        def change(stored, staged):
            if stored is None:
                return staged
            kept = stored.join(staged.select("race_id").distinct(), "race_id", "left_anti")
            return kept.unionByName(staged.select(*stored.columns))

        work.merge_partitions("work", "results_by_race", BUCKET, incoming, change,
                              schema=TABLE_SCHEMAS["results"])
    return work.read("work", "results_by_race", TABLE_SCHEMAS["results"]).select(
        "result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date",
        "ingestion_date")


def delete_and_restore_drivers(lake: Lakehouse, work: TableStore, cutoff: str = "1970-01-01",
                               restore_version: int = 0) -> tuple[DataFrame, DataFrame]:
    """Delete drivers born before ``cutoff``, then restore those live at a version.

    Works on a copy of the drivers table and of its change table.  Both steps
    are logged as versions; restored rows take their values at
    ``restore_version`` and rows still present are left as they are.
    """
    keys = ["driver_id"]
    data = [c for c in TABLE_COLUMNS["drivers"] if c not in ingest.LINEAGE]
    log_rows = lake.changes("drivers")
    work.overwrite(log_rows, "changes", "drivers")
    last = log_rows.agg(F.max("_version")).collect()[0][0]
    log = ChangeLog(work, "drivers", keys)
    log.version = -1 if last is None else int(last)
    current = lake.table("drivers").select(*data)
    work.overwrite(current, "work", "drivers")
    cond: Column = F.col("dob") < F.lit(cutoff).cast("date")
    before = work.read("work", "drivers")
    log.record(before, ch.delete_where(before, cond), "DELETE")
    work.rewrite("work", "drivers", lambda t: ch.delete_where(t, cond))
    old = history.state_at(log.read(), keys, restore_version)
    now_rows = work.read("work", "drivers")
    log.record(now_rows, ch.insert_missing(now_rows, old.select(*now_rows.columns), keys),
               "RESTORE")
    work.rewrite("work", "drivers", lambda t: ch.insert_missing(t, old.select(*t.columns), keys))
    return work.read("work", "drivers").select(*data), log.read()
