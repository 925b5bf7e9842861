"""The racing lakehouse: processed and presentation tables kept current per delivery.

One :class:`Lakehouse` owns a root folder:

``processed/<table>``      the eight ingested datasets
``presentation/<table>``   race_results, both standings, calculated_race_results
``quarantine/results``     raw result rows the results load rejected
``conflicts/results``      results that lost a result id to another driver of their race
``_state/log``             one row per delivery and step (counts, status)
``_state/done/<date>``     marker written when a delivery has fully completed
``_state/withdrawn/<date>``  marker of a delivery that was taken back
``revisions/driver_standings``  what each delivery changed in the driver standings
``fingerprints/races``     short fingerprint of every fact table's races after each delivery

Facts and the race-keyed presentation tables are laid out by ``race_bucket``
(``race_id div bucket_width``), so an incremental delivery rewrites only the
few buckets its races fall in, and the partition is determined by the merge key.
The width is chosen from the race calendar when the lakehouse is first loaded.
Standings are laid out by season, the unit they are recomputed in.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import history
from pitwall.operators.changes import assert_unique_keys, merge_columns, upsert
from pitwall.operators.fingerprints import fingerprint, stale_groups
from pitwall.operators.storage import TableStore, list_dirs, path_exists, read_text, write_text
from pitwall.functions.racing import instant
from pitwall.plans import ingest, marts
from pitwall.sources.datasets import BY_NAME, DATASETS, FACTS

PROCESSED = "processed"
PRESENTATION = "presentation"
BUCKET = "race_bucket"
# Narrowest bucket, and about how many buckets a large calendar is split into. Every bucket
# is a file of its own in each table, and many small files take long to make.
MIN_BUCKET_WIDTH = 256
MAX_BUCKETS = 200

# Column types of every stored table, in stored order.
TABLE_SCHEMAS: dict[str, str] = {
    "circuits": "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, "
                "country STRING, latitude DOUBLE, longitude DOUBLE, altitude INT, "
                "data_source STRING, file_date STRING, ingestion_date TIMESTAMP",
    "races": "race_id BIGINT, round INT, circuit_id BIGINT, name STRING, "
             "race_timestamp TIMESTAMP, data_source STRING, file_date STRING, "
             "ingestion_date TIMESTAMP, race_year INT",
    "constructors": "constructors_id BIGINT, constructor_ref STRING, name STRING, "
                    "nationality STRING, data_source STRING, file_date STRING, "
                    "ingestion_date TIMESTAMP",
    "drivers": "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, "
               "dob DATE, nationality STRING, data_source STRING, file_date STRING, "
               "ingestion_date TIMESTAMP",
    "results": "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
               "number INT, grid INT, position INT, position_text STRING, "
               "position_order INT, points FLOAT, laps INT, time STRING, milliseconds INT, "
               "fastest_lap INT, rank INT, fastest_lap_time STRING, fastest_lap_speed STRING, "
               "data_source STRING, file_date STRING, ingestion_date TIMESTAMP, "
               "race_bucket BIGINT",
    "pit_stops": "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time STRING, "
                 "duration STRING, milliseconds INT, data_source STRING, file_date STRING, "
                 "ingestion_date TIMESTAMP, race_bucket BIGINT",
    "lap_times": "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
                 "milliseconds INT, data_source STRING, file_date STRING, "
                 "ingestion_date TIMESTAMP, race_bucket BIGINT",
    "qualifying": "qualifying_id BIGINT, race_id BIGINT, driver_id BIGINT, "
                  "constructor_id BIGINT, number INT, position INT, q1 STRING, q2 STRING, "
                  "q3 STRING, data_source STRING, file_date STRING, ingestion_date TIMESTAMP, "
                  "race_bucket BIGINT",
    "race_results": "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
                    "circuit_location STRING, driver_name STRING, driver_number INT, "
                    "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, "
                    "race_time STRING, points FLOAT, position INT, file_date STRING, "
                    "ingestion_date TIMESTAMP, race_bucket BIGINT",
    "driver_standings": "driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
                        "wins BIGINT, rank INT, race_year INT",
    "constructor_standings": "team STRING, team_total_points DOUBLE, team_total_wins BIGINT, "
                             "rank INT, race_year INT",
    "calculated_race_results": "race_year INT, team_name STRING, driver_id BIGINT, "
                               "driver_name STRING, race_id BIGINT, position INT, points INT, "
                               "calculated_points INT, created_date TIMESTAMP, "
                               "updated_date TIMESTAMP, race_bucket BIGINT",
}

# Columns callers see, in the documented order (storage-only columns dropped).
TABLE_COLUMNS: dict[str, list[str]] = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                 "longitude", "altitude", "data_source", "file_date", "ingestion_date"],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp",
              "data_source", "file_date", "ingestion_date"],
    "constructors": ["constructors_id", "constructor_ref", "name", "nationality",
                     "data_source", "file_date", "ingestion_date"],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
                "data_source", "file_date", "ingestion_date"],
    "results": ingest.processed_columns("results"),
    "pit_stops": ingest.processed_columns("pit_stops"),
    "lap_times": ingest.processed_columns("lap_times"),
    "qualifying": ingest.processed_columns("qualifying"),
    "race_results": list(marts.RACE_RESULTS_COLUMNS),
    "driver_standings": ["race_year", "driver_name", "driver_nationality", "total_points",
                         "wins", "rank"],
    "constructor_standings": ["race_year", "team", "team_total_points", "team_total_wins",
                              "rank"],
    "calculated_race_results": list(marts.CALCULATED_COLUMNS),
}

LAYER = {**{d.name: PROCESSED for d in DATASETS},
         "race_results": PRESENTATION, "driver_standings": PRESENTATION,
         "constructor_standings": PRESENTATION, "calculated_race_results": PRESENTATION}

STORED_TABLES = tuple(TABLE_COLUMNS)

# Folder layout of each stored table (None: not partitioned).
PARTITION_COLUMN: dict[str, str | None] = {
    name: ("race_year" if name in ("races", "driver_standings", "constructor_standings")
           else BUCKET if BUCKET in TABLE_SCHEMAS[name] else None)
    for name in TABLE_SCHEMAS}
PRESENTATION_STEPS = ("race_results", "driver_standings", "constructor_standings",
                      "calculated_race_results")
STEPS = tuple(d.name for d in DATASETS) + PRESENTATION_STEPS

LOG_SCHEMA = T.StructType([
    T.StructField("file_date", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("rows_stored", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
])


REVISIONS_SCHEMA = (
    "file_date STRING, race_year INT, driver_name STRING, driver_nationality STRING, "
    "points_before DOUBLE, points_after DOUBLE, wins_before BIGINT, wins_after BIGINT, "
    "rank_before INT, rank_after INT")

FINGERPRINTS_SCHEMA = ("table_name STRING, race_id BIGINT, row_count BIGINT, "
                       "fingerprint DECIMAL(38,0), step INT")


class StepBudgetExhausted(RuntimeError):
    """Raised when a run stops after its allowed number of steps."""


def season_filter(years: list) -> F.Column:
    """Rows of the listed seasons; a None entry selects rows with no season."""
    known = [y for y in years if y is not None]
    cond = F.col("race_year").isin(known) if known else F.lit(False)
    return cond | F.col("race_year").isNull() if None in years else cond


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str, deliveries,
                 data_source: str = "archive_feed", bucket_width: int | None = None,
                 database_prefix: str | None = None,
                 history: tuple[str, ...] = ("drivers",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.deliveries = deliveries
        self.data_source = data_source
        self._bucket_width = bucket_width
        self.store = TableStore(spark, self.root)
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.database_prefix = database_prefix or f"pw_{digest}"
        self.history = tuple(history)
        # Buckets that each delivery's facts went to, for the steps after their load.
        self._fact_buckets: dict[tuple[str, str], list[int]] = {}

    # -- reading ---------------------------------------------------------------
    @property
    def bucket_width(self) -> int:
        """Race ids per bucket: as stored with the tables, else derived from the calendar."""
        if self._bucket_width is None:
            path = f"{self.root}/_state/bucket_width"
            stored = read_text(self.spark, path)
            if stored is None:
                ids = self.deliveries.read("races").agg(F.min("raceId"), F.max("raceId")).collect()[0]
                span = 0 if ids[0] is None else ids[1] - ids[0]
                stored = str(max(MIN_BUCKET_WIDTH, span // MAX_BUCKETS + 1))
                write_text(self.spark, path, stored)
            self._bucket_width = int(stored)
        return self._bucket_width

    def bucket(self, col: str = "race_id"):
        return F.floor(F.col(col) / F.lit(self.bucket_width)).cast("long")

    def exists(self, table: str) -> bool:
        return self.store.exists(LAYER[table], table)

    def raw_table(self, table: str) -> DataFrame:
        """A stored table with its storage columns (for partition-aware readers).

        A table whose first write was stopped part-way is refused until a run has finished it.
        """
        if not self.exists(table):
            raise FileNotFoundError(f"{table} is not stored in full in {self.root}")
        return self.store.read(LAYER[table], table, TABLE_SCHEMAS[table])

    def table(self, table: str) -> DataFrame:
        """A stored table with the documented columns, in order."""
        return self.raw_table(table).select(*TABLE_COLUMNS[table])

    def count(self, table: str) -> int:
        return self.table(table).count() if self.exists(table) else 0

    # -- ingestion -------------------------------------------------------------
    def ingest_dataset(self, dataset: str, file_date: str, now: dt.datetime) -> dict:
        spec = BY_NAME[dataset]
        raw = self.deliveries.read(dataset, file_date)
        prepared = ingest.prepare(dataset, raw, file_date, self.data_source, now)
        if dataset == "results":
            self._quarantine_results(raw, file_date)
        if spec.mode == "snapshot":
            cols = TABLE_COLUMNS[dataset]
            part = list(spec.partition_by)
            out = prepared.select(*[c for c in cols if c not in part], *part)
            if dataset in self.history:
                self._record_history(dataset, out, file_date)
            self.store.overwrite(out, PROCESSED, dataset, part)
            rows_out = self.count(dataset)
        else:
            incoming = prepared.withColumn(BUCKET, self.bucket())
            keys = list(spec.keys)
            stats = self.store.merge_partitions(
                PROCESSED, dataset, BUCKET, incoming,
                lambda stored, staged: upsert(stored, staged, keys),
                schema=TABLE_SCHEMAS[dataset])
            rows_out = stats.rows_in
            self._fact_buckets[dataset, file_date] = stats.partitions
        return {"step": dataset, "rows_in": None, "rows_out": rows_out,
                "rows_stored": self.count(dataset)}

    # -- row history ---------------------------------------------------------------
    def _history_markers(self, table: str) -> dict[str, str]:
        base = f"{self.root}/_state/history/{table}"
        return {d: read_text(self.spark, f"{base}/{d}/version") for d in list_dirs(self.spark, base)}

    def _record_history(self, table: str, incoming: DataFrame, file_date: str) -> None:
        """Append this write's changed rows to the table's change table.

        The version is committed by a marker per delivery, written last, so a
        rerun of the same delivery neither adds a second version nor loses one.
        Versions are stamped with the delivery date at 00:00 UTC.
        """
        markers = self._history_markers(table)
        if file_date in markers:
            return
        keys = list(BY_NAME[table].keys)
        data = [c for c in TABLE_COLUMNS[table] if c not in ingest.LINEAGE]
        before = self.table(table).select(*data) if self.exists(table) else None
        changes = history.diff(before, incoming.select(*data), keys)
        used = [int(v) for v in markers.values() if v not in (None, "none")]
        version = max(used) + 1 if used else 0
        stamped = history.stamp(changes, version, history.utc_midnight(F.lit(file_date)), "WRITE")
        obs = Observation(f"hist_{table}_{file_date}")
        stamped = stamped.observe(obs, F.count(F.lit(1)).alias("n"))
        path = self.store.path("changes", table)
        (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_version").parquet(path))
        written = obs.get["n"]
        write_text(self.spark, f"{self.root}/_state/history/{table}/{file_date}/version",
                   str(version) if written else "none")

    def changes(self, table: str) -> DataFrame:
        """The change table of ``table`` (committed versions only)."""
        data = [c for c in TABLE_COLUMNS[table] if c not in ingest.LINEAGE]
        committed = [int(v) for v in self._history_markers(table).values()
                     if v not in (None, "none")]
        types = dict(f.split(" ", 1) for f in TABLE_SCHEMAS[table].split(", "))
        schema = ", ".join(f"{c} {types[c]}" for c in data)
        schema += ", _committed_at TIMESTAMP, _operation STRING, _change STRING, _version INT"
        if not committed:
            return self.spark.createDataFrame([], schema).select(*data, *history.META)
        df = self.spark.read.schema(schema).parquet(self.store.path("changes", table))
        return df.filter(F.col("_version").isin(committed)).select(*data, *history.META)

    def _quarantine_results(self, raw: DataFrame, file_date: str) -> None:
        for layer, rows in (("quarantine", ingest.reject_null_ids(raw)),
                            ("conflicts", ingest.lost_result_ids(raw))):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("file_date").parquet(self.store.path(layer, "results")))

    def quarantine(self) -> DataFrame:
        schema = "resultId BIGINT, raceId BIGINT, driverId BIGINT, reason STRING, file_date STRING"
        if not path_exists(self.spark, self.store.path("quarantine", "results")):
            return self.spark.createDataFrame([], schema)
        return (self._in_force(self.store.read("quarantine", "results", schema))
                .select("resultId", "raceId", "driverId", "file_date", "reason"))

    def conflicts(self) -> DataFrame:
        """Results kept out of the results table because another driver holds their result id."""
        types = dict(f.split(" ", 1) for f in TABLE_SCHEMAS["results"].split(", "))
        cols = [c for c in TABLE_COLUMNS["results"] if c not in ingest.LINEAGE] + ["file_date"]
        schema = ", ".join(f"{c} {types[c]}" for c in cols)
        if not path_exists(self.spark, self.store.path("conflicts", "results")):
            return self.spark.createDataFrame([], schema)
        return self._in_force(self.store.read("conflicts", "results", schema)).select(*cols)

    def _in_force(self, rows: DataFrame) -> DataFrame:
        """Rows of deliveries that were not withdrawn."""
        return rows.filter(~F.col("file_date").isin(sorted(self.withdrawn())))

    # -- presentation ----------------------------------------------------------
    def delivery_results(self, file_date: str) -> DataFrame:
        """Stored results of one delivery, read from the buckets it went to where these are known."""
        rows = self.raw_table("results").filter(F.col("file_date") == F.lit(file_date))
        if ("results", file_date) in self._fact_buckets:
            rows = rows.filter(F.col(BUCKET).isin(self._fact_buckets["results", file_date]))
        return rows.select(*TABLE_COLUMNS["results"])

    def refresh_race_results(self, file_date: str, now: dt.datetime) -> dict:
        res = self.delivery_results(file_date)
        joined = marts.race_results(res, self.table("races"), self.table("circuits"),
                                    self.table("drivers"), self.table("constructors"), now)
        joined = joined.withColumn(BUCKET, self.bucket())
        keys = ["race_id", "driver_name"]

        def change(stored, staged):
            assert_unique_keys(staged, keys, "race_results batch")
            if stored is not None:
                # Rows without a driver name match no key: a rerun replaces the delivery's own.
                own = F.col("driver_name").isNull() & (F.col("file_date") == F.lit(file_date))
                stored = stored.filter(~F.coalesce(own, F.lit(False)))
            return upsert(stored, staged, keys)

        stats = self.store.merge_partitions(
            PRESENTATION, "race_results", BUCKET, joined, change,
            observe={"seasons": F.collect_set(F.struct("race_year", BUCKET))},
            schema=TABLE_SCHEMAS["race_results"])
        write_text(self.spark, f"{self.root}/_state/seasons/{file_date}/buckets",
                   json.dumps([list(pair) for pair in stats.observed["seasons"] or []]))
        return {"step": "race_results", "rows_in": res.count(), "rows_out": stats.rows_in,
                "rows_stored": self.count("race_results")}

    def _season_buckets(self, file_date: str) -> list[tuple]:
        """(season, bucket) pairs of the race_results rows that a delivery wrote."""
        text = read_text(self.spark, f"{self.root}/_state/seasons/{file_date}/buckets")
        return [tuple(pair) for pair in json.loads(text or "[]")]

    def touched_seasons(self, file_date: str) -> list[int]:
        """Seasons of the race_results rows a delivery wrote; None stands for no season."""
        years = {year for year, _ in self._season_buckets(file_date)}
        return sorted(years - {None}) + [None] * (None in years)

    def season_results(self, years: list) -> DataFrame:
        """Stored race_results of some seasons, read from the buckets that hold them."""
        loads = list_dirs(self.spark, f"{self.root}/_state/seasons")
        buckets = {b for d in loads for year, b in self._season_buckets(d) if year in years}
        rows = self.raw_table("race_results").filter(F.col(BUCKET).isin(sorted(buckets)))
        return rows.filter(season_filter(years)).select(*TABLE_COLUMNS["race_results"])

    def _refresh_standings(self, file_date: str, table: str, build) -> dict:
        years = self.touched_seasons(file_date)
        if years:
            cols = [c for c in TABLE_COLUMNS[table] if c != "race_year"] + ["race_year"]
            fresh = build(self.season_results(years)).select(*cols)
            if table == "driver_standings":
                # Checkpointed: the standings are recorded and then stored.
                fresh = fresh.checkpoint()
                self._record_revisions(fresh, years, file_date)
            # A touched season is recomputed whole from race_results, so its rows
            # replace the season's stored rows; other seasons are not rewritten.
            self.store.replace_partitions(fresh, PRESENTATION, table, "race_year")
        elif not self.exists(table):
            self.store.overwrite(self.spark.createDataFrame([], TABLE_SCHEMAS[table]),
                                 PRESENTATION, table)
        return {"step": table, "rows_in": None, "rows_out": None,
                "rows_stored": self.count(table)}

    # -- what changed in the standings -----------------------------------------------
    def _record_revisions(self, fresh: DataFrame, years: list, file_date: str) -> None:
        """Store how ``fresh`` standings of some seasons differ from those stored now.

        This comes before the standings are replaced. So a delivery that is run again
        after a stop either finds the old standings and records the same rows, or finds
        the new ones and leaves what it recorded.
        """
        before = (self.table("driver_standings").filter(season_filter(years))
                  if self.exists("driver_standings") else None)
        rows = marts.standings_revisions(before, fresh).withColumn("file_date", F.lit(file_date))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_date").parquet(self.store.path("revisions", "driver_standings")))

    def standings_revisions(self) -> DataFrame:
        """Change feed of the driver standings: what each delivery added, changed or removed.

        Applied in order of delivery to an empty table, the rows give the standings.
        Withdrawing a delivery rewrites the standings without an entry here, so
        readers take a new copy then.
        """
        path = self.store.path("revisions", "driver_standings")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], REVISIONS_SCHEMA)
        columns = [f.split(" ")[0] for f in REVISIONS_SCHEMA.split(", ")]
        return self.spark.read.schema(REVISIONS_SCHEMA).parquet(path).select(*columns)

    # -- fingerprints of races ----------------------------------------------------------
    # Every load and every withdrawal is a numbered step. It records the races that it may
    # have changed, so a race's state at some step is its latest record up to then.
    def _race_fingerprints(self, table: str, buckets: list[int]) -> DataFrame:
        columns = [c for c in TABLE_COLUMNS[table] if c not in ingest.LINEAGE]
        rows = self.raw_table(table).filter(F.col(BUCKET).isin(buckets))
        return rows.groupBy(F.lit(table).alias("table_name"), "race_id").agg(
            F.count(F.lit(1)).alias("row_count"), fingerprint(columns).alias("fingerprint"),
            F.collect_set("file_date").alias("sent"))

    def _record_fingerprints(self, races: DataFrame, step: int) -> None:
        rows = races.select("table_name", "race_id", "row_count", "fingerprint", F.lit(step).alias("step"))
        self.store.set_partitions(rows, "fingerprints", "races", "step", [step])

    def _fingerprint_delivery(self, file_date: str) -> None:
        parts = [self._race_fingerprints(t, self._fact_buckets[t, file_date])
                 .filter(F.array_contains("sent", file_date))
                 for t in FACTS if (t, file_date) in self._fact_buckets]
        step = len(self.completed()) + len(self.withdrawn())
        if parts:
            self._record_fingerprints(reduce(DataFrame.unionByName, parts), step)
        write_text(self.spark, f"{self.root}/_state/fingerprints/{file_date}/step", str(step))

    def fingerprint_withdrawal(self, races: DataFrame, buckets: list[int]) -> None:
        """Record races (``race_id``) that a withdrawal has just changed, also those without rows now."""
        parts = [races.join(self._race_fingerprints(t, buckets), "race_id", "left")
                 .withColumns({"table_name": F.lit(t), "row_count": F.coalesce("row_count", F.lit(0))})
                 for t in FACTS]
        step = len(self.completed()) + len(self.withdrawn()) - 1
        self._record_fingerprints(reduce(DataFrame.unionByName, parts), step)

    def stale_races(self, copied_after: str) -> DataFrame:
        """Races whose rows in a fact table have changed since a copy was made.

        The copy was made right after the delivery ``copied_after``, or the last one before
        that date. Replacing the rows of the listed races brings it up to date. Columns that
        only tell when and from where a row was loaded don't count.
        """
        base = f"{self.root}/_state/fingerprints"
        steps = [int(read_text(self.spark, f"{base}/{d}/step"))
                 for d in list_dirs(self.spark, base) if d <= copied_after]
        if self.store.exists("fingerprints", "races"):
            recorded = self.store.read("fingerprints", "races", FINGERPRINTS_SCHEMA)
        else:
            recorded = self.spark.createDataFrame([], FINGERPRINTS_SCHEMA)
        return stale_groups(recorded, ["table_name", "race_id"], max(steps, default=-1))

    def refresh_driver_standings(self, file_date: str) -> dict:
        return self._refresh_standings(file_date, "driver_standings", marts.driver_standings)

    def refresh_constructor_standings(self, file_date: str) -> dict:
        return self._refresh_standings(file_date, "constructor_standings",
                                       marts.constructor_standings)

    def refresh_calculated_race_results(self, file_date: str, now: dt.datetime) -> dict:
        res = self.delivery_results(file_date)
        batch = marts.scored_finishes(res, self.table("drivers"), self.table("constructors"),
                                      self.table("races")).withColumn(BUCKET, self.bucket())
        keys = ["driver_id", "race_id"]
        ts = instant(now)
        update = {"position": F.col("s.position"), "points": F.col("s.points"),
                  "calculated_points": F.col("s.calculated_points"), "updated_date": ts}
        insert = {c: F.col(f"s.{c}") for c in batch.columns}
        insert.update({"created_date": ts, "updated_date": F.lit(None).cast("timestamp")})
        columns = list(marts.CALCULATED_COLUMNS) + [BUCKET]

        def change(stored, staged):
            assert_unique_keys(staged, keys, "scored batch")
            return merge_columns(stored, staged, keys, update, insert, columns)

        stats = self.store.merge_partitions(PRESENTATION, "calculated_race_results", BUCKET,
                                            batch, change,
                                            schema=TABLE_SCHEMAS["calculated_race_results"])
        return {"step": "calculated_race_results", "rows_in": res.count(),
                "rows_out": stats.rows_in,
                "rows_stored": self.count("calculated_race_results")}

    def copy_state(self, other: Lakehouse) -> None:
        """Take over from a lakehouse with the same rows which deliveries they include and which buckets hold which seasons."""
        for d in other.completed():
            write_text(self.spark, self._mark(d), d)
        for d in list_dirs(self.spark, f"{other.root}/_state/seasons"):
            write_text(self.spark, f"{self.root}/_state/seasons/{d}/buckets",
                       read_text(self.spark, f"{other.root}/_state/seasons/{d}/buckets"))
        for d in list_dirs(self.spark, f"{other.root}/_state/fingerprints"):
            write_text(self.spark, f"{self.root}/_state/fingerprints/{d}/step",
                       read_text(self.spark, f"{other.root}/_state/fingerprints/{d}/step"))
        if other.store.exists("fingerprints", "races"):
            rows = other.store.read("fingerprints", "races", FINGERPRINTS_SCHEMA)
            self.store.overwrite(rows, "fingerprints", "races", ["step"])

    # -- delivery runs ------------------------------------------------------------
    def file_dates(self) -> list[str]:
        """Dates of all deliveries but the withdrawn ones."""
        return sorted(set(self.deliveries.file_dates()) - self.withdrawn())

    def withdrawn(self) -> set[str]:
        return set(list_dirs(self.spark, f"{self.root}/_state/withdrawn"))

    def completed(self) -> set[str]:
        marks = list_dirs(self.spark, f"{self.root}/_state/done")
        return {d for d in marks if read_text(self.spark, self._mark(d))}

    def _mark(self, file_date: str) -> str:
        return f"{self.root}/_state/done/{file_date}/_SUCCESS"

    def reset(self) -> None:
        """Empty every stored table and take back all completion marks, so the next run loads everything."""
        for file_date in self.completed():
            write_text(self.spark, self._mark(file_date), "")
        for file_date in list_dirs(self.spark, f"{self.root}/_state/seasons"):
            write_text(self.spark, f"{self.root}/_state/seasons/{file_date}/buckets", "[]")
        for name in STORED_TABLES:
            if self.exists(name):
                part = [PARTITION_COLUMN[name]] if PARTITION_COLUMN[name] else []
                nothing = self.spark.createDataFrame([], self.raw_table(name).schema)
                self.store.overwrite(nothing, LAYER[name], name, part)
        if self.store.exists("fingerprints", "races"):
            self.store.overwrite(self.spark.createDataFrame([], FINGERPRINTS_SCHEMA), "fingerprints", "races", ["step"])

    def process_delivery(self, file_date: str, now: dt.datetime | None = None,
                         steps: Iterable[str] = STEPS, budget: list | None = None) -> list[dict]:
        """Ingest one delivery, then refresh the presentation tables, in order.

        The first failing step raises, so later steps and deliveries do not run.
        Returns one log row per step.
        """
        now = now or utc_now()
        log = []
        for seq, step in enumerate(steps):
            if budget is not None:
                if budget[0] <= 0:
                    raise StepBudgetExhausted(f"stopped before {file_date}/{step}")
                budget[0] -= 1
            started = time.perf_counter()
            if step in BY_NAME:
                row = self.ingest_dataset(step, file_date, now)
            elif step == "race_results":
                row = self.refresh_race_results(file_date, now)
            elif step == "driver_standings":
                row = self.refresh_driver_standings(file_date)
            elif step == "constructor_standings":
                row = self.refresh_constructor_standings(file_date)
            else:
                row = self.refresh_calculated_race_results(file_date, now)
            row.update({"file_date": file_date, "seq": seq, "status": "Success",
                        "seconds": round(time.perf_counter() - started, 3)})
            log.append(row)
        return log

    def run(self, file_dates: Iterable[str] | None = None, max_steps: int | None = None,
            steps: Iterable[str] = STEPS) -> list[str]:
        """Process every delivery not yet recorded as complete, in date order.

        A delivery is recorded complete only after all its steps and its log
        are written; an interrupted delivery is rerun from its first step on the
        next call (every step is an idempotent upsert or overwrite).  With
        ``max_steps`` the run stops (raising :class:`StepBudgetExhausted`) after
        that many steps, which is how a stop part-way through is exercised.
        Returns the deliveries processed by this call.
        """
        dates = sorted(file_dates) if file_dates is not None else self.file_dates()
        done = self.completed()
        budget = [max_steps] if max_steps is not None else None
        ran = []
        for d in dates:
            if d in done:
                continue
            log = self.process_delivery(d, steps=tuple(steps), budget=budget)
            self._fingerprint_delivery(d)
            self._write_log(d, log)
            write_text(self.spark, self._mark(d), d)
            ran.append(d)
        if ran or not self._catalog_current():
            self.register_catalog()
        return ran

    def _catalog_current(self) -> bool:
        """True when every stored table is already registered in this session."""
        return all(self.spark.catalog.tableExists(f"{self.database(LAYER[n])}.{n}")
                   for n in STORED_TABLES if self.exists(n))

    def _write_log(self, file_date: str, log: list[dict]) -> None:
        rows = [(r["file_date"], r["seq"], r["step"], r["rows_in"], r["rows_out"],
                 r["rows_stored"], r["status"], r["seconds"]) for r in log]
        df = self.spark.createDataFrame(rows, LOG_SCHEMA)
        (df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_date").parquet(f"{self.root}/_state/log"))

    def log(self) -> DataFrame:
        path = f"{self.root}/_state/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path).select(
            *[f.name for f in LOG_SCHEMA.fields])

    # -- catalog -------------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.database_prefix}_{layer}"

    def register_catalog(self) -> None:
        """Expose stored tables as external tables of two catalog databases."""
        for layer in (PROCESSED, PRESENTATION):
            # The database folder only holds catalog metadata; the tables are
            # external and point at the layer folders.
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{self.root}/_catalog/{layer}.db'")
        for name in STORED_TABLES:
            if not self.exists(name):
                continue
            full = f"{self.database(LAYER[name])}.{name}"
            if not self.spark.catalog.tableExists(full):
                self.spark.sql(f"CREATE TABLE {full} ({TABLE_SCHEMAS[name]}) USING parquet "
                               + self._partition_clause(name)
                               + f"LOCATION '{self.store.path(LAYER[name], name)}'")
            if self._partition_clause(name):
                self.spark.catalog.recoverPartitions(full)
            self.spark.catalog.refreshTable(full)

    @staticmethod
    def _partition_clause(name: str) -> str:
        col = PARTITION_COLUMN[name]
        return f"PARTITIONED BY ({col}) " if col else ""

    def drop_catalog(self) -> None:
        """Drop both databases and their table entries; table files stay in place."""
        for layer in (PROCESSED, PRESENTATION):
            db = self.database(layer)
            if not self.spark.catalog.databaseExists(db):
                continue
            for t in self.spark.catalog.listTables(db):
                self.spark.sql(f"DROP TABLE IF EXISTS {db}.{t.name}")
            self.spark.sql(f"DROP DATABASE IF EXISTS {db}")

