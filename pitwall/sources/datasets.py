"""Declared schemas and load specs of the eight raw racing datasets.

Each delivery is a dated folder (``raw/<file_date>/``) holding a full snapshot of
the four dimensions (circuits, races, constructors, drivers) and an increment of
the four facts (results, pit_stops, lap_times, qualifying).  A ``DatasetSpec``
says how a dataset is read, which raw column becomes which stored column, and
how the stored table is kept current (snapshot overwrite or keyed upsert).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Text marker the feeds use for a missing value; it is kept as text.
MISSING_MARKER = "\\N"

CIRCUITS_SCHEMA = T.StructType([
    T.StructField("circuitId", T.LongType(), False),
    T.StructField("circuitRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

RACES_SCHEMA = T.StructType([
    T.StructField("raceId", T.LongType(), False),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("circuitId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("url", T.StringType()),
])

CONSTRUCTORS_SCHEMA = T.StructType([
    T.StructField("constructorId", T.LongType(), False),
    T.StructField("constructorRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

DRIVER_NAME_SCHEMA = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])

DRIVERS_SCHEMA = T.StructType([
    T.StructField("driverId", T.LongType(), False),
    T.StructField("driverRef", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", DRIVER_NAME_SCHEMA),
    T.StructField("dob", T.DateType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

RESULTS_SCHEMA = T.StructType([
    T.StructField("resultId", T.LongType(), False),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("positionText", T.StringType()),
    T.StructField("positionOrder", T.IntegerType()),
    T.StructField("points", T.FloatType()),
    T.StructField("laps", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
    T.StructField("fastestLap", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("fastestLapTime", T.StringType()),
    T.StructField("fastestLapSpeed", T.StringType()),
    T.StructField("statusId", T.LongType()),
])

PIT_STOPS_SCHEMA = T.StructType([
    T.StructField("raceId", T.LongType(), False),
    T.StructField("driverId", T.LongType(), False),
    T.StructField("stop", T.IntegerType(), False),
    T.StructField("lap", T.IntegerType(), False),
    T.StructField("time", T.StringType(), False),
    T.StructField("duration", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

LAP_TIMES_SCHEMA = T.StructType([
    T.StructField("raceId", T.LongType(), False),
    T.StructField("driverId", T.LongType(), False),
    T.StructField("lap", T.IntegerType(), False),
    T.StructField("position", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

QUALIFYING_SCHEMA = T.StructType([
    T.StructField("qualifyId", T.LongType(), False),
    T.StructField("raceId", T.LongType(), False),
    T.StructField("driverId", T.LongType(), False),
    T.StructField("constructorId", T.LongType(), False),
    T.StructField("number", T.IntegerType(), False),
    T.StructField("position", T.IntegerType()),
    T.StructField("q1", T.StringType()),
    T.StructField("q2", T.StringType()),
    T.StructField("q3", T.StringType()),
])


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset is read and stored.

    ``columns`` maps each stored column to the raw column (or nested field) it
    comes from, in stored order; raw columns not listed are dropped.  ``keys``
    is the upsert key for facts; dimensions (``mode == "snapshot"``) replace
    the stored table with each delivery.
    """

    name: str
    schema: T.StructType
    file_format: str            # "csv" or "json"
    path: str                   # file or folder name inside a delivery folder
    columns: tuple[tuple[str, str], ...]
    mode: str                   # "snapshot" or "upsert"
    keys: tuple[str, ...] = ()
    options: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> list[str]:
        return [c for c, _ in self.columns]


def _cols(*pairs: str) -> tuple[tuple[str, str], ...]:
    """``"stored=raw"`` pairs; a bare name keeps its raw name."""
    out = []
    for p in pairs:
        stored, _, raw = p.partition("=")
        out.append((stored, raw or stored))
    return tuple(out)


CIRCUITS = DatasetSpec(
    "circuits", CIRCUITS_SCHEMA, "csv", "circuits.csv",
    _cols("circuit_id=circuitId", "circuit_ref=circuitRef", "name", "location", "country",
          "latitude=lat", "longitude=lng", "altitude=alt"),
    "snapshot", ("circuit_id",), {"header": "true"})

RACES = DatasetSpec(
    "races", RACES_SCHEMA, "csv", "races.csv",
    _cols("race_id=raceId", "race_year=year", "round", "circuit_id=circuitId", "name",
          "date", "time"),
    "snapshot", ("race_id",), {"header": "true"}, partition_by=("race_year",))

CONSTRUCTORS = DatasetSpec(
    "constructors", CONSTRUCTORS_SCHEMA, "json", "constructors.json",
    _cols("constructors_id=constructorId", "constructor_ref=constructorRef", "name",
          "nationality"),
    "snapshot", ("constructors_id",))

DRIVERS = DatasetSpec(
    "drivers", DRIVERS_SCHEMA, "json", "drivers.json",
    _cols("driver_id=driverId", "driver_ref=driverRef", "number", "code", "name",
          "dob", "nationality"),
    "snapshot", ("driver_id",))

RESULTS = DatasetSpec(
    "results", RESULTS_SCHEMA, "json", "results.json",
    _cols("result_id=resultId", "race_id=raceId", "driver_id=driverId",
          "constructor_id=constructorId", "number", "grid", "position",
          "position_text=positionText", "position_order=positionOrder", "points", "laps",
          "time", "milliseconds", "fastest_lap=fastestLap", "rank",
          "fastest_lap_time=fastestLapTime", "fastest_lap_speed=fastestLapSpeed"),
    "upsert", ("result_id", "race_id"))

PIT_STOPS = DatasetSpec(
    "pit_stops", PIT_STOPS_SCHEMA, "json", "pit_stops.json",
    _cols("race_id=raceId", "driver_id=driverId", "stop", "lap", "time", "duration",
          "milliseconds"),
    "upsert", ("race_id", "driver_id", "stop"), {"multiLine": "true"})

LAP_TIMES = DatasetSpec(
    "lap_times", LAP_TIMES_SCHEMA, "csv", "lap_times",
    _cols("race_id=raceId", "driver_id=driverId", "lap", "position", "time", "milliseconds"),
    "upsert", ("race_id", "driver_id", "lap"), {"header": "false"})

QUALIFYING = DatasetSpec(
    "qualifying", QUALIFYING_SCHEMA, "json", "qualifying",
    _cols("qualifying_id=qualifyId", "race_id=raceId", "driver_id=driverId",
          "constructor_id=constructorId", "number", "position", "q1", "q2", "q3"),
    "upsert", ("qualifying_id", "race_id"), {"multiLine": "true"})

# Load order of one delivery: dimensions first, then facts.
DATASETS: tuple[DatasetSpec, ...] = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)

BY_NAME: dict[str, DatasetSpec] = {d.name: d for d in DATASETS}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
