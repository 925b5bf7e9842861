"""Shaping one raw delivery into the processed form of each dataset.

Pure functions: raw typed rows of one delivery in, processed rows out.
Storing them (snapshot overwrite or keyed upsert) is the job of
:class:`pitwall.plans.lakehouse.Lakehouse`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.racing import full_name, instant, race_timestamp
from pitwall.sources.datasets import BY_NAME, DatasetSpec

LINEAGE = ("data_source", "file_date", "ingestion_date")


def add_lineage(df: DataFrame, data_source: str, file_date: str | None, now: dt.datetime) -> DataFrame:
    """Stamp the delivery date (None: rows keep theirs), the source name and one load time per run."""
    return df.withColumns({
        "data_source": F.lit(data_source),
        "file_date": F.col("file_date") if file_date is None else F.lit(file_date),
        "ingestion_date": instant(now),
    })


def rename(df: DataFrame, spec: DatasetSpec, apart: Sequence[str] = ()) -> DataFrame:
    return df.select(*apart, *[F.col(raw).alias(stored) for stored, raw in spec.columns])


def reject_null_ids(raw_results: DataFrame) -> DataFrame:
    """Raw result rows the results load refuses, with the reason."""
    reason = F.concat_ws(",",
                         F.when(F.col("raceId").isNull(), F.lit("null race id")),
                         F.when(F.col("driverId").isNull(), F.lit("null driver id")))
    bad = F.col("raceId").isNull() | F.col("driverId").isNull()
    return raw_results.filter(bad).select("resultId", "raceId", "driverId", "file_date",
                                          reason.alias("reason"))


def one_result_per_car(raw_results: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Renamed results that name their race and driver, the lowest result id of each car.

    Rows that differ in the columns ``apart`` have nothing to do with each other.
    """
    known = raw_results.filter(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
    return one_row_per_key(rename(known, BY_NAME["results"], apart), [*apart, "race_id", "driver_id"],
                           ["result_id"])


def lost_result_ids(raw_results: DataFrame, apart: Sequence[str] = ("file_date",)) -> DataFrame:
    """Results that lose their result id to a driver of the same race and delivery with a lower id.

    Only races in which two drivers come with one result id are looked at closely.
    """
    drivers = raw_results.groupBy(*apart, "raceId", "resultId").agg(F.min("driverId").alias("__a"), F.max("driverId").alias("__b"))
    races = drivers.filter("__a < __b").select(*apart, "raceId").distinct()
    cars = one_result_per_car(raw_results.join(races, [*apart, "raceId"], "left_semi"), apart)
    shared = [*apart, "result_id", "race_id"]
    keeper = cars.groupBy(*shared).agg(F.min("driver_id").alias("__keeper"))
    return (cars.join(keeper, shared).filter(F.col("driver_id") > F.col("__keeper"))
            .select(*cars.columns))


def one_row_per_key(df: DataFrame, keys: list[str], order_first: list[str] = ()) -> DataFrame:
    """Keep one row per key, deterministically.

    The kept row is the least by ``order_first`` columns, then by the remaining
    columns in their order (NULL sorts first).  Identical rows therefore count once, and repeating the load on
    the same input keeps the same row.  Before a shuffle each task keeps one row
    per key, so a key with many copies makes no hot task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_first]
    copies = Window.partitionBy(*keys).orderBy(*([*order_first, *rest] or keys))
    return df.withColumn("__copy", F.row_number().over(copies)).filter("__copy = 1").drop("__copy")


def prepare(dataset: str, raw: DataFrame, file_date: str | None, data_source: str,
            now: dt.datetime, apart: Sequence[str] = ()) -> DataFrame:
    """Processed rows of one delivery of ``dataset`` (without storage columns).

    With no ``file_date`` and ``file_date`` among the columns ``apart``, these are
    the rows of every delivery in ``raw``, each shaped on its own.
    """
    spec = BY_NAME[dataset]
    df = raw
    if dataset == "races":
        df = df.withColumn("race_timestamp", race_timestamp("date", "time"))
        df = df.select(*apart, *[F.col(r).alias(s) for s, r in spec.columns if s not in ("date", "time")],
                       "race_timestamp")
    elif dataset == "drivers":
        df = df.withColumn("name", full_name(F.col("name.forename"), F.col("name.surname")))
        df = rename(df, spec, apart)
    elif dataset == "results":
        # Two cars of one race can arrive under one result id; the merge key
        # must be unique, so the lower driver id keeps it.
        df = one_row_per_key(one_result_per_car(df, apart), ["result_id", "race_id", *apart], ["driver_id"])
    else:
        df = rename(df, spec, apart)
        if spec.mode == "upsert":
            df = one_row_per_key(df, [*spec.keys, *apart])
    return add_lineage(df, data_source, file_date, now)


def processed_columns(dataset: str) -> list[str]:
    spec = BY_NAME[dataset]
    cols = spec.stored_columns
    if dataset == "races":
        cols = [c for c in cols if c not in ("date", "time")] + ["race_timestamp"]
    return cols + list(LINEAGE)
