"""Presentation tables built from the processed layer (pure functions).

* race_results: a delivery's results joined to races, circuits, drivers, teams.
* driver / constructor standings: season totals, wins and rank.
* calculated_race_results: top-ten finishes scored as eleven minus position.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.racing import instant, place_score
from pitwall.operators.ranking import rank_within

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "file_date", "ingestion_date")

CALCULATED_COLUMNS = (
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date")


# Rows of several deliveries go through these joins together when ``apart`` names the
# column that tells them apart: each result then meets its own delivery's dimensions.
def races_with_circuits(races: DataFrame, circuits: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Join the two calendar dimensions first; both are far smaller than results."""
    return (races.select(*apart, "race_id", "race_year", "circuit_id",
                         F.col("name").alias("race_name"),
                         F.col("race_timestamp").alias("race_date"))
            .join(circuits.select(*apart, "circuit_id", F.col("location").alias("circuit_location")),
                  [*apart, "circuit_id"]))


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame, now: dt.datetime,
                 apart: Sequence[str] = ()) -> DataFrame:
    """Results joined to every dimension; a result missing any match is dropped."""
    cal = races_with_circuits(races, circuits, apart)
    drv = drivers.select(*apart, "driver_id", F.col("name").alias("driver_name"),
                         F.col("number").alias("driver_number"),
                         F.col("nationality").alias("driver_nationality"))
    team = constructors.select(*apart, F.col("constructors_id").alias("constructor_id"),
                               F.col("name").alias("team"))
    res = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                         F.col("time").alias("race_time"), "points", "position", "file_date")
    joined = (res.join(cal, [*apart, "race_id"]).join(drv, [*apart, "driver_id"])
              .join(team, [*apart, "constructor_id"]))
    return joined.select(*[c for c in RACE_RESULTS_COLUMNS if c != "ingestion_date"],
                         instant(now).alias("ingestion_date"))


def standings(race_results: DataFrame, group: list[str], points_name: str, wins_name: str,
              apart: Sequence[str] = ()) -> DataFrame:
    """Season totals and rank: points descending, then wins descending.

    Ties share a rank and leave a gap.  A season can span several tasks.
    """
    agg = (race_results.groupBy(*apart, "race_year", *group)
           .agg(F.sum("points").cast("double").alias(points_name),
                F.count_if(F.col("position") == 1).alias(wins_name)))
    merit = agg.withColumn("__merit", F.struct(points_name, wins_name))
    return rank_within(merit, [*apart, "race_year"], "__merit", "rank").drop("__merit")


def driver_standings(race_results: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    return standings(race_results, ["driver_name", "driver_nationality"], "total_points", "wins", apart)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["team"], "team_total_points", "team_total_wins")


def standings_revisions(before: DataFrame | None, after: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Driver standings that are new, gone or different, with their old and new values.

    A NULL season, name or nationality counts as a value of its own.
    """
    keys = [*apart, "race_year", "driver_name", "driver_nationality"]
    values = F.struct(F.col("total_points").alias("points"), "wins", "rank")
    nothing = F.when(F.lit(False), values)
    rows = after.select(*keys, nothing.alias("old"), values.alias("new"))
    if before is not None:
        rows = rows.unionByName(before.select(*keys, values.alias("old"), nothing.alias("new")))
    both = rows.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, *[F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in ("points", "wins", "rank")
                 for side, name in (("old", "before"), ("new", "after"))])


def scored_finishes(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                    races: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Top-ten finishes with their score, joined to driver, team and race."""
    res = results.filter(F.col("position") <= 10).select(
        *apart, "race_id", "driver_id", "constructor_id", "position", "points")
    return (res
            .join(drivers.select(*apart, "driver_id", F.col("name").alias("driver_name")), [*apart, "driver_id"])
            .join(constructors.select(*apart, F.col("constructors_id").alias("constructor_id"),
                                      F.col("name").alias("team_name")), [*apart, "constructor_id"])
            .join(races.select(*apart, "race_id", "race_year"), [*apart, "race_id"])
            .select(*apart, "race_year", "team_name", "driver_id", "driver_name", "race_id",
                    F.col("position").cast("int").alias("position"),
                    F.col("points").cast("int").alias("points"),
                    place_score("position").cast("int").alias("calculated_points")))
