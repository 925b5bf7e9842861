"""What was known about each car before its race: inputs for race prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import over_earlier

#: Earlier races that the recent form covers.
RECENT = 5


def race_entry_features(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per car and race, from earlier races alone: the driver's, the team's and the circuit's record.

    Of several results of a car the one with the lowest id counts. Races go in
    order of season, round and id; those without a season or round are left out.
    Unknown points and positions are ignored, and a measure without values is NULL.
    """
    order = ["race_year", "round", "race_id"]
    calendar = races.filter("race_year IS NOT NULL AND round IS NOT NULL").select(*order, "circuit_id").distinct()
    row = F.struct("result_id", "constructor_id", "grid", "position", F.col("points").cast("double").alias("points"))
    cars = (results.groupBy("race_id", "driver_id").agg(F.min(row).alias("row")).join(calendar, "race_id")
            .select(*order, "circuit_id", "driver_id", "row.*")
            .withColumns({"one": F.lit(1), "classified": F.col("position").isNotNull().cast("int")}))
    known = over_earlier(cars, ["driver_id"], order, recent={"recent_points": (F.avg, "points")}, last=RECENT,
                         totals={"starts": (F.sum, "one"), "finishes": (F.sum, "classified")})
    known = over_earlier(known, ["driver_id", "circuit_id"], order, totals={"best": (F.min, "position")})
    teams = (cars.filter("constructor_id IS NOT NULL").groupBy(*order, "constructor_id").agg(F.sum("points").alias("points")))
    teams = over_earlier(teams, ["constructor_id"], order, recent={"team_recent_points": (F.avg, "points")}, last=RECENT)
    return known.join(teams.select("race_id", "constructor_id", "team_recent_points"), ["race_id", "constructor_id"], "left").select(
        "race_id", "driver_id", "grid", F.coalesce("starts", F.lit(0)).cast("long").alias("starts"), "recent_points",
        (F.col("finishes") / F.col("starts")).alias("classified_share"), "team_recent_points",
        F.when(F.col("circuit_id").isNotNull(), F.col("best")).alias("circuit_best"))
