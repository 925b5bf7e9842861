"""Who leads a season, and when its title is decided.

A driver's standing holds from one of their races to the next. Such a span of
races is cut into aligned blocks of 1, 2, 4, ... races, of which it needs few.
The best standings of each block are kept, and a race looks them up in the
blocks that it lies in. So standings may also fall, no driver is paired with
every race, and no season has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import over_earlier, rank_within

#: Points for a win, the most that a driver can gain on a rival in one race.
WIN = 25


def season_calendar(races: DataFrame) -> DataFrame:
    """Races of each season (``season``, a struct, so that a NULL year is one season) with idx from 0 and races_left."""
    known = races.select("race_year", "round", "race_id").distinct().withColumn("place", F.struct("round", "race_id"))
    placed = rank_within(known, ["race_year"], "place", "idx", descending=False)
    placed = placed.select(F.struct("race_year").alias("season"), "race_id", "round", (F.col("idx") - 1).alias("idx"))
    sizes = placed.groupBy("season").agg(F.count(F.lit(1)).alias("races"))
    return placed.join(sizes, "season").withColumn("races_left", (F.col("races") - F.col("idx") - 1).cast("int"))


def race_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points and wins of each driver in each race."""
    return (results.filter("driver_id IS NOT NULL").join(races.select("race_id", "race_year"), "race_id")
            .groupBy(F.struct("race_year").alias("season"), "race_id", "driver_id")
            .agg(F.sum("points").cast("double").alias("points"), F.count_if(F.col("position") == 1).alias("wins")))


def standing_spans(scores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Standings (points and wins so far) and the races from ``first`` to before ``until`` that they hold for.

    Points are NULL while a driver has none, such as before their first race.
    """
    rows = scores.join(calendar.select("season", "race_id", "idx", "races"), ["season", "race_id"])
    rows = over_earlier(rows, ["season", "driver_id"], ["idx"], recent={"since": (F.max, "idx")},
                        totals={"points_before": (F.sum, "points"), "wins_before": (F.sum, "wins")})
    before = rows.select("season", "driver_id", F.coalesce("since", F.lit(0)).alias("first"), F.col("idx").alias("until"),
                         F.col("points_before").alias("points"), F.coalesce("wins_before", F.lit(0)).alias("wins"))
    total = F.coalesce(F.col("points_before") + F.col("points"), "points_before", "points")
    last = rows.groupBy("season", "driver_id").agg(F.max(F.struct(
        F.col("idx").alias("first"), F.col("races").alias("until"), total.alias("points"),
        (F.coalesce("wins_before", F.lit(0)) + F.col("wins")).alias("wins"))).alias("last"))
    return before.filter("first < until").unionByName(last.select("season", "driver_id", "last.*"))


def best_standings(spans: DataFrame, calendar: DataFrame, place, order: list, keep: int) -> DataFrame:
    """Per race the standings whose ``place`` (a ranking function) in ``order`` is at most ``keep``."""
    levels = F.sequence(F.lit(0), F.floor(F.log2(F.col("until") - F.col("first"))).cast("int"))
    low = F.expr("CAST(CEIL(first / POWER(2, level)) AS BIGINT)")
    high = F.expr("CAST(FLOOR(until / POWER(2, level)) AS BIGINT)")
    blocks = (spans.withColumn("level", F.explode(levels)).withColumns({"low": low, "high": high}).filter("low < high")
              .withColumn("block", F.explode(F.expr("array_compact(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL)))")))
              .drop("first", "until", "low", "high"))
    inside = ["season", "level", "block"]
    best = blocks.withColumn("place", place().over(Window.partitionBy(*inside).orderBy(*order))).filter(F.col("place") <= keep)
    around = calendar.withColumn("level", F.explode(F.sequence(F.lit(0), F.floor(F.log2("races")).cast("int"))))
    around = around.withColumn("block", F.expr("CAST(FLOOR(idx / POWER(2, level)) AS BIGINT)"))
    found = around.join(best.drop("place"), inside).drop("level", "block")
    return found.withColumn("place", place().over(Window.partitionBy("season", "race_id").orderBy(*order))).filter(F.col("place") <= keep)


def championship_leader_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver with the most points after each race of a season."""
    scores, calendar = race_scores(results, races), season_calendar(races)
    held = calendar.join(scores.select("season", "race_id").distinct(), ["season", "race_id"], "left_semi")
    spans = standing_spans(scores, calendar).filter("points IS NOT NULL")
    best = best_standings(spans, held, F.rank, [F.desc("points")], 1)
    return best.select("season.race_year", "race_id", "driver_id", F.col("points").alias("cumulative_points"))


def title_deciding_races(results: DataFrame, races: DataFrame) -> DataFrame:
    """For every season the race after which its leader could no longer be caught.

    That is so once they lead every rival by more than the wins still to be had
    are worth; after the last race more wins settle equal points. Without such a
    race, all but the season is NULL. A driver without rivals has a NULL lead.
    """
    scores, calendar = race_scores(results, races), season_calendar(races)
    held = calendar.join(scores.select("season", "race_id").distinct(), ["season", "race_id"], "left_semi")
    spans = standing_spans(scores, calendar).fillna(0.0, ["points"])
    best = best_standings(spans, held, F.row_number, [F.desc("points"), F.desc("wins"), F.asc("driver_id")], 2)
    standing = F.struct("points", "wins", "driver_id")
    pairs = best.groupBy("season", "race_id", "round", "idx", "races_left").agg(
        F.max(F.when(F.col("place") == 1, standing)).alias("leader"), F.max(F.when(F.col("place") == 2, standing)).alias("rival"))
    lead = F.col("leader.points") - F.col("rival.points")
    level = (F.col("races_left") == 0) & (lead == 0) & (F.col("leader.wins") > F.col("rival.wins"))
    decided = F.col("rival").isNull() | (lead > WIN * F.col("races_left")) | level
    first = F.min(F.when(decided, F.struct("idx", "race_id", "round", F.col("leader.driver_id").alias("driver_id"),
                                           lead.alias("lead_points"), "races_left"))).alias("first")
    return pairs.groupBy("season").agg(first).select(
        "season.race_year", *[f"first.{c}" for c in ("race_id", "round", "driver_id", "lead_points", "races_left")])
