"""Season and all-time reports over the presentation tables.

Dominance reports read calculated_race_results, where every row is one top-ten
finish scored as eleven minus position: ``total_races`` counts those finishes,
``total_points`` sums the score and ``avg_points`` is the score per finish.
Ranks are SQL ``RANK()``: ties share a rank and leave a gap.  Ranks over all
rows are taken after aggregation and computed range-partitioned
(:func:`pitwall.operators.ranking.global_rank`), so no single task holds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank, rank_within

# Periods the dominance reports cover: (label, first season, last season).
PERIODS = (("all", None, None), ("2001-2010", 2001, 2010), ("2011-2020", 2011, 2020))
DRIVER_MIN_FINISHES = 50
TEAM_MIN_FINISHES = 100


def _measures() -> list:
    return [F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points")]


def dominance(scored: DataFrame, entity: str, min_finishes: int, periods=PERIODS) -> DataFrame:
    """Per period and entity: finishes, score total and average, above a threshold.

    The season filter of a period applies before the threshold.  All periods
    are computed in one pass: each row is tagged with the periods it belongs
    to, then aggregated once by (period, entity).
    """
    tags = []
    for label, first, last in periods:
        cond = F.lit(True) if first is None else F.col("race_year").between(first, last)
        tags.append(F.when(cond, F.lit(label)))
    tagged = scored.select(entity, "calculated_points",
                           F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull()))
                           .alias("period"))
    agg = tagged.groupBy("period", entity).agg(*_measures())
    return agg.filter(F.col("total_races") >= min_finishes).select(
        "period", entity, "total_races", "total_points", "avg_points")


def ranked(scored: DataFrame, entity: str, min_finishes: int, rank_name: str) -> DataFrame:
    """All-time dominance with an overall rank by average score, after the threshold."""
    agg = (scored.groupBy(entity).agg(*_measures())
           .filter(F.col("total_races") >= min_finishes))
    return global_rank(agg, "avg_points", rank_name)


def seasons(scored: DataFrame, entity: str, rank_name: str) -> DataFrame:
    """Per season and entity, ranked by average score across all seasons at once."""
    agg = scored.groupBy("race_year", entity).agg(*_measures())
    return global_rank(agg, "avg_points", rank_name)


def trend(scored: DataFrame, entity: str, min_finishes: int, top: int) -> DataFrame:
    """Season-by-season measures of the entities ranked ``top`` or better all-time.

    The leaders' averages reach the ``top``-th highest one (ties there are
    kept), and the seasons are restricted to them with a semi join; a NULL name
    never matches.
    """
    career = (scored.groupBy(entity).agg(*_measures())
              .filter(F.col("total_races") >= min_finishes))
    last = (career.orderBy(F.desc("avg_points")).limit(top)
            .agg(F.min("avg_points")).collect()[0][0])
    leaders = career.filter(F.col("avg_points") >= F.lit(last).cast("double")).select(entity)
    yearly = scored.groupBy("race_year", entity).agg(*_measures())
    return yearly.join(leaders, entity, "left_semi").select(
        "race_year", entity, "total_races", "total_points", "avg_points")


def driver_season_points(race_results: DataFrame) -> DataFrame:
    """Per season and driver name: points, distinct races and rank by points."""
    agg = (race_results.groupBy("race_year", "driver_name")
           .agg(F.sum("points").cast("double").alias("total_points"),
                F.count_distinct("race_id").alias("number_of_races")))
    return rank_within(agg, ["race_year"], "total_points", "rank")


def compare_seasons(driver_standings: DataFrame, season_a: int, season_b: int) -> DataFrame:
    """Two seasons of driver standings side by side (full outer join on name and nationality)."""
    a = driver_standings.filter(F.col("race_year") == season_a).select(
        F.col("driver_name").alias("a_name"), F.col("driver_nationality").alias("a_nat"),
        F.col("total_points").alias("points_a"), F.col("rank").alias("rank_a"))
    b = driver_standings.filter(F.col("race_year") == season_b).select(
        F.col("driver_name").alias("b_name"), F.col("driver_nationality").alias("b_nat"),
        F.col("total_points").alias("points_b"), F.col("rank").alias("rank_b"))
    cond = (F.col("a_name") == F.col("b_name")) & (F.col("a_nat") == F.col("b_nat"))
    j = a.join(b, cond, "full_outer")
    in_a = F.col("rank_a").isNotNull()
    return j.select(F.when(in_a, F.col("a_name")).otherwise(F.col("b_name")).alias("driver_name"),
                    F.when(in_a, F.col("a_nat")).otherwise(F.col("b_nat"))
                    .alias("driver_nationality"),
                    "points_a", "rank_a", "points_b", "rank_b")
