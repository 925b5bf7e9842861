"""Race analytics over the processed tables (pure DataFrame functions).

Every function takes processed tables as DataFrames and returns the report.
Per-car windows are partitioned by (race_id, driver_id), per-race windows by
race_id: both are bounded by the size of one race, whatever the total volume,
so a driver who enters every race never puts all of their rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.racing import duration_ms, exact_median, lap_time_ms
from pitwall.operators.effects import crossed_effects
from pitwall.operators.graph import finish_order_pagerank, group_components
from pitwall.operators.ranking import rank_within, running_sum_within


def timed_laps(lap_times: DataFrame) -> DataFrame:
    return lap_times.filter(F.col("milliseconds").isNotNull())


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every lap that equals its race's least lap time."""
    laps = timed_laps(lap_times).select("race_id", "driver_id", "lap", "milliseconds", "time")
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    least = laps.join(best.withColumnRenamed("race_id", "race"),
                      F.col("race_id").eqNullSafe(F.col("race")) & (laps["milliseconds"] == best["milliseconds"]))
    return least.select("race_id", "driver_id", "lap", laps["milliseconds"], "time")


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """All-time fastest lap per circuit with every holder of that time.

    A circuit's laps are never gathered in one place: the least time is
    found per race (partial aggregation), then per circuit from those per-race
    minima, and only laps of the record-holding races are matched back.
    """
    laps = timed_laps(lap_times).select("race_id", "driver_id", "lap", "milliseconds")
    cal = races.select("race_id", "circuit_id", "race_year")
    race_best = (laps.groupBy("race_id").agg(F.min("milliseconds").alias("race_best"))
                 .join(cal, "race_id"))
    # One row per race: the circuit window is small however many laps there are.
    # Races with no circuit id form one group of their own, as in GROUP BY.
    record_races = (race_best
                    .withColumn("record", F.min("race_best").over(
                        Window.partitionBy("circuit_id")))
                    .filter(F.col("race_best") == F.col("record"))
                    .select("race_id", "circuit_id", "race_year", "record"))
    return (laps.join(record_races, "race_id")
            .filter(F.col("milliseconds") == F.col("record"))
            .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds"))


def elapsed_times(lap_times: DataFrame) -> DataFrame:
    """Laps with ``elapsed_ms``, the car's race time at their end: NULL from the first lap that is missing or untimed."""
    so_far = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timed = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    known = F.count(timed).over(so_far) == F.col("lap")
    return lap_times.select("race_id", "driver_id", "lap", "position",
                            F.when(known, F.sum(timed).over(so_far)).alias("elapsed_ms"))


def race_gap_chart(lap_times: DataFrame) -> DataFrame:
    """Every car's elapsed time after each lap, its gap to the leader and to the car ahead.

    Cars whose elapsed time isn't known play no part in other cars' gaps.
    """
    laps = elapsed_times(lap_times.filter(F.col("lap") >= 1))
    lap = Window.partitionBy("race_id", "lap")
    ahead = F.lag("elapsed_ms").over(lap.orderBy(F.asc_nulls_last("elapsed_ms"), "driver_id"))
    return laps.select("race_id", "driver_id", "lap", "elapsed_ms",
                       (F.col("elapsed_ms") - F.min("elapsed_ms").over(lap)).alias("leader_gap_ms"),
                       (F.col("elapsed_ms") - ahead).alias("ahead_gap_ms"))


# The car ahead answers an undercut if it stops within so many laps.
UNDERCUT_LAPS = 5


def undercut_outcomes(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Pit stops made one to five laps before the car directly ahead made its own, and what came of them.

    Gaps to that rival are taken at the end of the lap before the stop and of the lap after
    the rival's stop; ``gained`` tells whether the car was ahead by then. Each is NULL
    where a lap it needs is missing.
    """
    laps = elapsed_times(lap_times)
    stops = pit_stops.select("race_id", "driver_id", "lap").distinct()

    def at(car: str, lap: F.Column, when: str) -> tuple[DataFrame, F.Column]:
        """Laps to look up a car's position and time in, and the condition that finds its lap."""
        seen = laps.select(F.col("race_id").alias("r"), F.col("driver_id").alias("d"), F.col("lap").alias("l"),
                           F.col("position").alias(f"{car}_place_{when}"), F.col("elapsed_ms").alias(f"{car}_ms_{when}"))
        return seen, (F.col("race_id") == seen["r"]) & (F.col(f"{car}_id") == seen["d"]) & (lap == seen["l"])

    stopped = stops.join(*at("driver", F.col("lap") - 1, "before")).drop("r", "d", "l")
    ahead = laps.select(F.col("race_id").alias("r"), F.col("driver_id").alias("rival_id"), F.col("lap").alias("l"),
                        "position", F.col("elapsed_ms").alias("rival_ms_before"))
    tried = stopped.join(ahead, (F.col("race_id") == ahead["r"]) & (F.col("lap") - 1 == ahead["l"])
                         & (F.col("driver_place_before") - 1 == ahead["position"])).drop("r", "l", "position")
    answers = stops.select(F.col("race_id").alias("r"), F.col("driver_id").alias("d"), F.col("lap").alias("rival_lap"))
    key = ["race_id", "driver_id", "rival_id", "lap", "driver_ms_before", "rival_ms_before"]
    undercuts = (tried.join(answers, (F.col("race_id") == answers["r"]) & (F.col("rival_id") == answers["d"])
                            & F.col("rival_lap").between(F.col("lap"), F.col("lap") + UNDERCUT_LAPS))
                 .groupBy(*key).agg(F.min("rival_lap").alias("rival_lap")).filter("rival_lap > lap"))
    for car in ("driver", "rival"):
        undercuts = undercuts.join(*at(car, F.col("rival_lap") + 1, "after"), "left").drop("r", "d", "l")
    return undercuts.select(
        "race_id", "driver_id", "rival_id", "lap", "rival_lap",
        (F.col("driver_ms_before") - F.col("rival_ms_before")).alias("gap_before_ms"),
        (F.col("driver_ms_after") - F.col("rival_ms_after")).alias("gap_after_ms"),
        (F.col("driver_place_after") < F.col("rival_place_after")).alias("gained"))


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Per car: timed laps, best, mean and exact median lap time."""
    return (timed_laps(lap_times).groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("timed_laps"),
                 F.min("milliseconds").alias("best_ms"),
                 F.avg("milliseconds").alias("mean_ms"),
                 exact_median("milliseconds").cast("double").alias("median_ms")))


def car_team(results: DataFrame) -> DataFrame:
    """The team of each car: constructor of the lowest result_id per race and driver."""
    return (results.groupBy("race_id", "driver_id")
            .agg(F.min(F.struct("result_id", "constructor_id")).alias("__r"))
            .select("race_id", "driver_id", F.col("__r.constructor_id").alias("constructor_id")))


def pit_stop_summary(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and team: stops and their total, mean and longest parsed duration."""
    stops = pit_stops.select("race_id", "driver_id",
                             duration_ms("duration").alias("duration_ms"))
    return (stops.join(car_team(results), ["race_id", "driver_id"])
            .groupBy("race_id", "constructor_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum("duration_ms").cast("long").alias("total_ms"),
                 F.avg("duration_ms").alias("mean_ms"),
                 F.max("duration_ms").cast("long").alias("longest_ms")))


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Per car: first and last recorded position, places gained, position changes."""
    laps = lap_times.filter(F.col("position").isNotNull()).select(
        "race_id", "driver_id", "lap", "position")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    flagged = laps.withColumn(
        "__changed", (F.lag("position").over(w) != F.col("position")).cast("int"))
    agg = flagged.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_counted"),
        F.min_by("position", "lap").alias("start_position"),
        F.max_by("position", "lap").alias("final_position"),
        F.coalesce(F.sum("__changed"), F.lit(0)).cast("long").alias("position_changes"))
    return agg.select("race_id", "driver_id", "laps_counted", "start_position",
                      "final_position",
                      (F.col("start_position") - F.col("final_position")).alias("places_gained"),
                      "position_changes")


def qualifying_best(qualifying: DataFrame) -> DataFrame:
    """Best parsed session time of each qualifying entry (NULL if none parses)."""
    return qualifying.withColumn(
        "best_ms", F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3")))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Each entry's best time and its gap to the race's pole time."""
    q = qualifying_best(qualifying)
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return q.select("qualifying_id", "race_id", "driver_id", "best_ms",
                    (F.col("best_ms") - pole).cast("int").alias("gap_ms"))


def driver_car_effects(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """How much of the gap to the fastest qualifying time, in percent, is the driver's and how much the car's.

    A car is a team in a season. Negative effects are faster than average; both sets
    of effects sum to 0.
    """
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    timed = qualifying_best(qualifying).withColumn("pole_ms", pole).filter("best_ms IS NOT NULL AND pole_ms <> 0")
    seasons = races.filter("race_year IS NOT NULL").select("race_id", "race_year").distinct()
    gaps = timed.join(seasons, "race_id").select(
        "driver_id", F.struct("constructor_id", "race_year").alias("car"),
        (100.0 * (F.col("best_ms") - F.col("pole_ms")) / F.col("pole_ms")).alias("gap"))
    drivers, cars, _ = crossed_effects(gaps, "driver_id", "car", "gap", tolerance=1e-7)
    return drivers.select(
        F.lit("driver").alias("kind"), F.col("key").alias("entity_id"), F.lit(None).cast("int").alias("race_year"), "entries", "effect",
    ).unionByName(cars.select(
        F.lit("car").alias("kind"), F.col("key.constructor_id").alias("entity_id"), "key.race_year", "entries", "effect"))


def teammate_qualifying_duels(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Head-to-head qualifying record of team-mates per season.

    Pairs are formed only inside one race and one team. Its few cars are gathered in
    one row, so that each entry is read and its times are parsed only once.
    """
    entries = qualifying_best(qualifying).join(races.select("race_id", "race_year"), "race_id")
    teams = (entries.filter(F.col("constructor_id").isNotNull()).groupBy("race_id", "constructor_id")
             .agg(F.collect_list(F.struct("race_year", "driver_id", "best_ms")).alias("cars")))
    pairs = (teams.select("constructor_id", "cars", F.explode("cars").alias("a"))
             .select("constructor_id", "a", F.explode("cars").alias("b"))
             .filter("a.driver_id < b.driver_id AND a.best_ms IS NOT NULL AND b.best_ms IS NOT NULL")
             .select("a.race_year", "constructor_id", F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b"),
                     F.col("a.best_ms").alias("a_ms"), F.col("b.best_ms").alias("b_ms")))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count_if(F.col("a_ms") < F.col("b_ms")).alias("a_faster"),
        F.count_if(F.col("a_ms") > F.col("b_ms")).alias("b_faster"),
        F.count_if(F.col("a_ms") == F.col("b_ms")).alias("level"))


def points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running championship points per driver through each season."""
    per_race = (results.filter(F.col("driver_id").isNotNull())
                .join(races.select("race_id", "race_year", "round"), "race_id")
                .groupBy("race_year", "round", "race_id", "driver_id")
                .agg(F.sum("points").cast("double").alias("race_points")))
    return running_sum_within(per_race, ["race_year", "driver_id"], ["round", "race_id"],
                              "race_points", "cumulative_points")


def stint_lengths(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Stints between pit stops: first lap, last lap and length."""
    max_lap = lap_times.groupBy("race_id", "driver_id").agg(F.max("lap").alias("max_lap"))
    pit_laps = (pit_stops.select("race_id", "driver_id", "lap").distinct()
                .join(max_lap, ["race_id", "driver_id"])
                .filter(F.col("lap") < F.col("max_lap"))
                .select("race_id", "driver_id", F.col("lap").alias("last_lap")))
    ends = pit_laps.unionByName(max_lap.select("race_id", "driver_id",
                                                F.col("max_lap").alias("last_lap")))
    w = Window.partitionBy("race_id", "driver_id").orderBy("last_lap")
    stints = ends.select(
        "race_id", "driver_id", "last_lap",
        F.row_number().over(w).cast("int").alias("stint"),
        F.coalesce(F.lag("last_lap").over(w) + 1, F.lit(1)).alias("first_lap"))
    return stints.select("race_id", "driver_id", "stint", "first_lap", "last_lap",
                         (F.col("last_lap") - F.col("first_lap") + 1).alias("laps"))


def results_per_race(results: DataFrame) -> DataFrame:
    return (results.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_rows"))
            .orderBy(F.desc("race_id")))


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    return (results.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_set("result_id")).alias("result_ids"))
            .filter(F.col("copies") > 1))


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results lacking a race, circuit, driver or team row, with what is missing."""
    r = results.select("result_id", "race_id", "driver_id", "constructor_id")
    ra = races.select("race_id", "circuit_id", F.lit(True).alias("__race"))
    ci = circuits.select("circuit_id", F.lit(True).alias("__circuit"))
    dr = drivers.select("driver_id", F.lit(True).alias("__driver"))
    co = constructors.select(F.col("constructors_id").alias("constructor_id"),
                             F.lit(True).alias("__team"))
    j = (r.join(ra, "race_id", "left").join(ci, "circuit_id", "left")
         .join(dr, "driver_id", "left").join(co, "constructor_id", "left"))
    missing = F.concat_ws(",",
                          F.when(F.col("__race").isNull(), F.lit("race")),
                          F.when(F.col("__circuit").isNull(), F.lit("circuit")),
                          F.when(F.col("__driver").isNull(), F.lit("driver")),
                          F.when(F.col("__team").isNull(), F.lit("constructor")))
    return (j.select("result_id", "race_id", "driver_id", "constructor_id",
                     missing.alias("missing"))
            .filter(F.col("missing") != ""))


def lap_count_mismatch(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Cars whose classified lap count disagrees with their timed laps."""
    timed = lap_times.groupBy("race_id", "driver_id").agg(
        F.count_distinct("lap").alias("timed_laps"), F.max("lap").alias("max_lap"))
    lap_races = lap_times.select("race_id").distinct()
    res = (results.filter(F.col("laps").isNotNull())
           .join(lap_races, "race_id", "left_semi")
           .groupBy("race_id", "driver_id").agg(F.max("laps").alias("result_laps")))
    j = res.join(timed, ["race_id", "driver_id"], "left").select(
        "race_id", "driver_id", "result_laps",
        F.coalesce("timed_laps", F.lit(0)).alias("timed_laps"), "max_lap")
    return j.filter((F.col("timed_laps") != F.col("result_laps"))
                    | (F.col("max_lap") != F.col("timed_laps")))


def drivers_without_results(drivers: DataFrame, results: DataFrame) -> DataFrame:
    return drivers.join(results.select("driver_id"), "driver_id", "left_anti").select(
        "driver_id", "name")


def constructors_with_results(constructors: DataFrame, results: DataFrame) -> DataFrame:
    ids = results.select(F.col("constructor_id").alias("constructors_id"))
    return constructors.join(ids, "constructors_id", "left_semi").select(
        "constructors_id", "name")


def circuit_race_counts(circuits: DataFrame, races: DataFrame) -> DataFrame:
    counts = races.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("races"))
    return circuits.select("circuit_id", "name").join(counts, "circuit_id", "left").select(
        "circuit_id", "name", F.coalesce("races", F.lit(0)).cast("long").alias("races"))


def season_team_points_matrix(races: DataFrame, constructors: DataFrame,
                              results: DataFrame, seasons: list[int]) -> DataFrame:
    """Complete season x team grid of points, zero where there are none.

    ``seasons`` is the list of distinct seasons of ``races`` (one value per
    season, so it stays small); each team row is expanded over it.
    """
    grid = constructors.select(
        "constructors_id",
        F.explode(F.array(*[F.lit(y).cast("int") for y in seasons])).alias("race_year"))
    pts = (results.join(races.select("race_id", "race_year"), "race_id")
           .groupBy(F.col("race_year").alias("p_year"),
                    F.col("constructor_id").alias("p_team"))
           .agg(F.sum("points").cast("double").alias("points")))
    # Races without a year form one more season.
    cond = grid["race_year"].eqNullSafe(pts["p_year"]) & (grid["constructors_id"] == pts["p_team"])
    return grid.join(pts, cond, "left").select(
        "race_year", "constructors_id", F.coalesce("points", F.lit(0.0)).alias("points"))


def youngest_driver_by_nationality(drivers: DataFrame) -> DataFrame:
    d = drivers.select("driver_id", "nationality", "name", "dob")
    return rank_within(d, ["nationality"], "dob", "age_rank", descending=True).select(
        "driver_id", "nationality", "name", "dob", "age_rank")


def driver_name_parts(drivers: DataFrame) -> DataFrame:
    parts = F.split(F.col("name"), " ")
    return drivers.select("driver_id", "name", F.get(parts, 0).alias("first_part"),
                          F.get(parts, 1).alias("second_part"))


def driver_nationality_counts(drivers: DataFrame, threshold: int = 100) -> DataFrame:
    return (drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("drivers"))
            .withColumn("over_100", F.col("drivers") > threshold))


def winning_margins(results: DataFrame) -> DataFrame:
    """Gap between winner and runner-up where both are unique and timed."""
    p1, p2 = F.col("position") == 1, F.col("position") == 2
    agg = results.groupBy("race_id").agg(
        F.count_if(p1).alias("__n1"), F.count_if(p2).alias("__n2"),
        F.max(F.when(p1, F.col("driver_id"))).alias("winner_driver_id"),
        F.max(F.when(p2, F.col("driver_id"))).alias("second_driver_id"),
        F.max(F.when(p1, F.col("milliseconds"))).alias("__m1"),
        F.max(F.when(p2, F.col("milliseconds"))).alias("__m2"))
    ok = ((F.col("__n1") == 1) & (F.col("__n2") == 1)
          & F.col("__m1").isNotNull() & F.col("__m2").isNotNull())
    return agg.filter(ok).select("race_id", "winner_driver_id", "second_driver_id",
                                 (F.col("__m2") - F.col("__m1")).cast("long").alias("margin_ms"))


def grid_vs_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    r = (results.filter(F.col("position").isNotNull() & (F.col("grid") > 0)
                        & F.col("driver_id").isNotNull())
         .join(races.select("race_id", "race_year"), "race_id")
         .withColumn("gain", F.col("grid") - F.col("position")))
    return r.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("classified_starts"),
        F.avg("gain").alias("mean_gain"),
        F.max("gain").alias("best_gain"))


def neutralised_laps(lap_times: DataFrame, factor: float = 1.2) -> DataFrame:
    """Laps whose median time exceeds ``factor`` times the race's median lap."""
    laps = timed_laps(lap_times)
    race = laps.groupBy("race_id").agg(
        exact_median("milliseconds").cast("double").alias("race_median_ms"))
    per_lap = laps.groupBy("race_id", "lap").agg(
        F.count(F.lit(1)).alias("drivers"),
        exact_median("milliseconds").cast("double").alias("lap_median_ms"))
    return (per_lap.join(race, "race_id")
            .filter(F.col("lap_median_ms") > F.lit(factor) * F.col("race_median_ms"))
            .select("race_id", "lap", "drivers", "lap_median_ms", "race_median_ms"))


def driver_career_stats(results: DataFrame, races: DataFrame, drivers: DataFrame,
                        qualifying: DataFrame) -> DataFrame:
    r = results.join(races.select("race_id", "race_year"), "race_id")
    pos = F.col("position")
    career = r.groupBy("driver_id").agg(
        F.count_distinct("race_id").alias("starts"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.count_if(pos.isNull()).alias("not_classified"),
        F.sum("points").cast("double").alias("points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"))
    poles = (qualifying.filter(F.col("position") == 1).groupBy("driver_id")
             .agg(F.count_distinct("race_id").alias("poles")))
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return (career.join(poles, "driver_id", "left").join(names, "driver_id", "left")
            .select("driver_id", "driver_name", "starts", "wins", "podiums",
                    F.coalesce("poles", F.lit(0)).cast("long").alias("poles"),
                    "not_classified", "points", "first_year", "last_year"))


def constructor_reliability(results: DataFrame, races: DataFrame,
                            constructors: DataFrame) -> DataFrame:
    r = results.join(races.select("race_id", "race_year"), "race_id")
    agg = r.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position").isNull()).alias("not_classified"))
    names = constructors.select(F.col("constructors_id").alias("constructor_id"),
                                F.col("name").alias("team"))
    return agg.join(names, "constructor_id", "left").select(
        "race_year", "constructor_id", "team", "entries", "not_classified",
        (F.col("not_classified") / F.col("entries")).alias("not_classified_share"))


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per season (fixed memory per season)."""
    r = (results.filter(F.col("driver_id").isNotNull())
         .join(races.select("race_id", "race_year"), "race_id"))
    return r.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers_estimate"))


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentile lap time per circuit (bounded sketches)."""
    laps = timed_laps(lap_times).join(races.select("race_id", "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy)
    agg = laps.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("__q"))
    return agg.select("circuit_id", "laps",
                      F.col("__q")[0].cast("double").alias("p50_ms"),
                      F.col("__q")[1].cast("double").alias("p90_ms"),
                      F.col("__q")[2].cast("double").alias("p99_ms"))


def classified_finishes(results: DataFrame) -> DataFrame:
    """One classified finish per race and driver: the lowest result_id's row."""
    r = results.filter(F.col("position").isNotNull() & F.col("driver_id").isNotNull())
    return (r.groupBy("race_id", "driver_id")
            .agg(F.min(F.struct("result_id", "position")).alias("__r"))
            .select("race_id", "driver_id", F.col("__r.position").alias("position")))


def driver_pagerank(results: DataFrame) -> DataFrame:
    """PageRank of drivers over who finished ahead of whom."""
    return finish_order_pagerank(classified_finishes(results))


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected components of drivers linked by sharing a team in a race."""
    rows = results.filter(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
    return group_components(rows, "driver_id", ["race_id", "constructor_id"])
