"""Learned reports with Spark ML: top-ten chance, lap-time forecast, driver styles.

Features are built with DataFrame windows and only look backwards in time:
career form is a prefix sum over earlier seasons (one row per driver and
season, so the window stays small) plus a prefix sum over earlier races of
the same season.  Models train on seasons up to ``last_train_year`` and score
the seasons after it; fitted models are saved under a folder the caller names.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.racing import exact_median
from pitwall.operators.storage import write_text
from pitwall.plans.analysis import qualifying_best


def _prior_form(rows: DataFrame, entity: str, prefix: str) -> DataFrame:
    """Starts, top-ten finishes and points of ``entity`` before each race.

    ``rows`` has race_id, race_year, round, ``entity``, label and points.
    """
    per_race = rows.groupBy("race_year", "round", "race_id", entity).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("top"),
        F.sum("points").alias("pts"))
    season = per_race.groupBy(entity, "race_year").agg(
        F.sum("n").alias("sn"), F.sum("top").alias("stop"), F.sum("pts").alias("spts"))
    earlier_seasons = Window.partitionBy(entity).orderBy("race_year").rowsBetween(
        Window.unboundedPreceding, -1)
    season = season.select(entity, "race_year",
                           *[F.coalesce(F.sum(c).over(earlier_seasons), F.lit(0)).alias(f"p_{c}")
                             for c in ("sn", "stop", "spts")])
    earlier_races = (Window.partitionBy(entity, "race_year").orderBy("round", "race_id")
                     .rowsBetween(Window.unboundedPreceding, -1))
    cur = per_race.select("race_id", entity, "race_year",
                          *[F.coalesce(F.sum(c).over(earlier_races), F.lit(0)).alias(f"c_{c}")
                            for c in ("n", "top", "pts")])
    j = cur.join(season, [entity, "race_year"], "left").fillna(0)
    starts = F.col("c_n") + F.col("p_sn")
    return j.select("race_id", entity,
                    starts.cast("double").alias(f"{prefix}_starts"),
                    (F.when(starts > 0, (F.col("c_top") + F.col("p_stop")) / starts)
                     .otherwise(F.lit(0.0))).alias(f"{prefix}_top_rate"),
                    (F.when(starts > 0, (F.col("c_pts") + F.col("p_spts")) / starts)
                     .otherwise(F.lit(0.0))).alias(f"{prefix}_points_rate"))


def finish_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result with features known before the race and its label."""
    r = (results.join(races.select("race_id", "race_year", "round"), "race_id")
         .withColumn("label", F.coalesce((F.col("position") <= 10).cast("double"), F.lit(0.0)))
         .withColumn("points", F.coalesce(F.col("points").cast("double"), F.lit(0.0))))
    last_slot = F.max("grid").over(Window.partitionBy("race_id")) + 1
    r = r.withColumn("grid_slot", F.when(F.col("grid") > 0, F.col("grid")).otherwise(last_slot)
                     .cast("double"))
    q = qualifying_best(qualifying)
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    q = (q.withColumn("q_gap", (F.col("best_ms") - pole) / pole)
         .groupBy("race_id", "driver_id")
         .agg(F.min("position").cast("double").alias("q_pos"), F.min("q_gap").alias("q_gap")))
    r = r.join(q, ["race_id", "driver_id"], "left")
    driver = _prior_form(r.filter(F.col("driver_id").isNotNull()), "driver_id", "drv")
    team = _prior_form(r.filter(F.col("constructor_id").isNotNull()), "constructor_id", "team")
    out = (r.join(driver, ["race_id", "driver_id"], "left")
           .join(team, ["race_id", "constructor_id"], "left"))
    return out.select(
        "result_id", "race_id", "race_year", "label", "grid_slot",
        F.coalesce("q_pos", "grid_slot").alias("q_pos"),
        F.coalesce("q_gap", F.lit(0.05)).alias("q_gap"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in (
            "drv_starts", "drv_top_rate", "drv_points_rate",
            "team_starts", "team_top_rate", "team_points_rate")])


# Starting slot, qualifying place and the driver's and team's earlier top-ten rates;
# the other prepared features added noise on held-out seasons.
FINISH_FEATURES = ["grid_slot", "q_pos", "drv_top_rate", "team_top_rate"]


def written(df: DataFrame, path: str) -> DataFrame:
    """Store rows that a model reads several times, so that they are computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def points_finish_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                        model_dir: str, last_train_year: int = 2023) -> tuple[DataFrame, dict]:
    """Train on seasons up to ``last_train_year``; score later results.

    Returns per-result probabilities and the ROC areas of the model and of the
    grid baseline (-grid, pit-lane starts last) on the scored seasons.
    """
    data = written(finish_features(results, races, qualifying), f"{model_dir}/finish_features")
    train = data.filter(F.col("race_year") <= last_train_year)
    test = data.filter(F.col("race_year") > last_train_year)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FINISH_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01)])
    model = pipe.fit(train)
    model.write().overwrite().save(f"{model_dir}/points_finish_model")
    # The stored model scores: a fitted one holds on to the session through its training summary.
    model = PipelineModel.load(f"{model_dir}/points_finish_model")
    scored = model.transform(test).withColumn(
        "probability", vector_to_array(F.col("probability")).getItem(1))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                              metricName="areaUnderROC")
    # The ROC area needs both outcomes among the scored results.
    classes = test.select("label").distinct().count()
    if classes == 2:
        auc = evaluator.evaluate(scored.withColumn("score", F.col("probability")))
        base = evaluator.evaluate(test.withColumn("score", -F.col("grid_slot")))
    else:
        auc = base = None
    metrics = {"auc": auc, "baseline_auc": base}
    write_text(results.sparkSession, f"{model_dir}/points_finish_model_metrics.json",
               json.dumps(metrics))
    return scored.select("result_id", "race_id", "probability"), metrics


def car_laps(lap_times: DataFrame, races: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row per timed lap with what the car's earlier laps of the race tell."""
    # The calendar is tiny next to the laps, which so move only once, for their windows.
    laps = (lap_times.filter(F.col("milliseconds").isNotNull())
            .select("race_id", "driver_id", "lap", "milliseconds")
            .join(F.broadcast(races.select("race_id", "race_year", "circuit_id")), "race_id"))
    car = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prior = car.rowsBetween(Window.unboundedPreceding, -1)
    laps = (laps.withColumn("prev_ms", F.lag("milliseconds").over(car))
            .withColumn("prev2_ms", F.lag("milliseconds", 2).over(car))
            .withColumn("prior_mean", F.avg("milliseconds").over(prior))
            .withColumn("prior_min", F.min("milliseconds").over(prior)))
    pits = pit_stops.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("pit_laps"))
    stopped = F.array_contains("pit_laps", F.col("lap") - 1)
    return (laps.join(pits, ["race_id", "driver_id"], "left")
            .withColumn("pit_prev", F.when(stopped, 1.0).otherwise(0.0)).drop("pit_laps"))


def lap_features(laps: DataFrame) -> DataFrame:
    """Features of :func:`car_laps` rows, with the circuit's pace in earlier seasons."""
    # Circuit pace: mean of each earlier season's median. Gathered by season first, each
    # task holds the lap times of a few seasons instead of a part of all.
    seasons = laps.select("circuit_id", "race_year", "milliseconds").repartition("circuit_id", "race_year")
    season_median = seasons.groupBy("circuit_id", "race_year").agg(
        exact_median("milliseconds").alias("season_median"))
    earlier = Window.partitionBy("circuit_id").orderBy("race_year").rowsBetween(
        Window.unboundedPreceding, -1)
    circuit = season_median.select("circuit_id", "race_year",
                                   F.avg("season_median").over(earlier).alias("circuit_prior")).checkpoint()
    laps = laps.join(F.broadcast(circuit), ["circuit_id", "race_year"], "left")
    fallback = F.coalesce("prior_mean", "circuit_prior", F.lit(90000.0))
    return laps.select(
        "race_id", "driver_id", "lap", "race_year", "circuit_id",
        F.col("milliseconds").cast("double").alias("label"),
        F.col("lap").cast("double").alias("lap_no"),
        F.coalesce(F.col("prev_ms").cast("double"), fallback).alias("prev_ms"),
        F.coalesce(F.col("prev2_ms").cast("double"), fallback).alias("prev2_ms"),
        fallback.cast("double").alias("prior_mean"),
        F.coalesce(F.col("prior_min").cast("double"), fallback).alias("prior_min"),
        F.coalesce("circuit_prior", fallback).cast("double").alias("circuit_prior"), "pit_prev")


LAP_FEATURES = ["lap_no", "prev_ms", "prev2_ms", "prior_mean", "prior_min", "circuit_prior",
                "pit_prev"]


def lap_time_model(lap_times: DataFrame, races: DataFrame, pit_stops: DataFrame,
                   model_dir: str, last_train_year: int = 2023) -> tuple[DataFrame, dict]:
    """Forecast lap times of later seasons; report RMSE beside the circuit-median baseline."""
    data = lap_features(written(car_laps(lap_times, races, pit_stops), f"{model_dir}/car_laps"))
    train = data.filter(F.col("race_year") <= last_train_year)
    test = data.filter(F.col("race_year") > last_train_year)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=LAP_FEATURES, outputCol="features"),
        # The normal equations need one pass over the laps.
        LinearRegression(labelCol="label", featuresCol="features", solver="normal",
                         regParam=0.001)])
    model = pipe.fit(train)
    model.write().overwrite().save(f"{model_dir}/lap_time_model")
    # The stored model scores: a fitted one holds on to the session through its training summary.
    model = PipelineModel.load(f"{model_dir}/lap_time_model")
    pred = model.transform(test)
    # Baseline: the circuit's median lap over the training seasons, else the overall median.
    # Equal lap times are counted first, so that both medians come from far fewer rows.
    counts = train.groupBy("circuit_id", "label").count().checkpoint()
    median = F.percentile("label", F.lit(0.5), F.col("count"))
    circuit_median = counts.groupBy("circuit_id").agg(median.alias("base"))
    overall = counts.agg(median).collect()[0][0]
    baseline = test.join(circuit_median, "circuit_id", "left").withColumn(
        "base", F.coalesce("base", F.lit(overall)))
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction",
                               metricName="rmse")
    metrics = {"rmse": rmse.evaluate(pred),
               "baseline_rmse": rmse.setPredictionCol("base").evaluate(baseline)}
    write_text(lap_times.sparkSession, f"{model_dir}/lap_time_model_metrics.json",
               json.dumps(metrics))
    return pred.select("race_id", "driver_id", "lap",
                       F.col("prediction").alias("predicted_ms")), metrics


def driver_profiles(results: DataFrame, lap_times: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Career profile per driver: pace, consistency, overtaking, reliability, qualifying."""
    laps = lap_times.filter(F.col("milliseconds").isNotNull())
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("race_best"))
    car = (laps.groupBy("race_id", "driver_id").agg(
        F.min("milliseconds").alias("car_best"), F.stddev("milliseconds").alias("car_sd"),
        F.avg("milliseconds").alias("car_mean")).join(best, "race_id"))
    pace = car.groupBy("driver_id").agg(
        F.avg((F.col("car_best") - F.col("race_best")) / F.col("race_best")).alias("pace_gap"),
        F.avg(F.col("car_sd") / F.col("car_mean")).alias("inconsistency"))
    res = results.filter(F.col("driver_id").isNotNull())
    racecraft = res.groupBy("driver_id").agg(
        F.avg(F.when((F.col("grid") > 0) & F.col("position").isNotNull(),
                     F.col("grid") - F.col("position"))).alias("places_gained"),
        F.avg(F.col("position").isNull().cast("double")).alias("not_classified_share"),
        F.count(F.lit(1)).alias("starts"))
    quali = qualifying.groupBy("driver_id").agg(F.avg("position").alias("quali_position"))
    prof = racecraft.join(pace, "driver_id", "left").join(quali, "driver_id", "left")
    return prof.fillna(0.0)


PROFILE_FEATURES = ["pace_gap", "inconsistency", "places_gained", "not_classified_share",
                    "quali_position"]


def driver_style_clusters(results: DataFrame, lap_times: DataFrame, qualifying: DataFrame,
                          k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of standardised career profiles."""
    prof = driver_profiles(results, lap_times, qualifying)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(prof)
    return model.transform(prof).select("driver_id", "cluster", "starts", *PROFILE_FEATURES)
