import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank, rank_within, running_sum_within


def test_global_rank_matches_sql_rank(spark):
    rnd = random.Random(7)
    data = [(i, float(rnd.randint(0, 40)) if i % 13 else None) for i in range(1500)]
    df = spark.createDataFrame(data, "id long, v double").repartition(5)
    ours = global_rank(df, "v", "r", partitions=6)
    ref = df.withColumn("r2", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert ours.join(ref, ["id", "v"]).filter("r <> r2").count() == 0
    assert ours.count() == 1500


def test_rank_within_a_hot_group(spark):
    # One group holds most rows, as a single nationality might at scale.
    rnd = random.Random(3)
    data = [(i, "hot" if i % 4 else rnd.choice(["a", None]), rnd.randint(0, 99))
            for i in range(2000)]
    df = spark.createDataFrame(data, "id long, g string, d int")
    ours = rank_within(df, ["g"], "d", "r", partitions=7)
    ref = df.withColumn("r2", F.rank().over(
        Window.partitionBy("g").orderBy(F.col("d").desc_nulls_last())))
    assert ours.join(ref.select("id", "r2"), "id").filter("r <> r2").count() == 0


def test_running_sum_within_a_hot_group(spark):
    rnd = random.Random(5)
    data = [(i, "hot" if i % 4 else rnd.choice(["a", None]), rnd.choice([None, 0.5, 2.0, -1.0]))
            for i in range(2000)]
    df = spark.createDataFrame(data, "id long, g string, v double")
    ours = running_sum_within(df, ["g"], ["id"], "v", "s", partitions=7)
    ref = df.withColumn("s", F.sum("v").over(Window.partitionBy("g").orderBy("id")))
    assert ours.exceptAll(ref).isEmpty() and ours.count() == 2000
