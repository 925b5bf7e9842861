import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions.racing import duration_ms, full_name, lap_time_ms, race_timestamp


def test_lap_time_parsing(spark):
    df = spark.createDataFrame(
        [("1:23.456",), ("0:59.001",), ("\\N",), ("",), ("83.456",), (None,), ("1:2.3",)],
        "t string")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [83456, 59001, None, None, None, None, None]


def test_duration_both_forms(spark):
    df = spark.createDataFrame([("23.993",), ("1:02.345",), ("\\N",), ("abc",), (None,)],
                               "d string")
    got = [r[0] for r in df.select(duration_ms("d")).collect()]
    assert got == [23993, 62345, None, None, None]


def test_race_timestamp_utc_and_missing(spark):
    df = spark.createDataFrame(
        [("2024-03-02", "15:00:00"), ("2024-03-02", "\\N"), ("2024-13-45", "10:00:00"),
         (None, "10:00:00")], "d string, t string")
    got = [r[0] for r in df.select(race_timestamp("d", "t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 2, 15, 0, 0)
    assert got[1:] == [None, None, None]


def test_full_name_null_and_empty_forename(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), ("", "Solo"), (None, "X"), ("Jean Paul", "Le Roux")],
                               "f string, s string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()]
    assert got == ["Ana Ruiz", " Solo", None, "Jean Paul Le Roux"]
