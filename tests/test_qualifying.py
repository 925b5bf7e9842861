from pitwall.plans.analysis import teammate_qualifying_duels
from effort import plan_of


def test_duels_parse_every_entry_once(spark):
    entries = spark.createDataFrame(
        [(1, 7, 10, "1:20.000", "1:19.500"), (1, 7, 11, "1:19.500", "\\N"), (1, 7, 12, "\\N", None), (1, 8, 13, "1:18.000", None),
         (2, 7, 10, "1:21.000", None), (2, 7, 11, "1:20.999\n", "1:22.000"), (1, None, 14, "1:18.000", None), (1, None, 15, "1:18.000", None)],
        "race_id long, constructor_id long, driver_id long, q1 string, q2 string").selectExpr("*", "cast(null AS string) AS q3")
    races = spark.createDataFrame([(1, 2024), (2, 2024)], "race_id long, race_year int")
    duels = teammate_qualifying_duels(entries, races)
    assert plan_of(duels).count("ExistingRDD") == 2
    assert [tuple(r) for r in duels.collect()] == [(2024, 7, 10, 11, 0, 1, 1)]
