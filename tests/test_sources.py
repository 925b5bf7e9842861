import json
import os

from pitwall.plans import ingest
from pitwall.sources.raw import FolderDeliveries, register_raw_tables
from effort import plan_of

# Made-up feed files in the formats a delivery folder holds.
CIRCUITS_CSV = (
    "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
    '1,albert,"Park, Albert",Melbourne,Australia,-37.8,144.9,10,http://x\n'
    '2,nurb,Nürburgring,Nürburg,Germany,50.3,6.9,\\N,http://y'
)
LAPS_CSV_1 = "7,3,1,2,1:31.002,91002\n7,3,2,2,\\N,\n"
LAPS_CSV_2 = "7,4,1,1,1:30.500,90500"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _delivery(root, day="2024-01-31"):
    base = os.path.join(root, day)
    _write(os.path.join(base, "circuits.csv"), CIRCUITS_CSV)
    _write(os.path.join(base, "races.csv"),
           "raceId,year,round,circuitId,name,date,time,url\n"
           "7,2024,1,1,Opening Grand Prix,2024-01-28,14:00:00,u\n"
           "8,2024,2,2,Second,2024-02-11,\\N,u\n")
    _write(os.path.join(base, "constructors.json"),
           json.dumps({"constructorId": 9, "constructorRef": "t", "name": "Team",
                       "nationality": None, "url": "u"}))
    _write(os.path.join(base, "lap_times", "part_1.csv"), LAPS_CSV_1)
    _write(os.path.join(base, "lap_times", "part_2.csv"), LAPS_CSV_2)
    drivers = [{"driverId": 1, "driverRef": "ana", "number": 4, "code": "\\N",
                "name": {"forename": "Ana", "surname": "Løken"}, "dob": "1990-05-01",
                "nationality": "Norwegian", "url": "u"},
               {"driverId": 2, "driverRef": "solo", "number": None, "code": "SOL",
                "name": {"forename": "", "surname": "Solo"}, "dob": None,
                "nationality": None, "url": "u"}]
    _write(os.path.join(base, "drivers.json"), "\n".join(json.dumps(d) for d in drivers))
    stops = [{"raceId": 7, "driverId": 3, "stop": 1, "lap": 12, "time": "14:20:01",
              "duration": 23.993, "milliseconds": 23993},
             {"raceId": 7, "driverId": 4, "stop": 1, "lap": 14, "time": "14:23:11",
              "duration": "1:02.345", "milliseconds": 62345}]
    _write(os.path.join(base, "pit_stops.json"), json.dumps(stops, indent=2))
    quali = [{"qualifyId": 5, "raceId": 7, "driverId": 3, "constructorId": 9, "number": 44,
              "position": 1, "q1": "1:20.100", "q2": "", "q3": "\\N"}]
    _write(os.path.join(base, "qualifying", "split_1.json"), json.dumps(quali, indent=1))
    results = [{"resultId": 1, "raceId": 7, "driverId": 3, "constructorId": 9, "number": 44,
                "grid": 0, "position": "\\N", "positionText": "R", "positionOrder": 20,
                "points": 0, "laps": 3, "time": "\\N", "milliseconds": "\\N", "fastestLap": 2,
                "rank": 5, "fastestLapTime": "1:31.002", "fastestLapSpeed": 207.235,
                "statusId": 5}]
    _write(os.path.join(base, "results.json"), "\n".join(json.dumps(r) for r in results))
    return base


def test_feed_formats_read_with_declared_schemas(spark, tmp_root):
    _delivery(tmp_root)
    feed = FolderDeliveries(spark, tmp_root)
    assert feed.file_dates() == ["2024-01-31"]
    circuits = {r.circuitId: r for r in feed.read("circuits", "2024-01-31").collect()}
    assert circuits[1].name == "Park, Albert" and circuits[2].name == "Nürburgring"
    assert circuits[2].alt is None
    laps = feed.read("lap_times", "2024-01-31").collect()
    assert len(laps) == 3
    assert {r.time for r in laps} == {"1:31.002", "\\N", "1:30.500"}
    stops = {r.driverId: r.duration for r in feed.read("pit_stops", "2024-01-31").collect()}
    assert stops == {3: "23.993", 4: "1:02.345"}
    q = feed.read("qualifying", "2024-01-31").collect()[0]
    assert (q.q2, q.q3) == ("", "\\N")
    res = feed.read("results", "2024-01-31").collect()[0]
    assert res.position is None and res.positionText == "R" and res.fastestLapSpeed == "207.235"
    assert res.grid == 0


def test_drivers_name_flattened(spark, tmp_root):
    _delivery(tmp_root)
    feed = FolderDeliveries(spark, tmp_root)
    import datetime as dt
    out = ingest.prepare("drivers", feed.read("drivers", "2024-01-31"), "2024-01-31", "feed",
                         dt.datetime(2024, 2, 1))
    names = {r.driver_id: (r.name, r.code) for r in out.collect()}
    assert names == {1: ("Ana Løken", "\\N"), 2: (" Solo", "SOL")}


def test_raw_tables_over_all_folders(spark, tmp_root):
    _delivery(tmp_root, "2024-01-31")
    _delivery(tmp_root, "2024-02-29")
    feed = FolderDeliveries(spark, tmp_root)
    names = register_raw_tables(spark, "raw_feed_test", feed, os.path.join(tmp_root, "_db"))
    counts = {(r[0], r[1]) for r in spark.sql(
        "SELECT file_date, count(*) FROM raw_feed_test.lap_times GROUP BY 1").collect()}
    assert counts == {("2024-01-31", 3), ("2024-02-29", 3)}
    assert len(names) == 8
    register_raw_tables(spark, "raw_feed_test", feed, os.path.join(tmp_root, "_db"))
    spark.sql("DROP VIEW raw_feed_test.circuits")
    spark.sql("DROP TABLE raw_feed_test.circuits_files")
    assert os.path.exists(os.path.join(tmp_root, "2024-01-31", "circuits.csv"))


def test_one_row_per_key_keeps_the_least_and_builds_no_aggregate_of_whole_rows(spark):
    rows = spark.createDataFrame([(1, "b", None), (1, "a", 2), (1, "a", None), (None, "c", 1), (None, "c", 1)],
                                 "k int, text string, n int")
    kept = ingest.one_row_per_key(rows, ["k"])
    assert "SortAggregate" not in plan_of(kept)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a", None), (None, "c", 1)]
    assert ingest.one_row_per_key(rows.select("k"), ["k"]).count() == 2
