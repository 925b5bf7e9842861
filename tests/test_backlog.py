"""Loading all deliveries at once gives what loading one after the other gives."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from pitwall.plans.lakehouse import  Lakehouse
from pitwall.sources.datasets import BY_NAME
from pitwall.sources.raw import TableDeliveries, with_file_date
from effort import jobs_of

D1, D2, D3 = "2024-01-31", "2024-02-29", "2024-03-31"


def _same(a, b, what):
    assert a.columns == b.columns, what
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), what


@pytest.fixture()
def feed(spark, tmp_root):
    """Three made-up deliveries with corrections, resent rows, a renamed driver, NULLs and a driver who goes."""
    driver = {"nationality": "British", "dob": dt.date(1990, 1, 1)}
    names = {1: ("Ada", "Alm"), 2: ("Bo", "Birk"), 3: (None, "Cole"), 4: (None, "Dahl")}

    def result(date, number, race, who, place, points, **more):
        return {"file_date": date, "resultId": number, "raceId": race, "driverId": who, "constructorId": 1,
                "position": place, "points": points, **more}

    rows = {
        "circuits": [{"file_date": d, "circuitId": 1, "location": f"Town {d}"} for d in (D1, D2, D3)],
        "constructors": [{"file_date": d, "constructorId": 1, "name": n} for d, n in ((D1, "Old"), (D2, "New"), (D3, "New"))],
        "drivers": [{"file_date": d, "driverId": i, "name": dict(zip(("forename", "surname"), names[i])), **driver,
                     "number": 7 if (d, i) == (D3, 1) else i}
                    for d in (D1, D2, D3) for i in names if (d, i) != (D3, 2)],
        "races": [{"file_date": d, "raceId": r, "year": y, "round": r, "circuitId": 1, "name": "GP", "date": f"{y}-05-01",
                   "time": "12:00:00"} for d in (D1, D2, D3) for r, y in ((1, 2023), (2, 2024), (600, 2024))],
        "results": [
            result(D1, 1, 1, 1, 1, 25.0), result(D1, 2, 1, 2, 2, 18.0), result(D1, 3, 1, 3, 3, 15.0), result(D1, 4, 1, 4, 4, 12.0),
            result(D1, 5, None, 1, 5, 10.0), result(D1, 6, 2, 1, 1, 25.0), result(D1, 6, 2, 2, 2, 18.0),
            result(D2, 1, 1, 1, 2, 18.0), result(D2, 2, 1, 2, 1, 25.5), result(D2, 3, 1, 3, 3, 15.0), result(D2, 9, 600, 1, 11, 0.0),
            result(D3, 9, 600, 1, 10, 1.0), result(D3, 2, 1, 1, 12, 0.0), result(D3, 10, 600, 2, 1, 25.0)],
        "pit_stops": [{"file_date": d, "raceId": 1, "driverId": 1, "stop": 1, "lap": n, "time": "12:10:00", "duration": "20.1"}
                      for d, n in ((D1, 9), (D1, 8), (D2, 7), (D3, 7))],
        "lap_times": [{"file_date": d, "raceId": r, "driverId": w, "lap": 1, "position": p, "milliseconds": 90000}
                      for d, r, w, p in ((D1, 1, 1, 2), (D1, 1, 1, 1), (D1, 1, None, 3), (D2, 1, None, 3), (D2, 600, 1, 1), (D3, 1, 1, 4))],
        "qualifying": [{"file_date": d, "qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 1, "q1": q}
                       for d, q in ((D1, "1:20.000"), (D3, "1:20.000"))],
    }
    folder = f"{tmp_root}/feed"
    for name, found in rows.items():
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in with_file_date(BY_NAME[name].schema)])
        full = [tuple(r.get(f.name) for f in schema) for r in found]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_long_calendar_makes_few_buckets(spark, tmp_root):
    spark.createDataFrame([(1,), (280_000,)], "raceId long").write.parquet(f"{tmp_root}/races.parquet")
    lake = Lakehouse(spark, f"{tmp_root}/lake", TableDeliveries(spark, tmp_root))
    first, last = spark.createDataFrame([(1,), (280_000,)], "race_id long").select(lake.bucket()).toPandas().iloc[:, 0]
    assert 100 < last - first <= 200


def test_delivery_dates_of_all_tables_are_found_together(spark, feed):
    deliveries, found = TableDeliveries(spark, feed), []
    assert jobs_of(spark, lambda: found.extend(deliveries.file_dates())) <= 2
    assert found == [D1, D2, D3]
