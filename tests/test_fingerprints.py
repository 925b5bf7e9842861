"""Fingerprints of races: copies are brought up to date by the listed races alone."""

from pitwall.operators.fingerprints import fingerprint
from pitwall.plans.ingest import LINEAGE


def test_fingerprint_sees_values_places_and_copies_but_no_order(spark):
    groups = {"a": [(1, None), (2, "x")], "order": [(2, "x"), (1, None)], "value": [(1, None), (2, "y")],
              "place": [(None, "1"), (2, "x")], "copies": [(1, None), (2, "x"), (2, "x")], "nulls": [(None, None)]}
    rows = spark.createDataFrame([(k, *r) for k, rows in groups.items() for r in rows], "k string, n int, s string")
    found = {r.k: r.f for r in rows.groupBy("k").agg(fingerprint(["n", "s"]).alias("f")).collect()}
    assert found["a"] == found["order"]
    assert len(set(found.values())) == len(groups) - 1
