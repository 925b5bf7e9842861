"""Delivery runs: restart after a stop, replay, and the plans Spark chooses."""

import pytest
from pitwall.sources.raw import TableDeliveries


def test_delivery_read_pushes_the_date_filter(spark, tables_dir):
    df = TableDeliveries(spark, tables_dir).read("lap_times", "2024-03-31").select("raceId", "lap")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2024-03-31)]" in plan
    assert "ReadSchema: struct<raceId:bigint,lap:int,file_date:string>" in plan
