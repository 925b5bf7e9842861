"""Loading a feed of results that may hold broken lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.operators.storage import TableStore
from pitwall.sources.lines import parse_lines

RESULT_FIELDS = "resultId BIGINT, raceId BIGINT, driverId BIGINT, position INT"
RESULT_COLUMNS = {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id"}


def load_result_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Store the results of sound lines, and keep broken lines with their text for repair.

    ``lines`` has the columns ``file_date`` and ``line``, one JSON object to a line. Results
    go to ``feed/results`` and broken lines to ``quarantine/result_lines``, both laid out by
    delivery date. Loading a delivery again, for instance after its repair, replaces its rows
    in both. Returns what the two tables hold of these deliveries: one row per line, with
    ``broken_line`` NULL for stored results.
    """
    read = parse_lines(lines, RESULT_FIELDS).withColumnsRenamed(RESULT_COLUMNS)
    dates = sorted(r[0] for r in lines.select("file_date").distinct().collect())
    columns = ["result_id", "race_id", "driver_id", "position"]
    tables = []
    for rows, layer, name in (
        (read.filter("broken_line IS NULL").select(*columns, "file_date"), "feed", "results"),
        (read.filter("broken_line IS NOT NULL").select("broken_line", "file_date"), "quarantine", "result_lines"),
    ):
        store.set_partitions(rows, layer, name, "file_date", dates)
        stored = store.read(layer, name, rows.schema)
        tables.append(stored.filter(stored.file_date.isin(dates)))
    good, broken = tables
    return good.unionByName(broken, allowMissingColumns=True).select("file_date", *columns, "broken_line")
