"""Short fingerprints of groups of rows, to compare copies of a table without their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """What one row adds to the fingerprint of its group."""
    # The hash skips NULLs; without the second half (NULL, 1) would equal (1, NULL).
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


def fingerprint(columns: list[str]) -> Column:
    """Aggregate that depends on a group's rows and how often each occurs, but not on their order.

    NULLs count as values. Sums of row hashes are added up before a shuffle, so large
    groups cost no more than small ones.
    """
    return F.sum(row_hash(columns))


def stale_groups(recorded: DataFrame, keys: list[str], copied_at: int) -> DataFrame:
    """Groups whose rows differ between step ``copied_at`` and the last one recorded.

    ``recorded`` has a row with ``step``, ``row_count`` and ``fingerprint`` for each group
    and each step that may have changed it. Returns the keys with ``rows_then`` and ``rows_now``.
    """
    state = F.struct("step", "row_count", "fingerprint")
    found = recorded.groupBy(*keys).agg(
        F.max(F.when(F.col("step") <= copied_at, state)).alias("then"), F.max(state).alias("now"))
    rows_then = F.coalesce("then.row_count", F.lit(0)).cast("long")
    same = (rows_then == F.col("now.row_count")) & F.col("then.fingerprint").eqNullSafe(F.col("now.fingerprint"))
    return found.filter(~same).select(*keys, rows_then.alias("rows_then"), F.col("now.row_count").alias("rows_now"))
