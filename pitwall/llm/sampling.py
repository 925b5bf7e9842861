"""Reproducible choices by hashing row ids, so the same rows are chosen on every run and every cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fraction_of(*keys: Column) -> Column:
    """A number from 0 to 1, fixed by the keys and spread evenly."""
    return F.pmod(F.xxhash64(*keys), F.lit(_STEPS)) / F.lit(float(_STEPS))


def balanced_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label (all of a smaller label), chosen by a hash of ``key``.

    The labels themselves must be few: their counts are gathered on the driver.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    keep = F.lit(False)
    for value, count in sorted(counts.items()):
        keep = keep | ((F.col(label) == F.lit(value)) & (fraction_of(F.col(key)) < F.lit(per_label / count)))
    return rows.filter(keep)
