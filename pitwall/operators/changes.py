"""Keyed row changes as pure ``DataFrame -> DataFrame`` functions.

These are the merge, update and delete statements of a transactional table
format, restated over plain DataFrames so they can be stored with the
partition-rewrite step in :mod:`pitwall.operators.storage`.  Keys are compared
with ``=``, so a NULL key never matches (as in SQL MERGE).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a merge source holds one key more than once."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Fail if two source rows share a complete (non-NULL) key."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    dup = (source.filter(not_null).groupBy(*keys).count()
           .filter(F.col("count") > 1).limit(1).collect())
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"{what} holds key {shown} {dup[0]['count']} times")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole, add the rest, keep other target rows.

    Rows of ``source`` with a NULL key part never match and are always added.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_columns(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    columns: Sequence[str],
) -> DataFrame:
    """MERGE with column lists: on a match set only ``update``; else ``insert``.

    ``update`` and ``insert`` map target columns to expressions over the
    source columns, which are visible under the prefix ``s.``; ``update`` may
    also read the current value as ``t.<column>``.  Columns missing from
    ``insert`` are NULL on inserted rows.  Presence flags, not ``coalesce``,
    decide matches, so a source NULL can overwrite a value.
    """
    s = source.select(*[F.col(c).alias(c) for c in source.columns],
                      F.lit(True).alias("__in_source")).alias("s")
    if target is None:
        return s.select(*[insert.get(c, F.lit(None)).alias(c) for c in columns])
    t = target.select(*[F.col(c) for c in columns], F.lit(True).alias("__in_target")).alias("t")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t.__in_target").isNotNull() & F.col("s.__in_source").isNotNull()
    only_source = F.col("t.__in_target").isNull()
    out = []
    for c in columns:
        current = F.col(f"t.{c}")
        new_on_match = update.get(c, current)
        new_on_insert = insert.get(c, F.lit(None))
        out.append(F.when(matched, new_on_match)
                   .when(only_source, new_on_insert)
                   .otherwise(current).alias(c))
    return joined.select(*out)


def insert_missing(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key is absent from the target; change nothing else."""
    if target is None:
        return source
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_where(target: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: new values are computed from the old row.

    A row where ``cond`` is NULL is left as it is.
    """
    hit = F.coalesce(cond, F.lit(False))
    return target.select(*[
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType)
         if c in assignments else F.col(c)).alias(c)
        for c in target.columns])


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """DELETE ... WHERE: rows where ``cond`` is true go; NULL keeps the row."""
    return target.filter(~F.coalesce(cond, F.lit(False)))
