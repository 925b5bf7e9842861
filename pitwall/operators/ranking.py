"""Ranks over a whole table without funnelling every row into one task.

``RANK() OVER (ORDER BY key)`` with no ``PARTITION BY`` makes Spark move all
rows to a single partition.  Here the rows are range-partitioned on the key
instead (equal keys always land in the same partition), each partition ranks
its own rows, and a per-partition offset — the number of rows in all earlier
partitions — is added.  Only one count per partition is gathered, which is
bounded by the partition count, not by the data.  The session must name a
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, key: str, name: str, descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = RANK() over all rows by ``key`` (ties share, then a gap).

    NULL keys sort last in both directions' natural SQL order: last when
    descending, first when ascending.
    """
    order: Column = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_first()
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Written once to the checkpoint folder, so the rows and the partition
    # counts come from the same range split (a recomputation could sample
    # different range bounds).
    parted = (df.repartitionByRange(n, order).withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = parted.withColumn(
        "__local_rank", F.rank().over(Window.partitionBy("__pid").orderBy(order)))
    sizes = parted.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset"))
    # One row per partition: small by construction, so it is broadcast.
    ranked = local.join(F.broadcast(offsets), "__pid")
    out = ranked.withColumn(name, (F.col("__offset") + F.col("__local_rank")).cast("int"))
    return out.drop("__pid", "__local_rank", "__offset")


def rank_within(df: DataFrame, group: list[str], key: str, name: str,
                descending: bool = True, partitions: int | None = None) -> DataFrame:
    """RANK() OVER (PARTITION BY group ORDER BY key), safe for very large groups.

    Rows are range-partitioned on (group, key), so one hot group is spread
    over several tasks instead of sitting in one; each task ranks locally and
    adds the number of rows of the same group held by earlier partitions.
    """
    order_key = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_first()
    order = [F.col(g).asc_nulls_first() for g in group] + [order_key]
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parted = (df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = parted.withColumn(
        "__local_rank", F.rank().over(Window.partitionBy("__pid", *group).orderBy(order_key)))
    sizes = parted.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__n"))
    # Group-by-partition counts: at most (partitions + groups) rows, since the
    # range split keeps each group in a contiguous run of partitions.
    offsets = sizes.select(
        "__pid", *group,
        (F.sum("__n").over(Window.partitionBy(*group).orderBy("__pid")) - F.col("__n"))
        .alias("__offset"))
    cond = [local["__pid"] == offsets["__pid"]] + [local[g].eqNullSafe(offsets[g]) for g in group]
    ranked = local.join(offsets, cond).select(
        local["*"], (offsets["__offset"] + local["__local_rank"]).cast("int").alias(name))
    return ranked.drop("__pid", "__local_rank")


def running_sum_within(df: DataFrame, group: list[str], order: list[str], value: str,
                       name: str, partitions: int | None = None) -> DataFrame:
    """SUM(value) OVER (PARTITION BY group ORDER BY order), safe for very large groups.

    ``order`` must tell a group's rows apart.  A group is cut into ranges of
    its order; each task adds up its own range and then the totals of the
    group's earlier ranges.  As in SQL, the sum is NULL until the first value.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    parted = (df.repartitionByRange(n, *keys).withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))
    here = Window.partitionBy("__pid", *group).orderBy(*keys[len(group):]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = parted.withColumn("__local", F.sum(value).over(here))
    # At most (partitions + groups) rows, as every group is one run of partitions.
    totals = parted.groupBy("__pid", *group).agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.sum("__total").over(before))
    cond = [local["__pid"] == offsets["__pid"]] + [local[g].eqNullSafe(offsets[g]) for g in group]
    summed = F.coalesce(local["__local"] + offsets["__offset"], local["__local"], offsets["__offset"])
    return local.join(offsets, cond).select(*[local[c] for c in df.columns], summed.alias(name))


def over_earlier(df: DataFrame, group: list[str], order: list[str], recent: dict | None = None, last: int = 1,
                 totals: dict | None = None, partitions: int | None = None) -> DataFrame:
    """Add aggregates over the rows before each row of its group, safe for very large groups.

    ``recent`` and ``totals`` map new names to (aggregate function, column).
    Those of ``recent`` cover the ``last`` rows before a row, those of ``totals``
    all of them; the functions in ``totals`` are ``F.sum``, ``F.min`` or ``F.max``.
    Without a value to aggregate the result is NULL. ``order`` must tell a
    group's rows apart; NULL comes first, and is a group of its own.

    A group is cut into ranges of its order. Each range gets copies of the last
    rows, and the totals, of the group's ranges before it.
    """
    recent, totals = recent or {}, totals or {}
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    parted = (df.withColumn("__g", F.struct(*group)).repartitionByRange(n, *keys)
              .withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True))
    # One row per range, to number those that hold rows without gaps.
    ranges = parted.select("__pid").distinct().withColumn(
        "__part", F.row_number().over(Window.orderBy("__pid")))
    rows = parted.join(F.broadcast(ranges), "__pid").drop("__pid").withColumn("__own", F.lit(True))

    added = {name: fn(F.when(F.col("__own"), F.col(column))) for name, (fn, column) in totals.items()}
    held = rows.groupBy("__g", "__part").agg(F.count(F.lit(1)).alias("__rows"), *[c.alias(k) for k, c in added.items()])
    cut = held.groupBy("__g").agg(F.count(F.lit(1)).alias("__ranges")).filter("__ranges > 1").select("__g")
    # Only groups that span ranges: at most one of them begins in each range.
    held = held.join(cut, "__g", "left_semi").checkpoint(eager=True)
    before = Window.partitionBy("__g").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("__g", "__part", *[fn(name).over(before).alias(f"__{name}") for name, (fn, _) in totals.items()])

    if recent:
        backwards = Window.partitionBy("__g", "__part").orderBy(*[F.col(c).desc_nulls_last() for c in order])
        tail = (rows.join(held.select("__g", "__part"), ["__g", "__part"], "left_semi")
                .withColumn("__n", F.row_number().over(backwards)).filter(F.col("__n") <= last).drop("__n"))
        passed = tail.withColumns({"__part": F.explode(F.sequence(F.col("__part") + 1, F.col("__part") + last)),
                                   "__own": F.lit(False)})
        rows = rows.unionByName(passed.join(held.select("__g", "__part"), ["__g", "__part"], "left_semi"))
    here = Window.partitionBy("__g", "__part").orderBy(*keys[len(group):])
    rows = rows.withColumns({
        **{name: fn(column).over(here.rowsBetween(-last, -1)) for name, (fn, column) in recent.items()},
        **{name: c.over(here.rowsBetween(Window.unboundedPreceding, -1)) for name, c in added.items()}})
    joined = rows.filter("__own").join(offsets, ["__g", "__part"], "left")
    both = {F.sum: lambda a, b: F.coalesce(a + b, a, b), F.min: F.least, F.max: F.greatest}
    return joined.select(*df.columns, *recent, *[
        both[fn](F.col(name), F.col(f"__{name}")).alias(name) for name, (fn, _) in totals.items()])
