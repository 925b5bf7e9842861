"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both avoid materialising one edge per pair of drivers in a race (which grows
with the square of the field size).  PageRank over "finished behind" edges
uses the race order directly: what a driver receives in a race is a suffix
sum over the drivers who finished behind.  Components link drivers
through (race, team) group nodes instead of team-mate pairs.  Every iteration
is checkpointed to the session's checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def finish_order_pagerank(finishes: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank where each race adds weight 1 to edge i -> j when i finished behind j.

    ``finishes`` has one row per (race_id, driver_id) with a non-NULL
    ``position``.  A node spreads its score over its out-edges in proportion
    to their weight; nodes with no out-edge spread theirs uniformly; the
    teleport is uniform.  Iterates until the L1 change is below ``tol``.
    """
    f = finishes.select("race_id", "driver_id", "position")
    by_pos = Window.partitionBy("race_id").orderBy("position")
    # Number of drivers strictly ahead of each finish = its out-weight in that race.
    f = _cut(f.withColumn("ahead", (F.rank().over(by_pos) - 1).cast("long")))
    out_w = f.groupBy("driver_id").agg(F.sum("ahead").alias("w"))
    nodes = _cut(out_w)
    n = nodes.count()
    if n == 0:
        return nodes.select("driver_id", F.lit(0.0).alias("score"))
    scores = _cut(nodes.select("driver_id", "w", F.lit(1.0 / n).alias("score")))
    dangling = scores.filter(F.col("w") == 0).agg(F.sum("score")).collect()[0][0] or 0.0
    behind = (Window.partitionBy("race_id").orderBy(F.col("position").desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    while True:
        share = scores.filter(F.col("w") > 0).select(
            "driver_id", (F.col("score") / F.col("w")).alias("x"))
        inflow = (f.join(share, "driver_id", "left")
                  .withColumn("inflow", F.coalesce(F.sum("x").over(behind), F.lit(0.0)))
                  .groupBy("driver_id").agg(F.sum("inflow").alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = _cut(scores.join(inflow, "driver_id", "left").select(
            "driver_id", "w", "score",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("new")))
        stats = new.agg(F.sum(F.abs(F.col("new") - F.col("score"))).alias("change"),
                        F.sum(F.when(F.col("w") == 0, F.col("new"))).alias("dangling")
                        ).collect()[0]
        change, dangling = stats["change"], stats["dangling"] or 0.0
        scores = new.select("driver_id", "w", F.col("new").alias("score"))
        if change < tol:
            return scores.select("driver_id", "score")


def link_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (columns ``a`` and ``b``, longs): the least id it is connected to.

    Each round an id hangs itself and its parent under the least grandparent
    among its neighbours, and every id then moves up to its grandparent, so even
    a chain of ids needs a number of rounds that grows with the logarithm of its
    length only. Ends when a round changes nothing. Null ends are ignored.
    """
    links = links.filter("a is not null and b is not null")
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    edges = _cut(both.filter("a <> b").distinct())
    lone = links.filter("a = b").select(F.col("a").alias("id"), F.col("a").alias("parent"))
    first = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
    tree = _cut(first.select("id", F.least("id", "b").alias("parent")).union(lone)
                .groupBy("id").agg(F.min("parent").alias("parent")))
    while True:
        up = tree.select(F.col("id").alias("parent"), F.col("parent").alias("top"))
        lifted = _cut(tree.join(up, "parent").select("id", "parent", "top"))
        near = (edges.join(lifted.select(F.col("id").alias("b"), "top"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("top").alias("near")))
        offers = lifted.join(near, "id", "left").select(
            "id", "parent", F.least("top", F.coalesce("near", "top")).alias("offer"))
        new = _cut(offers.select("id", F.col("offer").alias("parent"))
                   .union(offers.select(F.col("parent").alias("id"), F.col("offer").alias("parent")))
                   .groupBy("id").agg(F.min("parent").alias("parent")))
        moved = new.join(lifted.select("id", F.col("parent").alias("old")), "id").filter("parent <> old")
        tree = new
        if moved.isEmpty():
            return tree.select("id", F.col("parent").alias("component_id"))


def group_components(memberships: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    ``memberships`` lists (node, group...) rows; nodes are longs. Every node is
    linked to the least node of each of its groups, which connects the same
    nodes as all pairs would. The component id is its least node.
    """
    m = memberships.select(F.col(node).alias("a"), *group)
    least = m.groupBy(*group).agg(F.min("a").alias("b"))
    labels = link_components(m.join(least, group))
    alone = m.select(F.col("a").alias("id")).distinct().join(labels, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return alone.join(sizes, "component_id", "left").select(
        F.col("id").alias(node), "component_id", F.coalesce("component_size", F.lit(1).cast("long")).alias("component_size"))
