"""Splits a measure into two crossed sets of effects by regularised least squares.

The measure of a row is modelled as ``m + a + b``, with one ``a`` per value of a
first column and one ``b`` per value of a second. The equations are solved
where the rows are: the ``a`` follow directly from the ``b``, and what is left
is solved by conjugate gradients, each step of which is two aggregations. Only
a few numbers per step reach the session.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def crossed_effects(rows: DataFrame, first: str, second: str, value: str, tolerance: float = 1e-8,
                    most_steps: int = 500) -> tuple[DataFrame, DataFrame, float]:
    """(effects of ``first``, effects of ``second``, m), the tables with the columns key, entries and effect.

    They minimise the sum of squared errors plus the sum of all squared effects,
    ``m`` aside. ``tolerance`` bounds the length of the gradient that remains. Rows
    without a value are left out; NULL counts as a key of its own. Without rows the
    tables are empty. An error is raised if ``most_steps`` don't suffice.
    """
    known = rows.filter(F.col(value).isNotNull()).select(
        F.struct(first).alias("a"), F.struct(second).alias("b"), F.col(value).cast("double").alias("y"))
    # One row per pair that occurs; a and its effect follow from the pairs of one a.
    of_a = Window.partitionBy("a")
    pairs = known.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum"))
    pairs = pairs.withColumns({"total": F.sum("n").over(of_a), "mean": F.sum("sum").over(of_a) / (F.sum("n").over(of_a) + 1)})
    pairs = pairs.checkpoint()

    share = F.col("n") / (F.col("total") + 1)
    target = F.sum(F.col("sum") - F.col("n") * F.col("mean"))
    state = pairs.groupBy("b").agg(
        F.sum("n").alias("entries"), target.alias("rest"), (F.sum(F.col("n") * (1 - share)) + 1).alias("scale"))
    state = state.select("b", "entries", "scale", F.lit(0.0).alias("x"), "rest", (F.col("rest") / F.col("scale")).alias("way"))
    rest, scale = pairs.agg(target, F.sum(share)).collect()[0]
    if rest is None:
        nothing = state.select(F.col(f"b.{second}").alias("key"), "entries", F.col("x").alias("effect"))
        return pairs.select(F.col(f"a.{first}").alias("key"), F.col("n").alias("entries"), F.col("sum").alias("effect")), nothing, 0.0

    m, way = 0.0, rest / scale
    for _ in range(most_steps):
        slope = F.lit(way) + F.col("way")
        along = pairs.join(state.select("b", "way"), "b").withColumn("v", slope)
        along = along.withColumn("error", F.col("n") * (F.col("v") - F.sum(F.col("n") * F.col("v")).over(of_a) / (F.col("total") + 1)))
        moved = along.groupBy("b").agg(F.sum("error").alias("error"))
        # The aggregates of a step need one pass over the second set of effects.
        state = state.join(moved, "b").withColumn("turn", F.col("error") + F.col("way")).checkpoint()
        s = state.agg(
            F.sum("error").alias("error"), F.sum(F.col("way") * F.col("turn")).alias("bend"), F.sum(F.col("rest") ** 2).alias("length"),
            F.sum(F.col("rest") ** 2 / F.col("scale")).alias("now"), F.sum(F.col("rest") * F.col("turn") / F.col("scale")).alias("mixed"),
            F.sum(F.col("turn") ** 2 / F.col("scale")).alias("turned")).collect()[0]
        if math.sqrt(s["length"] + rest**2) <= tolerance:
            break
        now, turn = s["now"] + rest**2 / scale, s["error"]
        step = now / (s["bend"] + way * turn)
        then = now - 2 * step * (s["mixed"] + rest * turn / scale) + step**2 * (s["turned"] + turn**2 / scale)
        keep = max(then, 0.0) / now
        left = F.col("rest") - step * F.col("turn")
        state = state.select("b", "entries", "scale", (F.col("x") + step * F.col("way")).alias("x"), left.alias("rest"),
                             (left / F.col("scale") + keep * F.col("way")).alias("way"))
        m, rest = m + step * way, rest - step * turn
        way = rest / scale + keep * way
    else:
        raise ArithmeticError(f"no solution within {tolerance} after {most_steps} steps")

    fitted = pairs.join(state.select("b", "x"), "b").groupBy("a").agg(
        F.sum("n").alias("entries"), F.sum(F.col("sum") - F.col("n") * (m + F.col("x"))).alias("rest"))
    return (fitted.select(F.col(f"a.{first}").alias("key"), "entries", (F.col("rest") / (F.col("entries") + 1)).alias("effect")),
            state.select(F.col(f"b.{second}").alias("key"), "entries", F.col("x").alias("effect")), m)
