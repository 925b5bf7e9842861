"""What the vector searches share: which vectors take part, and the best candidates of a block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, key: str, vector: str, zero: bool) -> DataFrame:
    """(id, vector as doubles, width) without rows whose key or vector is null, empty or holds null or non-finite numbers; all zeros only if ``zero``."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & sound)
    return (rows if zero else rows.filter(F.exists("vector", lambda x: x != 0))).withColumn("width", F.size("vector"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def best(query: int, vector: np.ndarray, scores: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """(query, id, inner product) of the ``k`` highest scores but the query's own, ties to smaller ids.

    ``scores`` come from matrix products, which may round equal vectors
    differently; whatever could still be among the best is computed again row by row.
    """
    scores = np.where(ids == query, -np.inf, scores)
    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    near = np.flatnonzero((scores >= least - 1e-9 * max(1.0, abs(least))) & (scores > -np.inf))
    exact = (vectors[near] * vector).sum(1)
    chosen = np.lexsort((ids[near], -exact))[:k]
    return [(query, int(ids[near[i]]), float(exact[i])) for i in chosen]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all blocks for each query: query_id, rank, vec_id, score."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.select("query_id", "rank", "vec_id", "score")
