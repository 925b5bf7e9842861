"""Exact top-k search by integer inner product: a k-nearest-neighbour join over Voronoi groups.

A few vectors serve as pivots; queries and data belong to the nearest one. From
short summaries of the data groups (the distances of their innermost members)
follows a score that every query's k-th best result reaches at least. A data
row then goes only to those groups of queries whose members it could score that
much with, judged by its product with the group's pivot and the group's radius.
Each group finds its results by itself. Groups are cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.vectors import RESULT, best, matrix, ranked, usable_vectors

#: Room for rounding in the bounds, which are computed in floating point.
_SLACK = 1e-9
#: Queries that a group holds on average.
_GROUP = 1024
_ROWS = 512


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's pivot and its distance to it."""
    squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1)
    group = squares.argmin(1)
    return group, np.sqrt(((vectors - pivots[group]) ** 2).sum(1))


def _exact(query: int, vector, scores, ids, vectors, k: int) -> list[tuple]:
    """The best of a block. Products below 2**53 are exact as doubles; larger ones are added up as Python integers."""
    reach = np.linalg.norm(vector) * np.sqrt((vectors**2).sum(1).max())
    if reach < 2**52:
        return [(q, i, int(s)) for q, i, s in best(query, vector, scores, ids, vectors, k)]
    whole = [(-sum(int(a) * int(b) for a, b in zip(vector, v, strict=True)), int(i)) for i, v in zip(ids, vectors, strict=True) if i != query]
    return [(query, i, -s) for s, i in sorted(whole)[:k]]


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: float = 1024.0,
    pivots: int = 64,
    block: int = 8192,
) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` highest integer inner products for each row for which ``is_query`` holds.

    Components x count as floor(``scale`` * x). ``is_query`` is a condition on
    the column ``id``, the row's key. Candidates are all rows but those with the
    query's own key; all of them come back if there are fewer than ``k``. Rows
    with a null key, a null or empty vector or null or non-finite components
    take no part, and only vectors of equal width are compared. Ties go to the
    smaller key. Repeated query rows count once. Scores must fit a long.
    """
    usable = usable_vectors(vectors, key, vector, zero=True)
    rows = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(scale)).cast("double")))
    widths = [r.width for r in rows.select("width").distinct().orderBy("width").collect()]
    found = [_join(rows.filter(F.col("width") == w), is_query, k, pivots, block) for w in widths]
    if not found:
        return ranked(rows.sparkSession.createDataFrame([], RESULT.replace("double", "long")), k)
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return ranked(result, k)


def _join(rows: DataFrame, is_query: Column, k: int, pivots: int, block: int) -> DataFrame:
    """The join for vectors of one width."""
    chosen = rows.dropDuplicates(["vector"]).orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    centres = np.array([r.vector for r in chosen])

    def innermost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [np.zeros(0)] * len(centres)
        for batch in batches:
            group, distance = _nearest(matrix(batch["vector"]), centres)
            for g in np.unique(group):
                kept[g] = np.sort(np.append(kept[g], distance[group == g]))[: k + 1]
        pairs = [(g, float(d)) for g, own in enumerate(kept) for d in own]
        yield pd.DataFrame(pairs, columns=["pivot", "distance"])

    # One more than k, as a query may itself be among the innermost.
    summary = (
        rows.select("vector").mapInPandas(innermost, "pivot int, distance double").groupBy("pivot")
        .agg(F.slice(F.array_sort(F.collect_list("distance")), 1, k + 1).alias("distances")).collect()
    )
    owner = np.array([r.pivot for r in summary for _ in r.distances], int)
    inner = np.array([d for r in summary for d in r.distances], float)

    asked = rows.filter(is_query).dropDuplicates(["id"]).select("id", "vector")
    queries = asked.count()
    # Every group of queries gets data of its own, so there are no more groups than the queries fill.
    own = centres[: -(-queries // _GROUP) or 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = matrix(batch["vector"]) if len(batch) else np.zeros((0, centres.shape[1]))
            group, distance = _nearest(points, own)
            norm = np.linalg.norm(points, axis=1)
            reach = (points @ centres.T)[:, owner] - norm[:, None] * inner
            least = np.partition(reach, -(k + 1), axis=1)[:, -(k + 1)] if len(inner) > k else np.full(len(points), -np.inf)
            yield batch.assign(pivot=group, distance=distance, least=least)

    asked = asked.mapInPandas(place, "id long, vector array<double>, pivot int, distance double, least double")
    asked = asked.withColumn("part", F.pmod(F.hash("id"), F.lit(-(-queries // block) or 1)))
    groups = asked.groupBy("pivot", "part").agg(F.max("distance"), F.min("least")).orderBy("pivot", "part").collect()
    pivot, part, radius, least = (np.array([g[c] for g in groups]) for c in range(4))
    across = -(-rows.count() // block) or 1

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole) if groups else 0, _ROWS):
                batch = whole.iloc[start : start + _ROWS]
                points = matrix(batch["vector"])
                norm = np.linalg.norm(points, axis=1)[:, None]
                most = points @ centres[pivot].T + norm * radius
                row, group = np.nonzero(most + _SLACK * (1 + np.abs(most)) >= least)
                yield batch.iloc[row].assign(pivot=pivot[group], part=part[group])

    data = rows.select("id", "vector").mapInPandas(replicate, "id long, vector array<double>, pivot int, part int")
    data = data.withColumn("block", F.pmod(F.hash("id"), F.lit(across)))
    asked = asked.select("id", "vector", "pivot", "part", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("block"))

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            ids, points = data["id"].to_numpy(), matrix(data["vector"])
            for query, vector in zip(queries["id"], matrix(queries["vector"]), strict=True):
                found += _exact(query, vector, points @ vector, ids, points, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    cell = ["pivot", "part", "block"]
    return asked.groupBy(*cell).cogroup(data.groupBy(*cell)).applyInPandas(search, RESULT.replace("double", "long"))
