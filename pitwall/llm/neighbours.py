"""Approximate nearest neighbours by inner product, through cells of vectors that lie close together.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance; k-means then finds the cells. A query opens the
cells nearest to it first. Its products with a cell's vectors are taken to spread
normally around its product with their mean, which tells how many neighbours better
than those found each closed cell should hold. Cells are opened until all others
together should hold no more than the share that may be missed. Many queries open
a cell at once, so that their products are one matrix product.

Queries and vectors are cut into blocks, and each pair of blocks is searched by
itself, so memory depends on the block sizes only.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.vectors import RESULT, best, matrix, ranked, usable_vectors

_ROUNDS = 8
# Queries whose products are held at a time.
_BATCH = 256
# Share of a normal distribution beyond so many standard deviations.
_DEVIATIONS = np.linspace(-8, 8, 3201)
_BEYOND = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in _DEVIATIONS])


def _cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in order of their cell, where each cell starts (and the last one ends), and the cells' means."""
    count = math.isqrt(len(points))
    centres = points[np.random.default_rng(5).choice(len(points), count, replace=False)]
    for _ in range(_ROUNDS):
        cell = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        rows = cell.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(cell[rows], prepend=-1))
        sizes = np.diff(starts, append=len(rows))
        centres = np.add.reduceat(points[rows], starts) / sizes[:, None]
    return rows, np.append(starts, len(rows)), centres


def _reached(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a score that at least ``k`` of its scores reach; it is seldom far below the kth best."""
    groups = scores.shape[1] // 8
    if groups > 8 * k:
        scores = scores[:, : 8 * groups].reshape(len(scores), 8, groups).max(1)
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)


def search_block(query_ids, queries, ids, vectors, longest: float, k: int, confidence: float) -> tuple[list[tuple], int]:
    """The ``k`` nearest of one block for each query of another, and how many vectors were compared in full."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    rows, starts, centres = _cells(np.column_stack([vectors, rest]))
    ids, vectors, centres, sizes = ids[rows], vectors[rows], centres[:, :-1], np.diff(starts)
    apart = vectors - np.repeat(centres, sizes, axis=0)
    # How far products spread within a cell: by direction over all cells, and by cell over all directions.
    directions = apart.T @ apart / len(apart)
    wide = np.sqrt(np.add.reduceat((apart**2).sum(1), starts[:-1]) / sizes / max(np.trace(directions), 1e-300))
    found, compared = [], 0
    for begin in range(0, len(queries), _BATCH):
        asked, own = queries[begin : begin + _BATCH], ids == query_ids[begin : begin + _BATCH, None]
        scores, opened = np.full((len(asked), len(ids)), -np.inf), np.zeros((len(asked), len(sizes)), bool)

        def compare(wanted: np.ndarray) -> None:
            for cell in np.flatnonzero((wanted & ~opened).any(0)):
                who, (a, b) = np.flatnonzero(wanted[:, cell] & ~opened[:, cell]), starts[cell : cell + 2]
                scores[who, a:b] = asked[who] @ vectors[a:b].T
            opened[wanted] = True
            scores[own] = -np.inf

        middle = asked @ centres.T
        order = (-middle).argsort(1)
        before = np.cumsum(sizes[order], 1) - sizes[order]
        enough = np.maximum(k + own.sum(1), len(ids) // 10)
        compare(np.take_along_axis(before < enough[:, None], order.argsort(1), 1))
        spread = np.sqrt(np.maximum(((asked @ directions) * asked).sum(1), 0))[:, None] * wide + 1e-12
        # Half of what is expected comes first: better neighbours found there may spare other cells.
        for share in (0.5, 0):
            kth = _reached(scores, k)
            better = np.where(opened, 0, sizes * np.interp((kth[:, None] - middle) / spread, _DEVIATIONS, _BEYOND))
            order = better.argsort(1)
            missed = np.take_along_axis(better, order, 1).cumsum(1)
            most = np.maximum((1 - confidence) * k, share * missed[:, -1:])
            compare(np.take_along_axis(missed > most, order.argsort(1), 1))
        compared += int((opened * sizes).sum())
        # Whatever is below a score that k vectors reach can't be among the best; products may be rounded.
        least = np.maximum(kth - 1e-9 * np.maximum(1, np.abs(kth)), np.finfo(float).min)
        for query, vector, row, floor in zip(query_ids[begin : begin + _BATCH], asked, scores, least, strict=True):
            seen = np.flatnonzero(row >= floor)
            found += best(int(query), vector, row[seen], ids[seen], vectors[seen], k)
    return found, compared


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    confidence: float = 0.92,
    block: int = 8192,
) -> DataFrame:
    """query_id, rank, vec_id and score (inner product) of the ``k`` nearest found for each row for which ``is_query`` holds.

    ``is_query`` is a condition on the column ``id``, the row's key. Candidates
    are all rows but those with the query's own key; all of them come back if
    there are fewer than ``k``. Rows with a null key, a null, empty or zero vector
    or null or non-finite components take no part, and only vectors of equal
    width are compared. Ties go to the smaller key. Repeated query rows count once.
    On average at least the share ``confidence`` of the true neighbours should be found.
    """
    rows = usable_vectors(vectors, key, vector, zero=False)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    size, queries, longest = rows.agg(F.count("id"), F.count_if(is_query), F.max(norm)).first()
    across, down = -(-size // block) or 1, -(-queries // block) or 1
    data = rows.withColumns({"i": F.pmod(F.hash("id"), F.lit(across)), "j": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))})
    asked = rows.filter(is_query).dropDuplicates(["id"]).withColumns(
        {"i": F.explode(F.sequence(F.lit(0), F.lit(across - 1))), "j": F.pmod(F.hash("id"), F.lit(down))}
    )

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            ids, points = data["id"].to_numpy(), matrix(data["vector"])
            found, _ = search_block(queries["id"].to_numpy(), matrix(queries["vector"]), ids, points, longest, k, confidence)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    cell = ["width", "i", "j"]
    return ranked(asked.groupBy(*cell).cogroup(data.groupBy(*cell)).applyInPandas(search, RESULT), k)
