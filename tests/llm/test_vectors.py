import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.neighbours import nearest_neighbours, search_block
from pitwall.llm.topk import top_products

SCHEMA = "vec_id long, embedding array<float>, query_id int"


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(1)
    centres = random.standard_normal((6, 16))
    vectors = (centres[random.integers(0, 6, 900)] + 0.4 * random.standard_normal((900, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]  # a vector that many rows share
    return vectors


def _table(spark, points):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [9.0] * 3]
    return spark.createDataFrame(rows + [(2000 + 20 * i, v, 0) for i, v in enumerate(odd)] + [(None, [1.0] * 16, 0)], SCHEMA)


def _results(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize(("block", "group"), [(8192, 1024), (150, 5)])
def test_exact_products_equal_comparing_all(spark, points, block, group, monkeypatch):
    monkeypatch.setattr("pitwall.llm.topk._GROUP", group)
    got = _results(top_products(_table(spark, points), F.col("id") % 25 == 0, k=7, pivots=12, block=block))
    whole = np.vstack([np.floor(1024 * points.astype(float)), np.zeros(16)]).astype(int)
    ids = np.append(np.arange(len(points)), 2040)
    for query in [*range(0, 900, 25)]:
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        assert got[query] == [(ids[i], scores[i]) for i in order]
    assert set(got) == set(range(0, 900, 25))


@pytest.mark.parametrize("block", [8192, 300])
def test_neighbours_recall_and_exact_scores(spark, points, block):
    got = _results(nearest_neighbours(_table(spark, points), F.col("id") % 20 == 0, k=10, block=block))
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for query, found in got.items():
        scores = (points.astype(float) * points[query].astype(float)).sum(1)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        hits += len({i for i, _ in found} & set(order))
        assert len(found) == 10 and query not in dict(found)
        assert all(abs(score - scores[i]) < 1e-12 for i, score in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 10 * len(got)


def test_clustered_vectors_are_mostly_left_out():
    random = np.random.default_rng(3)
    vectors = random.standard_normal((40, 32))[random.integers(0, 40, 4000)] + 0.3 * random.standard_normal((4000, 32))
    ids, asked = np.arange(4000), np.arange(0, 4000, 100)
    longest = np.linalg.norm(vectors, axis=1).max()
    found, compared = search_block(asked, vectors[asked], ids, vectors, longest, 10, 0.92)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    nearest = {(q, i) for q, row in zip(asked, np.argsort(-scores, 1)[:, :10]) for i in row}
    assert len(nearest & {(q, i) for q, i, _ in found}) >= 0.9 * len(nearest)
    assert compared < 0.3 * len(asked) * len(vectors)


def test_many_queries_are_searched_about_as_fast_as_their_products_are_sorted():
    random = np.random.default_rng(4)
    vectors, ids = random.standard_normal((8192, 64)), np.arange(8192)
    asked = np.arange(0, 8192, 20)
    begun = time.perf_counter()
    for query in asked:
        np.argsort(vectors @ vectors[query])
    sorted_all = time.perf_counter() - begun
    search_block(asked, vectors[asked], ids, vectors, np.linalg.norm(vectors, axis=1).max(), 20, 0.92)
    assert time.perf_counter() - begun - sorted_all < 6 * sorted_all


def test_few_and_no_vectors(spark):
    for search in (top_products, nearest_neighbours):
        assert search(spark.createDataFrame([], SCHEMA), F.col("id") % 20 == 0).collect() == []
        few = spark.createDataFrame([(0, [1.0, 0.5], 0), (1, [0.5, 0.5], 0), (0, [1.0, 0.5], 0), (7, [1.0, 0.0], 0)], SCHEMA)
        assert [(r.query_id, r.rank, r.vec_id) for r in search(few, F.col("id") % 20 == 0).orderBy("rank").collect()] == [(0, 1, 7), (0, 2, 1)]
