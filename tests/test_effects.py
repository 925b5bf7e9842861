"""Crossed effects against a direct solution of the same equations."""

import numpy as np

from pitwall.operators.effects import crossed_effects


def _direct(rows):
    firsts, seconds = sorted({a for a, _, _ in rows}), sorted({b for _, b, _ in rows})
    design = np.zeros((len(rows), 1 + len(firsts) + len(seconds)))
    for i, (a, b, _) in enumerate(rows):
        design[i, [0, 1 + firsts.index(a), 1 + len(firsts) + seconds.index(b)]] = 1
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    found = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([y for _, _, y in rows]))
    return dict(zip(firsts, found[1:])), dict(zip(seconds, found[1 + len(firsts):])), found[0]


def test_effects_equal_a_direct_solution(spark):
    """Driver 0 is in a third of all rows, and few drivers change teams."""
    rnd = np.random.default_rng(5)
    rows = [(int(0 if rnd.random() < 0.3 else rnd.integers(1, 40)), 0, 0.0) for _ in range(900)]
    rows = [(a, int((a // 4 + rnd.integers(0, 2)) % 12), float(rnd.normal() + a / 10)) for a, _, _ in rows]
    df = spark.createDataFrame(rows, "a int, b int, y double").union(spark.createDataFrame([(77, 1, None)], "a int, b int, y double"))
    first, second, m = crossed_effects(df, "a", "b", "y")
    want_first, want_second, want_m = _direct(rows)
    for table, want, column in ((first, want_first, 0), (second, want_second, 1)):
        got = {r.key: r for r in table.collect()}
        assert set(got) == set(want) and abs(sum(r.effect for r in got.values())) < 1e-6
        assert all(abs(got[k].effect - e) < 1e-7 and got[k].entries == sum(r[column] == k for r in rows) for k, e in want.items())
    assert abs(m - want_m) < 1e-7


def test_no_rows(spark):
    first, second, _ = crossed_effects(spark.createDataFrame([], "a int, b int, y double"), "a", "b", "y")
    assert first.collect() == [] and second.collect() == []
