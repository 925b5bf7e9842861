"""Graph jobs against brute-force versions on small made-up races."""

import random

import numpy as np

from pitwall.operators.graph import finish_order_pagerank, group_components, link_components


def _races(seed=5, races=12, drivers=9):
    rnd = random.Random(seed)
    rows = []
    for r in range(races):
        field = rnd.sample(range(1, drivers + 1), rnd.randint(2, drivers))
        for pos, d in enumerate(field, 1):
            # A shared position now and then: neither car is behind the other.
            rows.append((r, d, pos if rnd.random() > 0.1 else max(1, pos - 1)))
    return rows


def _brute_pagerank(rows, d=0.85, tol=1e-12):
    nodes = sorted({dr for _, dr, _ in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_race = {}
    for r, dr, p in rows:
        by_race.setdefault(r, []).append((dr, p))
    for field in by_race.values():
        for i, pi in field:
            for j, pj in field:
                if pi > pj:
                    w[idx[i], idx[j]] += 1
    s = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    while True:
        new = np.full(n, (1 - d) / n)
        for i in range(n):
            if out[i] > 0:
                new += d * s[i] * w[i] / out[i]
            else:
                new += d * s[i] / n
        if np.abs(new - s).sum() < tol:
            return dict(zip(nodes, new))
        s = new


def test_pagerank_matches_power_iteration(spark):
    rows = _races()
    df = spark.createDataFrame(rows, "race_id long, driver_id long, position int")
    got = {r.driver_id: r.score for r in finish_order_pagerank(df).collect()}
    want = _brute_pagerank(rows)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 40), rnd.randint(1, 6), rnd.randint(1, 3)) for _ in range(60)]
    rows.append((99, 100, 1))  # a driver with no team-mate
    df = spark.createDataFrame(rows, "driver_id long, race_id long, constructor_id long")
    got = {r.driver_id: (r.component_id, r.component_size)
           for r in group_components(df, "driver_id", ["race_id", "constructor_id"]).collect()}
    parent = {d: d for d, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    groups = {}
    for d, r, c in rows:
        groups.setdefault((r, c), []).append(d)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {d: (min(x for x in comp if comp[x] == c), sizes[c]) for d, c in comp.items()}


def test_a_long_chain_is_one_component(spark):
    ids = list(range(3000))
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame([*zip(ids[:-1], ids[1:]), (5000, 5001), (7000, 7000)], "a long, b long")
    got = {r.id: r.component_id for r in link_components(links).collect()}
    assert got == {**dict.fromkeys(ids, 0), 5000: 5000, 5001: 5000, 7000: 7000}
