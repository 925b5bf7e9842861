"""Season leaders and decided titles on made-up results, with standings that fall."""

import random

from pyspark.sql import functions as F

from pitwall.operators.ranking import over_earlier
from pitwall.plans.championship import championship_leader_by_round, title_deciding_races


def test_aggregates_over_earlier_rows_equal_a_plain_loop(spark):
    """One group holds most rows, so it spans several ranges."""
    rnd = random.Random(8)
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3, None]), i, rnd.choice([None, 1, 5, 9])) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, t int, v int")
    found = over_earlier(df, ["g"], ["t"], recent={"last": (F.sum, "v")}, last=3,
                         totals={"total": (F.sum, "v"), "least": (F.min, "v"), "since": (F.max, "t")}, partitions=7)
    got = {r.t: (r.last, r.total, r.least, r.since) for r in found.collect()}
    seen = {}
    for g, t, v in rows:
        earlier = seen.setdefault(g, [])
        known, near = [x for _, x in earlier if x is not None], [x for _, x in earlier[-3:] if x is not None]
        assert got[t] == (sum(near) if near else None, sum(known) if known else None,
                          min(known, default=None), earlier[-1][0] if earlier else None), (g, t)
        earlier.append((t, v))


def _plain(results, races):
    """Standings kept race by race, as a season's table would be kept by hand."""
    leaders, titles = [], []
    for year in {y for _, y, _ in races}:
        season = sorted((r, i) for i, y, r in races if y == year)
        every = {d for i, d, _, _ in results if i in {i for _, i in season}}
        table, known, decided = {d: [0, 0] for d in every}, set(), None
        for n, (number, race) in enumerate(season):
            here = [r for r in results if r[0] == race]
            for _, d, points, position in here:
                table[d][0] += points
                table[d][1] += position == 1
                known.add(d)
            if not here:
                continue
            most = max(table[d][0] for d in known)
            leaders += [(year, race, d, float(table[d][0])) for d in known if table[d][0] == most]
            (one, first), *rest = sorted(table.items(), key=lambda x: (-x[1][0], -x[1][1], x[0]))
            left = len(season) - n - 1
            lead = first[0] - rest[0][1][0] if rest else None
            if decided is None and (lead is None or lead > 25 * left or (not left and lead == 0 and first[1] > rest[0][1][1])):
                decided = (year, race, number, one, None if lead is None else float(lead), left)
        if every:
            titles.append(decided or (year, None, None, None, None, None))
    return sorted(leaders), sorted(titles)


def test_leaders_and_titles_equal_tables_kept_by_hand(spark):
    rnd = random.Random(3)
    races = [(100 * y + i, y, i // 2) for y in range(1, 9) for i in range(rnd.choice([1, 5, 11]))]
    results = [(i, d, float(rnd.choice([-30, -1, 0, 10, 25, 60])), rnd.choice([1, 2])) for i, y, _ in races if rnd.random() < 0.8
               for d in range(1, 2 if y == 3 else 6) if rnd.random() < 0.7]
    r = spark.createDataFrame(results, "race_id long, driver_id long, points float, position int")
    c = spark.createDataFrame(races, "race_id long, race_year int, round int")
    leaders, titles = _plain(results, races)
    assert sorted(map(tuple, championship_leader_by_round(r, c).collect())) == leaders
    assert sorted(map(tuple, title_deciding_races(r, c).collect())) == titles
