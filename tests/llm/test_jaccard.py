import random
import re

import pytest

from pitwall.llm.jaccard import similar_documents


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _components(docs):
    """All pairs compared one by one."""
    sets = {i: _sets(t) for i, t in docs}
    parent = {i: i for i in sets}

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _corpus(seed):
    """Made-up documents: unrelated ones, chains and clusters of near copies, exact copies, a shared passage."""
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randint(0, 3000)}"
    passage, texts = [word() for _ in range(60)], []
    for _ in range(25):
        base = [word() for _ in range(rnd.choice([5, 40, 80]))] + (passage if rnd.random() < 0.4 else [])
        for _ in range(rnd.choice([1, 1, 2, 5, 14])):
            texts.append(" ".join(base))
            for _ in range(rnd.randint(0, 2)):
                base[rnd.randrange(len(base))] = word()
    texts += [None, "", " \n\t", "one", "ONE", "one two three", "One  two\nthree", "é é é é é", "É é é é é", "a b c d e f a b c d e f"]
    rnd.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("seed", "block", "few"), [(1, 400, 1000), (2, 3, 1000), (2, 400, 0)])
def test_components_equal_comparing_all_pairs(spark, seed, block, few):
    docs = _corpus(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS hub", "'x' AS id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df, block=block, few=few).collect()}
    assert got == _components(docs)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).collect() == []
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (7, "a b c d e")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(5, 2, 5), (5, 2, 5), (7, 2, 5)]
