"""Importance resampling against a plain computation, feature by feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pitwall.llm.resampling import resample_to_target

rnd = random.Random(4)
ODD = [None, "", " .,-", "É é e", "x" * 300 + " y " + "z" * 64 + " " + "ab" * 33, "ABC abc Abc", "a b c d " * 5000]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def _expected(docs, target, percent):
    s, t = (sum((_features(x)[1] for x in texts), Counter()) for texts in (docs.values(), target))
    big_s, big_t = s.total(), t.total()
    rows = {}
    for key, text in docs.items():
        words, found = _features(text)
        gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000))))
        weight = sum(n * gain(b) for b, n in found.items())
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)]
    fit = sorted((-r[2], key) for key, r in rows.items() if r[4] >= 20)
    for place, (_, key) in enumerate(fit[: len(fit) * percent // 100], 1):
        rows[key][3] = place
    return {key: tuple(r[:4]) for key, r in rows.items()}


def test_equals_plain_computation(spark):
    words = [f"{c}{i}" for c in ("wort", "Mot", "Ünder") for i in range(60)]
    texts = [" ".join(rnd.choices(words[: rnd.choice([60, 180])], k=rnd.randint(1, 80))) for _ in range(300)] + ODD
    docs, target = dict(enumerate(texts)), [*texts[:5], None, ""]
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS task").repartition(5)
    like = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in resample_to_target(df, like, percent=30).collect()}
    assert found == _expected(docs, target, 30)


def test_odd_tables(spark):
    text = "w " * 30
    df = spark.createDataFrame([(None, text), (7, text), (7, text), (2**60 + 1, text)], "doc_id long, text string")
    found = resample_to_target(df, df.select("text").limit(0), percent=100).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3, 4] and {r.doc_id for r in found} == {None, 7, 2**60 + 1}
    assert resample_to_target(df.limit(0), df).collect() == []
