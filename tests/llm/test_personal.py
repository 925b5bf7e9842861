"""Personal data: usual spellings as plain patterns find them, others by a learned model. All data here are made up."""

import itertools
import random
import re

import numpy as np
import pytest

from pitwall.llm.personal import (
    SpanModel, _followed, find_personal_data, fit_span_model, made_up_examples, passes_luhn, personal_spans, stretches, usual_spans,
)
from pitwall.llm.queries import document_personal_data


@pytest.fixture(scope="module")
def model():
    return fit_span_model(made_up_examples())


def _plain(text):
    """All patterns as they are written down, without care for speed."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (rule, good) in rules.items() for m in re.finditer(rule, text) if good(m)]


def test_usual_spellings_equal_plain_patterns():
    rnd = random.Random(9)
    for letters in ("a@.1", "0019. ", "+1( )-2", "1 -"):
        for _ in range(3000):
            text = "".join(rnd.choices(letters, k=rnd.randint(1, 30)))
            assert usual_spans(text) == _plain(text), text
    for text, _ in made_up_examples(400, seed=3):
        assert usual_spans(text) == _plain(text), text


def test_finds_unusual_spellings_in_lines_it_has_not_seen(model):
    right = wrong = total = usual = 0
    for text, spans in made_up_examples(500, seed=11):
        found = {s[:3] for s in personal_spans(text, model)}
        right, wrong, total = right + len(found & set(spans)), wrong + len(found - set(spans)), total + len(spans)
        usual += len(set(usual_spans(text)) & set(spans))
    assert right > 0.88 * total and usual < 0.7 * total and wrong < 0.01 * total


def test_best_way_and_chances_equal_trying_all_ways():
    rnd = np.random.default_rng(2)
    model = SpanModel(rnd.normal(size=(1 << 13, 5)), rnd.normal(size=(5, 5)))
    (stretch,) = stretches("1234567 890-1234-5678")
    scores = model.scores(stretch)
    assert len(stretch.first) > 5
    ways = []
    spans = range(len(stretch.first))
    for chosen in itertools.chain.from_iterable(itertools.combinations(spans, k) for k in range(4)):
        if any(stretch.last[a] > stretch.first[b] for a, b in itertools.pairwise(chosen)):
            continue
        for kinds in itertools.product(range(1, 5), repeat=len(chosen)):
            labels = np.zeros(len(spans), int)
            labels[list(chosen)] = kinds
            value = sum(scores[i, k] for i, k in zip(chosen, kinds)) + (_followed(stretch, labels) * model.follows).sum()
            ways.append((value, labels))
    weights = np.exp([value for value, _ in ways])
    expected = np.zeros_like(scores)
    for weight, (_, labels) in zip(weights / weights.sum(), ways):
        expected[np.flatnonzero(labels), labels[labels > 0]] += weight
    assert np.allclose(model.chances(stretch)[0], expected)
    best = max(ways, key=lambda way: way[0])[1]
    assert len(model.best(stretch, 0)) == np.count_nonzero(best)


def test_tables_with_odd_rows(spark, model, tmp_path):
    texts = [None, "", "no data, version 4.0", "é 😀 write to a.b@mail.example.com or +1 (017) 555-7713", "10.0.0.1 " * 20_000, "7" * 300_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, personal string")
    found = {r.doc_id: [tuple(s) for s in r.personal] for r in find_personal_data(df, model).collect()}
    assert found[0] == found[1] == found[2] == found[5] == [] and len(found[4]) == 20_000
    assert found[3] == [("email", 13, 33, True), ("phone", 37, 54, True)]
    assert find_personal_data(df.limit(0), model).collect() == []
    df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[3].spans == "email:13:33,phone:37:54" and (rows[3].n_email, rows[3].n_ip, rows[3].n_phone) == (1, 0, 1)
    assert rows[0].spans == "" and rows[4].n_ip == 20_000
