"""Classifiers on made-up texts: held-out accuracy, odd rows, empty tables."""

import random

import pytest

from pitwall.llm.language import fit_language_model, identify_languages
from pitwall.llm.licences import NOTICES, fit_licence_model, find_licences
from pitwall.llm.mixing import fit_domain_model, mix_to_targets, repeated
from pitwall.llm.quality import fit_quality_model, score_quality

SYLLABLES = {"aa": ["tha", "wer", "ing", "sho"], "bb": ["ción", "ado", "que", "llo"], "cc": ["sch", "ung", "ver", "keit"]}
ODD = [(None, None, None), (9001, None, "aa"), (9002, "", None), (9003, "123 !!", "aa"), (9003, "123 !!", "aa"), (9004, "tha " * 50000, None)]


def _text(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(5)
    rows = [(i, _text(rnd, lang, rnd.randint(4, 60)), lang) for i, lang in enumerate(rnd.choices(["aa", "bb", "cc"], [6, 2, 1], k=600))]
    return spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string").selectExpr("*", "'x' AS score").cache()


def test_languages(docs):
    found = identify_languages(docs, fit_language_model(docs.filter("doc_id % 2 = 0"))).collect()
    assert len(found) == docs.count()
    held = [r for r in found if r.doc_id is not None and r.doc_id < 9000 and r.doc_id % 2]
    assert sum(r.lang == r.lang_pred for r in held) > 0.98 * len(held) and all(r.accepted for r in held)
    assert {(r.lang_pred, r.score, r.accepted) for r in found if r.doc_id in (None, 9001, 9002, 9003)} == {("und", 0.0, False)}
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_of_an_unknown_language_are_rejected(docs):
    usual = docs.filter("doc_id < 9000")
    for unknown in SYLLABLES:
        model = fit_language_model(usual.filter(f"doc_id % 2 = 0 AND lang != '{unknown}'"))
        held = identify_languages(usual.filter("doc_id % 2 = 1"), model).collect()
        foreign = [r.accepted for r in held if r.lang == unknown]
        known = [r.accepted for r in held if r.lang != unknown]
        assert sum(foreign) < 0.1 * len(foreign) and sum(known) > 0.99 * len(known)


def test_quality(spark, docs):
    rnd = random.Random(6)
    junk = [(2000 + i, " ".join(w + "***" for w in _text(rnd, "aa", 30).split()), "aa", "x") for i in range(200)]
    every = docs.union(spark.createDataFrame(junk, docs.schema))
    labels = every.selectExpr("doc_id", "IF(doc_id >= 2000 AND doc_id < 9000, 0, 1) AS quality").filter("doc_id % 2 = 0 OR doc_id IS NULL")
    found = score_quality(every, fit_quality_model(every, labels)).collect()
    held = [r for r in found if r.doc_id is not None and r.doc_id < 9000 and r.doc_id % 2]
    assert sum(r.predicted == (r.doc_id < 2000) for r in held) > 0.98 * len(held)
    assert len(found) == every.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert score_quality(every.limit(0), fit_quality_model(every, labels)).collect() == []


def test_mixing_meets_targets(docs):
    shares = {"aa": 0.2, "bb": 0.5, "cc": 0.3}
    usual = docs.filter("doc_id < 9000")
    mixed = mix_to_targets(usual, fit_domain_model(usual, list(shares)), shares)
    rows = mixed.collect()
    total = sum(r.tokens for r in rows)
    for i, share in enumerate(shares.values()):
        assert abs(sum(r.tokens * r.rate * r.domains[i] for r in rows) / total - share) < 2e-3
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    assert repeated(mixed, docs.columns).count() == sum(r.copies for r in rows)
    odd = mix_to_targets(docs, fit_domain_model(usual, list(shares)), shares).collect()
    assert len(odd) == docs.count() and all(r.tokens == 0 for r in odd if not r.text)
    assert mix_to_targets(docs.limit(0), fit_domain_model(usual, list(shares)), shares).collect() == []


def test_mixing_goes_on_until_a_rare_domain_meets_its_target(spark, docs):
    """Made-up corpus in which one text of six words is all that a domain has among 20,000 words."""
    rnd = random.Random(7)
    rows = [(i, _text(rnd, "aa" if i % 2 else "bb", 500)) for i in range(40)] + [(40, _text(rnd, "cc", 6))]
    shares = {"aa": 0.4, "bb": 0.4, "cc": 0.2}
    model = fit_domain_model(docs.filter("doc_id < 9000"), list(shares))
    mixed = mix_to_targets(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), model, shares).collect()
    total = sum(r.tokens for r in mixed)
    for i, share in enumerate(shares.values()):
        assert abs(sum(r.tokens * r.rate * r.domains[i] for r in mixed) / total - share) < 2e-3


def test_licences(spark, docs):
    notices = {
        "some words\nReleased under the MIT License.\nmore": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache",
        "tha sho ing this work is licensed under the GNU General Public License, version 3. wer ing": "gpl",
        "the public permission of a copy": None,
        "a dog's licence was reserved for the public": None,
    }
    df = docs.union(spark.createDataFrame([(3000 + i, t, None, "x") for i, t in enumerate(notices)], docs.schema))
    found = {r.doc_id: r for r in find_licences(df, fit_licence_model(docs)).collect()}
    assert [found[3000 + i].licence for i in range(len(notices))] == list(notices.values())
    assert found[3000].licences[0].paragraph == 1 and found[3000].licences[0].confirmed
    assert all(r.licences == [] and r.licence is None for i, r in found.items() if i is None or i < 3000 or i > 9000)


def test_lines_with_several_licences(docs):
    model = fit_licence_model(docs)
    families = lambda text: [(family, confirmed) for _, family, _, _, confirmed, _ in model.scan(text)]
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    assert families(both) == [("mit", True), ("apache", True)]
    assert [f for f, _ in families("Licensed under the MIT license or the Apache License, Version 2.0.")] == ["mit", "apache"]
    for family, notices in NOTICES.items():
        for notice in notices:
            assert families(f"tha sho. {notice} Wer ing.") == [(family, True)]
