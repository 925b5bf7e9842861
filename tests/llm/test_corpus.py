"""Stages of the corpus pipeline on made-up documents."""

import random

from corpus_pipeline import STAGES, keep_good_quality, keep_one_of_near_copies, mix_languages, run
from pitwall.llm.queries import document_languages, document_quality, language_mix
from pitwall.llm.stored import stored


def _pair(name, words):
    """A text and its copy with another word in the middle."""
    text = [f"{name}{i}" for i in range(words)]
    return " ".join(text), " ".join([*text[: words // 2], "other", *text[words // 2 + 1 :]])


def test_near_copies_share_four_fifths_of_their_five_word_shingles(spark):
    """Of 50 words, the copy has 41 of 51 five-word shingles in common, but only 43 of 51 four-word ones; of 40 words, 31 of 41."""
    texts = [*_pair("near", 50), *_pair("far", 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_of_near_copies(spark, docs, "").collect()) == [0, 2, 3]


def _tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_whole_pipeline_keeps_foreign_columns_and_odd_rows_in_order(spark, tmp_path):
    """Made-up corpus with junk, copies, and columns named like the stages' own measures."""
    rnd = random.Random(12)
    parts = {"en": ["tha", "wer", "ing"], "de": ["sch", "ung", "keit"], "fr": ["eau", "que", "ment"], "es": ["ción", "ado", "llo"]}
    text = lambda lang, n: " ".join("".join(rnd.choices(parts[lang], k=2)) + rnd.choice("aeiou") for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(rnd.choices(list(parts), k=240))]
    rows += [(1000 + i, " ".join(w + "***" for w in text("en", 40).split()), "en") for i in range(80)]
    rows += [(2000, rows[0][1], rows[0][2]), (2001, None, "en"), (2002, "", None), (2003, "12 34", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "concat('x', doc_id) AS score", "1 AS tokens")
    labels = docs.selectExpr("doc_id", "IF(doc_id BETWEEN 1000 AND 1999, 0, 1) AS quality")
    tables = _tables(spark, tmp_path, docs, labels)
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stored(stage(spark, kept, tables), "test")
        assert kept.columns == docs.columns and kept.filter("score <> concat('x', doc_id)").isEmpty()
    ids = {r.doc_id for r in run(spark, tables).collect()}
    assert ids <= set(range(240)) and len(ids) > 150


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    tables = _tables(spark, tmp_path, docs, spark.createDataFrame([], "doc_id long, quality int"))
    for job in (run, document_languages, document_quality, language_mix):
        assert job(spark, tables).collect() == []
    unlabelled = spark.createDataFrame([(1, "some words", None)], docs.schema)
    assert keep_good_quality(spark, unlabelled, tables).count() == mix_languages(spark, unlabelled, tables).count() == 1
