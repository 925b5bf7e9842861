"""A training corpus from raw documents: five stages, each working on what the one before kept.

Every stage takes ``(spark, docs, tables)`` and returns the columns of
``documents``; the last returns token ids instead. Columns of any name may come
along, they stay as they are. An empty table stays empty. Null and empty texts
go with the first stage, as they are in no language; repeated rows are judged
alike and become one with the third stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.jaccard import similar_documents
from pitwall.llm.language import fit_language_model, identify_languages
from pitwall.llm.mixing import fit_domain_model, mix_to_targets, repeated
from pitwall.llm.pieces import encode_pieces
from pitwall.llm.quality import fit_quality_model, score_quality
from pitwall.llm.queries import LANGUAGE_SHARES, piece_model
from pitwall.llm.stored import stored


def _set_apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all columns but the text in one, so that a measure of the same name replaces none of them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[c if c == "text" else F.col("others")[c].alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or unlike every known language."""
    found = identify_languages(_set_apart(docs), fit_language_model(docs))
    return _restored(found.filter("accepted"), docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely bad than good. Without any label all stay."""
    model = fit_quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return _restored(score_quality(_set_apart(docs), model, threshold=0.5).filter("predicted = 1"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies. Rows without an id go.

    Near copies share at least 80 % of their five-word shingles, directly or through others.
    """
    first = similar_documents(docs, n=5, percent=80).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out or repeat documents so that the languages hold their shares of all tokens."""
    mixed = mix_to_targets(_set_apart(docs), fit_domain_model(docs, list(LANGUAGE_SHARES)), LANGUAGE_SHARES)
    return _restored(repeated(mixed, ["text", "others"]), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text. Copies of a document are cut differently."""
    return encode_pieces(docs, piece_model(), keep_text=False, decode=True, vary_copies=True)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_languages),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
