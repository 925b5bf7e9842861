"""Each operator applied to a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings`` as Parquet.

Every function takes the session and the folder, works on the whole table and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.infill import fill_in_middle, restored_text
from pitwall.llm.jaccard import similar_documents
from pitwall.llm.language import fit_language_model, identify_languages
from pitwall.llm.licences import find_licences, fit_licence_model
from pitwall.llm.mixing import fit_domain_model, mix_to_targets
from pitwall.llm.neighbours import nearest_neighbours
from pitwall.llm.personal import KINDS, find_personal_data
from pitwall.llm.pieces import encode_pieces
from pitwall.llm.quality import fit_quality_model, score_quality
from pitwall.llm.resampling import resample_to_target
from pitwall.llm.sharding import shard_rows
from pitwall.llm.topk import top_products
from pitwall.llm.urls import judge_urls

#: Share of all tokens that each language gets in the mix.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")
SHARDS = 16


def piece_model() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document is in the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document, and the family of the surest one."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return find_licences(docs, fit_licence_model(docs)).drop("text")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return similar_documents(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(3, 1))
    model = fit_language_model(docs.filter("not held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables, "documents").select("doc_id", "text").withColumn("held_out", _fold(4, 2))
    labels = _table(spark, tables, "labels").filter(~_fold(4, 2))
    return score_quality(docs, fit_quality_model(docs.filter("not held_out"), labels)).drop("text")


def language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document should be seen for the languages to hold their shares of all tokens."""
    docs = _table(spark, tables, "documents")
    model = fit_domain_model(docs, list(LANGUAGE_SHARES))
    return mix_to_targets(docs.select("doc_id", "text"), model, LANGUAGE_SHARES, keep_text=False)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be crawled, by rule or by what its path template is like."""
    return judge_urls(_table(spark, tables, "pages"), ALLOWED, BLOCKED)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard and a slot in it for every document."""
    return shard_rows(_table(spark, tables, "documents"), SHARDS)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as the ids of a sampled segmentation, and whether they decode to its text."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return encode_pieces(docs, piece_model(), keep_text=False, decode=True)


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return nearest_neighbours(_table(spark, tables, "embeddings"), F.col("id") % 20 == 0, k=20)


def vector_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 highest integer products for every hundredth vector."""
    return top_products(_table(spark, tables, "embeddings"), F.col("id") % 100 == 0, k=10)


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document resembles the benchmark's texts, and the rank of the chosen twentieth."""
    docs = _table(spark, tables, "documents")
    return resample_to_target(docs, _table(spark, tables, "benchmark"))


def document_infills(spark: SparkSession, tables: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle form and of the text restored from it."""
    forms = fill_in_middle(_table(spark, tables, "documents").select("doc_id", "text"))
    return forms.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("infill", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data; the counts and the checksum cover data in the usual spellings."""
    found = find_personal_data(_table(spark, tables, "documents").select("doc_id", "text"))
    found = found.withColumn("base", F.filter("personal", lambda s: s["usual"]))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))
