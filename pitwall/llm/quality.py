"""Quality scores for documents, learned from labelled ones with subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.sampling import balanced_sample
from pitwall.llm.subword import SubwordModel, fit_subword_model


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", per_label: int = 2500
) -> SubwordModel:
    """Learn what separates label 1 from label 0, from about ``per_label`` documents of each.

    ``labels`` holds ``key`` and ``label``; null labels and labels other than 0
    and 1 are ignored, of repeated keys the lowest label counts.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"))
    chosen = balanced_sample(known, "key", "label", per_label)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    return fit_subword_model(texts.join(F.broadcast(chosen), "key"), "text", "label", totals)


def score_quality(docs: DataFrame, model: SubwordModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from ``threshold`` on); such columns are replaced.

    Null and empty texts are scored as texts without features. A model that was
    learned from no labels gives every document 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = shared.value.classes
        good, unknown = classes.index(1) if 1 in classes else None, 0.0 if classes else 0.5
        for texts in series:
            found = shared.value.posteriors(texts.tolist())
            yield pd.Series(found[:, good] if good is not None else unknown, index=texts.index)

    scored = docs.withColumn("score", score(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
