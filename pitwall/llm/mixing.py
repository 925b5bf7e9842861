"""Mix a corpus so that its domains hold given shares of all tokens.

Documents seldom belong to one domain only, so a classifier learned from
labelled documents gives each its probability of every domain. A nonnegative
rate per document (how often it should be seen) is then fitted by least
squares: the expected tokens of each domain, summed over all documents, should
match the targets. The fit is an accelerated projected gradient descent. A
gradient step moves a document's rate by the product of its probabilities and
the domains' errors, so the few errors of each step are all that the driver
keeps, and every executor derives the rates of its own documents from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.sampling import balanced_sample, fraction_of
from pitwall.llm.stored import stored
from pitwall.llm.subword import SubwordModel, fit_subword_model


def fit_domain_model(
    labelled: DataFrame, domains: list[str], text: str = "text", label: str = "lang", key: str = "doc_id", per_domain: int = 500
) -> SubwordModel:
    """Learn the domains from about ``per_domain`` labelled texts of each; rows of other domains are ignored."""
    rows = labelled.filter(F.col(label).isin(domains) & F.col(text).isNotNull())
    return fit_subword_model(balanced_sample(rows, key, label, per_domain), text, label)


def with_domains(docs: DataFrame, model: SubwordModel, text: str = "text") -> DataFrame:
    """``docs`` with tokens (words between white space; 0 for null) and domains (a probability per class of the model)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<float>")
    def posteriors(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series(list(shared.value.posteriors(texts.tolist()).astype(np.float32)), index=texts.index)

    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.withColumns({"tokens": F.coalesce(words, F.lit(0).cast("long")), "domains": posteriors(F.col(text))})


@dataclass
class _Descent:
    """Rates as a function of a document's domain probabilities and the errors of all steps so far."""

    step: float
    errors: list[np.ndarray]

    def rates(self, domains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rates, where the next gradient is taken)"""
        now = ahead = np.ones(len(domains))
        for t, error in enumerate(self.errors, 1):
            before, now = now, np.maximum(0.0, ahead - self.step * (domains @ error))
            ahead = now + (t - 1) / (t + 2) * (now - before)
        return now, ahead


def _totals(documents: DataFrame, descent: _Descent, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens by domain at the present rates and at the next gradient's place, and the sum of outer products of probabilities."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((classes + 2, classes))
        for batch in batches:
            domains = np.array(batch["domains"].tolist(), float).reshape(-1, classes)
            tokens = batch["tokens"].to_numpy(float)
            now, ahead = descent.rates(domains)
            sums += np.vstack([(tokens * now) @ domains, (tokens * ahead) @ domains, (domains.T * tokens) @ domains])
        yield pd.DataFrame({"cell": np.arange(sums.size), "value": sums.ravel()})

    found = documents.select("tokens", "domains").mapInPandas(add, "cell int, value double").groupBy("cell").sum("value")
    sums = np.zeros((classes + 2) * classes)
    for cell, value in found.collect():
        sums[cell] = value
    sums = sums.reshape(classes + 2, classes)
    return sums[0], sums[1], sums[2:]


def _settled(distances: list[float], steps: int) -> bool:
    """Whether the second half of at least ``steps`` steps brought the least distance down by less than a thousandth."""
    return len(distances) >= max(steps, 2) and min(distances) > 0.999 * min(distances[: len(distances) // 2])


def mix_to_targets(
    docs: DataFrame,
    model: SubwordModel,
    targets: dict[str, float],
    text: str = "text",
    key: str = "doc_id",
    size: float = 1.0,
    tolerance: float = 1e-3,
    steps: int = 100,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with tokens, domains, rate and copies; columns of these names are replaced.

    The table is written once, with the text only if ``keep_text``.

    ``targets``: share of each domain, brought to a sum of one; ``size``: tokens
    of the mix per token of ``docs``. ``copies`` is the rate rounded up or down
    at random (fixed by ``key`` and ``seed``) so that it equals the rate on
    average; 0 leaves the document out. Descent ends when every domain is within
    ``tolerance`` of the corpus. Rare domains take many steps to get there;
    targets of domains without documents can't be met, and the nearest mix is
    returned: from ``steps`` steps on, descent also ends when the distance to the
    targets has hardly fallen since half as many steps. With a model that knows no
    domains every document stays once.
    """
    columns = [c for c in docs.columns if c not in ("tokens", "domains", "rate", "copies")]
    scored = with_domains(docs.select(columns), model, text)
    documents = stored(scored if keep_text else scored.drop(text), "domains")
    classes = list(model.classes)
    if not classes:
        return documents.withColumns({"rate": F.lit(1.0), "copies": F.lit(1)})
    goal = np.array([targets.get(c, 0.0) for c in classes], float)
    goal = size * goal / goal.sum()
    descent = _Descent(1.0, [])
    _, ahead, spread = _totals(documents, descent, len(classes))
    total = max(ahead.sum(), 1.0)
    descent.step = 1 / max(np.linalg.eigvalsh(spread / total)[-1], 1e-9)
    distances: list[float] = []
    while not _settled(distances, steps):
        descent.errors.append(ahead / total - goal)
        now, ahead, _ = _totals(documents, descent, len(classes))
        distances.append(float(np.linalg.norm(now / total - goal)))
        if np.abs(now / total - goal).max() <= tolerance:
            break

    @F.pandas_udf("double")
    def rate(domains: pd.Series) -> pd.Series:
        return pd.Series(descent.rates(np.array(domains.tolist(), float).reshape(-1, len(classes)))[0], index=domains.index)

    part = fraction_of(F.col(key), F.lit(seed)) < F.col("rate") - F.floor("rate")
    return documents.withColumn("rate", rate("domains")).withColumn("copies", (F.floor("rate") + part.cast("long")).cast("int"))


def repeated(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each document, as many rows as it has copies."""
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(columns)
