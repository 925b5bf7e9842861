"""Language identification by the nearest of several centroids per language.

A text becomes the TF-IDF vector of its hashed byte bigrams and trigrams (lower
case, digits and punctuation read as spaces), scaled to length one. Each
language is described by several centroids, found by spherical k-means among
its labelled texts, so dialects, registers and layouts need not share one mean.
A text gets the language of the centroid with the largest cosine, and is
rejected when even that centroid is about as far away as those of foreign
languages are from texts of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.features import blocks
from pitwall.llm.sampling import balanced_sample

DIMENSIONS = 4096
UNDETERMINED = "und"
_LENGTH_CLASSES = 24

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _counts(block) -> np.ndarray:
    """n-gram counts, one row for each text of the block."""
    end = block.starts[-1]
    row = np.repeat(np.arange(block.size, dtype=np.int64) * DIMENSIONS, np.diff(block.starts))
    spaces = _LETTERS[block.data[:end]] == 32
    total = np.zeros(block.size * DIMENSIONS)
    for n in (2, 3):
        cell = (block.byte_ngrams(n, _LETTERS)[:end] % np.uint32(DIMENSIONS)).astype(np.int64) + row
        if n == 2:
            blank = spaces & np.append(spaces[1:], True)
        else:
            blank = blank & np.append(blank[1:], True)
        total += np.bincount(cell[~blank], minlength=len(total))
    return total.reshape(block.size, DIMENSIONS).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _length_class(characters: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(characters, 1)), _LENGTH_CLASSES - 1).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """``floor[c]``: the least cosine at which a text of length class ``c`` is accepted."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floor: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.weights)

    def identify(self, texts: pd.Series) -> pd.DataFrame:
        """lang_pred, score (cosine to the nearest centroid) and accepted for each text."""
        values = texts.tolist()
        best = np.zeros(len(values), np.int64)
        score = np.zeros(len(values))
        for where, block in blocks(values):
            cosine = self.vectors(_counts(block)) @ self.centroids.T
            best[where], score[where] = cosine.argmax(1), cosine.max(1)
        letters = np.fromiter(map(_has_letter, values), bool, len(values))
        size = np.fromiter((len(v) if v else 0 for v in values), np.int64, len(values))
        score = np.where(letters, np.clip(score, 0.0, 1.0), 0.0)
        return pd.DataFrame({
            "lang_pred": np.where(letters, np.array(self.languages, dtype=object)[best], UNDETERMINED),
            "score": score.astype(float),
            "accepted": letters & (score >= self.floor[_length_class(size)]),
        })


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from vectors that are far from each other."""
    chosen = [_unit(vectors.mean(0, keepdims=True))[0]]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.max(vectors @ np.array(chosen).T, axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = _unit(np.array([vectors[nearest == c].mean(0) for c in np.unique(nearest)]))
    return centroids


def _centroids(points: np.ndarray, labels: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of each language and whose they are, without those in which another language prevails."""
    centroids, owners = [], []
    languages = np.unique(labels)
    for language in languages:
        for centroid in _cluster(points[labels == language], clusters):
            centroids.append(centroid)
            owners.append(language)
    centroids, owners = np.array(centroids), np.array(owners)
    nearest = (points @ centroids.T).argmax(1)
    votes = np.array([[np.mean((nearest == c)[labels == x]) for x in languages] for c in range(len(owners))])
    pure = languages[votes.argmax(1)] == owners
    for language in languages:  # a language keeps its strongest cluster in any case
        own = np.flatnonzero(owners == language)
        pure[own[votes[own, languages == language].argmax()]] = True
    return centroids[pure], owners[pure]


def _floor(cosine: np.ndarray, owners: np.ndarray, classes: np.ndarray, strictness: float, enough: int = 50) -> np.ndarray:
    """The least cosine to accept, by length class.

    What a text would reach if its language were unknown is its cosine to the
    nearest centroid of another one. The floor lies between the top of that and the
    lowest cosines that texts of known languages have, and rises little with the
    length. Texts too short to have ``enough`` examples get a lower floor the shorter
    they are, as cosines fall with the square root of the length.
    """
    known = cosine.max(1)
    foreign = np.where(owners == owners[cosine.argmax(1)][:, None], 0.0, cosine).max(1)
    floor = np.full(_LENGTH_CLASSES, np.nan)
    usual = [c for c in np.unique(classes) if np.sum(classes == c) >= enough] or [int(np.median(classes))]
    shorter = np.inf
    for c in usual:
        here = classes == c
        low, high = np.quantile(known[here], 0.005), np.quantile(foreign[here], 0.95)
        floor[c] = min(low, high + strictness * max(low - high, 0.0), 1.2 * shorter)
        shorter = floor[c]
    floor = pd.Series(floor).bfill().ffill().to_numpy()
    floor[: usual[0]] *= 0.5 ** (np.arange(usual[0], 0, -1) / 2)
    return np.minimum.accumulate(floor[::-1])[::-1]


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    per_language: int = 600,
    clusters: int = 4,
    strictness: float = 0.2,
) -> LanguageModel:
    """Learn from the rows of ``labelled`` with a label and a text that has letters.

    Document frequencies cover all those rows. The centroids are clustered on
    the driver from about ``per_language`` texts of each language, sent there
    as vectors of ``DIMENSIONS`` numbers. A cluster in which another language
    prevails (wrongly labelled texts) is dropped. ``strictness``
    places the rejection floor between unknown languages (0) and the lowest known
    texts (1); very short texts are given the benefit of the doubt. If there is nothing to learn from, the
    model knows no languages and accepts no text.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    rows = rows.filter(F.col("text").isNotNull() & F.col("label").isNotNull())

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for _, block in blocks(batch["text"].tolist()):
                seen += (_counts(block) > 0).sum(0)
                texts += block.size
        yield pd.DataFrame({"feature": np.arange(-1, DIMENSIONS), "texts": np.concatenate([[texts], seen])})

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for where, block in blocks(batch["text"].tolist()):
                part = batch.iloc[where]
                counts = [row.tobytes() for row in _counts(block)]
                yield pd.DataFrame({"label": part["label"], "size": part["text"].str.len(), "counts": counts})

    found = (
        rows.select("text").mapInPandas(frequencies, "feature long, texts long")
        .groupBy("feature").agg(F.sum("texts").alias("texts")).orderBy("feature").collect()
    )
    sample = (
        balanced_sample(rows, "key", "label", per_language).filter(F.col("text").rlike(r"\p{L}"))
        .mapInPandas(vectors, "label string, size long, counts binary").toPandas()
    )
    if sample.empty:
        nothing = np.zeros((1, DIMENSIONS), np.float32)
        return LanguageModel(nothing[0], nothing, (UNDETERMINED,), np.full(_LENGTH_CLASSES, np.inf))
    sample = sample.sort_values(["label", "size", "counts"], ignore_index=True)
    seen = np.array([r.texts for r in found], float)
    weights = np.log((1 + seen[0]) / (1 + seen[1:])).astype(np.float32) + np.float32(0.1)
    counts = np.frombuffer(b"".join(sample["counts"]), np.float32).reshape(len(sample), DIMENSIONS)
    points = _unit(np.sqrt(counts) * weights)
    labels = sample["label"].to_numpy()

    centroids, owners = _centroids(points, labels, clusters)
    floor = _floor(points @ centroids.T, owners, _length_class(sample["size"].to_numpy()), strictness)
    return LanguageModel(weights, centroids.astype(np.float32), tuple(map(str, owners)), floor)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and accepted; columns of these names are replaced.

    Every row stays. A null text or one without a letter gets ``und``, score 0
    and is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield shared.value.identify(texts)

    found = docs.withColumn("__language", identify(F.col(text)))
    return found.withColumns({c: F.col("__language")[c] for c in ("lang_pred", "score", "accepted")}).drop("__language")
