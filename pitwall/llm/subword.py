"""Text classification by averaged embeddings of hashed words, word pairs and byte n-grams.

Every feature of a text (words, pairs of neighbouring words, runs of four
bytes; a word that follows itself is one feature, whatever the word) owns a learned vector; the mean of a text's vectors goes through a
linear layer and a softmax. Vectors and layer are trained together by
stochastic gradient descent in numpy. As the output is linear in the mean, each
feature's share of each class logit is computed once after training, and
scoring a text only adds up those shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.features import Block, blocks, word_ngrams

#: Features of each kind; the three kinds follow each other in one table.
BUCKETS = 1 << 15
_KINDS = 3


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, feature) of one kind after the other, case and punctuation kept."""
    owner, words = block.words(lower=False)
    for n in (1, 2):
        texts, hashes = word_ngrams(owner, words, n)
        feature = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        if n == 2:
            feature[(words[1:] == words[:-1])[owner[1:] == owner[:-1]]] = 0
        yield texts, feature + (n - 1) * BUCKETS
    end = block.starts[-1]
    grams = (block.byte_ngrams(4)[:end] % np.uint32(BUCKETS)).astype(np.int64) + 2 * BUCKETS
    yield np.repeat(np.arange(block.size), np.diff(block.starts)), grams


def _bags(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct features and their weights, which sum to one."""
    for _, block in blocks(texts):
        parts = [np.zeros(0, np.int64)] * block.size, [np.zeros(0, np.float32)] * block.size
        for owner, feature in _features(block):
            keys, counts = np.unique(owner * (_KINDS * BUCKETS) + feature, return_counts=True)
            rows = keys // (_KINDS * BUCKETS)
            cuts = np.searchsorted(rows, np.arange(block.size + 1))
            for i in range(block.size):
                own = slice(cuts[i], cuts[i + 1])
                share = counts[own] / max(counts[own].sum() * _KINDS, 1)
                parts[0][i] = np.append(parts[0][i], keys[own] - i * (_KINDS * BUCKETS))
                parts[1][i] = np.append(parts[1][i], share.astype(np.float32))
        yield from zip(*parts, strict=True)


@dataclass(frozen=True)
class SubwordModel:
    """``shares[f, c]``: what feature ``f`` adds to the logit of class ``c``; ``bias[c]``: the rest."""

    classes: tuple
    shares: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: list[str | None]) -> np.ndarray:
        """Class probabilities, one row for each text; an empty or null text gets those of the bias and the gap alone."""
        if not self.classes:
            return np.zeros((len(texts), 0))
        logits = np.zeros((len(texts), len(self.classes)))
        for where, block in blocks(texts):
            for owner, feature in _features(block):
                size = np.maximum(np.bincount(owner, minlength=block.size), 1) * _KINDS
                for c in range(len(self.classes)):
                    total = np.bincount(owner, weights=self.shares[c][feature], minlength=block.size)
                    logits[where, c] += total / size
        logits += self.bias
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)


def _train(bags, labels: np.ndarray, classes: int, width: int, epochs: int, rate: float, seed: int):
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / width, 1 / width, (_KINDS * BUCKETS, width)).astype(np.float32)
    layer, bias = random.normal(0, 0.3, (width, classes)).astype(np.float32), np.zeros(classes, np.float32)
    step, steps = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            features, weights = bags[i]
            mean = weights @ vectors[features]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            now = rate * (1 - step / steps)
            down = layer @ error
            layer -= now * 0.1 * np.outer(mean, error)
            bias -= now * 0.01 * error
            # Scaled by the largest weight, so that the many rare features of a long text learn as fast as those of a short one.
            vectors[features] -= np.outer(weights * (now / max(weights @ weights, 1e-4) / 10), down)
            step += 1
    return (vectors @ layer).T.copy(), bias


def fit_subword_model(
    sample: DataFrame,
    text: str,
    label: str,
    totals: dict | None = None,
    width: int = 12,
    epochs: int = 6,
    rate: float = 1.0,
    seed: int = 7,
) -> SubwordModel:
    """Train on all rows of ``sample``, which must be a bounded sample: its feature counts come to the driver.

    ``totals`` gives the number of rows of each class in the data that the
    sample stands for; probabilities are then corrected for classes that the
    sample over-represents. Rows with a null label are ignored; if none is left, the
    model knows no classes.
    """

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(f.astype(np.int32).tobytes(), w.tobytes()) for f, w in _bags(batch["text"].tolist())]
            yield pd.DataFrame(rows, columns=["features", "weights"]).assign(label=batch["label"].to_numpy())

    kind = sample.schema[label].dataType.simpleString()
    rows = sample.select(F.col(text).alias("text"), F.col(label).alias("label")).filter("label is not null")
    found = rows.mapInPandas(bags, f"features binary, weights binary, label {kind}").toPandas()
    if found.empty:
        return SubwordModel((), np.zeros((0, _KINDS * BUCKETS)), np.zeros(0))
    found = found.sort_values(["label", "features", "weights"], ignore_index=True)
    classes, labels = np.unique(found["label"].to_numpy(), return_inverse=True)
    pairs = [
        (np.frombuffer(f, np.int32), np.frombuffer(w, np.float32))
        for f, w in zip(found["features"], found["weights"], strict=True)
    ]
    shares, bias = _train(pairs, labels, len(classes), width, epochs, rate, seed)
    if totals:
        bias = bias + np.log([totals[c] for c in classes.tolist()]) - np.log(np.bincount(labels))
    return SubwordModel(tuple(classes.tolist()), shares, bias)
