"""Chooses documents that resemble a target collection, by importance resampling.

Texts are described by how often their word n-grams fall into each of a fixed
number of buckets. A bucket that is commoner in the target than in the corpus
raises the weight of the documents that use it. Weights get reproducible random
noise (Gumbel's), so that taking the highest scores samples documents by weight.

Batches are read as one piece: texts are joined with separators, one pass of a
pattern finds all words, and their positions tell which document they are in.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.features import Block, blocks
from pitwall.llm.stored import stored

#: Digits, lower-case letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

_SHORT = 64
_SPACE = zlib.crc32(b" ")


def _moved(crc: int, length: int) -> int:
    """What a checksum contributes once ``length`` bytes follow."""
    return zlib.crc32(bytes(length), crc) ^ zlib.crc32(bytes(length))


# The same for every byte of a checksum and up to _SHORT bytes, to look up whole arrays.
_MOVED = np.array(
    [[[_moved(byte << 8 * k, length) for byte in range(256)] for k in range(4)] for length in range(_SHORT + 1)], np.uint32
)


def _followed(crc: np.ndarray, by: np.ndarray | int, length: np.ndarray | int) -> np.ndarray:
    """Checksums of texts followed by others, from the checksums of both and the lengths of the others."""
    short = np.minimum(length, _SHORT)
    out = by ^ _MOVED[short, 0, crc & 255]
    for k in range(1, 4):
        out ^= _MOVED[short, k, (crc >> 8 * k) & 255]
    if np.ndim(length):
        for i in np.flatnonzero(length > _SHORT):
            out[i] = int(by[i]) ^ _moved(int(crc[i]), int(length[i]))
    return out


def ngram_buckets(block: Block, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, bucket) of every run of 1 to ``longest`` words inside one text, and the words of each text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    found = (v for m in WORD.finditer(block.data.tobytes().lower()) for v in (m.start(), len(m[0]), zlib.crc32(m[0])))
    start, length, word = np.fromiter(found, np.int64).reshape(-1, 3).T
    owner, word = np.searchsorted(block.starts, start, side="right") - 1, word.astype(np.uint32)
    owners, grams, run = [owner], [word], word
    for n in range(2, longest + 1):
        run = _followed(_followed(run[:-1], _SPACE, 1), word[n - 1 :], length[n - 1 :])
        inside = owner[: len(run)] == owner[n - 1 :]
        owners.append(owner[: len(run)][inside])
        grams.append(run[inside])
    return np.concatenate(owners), (np.concatenate(grams) % buckets).astype(np.int64), np.bincount(owner, minlength=block.size)


def _bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in blocks(batch["text"].tolist()):
                seen += np.bincount(ngram_buckets(block, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": used, "n": seen[used]})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, rounded down; one is added to every count."""
    size, corpus_size, target_size = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = (target + 1.0) * (corpus_size + size) / ((corpus + 1.0) * (target_size + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 5,
    min_words: int = 20,
    longest: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """For each document its ``key``, n_words, n_features, weight, score and rank.

    ``rank`` counts the chosen documents from 1, highest score first and ties to
    the lesser key; it is null for all others. Chosen are ``percent`` percent of
    the documents with at least ``min_words`` words. ``target`` has a column
    ``text`` too. n_features counts runs of up to ``longest`` words, repeats
    included; a null or empty text has none and weighs 0. Scores depend on the
    weight, ``seed`` and key alone; rows with a null key come last among equals,
    and repeated rows are ranked one by one. Other columns are ignored.
    """
    gains = bucket_gains(_bucket_counts(docs, text, longest, buckets), _bucket_counts(target, text, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch.column("text").to_pylist()):
                owner, bucket, words = ngram_buckets(block, longest, buckets)
                weight = np.bincount(owner, weights=shared.value[bucket], minlength=block.size).astype(np.int64)
                measures = [pa.array(m) for m in (words, np.bincount(owner, minlength=block.size), weight)]
                keys = batch.column("key").slice(rows.start, block.size)
                yield pa.RecordBatch.from_arrays([keys, *measures], ["key", "n_words", "n_features", "weight"])

    kind = docs.select(F.col(key).alias("key")).schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    weighed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(weigh, kind)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))), "scores")

    fit = F.col("n_words") >= min_words
    quota = scored.filter(fit).count() * percent // 100
    order = [fit.desc(), F.col("score").desc(), F.col("key").asc_nulls_last()]
    # Each task sorts one range of scores. The upper bits of a row's number name its task, the lower ones count.
    lined = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    lined = stored(lined.withColumn("task", F.shiftright("number", 33)), "ranked")
    sizes = {r["task"]: r["count"] for r in lined.groupBy("task").count().collect()}
    before, offsets = 0, []
    for task in sorted(sizes):
        offsets.append((task, before))
        before += sizes[task]
    earlier = docs.sparkSession.createDataFrame(offsets, "task long, earlier long")
    place = F.col("earlier") + F.col("number") - F.shiftleft("task", 33) + 1
    return lined.join(F.broadcast(earlier), "task").select(
        F.col("key").alias(key), "n_words", "n_features", "weight", "score", F.when(fit & (place <= quota), place).alias("rank")
    )
