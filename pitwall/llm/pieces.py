"""Sampled SentencePiece segmentations: encode a text differently for every row key, decode it without loss.

All ways to cut a text into pieces of the vocabulary form a lattice. Going
forward through it adds up the weights of all ways to reach each position
(filtering); going backward from the end draws piece after piece in proportion
to those sums (sampling), which draws whole segmentations in proportion to
their weight. No piece of the vocabulary reaches from one word into the next, so
the lattice of a text is a chain of small ones. Each distinct word's is built
once, and the draws of all words of a batch run together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType
from sentencepiece import SentencePieceProcessor

from pitwall.llm.features import mix

SPACE = "▁"
_WORDS = re.compile(r"\n| *[^ \n]+| +")
#: Words whose lattices a worker keeps before it starts afresh.
_KEPT_WORDS = 100_000
_SLOTS = 1 << 18
#: Texts encoded at a time.
_ROWS = 128
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys.astype(np.uint64) * _STRIDE) >> np.uint64(46)).astype(np.int64)


class PieceSampler:
    """A vocabulary with weights. A piece of rank r (from 1) weighs ``r ** -sharpness``; unknown characters become byte pieces."""

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = SentencePieceProcessor(model_file=model_file)
        self.bytes = np.zeros(256, np.int64)
        normal = []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.bytes[int(model.id_to_piece(i)[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                normal.append((-model.get_score(i), i, model.id_to_piece(i)))
        if len(set(self.bytes)) < 256:
            raise ValueError("the vocabulary has no byte pieces, so some texts could not be encoded")
        normal.sort()
        pieces = {p.replace(SPACE, " "): i for _, i, p in normal}
        if any(_WORDS.fullmatch(p) is None for p in pieces):
            raise ValueError("pieces reach across words")
        self.longest = max(map(len, pieces))
        self.least = -sharpness * np.log(len(normal) + 1)
        self._index(pieces, -sharpness * np.log(np.arange(1, len(normal) + 1)))
        self.texts = {i: p.encode() for p, i in pieces.items()} | {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        self.forget()

    def _index(self, pieces: dict[str, int], weights: np.ndarray) -> None:
        """The pieces as a tree of letters: a hash table from (node, letter) to the next node."""
        steps: dict[tuple[int, str], int] = {}
        self.ends, self.weight = np.full(sum(map(len, pieces)) + 1, -1, np.int32), np.zeros(sum(map(len, pieces)) + 1)
        for (piece, number), weight in zip(pieces.items(), weights, strict=True):
            node = 0
            for letter in piece:
                node = steps.setdefault((node, letter), len(steps) + 1)
            self.ends[node], self.weight[node] = number, weight
        self.keys, self.next = np.full(_SLOTS, -1, np.int64), np.full(_SLOTS, -1, np.int64)
        for (node, letter), after in steps.items():
            key = (node << 21) + ord(letter)
            slot = int(_slot(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot = (slot + 1) % _SLOTS
            self.keys[slot], self.next[slot] = key, after

    def _step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The node that each letter leads to, or -1."""
        keys = (nodes << 21) + letters
        slots = _slot(keys)
        result = np.where(self.keys[slots] == keys, self.next[slots], -1)
        open_keys = np.flatnonzero((result < 0) & (self.keys[slots] >= 0))
        while len(open_keys):
            slots[open_keys] = (slots[open_keys] + 1) % _SLOTS
            there = self.keys[slots[open_keys]]
            hit = there == keys[open_keys]
            result[open_keys[hit]] = self.next[slots[open_keys[hit]]]
            open_keys = open_keys[~hit & (there >= 0)]
        return result

    def forget(self) -> None:
        """Start without any lattice. Nodes are numbered through; the ways into node n are drawn by numbers from n to n + 1."""
        self.words: dict[str, int] = {}
        self.until, self.before, self.piece = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.begins = np.zeros(0, bool)

    def _add(self, words: list[str]) -> None:
        """Build the lattices of new words, and note the last node of each."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        offset = np.arange(len(letters)) - first[word]
        left = sizes[word] - offset

        starts, lengths, pieces, weights = [], [], [], []
        at, node = np.arange(len(letters)), np.zeros(len(letters), np.int64)
        for length in range(1, self.longest + 1):
            node = self._step(node, letters[at + length - 1])
            piece = self.ends[node]
            found = (node >= 0) & (piece >= 0)
            ways = [(at[found], piece[found], self.weight[node[found]])]
            if length == 1:
                unknown = np.flatnonzero(~found)
                plain = letters[unknown] < 128
                number = np.where(plain, self.bytes[letters[unknown] * plain], -1 - letters[unknown])
                ways.append((unknown, number, np.full(len(unknown), self.least)))
            for start, number, weight in ways:
                starts.append(start)
                lengths.append(np.full(len(start), length))
                pieces.append(number)
                weights.append(weight)
            going = (node >= 0) & (left[at] > length)
            at, node = at[going], node[going]
            if not len(at):
                break
        start, length, piece, weight = map(np.concatenate, (starts, lengths, pieces, weights))
        order = np.argsort(start + length + word[start], kind="stable")
        start, length, piece, weight = start[order], length[order], piece[order], weight[order]
        before, into = start + word[start], start + length + word[start]

        # Forward filtering in logarithms, all words side by side, one letter after the other.
        reach, until = np.zeros(len(letters) + len(words)), np.empty(len(start))
        level = offset[start] + length
        by_level = np.argsort(level, kind="stable")
        for ways in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
            nodes = into[ways]
            heads = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            each = np.diff(np.append(heads, len(ways)))
            logs = reach[before[ways]] + weight[ways]
            most = np.maximum.reduceat(logs, heads)
            shares = np.exp(logs - np.repeat(most, each))
            total = np.add.reduceat(shares, heads)
            sums = np.cumsum(shares)
            sums = (sums - np.repeat(sums[heads] - shares[heads], each)) / np.repeat(total, each)
            sums[heads + each - 1] = 1.0
            until[ways] = nodes + np.minimum(sums, 1.0)
            reach[nodes[heads]] = most + np.log(total)

        base = len(self.begins)
        begins = np.zeros(len(reach), bool)
        begins[first + np.arange(len(words))] = True
        self.until = np.append(self.until, until + base)
        self.before = np.append(self.before, (before + base).astype(np.int32))
        self.piece = np.append(self.piece, piece.astype(np.int32))
        self.begins = np.append(self.begins, begins)
        self.words.update(zip(words, (base + first + sizes + np.arange(len(words))).tolist(), strict=True))

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[np.ndarray]:
        """A sampled segmentation of each text as piece ids; the same for the same text and key wherever it is drawn."""
        if len(self.words) > _KEPT_WORDS:
            self.forget()
        cut = [_WORDS.findall(text or "") for text in texts]
        words = list(chain.from_iterable(cut))
        new = set(words).difference(self.words)
        if new:
            self._add(sorted(new))
        ends = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        starts = np.cumsum(sizes) - sizes
        shift = mix(keys.astype(np.int64).view(np.uint64)) - starts.astype(np.uint64) * _STRIDE
        seed = np.repeat(shift, sizes) + np.arange(len(ends), dtype=np.uint64) * _STRIDE
        word, steps = np.argsort(ends), []  # equal words together, so that their draws look at the same part of the table
        node, seed = ends[word], seed[word]
        count = np.zeros(len(node), np.int64)
        while len(word):
            draw = (mix(seed + np.uint64(len(steps))) >> np.uint64(12)) * 2.0**-52
            way = np.searchsorted(self.until, node + draw, side="right")
            steps.append((word, self.piece[way]))
            count[word] += 1
            node = self.before[way].astype(np.int64)
            open_words = ~self.begins[node]
            word, node, seed = word[open_words], node[open_words], seed[open_words]
        after = np.cumsum(count)
        ids = np.zeros(int(after[-1]) if len(after) else 0, np.int32)
        for step, (word, piece) in enumerate(steps):
            ids[after[word] - 1 - step] = piece
        cuts = np.append(0, after)[np.append(starts, len(count))]
        return [self._spelled(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Replace unknown characters (negative) by their byte pieces."""
        if not len(ids) or ids.min() >= 0:
            return ids
        parts, last = [], 0
        for i in np.flatnonzero(ids < 0):
            letter = np.frombuffer(chr(-1 - int(ids[i])).encode("utf-8", "surrogatepass"), np.uint8)
            parts += [ids[last:i], self.bytes[letter].astype(np.int32)]
            last = i + 1
        return np.concatenate([*parts, ids[last:]])

    def decode(self, ids) -> str:
        """The text that ``ids`` were made from."""
        return b"".join([self.texts[i] for i in np.asarray(ids).tolist()]).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def _sampler(name: str, sharpness: float) -> PieceSampler:
    return PieceSampler(SparkFiles.get(name), sharpness)


def _shipped(docs: DataFrame, model_file: str) -> str:
    """Send the vocabulary file to all executors."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


class _Copies:
    """Numbers the rows of each run with the same key, over all batches of a task."""

    def __init__(self) -> None:
        self.key, self.run = None, 0

    def number(self, keys: np.ndarray) -> np.ndarray:
        place = np.arange(len(keys))
        starts = np.append(True, keys[1:] != keys[:-1])
        numbers = place - np.maximum.accumulate(np.where(starts, place, 0))
        if self.key == keys[0]:
            numbers[np.cumsum(starts) == 1] += self.run
        self.key, self.run = keys[-1], int(numbers[-1]) + 1
        return numbers


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    key: str = "doc_id",
    text: str = "text",
    sharpness: float = 1.0,
    keep_text: bool = True,
    decode: bool = False,
    vary_copies: bool = False,
) -> DataFrame:
    """``docs`` with pieces, the ids of a sampled segmentation; a column of this name is replaced.

    The segmentation depends on the row's key (a long; null counts as 0) and
    text alone. A null text gives null, an empty one no pieces. ``sharpness``:
    how strongly frequent pieces are preferred; high values come close to the
    single best segmentation. Without ``keep_text`` the text column is left out.
    With ``decode`` the pieces are decoded again, and restored tells whether that
    gave the text, character for character; null for a null text. With
    ``vary_copies``, rows with the same key that follow each other, as the copies of a
    document do after mixing, get segmentations of their own: the first one its usual
    one, the others those of further draws.
    """
    name = _shipped(docs, model_file)
    added = ["pieces", "restored"] if decode else ["pieces"]
    columns = [c for c in docs.columns if c not in (*added, *([] if keep_text else [text]))]
    number = F.coalesce(F.col(key).cast("long"), F.lit(0).cast("long"))
    rows = docs.select(*columns, F.struct(number.alias("key"), F.col(text).alias("text")).alias("pieces"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, copies = _sampler(name, sharpness), _Copies()
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                keys, texts = part.column(len(columns)).flatten()
                values, seeds = texts.to_pylist(), keys.to_numpy(zero_copy_only=False)
                if vary_copies:
                    seeds = seeds ^ (copies.number(seeds) << 40)
                found = sampler.encode(values, seeds)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(ends, np.concatenate(found), mask=texts.is_null())
                new = [pieces]
                if decode:
                    same = [None if v is None else sampler.decode(ids) == v for v, ids in zip(values, found, strict=True)]
                    new.append(pa.array(same, pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], [*columns, *added])
        sampler.forget()  # the worker process may live on for other work

    schema = docs.select(*columns).schema.add("pieces", ArrayType(IntegerType()))
    return rows.mapInArrow(encode, schema.add("restored", BooleanType()) if decode else schema)


def decode_pieces(docs: DataFrame, model_file: str, pieces: str = "pieces", sharpness: float = 1.0) -> Column:
    """A column with the texts that ``pieces`` of ``docs`` encode, character for character; null for null."""
    name = _shipped(docs, model_file)

    @F.pandas_udf("string")
    def decode(series: pd.Series) -> pd.Series:
        sampler = _sampler(name, sharpness)
        return pd.Series([None if ids is None else sampler.decode(ids) for ids in series], index=series.index, dtype=object)

    return decode(F.col(pieces))
