"""Hashed word and byte n-gram features of whole batches of texts, computed with numpy.

Texts are joined into one byte array per block, so the cost of a feature is a
few array operations for all documents of the block instead of a Python loop
over words. Blocks hold about a quarter of a megabyte, so memory stays flat however many
rows an Arrow batch has; one longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Between texts: long enough that no n-gram of up to four bytes reaches from one text into the next.
GAP = b"\n\n\n"
BLOCK_BYTES = 1 << 18
BLOCK_TEXTS = 256

_random = np.random.default_rng(20)
_BYTE_KEYS = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_KEYS = _BYTE_KEYS[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ORDER_KEYS = _random.integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Block:
    """Consecutive texts as one byte array; ``starts[i]`` is where text ``i`` begins. A null text counts as empty."""

    def __init__(self, texts: Sequence[str | None]):
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        self.size = len(encoded)
        self.data = np.frombuffer(GAP + GAP.join(encoded) + GAP, dtype=np.uint8)
        lengths = np.fromiter(map(len, encoded), np.int64, self.size) + len(GAP)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])

    def words(self, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(text index, 64-bit hash) of every word in order; words end at ASCII white space."""
        inside = ~_SPACE[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        if not len(begins):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        lengths = ends - begins
        offsets = np.cumsum(lengths) - lengths
        letters = self.data[inside]
        place = np.arange(len(letters), dtype=np.int64) - np.repeat(offsets, lengths)
        powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _BASE))
        keys = (_LOWER_KEYS if lower else _BYTE_KEYS)[letters]
        hashes = np.add.reduceat(keys * powers[place], offsets)
        return np.searchsorted(self.starts, begins, side="right") - 1, mix(hashes)

    def byte_ngrams(self, n: int, table: np.ndarray | None = None) -> np.ndarray:
        """A 32-bit hash of the ``n`` bytes from each position on (the last positions wrap into the closing gap)."""
        data = self.data if table is None else table[self.data]
        hashes = data.astype(np.uint32)
        for k in range(1, n):
            hashes = hashes * np.uint32(0x01000193)
            hashes[: len(data) - k] ^= data[k:]
        hashes *= np.uint32(0x9E3779B1)
        return hashes ^ (hashes >> np.uint32(15))


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[slice, Block]]:
    """Cut a batch into blocks of bounded size; every text is whole."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if i > start and (size + length > BLOCK_BYTES or i - start >= BLOCK_TEXTS):
            yield slice(start, i), Block(texts[start:i])
            start, size = i, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts)), Block(texts[start:])


def word_ngrams(owner: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``n`` words that lies inside one text."""
    if len(words) < n:
        return owner[:0], words[:0]
    last = len(words) - n + 1
    hashes = np.zeros(last, np.uint64)
    for k in range(n):
        hashes += words[k : k + last] * _ORDER_KEYS[k]
    whole = owner[:last] == owner[n - 1 :]
    return owner[:last][whole], mix(hashes[whole])
