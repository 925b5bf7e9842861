"""Rewrites documents for fill-in-the-middle training: the middle moves behind what surrounds it.

Where a text may be cut is kept in a :class:`BoundarySet`, the byte positions
at which a unit (a character, word or line) begins. Cuts are drawn by number of
the unit, and the set gives their positions without decoding the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks what follows as prefix, suffix or middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_SPAN = 1 << 16
_ARRAY_MAX = 4096
_ROWS = 512


class _Array:
    """Few positions: their low 16 bits."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class _Runs:
    """Stretches of consecutive positions: their first ones, and how many positions come before each."""

    def __init__(self, places: np.ndarray, firsts: np.ndarray):
        self.first, self.before = places[firsts].astype(np.uint16), firsts.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


class _Bitmap:
    """Many scattered positions: one bit for each possible one, and how many are set before each 64 of them."""

    def __init__(self, inside: np.ndarray):
        self.bits = np.packbits(inside, bitorder="little")
        words = np.bitwise_count(np.pad(self.bits, (0, -len(self.bits) % 8)).view(np.uint64)).astype(np.int64)
        self.before = (np.cumsum(words) - words).astype(np.uint16)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, side="right")) - 1
        ones = np.flatnonzero(np.unpackbits(self.bits[8 * word : 8 * word + 8], bitorder="little"))
        return 64 * word + int(ones[rank - int(self.before[word])])


def _container(inside: np.ndarray) -> _Array | _Runs | _Bitmap:
    """The smallest form for the positions that are true in ``inside``."""
    places = np.flatnonzero(inside)
    firsts = np.flatnonzero(np.append(True, np.diff(places) != 1))
    size = min(2 * len(places), _SPAN // 8)
    if 4 * len(firsts) < size:
        return _Runs(places, firsts)
    return _Array(places) if len(places) <= _ARRAY_MAX else _Bitmap(inside)


class BoundarySet:
    """Where the units of a UTF-8 text begin, and its end, as a compressed set of byte positions.

    The set is split by the upper bits of the positions; each part is an array,
    a bitmap or a list of runs, whichever is smallest. ``unit`` is ``character``
    (code point), ``word`` (with the white space before it) or ``line``.
    """

    def __init__(self, text: bytes, unit: str = "character"):
        data = np.frombuffer(text, np.uint8)
        self.keys, self.parts, counts = [], [], []
        for start in range(0, len(data) + 1, _SPAN):
            inside = _begins(data, start, min(start + _SPAN, len(data) + 1), unit)
            count = int(np.count_nonzero(inside))
            if count:
                self.keys.append(start)
                self.parts.append(_container(inside))
                counts.append(count)
        self.until = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.until[-1])

    def select(self, rank: int) -> int:
        """The position with ``rank`` smaller ones in the set."""
        part = int(np.searchsorted(self.until, rank, side="right"))
        return self.keys[part] + self.parts[part].select(rank - (int(self.until[part - 1]) if part else 0))


def _begins(data: np.ndarray, start: int, stop: int, unit: str) -> np.ndarray:
    """Whether a unit begins at each position from ``start`` on; the text's first position and its end always count."""
    inside = np.ones(stop - start, bool)
    here = data[start:stop]
    if unit == "character":
        inside[: len(here)] = (here & 0xC0) != 0x80
    else:
        before = data[max(start - 1, 0) : stop - 1]
        skip = int(start == 0)
        if unit == "line":
            inside[skip:] = before == 10
        elif unit == "word":
            space = (before == 32) | ((before >= 9) & (before <= 13))
            inside[skip : len(here)] = ~space[: len(here) - skip] & ((here[skip:] == 32) | ((here[skip:] >= 9) & (here[skip:] <= 13)))
        else:
            raise ValueError(f"unknown unit {unit!r}")
        if stop == len(data) + 1:
            inside[-1] = True
    return inside


def draws(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32, fixed by the seed and a row's key."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(
    text: bytes, key: int | None, seed: int = 1, plain: int = 10, suffix_first: int = 20, unit: str = "character"
) -> tuple[bytes, str, int, int | None, int | None]:
    """(new text, form, number of units, units of the prefix, units of the middle) of one UTF-8 text; see :func:`fill_in_middle`."""
    bounds = BoundarySet(text, unit)
    units = len(bounds) - 1
    one, other, keep, order = draws(key, seed)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or keep % 100 >= 100 - plain or any(m in text for m in marks):
        return text, "plain", units, None, None
    first, last = sorted((one % (units + 1), other % (units + 1)))
    a, b = bounds.select(first), bounds.select(last)
    parts = [marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]]
    form = "spm" if order % 100 < suffix_first else "psm"
    if form == "spm":
        parts[:2] = parts[1::-1]
    return b"".join(parts), form, units, first, last - first


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain: int = 10,
    suffix_first: int = 20,
    unit: str = "character",
) -> DataFrame:
    """``docs`` with the text cut in three and rearranged as ``infill``, and with form, units, prefix_units and middle_units.

    Cuts depend on ``seed`` and the row's key alone and fall between units:
    characters, words or lines. ``plain`` percent of the rows keep their text
    (form ``plain``), as do empty texts and those that contain a mark; prefix_units
    and middle_units are null then. Of the others, ``suffix_first`` percent are
    suffix, prefix, middle (``spm``), the rest prefix, suffix, middle (``psm``).
    A null text counts as empty; rows with a null key all draw the same numbers.
    Columns that have one of the new names are replaced.
    """
    added = ["infill", "form", "units", "prefix_units", "middle_units"]
    columns = [c for c in docs.columns if c not in added]
    given = F.struct(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    rows = docs.select(*columns, given.alias("infill"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                keys, texts = part.column(len(columns)).flatten()
                new = [
                    rearrange(t.as_buffer().to_pybytes(), k.as_py(), seed, plain, suffix_first, unit)
                    for k, t in zip(keys, texts, strict=True)
                ]
                infill, form, units, prefix, middle = zip(*new, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:-1],
                        pa.array(infill, pa.binary()).cast(pa.string()),
                        pa.array(form, pa.string()),
                        *(pa.array(n, pa.int64()) for n in (units, prefix, middle)),
                    ],
                    [*columns, *added],
                )

    schema = docs.select(*columns).schema.add("infill", "string").add("form", "string")
    return rows.mapInArrow(run, schema.add("units", "long").add("prefix_units", "long").add("middle_units", "long"))


def restored_text(infill: str = "infill", form: str = "form") -> Column:
    """The text that :func:`fill_in_middle` made ``infill`` from, character for character."""
    whole = F.col(infill)
    body = F.substr(whole, F.lit(len(PREFIX) + 1))
    middle = F.split_part(whole, F.lit(MIDDLE), F.lit(2))
    around = F.split_part(body, F.lit(MIDDLE), F.lit(1))

    def piece(mark: str, number: int) -> Column:
        return F.split_part(around, F.lit(mark), F.lit(number))

    return (
        F.when(F.col(form) == "psm", F.concat(piece(SUFFIX, 1), middle, piece(SUFFIX, 2)))
        .when(F.col(form) == "spm", F.concat(piece(PREFIX, 2), middle, piece(PREFIX, 1)))
        .otherwise(whole)
    )
