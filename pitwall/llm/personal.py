"""Finds personal data in texts: email addresses, IP addresses, card numbers and phone numbers.

What is written in the usual way is found by patterns and always kept. Other
spellings, such as a phone number without its country code, are found by a
semi-Markov conditional random field: it scores whole candidate spans by their
shape, digits and surroundings, and one pass over a stretch of text chooses the
best boundaries and kinds of all spans together. Spans have a bounded number of
tokens, and only stretches around digits and at-signs are looked at, so the
work grows with the text and not with its square.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# -- usual spellings -----------------------------------------------------------
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits is tried once, from its first digit, so long ones take no longer than their length.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that card numbers have."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def usual_spans(text: str) -> list[Span]:
    """(kind, start, end) of all data written in the usual way, by kind and then by place; ends are exclusive."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > free and _LOCAL.match(text[start - 1]):
                start -= 1
            if start < at:
                found.append(("email", start, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


# -- candidates ----------------------------------------------------------------
#: Longest candidate, in tokens.
LONGEST = 16
_BUCKETS = 1 << 13
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_CUE = re.compile(r"[0-9@]|[(\[]at[)\]]")
_CHUNK = re.compile(r"\S+")
# Numbers in up to seven groups, or an address without spaces.
_CANDIDATE = re.compile(r"\+?\(?[0-9]+(?:[ ().\[\]/-]{1,3}[0-9]+){0,6}|[\w.+%-]+(?:@|[(\[]at[)\]])[\w.()\[\]-]*\w", re.ASCII)
_LABELS = len(KINDS) + 1  # the first one is text outside all spans


@dataclass
class Stretch:
    """A stretch of text with its tokens and candidate spans; a candidate covers the tokens ``first`` to ``last`` - 1."""

    starts: list[int]
    ends: list[int]
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray

    def __post_init__(self):
        """Candidates by the boundary where they start, and by the one where they end."""
        places = np.arange(len(self.starts) + 2)
        self._from = np.searchsorted(self.first, places)
        self._by_end = np.argsort(self.last, kind="stable")
        self._until = np.searchsorted(self.last[self._by_end], places)

    def starting(self, at: int) -> slice:
        return slice(self._from[at], self._from[at + 1])

    def ending(self, at: int) -> np.ndarray:
        return self._by_end[self._until[at] : self._until[at + 1]]


def _features(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a whole span and of what stands beside it."""
    span = text[start:end]
    digits = _digits(span)
    letters = any(c.isalpha() for c in span)
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "0", re.sub("[A-Za-z0-9]*[A-Za-z][A-Za-z0-9]*", "a", span)))
    groups = "-".join(str(len(g)) for g in re.findall("[0-9]+", span)[:6])
    before = text[max(0, start - 24) : start]
    words = re.findall(r"[^\W\d_]+", before.lower())
    at = bool(re.search(r"@|[(\[]at[)\]]", span))
    checked = len(digits) >= 12 and passes_luhn(digits)
    numbers = re.fullmatch(r"[0-9]+(\.[0-9]+){3}", span) is not None and _octets(span)
    found = (
        "any", f"shape {shape[:24]}", f"groups {groups} {letters}", f"digits {min(len(digits), 20)} {letters}",
        f"at {at} {'.' in span or 'dot' in span}", f"checked {len(digits)} {checked} {letters}", f"octets {numbers}",
        f"before {before[-1:].isspace() or not before} {before.strip()[-1:]}", f"after {text[end : end + 1].isspace()} {text[end : end + 2].strip()}",
        f"word {words[-1] if words else ''}", f"ends {span[0] if not span[0].isalnum() else 'w'} {span[-1] if not span[-1].isalnum() else 'w'}",
        f"balanced {span.count('(') == span.count(')')} {span.count('[') == span.count(']')}",
    )
    return [zlib.crc32(f.encode()) % _BUCKETS for f in found]


def stretches(text: str, taken: Sequence[tuple[int, int]] = ()) -> Iterator[Stretch]:
    """Stretches of neighbouring chunks that hold a digit or an at-sign, with all candidates that don't touch ``taken``."""
    cue = _CUE.search(text)
    chunks: list[tuple[int, int]] = []
    while cue:
        start = cue.start()
        while start and not text[start - 1].isspace() and cue.start() - start < 64:
            start -= 1
        chunk = _CHUNK.match(text, start)
        if chunks and (start - chunks[-1][1] > 1 or text[chunks[-1][1] : start] == "\n"):
            yield from _stretch(text, chunks, taken)
            chunks = []
        chunks.append(chunk.span())
        cue = _CUE.search(text, chunk.end())
    if chunks:
        yield from _stretch(text, chunks, taken)


def _covered(tokens: list[tuple[int, int]], taken: Sequence[tuple[int, int]]) -> list[bool]:
    """Whether each token touches one of the places in ``taken``."""
    covered, place = [], bisect_right(taken, tokens[0][0], key=lambda s: s[1])
    for start, end in tokens:
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        covered.append(place < len(taken) and taken[place][0] < end)
    return covered


def _merged(spans: Sequence[Span]) -> list[tuple[int, int]]:
    """The places that spans cover, in order and apart from each other."""
    places: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if places and start <= places[-1][1]:
            start, end = places[-1][0], max(places.pop()[1], end)
        places.append((start, end))
    return places


def _stretch(text: str, chunks: list[tuple[int, int]], taken: Sequence[tuple[int, int]]) -> Iterator[Stretch]:
    tokens = [m.span() for m in _TOKEN.finditer(text, chunks[0][0], chunks[-1][1])]
    covered = _covered(tokens, taken)
    first, last, features = [], [], []
    for i, (start, _) in enumerate(tokens):
        if covered[i] or not (text[start].isalnum() or text[start] in "+(") or (start and text[start - 1].isalnum()):
            continue
        for j in range(i, min(i + LONGEST, len(tokens))):
            end = tokens[j][1]
            if covered[j] or end - start > 80 or not text[tokens[j][0]].isascii():
                break
            whole = text[end - 1].isalnum() and not text[end : end + 1].isalnum()
            if whole and end - start > 6 and _CANDIDATE.fullmatch(text, start, end):
                first.append(i)
                last.append(j + 1)
                features.append(_features(text, start, end))
    if first:
        yield Stretch([a for a, _ in tokens], [b for _, b in tokens], np.array(first), np.array(last), np.array(features))


# -- the random field ------------------------------------------------------------
@dataclass
class SpanModel:
    """Weights of span features for each kind, and of each kind following another."""

    weights: np.ndarray
    follows: np.ndarray

    def scores(self, stretch: Stretch) -> np.ndarray:
        """A score for each candidate and label; candidates are never outside text."""
        scores = self.weights[stretch.features].sum(1)
        scores[:, 0] = -np.inf
        return scores

    def _forward(self, stretch: Stretch, scores: np.ndarray, total) -> tuple[np.ndarray, np.ndarray]:
        """For each token boundary: the summed (or best) score of all ways to get there by last label, and of going on with each label."""
        size = len(stretch.starts)
        here, onward = np.full((size + 1, _LABELS), -np.inf), np.full((size + 1, _LABELS), -np.inf)
        here[0, 0] = 0
        outside = np.append(0.0, np.full(_LABELS - 1, -np.inf))
        for at in range(size + 1):
            if at:
                ending = stretch.ending(at)
                ways = np.vstack([onward[at - 1] + outside, onward[stretch.first[ending]] + scores[ending]])
                here[at] = total(ways, 0)
            onward[at] = total(here[at][:, None] + self.follows, 0)
        return here, onward

    def _backward(self, stretch: Stretch, scores: np.ndarray) -> np.ndarray:
        """For each token boundary and label before it, the summed score of all ways to the end."""
        size = len(stretch.starts)
        rest = np.full((size + 1, _LABELS), -np.inf)
        rest[size] = 0
        for at in range(size - 1, -1, -1):
            starting = stretch.starting(at)
            ways = scores[starting] + rest[stretch.last[starting]]
            outside = np.append(rest[at + 1, 0], np.full(_LABELS - 1, -np.inf))
            rest[at] = _log_sum(self.follows + _log_sum(np.vstack([outside, ways]), 0), 1)
        return rest

    def chances(self, stretch: Stretch) -> tuple[np.ndarray, np.ndarray]:
        """How likely each candidate is a span of each kind, and how often each label is expected to follow another."""
        scores = self.scores(stretch)
        here, onward = self._forward(stretch, scores, _log_sum)
        rest = self._backward(stretch, scores)
        whole = _log_sum(here[-1], 0)
        spans = np.exp(onward[stretch.first] + scores + rest[stretch.last] - whole)
        pairs = np.zeros((_LABELS, _LABELS))
        steps = np.arange(len(stretch.starts))
        outside = np.full((len(steps), _LABELS), -np.inf)
        outside[:, 0] = rest[steps + 1, 0]
        for first, ahead in ((stretch.first, scores + rest[stretch.last]), (steps, outside)):
            pairs += np.exp(here[first][:, :, None] + self.follows + ahead[:, None, :] - whole).sum(0)
        return spans, pairs

    def best(self, stretch: Stretch, sure: float) -> list[Span]:
        """The spans of the best way through the stretch that are also likely by themselves."""
        scores = self.scores(stretch)
        here, onward = self._forward(stretch, scores, np.max)
        at, label, found = len(stretch.starts), int(np.argmax(here[-1])), []
        while at:
            if label:
                ending = stretch.ending(at)
                pick = int(ending[np.argmax(onward[stretch.first[ending], label] + scores[ending, label])])
                found.append((pick, label))
                at = int(stretch.first[pick])
            else:
                at -= 1
            label = int(np.argmax(here[at] + self.follows[:, label]))
        if not found:
            return []
        likely = self.chances(stretch)[0]
        return [
            (KINDS[label - 1], stretch.starts[stretch.first[i]], stretch.ends[stretch.last[i] - 1])
            for i, label in reversed(found) if likely[i, label] >= sure
        ]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.max(values, axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - top).sum(axis)) + np.squeeze(top, axis)


def fit_span_model(examples: Sequence[tuple[str, Sequence[Span]]], rounds: int = 3, step: float = 0.3, seed: int = 1) -> SpanModel:
    """Learn from texts with their labelled spans, by gradient ascent on the likelihood of the labels (AdaGrad)."""
    model = SpanModel(np.zeros((_BUCKETS, _LABELS)), np.zeros((_LABELS, _LABELS)))
    known = []
    for text, spans in examples:
        labels = {(start, end): KINDS.index(kind) + 1 for kind, start, end in spans}
        for stretch in stretches(text):
            places = [(stretch.starts[a], stretch.ends[b - 1]) for a, b in zip(stretch.first, stretch.last, strict=True)]
            known.append((stretch, np.array([labels.get(place, 0) for place in places])))
    seen, seen_pairs = np.full_like(model.weights, 1e-6), np.full_like(model.follows, 1e-6)
    order = random.Random(seed)
    for _ in range(rounds):
        order.shuffle(known)
        for stretch, labels in known:
            spans, pairs = model.chances(stretch)
            change = -spans
            change[np.flatnonzero(labels), labels[labels > 0]] += 1
            used, where = np.unique(stretch.features, return_inverse=True)
            gradient = -1e-3 * model.weights[used]
            np.add.at(gradient, where.reshape(stretch.features.shape), change[:, None, :])
            seen[used] += gradient**2
            model.weights[used] += step * gradient / np.sqrt(seen[used])
            pairs = _followed(stretch, labels) - pairs - 1e-3 * model.follows
            seen_pairs += pairs**2
            model.follows += step * pairs / np.sqrt(seen_pairs)
    return model


def _followed(stretch: Stretch, labels: np.ndarray) -> np.ndarray:
    """How often each label follows another in the labelled stretch."""
    spans = {int(stretch.first[i]): (int(stretch.last[i]), int(labels[i])) for i in np.flatnonzero(labels)}
    pairs, at, before = np.zeros((_LABELS, _LABELS)), 0, 0
    while at < len(stretch.starts):
        at, label = spans.get(at, (at + 1, 0))
        pairs[before, label] += 1
        before = label
    return pairs


# -- examples to learn from --------------------------------------------------------
def made_up_examples(count: int = 600, seed: int = 1) -> list[tuple[str, list[Span]]]:
    """Made-up lines with personal data in usual and unusual spellings, and with other numbers that aren't any."""
    rnd = random.Random(seed)

    def number(size: int) -> str:
        return "".join(rnd.choices("0123456789", k=size))

    def word() -> str:
        return "".join(rnd.choices("abcdefghilmnoprstuvw", k=rnd.randint(2, 9)))

    def email() -> str:
        at, dot = rnd.choice([("@", "."), ("@", "."), ("(at)", "."), ("[at]", "."), ("(at)", "(dot)"), ("[at]", "[dot]")])
        return f"{word()}{rnd.choice(['', '.' + word(), number(2)])}{at}{word()}{dot}{rnd.choice(['com', 'org', 'example' + dot + 'net'])}"

    def card(good: bool = True) -> str:
        digits = next(d for d in iter(lambda: number(16), None) if passes_luhn(d) == good)
        return rnd.choice(["", " ", "-", ".", "/"]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area, local = number(3), f"{number(3)}{rnd.choice('-. ')}{number(4)}"
        return rnd.choice([f"+{number(1)} ({area}) {local}", f"({area}) {local}", f"{number(1)} ({area}) {local}", f"00{number(2)} {area} {local}", f"+{number(2)}/{area}/{number(7)}"])

    def address() -> str:
        return ".".join(str(rnd.randint(0, 255)) for _ in range(4))

    def other() -> str:
        return rnd.choice([
            lambda: number(rnd.randint(5, 24)), lambda: card(False), lambda: f"{rnd.randint(1900, 2090)}-{number(2)}-{number(2)}",
            lambda: f"{rnd.randint(1900, 2090)}-{rnd.randint(1900, 2090)}", lambda: f"{number(1)}.{number(8)}", lambda: f"{number(3)},{number(3)},{number(3)}",
            lambda: f"{number(2)}:{number(2)}:{number(2)}", lambda: ".".join(str(rnd.randint(256, 999)) for _ in range(4)), lambda: f"v{number(1)}.{number(2)}.{number(3)}",
            lambda: f"{number(3)} {number(3)} {number(2)}", lambda: f"{number(4)}-{number(4)}", lambda: f"@{word()}{number(2)}", lambda: f"{number(3)}-{number(1)}-{number(5)}-{number(3)}-{number(1)}",
            lambda: "".join(rnd.choices("0123456789abcdef", k=32)), lambda: f"{word()}_{number(6)}", lambda: f"({rnd.randint(1900, 2090)}) {number(3)}",
        ])()

    made, makers = [], {"email": email, "ip": address, "card": card, "phone": phone}
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rnd.randint(0, 4))), []
        for _ in range(rnd.randint(1, 3)):
            text += rnd.choice([" ", " ", ": ", " (", "\n", ", "]) if text else ""
            kind = rnd.choice([*KINDS, None, None, None, None])
            value = makers[kind]() if kind else other()
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rnd.choice(["", " ", ".", ",", ")"]) + "".join(f" {word()}" for _ in range(rnd.randint(0, 3)))
        made.append((text, spans))
    return made


# -- whole tables --------------------------------------------------------------------
def personal_spans(text: str | None, model: SpanModel, sure: float = 0.8) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, usual) of all personal data in a text, by kind and then by place."""
    if not text or not _CUE.search(text):
        return []
    usual = usual_spans(text)
    added = [span for stretch in stretches(text, _merged(usual)) for span in model.best(stretch, sure)]
    spans = [(*span, True) for span in usual] + [(*span, False) for span in added]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, text: str = "text", sure: float = 0.8) -> DataFrame:
    """``docs`` with personal, the kind, start, end and usual of every span found; a column of this name is replaced.

    Places count code points, ends are exclusive. ``usual`` marks spans that a
    pattern found; these may overlap spans of other kinds. The model adds spans
    that it gives a chance of at least ``sure`` and that touch none of them;
    without a ``model``, one is learned from made-up examples. A null or empty
    text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fit_span_model(made_up_examples()))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, usual: boolean>>")
    def find(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            found = [[dict(zip(("kind", "start", "end", "usual"), s, strict=True)) for s in personal_spans(t, shared.value, sure)] for t in texts]
            yield pd.Series(found, index=texts.index, dtype=object)

    return docs.withColumn("personal", find(F.col(text)))
