"""Find licence notices in texts and name the licence family.

A logistic regression over sparse word n-grams is trained on standard notices of
each family, whole and in part, against other paragraphs of the same corpus. A
paragraph whose best family stays below a calibrated probability is unknown. What
the classifier names is compared with the notices themselves, which confirms it or not.

Only n-grams of the notices have weights, so a paragraph without any of their
rarer words is settled by a set operation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.sampling import fraction_of

#: Customary notices by licence family, as their licences or publishers word them.
NOTICES = {
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher.",
    ],
}
UNKNOWN = "unknown"
_WORD = re.compile(r"[^\W_]+(?:[.][0-9]+)*")
#: Where one notice of a line may end and the next begin: after a sentence, and between the parts of a dual licence.
_SENTENCE = re.compile(r"(?<=[.;!?])\s+(?=[A-Z])|\s+(?:or|OR|and|AND)\s+(?=(?:(?:under|the|licensed)\s+)*[A-Z])")


def _words(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


def _grams(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


@dataclass(frozen=True)
class LicenceModel:
    """Weights by n-gram and class; the last class is any other paragraph. ``cue_words``: at least one stands in every notice."""

    families: tuple[str, ...]
    index: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    least: float
    cue_words: frozenset[str]
    templates: tuple[tuple[int, frozenset[str]], ...]

    def probabilities(self, grams: set[str]) -> np.ndarray:
        own = [self.index[g] for g in grams if g in self.index]
        logits = self.bias + self.weights[own].sum(0) / np.sqrt(max(len(own), 1))
        logits = np.exp(logits - logits.max())
        return logits / logits.sum()

    def judge(self, words: list[str]) -> tuple[int, float, float] | None:
        """(family, probability, template share) of a passage with cue words; None if it is no notice."""
        cues = [i for i, w in enumerate(words) if w in self.cue_words]
        # A notice may stand inside a longer passage: the classifier looks at the words around the cues.
        grams = _grams(words[max(0, cues[0] - 12) : cues[-1] + 13])
        chances = self.probabilities(grams)
        if chances[-1] >= 0.5:
            return None
        best = int(chances[:-1].argmax())
        return best, float(chances[best]), max(len(grams & t) / len(t) for family, t in self.templates if family == best)

    def notices(self, paragraph: str) -> list[tuple[int, float, float]]:
        """The notices of a paragraph: one for each run of sentences that name the same family."""
        whole = _words(paragraph)
        if self.cue_words.isdisjoint(whole):
            return []
        runs: list[tuple[list[str], tuple[int, float, float]]] = []
        for sentence in _SENTENCE.split(paragraph):
            words = _words(sentence)
            if self.cue_words.isdisjoint(words) or (found := self.judge(words)) is None:
                continue
            if runs and runs[-1][1][0] == found[0]:
                words = runs.pop()[0] + words
                found = self.judge(words) or found
            runs.append((words, found))
        sure = [found for _, found in runs if found[1] >= self.least]
        if len({family for family, _, _ in sure}) > 1:
            return sure
        together = self.judge(whole)
        return [together] if together else sure

    def scan(self, text: str) -> list[tuple[int, str, float, float, bool, str]]:
        """(paragraph number, family, probability, template share, confirmed, paragraph) of each notice."""
        found = []
        if self.cue_words.isdisjoint(_WORD.findall(text.lower())):
            return found
        for number, paragraph in enumerate(text.split("\n")):
            for family, chance, share in self.notices(paragraph):
                named = chance >= self.least
                found.append((number, self.families[family] if named else UNKNOWN, chance, share, bool(named and share >= 0.6), paragraph))
        return found


def _examples(other: list[str], seed: int, most_words: int) -> tuple[list[set[str]], np.ndarray, np.ndarray]:
    """n-grams, class and whether held out: notices whole, cut short and between foreign words, and other paragraphs."""
    random = np.random.default_rng(seed)
    foreign = [words for words in map(_words, other) if words] or [["text"]]
    rows, classes, held = [], [], []
    for family, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = _words(notice)
            for copy in range(30):
                cut = random.integers(0, max(1, len(words) // 5), 2) if copy else (0, 0)
                part = words[cut[0] : len(words) - cut[1]]
                if copy % 3 == 2:
                    around = foreign[random.integers(len(foreign))]
                    part = around[:10] + part + around[-10:]
                rows.append(_grams(part))
                classes.append(family)
                held.append(copy % 5 == 4)
    for i, words in enumerate(foreign):
        rows.append(_grams(words[:most_words]))
        classes.append(len(NOTICES))
        held.append(i % 5 == 4)
    return rows, np.array(classes), np.array(held)


def fit_licence_model(
    docs: DataFrame, text: str = "text", key: str = "doc_id", others: int = 2000, seed: int = 3, most_words: int = 60
) -> LicenceModel:
    """Train on the notices and on lines without cue words, the longest one of each of about ``others`` documents.

    A line counts as an example with its first ``most_words`` words, about the length
    of a notice. This bounds what is learned from; scans read whole texts.

    The least probability of a named family is calibrated on held-out examples:
    the value that all but one in a hundred correctly named ones reach.
    """
    common = {w for notices in NOTICES.values() for n in notices for w in _words(n)}
    cues = frozenset(w for w in common if re.match(r"licen[sc]e|spdx|reserved|redistribut|permi|copy|public|reproduc", w))
    count = docs.count()
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: ~F.lower(line).rlike("|".join(sorted(cues))))
    longest = F.substring(F.array_max(F.transform(lines, lambda x: F.struct(F.length(x), x.alias("line"))))["line"], 1, 9 * most_words)
    sample = docs.filter(fraction_of(F.col(key)) < F.lit(others / max(count, 1))).select(longest.alias("line"))
    other = sorted(r.line for r in sample.filter("line is not null").collect())
    rows, classes, held = _examples(other, seed, most_words)

    index: dict[str, int] = {}
    for grams, c in zip(rows, classes, strict=True):
        if c < len(NOTICES):
            for gram in sorted(grams):
                index.setdefault(gram, len(index))
    bags = [np.array([index[g] for g in sorted(grams) if g in index], int) for grams in rows]
    weights, bias = np.zeros((len(index), len(NOTICES) + 1)), np.zeros(len(NOTICES) + 1)
    random, training = np.random.default_rng(seed), np.flatnonzero(~held)
    for epoch in range(12):
        rate = 0.5 * (1 - epoch / 12)
        for i in random.permutation(training):
            scale = 1 / np.sqrt(max(len(bags[i]), 1))
            logits = bias + weights[bags[i]].sum(0) * scale
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[classes[i]] -= 1
            weights[bags[i]] -= rate * scale * error
            bias -= 0.1 * rate * error
    templates = tuple((f, frozenset(_grams(_words(n)))) for f, notices in enumerate(NOTICES.values()) for n in notices)
    model = LicenceModel(tuple(NOTICES), index, weights, bias, 0.0, cues, templates)
    sure = [p.max() for i in np.flatnonzero(held & (classes < len(NOTICES))) if (p := model.probabilities(rows[i])).argmax() == classes[i]]
    least = float(np.quantile(sure, 0.01)) if sure else 0.5
    return LicenceModel(tuple(NOTICES), index, weights, bias, least, cues, templates)


def find_licences(docs: DataFrame, model: LicenceModel, text: str = "text") -> DataFrame:
    """``docs`` with licences (an array of notices) and licence, the family of the surest confirmed one; such columns are replaced.

    Each notice has paragraph (the line's number from 0), family (or ``unknown``),
    probability, template_share, confirmed and its line. Lines are paragraphs; one
    that names several families, in sentences of their own or as a choice, has a notice for each. A
    null text or one without notices has an empty array and a null licence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["paragraph", "family", "probability", "template_share", "confirmed", "line"]
    kind = "array<struct<paragraph int, family string, probability double, template_share double, confirmed boolean, line string>>"

    @F.pandas_udf(kind)
    def scan(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            found = [[dict(zip(names, f, strict=True)) for f in shared.value.scan(t)] if t else [] for t in texts]
            yield pd.Series(found, index=texts.index, dtype=object)

    scanned = docs.withColumn("licences", scan(F.col(text)))
    sure = F.transform(
        F.filter("licences", lambda x: x["confirmed"]), lambda x: F.struct(x["probability"], x["template_share"], x["family"].alias("family"))
    )
    return scanned.withColumn("licence", F.array_max(sure)["family"])
