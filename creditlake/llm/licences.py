"""Find licence notices in documents.

A multinomial logistic regression over word n-grams tells which licence family a paragraph
belongs to, or none.  It is trained on the notices below, on changed copies of them and on
paragraphs of the corpus.  Its probabilities are calibrated on held-out paragraphs, and a
prediction counts as confirmed if most of a notice of that family stands in the paragraph.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[\w+.-]*\w")
UNKNOWN = "unknown"
CONFIRMED = 0.75
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
CC = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}


def _named(*identifiers: str) -> list[str]:
    """Lines that name a licence by its SPDX identifier."""
    return [f"{label}: {name}" for name in identifiers for label in ("SPDX-License-Identifier", "License")]


def _gnu(short: str, version: str) -> list[str]:
    """Usual notices of a GNU licence."""
    name, number = GNU[short], version.removesuffix(".0")
    published = {"2.0": "June 1991", "2.1": "February 1999", "3.0": "19 November 2007" if short == "AGPL" else "29 June 2007"}
    return [
        f"This work is licensed under the {name}, version {number}.",
        f"under the terms of the {name} as published by the Free Software Foundation, version {number}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
        f"by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
        f"{name} Version {number}, {published[version]}",
        f"Licensed under {short}v{number}.",
        f"Released under the {short} v{number}.",
        f"Licensed under the GNU {short} version {number}.",
        *_named(*(f"{short}-{version}{end}" for end in ("", "-only", "-or-later"))),
    ]


def _creative_commons(parts: str, version: str) -> list[str]:
    """Usual notices of a Creative Commons licence."""
    name = "-".join(CC[p] for p in parts.split("-"))
    kind = "International" if version == "4.0" else "Unported"
    return [
        f"CC {parts} {version}",
        f"Licensed under CC {parts} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {kind} License.",
        *_named(f"CC-{parts}-{version}"),
    ]


#: Usual notices of each licence family, and notices that grant no licence.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        *_named("MIT"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance",
        "Apache License Version 2.0, January 2004",
        *_named("Apache-2.0"),
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "governed by a BSD-style license",
        "Distributed under a BSD-style license.",
        *_named("BSD-2-Clause", "BSD-3-Clause"),
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        *_named("ISC"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        *_named("MPL-2.0"),
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        *_named("EPL-2.0"),
    ],
    "EUPL-1.2": [
        "Licensed under the EUPL, Version 1.2.",
        "Licensed under the European Union Public Licence, version 1.2.",
        *_named("EUPL-1.2"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        *_named("Unlicense"),
    ],
    "CC0-1.0": [
        "Released under CC0 1.0.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        *_named("CC0-1.0"),
    ],
    **{f"{n}-{v}": _gnu(n, v) for n, v in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))},
    **{
        f"CC-{parts}-{v}": _creative_commons(parts, v)
        for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for v in ("3.0", "4.0")
    },
    UNKNOWN: [
        "All rights reserved.",
        "The licence of this text is not known.",
        "A driving license is required for this work.",
        "See the version history of this file.",
        "The general public is free to use this work of the foundation.",
    ],
}
#: Headings of licence texts, which count only if they stand alone on a line.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD": ["BSD 2-Clause License", "BSD 3-Clause License"],
    "ISC": ["ISC License"],
}
FAMILIES = list(NOTICES)
FOUND = "array<struct<paragraph:int,family:string,probability:double,similarity:double,confirmed:boolean,text:string>>"


#: What tells alike licences apart: the kind of GNU licence, the parts of a Creative Commons one, and versions.
KIND = re.compile(r"\b(lesser general|lgpl|affero|agpl)|\b(?:by|attribution)((?:-(?:sa|nc|nd|sharealike|noncommercial|noderivatives|noderivs))*)\b")
VERSION = re.compile(r"(?:version|license|apache|pl|cc0|v|\b(?:by|attribution)(?:-[a-z]+)*)[ -]?(\d(?:\.\d)?)(?!\d)")
SAME = {"lesser general": "lgpl", "affero": "agpl", "sharealike": "sa", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd"}


#: A clause that says which licence does not hold, up to where the sentence turns or ends.
REFUSED = re.compile(
    r"\b(?:not|never|no longer|neither|cannot be|(?:is|are|was)n['’]t)\b\W+(?:\w+\W+){0,2}?"
    r"(?:licen[sc]ed|released|distributed|available|covered|governed|published|under|subject)\b"
    r"(?:(?!\bbut\b|\binstead\b|\brather\b|[.,;:!?](?!\w)).)*"
)
#: Licence identifiers that are joined to one expression.
EXPRESSION = re.compile(r"[\w.+-]+(?:\)* (?:OR|AND) \(*[\w.+-]+)+")


def _marks(text: str) -> tuple[set[str], set[str]]:
    """Kinds and versions of the licences that words in lower case name, each in one spelling."""
    names = [x for gnu, parts in KIND.findall(text) for x in (gnu, *parts.split("-")) if x]
    return {SAME.get(n, n) for n in names}, {v.removesuffix(".0") for v in VERSION.findall(text)}


def _fits(family: str, marks: tuple[set[str], set[str]]) -> bool:
    """Whether a text with these marks can grant the licence: its version is named, and its kind alone."""
    kinds, versions = _marks(family.lower())
    return kinds == marks[0] and versions <= marks[1]


def ngrams(words: list[str]) -> list[str]:
    """Words, word pairs and word triples."""
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _granting(line: str) -> list[str]:
    """The words of a line without what it says about licences that do not hold."""
    return WORD.findall(REFUSED.sub(" ", line.lower()))


TITLE_WORDS = {family: [_words(t) for t in titles] for family, titles in TITLES.items()}


@dataclass(frozen=True)
class LicenceModel:
    """Weights of each n-gram for each family, and a temperature that calibrates the result."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    temperature: float

    def probabilities(self, words: list[str]) -> np.ndarray:
        score = self.bias.copy()
        for gram in set(ngrams(words)).intersection(self.weights):
            score += self.weights[gram]
        score = np.exp((score - score.max()) / self.temperature)
        return score / score.sum()


def fit_licences(documents: DataFrame, sample: int = 2000) -> LicenceModel:
    """Train on the notices and on at most ``sample`` paragraphs of the corpus as unknown ones.

    A document gives one paragraph, cut to 2,000 characters.  A hash deals the paragraphs
    over ``sample`` slots, each of which keeps one.  Those that hold most of a notice are
    left out.  Every fifth example is held out to set the temperature.
    """
    paragraphs = F.split("text", "\n")
    chosen = F.get(paragraphs, F.pmod(F.xxhash64("text"), F.size(paragraphs)).cast("int"))
    rows = (
        documents.where("text is not null")
        .select(F.substring(chosen, 1, 2000).alias("p"))
        # Slots bound what each task shuffles, and what reaches the driver, by ``sample`` rows.
        .groupBy(F.pmod(F.xxhash64("p"), F.lit(sample)).alias("slot"))
        .agg(F.min(F.struct(F.xxhash64(F.lit(1), "p"), "p")).alias("first"))
        .select("slot", "first.p")
        .collect()
    )
    rows.sort()
    grams = {f: [set(ngrams(_words(n))) for n in notices] for f, notices in NOTICES.items()}
    examples = [(_words(r.p), UNKNOWN) for r in rows if max(_similarity(_words(r.p), grams[f]) for f in FAMILIES) < 0.5]
    headings = [words for titles in TITLE_WORDS.values() for words in titles]
    examples += [(words, family) for family, titles in TITLE_WORDS.items() for words in titles for _ in range(20)]
    for family, notices in NOTICES.items():
        for words in map(_words, notices):
            examples += [(words, family)] * 5
            examples += [(words[:i] + words[i + 1 :], family) for i in range(len(words)) if len(words) > 4]
            examples += [([*around, *words, *around[::-1]], family) for around, _ in examples[:20]]
            # Few words of a notice are no notice.
            examples += [
                (words[i : i + 2], UNKNOWN) for i in range(0, len(words) - 1, 2) if len(words) > 4 and words[i : i + 2] not in headings
            ]
    names = sorted(set().union(*(g for own in grams.values() for g in own)))
    number = {g: i for i, g in enumerate(names)}
    x = np.zeros((len(examples), len(names) + 1))
    x[:, -1] = 1
    for i, (words, _) in enumerate(examples):
        x[i, [number[g] for g in set(ngrams(words)) if g in number]] = 1
    y = np.eye(len(FAMILIES))[[FAMILIES.index(f) for _, f in examples]]
    held = np.arange(len(examples)) % 5 == 0
    weights = np.zeros((x.shape[1], len(FAMILIES)))
    step = np.zeros_like(weights)
    seen, truth = x[~held], y[~held]
    for _ in range(300):
        step = 0.9 * step + seen.T @ (truth - _softmax(seen @ weights)) / len(seen) - 1e-4 * weights
        weights = weights + 0.5 * step
    loss = lambda t: -np.log((_softmax(x[held] @ weights / t) * y[held]).sum(axis=1) + 1e-12).mean()
    temperature = min(np.geomspace(0.25, 4, 33), key=loss)
    return LicenceModel({g: weights[i] for g, i in number.items()}, weights[-1], float(temperature))


def _softmax(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _similarity(words: list[str], notices: list[set[str]]) -> float:
    """The largest share of a notice's n-grams that the words hold."""
    own = set(ngrams(words))
    return max(len(own & notice) / len(notice) for notice in notices)


def licence_notices(model: LicenceModel, text: Column) -> Column:
    """The paragraphs (lines) of ``text`` that the model takes for a licence notice, in order.

    A notice that is wrapped over several lines is one paragraph.  Each has the number of its
    first line from 0, family, probability, similarity to the nearest notice of
    the family, whether that confirms it, and its text.  Licences joined by OR or AND are all
    given, and those that a clause says do not hold are not.  NULL and empty texts have none.
    """
    grams = {f: [set(ngrams(_words(n))) for n in notices] for f, notices in NOTICES.items()}
    # Without any of these a paragraph cannot hold most of a notice.
    known = [_words(n) for f, notices in NOTICES.items() if f != UNKNOWN for n in notices]
    telling = {w for words in known for w in words if len(w) > 4 or w == max(words, key=len)} | {"mit"}

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([_found(t, model, grams, telling) for t in texts.to_pylist()], _FOUND_ARROW)

    return find(F.coalesce(text, F.lit("")))


_FOUND_ARROW = pa.list_(
    pa.struct(
        [
            ("paragraph", pa.int32()),
            ("family", pa.string()),
            ("probability", pa.float64()),
            ("similarity", pa.float64()),
            ("confirmed", pa.bool_()),
            ("text", pa.string()),
        ]
    )
)


LONGEST = max(len(_words(n)) for notices in NOTICES.values() for n in notices)


def _judged(words: list[str], model: LicenceModel, grams: dict) -> tuple[str, float, float, bool]:
    """Family, probability, similarity and confirmation of the likeliest licence."""
    chance = model.probabilities(words)
    order = [FAMILIES[i] for i in np.argsort(-chance, kind="stable")]
    likely = order[: order.index(UNKNOWN)]
    if not likely:
        return UNKNOWN, float(chance.max()), 0.0, False
    marks = _marks(" ".join(words))
    family = next((f for f in likely if _fits(f, marks)), likely[0])
    alike = 1.0 if words in TITLE_WORDS.get(family, []) else _similarity(words, grams[family])
    return family, float(chance[FAMILIES.index(family)]), alike, alike >= CONFIRMED and _fits(family, marks)


def _joined(line: str, model: LicenceModel, grams: dict) -> list[tuple[str, float, float, bool]]:
    """Every licence of an expression such as ``MIT OR Apache-2.0``; none if a part of it is unknown."""
    for expression in EXPRESSION.findall(line):
        names = re.findall(r"[\w.+-]+", re.sub(r" (?:OR|AND) ", " ", expression))
        judged = {j[0]: j for j in (_judged(_words(f"SPDX-License-Identifier: {name}"), model, grams) for name in names)}
        if all(confirmed for *_, confirmed in judged.values()):
            return list(judged.values())
    return []


def _found(text: str, model: LicenceModel, grams: dict, telling: set[str]) -> list[dict]:
    out = []
    lines = text.split("\n")
    done = 0
    for i, line in enumerate(lines):
        if i < done or telling.isdisjoint(_words(line)):
            continue
        words = _granting(line)
        best, end = _judged(words, model, grams), i + 1
        # A notice may go on in the next lines; the lines that hold most of it count.
        j = i + 1
        while j < len(lines) and len(words) < LONGEST and (more := _granting(lines[j])) and len(more) < LONGEST:
            words, j = words + more, j + 1
            longer = _judged(words, model, grams)
            if longer[3] and (not best[3] or longer[0] == best[0] and longer[2] > best[2]):
                best, end = longer, j
        for family, probability, alike, confirmed in _joined(line, model, grams) or [best]:
            if family == UNKNOWN:
                continue
            done = end
            out.append(
                {
                    "paragraph": i,
                    "family": family,
                    "probability": probability,
                    "similarity": alike,
                    "confirmed": confirmed,
                    "text": "\n".join(lines[i:end]),
                }
            )
    return out
