"""Quality, toxicity, licences and token counts. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from creditlake.llm import crf, licences, quality, tokens, toxicity

DOCS = "doc_id bigint, text string, score string, label string"
WORDS = "the river runs past old houses while children play near water and birds sing over green fields".split()


def corpus(n: int, spoil) -> list[tuple]:
    """Invented sentences; every third text is changed by ``spoil``."""
    draw = random.Random(7)
    rows = []
    for i in range(n):
        words = draw.choices(WORDS, k=60)
        rows.append((i, " ".join(spoil(words, draw) if i % 3 == 0 else words), "extra", "extra"))
    return rows


def accuracy(rows, threshold: float) -> float:
    return sum((r.value >= threshold) == bool(r.truth) for r in rows) / len(rows)


def test_quality_separates_unseen_documents(spark):
    rows = corpus(360, lambda words, draw: [w.upper() + "!!" for w in words])
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None), (901, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id bigint, quality int")
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", model.score().alias("value"), (F.col("doc_id") % 3 > 0).alias("truth")).collect()
    assert len(scored) == 363
    assert all(0 <= r.value <= 1 for r in scored)
    assert accuracy([r for r in scored if 240 <= r.doc_id < 900], 0.5) > 0.95


def test_quality_without_labels_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert docs.select(quality.fit_quality(docs, labels).score()).first()[0] == pytest.approx(0.5)


def test_toxicity_scores_unseen_documents_and_marks_spans(spark):
    def insult(words, draw):
        for at in draw.sample(range(60), 4):
            words[at] = "blockhead" + draw.choice(["", "s", "ed"])
        return words

    rows = corpus(360, insult)
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "A Blockhead, blockheads!", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = docs.select("doc_id", "text", model.found().alias("f"), (F.col("doc_id") % 3 == 0).alias("truth"))
    scored = found.select("*", model.score(F.col("f.strength")).alias("value")).collect()
    assert accuracy([r for r in scored if 240 <= r.doc_id < 900], 0.5) > 0.95
    last = next(r for r in scored if r.doc_id == 901)
    assert [last.text[s.start : s.end] for s in last.f.spans] == ["Blockhead, blockheads"]
    assert next(r for r in scored if r.doc_id == 900).f.spans == []


def test_marginals_equal_enumeration():
    emit, move = [0.3, -1.2, 2.0, 0.1], [[0.2, -0.5], [0.4, 1.1]]
    totals, whole = [0.0] * 4, 0.0
    import itertools
    import math

    for states in itertools.product((0, 1), repeat=4):
        weight = math.exp(sum(e * s for e, s in zip(emit, states)) + sum(move[a][b] for a, b in itertools.pairwise(states)))
        whole += weight
        totals = [t + weight * s for t, s in zip(totals, states)]
    assert crf.marginals(emit, move) == pytest.approx([t / whole for t in totals])


def test_licence_notices(spark):
    texts = ["First line.\nReleased under the MIT License.\nLast line.", "All rights reserved.", "", None,
             "Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = licences.fit_licences(docs)
    found = docs.select("doc_id", F.inline(licences.licence_notices(model, F.col("text")))).collect()
    assert [(r.doc_id, r.paragraph, r.family, r.confirmed) for r in found] == [(0, 1, "MIT", True), (4, 0, "Apache-2.0", True)]


def test_licence_versions_kinds_and_wrapped_notices(spark):
    header = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
        "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    )
    texts = {
        header.format("General Public License", 3): "GPL-3.0",
        header.format("General Public License", 2): "GPL-2.0",
        header.format("Lesser General Public License", 3): "LGPL-3.0",
        header.format("Affero General Public License", 3): "AGPL-3.0",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
    }
    docs = spark.createDataFrame([(i, f"The river runs.\n{t}\n\nBirds sing.") for i, t in enumerate(texts)], "doc_id bigint, text string")
    model = licences.fit_licences(docs)
    found = docs.select("doc_id", F.inline(licences.licence_notices(model, F.col("text")))).orderBy("doc_id", "paragraph").collect()
    expected = [(i, 1, family, True, text) for i, (text, family) in enumerate(texts.items())]
    assert [(r.doc_id, r.paragraph, r.family, r.confirmed, r.text) for r in found] == expected


def scanned(spark, texts: list[str]) -> list[set[str]]:
    """Confirmed licences of each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = licences.fit_licences(docs)
    found = docs.select("doc_id", F.inline(licences.licence_notices(model, F.col("text")))).where("confirmed").collect()
    return [{r.family for r in found if r.doc_id == i} for i in range(len(texts))]


def test_licence_short_forms_headings_and_expressions(spark):
    texts = {
        "Licensed under GPLv2": {"GPL-2.0"},
        "License: GPL-3.0": {"GPL-3.0"},
        "MIT License\n\nCopyright (c) 2020 A. Person": {"MIT"},
        "        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007": {"GPL-3.0"},
        "      Apache License\n   Version 2.0, January 2004\nhttp://www.apache.org/licenses/": {"Apache-2.0"},
        "Use of this source code is governed by a BSD-style license.": {"BSD"},
        "MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "// SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause)": {"GPL-2.0", "BSD"},
        "This project is *not* licensed under the MIT License.": set(),
        "The code isn't released under the GPL v3 but is licensed under the Apache License, Version 2.0.": {"Apache-2.0"},
        "We compared the MIT License with others.": set(),
        "FOR A PARTICULAR PURPOSE OR USE": set(),
    }
    assert scanned(spark, list(texts)) == list(texts.values())


def test_licence_notices_in_other_words(spark):
    """Wordings that the scan was not trained on."""
    granted = {
        "All files here are licensed under the MIT License unless stated otherwise.": "MIT",
        "The module was released under the MIT license in 2019.": "MIT",
        "Documentation is available to you, licensed under the Apache License, Version 2.0, by its authors.": "Apache-2.0",
        "Our firmware is licensed under GPLv3 and later.": "GPL-3.0",
        "The plug-in is licensed under LGPLv3.": "LGPL-3.0",
        "The server is licensed under AGPLv3.": "AGPL-3.0",
        "Text and pictures: licensed under CC BY-SA 4.0 by the museum.": "CC-BY-SA-4.0",
        "The driver code is distributed under a BSD-style license, see below.": "BSD",
        "These files are subject to the terms of the Mozilla Public License, version 2.0.": "MPL-2.0",
        "The plans are licensed under the EUPL, version 1.2.": "EUPL-1.2",
    }
    others = [
        "She got her fishing license from the public office.",
        "The village was released from the terms of the old treaty.",
        "Version 2.0 of the map shows the public gardens.",
        "The tool was never released under the MIT License.",
        "This text is no longer available under CC BY 4.0.",
        "The Apache helicopter flew over the river in January 2004.",
        "MIT and other universities study free software.",
        "All rights reserved, no copies without permission.",
    ]
    found = scanned(spark, [*granted, *others])
    right = sum(f == {family} for f, family in zip(found, granted.values()))
    claimed = sum(map(len, found))
    assert right / len(granted) >= 0.9 and right / claimed >= 0.9, found


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", " ", "one two  three", " lead and trail ", "tabs\t and\n\nlines \n x", "it's 12'3 <|endoftext|> a<|endoftext|>b",
             "café 中文 \U0001f600   x", "word " * 5000, "x" * 3000]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    got = [r[0] for r in docs.select(tokens.token_count(spark, path)(F.col("text"))).collect()]
    tokenizer = Tokenizer.from_file(path)
    assert got == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts] + [0]


def test_long_pieces_are_counted_but_not_remembered():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = ["\u4e2d\u6587" * (100 + i) for i in range(300)]
    texts = [f"word {t} end  of {t}\n" for t in long] + ["", " ", "word end"] * 200 + ["a" * 70_000]
    known: dict[str, int] = {}
    found = list(tokens._counts(texts, tokenizer.encode_batch_fast, known))
    assert found == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert "word" in known and max(map(len, known)) <= tokens.MEMO_LENGTH
