"""Near-duplicates, benchmark passages, shared passages, mixing, chat and vector search.

Results are compared with brute force. All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from creditlake.llm import chat, components, decontamination, lines, mixing, simhash, topk


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


def groups_by_force(marked: dict[int, int]) -> dict[int, int]:
    """The smallest id reachable over fingerprints at most 4 bits apart."""
    group = {i: i for i in marked}
    changed = True
    while changed:
        changed = False
        for a, x in marked.items():
            for b, y in marked.items():
                if ((x ^ y) & (2**64 - 1)).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(1)
    texts = [sentence(draw, 80) for _ in range(15)]
    for text in texts[:8]:
        words = text.split()
        words[draw.randrange(80)] = "changed"
        texts += [" ".join(words), text.upper(), text]
    texts += ["", None, " \t", "one two"]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, component_id string, first_id int")
    found = simhash.near_duplicates(docs.select("doc_id", "text")).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in found} == groups_by_force({r.doc_id: r.fingerprint for r in found})
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})
    assert simhash.near_duplicates(docs.limit(0).select("doc_id", "text")).count() == 0


def test_near_pairs_link_all_close_fingerprints(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(40)]
    values = base + [b ^ sum(1 << k for k in draw.sample(range(64), n)) for b in base for n in (1, 3, 4, 5)]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    group = groups_by_force(dict(enumerate(signed)))
    for i, value in enumerate(signed):
        least = min(v for j, v in enumerate(signed) if group[j] == group[i])
        assert found.get(value, value) == least


def test_near_pairs_of_odd_distances(spark):
    draw = random.Random(9)
    close = [draw.getrandbits(10) << 20 for _ in range(60)]
    for values, distance in (([1, 3, 4, 5], 1), (close, 1), (close[:12], 3)):
        links = simhash.near_pairs(spark.createDataFrame([(v,) for v in set(values)], "fingerprint bigint"), distance)
        found = {r.node: r.component for r in components.connected_components(links).collect()}
        group = {v: v for v in values}
        for _ in values:
            group = {v: min(group[w] for w in values if (v ^ w).bit_count() <= distance) for v in values}
        assert {v: found.get(v, v) for v in values} == group


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_contamination_equals_brute_force(spark):
    draw = random.Random(3)
    items = [(i, sentence(draw, n)) for i, n in enumerate([25, 10, 4, 1, 2])] + [(9, None), (10, "..."), (None, sentence(draw, 12))]
    first = items[0][1].split()
    texts = [f"start {items[0][1].upper()}, end", " ".join(first[3:13]), " ".join(first[3:12]), items[2][1] * 2, items[3][1],
             f"{items[7][1]} tail", f"a {items[4][1]}", None, "", "Été only", f"{items[0][1]} {items[0][1]}"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id bigint, text string, n int")
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()

    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").translate(str.maketrans(decontamination.LETTERS, decontamination.LETTERS.lower())))
    expected = {}
    for i, text in enumerate(texts):
        own, hit, ids = split(text), set(), set()
        for item, passage in items:
            words = split(passage)
            size = min(10, len(words))
            for s in range(len(words) - size + 1 if words else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == words[s : s + size]:
                        hit |= set(range(at, at + size))
                        ids |= {str(item)} - {"None"}
        expected[i] = (len(own), len(hit), sorted(ids))
    assert len(found) == 2 * len(texts)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected

    names = ("n_hit", "items", "n_words", "text_hash", "at", "w", "c0")
    clashing = docs.select("doc_id", "text", *(F.lit(5).alias(c) for c in names))
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, w int")
    again = decontamination.contamination(clashing, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in again} == expected
    assert all(r.text_hash == r.at == r.w == r.c0 == 5 for r in again)
    clean = decontamination.without_contaminated(clashing, items)
    assert clean.columns == clashing.columns
    left = clean.collect()
    assert sorted(r.doc_id for r in left) == sorted(2 * [i for i, (_, n_hit, _) in expected.items() if not n_hit])
    assert all(r[c] == 5 for r in left for c in names)


def test_shared_passages_stay_once(spark):
    draw = random.Random(4)
    passage = "\n".join(sentence(draw, 14) for _ in range(12))
    heading = "All rights reserved."
    texts = [f"{heading}\n{sentence(draw, 60)}\n{passage}\n{sentence(draw, 60)}" for _ in range(6)]
    own = [t.replace(passage, "") for t in texts]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(20, texts[0], 1), (21, None, 1), (22, "", 1), (None, "alone", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, removed int")
    found = {r.doc_id: r for r in lines.remove_repeated_passages(docs).collect()}
    assert found[0].text == texts[0] and found[20].text in ("", heading)
    for i in range(1, 6):
        left = found[i].text.split("\n")
        assert [x for x in own[i].split("\n") if x] == [x for x in left if x not in passage]
        assert len(left) <= 3 + 4  # lines at the passage's edges may stay
    assert found[21].text is None and found[22].text == "" and found[None].text == "alone"


def test_long_shared_passages_go_wherever_they_stand(spark):
    """One long line, and ten short ones, between lines that differ in every document."""
    draw = random.Random(5)
    passages = [[sentence(draw, 60)] for _ in range(40)] + [[sentence(draw, 6) for _ in range(10)] for _ in range(40)]
    rows = []
    for copy in range(2):
        for number, passage in enumerate(passages):
            own = [f"own line {copy} {number} {i} {sentence(draw, 5)}" for i in range(4)]
            rows.append((100 * copy + number, "\n".join([*own[:2], *passage, *own[2:]])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = {r.doc_id: r for r in lines.remove_repeated_passages(docs).collect()}
    for doc_id, text in rows[: len(passages)]:
        assert left[doc_id].text == text
    for number, passage in enumerate(passages):
        kept = left[100 + number].text.split("\n")
        assert all(line in kept for line in rows[len(passages) + number][1].split("\n") if line.startswith("own"))
        assert len(set(kept) & set(passage)) <= len(passage) // 4


def passages_by_force(texts: list[str], min_chars: int) -> list[list[str]]:
    """The lines left, without blank ones, when runs of lines that stand earlier too are removed."""
    seen, left = set(), []
    for text in texts:
        own, gone = text.split("\n"), set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(own[a:b])
                if sum(map(len, run)) >= min_chars:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        left.append([x for i, x in enumerate(own) if x and i not in gone])
    return left


def test_short_shared_passages_leave_nothing(spark):
    """Two and three short lines between short lines that differ in every document."""
    draw = random.Random(8)
    line = lambda n: "".join(draw.choices("abcdefgh é", k=n - 2)) + "x."
    passages = [[line(150), line(150)] for _ in range(40)] + [[line(100), line(100), line(100)] for _ in range(40)]
    passages += [[line(90), "", line(90), line(3)], [line(200), "", "", line(200)], [line(80), line(79)], [line(80), line(80)]]
    texts = []
    for _ in range(3):
        texts += ["\n".join([line(40), line(50), *p, line(60), line(30)]) for p in passages]
    # Each of these shares one part with one text and the next part with another.
    texts += ["\n".join([*passages[i][:2], *passages[i + 40][:2], line(20)]) for i in range(10)]
    texts += ["\n".join([passages[i][1], *passages[i + 40], line(20)]) for i in range(10)]
    texts += ["\n".join([line(70)] * 6), "\n" * 400, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in lines.remove_repeated_passages(docs).collect()}
    for i, expected in enumerate(passages_by_force(texts, 160)):
        assert [x for x in found[i].text.split("\n") if x] == expected
        assert found[i].removed == len(texts[i].split("\n")) - len(found[i].text.split("\n"))
    for copy in (1, 2):
        for n, passage in enumerate(passages):
            left = found[copy * len(passages) + n]
            assert left.removed == (0 if n == len(passages) - 2 else len(passage))


def test_mix_reaches_its_targets(spark):
    draw = random.Random(5)
    rows = [(i, "big" if i % 3 else draw.choice(["a", "b", None]), sentence(draw, draw.randint(0, 90)), 1) for i in range(400)]
    rows += [(500, "tiny", "one two", 1), (501, "b", None, 1), (500, "tiny", "one two", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    report, mix = mixing.mix_sources(docs, slot_words=32)
    found = report.collect()
    assert len(found) == len(rows)
    assert all(r.taken <= 3 * r.size for r in found)
    total = sum(r.size for r in found)
    targets = {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - total) < 1e-6
    # In code-point order the sources a, b, big, tiny and NULL weigh 5, 2, 1, 5, 2.
    assert targets["tiny"] == 12
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 0.5
        assert target <= 3 * own[0].source_size + 1e-9
    again, _ = mixing.mix_sources(docs.repartition(5), slot_words=32)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert mix.agg(F.sum("words")).first()[0] == sum(r.taken for r in found)
    empty, _ = mixing.mix_sources(docs.limit(0))
    assert empty.count() == 0


def test_mix_of_very_many_sources(spark):
    """Slots go to the source in whose part of the cumulative weights their point lies."""
    rows = [(i, f"s{i % 3000:04}", "w " * (1 + i % 40)) for i in range(9000)] + [(9000 + i, "s0007", "w " * 400) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    targets = mixing.source_targets(sizes, (5, 2, 1), 3).cache()
    slots = mixing.slot_schedule(targets, 16).where("slot > 0").collect()
    keyed = targets.where("quota > 0").select(F.xxhash64("source", F.col("source").isNull()).alias("key"), "low", "high").collect()
    total = max(r.high for r in keyed)
    ends = sorted((r.low, r.high, r.key) for r in keyed)
    starts = np.array([low for low, _, _ in ends])
    expected = set()
    for slot in range(1, int(total // 16) + 1):
        point = slot * mixing.GOLDEN % 1 * total
        low, high, key = ends[np.searchsorted(starts, point, side="right") - 1]
        if low <= point < high:
            expected.add((slot, key))
    assert len(slots) == len(expected) > 3000
    assert {(r.slot, r.source_key) for r in slots} == expected


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(1, n, *t) for n, t in enumerate(talk[:2])] + [(2, n, *t) for n, t in enumerate(talk)] * 2
    rows += [(3, n, *t) for n, t in enumerate(talk)] + [(4, 0, "user", "hello"), (None, 0, "user", "lost"), (5, None, None, None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, line string")
    turns = turns.withColumns({"n_turns": F.lit("x"), "copies": F.lit("x")})
    found = {r.conv_id: r for r in chat.render(turns).collect()}
    assert sorted(found) == [2, 4, 5]
    assert (found[2].n_turns, found[2].copies) == (3, 2)
    assert found[2].text == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>"
    )
    assert chat.render(turns.limit(0)).count() == 0


def test_rendered_conversations_equal_brute_force(spark):
    draw = random.Random(10)
    # Made-up talks of few different words, so many begin alike.
    talks = {i: [(draw.choice(["user", "assistant"]), draw.choice(["a", "b", None])) for _ in range(draw.randint(1, 5))] for i in range(150)}
    rows = [(i, n, *t) for i, talk in talks.items() for n, t in enumerate(talk)]
    found = chat.render(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    expected = set()
    for i, talk in talks.items():
        equal = [j for j, other in talks.items() if other == talk]
        if i == min(equal) and not any(len(t) > len(talk) and t[: len(talk)] == talk for t in talks.values()):
            text = "\n".join(f"<|im_start|>{role}\n{said or ''}<|im_end|>" for role, said in talk)
            expected.add((i, len(talk), len(equal), text))
    assert {(r.conv_id, r.n_turns, r.copies, r.text) for r in found} == expected


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = draw.normal(size=(300, 8)).round(2).tolist()
    rows[40:60] = [rows[0]] * 20  # more copies than results
    rows += [None, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], []]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    asked = vectors.select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    found = topk.top_k(asked, F.col("vec_id") % 10 == 0, k=5, pivots=6).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(rows) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_k(asked.limit(0), F.lit(True)).count() == 0


def test_top_k_in_many_blocks(spark, monkeypatch):
    """Rings whose vectors and queries both fall into several blocks."""
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk, "QUERY_ROWS", 8)
    whole = np.random.default_rng(7).integers(-50, 50, (500, 6))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id bigint, vector array<bigint>")
    found = topk.top_k(vectors, F.col("vec_id") % 2 == 0, k=3, pivots=2).collect()
    score = whole @ whole.T
    expected = []
    for q in range(0, 500, 2):
        best = sorted((-int(score[q, i]), i) for i in range(500) if i != q)[:3]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_a_text_of_very_many_short_lines(spark):
    """Work on a text grows with its lines, not with their square."""
    passage = "\n".join(f"shared {i}" for i in range(40))
    long = "\n".join(str(i) for i in range(100_000))
    docs = spark.createDataFrame([(1, passage), (2, f"{long}\n{passage}\nend"), (None, None)], "doc_id int, text string")
    clashing = docs.withColumns({c: F.lit(5) for c in ("removed_lines", "rest", "own_id", "text_hash", "row")})
    found = {r.doc_id: r for r in lines.remove_repeated_passages(clashing).collect()}
    assert found[1].text == passage and found[None].text is None
    assert found[2].text == f"{long}\nend" and found[2].removed == 40
    assert all(r[c] == 5 for r in found.values() for c in ("removed_lines", "rest", "own_id", "text_hash", "row"))
