"""Toxic spans and document toxicity from a linear-chain conditional random field.

Only documents are labelled, so token labels are derived first: a word, or the beginning
that several words share, is taken as toxic if it occurs in toxic documents so much more
than in others that chance cannot explain it.  The random field learns from passages with
these token labels.  Its marginals give the offending spans, and their sum, calibrated on
the document labels, gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm import crf
from creditlake.llm.calibration import fit_platt
from creditlake.llm.storage import labelled_sample, stored

WORD = re.compile(r"[^\W\d_]+")
MAX_FEATURES = 20_000
STRENGTH_FLOOR = 0.01
REACH = 6  # words on either side of a training passage's centre
SPANS = "array<struct<start:int,end:int,probability:double>>"
FOUND = pa.struct(
    [
        ("strength", pa.float64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))),
    ]
)


def features(word: str) -> list[str]:
    """The word itself and its first four to seven letters, which inflected forms share."""
    return [word, *(f"{word[:n]}*" for n in (4, 5, 6, 7) if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights, transitions and the calibration of summed marginals."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -5.0
    move: tuple = ((0.0, 0.0), (0.0, 0.0))
    intercept: float = 0.0
    slope: float = 0.0

    def found(self) -> Column:
        """For the column ``text``: the sum of toxic marginals and the toxic spans."""
        return toxic_spans(self.weights, self.bias, self.move)(F.coalesce("text", F.lit("")))

    def score(self, strength: Column) -> Column:
        """Probability that a document is toxic, from its ``strength``."""
        log = F.log(strength + STRENGTH_FLOOR)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.intercept) + F.lit(self.slope) * log)))


def toxic_spans(weights: dict[str, float], bias: float, move):
    """A column function returning each text's summed marginals and spans.

    Only words with a weighted feature add to the sum, so a long clean text scores as a
    short one does.  Offsets count characters; a span joins neighbouring toxic words.
    """

    @F.arrow_udf(f"struct<strength:double,spans:{SPANS}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float | None] = {}

        def weight(word: str) -> float | None:
            own = [weights[f] for f in features(word) if f in weights]
            return sum(own) if own else None

        for texts in batches:
            out = []
            for text in texts.to_pylist():
                words = WORD.findall(text.lower())
                distinct = set(words)
                if len(known) > 200_000:
                    known.clear()
                for word in distinct.difference(known):
                    known[word] = weight(word)
                hits = {w for w in distinct if known[w] is not None}
                out.append(_tagged(text, hits, known, bias, move) if hits else {"strength": 0.0, "spans": []})
            yield pa.array(out, FOUND)

    return find


def _tagged(text: str, hits: set[str], known: dict, bias: float, move) -> dict:
    places = [(m.start(), m.end(), m.group().lower()) for m in WORD.finditer(text)]
    chance = crf.marginals([bias + (known.get(w) or 0.0) for _, _, w in places], move)
    spans: list[dict] = []
    last = -2
    for i, ((start, end, _), p) in enumerate(zip(places, chance, strict=True)):
        if p >= 0.5:
            if last == i - 1:
                spans[-1] |= {"end": end, "probability": max(p, spans[-1]["probability"])}
            else:
                spans.append({"start": start, "end": end, "probability": p})
            last = i
    return {"strength": sum(p for (_, _, w), p in zip(places, chance, strict=True) if w in hits), "spans": spans}


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    ``labels`` has (doc_id, toxic) with 1 for toxic.  Where no word can be told to be toxic,
    every document gets the share of toxic labels as its score.
    """
    sample = labelled_sample(documents, labels, "toxic", per_class)
    lexicon = toxic_features(sample)
    model = ToxicityModel()
    if lexicon:
        number = {f: i for i, f in enumerate(sorted(lexicon))}
        passages = sample.select("label", _passages(number)("text", "label").alias("p")).select(F.explode("p.tokens"))
        rows = [row[0] for row in passages.collect()]
        tokens = [[list(t.features) for t in row] for row in rows]
        tags = [[t.toxic for t in row] for row in rows]
        weight, bias, move = crf.train(tokens, tags, len(number))
        model = ToxicityModel({f: float(weight[i]) for f, i in number.items()}, bias, tuple(map(tuple, move.tolist())))
    seen = sample.select("label", "weight", model.found()["strength"].alias("x")).toPandas()
    x = np.log(seen["x"].to_numpy(float) + STRENGTH_FLOOR)
    fitted = fit_platt(x, seen["label"].to_numpy(float), seen["weight"].to_numpy(float))
    return ToxicityModel(model.weights, model.bias, model.move, *fitted)


def toxic_features(sample: DataFrame) -> set[str]:
    """Features that occur in toxic documents more than chance allows, at most ``MAX_FEATURES``.

    The chance bound is a binomial tail bound over all features tested, at 5%.
    """

    @F.arrow_udf("array<string>")
    def distinct(texts: pa.Array) -> pa.Array:
        words = (set(WORD.findall(text.lower())) for text in texts.to_pylist())
        return pa.array([list({f for w in own for f in features(w)}) for own in words], pa.list_(pa.string()))

    toxic = F.col("label") == 1
    n_toxic, n_clean = sample.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    if not n_toxic or not n_clean:
        return set()
    counts = stored(
        sample.select("label", F.explode(distinct("text")).alias("feature"))
        .groupBy("feature")
        .agg(F.count_if(toxic).alias("t"), F.count_if(~toxic).alias("c"))
        .where("t >= 3"),
        "toxic_feature_counts",
    )
    share = n_toxic / (n_toxic + n_clean)
    bound = math.log(20 * max(1, counts.count()))
    n = F.col("t") + F.col("c")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / n / expected)).otherwise(0.0)
    evidence = part(F.col("t"), share) + part(F.col("c"), 1 - share)
    found = (
        counts.where((F.col("t") / n > (1 + share) / 2) & (evidence > bound))
        .orderBy(evidence.desc(), "feature")
        .limit(MAX_FEATURES)
        .collect()
    )
    return {r.feature for r in found}


def _passages(number: dict[str, int]):
    """A column function cutting up to three training passages from a text.

    They lie around words with a known feature, or else at places spread over the text.
    In toxic documents such words are labelled toxic; all other words are labelled clean.
    """
    token = pa.struct([("features", pa.list_(pa.int32())), ("toxic", pa.int32())])

    @F.arrow_udf("struct<tokens:array<array<struct<features:array<int>,toxic:int>>>>")
    def cut(texts: pa.Array, label: pa.Array) -> pa.Array:
        out = []
        for text, toxic in zip(texts.to_pylist(), label.to_pylist(), strict=True):
            words = [[number[f] for f in features(w) if f in number] for w in WORD.findall(text.lower())]
            centres = [i for i, w in enumerate(words) if w] or [len(words) * k // 4 for k in (1, 3)]
            centres = centres[:: max(1, len(centres) // 3)][:3] if words else []
            pieces = [words[max(0, i - REACH) : i + REACH + 1] for i in centres]
            out.append({"tokens": [[{"features": w, "toxic": int(bool(w) and toxic)} for w in p] for p in pieces]})
        return pa.array(out, pa.struct([("tokens", pa.list_(pa.list_(token)))]))

    return cut
