"""Document quality from two compression dictionaries.

A text close to known good text compresses better with a dictionary of good text than
with one of bad text.  The difference of the two compressed sizes, per byte of text, is mapped
to a probability by Platt scaling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.calibration import fit_platt
from creditlake.llm.storage import labelled_sample

DICTIONARY_BYTES = 96 * 1024
PASSAGE_CHARS = 512
PASSAGES = 3  # of each labelled document
BLOCK_BYTES = 512
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionary text of both classes and the calibration of their size difference."""

    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def score(self) -> Column:
        """Probability that the column ``text`` is of good quality; NULL text counts as empty."""
        gain = size_gain(self.good, self.bad)(F.coalesce("text", F.lit("")))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.intercept) + F.lit(self.slope) * gain)))


def size_gain(good: bytes, bad: bytes):
    """A column function: (size with ``bad`` - size with ``good``) / text size, 0 for empty text.

    Texts are compressed in blocks of ``BLOCK_BYTES``, so that the dictionary matters as
    much at the end of a long text as in a short one.  A few bytes are added to the text size,
    which damps the ratio of very short texts.
    """

    @F.arrow_udf("double")
    def gain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        squeeze = [_compressor(good).compress, _compressor(bad).compress]
        for texts in batches:
            out = []
            for raw in texts.cast(pa.binary()).to_pylist():
                blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
                near, far = (sum(len(f(b)) for b in blocks) for f in squeeze)
                out.append((far - near) / (len(raw) + 20))
            yield pa.array(out, pa.float64())

    return gain


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    words = zstandard.ZstdCompressionDict(content)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


def _dictionary(passages: list[bytes]) -> bytes:
    """A trained dictionary, or the plain passages where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(passages)[-DICTIONARY_BYTES:]


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    ``labels`` has (doc_id, quality) with 1 for good.  A hash splits the sample: one half
    gives ``PASSAGES`` passages per document to the dictionaries, the other half calibrates, so the
    calibration never sees text that a dictionary holds.  Without labels every score is 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", per_class)
    half = F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2)) == 0
    room = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("text", "part"), room).cast("int") + 1
    rows = (
        sample.where(half)
        .withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(PASSAGES))))
        .select("label", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage"))
        .orderBy(F.xxhash64("passage"))
        .collect()
    )
    good, bad = (_dictionary([r.passage.encode() for r in rows if r.label == c]) for c in (1, 0))
    gain = size_gain(good, bad)(F.col("text"))
    seen = sample.where(~half).select("label", "weight", gain.alias("gain")).toPandas()
    return QualityModel(good, bad, *fit_platt(*(seen[c].to_numpy(float) for c in ("gain", "label", "weight"))))
