"""Token counts by a public tokenizer, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 16
WAITING_TEXTS = 256
MEMO_PIECES = 600_000
MEMO_LENGTH = 64  # characters of a piece that is worth remembering
#: A space with white space next to it: the tokenizer may join the two.
JOINED = re.compile(r" \s|\s ")
#: A single space between other characters, before which a text can always be cut.
SAFE = re.compile(r"(?<=\S)(?= \S)")


def token_count(spark: SparkSession, tokenizer_file: str):
    """A column function: the number of tokens of each whole text.

    ``tokenizer_file`` is a byte-level BPE file (.json) of the ``tokenizers`` library whose
    pattern starts a new piece at every single space.  Texts are cut there, so a long text
    never goes to the tokenizer whole.  Pieces are encoded in batches of about
    ``BATCH_BYTES``, which texts share, and the counts of short pieces are remembered.  NULL text has no
    tokens.  The file is read on the Spark driver and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        rules = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encode = Tokenizer.from_str(rules.value).encode_batch_fast
        known: dict[str, int] = {}
        for texts in batches:
            yield pa.array(_counts(texts.to_pylist(), encode, known), pa.int64())

    return lambda text: count(F.coalesce(text, F.lit("")))


def _pieces(text: str) -> list[str]:
    """The text cut at places where no token can stand across."""
    if JOINED.search(text):
        return SAFE.split(text)
    first, *rest = text.split(" ")
    return [first, *[f" {p}" for p in rest]]


def _counts(texts: list[str], encode, known: dict[str, int]) -> Iterator[int]:
    """Tokens of each text.  Texts wait until their new pieces fill a batch, which they share."""
    waiting: list[list[str]] = []
    new: set[str] = set()
    size = 0
    for text in texts:
        pieces = _pieces(text)
        waiting.append(pieces)
        fresh = set(pieces).difference(known).difference(new)
        size += len("".join(fresh).encode())
        new |= fresh
        if size >= BATCH_BYTES or len(waiting) == WAITING_TEXTS:
            yield from _answered(waiting, new, encode, known)
            waiting, new, size = [], set(), 0
    yield from _answered(waiting, new, encode, known)


def _answered(waiting: list[list[str]], new: set[str], encode, known: dict[str, int]) -> list[int]:
    """Tokens of each waiting text, after encoding the ``new`` pieces in batches of equal bytes."""
    batch: list[str] = []
    size = 0
    for piece in new:
        batch.append(piece)
        size += len(piece.encode())
        if size >= BATCH_BYTES:
            _learn(batch, encode, known)
            batch, size = [], 0
    _learn(batch, encode, known)
    counts = [sum(map(known.__getitem__, pieces)) for pieces in waiting]
    # Long pieces, as in scripts without spaces, hardly come again.
    for piece in new:
        if len(piece) > MEMO_LENGTH:
            del known[piece]
    if len(known) > MEMO_PIECES:
        known.clear()
    return counts


def _learn(pieces: list[str], encode, known: dict[str, int]) -> None:
    if pieces:
        known.update(zip(pieces, map(len, encode(pieces, add_special_tokens=False)), strict=True))


def byte_length(text: Column) -> Column:
    """Bytes of the text in UTF-8, 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
