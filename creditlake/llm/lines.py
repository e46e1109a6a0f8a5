"""Remove passages that documents share, found by windows of whole lines.

From every line starts the shortest run of lines with ``min_chars`` characters, and at every
line ends one.  Where a run stands depends on nothing outside it, so equal passages hold equal
runs whatever surrounds them, and the two kinds together cover a passage up to both edges.
Runs are named by their SHA-256 digest, and all but the first occurrence of each are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.storage import stored

KEY = ["own_id", "text_hash"]


def _runs(text: Column, min_chars: int, single: bool = True) -> Column:
    """For each line the shortest run from it on with ``min_chars`` characters, line breaks not counted.

    Blank lines have an empty text, and the last lines, after which too little follows, have none.
    Without ``single``, lines that are long enough alone have an empty text too.
    """
    run = rf"[^\n](?:\n*+[^\n]){{{min_chars - 1}}}+[^\n]*+"
    skipped = r"\n" if single else rf"\n|[^\n]{{{min_chars}}}"
    return F.regexp_extract_all(text, F.lit(rf"\G(?:(?={skipped})|(?=({run})))[^\n]*+\n?"), F.lit(1))


def _breaks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))


def line_runs(documents: DataFrame, min_chars: int) -> DataFrame:
    """Runs of lines (text key, first, last, backward, digest) with the numbers of their outer lines."""
    span = F.col("at") + _breaks(F.col("run"))
    digest = F.unhex(F.sha2("run", 256)).alias("digest")
    onward = (
        documents.select(*KEY, F.posexplode(_runs(F.col("text"), min_chars)).alias("at", "run"))
        .where("run <> ''")
        .select(*KEY, F.col("at").alias("first"), span.alias("last"), F.lit(False).alias("backward"), digest)
    )
    # A single line that is long enough is found above already.  The last line's number is taken
    # before the text is spread over its lines, so that the text is not read again for each of them.
    counted = documents.select(*KEY, _breaks(F.col("text")).alias("end"), F.reverse("text").alias("text"))
    backward = (
        counted.select(*KEY, "end", F.posexplode(_runs(F.col("text"), min_chars, single=False)).alias("at", "run"))
        .where("run <> ''")
        .select(*KEY, (F.col("end") - span).alias("first"), (F.col("end") - F.col("at")).alias("last"), F.lit(True).alias("backward"), digest)
    )
    return onward.unionByName(backward)


def repeated_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Lines to remove, as (text key, removed_lines) with the numbers of the lines in order."""
    runs = stored(line_runs(documents, min_chars), "line_runs")
    ids = ["backward", "digest"]
    place = F.struct(*KEY, "first")
    repeated = stored(
        runs.groupBy(*ids).agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n"), "repeated_runs"
    )
    return (
        runs.join(repeated, ids)
        .where(place != F.col("kept"))
        .select(*KEY, F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    )


def _with_blank_lines(numbers: Column, lines: Column) -> Column:
    """``numbers`` and those of blank lines that have nothing but removed lines around them."""

    def upto_next(line: Column, i: Column) -> Column:
        after = F.coalesce(F.get(numbers, i + 1), line + 1)
        between = F.array_join(F.slice(lines, line + 2, after - line - 1), "")
        return F.when(between == "", F.sequence(line, after - 1)).otherwise(F.array(line))

    return F.flatten(F.transform(numbers, upto_next))


def _without(text: Column, numbers: Column) -> Column:
    """The ``text`` left without the lines ``numbers``, and how many lines were ``removed``."""

    def rest(lines: Column) -> Column:
        gone = _with_blank_lines(numbers, lines)
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        left = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
        return F.struct(left.alias("text"), F.size(gone).alias("removed"))

    # As the argument of a function the text is split once, not once for every line.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))


def remove_repeated_passages(documents: DataFrame, min_chars: int = 160) -> DataFrame:
    """Documents (doc_id, text, any other columns) without passages that stand elsewhere too.

    A passage is a run of whole lines with at least ``min_chars`` characters, so a heading or
    licence line that many documents have stays.  Its first occurrence stays, in order of
    doc_id (NULL first) and line; every other one goes as a whole.  ``removed`` counts the
    lines taken from a row, with the blank lines between them.  NULL text stays NULL, a copy of
    a whole text becomes empty but for lines at its ends that are blank, and rows of equal
    doc_id and text are treated as one document.
    """
    own = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    # The row is packed, so that no name of its own can clash with those used here.
    keyed = documents.select(F.struct("*").alias("row"), own.alias(KEY[0]), F.xxhash64("text").alias(KEY[1]))
    found = repeated_lines(keyed.where("row.text is not null").select(*KEY, "row.text"), min_chars)
    rest = _without(F.col("row.text"), F.col("removed_lines"))
    shorter = keyed.join(found, KEY, "left").withColumn("rest", F.when(F.col("removed_lines").isNotNull(), rest))
    text = F.coalesce("rest.text", "row.text").alias("text")
    others = [text if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns if c != "removed"]
    return shorter.select(*others, F.coalesce("rest.removed", F.lit(0)).alias("removed"))
