"""Column expressions for parsing, labelling, hashing and ordering.

All of them are compositions of ``pyspark.sql.functions`` built-ins: they run
inside whole-stage codegen and never call back into Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlake import spec

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  Leading zeros are allowed; exponents, commas and words are not.
# The end is written as a look-ahead, since "$" also matches before a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(?![\s\S])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_markers(c, markers: Iterable[str] = spec.MISSING_MARKERS) -> Column:
    """The cell, or NULL when it is one of the exact marker texts."""
    c = _col(c)
    return F.when(c.isin(list(markers)), F.lit(None).cast("string")).otherwise(c)


def parse_decimal(c, markers: Iterable[str] = spec.MISSING_MARKERS) -> Column:
    """Text to double: a plain decimal number parses, anything else is NULL.

    Never fails the job: malformed cells (``abc``, ``12,5``, ``1e400``) and
    values that overflow to infinity become NULL.  Marker texts that are not
    decimal numbers (the default ``""``, ``?``, ``NaN``) fail the pattern by
    themselves, so only numeric-looking markers need an extra check.
    """
    c = _col(c)
    markers = [m for m in markers if re.match(DECIMAL_PATTERN, m)]
    if markers:
        c = null_markers(c, markers)
    value = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def binary_target(c, positive: str = spec.POSITIVE_LABEL, negative: str = spec.NEGATIVE_LABEL) -> Column:
    """1 when the label is exactly ``positive``, 0 when exactly ``negative``, else NULL."""
    c = _col(c)
    return F.when(c == F.lit(positive), F.lit(1)).when(c == F.lit(negative), F.lit(0)).cast("int")


def utc_month(c) -> Column:
    """Start of the UTC month of a timestamp, whatever the session's time zone."""
    zone = F.current_timezone()
    return F.from_utc_timestamp(F.date_trunc("month", F.to_utc_timestamp(_col(c), zone)), zone)


def utc_date(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def missing_count(cols: Iterable) -> Column:
    """Number of NULL cells among ``cols`` (0 .. len(cols))."""
    return _sum_int([_col(c).isNull().cast("int") for c in cols])


def key_hash(salt, key) -> Column:
    """First 32 bits of MD5(``salt:key``) as a non-negative bigint.

    Deterministic per key, so splits, folds and bootstrap weights do not depend
    on partitioning, row order or the engine that evaluates them.
    """
    salt = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(salt, F.lit(":"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _poisson_cutoffs(max_k: int = 8) -> list[int]:
    """floor(2^32 * P(X <= k)) for X ~ Poisson(1), k = 0 .. max_k."""
    cutoffs, cdf = [], 0.0
    for k in range(max_k + 1):
        cdf += math.exp(-1.0) / math.factorial(k)
        cutoffs.append(math.floor(2**32 * cdf))
    return cutoffs


POISSON_CUTOFFS = _poisson_cutoffs()


def poisson_weight(h) -> Column:
    """Poisson(1) resampling weight from a uniform 32-bit hash.

    The weight is the number of cut-offs at or below the hash, so
    P(weight = k) matches Poisson(1) up to k = 9.  Written as a CASE chain that
    stops at the first cut-off above the hash (1.6 comparisons on average);
    pass ``h`` as a column, not as the hash expression, so it is computed once.
    """
    h = _col(h)
    out = None
    for k, cut in enumerate(POISSON_CUTOFFS):
        out = F.when(h < F.lit(cut), F.lit(k)) if out is None else out.when(h < F.lit(cut), F.lit(k))
    return out.otherwise(F.lit(len(POISSON_CUTOFFS)))


def _sum_int(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def score_bucket(x, per_octave: int = 4096) -> Column:
    """A bucket number that never decreases as ``x`` increases.

    ``sign(x) * floor(log2(1 + |x|) * per_octave)``: fine-grained near zero
    (4096 buckets across [0, 1]) and bounded for any finite double, so a table
    of per-bucket totals stays small whatever the data size.
    """
    x = _col(x).cast("double")
    mag = F.floor(F.log2(F.lit(1.0) + F.abs(x)) * F.lit(float(per_octave)))
    return F.when(x < 0, -mag).otherwise(mag).cast("bigint")
