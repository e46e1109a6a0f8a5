"""Column expressions built only from Spark built-ins, so they stay in codegen."""

from creditlake.functions.columns import (
    binary_target,
    key_hash,
    missing_count,
    null_markers,
    parse_decimal,
    poisson_weight,
    score_bucket,
)

__all__ = [
    "binary_target",
    "key_hash",
    "missing_count",
    "null_markers",
    "parse_decimal",
    "poisson_weight",
    "score_bucket",
]
