"""Column roles, missing-value markers, payoffs and the run context.

The credit feed has anonymous applicant fields ``A1`` .. ``A16``.  The jobs
read them with these roles:

* ``A2`` balance / age proxy, ``A3`` debt, ``A14`` credit limit, ``A15`` income
* ``A9`` credit history (``t`` / ``f``), ``A13`` segment
* ``A16`` the decision label: ``+`` approved, ``-`` rejected
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

# Applicant fields parsed as numbers.
NUMERIC_COLS = ["A2", "A3", "A8", "A11", "A14", "A15"]
# Applicant fields kept as text levels.
CATEGORICAL_COLS = ["A1", "A4", "A5", "A6", "A7", "A9", "A10", "A12", "A13"]
# Categorical fields that hold either ``t`` or ``f``.
FLAG_COLS = ["A9", "A10", "A12"]
# Applicant fields A1 .. A15 in feed order (the label A16 excluded).
FEATURE_FIELDS = [f"A{i}" for i in range(1, 16)]
LABEL_COL = "A16"
# Every applicant field including the label, A1 .. A16.
APPLICANT_FIELDS = FEATURE_FIELDS + [LABEL_COL]
REQUIRED_COLS = APPLICANT_FIELDS

# Exact cell texts that mean "missing" in the feed (besides null).
MISSING_MARKERS = ["", "?", "NaN"]
# Raw label tokens.
POSITIVE_LABEL = "+"
NEGATIVE_LABEL = "-"

KEY_COL = "application_id"
VERSION_COL = "loaded_at"

# The four derived features, in model-input order.
DERIVED_FEATURES = [
    "debt_income_ratio_proxy",
    "income_stability_proxy",
    "has_credit_history_flag",
    "high_credit_limit_flag",
]
# Numeric model inputs: raw numerics, then derived features.
MODEL_NUMERIC_COLS = NUMERIC_COLS + DERIVED_FEATURES

# Split fractions and hash salts.  The split of an application depends only on
# its key, so it is the same under any partitioning and for all its versions.
TRAIN_SHARE = 0.70
VALIDATION_SHARE = 0.15
SPLIT_SALT = "split"
FOLD_SALT = "fold"
BOOTSTRAP_SALT = "boot"
NUM_FOLDS = 3

HIGH_CREDIT_LIMIT = 200.0
CREDIT_HISTORY_VALUE = "t"
RATIO_OFFSET = 1.0


@dataclass(frozen=True)
class Payoffs:
    """Value of each decision outcome, 1 (approval) being the positive class."""

    tp: float = 3000.0
    fp: float = -5000.0
    tn: float = 0.0
    fn: float = -1000.0


@dataclass(frozen=True)
class ColumnSpec:
    """Names the key, version, numeric, categorical and label columns of a feed."""

    key: str = KEY_COL
    version: str = VERSION_COL
    numeric: tuple = tuple(NUMERIC_COLS)
    categorical: tuple = tuple(CATEGORICAL_COLS)
    label: str = LABEL_COL
    positive: str = POSITIVE_LABEL
    negative: str = NEGATIVE_LABEL
    markers: tuple = tuple(MISSING_MARKERS)

    @property
    def features(self) -> list[str]:
        """Applicant fields other than the label."""
        return list(self.numeric) + list(self.categorical)

    @property
    def applicant_fields(self) -> list[str]:
        return self.features + [self.label]


DEFAULT_SPEC = ColumnSpec()


@dataclass(frozen=True)
class RunContext:
    """One run's identity: every row stamped in a run gets the same values."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    ingest_ts: _dt.datetime = field(
        default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    )
