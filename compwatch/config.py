"""Shared settings of the maintenance jobs.

One frozen object holds the column mapping of the raw sensor CSV, the model
features and label, the boosting settings, the decision threshold and the
alert message, so that batch and streaming jobs agree on every constant.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Missing-value tokens that turn a raw text field into null (exact match,
# case and white space significant): the default NA strings of the CSV
# readers the raw files were first loaded with.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Raw CSV header name -> typed readings column name.
RAW_TO_TYPED = (
    ("timestamp", "timestamp"),
    ("DV_pressure", "pressure"),
    ("Oil_temperature", "temperature"),
    ("Motor_current", "motor_current"),
    ("COMP", "air_intake"),
)

RAW_SENSOR_FIELDS = ("DV_pressure", "Oil_temperature", "Motor_current")
RAW_REQUIRED = tuple(raw for raw, _ in RAW_TO_TYPED)
FEATURES = ("pressure", "temperature", "motor_current")
LABEL = "air_intake"

ALERT_MESSAGE = "High failure probability detected!"


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of the binary logistic boosted-tree classifier."""

    rounds: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 256


@dataclass(frozen=True)
class JobConfig:
    """Column roles and decision rules used across the jobs."""

    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    threshold: float = 0.5
    test_fraction: float = 0.2
    split_seed: int = 42
    boosting: BoostingSettings = field(default_factory=BoostingSettings)
    message: str = ALERT_MESSAGE


DEFAULT = JobConfig()
