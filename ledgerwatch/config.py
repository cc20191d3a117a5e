"""Rule constants and defaults shared by the batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Alert reason labels, as stored in the alert table and in row keys.
HIGH_VALUE = "HIGH_VALUE_WITHDRAWAL"
MULTIPLE_WITHDRAWALS = "MULTIPLE_WITHDRAWALS"
MULTIPLE_CITIES = "MULTIPLE_CITIES"
REPEATED_FAILED_PIN = "REPEATED_FAILED_PIN"

WINDOWED_REASONS = (MULTIPLE_WITHDRAWALS, MULTIPLE_CITIES, REPEATED_FAILED_PIN)
ALL_REASONS = (HIGH_VALUE,) + WINDOWED_REASONS

# Transaction type and PIN status values the rules compare against (upper case).
WITHDRAWAL = "WITHDRAWAL"
FAILED = "FAILED"
DEFAULT_PIN_STATUS = "SUCCESS"

# Placeholder used in row keys when the account or time is missing.
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds and time settings of the four rules.

    Defaults: a single withdrawal above 50,000; more than three withdrawals,
    distinct cities or failed PINs per account in a five-minute tumbling window;
    a two-minute event-time watermark on streams.
    """

    high_value_threshold: float = 50000.0
    withdrawal_count_threshold: int = 3
    city_count_threshold: int = 3
    failed_pin_threshold: int = 3
    window_duration: str = "5 minutes"
    watermark_delay: str = "2 minutes"
    # Relative standard error of the approximate distinct-city sketch.
    approx_rsd: float = 0.05


DEFAULT_RULES = RuleConfig()
