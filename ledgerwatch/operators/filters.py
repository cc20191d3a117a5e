"""Row filters shared by the rules: withdrawals, failed PINs, amount thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, FAILED, WITHDRAWAL, RuleConfig
from ..schema import TXN_FIELDS


def is_withdrawal(type_col: str = "transactionType") -> Column:
    """Type equals WITHDRAWAL ignoring case; surrounding spaces are not trimmed."""
    return F.upper(F.col(type_col)) == F.lit(WITHDRAWAL)


def is_failed_pin(status_col: str = "pinStatus") -> Column:
    """PIN status equals FAILED ignoring case; not trimmed."""
    return F.upper(F.col(status_col)) == F.lit(FAILED)


def withdrawals(valid: DataFrame) -> DataFrame:
    return valid.where(is_withdrawal())


def failed_pin_withdrawals(valid: DataFrame) -> DataFrame:
    return valid.where(is_withdrawal() & is_failed_pin())


def above(measure: str, limit: float) -> Column:
    """Strictly greater; NaN counts as above any limit (Spark orders NaN above all numbers)."""
    return F.col(measure) > F.lit(limit)


def high_value_withdrawals(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES, wire_only: bool = True) -> DataFrame:
    """Every single withdrawal whose amount exceeds the threshold, PIN status aside."""
    rows = valid.where(is_withdrawal() & above("amount", rules.high_value_threshold))
    return rows.select(*TXN_FIELDS) if wire_only else rows
