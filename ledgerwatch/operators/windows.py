"""Event-time windows: epoch-aligned, half-open tumbling and sliding buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, RuleConfig


def tumbling(time_col: str = "eventTime", duration: str = DEFAULT_RULES.window_duration) -> Column:
    """``window(...)`` struct {start, end}; a row at 10:04:59 is in [10:00, 10:05)."""
    return F.window(F.col(time_col), duration)


def sliding(time_col: str, duration: str, slide: str) -> Column:
    return F.window(F.col(time_col), duration, slide)


def withdrawal_windows(withdrawals: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each withdrawal with the tumbling window it falls in."""
    return withdrawals.select(
        "transactionId",
        "accountId",
        "eventTime",
        tumbling("eventTime", rules.window_duration).alias("w"),
    ).select(
        "transactionId",
        "accountId",
        "eventTime",
        F.col("w.start").alias("windowStart"),
        F.col("w.end").alias("windowEnd"),
    )


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a window struct column with windowStart and windowEnd."""
    others = [c for c in df.columns if c != window_col]
    head = [c for c in others if c == "accountId"]
    tail = [c for c in others if c != "accountId"]
    return df.select(
        *head,
        F.col(f"{window_col}.start").alias("windowStart"),
        F.col(f"{window_col}.end").alias("windowEnd"),
        *tail,
    )
