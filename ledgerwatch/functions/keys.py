"""Alert row keys: account, reason, time text and batch id joined by underscores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import UNKNOWN


def alert_row_key(account: Column, reason: Column, time_text: Column, batch_id: Column,
                  transaction_id: Column | None = None) -> Column:
    """``account_REASON_time_batchId``, plus ``_transactionId`` when given.

    A null account or time becomes ``UNKNOWN`` so a key is never null; the
    transaction id suffix keeps two high-value withdrawals with one account,
    time and batch from overwriting each other.
    """
    parts = [
        F.coalesce(account, F.lit(UNKNOWN)),
        reason,
        F.coalesce(time_text, F.lit(UNKNOWN)),
        batch_id.cast("string"),
    ]
    key = F.concat_ws("_", *parts)
    if transaction_id is not None:
        key = F.when(transaction_id.isNull(), key).otherwise(F.concat_ws("_", key, transaction_id))
    return key


def key_range_stop(start: str) -> str:
    """The exclusive stop key of a prefix scan: the start with its last character raised by one."""
    if not start:
        raise ValueError("start key must not be empty")
    return start[:-1] + chr(ord(start[-1]) + 1)
