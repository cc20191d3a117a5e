"""Building small test inputs in the topic export layout."""

from __future__ import annotations

import datetime as dt
import json

from ledgerwatch.schema import TOPIC_EXPORT_SCHEMA


def txn(tid, account, amount, ts, location="Pune", pin="SUCCESS", ttype="WITHDRAWAL", customer=None, **extra):
    body = {
        "transactionId": tid,
        "accountId": account,
        "customerId": customer or "C" + account,
        "transactionType": ttype,
        "amount": amount,
        "timestamp": ts,
        "location": location,
        "pinStatus": pin,
    }
    body.update(extra)
    return json.dumps(body)


def topic_rows(spark, payloads, segment="seg-2026030210", partition=0, start_offset=0, key_from_account=True):
    """Payload texts (or None) as export rows; the key is the payload's account when it parses."""
    rows = []
    for i, p in enumerate(payloads):
        key = None
        if p is not None and key_from_account:
            try:
                key = json.loads(p).get("accountId")
            except (ValueError, AttributeError):
                key = None
        rows.append((
            f"{segment}-n000", partition, start_offset + i,
            key.encode() if isinstance(key, str) else None,
            p.encode() if p is not None else None,
            dt.datetime(2026, 3, 2, 10, 0, 0) + dt.timedelta(seconds=i),
        ))
    return spark.createDataFrame(rows, TOPIC_EXPORT_SCHEMA)
