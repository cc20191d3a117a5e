"""ledgerwatch: rule-based monitoring of bank transactions on Spark.

The library reads raw transaction records (a message topic export or branch CSV
drops), validates them, applies four fraud rules in event time and keeps the
resulting alerts in a keyed, replay-safe table.  Every stage is a DataFrame
function, so the same rule definitions serve a historical batch backfill and a
live Structured Streaming job.
"""

__all__ = ["config", "schema", "session"]
