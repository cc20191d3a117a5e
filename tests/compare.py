"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("txn_messages", "branch_file_lines", "alert_cells")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, f"spark {len(s_rows)} vs duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"
