"""DuckDB statements that state what some jobs return, used to test them.

Each statement reads the tables as views named after them (txn_messages,
branch_file_lines, alert_cells).  The statements live as .sql files beside
this module, named for what they compute.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
