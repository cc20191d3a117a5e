"""Splitting one CSV line into fields with standard double-quote quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then either a quoted field (doubled quotes
# inside) or an unquoted run without commas.  The line is prefixed with a comma
# so every field, the first included, is introduced the same way.
# The quantifiers never give back what they took, so long fields need no stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'

BOM = "﻿"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BOM, "")


def split_csv_line(line: Column) -> Column:
    """array<string> of raw fields; quotes are still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes; unquoted text is kept as is."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """array<string> of unquoted field values."""
    return F.transform(split_csv_line(line), unquote)
