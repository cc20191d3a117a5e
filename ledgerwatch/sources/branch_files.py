"""Branch CSV drops: one row per physical line, parsed by each file's own header.

Each file's header row is joined back to its data lines by file name.  The
header side has one row per file; it is broadcast only while the planner's size
estimate stays under the broadcast limit, otherwise the join shuffles both sides
on file_name (a file's lines are the natural unit of work).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PIN_STATUS
from ..functions.csv_fields import csv_fields, strip_bom, strip_line_end
from ..functions.timestamps import parse_event_time
from ..schema import BRANCH_LINES_SCHEMA, TXN_FIELDS, VALID_TXN_COLUMNS

AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def read_branch_lines(spark, path: str) -> DataFrame:
    return spark.read.schema(BRANCH_LINES_SCHEMA).parquet(path)


def header_fields(line):
    """Column names of a header line: byte-order mark and carriage return removed."""
    return csv_fields(strip_bom(strip_line_end(line)))


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select("file_name", header_fields(F.col("line")).alias("header"))


def _body(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") > 1).where(strip_line_end(F.col("line")) != "")


def _named_field(name: str):
    """The field under the first header column of this name; null without one, or when the line ends before it."""
    place = F.array_position("header", name)
    return F.when(place > 0, F.get("fields", place.cast("int") - 1))


def _match_to_header(rows: DataFrame) -> DataFrame:
    """Rows with file_name, line_no, line and header: fields matched to header names.

    Columns: sourceFile, lineNo, line, fieldCount, headerCount, hasPin and the
    eight wire fields as raw text (``raw_<name>``; empty text stays empty).
    """
    fields = csv_fields(strip_line_end(F.col("line")))
    out = rows.withColumn("fields", fields)
    return out.select(
        F.col("file_name").alias("sourceFile"),
        F.col("line_no").alias("lineNo"),
        "line",
        F.size("fields").alias("fieldCount"),
        F.size("header").alias("headerCount"),
        F.array_contains("header", "pinStatus").alias("hasPin"),
        *[_named_field(name).alias("raw_" + name) for name in TXN_FIELDS],
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the line table (line_no > 1, not blank), each joined to its file's header."""
    return _match_to_header(_body(lines).join(_headers(lines), "file_name", "left"))


def lines_of_files(files: DataFrame) -> DataFrame:
    """Whole files (file_name, content) as data lines carrying their file's header.

    No join is needed: the header is the first line of the same file row.  One
    final newline ends the last line rather than starting an empty one.
    """
    text = F.regexp_replace(F.col("content"), "\n$", "")
    split = files.select("file_name", F.split(text, "\n", -1).alias("_lines"))
    with_header = split.select("file_name", header_fields(F.col("_lines")[0]).alias("header"), F.posexplode("_lines").alias("_pos", "line"))
    rows = with_header.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "header")
    return rows.where(F.col("line_no") > 1).where(strip_line_end(F.col("line")) != "")


def parsed_file_lines(files: DataFrame) -> DataFrame:
    return _match_to_header(lines_of_files(files))


def _typed(df: DataFrame) -> DataFrame:
    cols = {}
    for name in TXN_FIELDS:
        raw = F.col("raw_" + name)
        text = F.when(raw != "", raw)
        if name == "pinStatus":
            text = F.when(F.col("hasPin"), text).otherwise(F.lit(DEFAULT_PIN_STATUS))
        if name == "amount":
            text = F.when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("double"))
        cols[name] = text
    typed = df.select("sourceFile", "lineNo", "line", "fieldCount", "headerCount", "hasPin",
                      "raw_amount", *[cols[n].alias(n) for n in TXN_FIELDS])
    return typed.withColumn("eventTime", parse_event_time(F.col("timestamp")))


def _problem(df: DataFrame):
    any_missing = F.lit(False)
    for name in TXN_FIELDS:
        if name != "amount":
            any_missing = any_missing | F.col(name).isNull()
    return (
        F.when(F.col("headerCount").isNull() | (F.col("fieldCount") < F.col("headerCount")), F.lit("field_count"))
        .when(F.col("amount").isNull() & ~F.coalesce(F.col("raw_amount"), F.lit("")).rlike(AMOUNT_PATTERN), F.lit("bad_amount"))
        .when(any_missing | F.col("amount").isNull(), F.lit("missing_field"))
        .when(F.col("eventTime").isNull(), F.lit("bad_timestamp"))
    )


def valid_from_parsed(parsed: DataFrame) -> DataFrame:
    typed = _typed(parsed)
    return typed.where(_problem(typed).isNull()).select("sourceFile", "lineNo", *VALID_TXN_COLUMNS)


def branch_transactions(lines: DataFrame) -> DataFrame:
    """Valid transactions from branch files, PIN status defaulted to SUCCESS where the file has no such column."""
    return valid_from_parsed(parsed_lines(lines))


def branch_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank data lines that cannot become valid transactions, with the first problem."""
    typed = _typed(parsed_lines(lines))
    return typed.select("sourceFile", "lineNo", "line", _problem(typed).alias("problem")).where(
        F.col("problem").isNotNull()
    )


def branch_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data lines delivered twice: a line repeated under the next line number, and
    lines of a file delivered again as ``..._resend.csv`` that equal the original's.

    Columns: sourceFile, lineNo, kind ('repeated_line' or 'resent_line'),
    originalFile, originalLineNo.  Both checks are equi-joins on (file, line
    number, text), so no file is gathered into one task.
    """
    body = _body(lines).select("file_name", "line_no", strip_line_end(F.col("line")).alias("text"))
    previous = body.select(
        F.col("file_name").alias("p_file"), (F.col("line_no") + 1).alias("p_next"), F.col("text").alias("p_text"),
        F.col("line_no").alias("p_line"),
    )
    repeated = body.join(
        previous,
        (body.file_name == previous.p_file) & (body.line_no == previous.p_next) & (body.text == previous.p_text),
    ).select(
        F.col("file_name").alias("sourceFile"), F.col("line_no").alias("lineNo"), F.lit("repeated_line").alias("kind"),
        F.col("p_file").alias("originalFile"), F.col("p_line").alias("originalLineNo"),
    )
    resent = body.where(F.col("file_name").endswith("_resend.csv")).withColumn(
        "orig", F.regexp_replace("file_name", "_resend\\.csv$", ".csv")
    )
    originals = body.select(F.col("file_name").alias("o_file"), F.col("line_no").alias("o_line"), F.col("text").alias("o_text"))
    again = resent.join(
        originals,
        (resent.orig == originals.o_file) & (resent.line_no == originals.o_line) & (resent.text == originals.o_text),
    ).select(
        F.col("file_name").alias("sourceFile"), F.col("line_no").alias("lineNo"), F.lit("resent_line").alias("kind"),
        F.col("o_file").alias("originalFile"), F.col("o_line").alias("originalLineNo"),
    )
    return repeated.unionByName(again)
