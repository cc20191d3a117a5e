"""Branch CSV drops: header matching, quoting, defaults and rejects."""

from ledgerwatch.sources.branch_files import branch_rejects, branch_transactions, parsed_file_lines, valid_from_parsed
from ledgerwatch.schema import BRANCH_LINES_SCHEMA

HEADER7 = "transactionId,accountId,customerId,transactionType,amount,timestamp,location"


def files(spark):
    # Made-up branch files: one without pinStatus (with BOM and CR endings), one with it.
    a = [
        "﻿" + HEADER7 + "\r",
        "BT1,ACC1,CUST1,WITHDRAWAL,90000,2026-03-02T10:00:00,Pune\r",
        'BT2,ACC1,CUST1,TRANSFER,"1,500",2026-03-02T10:01:00,Pune\r',
        "\r",
        'BT3,ACC2,CUST2,withdrawal,12.50,2026-03-02 10:02:00,"Delhi, North"\r',
        "BT4,ACC2,CUST2,DEPOSIT,10,2026-03-02T10:03:00\r",
        "BT5,ACC2,,DEPOSIT,10,2026-03-02T10:03:00,Pune\r",
        "BT6,ACC2,CUST2,DEPOSIT,10,31/03/2026 10:00:00,Pune\r",
    ]
    b = [
        HEADER7 + ",pinStatus",
        'BT7,ACC3,CUST3,WITHDRAWAL,-5,2026-03-02T10:04:00,"Dhenkula ""Main"" Branch",FAILED',
        "BT8,ACC3,CUST3,WITHDRAWAL,7,2026-03-02T10:04:00,Pune  ,",
        "BT9,ACC3,CUST3,WITHDRAWAL,7,2026-03-02T10:04:00,Pune,SUCCESS",
        "BT9,ACC3,CUST3,WITHDRAWAL,7,2026-03-02T10:04:00,Pune,SUCCESS",
    ]
    rows = [("branch-BR00001-2026-03-02-0000001.csv", i + 1, line) for i, line in enumerate(a)]
    rows += [("branch-BR00002-2026-03-02-0000001.csv", i + 1, line) for i, line in enumerate(b)]
    return spark.createDataFrame(rows, BRANCH_LINES_SCHEMA), {"a": a, "b": b}


def test_ingest_and_rejects(spark):
    lines, raw = files(spark)
    got = {(r["sourceFile"][7:14], r["lineNo"]): r for r in branch_transactions(lines).collect()}
    assert sorted(got) == [("BR00001", 2), ("BR00001", 5), ("BR00002", 2), ("BR00002", 4), ("BR00002", 5)]
    assert got[("BR00001", 2)]["pinStatus"] == "SUCCESS" and got[("BR00001", 2)]["amount"] == 90000.0
    assert got[("BR00001", 5)]["location"] == "Delhi, North" and got[("BR00001", 5)]["transactionType"] == "withdrawal"
    assert got[("BR00002", 2)]["location"] == 'Dhenkula "Main" Branch' and got[("BR00002", 2)]["amount"] == -5.0
    rejects = {r["lineNo"] if r["sourceFile"].startswith("branch-BR00001") else 100 + r["lineNo"]: r["problem"]
               for r in branch_rejects(lines).collect()}
    assert rejects == {3: "bad_amount", 6: "field_count", 7: "missing_field", 8: "bad_timestamp", 103: "missing_field"}
    total = lines.count()
    blank, headers = 1, 2
    assert len(got) + len(rejects) + blank + headers == total


def test_whole_files_parse_like_lines(spark):
    lines, raw = files(spark)
    whole = spark.createDataFrame(
        [("branch-BR00001-2026-03-02-0000001.csv", "\n".join(raw["a"]) + "\n"),
         ("branch-BR00002-2026-03-02-0000001.csv", "\n".join(raw["b"]))],
        "file_name string, content string",
    )
    a = sorted(map(tuple, valid_from_parsed(parsed_file_lines(whole)).collect()))
    b = sorted(map(tuple, branch_transactions(lines).collect()))
    assert a == b


def test_duplicate_lines(spark):
    from ledgerwatch.sources.branch_files import branch_duplicate_lines

    # Made-up files: one repeated line, and a resent copy of a file.
    header = HEADER7
    a = [header, "BT1,A,C,WITHDRAWAL,5,2026-03-02T10:00:00,Pune", "BT1,A,C,WITHDRAWAL,5,2026-03-02T10:00:00,Pune",
         "BT2,A,C,WITHDRAWAL,6,2026-03-02T10:00:00,Pune"]
    rows = [("branch-BR1-2026-03-02-0000001.csv", i + 1, x) for i, x in enumerate(a)]
    rows += [("branch-BR1-2026-03-02-0000001_resend.csv", i + 1, x) for i, x in enumerate(a[:2])]
    lines = spark.createDataFrame(rows, BRANCH_LINES_SCHEMA)
    got = sorted((r["sourceFile"][-11:], r["lineNo"], r["kind"], r["originalLineNo"]) for r in branch_duplicate_lines(lines).collect())
    assert got == [("0000001.csv", 3, "repeated_line", 2), ("1_resend.csv"[-11:], 2, "resent_line", 2)]


def test_long_quoted_fields_and_line_ends(spark):
    from pyspark.sql import functions as F

    from ledgerwatch.functions.csv_fields import csv_fields, strip_line_end

    long = 'a,""' * 25_000  # made up: a quoted field far longer than any real one
    line = spark.createDataFrame([(f'x,"{long}",y\r\r',)], "line string")
    fields, ended = line.select(csv_fields(F.rtrim("line")), strip_line_end(F.col("line"))).first()
    assert fields[:2] == ["x", 'a,"' * 25_000] and ended.endswith("y\r") and not ended.endswith("\r\r")


def test_odd_headers(spark):
    # Made-up headers as spreadsheets write them: two empty names, a repeated name, no amount column.
    line = "BT1,ACC1,CUST1,WITHDRAWAL,5,2026-03-02T10:00:00,Pune"
    texts = {"empty.csv": (HEADER7 + ",,", line + ",,"), "twice.csv": (HEADER7 + ",location", line + ",Delhi"),
             "none.csv": (HEADER7.replace("amount", "sum"), line)}
    lines = spark.createDataFrame([(name, i, x) for name, text in texts.items() for i, x in enumerate(text, 1)], BRANCH_LINES_SCHEMA)
    files = spark.createDataFrame([(name, "\n".join(text) + "\n") for name, text in texts.items()], "file_name string, content string")
    for valid in (branch_transactions(lines), valid_from_parsed(parsed_file_lines(files))):
        assert sorted((r["sourceFile"], r["amount"], r["location"]) for r in valid.collect()) == [("empty.csv", 5.0, "Pune"), ("twice.csv", 5.0, "Pune")]
    assert [(r["sourceFile"], r["problem"]) for r in branch_rejects(lines).collect()] == [("none.csv", "bad_amount")]
