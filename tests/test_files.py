"""CSV uploads and exports. All rows are made up for the test."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.money import parse_amount
from ledgerlens.sources import sinks
from ledgerlens.sources.csv_landing import land_csv_files

BANK_HEADER = "settlement_id,batch_id,transaction_id,settlement_date,type,gross_amount,processor_fee,net_amount"


def _write(name, text):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)
    with open(path, "w", newline="") as file:
        file.write(text)
    return path


def test_any_header_and_quoted_line_breaks(spark):
    extra = [f"extra{i}" for i in range(35)]
    header = [*extra, "transaction_id", " status", "type", "gross_amount", "description"]
    rows = [[*["x"] * 35, "w-1", "settled", "payment", "5.00", '"first line\nsecond, ""quoted"" line"'],
            [*["x"] * 35, "w-2", "settled", "refund", "-1.00", "plain"]]
    ledger = _write("wide.csv", "\n".join(",".join(r) for r in [header, *rows]) + "\n")
    bank = _write("unnamed.csv", f",{BANK_HEADER}\r\n0,s-1,b,w-1,2025-01-02,payment,5.00,0.10,4.90\r\n\r\n1,s-2,,w-2,2025-01-03,refund,-1.00,0,-1.00\r\n")
    landed = land_csv_files(spark, ledger, bank)
    headers = {r.side: r.header for r in landed.files.collect()}
    assert headers == {"platform": header, "bank": ["", *BANK_HEADER.split(",")]}
    lines = landed.ledger_lines.orderBy("line_no").collect()
    assert [(r.line_no, r.transaction_id, r.gross_amount, r.description) for r in lines] == [
        (1, "w-1", "5.00", 'first line\nsecond, "quoted" line'), (2, "w-2", "-1.00", "plain")]
    assert {r.status for r in lines} == {None}  # " status" is another name
    settled = landed.bank_lines.orderBy("line_no").collect()
    assert [(r.line_no, r.settlement_id, r.batch_id, r.transaction_id, r.net_amount) for r in settled] == [
        (1, "s-1", "b", "w-1", "4.90"), (2, "s-2", None, "w-2", "-1.00")]


def test_exports_of_several_files_read_back_in_order(spark):
    rows = spark.range(5000).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("discrepancy_id"),
                                    F.repeat(F.lit("z"), F.when(F.col("id") > 4000, 200).otherwise(1)).alias("explanation"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    sinks.write_csv(rows.repartitionByRange(4, "discrepancy_id").sortWithinPartitions("discrepancy_id"), path)
    back = [r.discrepancy_id for r in sinks.read_csv_back(spark, path, ("discrepancy_id", "explanation")).collect()]
    assert back == sorted(back) and len(back) == 5000


def test_long_fractions_round_once(spark):
    cases = {"147.01499999999999999999": "147.01", "147.01500000000000000001": "147.02", "147.015": "147.02", "147.025": "147.02",
             "0.00500000000000000000": "0.00", "-2.67499999999999999999999": "-2.67"}
    rows = spark.createDataFrame([*cases.items()], "text string, value string").select("value", parse_amount("text").alias("got")).collect()
    assert [(r.got) for r in rows] == [Decimal(r.value) for r in rows]
