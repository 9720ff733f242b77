"""A whole reconciliation result as JSON lines, for dashboards and other readers.

Each section (summary, discrepancies, reconciled_transactions) is a folder of part files with one
object per line. Amounts are numbers with two decimals, dates yyyy-MM-dd, and nulls are written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import FINAL_COLUMNS, SUMMARY_COLUMNS

# Details that only some types of findings have.
METADATA = ("contributing_count", "contributing_transactions", "original_settlement_id", "duplicate_settlement_id", "settlement_id")

# What each column of the read-back takes from a record, whichever of the names it has.
_READ_BACK = {
    "transaction_id": ("string", ["transaction_id"]),
    "kind": ("string", ["discrepancy_type", "status", "period"]),
    "platform_amount": ("decimal(28,2)", ["platform_amount", "platform_gross", "platform_gross_total"]),
    "bank_amount": ("decimal(28,2)", ["bank_amount", "bank_gross", "bank_gross_total"]),
    "platform_date": ("date", ["platform_date"]),
    "bank_date": ("date", ["bank_date", "settlement_date"]),
}


def write_result(path: str, summary: DataFrame, run_timestamp: datetime, findings: DataFrame, pairs: DataFrame) -> None:
    """Write the three sections under path. pairs are those of match_pairs."""
    def write(section: str, rows: DataFrame, *columns: str | Column) -> None:
        record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        rows.select(record.alias("value")).write.mode("errorifexists").text(f"{path}/section={section}")

    write("summary", summary, *SUMMARY_COLUMNS, F.lit(run_timestamp).alias("run_timestamp"))
    write("discrepancies", findings, *[c for c in FINAL_COLUMNS if c not in METADATA], F.struct(*METADATA).alias("metadata"))
    write("reconciled_transactions", pairs, "transaction_id", "platform_date", "settlement_date", "platform_gross", "bank_gross", "status")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a written result with its section and main values."""
    fields = ", ".join(f"{name} {kind}" for kind, names in _READ_BACK.values() for name in names)
    rows = spark.read.text(path).select("section", F.col("value").alias("record"), F.from_json("value", fields).alias("has"))
    return rows.select("section", *[F.coalesce(*[F.col("has")[n] for n in names]).alias(c) for c, (_, names) in _READ_BACK.items()], "record")
