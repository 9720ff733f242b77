"""CSV exports of findings.

Files are written by the executors as a folder of part files with a header,
every field quoted, inner quotes doubled, null as an empty field, amounts with
two decimals and dates as yyyy-MM-dd. An export with no rows still carries the
header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import iso_date_text
from ledgerlens.functions.money import plain_amount_text

TABLE_EXPORT_COLUMNS = (
    "discrepancy_id", "transaction_id", "discrepancy_type", "severity", "platform_amount",
    "bank_amount", "delta", "platform_date", "bank_date", "explanation",
)
REPORT_EXPORT_COLUMNS = (
    "discrepancy_id", "transaction_id", "discrepancy_type", "severity", "delta", "explanation",
)
_AMOUNTS = ("platform_amount", "bank_amount", "delta")
_DATES = ("platform_date", "bank_date")
CSV_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"', "quote": '"'}


def as_text_columns(findings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    cols = []
    for c in columns:
        if c in _AMOUNTS:
            cols.append(plain_amount_text(c).alias(c))
        elif c in _DATES:
            cols.append(iso_date_text(c).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return findings.select(*cols)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows (already in export order) as quoted CSV part files under path."""
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """An export read back as strings, by header name, in the order it was written.

    Part files are numbered in export order and each is read from top to bottom by one task.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(schema).csv(path)
            .withColumns({"_file": F.col("_metadata.file_name"), "_row": F.monotonically_increasing_id()})
            .orderBy("_file", "_row").select(*columns))
