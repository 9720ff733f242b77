"""The landed inputs: one row per uploaded file and one row per CSV line.

Files land as CSV. Each line is kept as the text it had, keyed by
(file_id, line_no); the file row carries the header as written. The tables are
read as Parquet from a folder that holds landed_files, ledger_lines and
bank_lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import use_utc


@dataclass(frozen=True)
class LandedTables:
    files: DataFrame
    ledger_lines: DataFrame
    bank_lines: DataFrame


def read_reuploaded(spark: SparkSession, tables_dir: str) -> LandedTables:
    """Open the tables of files that were uploaded again; their file_id is that of the upload."""
    base = tables_dir.rstrip("/")
    return LandedTables(*[spark.read.parquet(f"{base}/reuploaded_{t}.parquet") for t in ("files", "ledger_lines", "bank_lines")])


def read_landed(spark: SparkSession, tables_dir: str) -> LandedTables:
    """Open the three landed tables of a folder. Nothing is scanned yet."""
    use_utc(spark)
    base = tables_dir.rstrip("/")
    return LandedTables(
        files=spark.read.parquet(f"{base}/landed_files.parquet"),
        ledger_lines=spark.read.parquet(f"{base}/ledger_lines.parquet"),
        bank_lines=spark.read.parquet(f"{base}/bank_lines.parquet"),
    )
