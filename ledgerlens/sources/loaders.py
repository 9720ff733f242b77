"""The cleaned ledger and settlement tables every reconciliation reads.

load_platform and load_bank keep the distinct lines of accepted files, with
identifiers stripped, amounts as exact decimals and instants in UTC, plus the
'yyyy-MM' month the line falls in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerlens.functions.dates import month_key
from ledgerlens.schemas import BANK, PLATFORM
from ledgerlens.sources.landed import LandedTables
from ledgerlens.sources.validation import (
    accepted_lines, checked_bank_lines, checked_platform_lines, file_status,
)

PLATFORM_COLUMNS = (
    "file_id", "line_no", "transaction_id", "customer_id", "type", "status",
    "transaction_date", "gross_amount", "processor_fee", "net_amount",
    "expected_settlement_date", "transaction_month", "currency", "description",
)
BANK_COLUMNS = (
    "file_id", "line_no", "settlement_id", "batch_id", "transaction_id", "settlement_date",
    "type", "gross_amount", "processor_fee", "net_amount", "settlement_month", "narrative",
)


@dataclass(frozen=True)
class Ingested:
    """Validation verdicts and the cleaned tables of one set of landed inputs."""

    status: DataFrame
    checked_platform: DataFrame | None
    checked_bank: DataFrame | None
    platform: DataFrame | None
    bank: DataFrame | None
    file_rows: int


def ingest(landed: LandedTables, platform: bool = True, bank: bool = True,
           status: DataFrame | None = None, free_text: bool = True) -> Ingested:
    """Validate the landed files of the chosen sides and build their cleaned tables.

    The verdict pass reads only the columns the rules need. The cleaned tables
    then keep the lines of accepted files before deduplicating and parsing
    them, so rejected files cost nothing further. Counting landed_files (a
    small table) bounds the file status table, which is then broadcast to
    filter lines instead of shuffling them. A status table computed earlier
    (for example one already written) can be passed in. free_text=False leaves
    out currency, description and narrative, which matching never reads.
    """
    file_rows = landed.files.count()
    cp = checked_platform_lines(landed.ledger_lines, wide=False) if platform else None
    cb = checked_bank_lines(landed.bank_lines, wide=False) if bank else None
    if status is None:
        status = file_status(landed.files, cp, cb, file_rows)
    p = (clean_platform(checked_platform_lines(
        accepted_lines(landed.ledger_lines, status, PLATFORM, file_rows), free_text=free_text))
        if platform else None)
    b = (clean_bank(checked_bank_lines(
        accepted_lines(landed.bank_lines, status, BANK, file_rows), free_text=free_text))
        if bank else None)
    return Ingested(status, cp, cb, p, b, file_rows)


def clean_platform(accepted: DataFrame) -> DataFrame:
    return (accepted.withColumn("transaction_month", month_key("transaction_date"))
            .select(*PLATFORM_COLUMNS))


def clean_bank(accepted: DataFrame) -> DataFrame:
    return (accepted.withColumn("settlement_month", month_key("settlement_date"))
            .select(*BANK_COLUMNS))


def load_platform(landed: LandedTables) -> DataFrame:
    """Cleaned, typed ledger rows of accepted platform files."""
    return ingest(landed, platform=True, bank=False).platform


def load_bank(landed: LandedTables) -> DataFrame:
    """Cleaned, typed settlement rows of accepted bank files."""
    return ingest(landed, platform=False, bank=True).bank
