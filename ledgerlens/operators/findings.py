"""From detector rows to the final, numbered list of findings.

all_findings unions the seven detectors in a fixed order; classify_severity
grades them; dedupe_findings keeps the first finding per (transaction_id,
discrepancy_type); primary_findings keeps only the four primary types whenever
one exists; number_findings numbers the survivors DISC-00001, ... in list order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.functions.severity import final_severity
from ledgerlens.operators.numbering import number_rows
from ledgerlens.schemas import (
    AMOUNT_MISMATCH, DUPLICATE_ENTRY, FINDING_COLUMNS, MONEY, NUMBERED_COLUMNS, ORPHAN_REFUND,
    PRIMARY_TYPES, ROUNDING_DIFFERENCE, TIMING_GAP, TOTAL, UNMATCHED_SETTLEMENT,
)

_TYPES = {
    1: TIMING_GAP, 2: TIMING_GAP, 3: ROUNDING_DIFFERENCE, 4: DUPLICATE_ENTRY,
    5: ORPHAN_REFUND, 6: UNMATCHED_SETTLEMENT, 7: AMOUNT_MISMATCH,
}
_TYPES_OF_COLUMNS = {
    "detector_order": "int", "transaction_id": "string", "discrepancy_type": "string",
    "severity": "string", "platform_amount": MONEY, "bank_amount": MONEY, "delta": TOTAL,
    "platform_date": "date", "bank_date": "date", "affected_batch": "string",
    "contributing_count": "bigint", "contributing_transactions": "array<string>",
    "original_settlement_id": "string", "duplicate_settlement_id": "string",
    "settlement_id": "string", "settled_at": "timestamp", "source_file_id": "bigint",
    "source_line_no": "bigint",
}


def as_finding(df: DataFrame, detector_order: int) -> DataFrame:
    """Map one detector's rows to the common finding columns; absent ones are null.

    Rows of users' own detectors, which come after the built-in ones, bring their type along."""
    given = {"detector_order": F.lit(detector_order)}
    if detector_order in _TYPES:
        given["discrepancy_type"] = F.lit(_TYPES[detector_order])
    if "settlement_date" in df.columns:
        given["settled_at"] = F.col("settlement_date")
    if "duplicate_settlement_id" in df.columns:
        # the bank row involved in a duplicate finding is the duplicate itself
        given["settlement_id"] = F.col("duplicate_settlement_id")
    if "file_id" in df.columns:
        given["source_file_id"] = F.col("file_id")
        given["source_line_no"] = F.col("line_no")
    cols = []
    for name in FINDING_COLUMNS:
        if name in given:
            c = given[name]
        elif name in df.columns:
            c = F.col(name)
        else:
            c = F.lit(None)
        cols.append(c.cast(_TYPES_OF_COLUMNS[name]).alias(name))
    return df.select(*cols)


def all_findings(detectors: list[tuple[int, DataFrame]]) -> DataFrame:
    """Union of (detector_order, detector rows) pairs in the common columns."""
    out = None
    for order, df in detectors:
        f = as_finding(df, order)
        out = f if out is None else out.unionByName(f)
    return out


def classify_severity(findings: DataFrame, cfg: ReconConfig) -> DataFrame:
    return findings.withColumn("severity", final_severity(cfg))


def list_order() -> list[Column]:
    """The list order of findings; source file and line make it total."""
    return [F.col(c).asc_nulls_first() for c in (
        "detector_order", "transaction_id", "settled_at", "settlement_id", "platform_date",
        "delta", "source_file_id", "source_line_no")]


def dedupe_findings(findings: DataFrame) -> DataFrame:
    """First finding in list order per (transaction_id, discrepancy_type).

    row_number() == 1 lets Spark drop all but the first row per key on the map
    side, so thousands of duplicates under one reference shrink before the shuffle.
    """
    w = Window.partitionBy("transaction_id", "discrepancy_type").orderBy(*list_order())
    return (findings.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn"))


def primary_findings(findings: DataFrame, primary_only: bool = True) -> DataFrame:
    """Keep the four primary types whenever any exists; otherwise keep all rows."""
    if not primary_only:
        return findings
    is_primary = F.col("discrepancy_type").isin(*PRIMARY_TYPES)
    gate = findings.agg(F.coalesce(F.bool_or(is_primary), F.lit(False)).alias("_any_primary"))
    return (findings.withColumn("_one", F.lit(1))
            .join(F.broadcast(gate.withColumn("_one", F.lit(1))), "_one", "inner")
            .filter(~F.col("_any_primary") | is_primary)
            .drop("_one", "_any_primary"))


def number_findings(findings: DataFrame) -> DataFrame:
    """Number findings 1..n in list order; discrepancy_id is 'DISC-' plus seq,
    at least five digits and never truncated."""
    numbered = number_rows(findings, list_order(), "seq")
    return numbered.withColumn("discrepancy_id", F.format_string("DISC-%05d", F.col("seq"))).select(
        *NUMBERED_COLUMNS)
