"""Detectors that users bring along.

    from ledgerlens.operators.registered import Detector
    from ledgerlens.plans.clearing import reconcile_own_detectors

    large = Detector("LARGE_PAYMENT", "LOW", lambda run: run.platform.where("gross_amount > 10000").select(
        "transaction_id", F.col("gross_amount").alias("platform_amount"), F.col("gross_amount").alias("delta")))
    reconcile_own_detectors(spark, tables, detectors=[large])

The run grades, dedupes, numbers and explains their findings like those of its own detectors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import BUILT_IN_TYPES, FINDING_COLUMNS, MEDIUM, SEVERITIES


@dataclass(frozen=True)
class Detector:
    """A kind of finding of its own.

    find gets the run (a ledgerlens.plans.pipeline.Reconciliation, whose platform, bank, pairs and unmatched_bank are
    cleaned tables) and returns one row per finding, with any of schemas.FINDING_COLUMNS; the others are null. A
    finding's severity is the higher of the base severity and the band that abs(delta) falls into.
    """

    discrepancy_type: str
    severity: str
    find: Callable[[Any], DataFrame]

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(f"severity must be one of {SEVERITIES}, got {self.severity!r}")
        if not self.discrepancy_type or self.discrepancy_type in BUILT_IN_TYPES:
            raise ValueError(f"a detector needs a discrepancy type of its own, got {self.discrepancy_type!r}")


def check_types(detectors: Sequence[Detector]) -> None:
    types = [d.discrepancy_type for d in detectors]
    if len(types) != len({*types}):
        raise ValueError(f"two detectors have the same discrepancy type: {types}")


def found_by(detector: Detector, run: Any) -> DataFrame:
    """The detector's findings with its type and base severity."""
    found = detector.find(run)
    unknown = {*found.columns} - {*FINDING_COLUMNS}
    if unknown:
        raise ValueError(f"detector {detector.discrepancy_type} returns unknown columns {sorted(unknown)}")
    return found.withColumns({"discrepancy_type": F.lit(detector.discrepancy_type), "severity": F.lit(detector.severity)})


def _chargebacks(run: Any) -> DataFrame:
    return run.bank.where(F.lower("type") == "chargeback").select(
        "transaction_id", F.col("gross_amount").alias("bank_amount"), F.col("gross_amount").alias("delta"),
        F.to_date("settlement_date").alias("bank_date"), F.col("batch_id").alias("affected_batch"), "settlement_id",
        F.col("settlement_date").alias("settled_at"), F.col("file_id").alias("source_file_id"), F.col("line_no").alias("source_line_no"))


# Money that the bank took back from the merchant, whether or not the ledger knows the transaction.
CHARGEBACKS = Detector("CHARGEBACK", MEDIUM, _chargebacks)
