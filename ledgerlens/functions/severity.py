"""Severity ranks and the final grading rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.schemas import (
    AMOUNT_MISMATCH, CRITICAL, DUPLICATE_ENTRY, HIGH, LOW, MEDIUM, ORPHAN_REFUND,
    ROUNDING_DIFFERENCE, SEVERITIES, TIMING_GAP, UNMATCHED_SETTLEMENT,
)


def severity_rank(c: Column | str) -> Column:
    """LOW 1, MEDIUM 2, HIGH 3, CRITICAL 4; null for anything else."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, label in enumerate(SEVERITIES, start=1):
        expr = (F.when(col == label, F.lit(i)) if expr is None else expr.when(col == label, F.lit(i)))
    return expr


def severity_label(rank: Column) -> Column:
    """Inverse of severity_rank; null for a null rank."""
    return label_at(SEVERITIES, rank)


def label_at(labels, index: Column) -> Column:
    """labels[index - 1] as a CASE expression; null for a null or unknown index."""
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = (F.when(index == i, F.lit(label)) if expr is None
                else expr.when(index == i, F.lit(label)))
    return expr


def band_rank(abs_delta: Column, cfg: ReconConfig) -> Column:
    """Rank of the amount band: < 1 LOW, < 100 MEDIUM, < 1000 HIGH, else CRITICAL."""
    b1, b2, b3 = (F.lit(b) for b in cfg.severity_bands)
    return (F.when(abs_delta < b1, F.lit(1)).when(abs_delta < b2, F.lit(2))
            .when(abs_delta < b3, F.lit(3)).otherwise(F.lit(4)))


def final_severity(cfg: ReconConfig) -> Column:
    """Final severity of a finding from its type, delta and contributor count.

    Types of users' own detectors take the higher of their base severity and the amount band."""
    t = F.col("discrepancy_type")
    abs_delta = F.abs(F.coalesce(F.col("delta"), F.lit(0)))
    rounding = F.when(
        (F.coalesce(F.col("contributing_count"), F.lit(0)) >= cfg.rounding_escalation_count)
        | (abs_delta >= F.lit(cfg.rounding_escalation_total)),
        F.lit(MEDIUM)).otherwise(F.lit(LOW))
    band = band_rank(abs_delta, cfg)
    return (F.when(t.isin(TIMING_GAP, DUPLICATE_ENTRY), F.lit(HIGH))
            .when(t == ORPHAN_REFUND, F.lit(CRITICAL))
            .when(t == ROUNDING_DIFFERENCE, rounding)
            .when(t == UNMATCHED_SETTLEMENT, severity_label(F.greatest(F.lit(3), band)))
            .when(t == AMOUNT_MISMATCH, severity_label(F.greatest(F.lit(2), band)))
            .otherwise(severity_label(F.greatest(severity_rank("severity"), band))))


def rounding_provisional_severity(abs_total: Column, cfg: ReconConfig) -> Column:
    lo, hi = (F.lit(b) for b in cfg.rounding_provisional_bands)
    return F.when(abs_total < lo, F.lit(LOW)).when(abs_total <= hi, F.lit(MEDIUM)).otherwise(F.lit(HIGH))
