"""Run settings. Every threshold of the reconciliation lives here."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class ReconConfig:
    """Settings of one reconciliation run.

    period labels the summary and scopes the pending count; it never filters
    rows, so timing gaps that cross months are still found.
    """

    period: str = "2025-01"
    # Gross amounts further apart than this are a mismatch; any whole cent is.
    amount_tolerance: Decimal = Decimal("0.005")
    # A fee difference up to this size counts as a rounding cent.
    fee_tolerance: Decimal = Decimal("0.011")
    # Processor fee rate used to recognise rounded versus truncated fees.
    fee_rate: Decimal = Decimal("0.029")
    # Smallest absolute rounding total that is reported.
    rounding_min_total: Decimal = Decimal("0.009")
    # Rounding findings escalate to MEDIUM at this many contributors or this total.
    rounding_escalation_count: int = 10
    rounding_escalation_total: Decimal = Decimal("1")
    # Bands on abs(delta): below the first LOW, then MEDIUM, HIGH, CRITICAL.
    severity_bands: tuple[Decimal, Decimal, Decimal] = (Decimal("1"), Decimal("100"), Decimal("1000"))
    # Rounding aggregate severity: LOW below the first, MEDIUM up to the second, else HIGH.
    rounding_provisional_bands: tuple[Decimal, Decimal] = (Decimal("1"), Decimal("50"))
    # Month-end cutoff candidates reported; None reports all of them.
    cutoff_limit: int | None = 1
    # Drop amount mismatches of rounding contributors when the rounding finding is emitted.
    suppress_rounding: bool = True
    # Keep only the four primary finding types whenever one of them exists.
    primary_only: bool = True
    # Keep only the first finding per (transaction_id, discrepancy_type).
    dedupe: bool = True
    # Contributor ids carried inside the rounding finding; the count stays exact.
    contributor_cap: int = 100
    # Lag at or beyond which a cross-month settlement is provisionally CRITICAL.
    timing_critical_hours: int = 48

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", str(self.period)):
            raise ValueError(f"period must be 'yyyy-MM', got {self.period!r}")
        if self.cutoff_limit is not None and int(self.cutoff_limit) < 0:
            raise ValueError("cutoff_limit must be None or a non-negative integer")
        if int(self.contributor_cap) < 0:
            raise ValueError("contributor_cap must be non-negative")

    def with_(self, **changes) -> "ReconConfig":
        return replace(self, **changes)
