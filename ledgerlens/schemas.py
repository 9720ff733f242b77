"""Names, labels and output schemas shared by every module."""

from __future__ import annotations

# Required header columns of a platform ledger export, in reporting order.
PLATFORM_REQUIRED = (
    "transaction_id", "customer_id", "type", "status", "transaction_date",
    "gross_amount", "processor_fee", "net_amount", "expected_settlement_date",
)
# Required header columns of a bank settlement file, in reporting order.
BANK_REQUIRED = (
    "settlement_id", "batch_id", "transaction_id", "settlement_date", "type",
    "gross_amount", "processor_fee", "net_amount",
)
AMOUNT_COLUMNS = ("gross_amount", "processor_fee", "net_amount")

PLATFORM = "platform"
BANK = "bank"

# File rules in the order they are checked; the first one broken rejects a file.
RULE_COLUMNS = "columns"
RULE_IDS = "ids"
RULE_AMOUNTS = "amounts"
RULE_SIGNS = "signs"
RULE_DATES = "dates"
LINE_RULES = (RULE_IDS, RULE_AMOUNTS, RULE_SIGNS, RULE_DATES)

ACCEPTED = "accepted"
REJECTED = "rejected"

# Pair statuses of match_pairs.
MATCHED = "MATCHED"
TIMING_GAP = "TIMING_GAP"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
UNMATCHED_PLATFORM = "UNMATCHED_PLATFORM"
PAIR_STATUSES = (MATCHED, TIMING_GAP, AMOUNT_MISMATCH, UNMATCHED_PLATFORM)

# Discrepancy types.
ROUNDING_DIFFERENCE = "ROUNDING_DIFFERENCE"
DUPLICATE_ENTRY = "DUPLICATE_ENTRY"
ORPHAN_REFUND = "ORPHAN_REFUND"
UNMATCHED_SETTLEMENT = "UNMATCHED_SETTLEMENT"
PRIMARY_TYPES = (TIMING_GAP, ROUNDING_DIFFERENCE, DUPLICATE_ENTRY, ORPHAN_REFUND)
BUILT_IN_TYPES = (*PRIMARY_TYPES, UNMATCHED_SETTLEMENT, AMOUNT_MISMATCH)

# Severities from lowest to highest; rank is position + 1.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
LOW, MEDIUM, HIGH, CRITICAL = SEVERITIES

AGGREGATE_ID = "AGGREGATE"

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Columns of a finding before numbering (detector output, graded and deduplicated).
FINDING_COLUMNS = (
    "detector_order", "transaction_id", "discrepancy_type", "severity",
    "platform_amount", "bank_amount", "delta", "platform_date", "bank_date",
    "affected_batch", "contributing_count", "contributing_transactions",
    "original_settlement_id", "duplicate_settlement_id", "settlement_id",
    "settled_at", "source_file_id", "source_line_no",
)
# Columns of a numbered finding.
NUMBERED_COLUMNS = (
    "seq", "discrepancy_id", "transaction_id", "discrepancy_type", "severity",
    "platform_amount", "bank_amount", "delta", "platform_date", "bank_date",
    "affected_batch", "contributing_count", "contributing_transactions",
    "original_settlement_id", "duplicate_settlement_id", "settlement_id",
)
FINAL_COLUMNS = NUMBERED_COLUMNS + ("explanation", "resolution_hint")

SUMMARY_COLUMNS = (
    "period", "platform_transaction_count", "bank_settlement_count", "matched_count",
    "pending_count", "settled_count", "unmatched_platform_count", "unmatched_timing_count",
    "unmatched_bank_count", "platform_gross_total", "bank_gross_total", "net_variance",
    "discrepancy_count", "discrepancy_breakdown", "severity_breakdown", "reconciliation_rate",
)
