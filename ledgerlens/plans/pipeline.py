"""The reconciliation run: validate, load, match, detect, grade, dedupe,
filter, number, explain and summarise.

`Reconciliation` composes the operators. Each side's lines are deduplicated,
parsed and checked once; file verdicts, the quarantine and the cleaned rows
all derive from those checked lines. With a RunWriter every stage's output
(checked lines, file verdicts, quarantine, pairs, findings, summary) is
written under the run and read back. Without one, the stages that several
branches read (checked lines, file verdicts, matched rows, hot transaction ids) are
written to the shared checkpoint folder instead, as Parquet, of which readers
take the columns they need; whoever owns the folder clears it. With
materialize off they stay lazy (for queries that read a stage once). Either way the lineage is cut at
every shared stage: a lost executor recomputes at most one stage, and the
seven detectors read checked rows instead of re-parsing raw text seven times.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.operators import detectors as D
from ledgerlens.operators.findings import (
    all_findings, classify_severity, dedupe_findings, number_findings, primary_findings,
)
from ledgerlens.operators.matching import PRIMARY_COLUMNS, bank_ids, pair_rows, pending_in_period
from ledgerlens.operators.narrative import explain_findings, resolution_hints
from ledgerlens.operators.registered import Detector, check_types, found_by
from ledgerlens.operators.skew import hot_keys
from ledgerlens.operators.summary import summary
from ledgerlens.schemas import BANK, FINAL_COLUMNS, PLATFORM
from ledgerlens.session import checkpoint_root, written
from ledgerlens.sources.landed import LandedTables
from ledgerlens.sources.loaders import clean_bank, clean_platform
from ledgerlens.sources.store import EXTENDED, FULL, STANDARD, RunStore, RunWriter
from ledgerlens.sources.validation import (
    accepted_lines, checked_bank_lines, checked_platform_lines, file_status, quarantine,
)

PAIR_TABLE_COLUMNS = (
    "file_id", "line_no", "transaction_id", "customer_id", "type", "ledger_status",
    "transaction_date", "transaction_month", "expected_settlement_date", "gross_amount",
    "processor_fee", "net_amount",
    "bank_settlement_id", "bank_batch_id", "bank_settled_at", "bank_gross", "bank_fee",
    "bank_file_id", "bank_line_no", "platform_date", "settlement_date", "bank_month", "status", "in_bank",
)


class Reconciliation:
    """All intermediate results of one run over a set of landed inputs."""

    def __init__(self, landed: LandedTables, cfg: ReconConfig | None = None,
                 writer: RunWriter | None = None, materialize: bool = True,
                 detectors: Sequence[Detector] = ()):
        check_types(detectors)
        self.landed = landed
        self.cfg = cfg or ReconConfig()
        self.writer = writer
        self.materialize = materialize
        self.detectors = detectors

    @property
    def _lazy(self) -> bool:
        return self.writer is None and not self.materialize

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a stored run's table; otherwise leave the stage lazy."""
        if self.writer is not None:
            return self.writer.write(name, df)
        return df

    def _shared(self, name: str, df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """A stage read by several branches: stored, written to the checkpoint folder, or left lazy."""
        if self.writer is not None:
            return self.writer.write(name, df, by)
        if self.materialize:
            return written(df, f"{checkpoint_root(df.sparkSession)}/stages/{name}-{uuid.uuid4().hex}", by)
        return df

    # inputs ------------------------------------------------------------
    @cached_property
    def _file_rows(self) -> int:
        """landed_files row count: bounds the file verdict table for broadcasting."""
        return self.landed.files.count()

    @cached_property
    def checked_platform(self) -> DataFrame:
        """Every distinct ledger line, parsed, with the first rule it breaks.

        Lines are deduplicated and parsed once; verdicts, quarantine and the
        cleaned ledger all derive from this table.
        """
        return self._shared("platform_lines", checked_platform_lines(
            self.landed.ledger_lines, free_text=False))

    @cached_property
    def checked_bank(self) -> DataFrame:
        return self._shared("bank_lines", checked_bank_lines(self.landed.bank_lines, free_text=False))

    @cached_property
    def file_status(self) -> DataFrame:
        return self._shared("file_status", file_status(
            self.landed.files, self.checked_platform, self.checked_bank, self._file_rows))

    @cached_property
    def quarantine(self) -> DataFrame:
        return self._stage("quarantine", quarantine(
            self.checked_platform, self.checked_bank, self.file_status, self._file_rows))

    @cached_property
    def platform(self) -> DataFrame:
        """Cleaned ledger rows of accepted files (a filter of the checked lines)."""
        return clean_platform(accepted_lines(
            self.checked_platform, self.file_status, PLATFORM, self._file_rows))

    @cached_property
    def bank(self) -> DataFrame:
        return clean_bank(accepted_lines(self.checked_bank, self.file_status, BANK, self._file_rows))

    # matching ----------------------------------------------------------
    @cached_property
    def primary(self) -> DataFrame:
        """One payment per id."""
        return self.bank_ids.filter("pays").select(*PRIMARY_COLUMNS)

    @cached_property
    def bank_ids(self) -> DataFrame:
        """One row per id that the bank has."""
        return self._shared("bank_ids", bank_ids(self.bank))

    @cached_property
    def pairs(self) -> DataFrame:
        """Every ledger row with its primary settlement."""
        if self._lazy:  # nothing else reads the bank's rows, so they need not move whole
            wide = pair_rows(self.platform, self.bank_ids, self.cfg, self.hot_ledger_ids)
        else:
            wide = self.matched.where(F.col("side") == PLATFORM)
        return wide.select(*PAIR_TABLE_COLUMNS)

    @cached_property
    def matched(self) -> DataFrame:
        """Ledger rows with their primary settlement and the bank rows that detectors report, in a folder per side."""
        hot = None if self._lazy else self.hot_ids
        return self._shared("matched", D.matched_rows(self.platform, self.bank, self.cfg, hot), by=("side",))

    @cached_property
    def hot_ids(self) -> DataFrame:
        """transaction_ids holding a large share of the rows of both sides (at most 1 / HOT_SHARE)."""
        ids = self.platform.select("transaction_id").unionByName(self.bank.select("transaction_id"))
        return self._shared("hot_ids", hot_keys(ids, "transaction_id"))

    @cached_property
    def hot_ledger_ids(self) -> DataFrame:
        """transaction_ids holding a large share of ledger rows (at most 1 / HOT_SHARE).

        Adaptive execution can't split them: the settlement side reaches the join through a window.
        """
        return self._shared("hot_ledger_ids", hot_keys(self.platform, "transaction_id"))

    @cached_property
    def hot_bank_ids(self) -> DataFrame:
        """transaction_ids holding a large share of bank rows (at most 1 / HOT_SHARE)."""
        return self._shared("hot_transaction_ids", hot_keys(self.bank, "transaction_id"))

    @cached_property
    def bank_facts(self) -> DataFrame:
        """Bank rows that the bank detectors filter, with what they need to know of their transaction_id."""
        return D.bank_facts(self.matched)

    @cached_property
    def unmatched_bank(self) -> DataFrame:
        return D.unmatched_from_facts(self.bank_facts)

    @cached_property
    def pending(self) -> DataFrame:
        return pending_in_period(self.pairs, self.cfg.period)

    # detectors ---------------------------------------------------------
    @cached_property
    def timing_settled(self) -> DataFrame:
        return D.timing_gaps_from_facts(self.bank_facts, self.cfg)

    @cached_property
    def timing_cutoff(self) -> DataFrame:
        return D.timing_gaps_cutoff(self.pairs, self.cfg)

    @cached_property
    def contributors(self) -> DataFrame:
        return D.rounding_contributors(self.pairs, self.cfg)

    @cached_property
    def rounding(self) -> DataFrame:
        return D.rounding_difference(self.contributors, self.cfg)

    @cached_property
    def duplicates(self) -> DataFrame:
        return D.duplicates_from_facts(self.bank_facts)

    @cached_property
    def orphans(self) -> DataFrame:
        return D.orphan_refunds(self.unmatched_bank)

    @cached_property
    def unmatched_settlements(self) -> DataFrame:
        return D.unmatched_settlements_from_facts(self.unmatched_bank)

    @cached_property
    def mismatches(self) -> DataFrame:
        return D.amount_mismatches(self.pairs, self.contributors, self.rounding, self.cfg)

    # findings ----------------------------------------------------------
    @cached_property
    def all_findings(self) -> DataFrame:
        return all_findings([
            (1, self.timing_settled), (2, self.timing_cutoff), (3, self.rounding),
            (4, self.duplicates), (5, self.orphans), (6, self.unmatched_settlements),
            (7, self.mismatches),
            *((i, found_by(d, self)) for i, d in enumerate(self.detectors, start=8))])

    @cached_property
    def graded(self) -> DataFrame:
        return classify_severity(self.all_findings, self.cfg)

    @cached_property
    def deduped(self) -> DataFrame:
        return dedupe_findings(self.graded) if self.cfg.dedupe else self.graded

    @cached_property
    def kept(self) -> DataFrame:
        return primary_findings(self.deduped, self.cfg.primary_only)

    @cached_property
    def numbered(self) -> DataFrame:
        return number_findings(self.kept)

    @cached_property
    def explained(self) -> DataFrame:
        return explain_findings(self.numbered)

    @cached_property
    def findings(self) -> DataFrame:
        """The final findings: numbered, explained, with a recommended action."""
        return self._stage("findings", resolution_hints(self.explained).select(*FINAL_COLUMNS))

    @cached_property
    def summary(self) -> DataFrame:
        return self._stage("summary", summary(
            self.cfg.period, self.platform, self.bank, self.pairs, self.duplicates,
            self.findings, self.orphans))


def run_and_store(landed: LandedTables, cfg: ReconConfig, store: RunStore,
                  tables: str | None = None, detectors: Sequence[Detector] = ()) -> Reconciliation:
    """Run a reconciliation, write every output under a new run and publish it.

    The previous run stays the latest until this one has written everything.
    """
    rec = Reconciliation(landed, cfg, store.start_run(), detectors=detectors)
    return store_run(rec, EXTENDED if detectors else STANDARD if cfg.primary_only else FULL, tables)


def store_run(rec: Reconciliation, kind: str, tables: str | None = None) -> Reconciliation:
    """Write every output of a run that has a writer, and publish it."""
    rec.file_status
    rec.quarantine
    rec.pairs
    rec.findings
    rec.summary
    rec.writer.commit(kind, tables)
    return rec
