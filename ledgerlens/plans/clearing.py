"""Jobs for clearing open items and for following the money from day to day.

Like ledgerlens.plans.jobs, each takes a SparkSession and the folder holding the landed tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.operators import calendar, clearing, versions
from ledgerlens.operators import matching as M
from ledgerlens.operators.registered import CHARGEBACKS, Detector
from ledgerlens.plans.pipeline import Reconciliation, run_and_store, store_run
from ledgerlens.sources.landed import LandedTables, read_landed, read_reuploaded
from ledgerlens.sources.store import REUPLOADED, RunStore
from ledgerlens.sources.validation import FILE_BROADCAST_LIMIT


def _rec(spark: SparkSession, tables_dir: str, materialize: bool = True) -> Reconciliation:
    return Reconciliation(read_landed(spark, tables_dir), materialize=materialize)


def suggest_settlement_matches(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    """Which unsettled ledger payment each unidentified bank payment most likely belongs to."""
    rec = _rec(spark, tables_dir)
    return clearing.suggest_settlement_matches(rec.unmatched_bank, M.unmatched_platform(rec.pairs), max_days)


def net_settlements(spark: SparkSession, tables_dir: str, band: Decimal = Decimal("0.05"), max_days: int = 30) -> DataFrame:
    """Unidentified bank payments that look like a ledger payment paid out net of fees."""
    rec = _rec(spark, tables_dir)
    return clearing.net_settlements(rec.unmatched_bank, M.unmatched_platform(rec.pairs), band, max_days)


def refund_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment that each ledger refund most likely reverses."""
    return clearing.refund_origins(_rec(spark, tables_dir).platform)


def money_in_transit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked money that the bank had not yet settled, day by day."""
    return calendar.money_in_transit(_rec(spark, tables_dir).pairs)


def settlement_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without a bank payment, and what was due in them."""
    rec = _rec(spark, tables_dir)
    return calendar.settlement_gaps(rec.platform, rec.bank, rec.pairs)


def close_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each side by month and type, with all subtotals."""
    rec = _rec(spark, tables_dir, materialize=False)
    return calendar.close_totals(rec.platform, rec.bank)


def active_customers(spark: SparkSession, tables_dir: str, window_days: int = 30) -> DataFrame:
    """Different customers of the last window_days days, for every day. The daily summaries are written as the table
    customer-sketches, from which calendar.customers_in_period answers any other period."""
    sketches = calendar.daily_customer_sketches(_rec(spark, tables_dir, materialize=False).platform)
    return calendar.active_customers(RunStore.for_session(spark).publish("customer-sketches", sketches), window_days)


def cash_forecast(spark: SparkSession, tables_dir: str, as_of: date = date(2025, 2, 1)) -> DataFrame:
    """Money expected from open payments on each of the next 30 days, next to what came."""
    return calendar.cash_forecast(_rec(spark, tables_dir).pairs, as_of)


def reconcile_reuploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run, stored, over each file's latest accepted version and with no finding type hidden.

    Every version is checked once. Which of them count, and the lines of rejected ones, are written as the tables
    file-versions and version-quarantine.
    """
    store = RunStore.for_session(spark)
    landed, originals = versions.all_versions(read_landed(spark, tables_dir), read_reuploaded(spark, tables_dir))
    every = Reconciliation(landed)
    known = store.publish("file-versions", versions.versions_that_count(landed.files, every.file_status, originals))
    store.publish("version-quarantine", every.quarantine)
    counting = known.where("counts").select("file_id", "original")
    if landed.files.count() <= FILE_BROADCAST_LIMIT:
        counting = F.broadcast(counting)
    latest = Reconciliation(LandedTables(versions.under_original(landed.files, counting), landed.ledger_lines, landed.bank_lines),
                            ReconConfig(primary_only=False), store.start_run())
    latest.checked_platform = latest.writer.write("platform_lines", versions.under_original(every.checked_platform, counting))
    latest.checked_bank = latest.writer.write("bank_lines", versions.under_original(every.checked_bank, counting))
    return store_run(latest, REUPLOADED, tables_dir).findings


def reconcile_own_detectors(spark: SparkSession, tables_dir: str, detectors: Sequence[Detector] = (CHARGEBACKS,)) -> DataFrame:
    """The whole run, stored, with the users' own detectors after the built-in ones and no finding type hidden."""
    cfg = ReconConfig(primary_only=False)
    return run_and_store(read_landed(spark, tables_dir), cfg, RunStore.for_session(spark), tables_dir, detectors).findings
