"""One entry point per query.

Each function takes a SparkSession and the folder holding the landed tables
(landed_files, ledger_lines, bank_lines as Parquet), plus the query's own
parameters, and returns a DataFrame. Jobs that store results write under the
session's run store (see ledgerlens.sources.store): reconcile and
reconcile_full_findings store a whole run; load_platform, load_bank,
rejected_lines, match_pairs and summary publish their table; the exports
write CSV folders.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.operators import analytics as A
from ledgerlens.operators import close as C
from ledgerlens.operators import detectors as D
from ledgerlens.operators import matching as M
from ledgerlens.operators import reports as R
from ledgerlens.operators import summary as S
from ledgerlens.plans.pipeline import Reconciliation, run_and_store
from ledgerlens.schemas import BANK, PLATFORM, SUMMARY_COLUMNS
from ledgerlens.sources import json_result, sinks
from ledgerlens.sources.csv_landing import land_csv_files
from ledgerlens.sources.landed import LandedTables, read_landed
from ledgerlens.sources.loaders import clean_bank, clean_platform, ingest
from ledgerlens.sources.store import RunStore
from ledgerlens.sources.validation import accepted_lines, checked_bank_lines, checked_platform_lines, file_status, quarantine
from ledgerlens.sources.validation import rejected_lines as _rejected_lines
from ledgerlens.sources.validation import required_columns as _required_columns


def _rec(spark: SparkSession, tables_dir: str, materialize: bool = True, **params) -> Reconciliation:
    """A reconciliation over the tables; materialize=False keeps a single-branch
    query as one plan instead of checkpointing shared stages."""
    return Reconciliation(read_landed(spark, tables_dir), ReconConfig(**params),
                          materialize=materialize)


# validation and loading -------------------------------------------------

def ingest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every landed file whole, naming the first failed rule."""
    return ingest(read_landed(spark, tables_dir)).status


def _publish(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    return RunStore.for_session(spark).publish(table, df)


def _load(spark: SparkSession, landed: LandedTables, side: str) -> DataFrame:
    """One side's lines, checked once and written; the quarantine and the accepted rows are taken from that table."""
    files, platform = landed.files.count(), side == PLATFORM
    checked = _publish(spark, f"{side}-checked", checked_platform_lines(landed.ledger_lines) if platform else checked_bank_lines(landed.bank_lines))
    sides = (checked, None) if platform else (None, checked)
    status = file_status(landed.files, *sides, files).persist()
    _publish(spark, f"{side}-quarantine", quarantine(*sides, status, files))
    rows = (clean_platform if platform else clean_bank)(accepted_lines(checked, status, side, files))
    loaded = _publish(spark, side, rows)
    status.unpersist()
    return loaded


def load_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed ledger rows of accepted platform files, written as a table.

    Rejected files' lines are written as the table platform-quarantine.
    """
    return _load(spark, read_landed(spark, tables_dir), PLATFORM)


def load_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed settlement rows of accepted bank files, written as a table.

    Rejected files' lines are written as the table bank-quarantine.
    """
    return _load(spark, read_landed(spark, tables_dir), BANK)


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose header lacks required columns, naming all of them."""
    return _required_columns(read_landed(spark, tables_dir).files)


def _all_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct lines of both tables, accepted or not, cleaned and parsed."""
    landed = read_landed(spark, tables_dir)
    return (checked_platform_lines(landed.ledger_lines, free_text=False),
            checked_bank_lines(landed.bank_lines, free_text=False))


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier and label columns of every distinct line, stripped of white space."""
    p, b = _all_lines(spark, tables_dir)
    none = F.lit(None).cast("string")
    return p.select(F.lit(PLATFORM).alias("side"), "file_id", "line_no", "transaction_id", "type",
                    "customer_id", "status", none.alias("settlement_id"), none.alias("batch_id")
                    ).unionByName(
        b.select(F.lit(BANK).alias("side"), "file_id", "line_no", "transaction_id", "type",
                 none.alias("customer_id"), none.alias("status"), "settlement_id", "batch_id"))


def _both(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    p, b = _all_lines(spark, tables_dir)
    return (p.select(F.lit(PLATFORM).alias("side"), "file_id", "line_no", *cols)
            .unionByName(b.select(F.lit(BANK).alias("side"), "file_id", "line_no", *cols)))


def invalid_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines whose transaction_id is missing or blank after stripping."""
    rows = _both(spark, tables_dir, "transaction_id")
    return rows.filter(F.coalesce(F.col("transaction_id") == "", F.lit(True))).select(
        "side", "file_id", "line_no")


def coerce_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three amounts of every distinct line as decimal(18,2), and whether all parse."""
    rows = _both(spark, tables_dir, "gross_amount", "processor_fee", "net_amount")
    return rows.withColumn("amounts_valid", F.col("gross_amount").isNotNull()
                           & F.col("processor_fee").isNotNull() & F.col("net_amount").isNotNull())


def invalid_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with gross <= 0 and refunds with gross >= 0."""
    rows = _both(spark, tables_dir, "type", "gross_amount")
    t = F.lower("type")
    return rows.filter(F.col("gross_amount").isNotNull() & (
        ((t == "payment") & (F.col("gross_amount") <= 0))
        | ((t == "refund") & (F.col("gross_amount") >= 0))))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date columns of every distinct line as UTC instants, and whether all parse."""
    p, b = _all_lines(spark, tables_dir)
    pp = p.select(F.lit(PLATFORM).alias("side"), "file_id", "line_no",
                  F.col("transaction_date").alias("event_date"), "expected_settlement_date")
    bb = b.select(F.lit(BANK).alias("side"), "file_id", "line_no",
                  F.col("settlement_date").alias("event_date"),
                  F.lit(None).cast("timestamp").alias("expected_settlement_date"))
    rows = pp.unionByName(bb)
    valid = F.col("event_date").isNotNull() & (
        (F.col("side") == BANK) | F.col("expected_settlement_date").isNotNull())
    return rows.withColumn("dates_valid", valid)


def period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC 'yyyy-MM' of each accepted ledger and bank row."""
    ing = ingest(read_landed(spark, tables_dir), free_text=False)
    return (ing.platform.select(F.lit(PLATFORM).alias("side"), "file_id", "line_no",
                                F.col("transaction_month").alias("month"))
            .unionByName(ing.bank.select(F.lit(BANK).alias("side"), "file_id", "line_no",
                                         F.col("settlement_month").alias("month"))))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line of a rejected file with the file's rule and its own, written
    as the quarantine table."""
    landed = read_landed(spark, tables_dir)
    ing = ingest(landed, free_text=False)
    return _publish(spark, "quarantine", _rejected_lines(
        landed.ledger_lines, landed.bank_lines, ing.status, ing.file_rows))


# matching ------------------------------------------------------------------

def primary_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bank payment per transaction_id: the earliest settlement."""
    return M.primary_settlements(_rec(spark, tables_dir, materialize=False).bank)


def match_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with its primary settlement and a match status, written as a table."""
    return _publish(spark, "pairs", M.match_pairs(_rec(spark, tables_dir, materialize=False).pairs))


def matched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.matched_transactions(_rec(spark, tables_dir, materialize=False).pairs)


def unmatched_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.unmatched_platform(_rec(spark, tables_dir, materialize=False).pairs)


def unmatched_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank rows of any type whose transaction_id the ledger does not hold."""
    return _rec(spark, tables_dir).unmatched_bank.select(*M.UNMATCHED_BANK_COLUMNS)


def pending_in_period(spark: SparkSession, tables_dir: str, period: str = "2025-01") -> DataFrame:
    return _rec(spark, tables_dir, materialize=False, period=period).pending


def match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _rec(spark, tables_dir)
    return M.match_counts(rec.pairs, rec.bank, rec.platform)


def status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which transactions settled correctly: pairs and gross per status."""
    return M.status_totals(_rec(spark, tables_dir, materialize=False).pairs)


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_exposure(_rec(spark, tables_dir, materialize=False).pairs)


# detectors -----------------------------------------------------------------

def timing_gaps_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).timing_settled


def timing_gaps_cutoff(spark: SparkSession, tables_dir: str, cutoff_limit: int | None = 1) -> DataFrame:
    return _rec(spark, tables_dir, cutoff_limit=cutoff_limit).timing_cutoff


def rounding_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).contributors


def rounding_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).rounding


def duplicate_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus payments, from the bank side alone."""
    rec = _rec(spark, tables_dir)
    return D.duplicate_settlements(rec.bank, rec.primary, rec.hot_bank_ids).drop("settlement_date")


def orphan_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).orphans


def unmatched_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).unmatched_settlements


def amount_mismatches(spark: SparkSession, tables_dir: str, suppress_rounding: bool = True) -> DataFrame:
    return _rec(spark, tables_dir, suppress_rounding=suppress_rounding).mismatches


# findings ------------------------------------------------------------------

def all_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).all_findings


def classify_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).graded


def dedupe_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).deduped


def primary_findings(spark: SparkSession, tables_dir: str, primary_only: bool = True) -> DataFrame:
    return _rec(spark, tables_dir, primary_only=primary_only).kept


def number_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).numbered


def explain_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).explained


def resolution_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).findings


def generated_explanations(spark: SparkSession, tables_dir: str, generator=None) -> DataFrame:
    """Final findings with a model-written explanation where a generator is given."""
    from ledgerlens.operators.narrative import generated_explanations as _generated

    return _generated(final_findings(spark, tables_dir), generator)


def final_findings(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """reconcile's final findings, computed without storing a run."""
    return _rec(spark, tables_dir, **params).findings


# whole runs ----------------------------------------------------------------

def reconcile(spark: SparkSession, tables_dir: str, period: str = "2025-01",
              cutoff_limit: int | None = 1, suppress_rounding: bool = True,
              primary_only: bool = True) -> DataFrame:
    """The whole run, stored: returns the final findings in seq order."""
    cfg = ReconConfig(period=period, cutoff_limit=cutoff_limit,
                      suppress_rounding=suppress_rounding, primary_only=primary_only)
    rec = run_and_store(read_landed(spark, tables_dir), cfg, RunStore.for_session(spark), tables_dir)
    return rec.findings


def reconcile_csv_files(spark: SparkSession, platform_paths, bank_paths, file_id: Column | None = None,
                        **params) -> DataFrame:
    """The whole run, stored, straight from uploaded CSV files (paths, folders or lists of them)."""
    store = RunStore.for_session(spark)
    landed = land_csv_files(spark, platform_paths, bank_paths, file_id=file_id, keep=store.publish)
    return run_and_store(landed, ReconConfig(**params), store).findings


def reconcile_full_findings(spark: SparkSession, tables_dir: str, period: str = "2025-01") -> DataFrame:
    """The whole run with the primary-type filter off, stored."""
    return reconcile(spark, tables_dir, period=period, primary_only=False)


def saved_run(spark: SparkSession, tables_dir: str | None = None) -> DataFrame:
    """The latest stored run's summary with its run_timestamp; an error if none is stored.

    With tables_dir, the latest run of those tables. Findings and pairs are opened too, so a
    run that lacks one of its tables is an error as well.
    """
    store = RunStore.for_session(spark)
    run_id, _ = store.latest(tables=tables_dir)
    for table in ("findings", "matched"):
        store.read(table, run_id)
    summary_df = spark.read.parquet(f"{store.root}/runs/{run_id}/summary")
    return summary_df.select(*SUMMARY_COLUMNS, "run_timestamp")


def saved_findings(spark: SparkSession, tables_dir: str | None = None) -> DataFrame:
    store = RunStore.for_session(spark)
    return store.read("findings", store.latest(tables=tables_dir)[0])


def saved_pairs(spark: SparkSession) -> DataFrame:
    return M.match_pairs(RunStore.for_session(spark).read("matched").where(F.col("side") == PLATFORM))


# summary -------------------------------------------------------------------

def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _rec(spark, tables_dir)
    return S.control_totals(rec.platform, rec.bank)


def unmatched_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _rec(spark, tables_dir)
    return S.unmatched_counts(rec.pairs, rec.duplicates, rec.findings, rec.orphans)


def type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.type_breakdown(_rec(spark, tables_dir).kept)


def severity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.severity_breakdown(_rec(spark, tables_dir).kept)


def summary(spark: SparkSession, tables_dir: str, period: str = "2025-01") -> DataFrame:
    """The one-row run summary for a period, written as a one-row table."""
    return _publish(spark, "summary", _rec(spark, tables_dir, period=period).summary)


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _rec(spark, tables_dir)
    return S.headline_metrics(rec.summary, rec.findings)


def daily_volumes(spark: SparkSession, tables_dir: str, period: str = "2025-01") -> DataFrame:
    return S.daily_volumes(_rec(spark, tables_dir, period=period).pairs, period)


def monthly_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _rec(spark, tables_dir)
    return A.monthly_control_totals(rec.platform, rec.bank)


# reports -------------------------------------------------------------------

def list_findings(spark: SparkSession, tables_dir: str | None = None,
                  discrepancy_type: str | None = None, severity: str | None = None,
                  limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of the latest stored run's findings; an error if none is stored."""
    return R.list_findings(saved_findings(spark, tables_dir), discrepancy_type, severity, limit, offset)


def search_findings(spark: SparkSession, tables_dir: str, types=(), severities=(),
                    search: str = "") -> DataFrame:
    return R.search_findings(final_findings(spark, tables_dir), types, severities, search)


def sort_page_findings(spark: SparkSession, tables_dir: str, sort_by: str = "severity",
                       direction: str = "desc", page: int = 0) -> DataFrame:
    return R.sort_page_findings(final_findings(spark, tables_dir), sort_by, direction, page)


def triage_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.triage_queue(final_findings(spark, tables_dir))


def variance_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.variance_impact(final_findings(spark, tables_dir))


def variance_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.variance_by_type(_rec(spark, tables_dir).kept)


def matched_report(spark: SparkSession, tables_dir: str, page: int = 0) -> DataFrame:
    return R.matched_report(M.matched_transactions(_rec(spark, tables_dir, materialize=False).pairs), page)


def finding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _rec(spark, tables_dir)
    return R.finding_report(rec.findings, rec.contributors)


def _export_dir(spark: SparkSession, name: str) -> str:
    store = RunStore.for_session(spark)
    stamp = store.start_run().run_id
    return f"{store.root}/exports/{name}-{stamp}"


def export_table_csv(spark: SparkSession, tables_dir: str, types=(), severities=(),
                     search: str = "", sort_by: str = "severity", direction: str = "desc",
                     path: str | None = None) -> DataFrame:
    """Write the filtered, sorted table (all pages) as quoted CSV and read it back."""
    rows = R.search_filter(final_findings(spark, tables_dir), types, severities, search)
    rows = rows.orderBy(*R.table_order(sort_by, direction))
    out = path or _export_dir(spark, "findings-table")
    sinks.write_csv(sinks.as_text_columns(rows, sinks.TABLE_EXPORT_COLUMNS), out)
    return sinks.read_csv_back(spark, out, sinks.TABLE_EXPORT_COLUMNS)


def export_report_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all final findings in seq order as quoted six-column CSV and read it back."""
    rows = final_findings(spark, tables_dir).orderBy("seq")
    out = path or _export_dir(spark, "findings-report")
    sinks.write_csv(sinks.as_text_columns(rows, sinks.REPORT_EXPORT_COLUMNS), out)
    return sinks.read_csv_back(spark, out, sinks.REPORT_EXPORT_COLUMNS)


# analytics -----------------------------------------------------------------

def batch_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.batch_exposure(_rec(spark, tables_dir, primary_only=False).kept)


def settlement_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.settlement_lag_profile(_rec(spark, tables_dir, materialize=False).pairs)


def open_items_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.open_items_rollforward(_rec(spark, tables_dir).pairs)


def approx_distinct_bank_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_bank_ids(_rec(spark, tables_dir, materialize=False).bank)


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_lag_quantiles(_rec(spark, tables_dir, materialize=False).pairs)


def approx_heavy_bank_ids(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    return A.heavy_bank_ids(_rec(spark, tables_dir, materialize=False).bank, min_share)


# month-end close -------------------------------------------------------------

def fee_recalculation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processor fees the bank deducted against those due, per month."""
    return C.fee_recalculation(_rec(spark, tables_dir, materialize=False).bank)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file, the rows and money that had already landed in earlier files."""
    rec = _rec(spark, tables_dir)
    return C.redelivered_files(rec.landed.files, rec.file_status, rec.platform, rec.bank, rec.landed.files.count())


def reconcile_period_close(spark: SparkSession, tables_dir: str, period: str = "2025-01") -> DataFrame:
    """The close pack of one month, written as a table: totals, roll-forward and open findings."""
    rec = _rec(spark, tables_dir, period=period, primary_only=False)
    return _publish(spark, "period-close", C.close_pack(period, rec.platform, rec.bank, rec.pairs, rec.numbered))


def close_restatement(spark: SparkSession, tables_dir: str, period: str = "2025-01",
                      closed_at: datetime = datetime(2025, 2, 3, tzinfo=timezone.utc)) -> DataFrame:
    """Findings of a closed month that files landed after closed_at added, cleared or changed."""
    now = _rec(spark, tables_dir, period=period, primary_only=False)
    known = now.landed.files.where(F.col("received_at") <= F.lit(closed_at))
    before = Reconciliation(replace(now.landed, files=known), now.cfg)
    # lines are checked one by one, so both runs can share that work
    before.checked_platform, before.checked_bank = now.checked_platform, now.checked_bank
    return C.restated_findings(before.kept, now.kept, period)


def export_result_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Run and store a reconciliation, write its whole result as JSON and read that back."""
    rec = run_and_store(read_landed(spark, tables_dir), ReconConfig(), RunStore.for_session(spark), tables_dir)
    out = path or _export_dir(spark, "result-json")
    json_result.write_result(out, rec.summary, rec.writer.run_timestamp, rec.findings, M.match_pairs(rec.pairs))
    return json_result.read_result(spark, out)
