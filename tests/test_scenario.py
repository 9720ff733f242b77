"""A small month with four clean payments and four kinds of trouble.

All transactions, settlements and amounts are made up for the test, and the expected results
worked out by hand from the rules in the README.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from ledgerlens.plans import jobs
from tests.landing import bank, ledger, write_landed

# id, gross, fee, booked, settled
CLEAN = [
    ("tea-01", "18.40", "0.55", "2025-01-06 07:12:00", "2025-01-08"),
    ("tea-02", "233.10", "6.80", "2025-01-06 21:40:00", "2025-01-08"),
    ("tea-03", "57.95", "1.71", "2025-01-13 12:05:00", "2025-01-15"),
    ("tea-04", "1320.00", "38.40", "2025-01-22 15:30:00", "2025-01-24"),
]


@pytest.fixture(scope="module")
def tables():
    ledger_rows = [ledger(t, g, f, d, e) for t, g, f, d, e in CLEAN]
    ledger_rows += [
        ledger("cup-slow", "88.30", "2.60", "2025-01-29 11:00:00", "2025-01-31"),
        ledger("pot-a", "106.00", "3.15", "2025-01-14 09:00:00", "2025-01-16"),
        ledger("pot-b", "141.00", "4.20", "2025-01-14 09:05:00", "2025-01-16"),
        ledger("tray-3x", "29.90", "0.90", "2025-01-17 17:20:00", "2025-01-19"),
    ]
    bank_rows = [bank(f"in-{t}", t, g, f, e, batch="monday") for t, g, f, _, e in CLEAN]
    bank_rows += [
        bank("in-slow", "cup-slow", "88.30", "2.60", "2025-02-03", batch="friday"),
        bank("in-a", "pot-a", "106.00", "3.14", "2025-01-16", batch="monday"),
        bank("in-b", "pot-b", "141.00", "4.19", "2025-01-16", batch="monday"),
        bank("in-3", "tray-3x", "29.90", "0.90", "2025-01-21", batch="friday"),
        bank("in-1", "tray-3x", "29.90", "0.90", "2025-01-19", batch="monday"),
        bank("in-2", "tray-3x", "29.90", "0.90", "2025-01-20", batch="monday"),
        bank("out-7", "lost-7", "-41.25", "0.00", "2025-01-27", type_="refund", batch="friday"),
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return write_landed(folder, {1: ledger_rows}, {2: bank_rows})


def test_four_findings_in_list_order(spark, tables):
    rows = jobs.final_findings(spark, tables).orderBy("seq").collect()
    got = [(r.discrepancy_id, r.transaction_id, r.discrepancy_type, r.severity, r.platform_amount,
            r.bank_amount, r.delta, str(r.platform_date), str(r.bank_date), r.affected_batch)
           for r in rows]
    money = Decimal
    assert got == [
        ("DISC-00001", "cup-slow", "TIMING_GAP", "HIGH", money("88.30"), money("88.30"), money("0.00"),
         "2025-01-29", "2025-02-03", "friday"),
        ("DISC-00002", "AGGREGATE", "ROUNDING_DIFFERENCE", "LOW", None, None, money("-0.02"), "None", "None", None),
        ("DISC-00003", "tray-3x", "DUPLICATE_ENTRY", "HIGH", money("29.90"), money("29.90"), money("29.90"),
         "2025-01-19", "2025-01-20", "monday"),
        ("DISC-00004", "lost-7", "ORPHAN_REFUND", "CRITICAL", None, money("-41.25"), money("-41.25"),
         "None", "2025-01-27", "friday"),
    ]
    assert rows[1].contributing_transactions == ["pot-a", "pot-b"]
    assert (rows[2].original_settlement_id, rows[2].duplicate_settlement_id) == ("in-1", "in-2")


def test_explanations_state_the_facts(spark, tables):
    rows = {r.transaction_id: r for r in jobs.final_findings(spark, tables).collect()}
    facts = {"cup-slow": ["cup-slow", "2025-01-29", "2025-02-03"], "AGGREGATE": ["2 ", "$0.02"],
             "tray-3x": ["in-1", "in-2", "monday", "$29.90"], "lost-7": ["lost-7", "$41.25"]}
    for tid, parts in facts.items():
        assert all(p in rows[tid].explanation for p in parts), rows[tid].explanation
    assert "DISC-00002" in rows["AGGREGATE"].resolution_hint


def test_summary(spark, tables):
    s = jobs.summary(spark, tables).collect()[0]
    assert (s.platform_transaction_count, s.bank_settlement_count) == (8, 11)
    assert (s.matched_count, s.unmatched_platform_count, s.pending_count, s.settled_count) == (7, 0, 0, 8)
    assert s.unmatched_bank_count == 3  # one orphan refund and two surplus payments
    assert (s.platform_gross_total, s.bank_gross_total) == (Decimal("1994.65"), Decimal("2013.20"))
    assert s.net_variance == Decimal("18.55")
    assert s.reconciliation_rate == 87.5
    assert s.severity_breakdown == {"LOW": 1, "MEDIUM": 0, "HIGH": 2, "CRITICAL": 1}
    assert s.discrepancy_breakdown == {"TIMING_GAP": 1, "ROUNDING_DIFFERENCE": 1, "DUPLICATE_ENTRY": 1, "ORPHAN_REFUND": 1}


def test_grouped_figures(spark, tables):
    """Small results written out: exposure per batch, money at stake and surplus payments."""
    batches = {r.affected_batch: (r.findings, r.abs_delta, r.worst_severity) for r in jobs.batch_exposure(spark, tables).collect()}
    assert batches["friday"] == (2, Decimal("41.25"), "CRITICAL")
    assert batches["monday"] == (1, Decimal("29.90"), "HIGH")
    assert {r.type_label: r.abs_delta for r in jobs.variance_impact(spark, tables).collect()} == {
        "TIMING GAP": 0, "ROUNDING DIFFERENCE": Decimal("0.02"), "DUPLICATE ENTRY": Decimal("29.90"), "ORPHAN REFUND": Decimal("41.25")}
    surplus = jobs.duplicate_settlements(spark, tables).collect()
    assert sorted((r.original_settlement_id, r.duplicate_settlement_id) for r in surplus) == [("in-1", "in-2"), ("in-1", "in-3")]


def test_breakdowns_sum_to_findings(spark, tables):
    n = jobs.final_findings(spark, tables).count()
    assert sum(r.findings for r in jobs.type_breakdown(spark, tables).collect()) == n
    sev = jobs.severity_breakdown(spark, tables).collect()
    assert [r.severity for r in sev] == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
    assert sum(r.findings for r in sev) == n


def test_clean_data_gives_no_findings(spark):
    ledger_rows = [ledger(t, g, f, d, e) for t, g, f, d, e in CLEAN]
    bank_rows = [bank(f"in-{t}", t, g, f, e) for t, g, f, _, e in CLEAN]
    folder = write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"), {1: ledger_rows}, {2: bank_rows})
    assert jobs.final_findings(spark, folder).count() == 0
    h = jobs.headline_metrics(spark, folder).collect()[0]
    assert h.balanced and h.worst_severity is None and h.rounding_gap == 0


def test_stored_run_round_trip(spark, tables):
    findings = jobs.reconcile(spark, tables)
    saved = jobs.saved_run(spark, tables).collect()[0]
    assert saved.discrepancy_count == findings.count() == 4
    assert saved.run_timestamp is not None
    page = jobs.list_findings(spark, tables, severity="HIGH").collect()
    assert [r.discrepancy_id for r in page] == ["DISC-00001", "DISC-00003"]
    with pytest.raises(ValueError):
        jobs.list_findings(spark, tables, limit=0)


def test_generated_explanations_fall_back_to_template(spark, tables):
    plain = {r.transaction_id: r for r in jobs.generated_explanations(spark, tables).collect()}
    assert {r.explanation_source for r in plain.values()} == {"template"}

    def short_note(facts):
        # a stand-in for a text model, made up for the test; it declines rounding findings
        return [None if t == "ROUNDING_DIFFERENCE" else f"{t.lower()} on {i}"
                for t, i in zip(facts["discrepancy_type"], facts["transaction_id"])]

    rows = {r.transaction_id: r for r in jobs.generated_explanations(spark, tables, short_note).collect()}
    assert rows["cup-slow"].explanation == "timing_gap on cup-slow"
    assert rows["cup-slow"].explanation_source == "model"
    assert rows["AGGREGATE"].explanation == plain["AGGREGATE"].explanation
    assert rows["AGGREGATE"].explanation_source == "template"


def test_csv_uploads_give_the_same_findings(spark, tables):
    import csv
    import os

    from ledgerlens.plans.pipeline import Reconciliation
    from ledgerlens.sources.csv_landing import land_csv_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ledger_rows = spark.read.parquet(f"{tables}/ledger_lines.parquet").orderBy("line_no").collect()
    bank_rows = spark.read.parquet(f"{tables}/bank_lines.parquet").orderBy("line_no").collect()
    ledger_cols = ["net_amount", "transaction_id", "customer_id", "type", "status", "transaction_date",
                   "gross_amount", "processor_fee", "expected_settlement_date", "description"]
    bank_cols = ["settlement_id", "batch_id", "transaction_id", "settlement_date", "type",
                 "gross_amount", "processor_fee", "net_amount"]
    for name, rows, cols in (("ledger.csv", ledger_rows, ledger_cols), ("bank.csv", bank_rows, bank_cols)):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(cols)
            for i, r in enumerate(rows):
                w.writerow(["" if r[c] is None else r[c] for c in cols])
                if name == "bank.csv" and i == 3:
                    fh.write("\n")  # a blank line inside the file is skipped
    landed = land_csv_files(spark, os.path.join(folder, "ledger.csv"), os.path.join(folder, "bank.csv"))
    from_csv = Reconciliation(landed).findings
    expected = jobs.final_findings(spark, tables)
    cols = ["seq", "discrepancy_id", "transaction_id", "discrepancy_type", "severity", "delta"]
    assert sorted(from_csv.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_interrupted_run_leaves_previous_result(spark, tables):
    from ledgerlens.config import ReconConfig
    from ledgerlens.plans.pipeline import Reconciliation
    from ledgerlens.sources.landed import read_landed
    from ledgerlens.sources.store import RunStore

    jobs.reconcile(spark, tables)
    before = jobs.saved_run(spark).collect()[0]
    store = RunStore.for_session(spark)
    # a run that writes some tables and stops before its commit
    partial = Reconciliation(read_landed(spark, tables), ReconConfig(period="2025-02"), store.start_run())
    partial.file_status
    partial.pairs
    after = jobs.saved_run(spark).collect()[0]
    assert after.run_timestamp == before.run_timestamp and after.period == "2025-01"
    assert jobs.saved_findings(spark).count() == before.discrepancy_count


def test_reading_before_any_run_is_an_error(spark):
    from ledgerlens.sources.store import NoStoredRun, RunStore

    empty = RunStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    with pytest.raises(NoStoredRun):
        empty.latest()


def test_full_runs_leave_the_standard_result(spark, tables):
    from ledgerlens.sources.store import RunStore

    jobs.reconcile(spark, tables)
    store = RunStore.for_session(spark)
    before = store.latest()
    jobs.reconcile_full_findings(spark, tables)
    assert store.latest() == before == store.latest(tables=tables)
    assert store.latest("full") != before
