"""Edge cases of matching, detection, grading and validation (made-up rows)."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.operators.numbering import number_rows
from ledgerlens.plans import jobs
from ledgerlens.plans.pipeline import Reconciliation
from ledgerlens.sources.landed import read_landed
from tests.landing import bank, ledger, write_landed


def _folder(platform, bank_rows, **kw):
    return write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"), {1: platform}, {2: bank_rows}, **kw)


def test_cutoff_only_on_real_last_day(spark):
    d = _folder([
        ledger("F-28", "100.00", "2.90", "2024-02-28 10:00:00", "2024-03-01"),
        ledger("F-29", "50.00", "1.45", "2024-02-29 23:00:00", "2024-03-01"),
        ledger("F-29B", "50.00", "1.45", "2024-02-29 08:00:00", "2024-03-02"),
    ], [bank("S-X", "OTHER", "1.00", "0.03", "2024-02-10")])
    one = [r.transaction_id for r in jobs.timing_gaps_cutoff(spark, d).collect()]
    assert one == ["F-29"]  # equal gross: the smaller id wins
    every = sorted(r.transaction_id for r in jobs.timing_gaps_cutoff(spark, d, cutoff_limit=None).collect())
    assert every == ["F-29", "F-29B"]


def test_mismatch_bands_and_rounding_cancel(spark):
    d = _folder([
        ledger("A-1", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06"),
        ledger("A-2", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06"),
        ledger("A-3", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06"),
        ledger("A-4", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06"),
        ledger("R-1", "200.00", "5.80", "2025-01-05 10:00:00", "2025-01-06"),
        ledger("R-2", "300.00", "8.70", "2025-01-05 10:00:00", "2025-01-06"),
    ], [
        bank("S-1", "A-1", "10.01", "0.29", "2025-01-06"),
        bank("S-2", "A-2", "109.99", "0.29", "2025-01-06"),
        bank("S-3", "A-3", "110.00", "0.29", "2025-01-06"),
        bank("S-4", "A-4", "1010.00", "0.29", "2025-01-06"),
        bank("S-5", "R-1", "200.50", "5.81", "2025-01-06"),
        bank("S-6", "R-2", "300.00", "8.69", "2025-01-06"),
    ])
    rec = Reconciliation(read_landed(spark, d), ReconConfig())
    assert rec.rounding.count() == 0  # +0.01 and -0.01 cancel
    assert rec.contributors.count() == 2
    # with no rounding finding, R-1's gross mismatch is not hidden
    grades = {r.transaction_id: r.severity for r in rec.graded.collect()}
    assert grades == {"A-1": "MEDIUM", "A-2": "MEDIUM", "A-3": "HIGH", "A-4": "CRITICAL",
                      "R-1": "MEDIUM"}
    # only D8 findings exist, so the primary filter keeps them
    assert rec.kept.count() == 5


def test_rounding_escalates_at_ten_contributors(spark):
    for n, expected in ((9, "LOW"), (10, "MEDIUM")):
        rows = [ledger(f"C-{i:02d}", "10.00", "0.30", "2025-01-05 10:00:00", "2025-01-06") for i in range(n)]
        bank_rows = [bank(f"S-{i:02d}", f"C-{i:02d}", "10.00", "0.29", "2025-01-06") for i in range(n)]
        final = jobs.final_findings(spark, _folder(rows, bank_rows)).collect()
        assert [(r.discrepancy_type, r.severity, r.contributing_count) for r in final] == [
            ("ROUNDING_DIFFERENCE", expected, n)]
        assert final[0].delta == Decimal("-0.01") * n


def test_timing_both_directions_and_triple_settlement(spark):
    d = _folder([
        ledger("T-LATE", "80.00", "2.32", "2025-01-30 12:00:00", "2025-01-31"),
        ledger("T-EARLY", "90.00", "2.61", "2025-02-01 12:00:00", "2025-02-02"),
        ledger("T-3X", "70.00", "2.03", "2025-01-10 12:00:00", "2025-01-11"),
        ledger("T-REF", "60.00", "1.74", "2025-01-10 12:00:00", "2025-01-11"),
    ], [
        bank("S-L", "T-LATE", "80.00", "2.32", "2025-02-01T11:00:00Z"),
        bank("S-E", "T-EARLY", "90.00", "2.61", "2025-01-31"),
        bank("S-3A", "T-3X", "70.00", "2.03", "2025-01-11"),
        bank("S-3B", "T-3X", "70.00", "2.03", "2025-01-11"),
        bank("S-3C", "T-3X", "70.00", "2.03", "2025-01-12"),
        bank("S-R0", "T-REF", "60.00", "1.74", "2025-01-11"),
        bank("S-R1", "T-REF", "-60.00", "0.00", "2025-02-20", type_="refund"),
    ])
    rec = Reconciliation(read_landed(spark, d), ReconConfig())
    timing = {r.transaction_id: r.severity for r in rec.timing_settled.collect()}
    # 47 hours later is HIGH, a later refund of a known id is a timing gap (not an orphan)
    assert timing == {"T-LATE": "HIGH", "T-EARLY": "HIGH", "T-REF": "CRITICAL"}
    assert rec.orphans.count() == 0
    assert sorted(r.duplicate_settlement_id for r in rec.duplicates.collect()) == ["S-3B", "S-3C"]
    kept = [r for r in rec.deduped.collect() if r.discrepancy_type == "DUPLICATE_ENTRY"]
    assert [r.settlement_id for r in kept] == ["S-3B"]
    summary = rec.summary.collect()[0]
    assert summary.unmatched_bank_count == 2  # surplus payments of T-3X
    assert {r.transaction_id: r.severity for r in rec.findings.collect()
            if r.discrepancy_type == "TIMING_GAP"} == {"T-LATE": "HIGH", "T-EARLY": "HIGH",
                                                       "T-REF": "HIGH"}


def test_unknown_payment_hidden_by_orphan_refund_of_same_id(spark):
    d = _folder([ledger("K-1", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06")], [
        bank("S-K", "K-1", "10.00", "0.29", "2025-01-06"),
        bank("S-U1", "U-1", "25.00", "0.73", "2025-01-07"),
        bank("S-U2", "U-2", "30.00", "0.87", "2025-01-07"),
        bank("S-U2R", "U-2", "-30.00", "0.00", "2025-01-08", type_="refund"),
        bank("S-CB", "U-3", "-12.00", "0.00", "2025-01-08", type_="chargeback"),
    ])
    rec = Reconciliation(read_landed(spark, d), ReconConfig())
    assert sorted(r.transaction_id for r in rec.unmatched_settlements.collect()) == ["U-1", "U-3"]
    assert [r.transaction_id for r in rec.orphans.collect()] == ["U-2"]


def test_repeated_ledger_id_and_ledger_refund(spark):
    d = _folder([
        ledger("D-1", "40.00", "1.16", "2025-01-05 10:00:00", "2025-01-06"),
        ledger("D-1", "40.00", "1.16", "2025-01-05 11:00:00", "2025-01-06"),
        ledger("RF-1", "-15.00", "0.00", "2025-01-07 10:00:00", "2025-01-08", type_="refund"),
    ], [
        bank("S-D1", "D-1", "40.00", "1.16", "2025-01-06"),
        bank("S-RF", "RF-1", "-15.00", "0.00", "2025-01-08", type_="refund"),
    ])
    pairs = jobs.match_pairs(spark, d).collect()
    status = sorted((r.transaction_id, r.status, r.settlement_id) for r in pairs)
    assert status == [("D-1", "MATCHED", "S-D1"), ("D-1", "MATCHED", "S-D1"),
                      ("RF-1", "UNMATCHED_PLATFORM", None)]


def test_messy_text_is_cleaned_and_kept(spark):
    header = ["net_amount", "type", "transaction_id", "customer_id", "status", "transaction_date",
              "gross_amount", "processor_fee", "expected_settlement_date", "currency"]
    d = write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"), {1: [
        ledger(" \tM-1 ", "12.345", "0.36", "2025-01-31T23:30:00-05:00", "2025-02-01",
               type_="PAYMENT "),
        ledger("007", "72", "2.09", "2025-01-05", "2025-01-06 00:00:00.000"),
    ]}, {2: [bank("S-1", "M-1", "12.34", "0.36", "2025-02-01")]}, headers={1: header},
        repeat_lines=((1, 2),))
    rows = {r.transaction_id: r for r in jobs.load_platform(spark, d).collect()}
    assert set(rows) == {"M-1", "007"}
    m = rows["M-1"]
    assert m.type == "PAYMENT" and m.gross_amount == Decimal("12.34")
    assert m.transaction_month == "2025-02"  # the offset moves the evening into February
    assert rows["007"].gross_amount == Decimal("72.00")
    status = jobs.ingest_check(spark, d).collect()
    assert [(r.side, r.status, r.line_count) for r in sorted(status, key=lambda r: r.file_id)] == [
        ("platform", "accepted", 2), ("bank", "accepted", 1)]


def test_each_rule_rejects_its_file(spark):
    good = ledger("G-1", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06")
    files = {
        11: [good, ledger("Z-1", "0.00", "0.00", "2025-01-05 10:00:00", "2025-01-06")],
        12: [good, ledger("Z-2", "5.00", "0.00", "2025-01-05 10:00:00", "2025-01-06", type_="refund")],
        13: [good, ledger("Z-3", "abc", "0.29", "2025-01-05 10:00:00", "2025-01-06")],
        14: [good, ledger("Z-4", "10.00", "0.29", "2025-02-30 10:00:00", "2025-01-06")],
        15: [good, ledger("  ", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06")],
        16: [good],
        17: [good, ledger("Z-7", "1,234.50", "0.29", "01/13/2025", "2025-01-06")],
    }
    missing = [c for c in ["transaction_id", "customer_id", "type", "status", "transaction_date",
                           "gross_amount", "processor_fee", "net_amount", "expected_settlement_date"]
               if c != "processor_fee"] + ["fee"]
    d = write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"), files, {2: []},
                     headers={16: missing})
    status = {r.file_id: (r.status, r.failed_rule, r.bad_lines, r.missing_columns)
              for r in jobs.ingest_check(spark, d).collect()}
    assert status[11] == ("rejected", "signs", 1, [])
    assert status[12] == ("rejected", "signs", 1, [])
    assert status[13] == ("rejected", "amounts", 1, [])
    assert status[14] == ("rejected", "dates", 1, [])
    assert status[15] == ("rejected", "ids", 1, [])
    assert status[16] == ("rejected", "columns", 0, ["processor_fee"])
    assert status[17] == ("rejected", "amounts", 1, [])
    assert status[2] == ("accepted", None, 0, [])  # a file without lines is accepted
    assert jobs.load_platform(spark, d).count() == 0
    q = {(r.file_id, r.line_no): (r.file_rule, r.line_rule) for r in jobs.rejected_lines(spark, d).collect()}
    assert q[(11, 1)] == ("signs", None) and q[(11, 2)] == ("signs", "signs")
    assert q[(17, 2)] == ("amounts", "amounts")


def test_empty_inputs(spark):
    d = _folder([], [])
    s = jobs.summary(spark, d).collect()[0]
    assert (s.platform_transaction_count, s.bank_settlement_count, s.discrepancy_count) == (0, 0, 0)
    assert s.platform_gross_total == 0 and s.reconciliation_rate == 0.0
    assert s.discrepancy_breakdown == {}
    h = jobs.headline_metrics(spark, d).collect()[0]
    assert h.balanced is True and h.worst_severity is None


def test_numbering_is_gap_free_past_five_digits(spark):
    n = 120_000
    df = (spark.range(n).select(((F.col("id") * 7919) % n).alias("k"))
          .repartition(13).withColumn("t", F.format_string("x%07d", "k")))
    out = number_rows(df, [F.col("t").asc()], "seq")
    check = out.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                    F.count_distinct("seq").alias("n"),
                    F.count_if(F.col("seq") != F.col("k") + 1).alias("bad")).collect()[0]
    assert (check.lo, check.hi, check.n, check.bad) == (1, n, n, 0)
    ids = out.filter(F.col("seq").isin(99_999, 100_000)).select(
        F.format_string("DISC-%05d", "seq").alias("i")).orderBy("i").collect()
    assert [r.i for r in ids] == ["DISC-100000", "DISC-99999"]


def test_config_rejects_bad_parameters():
    import pytest

    for bad in ({"period": "2025-13"}, {"period": "Jan 2025"}, {"cutoff_limit": -1}):
        with pytest.raises(ValueError):
            ReconConfig(**bad)
    assert ReconConfig(period="2024-02").period == "2024-02"
