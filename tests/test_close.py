"""Month-end jobs on a small close, with results worked out by hand.

All transactions, settlements and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from ledgerlens.plans import jobs
from tests.landing import RECEIVED, bank, ledger, write_landed


@pytest.fixture(scope="module")
def tables():
    jan = [ledger("oak-1", "100.00", "2.90", "2025-01-10 08:00:00", "2025-01-12"),
           ledger("oak-2", "50.00", "1.45", "2025-01-20 08:00:00", "2025-01-22"),
           ledger("oak-3", "70.00", "2.03", "2024-12-20 08:00:00", "2024-12-22")]
    settled = [bank("s-1", "oak-1", "100.00", "3.00", "2025-01-12"), bank("s-3", "oak-3", "70.00", "2.00", "2025-01-03")]
    again = [{**settled[0], "type": "PAYMENT"}, bank("s-9", "elm-9", "-5.00", "0.00", "2025-01-30", type_="refund")]
    return write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"), {1: jan}, {2: settled, 3: again, 4: [settled[1]], 5: []})


def test_fees_are_recalculated_per_row(spark, tables):
    rows = jobs.fee_recalculation(spark, tables).collect()
    # oak-1 twice at 3.00 for 2.90 due; oak-3 twice at 2.00 for 2.03 due
    assert [tuple(r) for r in rows] == [("2025-01", 4, Decimal("10.00"), Decimal("9.86"), 2, Decimal("0.20"), 2, Decimal("-0.06"))]


def test_rows_of_earlier_files_are_repeats(spark, tables):
    rows = {r.file_id: tuple(r)[3:] for r in jobs.redelivered_files(spark, tables).collect()}
    nothing = Decimal("0.00")
    assert rows == {1: (3, 0, nothing, False), 2: (2, 0, nothing, False), 3: (2, 1, Decimal("100.00"), False),
                    4: (1, 1, Decimal("70.00"), True), 5: (0, 0, nothing, False)}


def test_close_pack(spark, tables):
    rows = jobs.reconcile_period_close(spark, tables).collect()
    totals = {r["item"]: (r["row_count"], r["amount"]) for r in rows if r["section"] != "open_findings"}
    money = Decimal
    assert totals == {"platform": (2, money("150.00")), "bank": (5, money("335.00")), "net_variance": (3, money("185.00")),
                      "carried_in": (1, money("70.00")), "opened": (2, money("150.00")), "closed": (2, money("170.00")),
                      "carried_out": (1, money("50.00"))}
    found = {(r["transaction_id"], r["discrepancy_type"]) for r in rows if r["section"] == "open_findings"}
    assert {("oak-1", "DUPLICATE_ENTRY"), ("elm-9", "ORPHAN_REFUND")} <= found
    empty = jobs.reconcile_period_close(spark, tables, period="2031-05").collect()
    assert len(empty) == 7 and {r["item"]: r["row_count"] for r in empty}["carried_in"] == 1  # oak-2 never settles


def test_restatement_after_late_files(spark, tables):
    late = RECEIVED + dt.timedelta(days=1)
    assert jobs.close_restatement(spark, tables, closed_at=late).count() == 0
    rows = jobs.close_restatement(spark, tables, closed_at=RECEIVED - dt.timedelta(days=1)).collect()
    assert rows and {r.change for r in rows} == {"new"} and {r.severity_before for r in rows} == {None}


def test_result_as_json(spark, tables):
    rows = jobs.export_result_json(spark, tables).collect()
    by_section = {s: [r for r in rows if r.section == s] for s in {r.section for r in rows}}
    assert {s: len(r) for s, r in by_section.items()} == {
        "summary": 1, "reconciled_transactions": 3, "discrepancies": jobs.final_findings(spark, tables).count()}
    total = by_section["summary"][0]
    assert (total.kind, total.platform_amount, total.transaction_id) == ("2025-01", Decimal("220.00"), None)
    assert json.loads(total.record)["run_timestamp"]
    pair = next(r for r in by_section["reconciled_transactions"] if r.transaction_id == "oak-2")
    assert json.loads(pair.record) == {"transaction_id": "oak-2", "platform_date": "2025-01-20", "settlement_date": None,
                                       "platform_gross": 50.0, "bank_gross": None, "status": "UNMATCHED_PLATFORM"}
    finding = json.loads(by_section["discrepancies"][0].record)
    assert "settlement_id" in finding["metadata"] and "settlement_id" not in finding
