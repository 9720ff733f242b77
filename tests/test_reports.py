"""Report views, exports and approximate profiles against brute-force versions."""

from __future__ import annotations

import math
import tempfile

import pytest

from ledgerlens.operators import analytics as A
from ledgerlens.operators import reports as R
from ledgerlens.operators.matching import matched_transactions
from ledgerlens.plans.pipeline import Reconciliation
from ledgerlens.sources import sinks
from ledgerlens.sources.landed import read_landed
from tests.conftest import data_dir

RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


@pytest.fixture(scope="module")
def rec(spark):
    return Reconciliation(read_landed(spark, data_dir("sf0.001")))


@pytest.fixture(scope="module")
def final(rec):
    return rec.findings


@pytest.fixture(scope="module")
def rows(final):
    return [r.asDict() for r in final.collect()]


def test_search_matches_a_plain_filter(final, rows):
    types, sevs, q = ["TIMING_GAP", "DUPLICATE_ENTRY"], ["HIGH"], "TXN_0"
    want = sorted(r["seq"] for r in rows if r["discrepancy_type"] in types and r["severity"] in sevs
                  and (q.lower() in r["transaction_id"].lower() or q.lower() in r["explanation"].lower()))
    got = [r.seq for r in R.search_findings(final, types, sevs, q).collect()]
    assert got == want
    assert R.search_findings(final).count() == len(rows)
    assert R.search_findings(final, search="(.*)").count() == 0  # literal, not a pattern


@pytest.mark.parametrize("sort_by,direction", [("severity", "desc"), ("platform_amount", "asc"),
                                               ("platform_amount", "desc"), ("transaction_id", "asc"),
                                               ("discrepancy_id", "desc")])
def test_sort_page_matches_a_plain_sort(final, rows, sort_by, direction):
    def key(r):
        v = r["seq"] if sort_by == "discrepancy_id" else r[sort_by]
        if sort_by == "severity":
            v = RANK[v]
        missing = v is None
        # nulls are lowest: first ascending, last descending
        return ((0, 0) if missing else (1, v)) if direction == "asc" else ((0, 0) if missing else (-1, v))
    if direction == "asc":
        ordered = sorted(rows, key=lambda r: (key(r), r["seq"]))
    else:
        present = sorted([r for r in rows if key(r) != (0, 0)], key=lambda r: r["seq"])
        present = sorted(present, key=lambda r: key(r)[1], reverse=True)
        ordered = present + [r for r in sorted(rows, key=lambda r: r["seq"]) if key(r) == (0, 0)]
    page = R.sort_page_findings(final, sort_by, direction, page=1).collect()
    assert [r.seq for r in page] == [r["seq"] for r in ordered[25:50]]
    assert [r.row_number for r in page] == list(range(26, 26 + len(page)))
    assert {r.page_count for r in page} <= {max(1, math.ceil(len(rows) / 25))}


def test_triage_queue_order(final, rows):
    want = [r["seq"] for r in sorted(rows, key=lambda r: (-RANK[r["severity"]], r["seq"]))]
    got = R.triage_queue(final).orderBy("position").collect()
    assert [r.seq for r in got] == want
    assert [r.position for r in got] == list(range(1, len(want) + 1))


def test_matched_report_page(rec):
    matched = [r.asDict() for r in matched_transactions(rec.pairs).collect()]
    ordered = sorted(matched, key=lambda r: (r["transaction_id"].encode(), r["file_id"], r["line_no"]))
    page = R.matched_report(matched_transactions(rec.pairs), page=2).collect()
    assert [(r.file_id, r.line_no) for r in page] == [(r["file_id"], r["line_no"]) for r in ordered[100:150]]
    for r in page:
        assert r.lag_days == max(0, (r.settlement_date - r.platform_date).days)
        sign = "-" if r.platform_gross < 0 else ""
        assert r.amount_text == f"{sign}${abs(r.platform_gross):,.2f}"


def test_finding_report_detail(rec, rows):
    report = {r.seq: r for r in R.finding_report(rec.findings, rec.contributors).collect()}
    for r in rows:
        out = report[r["seq"]]
        assert out.type_label == r["discrepancy_type"].replace("_", " ")
        assert out.report_date == (r["platform_date"] or r["bank_date"])
        if r["delta"] is None:
            assert out.delta_text == "—"
        if r["discrepancy_type"] == "ROUNDING_DIFFERENCE":
            ids = sorted(c.transaction_id for c in rec.contributors.collect())[:100]
            assert all(i in out.detail for i in ids)


def test_exports_round_trip(spark, final, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = sinks.as_text_columns(final.orderBy("seq"), sinks.REPORT_EXPORT_COLUMNS)
    sinks.write_csv(text, folder + "/report")
    back = {r.discrepancy_id: r for r in sinks.read_csv_back(spark, folder + "/report",
                                                             sinks.REPORT_EXPORT_COLUMNS).collect()}
    assert len(back) == len(rows)
    for r in rows:
        b = back[r["discrepancy_id"]]
        assert b.delta == f"{r['delta']:.2f}" and b.explanation == r["explanation"]
    sinks.write_csv(text.filter("false"), folder + "/empty")
    with open(next(p for p in __import__("glob").glob(folder + "/empty/part-*"))) as fh:
        assert fh.read().startswith('"discrepancy_id","transaction_id"')


def test_approximate_profiles_are_close(rec):
    pay = rec.bank.filter("lower(type) = 'payment'")
    exact = pay.select("transaction_id").distinct().count()
    est = A.approx_distinct_bank_ids(rec.bank).collect()[0]
    assert est.payment_rows == pay.count()
    assert abs(est.distinct_ids_estimate - exact) <= 0.05 * exact
    lags = {}
    for r in rec.pairs.filter("bank_file_id IS NOT NULL").select(
            "transaction_month", "transaction_date", "bank_settled_at").collect():
        lags.setdefault(r.transaction_month, []).append(
            (r.bank_settled_at - r.transaction_date).total_seconds() / 3600)
    for q in A.approx_lag_quantiles(rec.pairs).collect():
        values = sorted(lags[q.month])
        n = len(values)
        assert q.pairs == n
        for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1
