"""Laws that hold between queries on any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.operators.analytics import monthly_control_totals, open_items_rollforward
from ledgerlens.operators.matching import is_payment, match_pairs, status_totals
from ledgerlens.operators.summary import control_totals
from ledgerlens.plans.pipeline import Reconciliation
from ledgerlens.sources.landed import read_landed
from tests.conftest import data_dir

SCALES = ["sf0.001"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.fixture(scope="module", params=SCALES)
def rec(spark, request):
    return Reconciliation(read_landed(spark, data_dir(request.param)), ReconConfig())


def test_pairs_and_settlement_laws(rec):
    n_platform = rec.platform.count()
    assert match_pairs(rec.pairs).count() == n_platform
    assert sum(r.pairs for r in status_totals(rec.pairs).collect()) == n_platform
    payments = rec.bank.filter(is_payment())
    assert rec.primary.count() + rec.duplicates.count() == payments.count()
    assert rec.primary.count() == payments.select("transaction_id").distinct().count()


def test_numbering_and_breakdowns(rec):
    f = rec.findings
    check = f.agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("hi"),
                  F.count_distinct("seq").alias("d"), F.min("seq").alias("lo")).collect()[0]
    assert check.n == check.hi == check.d and (check.lo == 1 or check.n == 0)
    s = rec.summary.collect()[0]
    assert s.discrepancy_count == check.n
    assert sum(s.discrepancy_breakdown.values()) == check.n
    assert sum(s.severity_breakdown.values()) == check.n


def test_monthly_totals_add_up(rec):
    months = {(r.side, r.month): r for r in monthly_control_totals(rec.platform, rec.bank).collect()}
    totals = control_totals(rec.platform, rec.bank).collect()[0]
    assert sum(r.row_count for (side, _), r in months.items() if side == "platform") == \
        totals.platform_transaction_count
    assert sum(r.gross_total for (side, _), r in months.items() if side == "bank") == totals.bank_gross_total


def test_rollforward_carries_over(rec):
    rows = sorted(open_items_rollforward(rec.pairs).collect(), key=lambda r: r.month)
    for prev, cur in zip(rows, rows[1:]):
        assert cur.carried_in == prev.carried_out
    # no accepted ledger rows (every ledger file of the odd tables is rejected) gives no months
    assert (rows[0].carried_in == 0) if rows else rec.platform.count() == 0


def test_primary_filter_only_hides(spark, rec):
    full = Reconciliation(rec.landed, ReconConfig(primary_only=False)).findings
    cols = ["transaction_id", "discrepancy_type", "severity", "delta", "settlement_id"]
    assert rec.findings.select(*cols).exceptAll(full.select(*cols)).count() == 0


def test_standalone_detectors_equal_the_shared_join(rec):
    from collections import Counter

    from ledgerlens.operators import detectors as D
    from ledgerlens.operators.matching import unmatched_bank
    from tests.compare import spark_rows

    def same(a, b):
        return Counter(spark_rows(a)) == Counter(spark_rows(b.select(*a.columns)))

    assert same(D.timing_gaps_settled(rec.platform, rec.bank, rec.cfg), rec.timing_settled)
    assert same(D.duplicate_settlements(rec.bank), rec.duplicates)
    unknown = unmatched_bank(rec.bank, rec.platform)
    orphans = D.orphan_refunds(unknown)
    assert same(orphans, rec.orphans)
    assert same(D.unmatched_settlements(unknown, orphans), rec.unmatched_settlements)
