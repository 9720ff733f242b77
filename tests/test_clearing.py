"""Clearing open items: proposals against a plain walk down the ranking, fuzzy references against comparing all ids,
customer estimates against exact counts, and users' own detectors.

All payments, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import calendar, clearing
from ledgerlens.operators.registered import CHARGEBACKS, Detector
from ledgerlens.plans import clearing as clearing_jobs
from ledgerlens.plans import jobs
from tests.compare import spark_rows
from tests.conftest import data_dir
from tests.landing import bank, ledger, write_landed

DAY = dt.datetime(2025, 1, 1, 9, tzinfo=dt.timezone.utc)


def rows(spark, data, at, extra=""):
    return spark.createDataFrame(data, f"file_id long, line_no long, transaction_id string, type string, {at} timestamp, gross_amount decimal(18,2){extra}")


def some_payments(seed: int, n: int, names: list[str]):
    """Few amounts on few days, so that many rows compete for the same partners."""
    chance = random.Random(seed)
    return [(i % 3, i // 3, chance.choice(names), chance.choice(["payment", "Payment", "refund"]), DAY + dt.timedelta(days=chance.randrange(9)),
             Decimal(chance.choice(["9.99", "9.99", "5.00"]))) for i in range(n)]


@pytest.mark.parametrize("max_days", [0, 2, 30])
def test_proposals_equal_a_walk_down_the_ranking(spark, max_days):
    bank = [(*r, f"s{i}") for i, r in enumerate(some_payments(1, 120, ["NOREF", "TX-A", "tx-b", "Tx-C"]))]
    ledger = some_payments(2, 90, ["tx-a", "TX-B", "tx-c", *(f"tx-{i}" for i in range(60))])
    found = clearing.suggest_settlement_matches(rows(spark, bank, "settlement_date", ", settlement_id string"), rows(spark, ledger, "transaction_date"), max_days)

    first = {}
    for r in sorted((r for r in ledger if r[3].lower() == "payment"), key=lambda r: (r[4], r[0], r[1])):
        first.setdefault(r[2], r)
    candidates = sorted((b[2].lower() != p[2].lower(), (b[4] - p[4]).days, b[:2], p[:2]) for b in bank if b[3].lower() == "payment"
                        for p in first.values() if b[5] == p[5] and 0 <= (b[4] - p[4]).days <= max_days)
    used, expected = set(), set()
    for _, days, b, p in candidates:
        if ("bank", b) not in used and ("ledger", p) not in used:
            used |= {("bank", b), ("ledger", p)}
            expected.add((*b, *p, days))
    assert {(r["bank_file_id"], r["bank_line_no"], r["ledger_file_id"], r["ledger_line_no"], r["days"]) for r in found.collect()} == expected
    assert expected


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_mistyped_references_equal_comparing_all_ids(spark):
    chance = random.Random(3)
    name = lambda: "".join(chance.choice("abA-é") for _ in range(chance.randrange(1, 6)))
    bank = [(1, i, name(), "payment", DAY, Decimal(5), f"s{i}") for i in range(150)] + [(2, i, "NOREF", "Payment", DAY, Decimal(5), "s") for i in range(300)]
    ledger = [(3, i, name(), chance.choice(["payment", "refund"]), DAY, Decimal(5)) for i in range(150)]
    found = clearing.mistyped_references(rows(spark, bank, "settlement_date", ", settlement_id string"), rows(spark, ledger, "transaction_date"))
    known, settled = {r[2] for r in ledger}, {r[2] for r in bank}
    waiting = {r[2] for r in ledger if r[3] == "payment"} - settled
    expected = sorted((b[0], b[1], b[2], p, int(b[2].lower() != p.lower())) for b in bank if b[2] not in known for p in waiting if one_edit(b[2].lower(), p.lower()))
    assert sorted((r["file_id"], r["line_no"], r["bank_transaction_id"], r["transaction_id"], r["edits"]) for r in found.collect()) == expected
    assert {r[-1] for r in expected} == {0, 1}


def test_index_keys_of_ids_are_not_broadcast(spark):
    strange, known = (spark.range(500).select(F.format_string(name, "id").alias("transaction_id")).repartition(2) for name in ("abcdefgh-%04d-", "ABCDEFGH-%04d"))
    found = clearing.near_ids(strange, known)
    assert {(r["bank_transaction_id"], r["transaction_id"], r["edits"]) for r in found.collect()} == {(f"abcdefgh-{i:04d}-", f"ABCDEFGH-{i:04d}", 1) for i in range(500)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_last_payment_before_a_refund_on_equal_instants(spark):
    later = DAY + dt.timedelta(days=40)
    ledger = [(1, 1, "a", "payment", DAY, Decimal(10), "x"), (1, 2, "a", "payment", DAY, Decimal(20), "x"), (1, 3, "a", "refund", DAY, Decimal(-15), "x"),
              (2, 1, "b", "REFUND", later, Decimal(-25), "x"), (2, 2, "c", "refund", later, Decimal(-1), None), (2, 3, "d", "payment", later, Decimal(9), None),
              (2, 4, "e", "refund", DAY - dt.timedelta(seconds=1), Decimal(-1), "x"), (2, 5, "f", "refund", DAY, Decimal(-1), "")]
    found = {(r["file_id"], r["line_no"]): (r["basis"], r["payment_line_no"], r["exceeds_payment"]) for r in
             clearing.refund_origins(rows(spark, ledger, "transaction_date", ", customer_id string")).collect()}
    nothing = (None, None, None)
    assert found == {(1, 3): ("reference", 2, False), (2, 1): ("customer", 2, True), (2, 2): nothing, (2, 4): nothing, (2, 5): nothing}


def test_net_settlements_wider_limits_keep_rows(spark):
    folder = data_dir("sf0.001")
    keys = lambda **limits: {(r["bank_file_id"], r["bank_line_no"]) for r in clearing_jobs.net_settlements(spark, folder, **limits).collect()}
    assert keys(band=Decimal(0), max_days=3) <= keys() <= keys(band=Decimal("1.50"), max_days=45)


def test_customer_estimates_are_within_five_percent(spark):
    folder = data_dir("sf0.01")
    paid = jobs.load_platform(spark, folder).where("lower(type) = 'payment'").select(F.to_date("transaction_date").alias("day"), "customer_id").cache()
    exact = {r["day"]: (r["n"], r["own"]) for r in paid.select(F.explode(F.expr("sequence(day, date_add(day, 29))")).alias("day"), "customer_id")
             .groupBy("day").agg(F.count("*").alias("n"), F.count_distinct("customer_id").alias("own")).collect()}
    found = clearing_jobs.active_customers(spark, folder).collect()
    assert len(found) == (max(r["day"] for r in found) - min(r["day"] for r in found)).days + 1
    for r in found:
        n, own = exact[r["day"]]
        assert r["payments"] == n and abs(r["customers"] - own) <= 0.05 * own
    sketches = calendar.daily_customer_sketches(jobs.load_platform(spark, folder))
    period = calendar.customers_in_period(sketches, "2025-01-10", "2025-01-16").first()
    exact = paid.where("day between '2025-01-10' and '2025-01-16'").agg(F.count("*"), F.count_distinct("customer_id")).first()
    assert period["payments"] == exact[0] and abs(period["customers"] - exact[1]) <= 0.05 * exact[1]


def test_own_detectors_join_the_run(spark):
    folder = data_dir("sf0.001")
    large = Detector("LARGE_PAYMENT", "LOW", lambda run: run.platform.where("gross_amount > 400").select("transaction_id", F.col("gross_amount").alias("delta")))
    found = clearing_jobs.reconcile_own_detectors(spark, folder, [CHARGEBACKS, large]).orderBy("seq")
    own = found.where("discrepancy_type in ('CHARGEBACK', 'LARGE_PAYMENT')").collect()
    assert {r["discrepancy_type"] for r in own} == {"CHARGEBACK", "LARGE_PAYMENT"}
    assert {r["severity"] for r in own if r["discrepancy_type"] == "LARGE_PAYMENT"} <= {"HIGH", "CRITICAL"}
    assert all(r["explanation"] and r["resolution_hint"] for r in own)
    others = spark_rows(found.where("discrepancy_type not in ('CHARGEBACK', 'LARGE_PAYMENT')"))
    assert others == spark_rows(jobs.reconcile_full_findings(spark, folder).orderBy("seq"))
    assert [r["seq"] for r in own] == list(range(len(others) + 1, len(others) + len(own) + 1))


def test_detectors_are_checked(spark):
    with pytest.raises(ValueError, match="type of its own"):
        Detector("TIMING_GAP", "LOW", lambda run: run.bank)
    with pytest.raises(ValueError, match="severity"):
        Detector("OWN", "URGENT", lambda run: run.bank)
    with pytest.raises(ValueError, match="same discrepancy type"):
        clearing_jobs.reconcile_own_detectors(spark, data_dir("sf0.001"), [CHARGEBACKS, CHARGEBACKS])


def test_empty_tables(spark):
    bank = rows(spark, [], "settlement_date", ", settlement_id string, net_amount decimal(18,2)")
    ledger = rows(spark, [], "transaction_date", ", customer_id string, net_amount decimal(18,2)")
    for found in (clearing.suggest_settlement_matches(bank, ledger), clearing.net_settlements(bank, ledger), clearing.mistyped_references(bank, ledger),
                  clearing.refund_origins(ledger), calendar.active_customers(calendar.daily_customer_sketches(ledger))):
        assert found.count() == 0


def test_latest_accepted_version_of_a_file_counts(spark):
    folder = write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"), {
        1: [ledger("a-1", "10.00", "0.29", "2025-01-03", "2025-01-04"), ledger("a-2", "oops", "0.29", "2025-01-03", "2025-01-04")]},
        {2: [bank("s-1", "a-1", "11.00", "0.29", "2025-01-04"), bank("s-2", "a-9", "5.00", "0.10", "2025-01-04")], 3: []})
    again = write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"), {
        11: [ledger("a-1", "10.00", "0.29", "2025-01-03", "2025-01-04")], 12: [ledger("", "10.00", "0.29", "2025-01-03", "2025-01-04")]},
        {13: [bank("s-1", "a-1", "12.00", "0.29", "2025-01-04")], 99: [bank("s-5", "ghost", "-1.00", "0.00", "2025-01-04", type_="refund")]})

    def findings(replaced: dict[int, int]) -> set[tuple]:
        uploads = pq.read_table(f"{again}/landed_files.parquet")
        own = [replaced.get(i) for i in uploads["file_id"].to_pylist()]
        uploads = uploads.append_column("replaces_file_id", pa.array(own, pa.int64())).filter(pa.array([i is not None for i in own]))
        pq.write_table(uploads.select(["file_id", "replaces_file_id", "received_at", "header"]), f"{folder}/reuploaded_files.parquet")
        for table in ("ledger_lines", "bank_lines"):
            pq.write_table(pq.read_table(f"{again}/{table}.parquet"), f"{folder}/reuploaded_{table}.parquet")
        rows = clearing_jobs.reconcile_reuploads(spark, folder).collect()
        assert [r["seq"] for r in sorted(rows, key=lambda r: r["seq"])] == list(range(1, len(rows) + 1))
        return {(r["transaction_id"], r["discrepancy_type"], r["bank_amount"]) for r in rows}

    unknown = lambda tid, amount: (tid, "UNMATCHED_SETTLEMENT", Decimal(amount))
    assert findings({}) == {unknown("a-1", "11.00"), unknown("a-9", "5.00")}  # file 1 is rejected
    assert findings({11: 1, 12: 1}) == {("a-1", "AMOUNT_MISMATCH", Decimal("11.00")), unknown("a-9", "5.00")}  # upload 12 is rejected too
    assert findings({11: 1, 13: 2, 99: 77}) == {("a-1", "AMOUNT_MISMATCH", Decimal("12.00"))}  # a line fewer, and an upload for no known file
