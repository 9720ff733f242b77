"""Write small landed tables (files and CSV lines as text) for tests.

Every file, ledger line and settlement written here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens.schemas import BANK_REQUIRED, PLATFORM_REQUIRED

LEDGER_COLUMNS = ("transaction_id", "customer_id", "type", "status", "transaction_date",
                  "gross_amount", "processor_fee", "net_amount", "expected_settlement_date",
                  "currency", "description")
BANK_COLUMNS = ("settlement_id", "batch_id", "transaction_id", "settlement_date", "type",
                "gross_amount", "processor_fee", "net_amount", "narrative")
RECEIVED = dt.datetime(2025, 2, 1, 6, 0, tzinfo=dt.timezone.utc)


def ledger(tid, gross, fee, date, expected, type_="payment", customer="CUST-1", net=None):
    """One ledger line as text; net defaults to gross - fee."""
    if net is None:
        try:
            net = f"{float(gross) - float(fee):.2f}"
        except (TypeError, ValueError):
            net = "0.00"
    return {"transaction_id": tid, "customer_id": customer, "type": type_, "status": "settled",
            "transaction_date": date, "gross_amount": gross, "processor_fee": fee,
            "net_amount": net, "expected_settlement_date": expected, "currency": "USD",
            "description": None}


def bank(sid, tid, gross, fee, date, type_="payment", batch="BATCH-01", net=None):
    if net is None:
        try:
            net = f"{float(gross) - float(fee):.2f}"
        except (TypeError, ValueError):
            net = "0.00"
    return {"settlement_id": sid, "batch_id": batch, "transaction_id": tid,
            "settlement_date": date, "type": type_, "gross_amount": gross,
            "processor_fee": fee, "net_amount": net, "narrative": None}


def write_landed(folder: str, platform_files: dict[int, list[dict]],
                 bank_files: dict[int, list[dict]], headers: dict[int, list[str]] | None = None,
                 repeat_lines: tuple[tuple[int, int], ...] = ()) -> str:
    """Write landed_files, ledger_lines and bank_lines under folder and return it.

    Lines get line numbers from 1 in list order; (file_id, line_no) pairs in
    repeat_lines are delivered twice.
    """
    os.makedirs(folder, exist_ok=True)
    headers = headers or {}
    files = []
    for fid in platform_files:
        files.append((fid, "platform", f"ledger/{fid}.csv", headers.get(fid, list(PLATFORM_REQUIRED))))
    for fid in bank_files:
        files.append((fid, "bank", f"bank/{fid}.csv", headers.get(fid, list(BANK_REQUIRED))))
    pq.write_table(pa.table({
        "file_id": pa.array([f[0] for f in files], pa.int64()),
        "side": [f[1] for f in files],
        "file_name": [f[2] for f in files],
        "received_at": pa.array([RECEIVED] * len(files), pa.timestamp("us", tz="UTC")),
        "header": pa.array([f[3] for f in files], pa.list_(pa.string())),
        "source": ["test-upload"] * len(files),
    }), os.path.join(folder, "landed_files.parquet"))
    _write_lines(os.path.join(folder, "ledger_lines.parquet"), platform_files, LEDGER_COLUMNS,
                 repeat_lines)
    _write_lines(os.path.join(folder, "bank_lines.parquet"), bank_files, BANK_COLUMNS, repeat_lines)
    return folder


def _write_lines(path, files, columns, repeat_lines):
    rows = []
    for fid, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((fid, i, line))
            if (fid, i) in repeat_lines:
                rows.append((fid, i, line))
    data = {"file_id": pa.array([r[0] for r in rows], pa.int64()),
            "line_no": pa.array([r[1] for r in rows], pa.int64())}
    for c in columns:
        data[c] = pa.array([r[2].get(c) for r in rows], pa.string())
    data["ingested_at"] = pa.array([RECEIVED] * len(rows), pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table(data), path)
