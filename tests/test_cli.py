"""The command line stores a run and prints its summary."""

from __future__ import annotations

import json
import tempfile

from ledgerlens.__main__ import main
from tests.landing import bank, ledger, write_landed


def test_reconcile_command(spark, capsys):
    # made-up ledger and bank rows for the test
    folder = write_landed(tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                          {1: [ledger("C-1", "10.00", "0.29", "2025-01-05 10:00:00", "2025-01-06")]},
                          {2: [bank("S-1", "C-1", "10.00", "0.29", "2025-01-06"),
                               bank("S-2", "C-1", "10.00", "0.29", "2025-01-07")]})
    main(["reconcile", folder])
    out = capsys.readouterr().out
    assert out.startswith("1 findings stored")
    summary = json.loads(out[out.index("{"):])
    assert summary["discrepancy_breakdown"] == {"DUPLICATE_ENTRY": 1}
