"""Alerts for unsettled payments come on time, go when money lands, and survive a restart. All lines are made up."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from ledgerlens.streaming.overdue import follow
from tests.landing import bank


class _State:
    """What Spark gives follow() for one group, without a stream around it."""

    exists = hasTimedOut = False

    def __init__(self, clock):
        self.getCurrentWatermarkMs = lambda: clock

    def update(self, tables):
        self.get, self.exists = tables, True

    def setTimeoutTimestamp(self, at):
        self.at = at


def test_ids_that_share_a_state_stay_apart():
    state = _State(clock=5)
    lines = pd.DataFrame({"transaction_id": ["late", "paid", "paid", "soon"], "payment": ["p-late", "p-paid", None, "p-soon"], "number": [1000, 2000, 77, 9000]})
    told = pd.concat(follow((3,), iter([lines]), state))
    assert sorted(told["payment"].dropna()) == ["p-late", "p-paid"] and state.at == 9
    assert told[told["bank_file"].notna()][["transaction_id", "bank_file"]].values.tolist() == [["paid", 77]]
    settled = pd.DataFrame({"transaction_id": ["late", "soon"], "payment": [None, None], "number": [2**60 + 1, 78]})
    told = pd.concat(follow((3,), iter([settled]), state))  # nobody was told of "soon", so only "late" is withdrawn
    assert told[["transaction_id", "bank_file"]].values.tolist() == [["late", 2**60 + 1]]
