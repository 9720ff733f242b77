"""Alerts for ledger payments that the bank leaves unsettled too long.

One stream keeps, in Spark's own state, the ledger payments still within their time and for every transaction_id the
bank files that hold a payment for it. Ids share a state by their hash, so that pandas handles thousands of them at once.
A timer goes off when a payment's time is up, whether or not a line of it arrives then, and writes an alert. From then on, payments from further bank files are written as well: they withdraw
the alert. A second stream notes which files broke a rule. overdue_payments() reads both and leaves out what rejected
files said, so a file rejected late takes its payments, or its settlements, back.

The clock is the latest ingested_at read so far, to the millisecond. Lines may arrive in any order: only clock ticks,
which are rows of their own, carry the watermark, so that no line is ever dropped as late.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerlens.operators.matching import is_payment
from ledgerlens.schemas import BANK, PLATFORM
from ledgerlens.session import use_utc
from ledgerlens.sources.validation import checked_bank_lines, checked_platform_lines, missing_columns
from ledgerlens.streaming.reconcile_stream import landed_line_stream

# A ledger payment on its way through the state. Instants are microseconds, which JSON keeps exactly.
_PAYMENT = ("file_id long, line_no long, transaction_id string, customer_id string, gross_amount decimal(18,2), "
            "expected long, due long")
_EVENTS = "transaction_id string, payment string, bank_file long"
_FAULTS = "side string, file_id long"
# Groups of transaction ids that share a state. A state directory keeps the number that it began with.
ID_GROUPS = 1024
# Tables of one group: payments within their time, bank files that pay an id, ids with an alert. Each is an Arrow stream.
_STATE = "waiting binary, paid binary, alerted binary"
_STATE_TABLES = tuple(pa.schema(fields) for fields in (
    [("transaction_id", pa.string()), ("payment", pa.string()), ("number", pa.int64())],
    [("transaction_id", pa.string()), ("number", pa.int64())],
    [("transaction_id", pa.string())]))


def _packed(rows: pd.DataFrame, schema: pa.Schema) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas()


def follow(key: tuple, batches: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
    """New lines of a group of ids, or its timer: what to alert, and which bank files now hold a payment for an alerted id.

    number is the end of a ledger payment's time, and the file of a bank payment, which has no payment text.
    """
    tables = [_unpacked(bytes(t)) for t in state.get] if state.exists else [s.empty_table().to_pandas() for s in _STATE_TABLES]
    waiting, paid, alerted = tables
    before = len(paid)
    if not state.hasTimedOut:
        for rows in batches:
            own = rows["payment"].notna()
            waiting = pd.concat([waiting, rows.loc[own, waiting.columns]]).drop_duplicates("payment")
            paid = pd.concat([paid, rows.loc[~own, paid.columns]]).drop_duplicates()
    clock = state.getCurrentWatermarkMs()
    up = waiting["number"] // 1000 < clock
    late, waiting = waiting[up], waiting[~up]
    # before the first alert nobody needs to know who paid
    known = paid["transaction_id"].isin(alerted["transaction_id"])
    told = pd.concat([paid[before:][known[before:]], paid[~known & paid["transaction_id"].isin(late["transaction_id"])]])
    alerted = pd.concat([alerted, late[["transaction_id"]]]).drop_duplicates()
    state.update(tuple(_packed(t, s) for t, s in zip((waiting, paid, alerted), _STATE_TABLES, strict=True)))
    if len(waiting):
        state.setTimeoutTimestamp(max(int(waiting["number"].min()) // 1000, clock + 1))
    if len(late) or len(told):
        yield pd.concat([late[["transaction_id", "payment"]].assign(bank_file=pd.array([None] * len(late), dtype="Int64")),
                         pd.DataFrame({"transaction_id": told["transaction_id"], "payment": None, "bank_file": told["number"].astype("Int64")})])


def _events(lines: DataFrame, grace_days: int) -> DataFrame:
    """Ledger payments with the end of their time, bank payments by file, and clock ticks."""
    ledger = checked_platform_lines(lines.where(F.col("side") == PLATFORM), free_text=False, copies=True).where(is_payment() & F.col("line_rule").isNull())
    due = F.unix_micros("expected_settlement_date") + grace_days * 86_400_000_000
    payment = F.to_json(F.struct("file_id", "line_no", "transaction_id", "customer_id", "gross_amount",
                                 F.unix_micros("expected_settlement_date").alias("expected"), due.alias("due")))
    bank = checked_bank_lines(lines.where(F.col("side") == BANK), free_text=False, copies=True).where(is_payment() & F.col("line_rule").isNull())
    no_text, no_time = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    events = ledger.select("transaction_id", payment.alias("payment"), due.alias("number"), no_time.alias("at"))
    events = events.unionByName(bank.select("transaction_id", no_text.alias("payment"), F.col("file_id").alias("number"), no_time.alias("at")))
    ticks = lines.select(no_text.alias("transaction_id"), no_text.alias("payment"), F.lit(0).cast("long").alias("number"), F.col("ingested_at").alias("at"))
    events = events.unionByName(ticks).withWatermark("at", "0 seconds").where("at is null")
    return events.withColumn("id_group", F.pmod(F.xxhash64("transaction_id"), F.lit(ID_GROUPS)))


def watch_payments(spark: SparkSession, landing_dir: str, state_dir: str, grace_days: int = 3, files_per_trigger: int = 1,
                   processing_time: str | None = None) -> list[StreamingQuery]:
    """Start both streams over the arriving line files, going on from what state_dir has.

    They process what has landed and stop, or with a processing_time go on looking for new files that often.
    """
    use_utc(spark)
    lines = landed_line_stream(spark, landing_dir, files_per_trigger)
    alerts = _events(lines, grace_days).groupBy("id_group").applyInPandasWithState(
        follow, _EVENTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    faults = [check(lines.where(F.col("side") == side), wide=False, copies=True).where("line_rule is not null").select(F.lit(side).alias("side"), "file_id")
              for side, check in ((PLATFORM, checked_platform_lines), (BANK, checked_bank_lines))]
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return [df.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/{name}-checkpoint").trigger(**trigger).start(f"{state_dir}/{name}")
            for name, df in (("alerts", alerts), ("faults", faults[0].unionByName(faults[1])))]


def overdue_payments(spark: SparkSession, files: DataFrame, state_dir: str) -> DataFrame:
    """The alerts that stand now, one row per ledger payment. files is the table of landed files."""
    events = spark.read.schema(_EVENTS).parquet(f"{state_dir}/alerts")
    faulty = spark.read.schema(_FAULTS).parquet(f"{state_dir}/faults").distinct()
    accepted = files.where(F.size(missing_columns(F.col("side"), F.col("header"))) == 0).select("side", "file_id").join(faulty, ["side", "file_id"], "left_anti")
    bank_files = accepted.where(F.col("side") == BANK).select(F.col("file_id").alias("bank_file"))
    paid = events.where("bank_file is not null").join(bank_files, "bank_file", "left_semi").select("transaction_id").distinct()
    late = events.where("payment is not null").select(F.from_json("payment", _PAYMENT).alias("payment")).select("payment.*").dropDuplicates(["file_id", "line_no"])
    standing = late.join(accepted.where(F.col("side") == PLATFORM), "file_id", "left_semi").join(paid, "transaction_id", "left_anti")
    return standing.select("file_id", "line_no", "transaction_id", "customer_id", "gross_amount", F.timestamp_micros("expected").alias("expected_settlement_date"),
                           F.timestamp_micros("due").alias("overdue_since"))
