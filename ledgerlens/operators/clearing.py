"""Clearing what a reconciliation leaves open: whose money an unidentified bank payment is, and which payment
a refund reverses.

None of these joins compares all rows of a busy amount, day or customer with each other. Rows that the rules
treat alike are counted first, and the work is done on the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.matching import is_payment, is_refund
from ledgerlens.operators.skew import split_join
from ledgerlens.schemas import MONEY
from ledgerlens.session import checkpoint_root


def _day_number(at: str) -> Column:
    return F.unix_date(F.to_date(at))


# one owner per unidentified payment ----------------------------------------------

def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """rows with their rank by file and line among those of the same keys and day, from 0.

    Ranks are worked out file by file and then shifted, so that no task has to sort all rows of a busy amount.
    """
    group = [*keys, "day"]
    files = rows.groupBy(*group, "file_id").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*group).orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(*group, "file_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_file = F.row_number().over(Window.partitionBy(*group, "file_id").orderBy("line_no"))
    return rows.withColumn("in_file", in_file).join(files, [*group, "file_id"]).withColumn(
        "rank", F.col("before") + F.col("in_file") - 1).drop("before", "in_file")


def _spans(counts: list[dict], max_days: int) -> list[dict]:
    """Which ranks of a bank day go to which ranks of a ledger day, for one group of interchangeable rows.

    The nearest days pair off first. Rows leave each day in the order of their ranks, so a pairing of two days is
    a stretch of ranks on both sides.
    """
    bank = {c["day"]: c["n_bank"] for c in counts if c["n_bank"]}
    ledger = {c["day"]: c["n_ledger"] for c in counts if c["n_ledger"]}
    used_bank, used_ledger = dict.fromkeys(bank, 0), dict.fromkeys(ledger, 0)
    spans = []
    for days in range(max_days + 1):
        for day in bank:
            own = day - days
            n = min(bank[day] - used_bank[day], ledger.get(own, 0) - used_ledger.get(own, 0))
            if n > 0:
                spans.append({"day": day, "first": used_bank[day], "n": n, "ledger_day": own, "ledger_first": used_ledger[own]})
                used_bank[day] += n
                used_ledger[own] += n
    return spans


def _pair_off(bank: DataFrame, ledger: DataFrame, keys: list[str], max_days: int) -> DataFrame:
    """Pairs of rows with equal keys, each row in one pair at most: fewest days first, then in order of file and line."""
    bank, ledger = _ranked(bank, keys), _ranked(ledger, keys)
    none = F.lit(0).cast("long")
    counts = bank.groupBy(*keys, "day").agg(F.count("*").alias("n_bank"), none.alias("n_ledger")).unionByName(
        ledger.groupBy(*keys, "day").agg(none.alias("n_bank"), F.count("*").alias("n_ledger")))
    # as many counts per key as there are days
    groups = counts.groupBy(*keys).agg(F.collect_list(F.struct("day", "n_bank", "n_ledger")).alias("counts"), F.sum("n_bank").alias("all_bank"),
                                       F.sum("n_ledger").alias("all_ledger")).where("all_bank > 0 and all_ledger > 0").select(*keys, "counts")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("day", "first", "n", "ledger_day", "ledger_first")]))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_spans(own, max_days) for own in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], names=[*keys, "spans"])

    schema = ", ".join(f"{k} {groups.schema[k].dataType.simpleString()}" for k in keys)
    spans = groups.mapInArrow(plan, f"{schema}, spans array<struct<day long, first long, n long, ledger_day long, ledger_first long>>")
    spans = spans.select(*keys, F.inline("spans"))
    owners = ledger.select(*keys, F.col("day").cast("long").alias("ledger_day"), F.col("rank").alias("ledger_rank"), F.struct(*ledger.columns).alias("ledger"))
    found = bank.select(*keys, F.col("day").cast("long").alias("day"), "rank", F.struct(*bank.columns).alias("bank")).join(spans, [*keys, "day"])
    found = found.where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n")))
    found = found.withColumn("ledger_rank", F.col("ledger_first") + F.col("rank") - F.col("first"))
    return found.join(owners, [*keys, "ledger_day", "ledger_rank"]).select("bank", "ledger")


def suggest_settlement_matches(unmatched_bank: DataFrame, unmatched_platform: DataFrame, max_days: int = 30) -> DataFrame:
    """One unsettled ledger payment for each unidentified bank payment, where there is one of the same gross amount,
    booked up to max_days before.

    Payments whose references differ in case only come first, then those with the fewest days between them, then
    in order of file and line. Each payment is proposed once, and none is left over that could still be proposed.
    Of ledger rows with one transaction_id, the earliest counts.
    """
    if max_days < 0:
        raise ValueError("max_days must not be negative")
    first = Window.partitionBy("transaction_id").orderBy("transaction_date", "file_id", "line_no")
    ledger = unmatched_platform.where(is_payment()).withColumn("own", F.row_number().over(first)).where("own = 1").select(
        "file_id", "line_no", "transaction_id", "gross_amount", F.lower("transaction_id").alias("reference"), _day_number("transaction_date").alias("day"))
    bank = unmatched_bank.where(is_payment()).select(
        "file_id", "line_no", "transaction_id", "settlement_id", "gross_amount", F.lower("transaction_id").alias("reference"),
        _day_number("settlement_date").alias("day"))
    checkpoint_root(bank.sparkSession)
    known = _pair_off(bank, ledger, ["gross_amount", "reference"], max_days).checkpoint()

    def left(rows: DataFrame, side: str) -> DataFrame:
        return rows.join(known.select(f"{side}.file_id", f"{side}.line_no"), ["file_id", "line_no"], "left_anti")

    found = known.select("bank", "ledger").unionByName(_pair_off(left(bank, "bank"), left(ledger, "ledger"), ["gross_amount"], max_days))
    return found.select(
        F.col("bank.file_id").alias("bank_file_id"), F.col("bank.line_no").alias("bank_line_no"), "bank.settlement_id",
        F.col("bank.transaction_id").alias("bank_transaction_id"), F.col("ledger.file_id").alias("ledger_file_id"),
        F.col("ledger.line_no").alias("ledger_line_no"), "ledger.transaction_id", "bank.gross_amount",
        (F.col("bank.day") - F.col("ledger.day")).cast("int").alias("days"))


# references with a typing error ----------------------------------------------------

def _index_keys(word: Column, ledger: bool) -> Column:
    """What an id is looked up by. Two ids share a key exactly if they are equal or one edit apart.

    Kind 0 is the id itself. An id one character longer than another equals it once a character is left out
    (kinds 1 and 2, by which side is longer). Ids that differ in one character are equal without it, and the kind
    says where it stood.
    """
    def key(kind: Column, text: Column) -> Column:
        return F.struct(kind.cast("int").alias("kind"), text.alias("text"))

    places = F.sequence(F.lit(1), F.length(word))
    shorter = lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    longer_kind, equal_kind = (2, 1) if ledger else (1, 2)
    return F.array_distinct(F.concat(
        F.array(key(F.lit(0), word), key(F.lit(equal_kind), word)), F.transform(places, lambda i: key(F.lit(longer_kind), shorter(i))),
        F.transform(places, lambda i: key(i + 2, shorter(i)))))


def near_ids(strange: DataFrame, known: DataFrame) -> DataFrame:
    """(bank_transaction_id, transaction_id, edits) of strange and known ids that are equal but for case or one edit apart.

    An id has some twenty index keys, so keys are shuffled as hashes and never broadcast: their number can't be told from
    the size of the ids. Ids that share a hash are compared.
    """
    def indexed(ids: DataFrame, name: str, ledger: bool) -> DataFrame:
        keys = F.transform(_index_keys(F.lower("transaction_id"), ledger), lambda key: F.xxhash64(key))
        return ids.withColumn("key", F.explode(F.array_distinct(keys))).withColumnRenamed("transaction_id", name)

    pairs = indexed(strange, "bank_transaction_id", False).hint("merge").join(indexed(known, "transaction_id", True), "key")
    edits = F.levenshtein(F.lower("bank_transaction_id"), F.lower("transaction_id"))
    return pairs.select("bank_transaction_id", "transaction_id", edits.alias("edits")).where("edits <= 1")


def mistyped_references(bank: DataFrame, platform: DataFrame) -> DataFrame:
    """Bank payments whose transaction_id the ledger doesn't have, with each unsettled ledger payment's id that is
    equal but for case (edits 0) or one inserted, removed or replaced character (edits 1).

    Ids are compared once each, however many rows carry them, and only ids that share an index key meet.
    """
    payments = bank.where(is_payment())
    known = platform.select("transaction_id").distinct()
    strange = payments.select("transaction_id").distinct().join(known, "transaction_id", "left_anti")
    open_ids = platform.where(is_payment()).select("transaction_id").distinct().join(
        payments.select("transaction_id").distinct(), "transaction_id", "left_anti")
    owners = near_ids(strange, open_ids).groupBy("bank_transaction_id").agg(F.collect_set(F.struct("transaction_id", "edits")).alias("owners"))
    checkpoint_root(bank.sparkSession)
    owners = owners.checkpoint()
    rows = payments.select("file_id", "line_no", "settlement_id", F.col("transaction_id").alias("bank_transaction_id"), "gross_amount")
    return split_join(rows, owners, "bank_transaction_id", "inner").select(
        "file_id", "line_no", "settlement_id", "bank_transaction_id", F.explode("owners").alias("owner"), "gross_amount").select(
        "file_id", "line_no", "settlement_id", "bank_transaction_id", "owner.transaction_id", "gross_amount", "owner.edits")


# the last payment before a refund ---------------------------------------------------

def latest_before(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """For each row (key, at, id) the greatest value of `earlier` (key, value) with the same key whose time isn't later.

    value is a struct that starts with its time `at`; id names a row. Both sides are put in order day by day, and each
    day hands its last value on to the next, so a key with a large share of all rows is spread over its days.
    """
    no_id, no_value = (F.lit(None).cast(df.schema[c].dataType).alias(c) for df, c in ((rows, "id"), (earlier, "value")))
    events = earlier.select("key", "value.at", no_id, "value").unionByName(rows.select("key", "at", "id", no_value)).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("key", "day").orderBy("at", F.col("id").isNotNull(), "value").rowsBetween(Window.unboundedPreceding, 0)
    same_day = events.withColumn("found", F.last("value", ignorenulls=True).over(so_far)).where("id is not null").select("key", "day", "id", "found")
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("key", "day").agg(F.max("value").alias("value")).select(
        "key", "day", F.last("value", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    return same_day.join(carried, ["key", "day"], "left").select("key", "id", F.coalesce("found", "carried").alias("value"))


def refund_origins(platform: DataFrame) -> DataFrame:
    """Each ledger refund with the payment it most likely reverses: the latest one before it under its transaction_id,
    else the latest of its customer. exceeds_payment says whether more was refunded than paid."""
    keys = F.array(F.struct(F.lit("1 reference").alias("basis"), F.col("transaction_id").alias("name")),
                   F.struct(F.lit("2 customer").alias("basis"), F.col("customer_id").alias("name")))
    by_key = platform.withColumn("key", F.explode(keys)).where("key.name is not null")
    row = F.struct("file_id", "line_no")
    value = F.struct(F.col("transaction_date").alias("at"), "file_id", "line_no", "transaction_id", "gross_amount")
    found = latest_before(by_key.where(is_refund()).select("key", F.col("transaction_date").alias("at"), row.alias("id")),
                          by_key.where(is_payment()).select("key", value.alias("value")))
    origins = found.where("value is not null").groupBy("id").agg(F.min(F.struct("key.basis", "value")).alias("origin"))
    origins = origins.select("id.file_id", "id.line_no", F.substring("origin.basis", 3, 9).alias("basis"), "origin.value")
    refunds = platform.where(is_refund()).select("file_id", "line_no", "transaction_id", "customer_id", F.col("transaction_date").alias("refund_date"),
                                                 F.col("gross_amount").alias("refund_gross"))
    return refunds.join(origins, ["file_id", "line_no"], "left").select(
        *refunds.columns, "basis", F.col("value.file_id").alias("payment_file_id"), F.col("value.line_no").alias("payment_line_no"),
        F.col("value.transaction_id").alias("payment_transaction_id"), F.col("value.at").alias("payment_date"),
        F.col("value.gross_amount").alias("payment_gross"), (F.abs("refund_gross") > F.col("value.gross_amount")).alias("exceeds_payment"))


# payments paid out net of fees -------------------------------------------------------

def net_settlements(unmatched_bank: DataFrame, unmatched_platform: DataFrame, band: Decimal = Decimal("0.05"), max_days: int = 30) -> DataFrame:
    """Unidentified bank payments whose gross is within `band` of the net amount of a ledger payment booked up to
    max_days before: how many such payments there are, and the nearest one.

    Rows of one amount and day are alike, so amounts and days are compared instead of rows. They meet in bins as wide
    as the band and the days, in which the ledger side stands in up to four and the bank side in one.
    """
    if band < 0 or max_days < 0:
        raise ValueError("band and max_days must not be negative")
    width, length = max(2 * Decimal(band), Decimal("0.01")), max_days + 1

    def bins(low: Column, high: Column) -> Column:
        return F.sequence(F.floor(low).cast("long"), F.floor(high).cast("long"))

    ledger = unmatched_platform.where(is_payment()).groupBy(F.col("net_amount").alias("net"), _day_number("transaction_date").alias("booked")).agg(
        F.count("*").alias("n"), F.min(F.struct("file_id", "line_no", "transaction_id")).alias("row"))
    ledger = ledger.withColumn("amount_bin", F.explode(bins((F.col("net") - F.lit(band)) / F.lit(width), (F.col("net") + F.lit(band)) / F.lit(width))))
    ledger = ledger.withColumn("day_bin", F.explode(bins(F.col("booked") / length, (F.col("booked") + max_days) / length)))
    bank = unmatched_bank.where(is_payment()).select("file_id", "line_no", "settlement_id", "gross_amount", _day_number("settlement_date").alias("day"))
    groups = bank.select("gross_amount", "day").distinct().withColumns({
        "amount_bin": F.floor(F.col("gross_amount") / F.lit(width)).cast("long"), "day_bin": F.floor(F.col("day") / length).cast("long")})
    difference, days = F.col("gross_amount") - F.col("net"), F.col("day") - F.col("booked")
    near = groups.join(ledger, ["amount_bin", "day_bin"]).where((F.abs(difference) <= F.lit(band)) & days.between(0, max_days))
    best = near.groupBy("gross_amount", "day").agg(F.sum("n").alias("candidates"), F.min(F.struct(
        F.abs(difference).alias("apart"), days.alias("days"), "row", "net", difference.alias("difference"))).alias("best"))
    return bank.join(best, ["gross_amount", "day"]).select(
        F.col("file_id").alias("bank_file_id"), F.col("line_no").alias("bank_line_no"), "settlement_id", "gross_amount", "candidates",
        F.col("best.row.file_id").alias("ledger_file_id"), F.col("best.row.line_no").alias("ledger_line_no"), "best.row.transaction_id",
        F.col("best.net").alias("net_amount"), F.col("best.difference").cast(MONEY).alias("difference"), F.col("best.days").cast("int").alias("days"))
