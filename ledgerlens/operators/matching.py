"""Matching ledger rows to bank settlements on transaction_id.

Only bank payments settle a ledger row. Each transaction_id's primary
settlement is its earliest payment (then smallest settlement_id, then file and
line); every ledger row, of any type, is compared with that one row.

First-row-per-key is written as row_number() == 1 so Spark keeps only the top
row per key on the map side before the shuffle; a placeholder reference that
holds a large share of all bank rows is reduced before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.functions.dates import month_key
from ledgerlens.operators.skew import split_join
from ledgerlens.schemas import (
    AMOUNT_MISMATCH, MATCHED, PAIR_STATUSES, TIMING_GAP, TOTAL, UNMATCHED_PLATFORM,
)

PRIMARY_COLUMNS = (
    "transaction_id", "settlement_id", "batch_id", "settlement_date", "gross_amount",
    "processor_fee", "file_id", "line_no",
)
UNMATCHED_BANK_COLUMNS = (
    "file_id", "line_no", "settlement_id", "batch_id", "transaction_id", "settlement_date",
    "type", "gross_amount", "processor_fee", "net_amount", "settlement_month",
)
PAIR_COLUMNS = (
    "file_id", "line_no", "transaction_id", "platform_date", "settlement_date",
    "platform_gross", "bank_gross", "settlement_id", "status",
)


def is_payment(type_col: str = "type") -> Column:
    return F.coalesce(F.lower(F.col(type_col)) == "payment", F.lit(False))


def is_refund(type_col: str = "type") -> Column:
    return F.coalesce(F.lower(F.col(type_col)) == "refund", F.lit(False))


def settlement_order() -> list[Column]:
    """Earliest settlement first, then smallest settlement_id, then file and line."""
    return [F.col("settlement_date").asc_nulls_first(), F.col("settlement_id").asc_nulls_first(),
            F.col("file_id").asc(), F.col("line_no").asc()]


def primary_settlements(bank: DataFrame) -> DataFrame:
    """One bank payment per transaction_id: the first in settlement order."""
    w = Window.partitionBy("transaction_id").orderBy(*settlement_order())
    return (bank.filter(is_payment())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .select(*PRIMARY_COLUMNS))


def bank_ids(bank: DataFrame) -> DataFrame:
    """One row per transaction_id of the bank: its primary settlement, or with pays = false
    one of its other rows if it has no payment."""
    w = Window.partitionBy("transaction_id").orderBy(is_payment().desc(), *settlement_order())
    return (bank.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*PRIMARY_COLUMNS, is_payment().alias("pays")))


def pair_rows(platform: DataFrame, by_id: DataFrame, cfg: ReconConfig,
              hot: DataFrame | None = None) -> DataFrame:
    """Every platform row with its primary settlement (bank_* columns), a status, and whether any
    bank row carries its id (in_bank). by_id are the rows of bank_ids.

    This wide form feeds match_pairs, the unmatched list, the cutoff, rounding
    and mismatch detectors, so the ledger is joined to the settlements once.
    With hot given (ledger ids holding a large share of rows, see
    skew.hot_keys), those ids meet their settlement by broadcast; without it
    this is a plain join and adaptive execution splits skewed partitions.
    """
    settled_as = {
        "settlement_id": "bank_settlement_id", "batch_id": "bank_batch_id", "settlement_date": "bank_settled_at",
        "gross_amount": "bank_gross", "processor_fee": "bank_fee", "file_id": "bank_file_id", "line_no": "bank_line_no"}
    b = by_id.select("transaction_id", F.lit(True).alias("in_bank"),
                     *[F.when(F.col("pays"), F.col(c)).alias(name) for c, name in settled_as.items()])
    ledger = platform.withColumnRenamed("status", "ledger_status")
    j = (split_join(ledger, b, "transaction_id", "left", hot) if hot is not None
         else ledger.join(b, "transaction_id", "left"))
    return with_status(j.withColumn("in_bank", F.coalesce("in_bank", F.lit(False))), cfg)


def with_status(rows: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Ledger rows that have their primary settlement (bank_* columns) with the days, month and status of the pair."""
    settled = F.col("bank_file_id").isNotNull()
    status = (F.when(~settled, F.lit(UNMATCHED_PLATFORM))
              .when(F.col("transaction_month") != month_key("bank_settled_at"), F.lit(TIMING_GAP))
              .when(F.abs(F.col("bank_gross") - F.col("gross_amount")) > F.lit(cfg.amount_tolerance),
                    F.lit(AMOUNT_MISMATCH))
              .otherwise(F.lit(MATCHED)))
    return rows.select(
        "*",
        F.to_date("transaction_date").alias("platform_date"),
        F.to_date("bank_settled_at").alias("settlement_date"),
        month_key("bank_settled_at").alias("bank_month"),
        status.alias("status"),
    )


def match_pairs(pairs: DataFrame) -> DataFrame:
    """One row per platform row: its dates, both grosses, the settlement and status."""
    return pairs.select(
        "file_id", "line_no", "transaction_id", "platform_date", "settlement_date",
        F.col("gross_amount").alias("platform_gross"), "bank_gross",
        F.col("bank_settlement_id").alias("settlement_id"), "status")


def matched_transactions(pairs: DataFrame) -> DataFrame:
    return match_pairs(pairs).filter(F.col("status") == MATCHED).drop("status")


def unmatched_platform(pairs: DataFrame) -> DataFrame:
    """Full platform rows whose transaction_id has no bank payment at all."""
    return pairs.filter(F.col("bank_file_id").isNull()).select(
        "file_id", "line_no", "transaction_id", "customer_id", "type",
        F.col("ledger_status").alias("status"),
        "transaction_date", "gross_amount", "processor_fee", "net_amount",
        "expected_settlement_date", "transaction_month")


def unmatched_bank(bank: DataFrame, platform: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Bank rows of any type whose transaction_id the ledger does not hold.

    Hot bank references are checked against the ledger by broadcast.
    """
    ids = platform.select("transaction_id").distinct()
    return split_join(bank, ids, "transaction_id", "left_anti", hot).select(*UNMATCHED_BANK_COLUMNS)


def pending_in_period(pairs: DataFrame, period: str) -> DataFrame:
    """Platform rows of the period whose id is on no bank row of any type."""
    return pairs.filter((F.col("transaction_month") == period) & ~F.col("in_bank")).select(
        "file_id", "line_no", "transaction_id", "transaction_date", "gross_amount")


def one_row(df: DataFrame) -> DataFrame:
    """Tag a one-row aggregate so several can be joined side by side."""
    return df.withColumn("_one", F.lit(1))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Join one-row aggregates on a constant key (each side has exactly one row)."""
    out = one_row(frames[0])
    for f in frames[1:]:
        out = out.join(F.broadcast(one_row(f)), "_one", "inner")
    return out.drop("_one")


def match_counts(pairs: DataFrame, bank: DataFrame, platform: DataFrame) -> DataFrame:
    counts = pairs.agg(
        F.count_if(F.col("status") == MATCHED).alias("matched_count"),
        F.count_if(F.col("bank_file_id").isNull()).alias("unmatched_platform_count"))
    ub = unmatched_bank(bank, platform).agg(F.count(F.lit(1)).alias("unmatched_bank_count"))
    return side_by_side(counts, ub).select(
        F.col("matched_count").cast("bigint"), F.col("unmatched_platform_count").cast("bigint"),
        F.col("unmatched_bank_count").cast("bigint"))


def status_totals(pairs: DataFrame) -> DataFrame:
    """Pairs and gross totals per status, all four statuses present."""
    spark = pairs.sparkSession
    statuses = spark.createDataFrame([(s,) for s in PAIR_STATUSES], "status string")
    agg = pairs.groupBy("status").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("gross_amount").alias("platform_gross"),
        F.sum("bank_gross").alias("bank_gross"))
    return statuses.join(F.broadcast(agg), "status", "left").select(
        "status",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("platform_gross", F.lit(0)).cast(TOTAL).alias("platform_gross"),
        F.coalesce("bank_gross", F.lit(0)).cast(TOTAL).alias("bank_gross"))
