"""The seven discrepancy detectors.

Each returns one row per finding with the finding's amounts, dates and ids. They
read the cleaned tables and the wide pair table of matching.pair_rows, so the
ledger-to-settlement join is done once for the cutoff, rounding and mismatch
detectors.

Skew: bank rows under a placeholder reference such as 'NOREF' can be a large
share of the table. Detectors that need every such row (timing gaps,
duplicates, orphans) join them to a one-row-per-key side with
skew.split_join: hot references meet that side by broadcast, and only the
other rows are shuffled, so no task holds a whole chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ReconConfig
from ledgerlens.functions.dates import month_key
from ledgerlens.functions.severity import rounding_provisional_severity
from ledgerlens.operators.matching import is_payment, is_refund, primary_settlements, with_status
from ledgerlens.operators.skew import split_join, with_key_facts
from ledgerlens.schemas import AGGREGATE_ID, AMOUNT_COLUMNS, BANK, CRITICAL, HIGH, MEDIUM, MONEY, PLATFORM, TOTAL

DETECTOR_COLUMNS = (
    "transaction_id", "platform_amount", "bank_amount", "delta", "platform_date", "bank_date",
    "affected_batch", "severity",
)


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def matched_rows(platform: DataFrame, bank: DataFrame, cfg: ReconConfig, hot: DataFrame | None) -> DataFrame:
    """Every ledger row with its primary settlement, and every bank row that a detector may report.

    Both sides meet in one shuffle by transaction_id, and each row learns from the others of its id what it needs: the
    primary settlement (bank_* columns), whether the bank has the id or a refund of it, and the first ledger row, whose
    date and gross bank rows take over. Bank rows that settle the first ledger row's month once are left out, as no
    detector reports them. hot are the ids that hold a large share of the rows (see skew.hot_keys).
    """
    ledger = platform.withColumnRenamed("status", "ledger_status").select(
        F.lit(PLATFORM).alias("side"), "file_id", "line_no", "transaction_id", "type", *AMOUNT_COLUMNS,
        "customer_id", "ledger_status", "transaction_date", "expected_settlement_date")
    settlements = bank.select(
        F.lit(BANK).alias("side"), "file_id", "line_no", "transaction_id", "type", *AMOUNT_COLUMNS,
        "settlement_id", "batch_id", F.col("settlement_date").alias("settled_at"))
    of_ledger, of_bank = F.col("side") == PLATFORM, F.col("side") == BANK
    # the least struct is the first row in the order of its fields, nulls first
    facts = {
        "_first": F.min(F.when(of_ledger, F.struct("transaction_date", "gross_amount", "file_id", "line_no"))),
        "_primary": F.min(F.when(of_bank & is_payment(), F.struct(
            "settled_at", "settlement_id", "file_id", "line_no", "batch_id", "gross_amount", "processor_fee"))),
        "in_bank": F.bool_or(of_bank),
        "has_refund": F.bool_or(of_bank & is_refund()),
    }
    rows = with_key_facts(ledger.unionByName(settlements, allowMissingColumns=True), "transaction_id", facts, hot)
    primary = {"settlement_id": "settlement_id", "batch_id": "batch_id", "settled_at": "settled_at", "gross": "gross_amount",
               "fee": "processor_fee", "file_id": "file_id", "line_no": "line_no"}
    rows = rows.withColumns({
        **{f"bank_{name}": F.col("_primary")[field] for name, field in primary.items()},
        "transaction_date": F.coalesce("transaction_date", F.col("_first.transaction_date")),
        "platform_gross": F.when(of_bank, F.col("_first.gross_amount")),
        "has_platform": F.col("_first").isNotNull(),
        "settlement_month": month_key("settled_at"),
    }).withColumn("transaction_month", month_key("transaction_date")).drop("_first", "_primary")
    return with_status(rows.where(of_ledger | ~F.col("has_platform") | _in_other_month() | _surplus()), cfg)


def bank_facts(matched: DataFrame) -> DataFrame:
    """The bank rows of matched_rows: timing gaps, duplicates, orphan refunds and unmatched settlements are filters of them."""
    return matched.where(F.col("side") == BANK).select(
        "file_id", "line_no", "settlement_id", "batch_id", "transaction_id", F.col("settled_at").alias("settlement_date"), "type",
        *AMOUNT_COLUMNS, "settlement_month", "transaction_date", "transaction_month", "platform_gross", "bank_settlement_id",
        "bank_settled_at", "bank_gross", "bank_file_id", "bank_line_no", "has_platform", "has_refund")


def _in_other_month() -> Column:
    """A bank row of a known transaction settled in another month than its first ledger row."""
    return F.col("has_platform") & (F.col("settlement_month") != F.col("transaction_month"))


def _surplus() -> Column:
    """A bank payment that isn't its transaction's primary settlement."""
    return is_payment() & ((F.col("file_id") != F.col("bank_file_id")) | (F.col("line_no") != F.col("bank_line_no")))


def timing_gaps_from_facts(rows: DataFrame, cfg: ReconConfig) -> DataFrame:
    """timing_gaps_settled over bank_facts rows."""
    return _timing_columns(rows.filter(_in_other_month()), cfg)


def duplicates_from_facts(rows: DataFrame) -> DataFrame:
    """duplicate_settlements over bank_facts rows."""
    return _duplicate_columns(rows.filter(_surplus()).withColumnsRenamed({
        "bank_settlement_id": "original_settlement_id", "bank_settled_at": "original_settled_at", "bank_gross": "original_gross"}))


def unmatched_from_facts(rows: DataFrame) -> DataFrame:
    """Bank rows whose id no ledger row carries (unmatched_bank), with has_refund."""
    return rows.filter(~F.col("has_platform"))


def unmatched_settlements_from_facts(unmatched: DataFrame) -> DataFrame:
    """Unknown non-refund rows of ids without a bank refund; with no ledger row
    on the id, any refund of it is an orphan refund."""
    return _bank_finding(unmatched.filter(~is_refund() & ~F.col("has_refund")), HIGH)


def first_platform_rows(platform: DataFrame) -> DataFrame:
    """Each transaction_id's first ledger row: earliest transaction_date, then
    smallest gross, then file and line."""
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("transaction_date").asc_nulls_first(), F.col("gross_amount").asc_nulls_first(),
        "file_id", "line_no")
    return (platform.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("transaction_id", "transaction_date", "transaction_month",
                    F.col("gross_amount").alias("platform_gross")))


def timing_gaps_settled(platform: DataFrame, bank: DataFrame, cfg: ReconConfig,
                        hot: DataFrame | None = None) -> DataFrame:
    """Every bank row settling a known transaction in another month than its first ledger row.

    hot optionally gives the bank's hot transaction_ids (see skew.hot_keys).
    """
    first = first_platform_rows(platform)
    j = split_join(bank, first, "transaction_id", "inner", hot).filter(
        F.col("settlement_month") != F.col("transaction_month"))
    return _timing_columns(j, cfg)


def _timing_columns(j: DataFrame, cfg: ReconConfig) -> DataFrame:
    late = F.col("settlement_date") >= F.col("transaction_date") + F.expr(
        f"INTERVAL {int(cfg.timing_critical_hours)} HOURS")
    return j.select(
        "transaction_id",
        _money(F.col("platform_gross")).alias("platform_amount"),
        _money(F.col("gross_amount")).alias("bank_amount"),
        _money(F.col("gross_amount") - F.col("platform_gross")).alias("delta"),
        F.to_date("transaction_date").alias("platform_date"),
        F.to_date("settlement_date").alias("bank_date"),
        F.col("batch_id").alias("affected_batch"),
        F.when(late, F.lit(CRITICAL)).otherwise(F.lit(HIGH)).alias("severity"),
        "settlement_id", "settlement_date", "file_id", "line_no")


def cutoff_candidates(pairs: DataFrame) -> DataFrame:
    """Ledger rows without a bank payment, booked on a month's last calendar day
    and expected to settle in another month."""
    d = F.to_date("transaction_date")
    return pairs.filter(
        F.col("bank_file_id").isNull() & (d == F.last_day(d))
        & (F.date_format("expected_settlement_date", "yyyy-MM") != F.col("transaction_month")))


def timing_gaps_cutoff(pairs: DataFrame, cfg: ReconConfig) -> DataFrame:
    """The cutoff_limit month-end candidates with the largest signed gross (all if None)."""
    c = cutoff_candidates(pairs).orderBy(
        F.col("gross_amount").desc(), F.col("transaction_id").asc(), "file_id", "line_no")
    if cfg.cutoff_limit is not None:
        c = c.limit(int(cfg.cutoff_limit))
    return c.select(
        "transaction_id",
        _money(F.col("gross_amount")).alias("platform_amount"),
        F.lit(None).cast(MONEY).alias("bank_amount"),
        _money(-F.col("gross_amount")).alias("delta"),
        F.to_date("transaction_date").alias("platform_date"),
        F.to_date("expected_settlement_date").alias("bank_date"),
        F.lit(None).cast("string").alias("affected_batch"),
        F.lit(HIGH).alias("severity"),
        "file_id", "line_no")


def rounding_contributors(pairs: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Platform rows whose fee differs from the primary settlement's by a rounding cent."""
    fee_delta = F.col("bank_fee") - F.col("processor_fee")
    product = F.col("gross_amount") * F.lit(cfg.fee_rate)
    rounded = F.bround(product, 2)
    truncated = F.floor(product, 2)
    small = (F.abs(fee_delta) > 0) & (F.abs(fee_delta) <= F.lit(cfg.fee_tolerance))
    rate_pattern = ((F.col("processor_fee") == rounded) & (F.col("bank_fee") == truncated)
                    & (F.abs(rounded - truncated) >= F.lit(cfg.rounding_min_total)))
    return (pairs.filter(F.col("bank_file_id").isNotNull() & (small | rate_pattern))
            .select("file_id", "line_no", "transaction_id", "gross_amount",
                    F.col("processor_fee").alias("platform_fee"),
                    F.col("bank_fee"),
                    _money(fee_delta).alias("fee_delta")))


def rounding_difference(contributors: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Zero or one aggregate finding summing the contributors' fee deltas.

    The id list holds the first contributor_cap ids in binary order; it is cut
    by a top-k before it is gathered, so no task collects every contributor.
    """
    totals = contributors.agg(
        F.sum("fee_delta").cast(TOTAL).alias("delta"),
        F.count(F.lit(1)).alias("contributing_count")).withColumn("_one", F.lit(1))
    ids = (contributors.select("transaction_id")
           .orderBy(F.col("transaction_id").asc())
           .limit(int(cfg.contributor_cap))
           .agg(F.sort_array(F.collect_list("transaction_id")).alias("contributing_transactions"))
           .withColumn("_one", F.lit(1)))
    out = totals.join(F.broadcast(ids), "_one", "inner").filter(
        (F.col("contributing_count") >= 1) & (F.abs(F.col("delta")) >= F.lit(cfg.rounding_min_total)))
    return out.select(
        F.lit(AGGREGATE_ID).alias("transaction_id"),
        "delta",
        F.col("contributing_count").cast("bigint"),
        F.coalesce("contributing_transactions", F.array().cast("array<string>"))
        .alias("contributing_transactions"),
        rounding_provisional_severity(F.abs(F.col("delta")), cfg).alias("severity"))


def duplicate_settlements(bank: DataFrame, primary: DataFrame | None = None,
                          hot: DataFrame | None = None) -> DataFrame:
    """Every bank payment after the first of its transaction_id.

    Payments are joined to their primary settlement instead of being ranked in
    one window, and hot references join it by broadcast, so a long chain under
    one reference is spread over all tasks.
    """
    if primary is None:
        primary = primary_settlements(bank)
    o = primary.select(
        "transaction_id",
        F.col("settlement_id").alias("original_settlement_id"),
        F.col("settlement_date").alias("original_settled_at"),
        F.col("gross_amount").alias("original_gross"),
        F.col("file_id").alias("original_file_id"),
        F.col("line_no").alias("original_line_no"))
    j = (split_join(bank.filter(is_payment()), o, "transaction_id", "inner", hot)
         .filter((F.col("file_id") != F.col("original_file_id"))
                 | (F.col("line_no") != F.col("original_line_no"))))
    return _duplicate_columns(j)


def _duplicate_columns(j: DataFrame) -> DataFrame:
    return j.select(
        "transaction_id",
        _money(F.col("original_gross")).alias("platform_amount"),
        _money(F.col("gross_amount")).alias("bank_amount"),
        _money(F.col("gross_amount")).alias("delta"),
        F.to_date("original_settled_at").alias("platform_date"),
        F.to_date("settlement_date").alias("bank_date"),
        F.col("batch_id").alias("affected_batch"),
        F.lit(HIGH).alias("severity"),
        "original_settlement_id",
        F.col("settlement_id").alias("duplicate_settlement_id"),
        "settlement_date", "file_id", "line_no")


def _bank_finding(df: DataFrame, severity: str) -> DataFrame:
    return df.select(
        "transaction_id",
        F.lit(None).cast(MONEY).alias("platform_amount"),
        _money(F.col("gross_amount")).alias("bank_amount"),
        _money(F.col("gross_amount")).alias("delta"),
        F.lit(None).cast("date").alias("platform_date"),
        F.to_date("settlement_date").alias("bank_date"),
        F.col("batch_id").alias("affected_batch"),
        F.lit(severity).alias("severity"),
        "settlement_id", "settlement_date", "file_id", "line_no")


def orphan_refunds(unmatched: DataFrame) -> DataFrame:
    """Bank refunds whose transaction_id no ledger row carries.

    Takes unmatched_bank's rows, so the ledger is consulted once for both the
    orphan and the unmatched-settlement detector.
    """
    return _bank_finding(unmatched.filter(is_refund()), CRITICAL)


def unmatched_settlements(unmatched: DataFrame, orphans: DataFrame) -> DataFrame:
    """Unknown bank rows that are not refunds and share no id with an orphan refund."""
    # one row per orphan id before the shuffle: a hot reference does not pile up
    rows = (unmatched.filter(~is_refund())
            .join(orphans.select("transaction_id").distinct(), "transaction_id", "left_anti"))
    return _bank_finding(rows, HIGH)


def amount_mismatches(pairs: DataFrame, contributors: DataFrame, rounding: DataFrame,
                      cfg: ReconConfig) -> DataFrame:
    """Ledger rows whose primary settlement's gross differs, in any month.

    With suppress_rounding, ids among the rounding contributors drop out, but
    only when the rounding finding is emitted; its zero-or-one row gates them.
    """
    m = pairs.filter(F.col("bank_file_id").isNotNull()
                     & (F.abs(F.col("bank_gross") - F.col("gross_amount")) > F.lit(cfg.amount_tolerance)))
    if cfg.suppress_rounding:
        gate = rounding.select(F.lit(1).alias("_one"))
        hidden = (contributors.select("transaction_id").distinct().withColumn("_one", F.lit(1))
                  .join(F.broadcast(gate), "_one", "left_semi").drop("_one"))
        m = m.join(hidden, "transaction_id", "left_anti")
    return m.select(
        "transaction_id",
        _money(F.col("gross_amount")).alias("platform_amount"),
        _money(F.col("bank_gross")).alias("bank_amount"),
        _money(F.col("bank_gross") - F.col("gross_amount")).alias("delta"),
        F.to_date("transaction_date").alias("platform_date"),
        F.to_date("bank_settled_at").alias("bank_date"),
        F.col("bank_batch_id").alias("affected_batch"),
        F.lit(MEDIUM).alias("severity"),
        F.col("bank_settlement_id").alias("settlement_id"),
        F.col("bank_settled_at").alias("settlement_date"),
        "file_id", "line_no")
