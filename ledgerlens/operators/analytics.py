"""Analytics over pairs, cleaned tables and findings: exposure by customer and
batch, monthly control totals, lag profiles, the open-items roll-forward and
approximate profiles for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.severity import severity_label, severity_rank
from ledgerlens.functions.text import strip_ws
from ledgerlens.operators.matching import is_payment
from ledgerlens.schemas import (
    AMOUNT_MISMATCH, BANK, MATCHED, PLATFORM, TIMING_GAP, TOTAL, UNMATCHED_PLATFORM,
)


def customer_exposure(pairs: DataFrame) -> DataFrame:
    """Per customer: pairs by status and the money unsettled or mismatched.

    A customer holding a large share of rows is fine: the aggregate combines
    on the map side, so each task sends one partial row per customer.
    """
    s = F.col("status")
    return pairs.groupBy(strip_ws("customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(s == MATCHED).alias("matched"),
        F.count_if(s == TIMING_GAP).alias("timing_gap"),
        F.count_if(s == AMOUNT_MISMATCH).alias("amount_mismatch"),
        F.count_if(s == UNMATCHED_PLATFORM).alias("unmatched"),
        F.coalesce(F.sum(F.when(s == UNMATCHED_PLATFORM, F.col("gross_amount"))), F.lit(0))
        .cast(TOTAL).alias("unmatched_gross"),
        F.coalesce(F.sum(F.when(s == AMOUNT_MISMATCH, F.col("bank_gross") - F.col("gross_amount"))),
                   F.lit(0)).cast(TOTAL).alias("mismatch_delta"),
    ).select("customer_id", *[F.col(c).cast("bigint") for c in
                              ("pairs", "matched", "timing_gap", "amount_mismatch", "unmatched")],
             "unmatched_gross", "mismatch_delta")


def monthly_control_totals(platform: DataFrame, bank: DataFrame) -> DataFrame:
    """Rows and gross per side and UTC month."""
    p = platform.groupBy(F.col("transaction_month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("gross_amount").alias("gross_total"))
    b = bank.groupBy(F.col("settlement_month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("gross_amount").alias("gross_total"))
    return (p.withColumn("side", F.lit(PLATFORM)).unionByName(b.withColumn("side", F.lit(BANK)))
            .select("side", "month", F.col("row_count").cast("bigint"),
                    F.coalesce("gross_total", F.lit(0)).cast(TOTAL).alias("gross_total")))


def batch_exposure(findings: DataFrame) -> DataFrame:
    """Per affected batch: findings, absolute money, worst severity and types."""
    return findings.groupBy("affected_batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("findings"),
        F.coalesce(F.sum(F.abs("delta")), F.lit(0)).cast(TOTAL).alias("abs_delta"),
        severity_label(F.max(severity_rank("severity"))).alias("worst_severity"),
        F.array_sort(F.collect_set("discrepancy_type")).alias("types"))


def settlement_lag_profile(pairs: DataFrame) -> DataFrame:
    """Pairs per (platform month, status, whole-day lag floored at 0)."""
    lag = F.greatest(F.lit(0), F.datediff("settlement_date", "platform_date")).cast("int")
    return (pairs.filter(F.col("settlement_date").isNotNull())
            .groupBy(F.date_format("platform_date", "yyyy-MM").alias("month"), "status",
                     lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("pairs")))


def open_items_rollforward(pairs: DataFrame) -> DataFrame:
    """Month by month: open items carried in, booked, settled and carried out.

    A row opens in its transaction month unless its primary settlement falls
    in that month or earlier, and closes in its settlement month. Per-month
    deltas are aggregated first; the running sums then run over one row per
    month, a table bounded by the calendar span.
    """
    tm, sm = F.col("transaction_month"), F.col("bank_month")
    opens_later = sm.isNull() | (sm > tm)
    opened = pairs.groupBy(tm.alias("month")).agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(opens_later).alias("_in"),
        F.sum(F.when(opens_later, F.col("gross_amount"))).alias("_in_gross"))
    closed = (pairs.filter(sm.isNotNull() & (sm > tm)).groupBy(sm.alias("month"))
              .agg(F.count(F.lit(1)).alias("_out"), F.sum("gross_amount").alias("_out_gross")))
    bounds = pairs.agg(F.min(tm).alias("_lo"), F.greatest(F.max(tm), F.max(sm)).alias("_hi"))
    spine = bounds.filter(F.col("_lo").isNotNull()).select(F.explode(F.sequence(
        F.to_date(F.concat("_lo", F.lit("-01"))), F.to_date(F.concat("_hi", F.lit("-01"))),
        F.expr("INTERVAL 1 MONTH"))).alias("_d")).select(F.date_format("_d", "yyyy-MM").alias("month"))
    j = spine.join(opened, "month", "left").join(closed, "month", "left")
    zero = F.lit(0)
    net = F.coalesce("_in", zero) - F.coalesce("_out", zero)
    net_gross = F.coalesce("_in_gross", zero) - F.coalesce("_out_gross", zero)
    # one row per month: the running window is bounded by the calendar span
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    j = j.select("month", F.coalesce("opened", zero).alias("opened"),
                 F.sum(net).over(upto).alias("carried_out"),
                 F.sum(net_gross).over(upto).alias("open_gross"))
    prev = Window.orderBy("month")
    j = j.withColumn("carried_in", F.coalesce(F.lag("carried_out").over(prev), zero))
    return j.select(
        "month", F.col("carried_in").cast("bigint"), F.col("opened").cast("bigint"),
        (F.col("carried_in") + F.col("opened") - F.col("carried_out")).cast("bigint").alias("closed"),
        F.col("carried_out").cast("bigint"), F.col("open_gross").cast(TOTAL))


def approx_distinct_bank_ids(bank: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Payment rows (exact), distinct ids (HyperLogLog++ estimate) and the surplus."""
    pay = bank.filter(is_payment())
    return pay.agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_rows"),
        F.approx_count_distinct("transaction_id", rsd).cast("double").alias("distinct_ids_estimate"),
    ).withColumn("surplus_estimate", F.col("payment_rows") - F.col("distinct_ids_estimate"))


def approx_lag_quantiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of settlement lag in hours per ledger month."""
    hours = ((F.unix_micros("bank_settled_at") - F.unix_micros("transaction_date"))
             .cast("double") / 3.6e9)
    q = (pairs.filter(F.col("bank_file_id").isNotNull())
         .groupBy(F.col("transaction_month").alias("month"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"),
              F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return q.select("month", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_bank_ids(bank: DataFrame, min_share: float = 0.01) -> DataFrame:
    """transaction_ids holding at least min_share of all bank rows.

    Counts combine on the map side; at most 1 / min_share ids can qualify, so
    the result is small by construction.
    """
    counts = bank.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
    total = bank.agg(F.count(F.lit(1)).alias("_total"))
    # total is one row, so it is shipped to every task holding counts
    j = counts.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one", "inner")
    return (j.filter(F.col("_n") >= F.col("_total") * F.lit(min_share))
            .select("transaction_id", F.col("_n").cast("double").alias("estimated_rows"),
                    (F.col("_n") / F.col("_total")).cast("double").alias("share")))
