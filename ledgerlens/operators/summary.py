"""Run summary: control totals, unmatched counts, breakdowns and headline figures.

Every figure is a global or tiny grouped aggregate (partial aggregation on the
map side), and one-row aggregates are joined on a constant key, so nothing
ledger-sized reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.severity import severity_label, severity_rank
from ledgerlens.operators.matching import MATCHED, side_by_side
from ledgerlens.schemas import ROUNDING_DIFFERENCE, SEVERITIES, TIMING_GAP, TOTAL


def control_totals(platform: DataFrame, bank: DataFrame) -> DataFrame:
    """Row counts and gross totals of both sides; sums of no rows are 0."""
    p = platform.agg(F.count(F.lit(1)).alias("platform_transaction_count"),
                     F.coalesce(F.sum("gross_amount"), F.lit(0)).cast(TOTAL).alias("platform_gross_total"))
    b = bank.agg(F.count(F.lit(1)).alias("bank_settlement_count"),
                 F.coalesce(F.sum("gross_amount"), F.lit(0)).cast(TOTAL).alias("bank_gross_total"))
    return side_by_side(p, b).select(
        F.col("platform_transaction_count").cast("bigint"), "platform_gross_total",
        F.col("bank_settlement_count").cast("bigint"), "bank_gross_total",
        (F.col("bank_gross_total") - F.col("platform_gross_total")).cast(TOTAL).alias("net_variance"))


def unmatched_counts(pairs: DataFrame, duplicates: DataFrame, final: DataFrame, orphans: DataFrame) -> DataFrame:
    """Unsettled ledger rows (and those with a timing finding), and orphan refunds
    plus surplus bank payments."""
    unsettled = pairs.filter(~F.col("in_bank")).select("transaction_id")
    timing_ids = (final.filter(F.col("discrepancy_type") == TIMING_GAP)
                  .select("transaction_id").distinct())
    u = unsettled.agg(F.count(F.lit(1)).alias("unmatched_platform_count"))
    ut = (unsettled.join(timing_ids, "transaction_id", "left_semi")
          .agg(F.count(F.lit(1)).alias("unmatched_timing_count")))
    surplus = duplicates.agg(F.count(F.lit(1)).alias("surplus"))
    o = orphans.agg(F.count(F.lit(1)).alias("orphans"))
    return side_by_side(u, ut, surplus, o).select(
        F.col("unmatched_platform_count").cast("bigint"),
        F.col("unmatched_timing_count").cast("bigint"),
        (F.col("orphans") + F.col("surplus")).cast("bigint").alias("unmatched_bank_count"))


def type_breakdown(final: DataFrame) -> DataFrame:
    return final.groupBy("discrepancy_type").agg(F.count(F.lit(1)).cast("bigint").alias("findings"))


def severity_breakdown(final: DataFrame) -> DataFrame:
    """Four rows, LOW to CRITICAL, zero-filled."""
    counts = final.agg(*[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES])
    return counts.unpivot([], list(SEVERITIES), "severity", "findings").select(
        "severity", F.col("findings").cast("bigint"))


def _breakdown_maps(final: DataFrame) -> DataFrame:
    types = type_breakdown(final).agg(
        F.map_from_entries(F.collect_list(F.struct("discrepancy_type", "findings")))
        .alias("discrepancy_breakdown"))
    sev = final.agg(
        F.count(F.lit(1)).alias("discrepancy_count"),
        *[F.count_if(F.col("severity") == s).alias(f"_s{i}") for i, s in enumerate(SEVERITIES)])
    sev = sev.select(
        F.col("discrepancy_count").cast("bigint"),
        F.map_from_arrays(F.array(*[F.lit(s) for s in SEVERITIES]),
                          F.array(*[F.col(f"_s{i}").cast("bigint") for i in range(len(SEVERITIES))]))
        .alias("severity_breakdown"))
    both = side_by_side(types, sev)
    return both.withColumn("discrepancy_breakdown", F.coalesce(
        "discrepancy_breakdown", F.create_map().cast("map<string,bigint>")))


def reconciliation_rate(matched: str, total: str) -> F.Column:
    """100 x matched / total, half-even to one decimal; 0.0 for an empty ledger."""
    rate = F.bround(F.col(matched).cast("decimal(38,6)") * 100 / F.col(total), 1)
    return F.when(F.col(total) > 0, rate.cast("double")).otherwise(F.lit(0.0))


def summary(period: str, platform: DataFrame, bank: DataFrame, pairs: DataFrame,
            duplicates: DataFrame, final: DataFrame, orphans: DataFrame) -> DataFrame:
    """The one-row run summary. No figure is forced or capped."""
    pair_counts = pairs.agg(
        F.count_if(F.col("status") == MATCHED).alias("matched_count"),
        F.count_if(F.col("bank_file_id").isNull()).alias("_no_payment"),
        F.count_if((F.col("transaction_month") == period) & ~F.col("in_bank")).alias("pending_count"))
    row = side_by_side(control_totals(platform, bank), pair_counts,
                       unmatched_counts(pairs, duplicates, final, orphans), _breakdown_maps(final))
    return row.select(
        F.lit(period).alias("period"),
        "platform_transaction_count", "bank_settlement_count",
        F.col("matched_count").cast("bigint"),
        F.col("pending_count").cast("bigint"),
        (F.col("platform_transaction_count") - F.col("_no_payment")).cast("bigint").alias("settled_count"),
        "unmatched_platform_count", "unmatched_timing_count", "unmatched_bank_count",
        "platform_gross_total", "bank_gross_total", "net_variance",
        "discrepancy_count", "discrepancy_breakdown", "severity_breakdown",
        reconciliation_rate("matched_count", "platform_transaction_count").alias("reconciliation_rate"))


def headline_metrics(summary_row: DataFrame, final: DataFrame) -> DataFrame:
    """Balanced flag, worst severity, and the rounding gap with its contributor count."""
    f = final.agg(
        F.max(severity_rank("severity")).alias("_worst"),
        F.coalesce(F.sum(F.when(F.col("discrepancy_type") == ROUNDING_DIFFERENCE, F.col("delta"))),
                   F.lit(0)).cast(TOTAL).alias("rounding_gap"),
        F.coalesce(F.sum(F.when(F.col("discrepancy_type") == ROUNDING_DIFFERENCE,
                                F.col("contributing_count"))), F.lit(0)).cast("bigint")
        .alias("rounding_contributors"))
    row = side_by_side(summary_row.select("net_variance", "discrepancy_count", "reconciliation_rate"), f)
    return row.select(
        ((F.col("net_variance") == 0) & (F.col("discrepancy_count") == 0)).alias("balanced"),
        severity_label(F.col("_worst")).alias("worst_severity"),
        "rounding_gap", "rounding_contributors", "net_variance", "discrepancy_count",
        "reconciliation_rate")


def daily_volumes(pairs: DataFrame, period: str) -> DataFrame:
    """Each day of the period month: pairs recorded, pairs settled, and the lag."""
    spark = pairs.sparkSession
    first = F.to_date(F.lit(f"{period}-01"))
    days = spark.range(1).select(F.explode(F.sequence(first, F.last_day(first))).alias("day"))

    def in_month(c: str) -> F.Column:
        return F.col(c).between(first, F.last_day(first))

    recorded = (pairs.filter(in_month("platform_date"))
                .groupBy(F.col("platform_date").alias("day")).agg(F.count(F.lit(1)).alias("recorded")))
    settled = (pairs.filter(in_month("settlement_date"))
               .groupBy(F.col("settlement_date").alias("day")).agg(F.count(F.lit(1)).alias("settled")))
    # the day spine has at most 31 rows; join the daily counts onto it
    j = (days.join(recorded, "day", "left").join(settled, "day", "left"))
    return j.select(
        "day",
        F.date_format("day", "MMM d").alias("label"),
        F.coalesce("recorded", F.lit(0)).cast("bigint").alias("recorded"),
        F.coalesce("settled", F.lit(0)).cast("bigint").alias("settled"),
        (F.coalesce("recorded", F.lit(0)) - F.coalesce("settled", F.lit(0))).cast("bigint").alias("lag"),
        (F.col("day") == F.last_day("day")).alias("is_last_day"))
