"""Plain-language explanations and recommended actions for findings.

Both are built with format_string over built-in columns, so they run inside
generated code; amounts are shown as absolute values like '$1,234.50'.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlens.functions.dates import iso_date_text, month_name
from ledgerlens.functions.money import money_text
from ledgerlens.schemas import (
    AMOUNT_MISMATCH, DUPLICATE_ENTRY, ORPHAN_REFUND, ROUNDING_DIFFERENCE, TIMING_GAP,
    UNMATCHED_SETTLEMENT,
)


def _or(c: str, placeholder: str) -> Column:
    return F.coalesce(F.col(c), F.lit(placeholder))


def _date(c: str) -> Column:
    return F.coalesce(iso_date_text(c), F.lit("an unknown date"))


def explanation() -> Column:
    t = F.col("discrepancy_type")
    tid = _or("transaction_id", "an unknown transaction")
    timing = F.format_string(
        "The ledger has %s on %s and the bank on %s. Its money reached the bank outside %s, so the "
        "two months' books differ until both are closed; %s is affected.",
        tid, _date("platform_date"), _date("bank_date"), month_name("platform_date"),
        money_text("delta"))
    rounding = F.format_string(
        "%s transactions carry processor fees that the bank truncated to the cent where the "
        "ledger rounded them; the truncated versus rounded fees differ by %s in total.",
        F.coalesce(F.col("contributing_count"), F.lit(0)).cast("string"), money_text("delta"))
    duplicate = F.format_string(
        "Transaction %s for %s was settled twice: first as %s and again as %s in batch %s, "
        "overstating settled funds by %s.",
        tid, money_text("platform_amount"),
        _or("original_settlement_id", "an unknown settlement"),
        _or("duplicate_settlement_id", "an unknown settlement"),
        _or("affected_batch", "an unknown batch"), money_text("delta"))
    orphan = F.format_string(
        "The bank refunded %s against transaction %s, which the ledger has never recorded. "
        "Likely causes: a refund keyed to the wrong reference, a payment missing from the "
        "ledger export, or an unauthorised refund.",
        money_text("bank_amount"), tid)
    unmatched = F.format_string(
        "Settlement %s of %s on %s matches no ledger transaction. Likely causes: a chargeback, "
        "a manual transfer, or a payment taken outside the platform.",
        _or("settlement_id", "without a reference"), money_text("bank_amount"), _date("bank_date"))
    mismatch = F.format_string(
        "Transaction %s was recorded for %s but settled for %s, a difference of %s.",
        tid, money_text("platform_amount"), money_text("bank_amount"), money_text("delta"))
    return (F.when(t == TIMING_GAP, timing).when(t == ROUNDING_DIFFERENCE, rounding)
            .when(t == DUPLICATE_ENTRY, duplicate).when(t == ORPHAN_REFUND, orphan)
            .when(t == UNMATCHED_SETTLEMENT, unmatched).when(t == AMOUNT_MISMATCH, mismatch)
            .otherwise(F.lit("This finding does not fit a known pattern and needs manual review.")))


def resolution_hint() -> Column:
    t = F.col("discrepancy_type")
    tid = _or("transaction_id", "the transaction")
    timing = F.format_string(
        "Confirm the settlement deferral with the bank and move %s from the %s close to the "
        "%s opening balance.",
        money_text("delta"), month_name("platform_date"), month_name("platform_date", 1))
    rounding = F.format_string(
        "Ask the processor for a fee recalculation and post %s as a journal entry citing %s.",
        money_text("delta"), F.col("discrepancy_id"))
    duplicate = F.format_string(
        "Dispute duplicate settlement %s with the bank and keep %s out of revenue until it "
        "is reversed.",
        _or("duplicate_settlement_id", "the repeated settlement"), money_text("delta"))
    orphan = F.format_string(
        "Escalate to treasury, trace reference %s with the bank and request a reversal of the "
        "refund.", tid)
    unmatched = F.lit(
        "Find out who sent this money: chargebacks and transfers made by hand are the usual sources. "
        "If nobody can say within 48 hours, raise it with treasury.")
    mismatch = F.format_string(
        "Compare %s line by line with the bank's own settlement detail; a fee taken from the gross "
        "or a payment in parts would explain the gap.", tid)
    return (F.when(t == TIMING_GAP, timing).when(t == ROUNDING_DIFFERENCE, rounding)
            .when(t == DUPLICATE_ENTRY, duplicate).when(t == ORPHAN_REFUND, orphan)
            .when(t == UNMATCHED_SETTLEMENT, unmatched).when(t == AMOUNT_MISMATCH, mismatch)
            .otherwise(F.lit("Review this finding manually.")))


def explain_findings(numbered: DataFrame) -> DataFrame:
    return numbered.withColumn("explanation", explanation())


def resolution_hints(explained: DataFrame) -> DataFrame:
    return explained.withColumn("resolution_hint", resolution_hint())


GENERATOR_INPUT = ("discrepancy_id", "transaction_id", "discrepancy_type", "severity",
                   "platform_amount", "bank_amount", "delta", "platform_date", "bank_date",
                   "affected_batch", "contributing_count", "explanation")


def generated_explanations(findings: DataFrame, generator=None) -> DataFrame:
    """Findings with an optional model-written explanation.

    generator takes a pandas DataFrame of GENERATOR_INPUT columns (one Arrow
    batch of findings, template sentence included) and returns a pandas Series
    of texts, one per row; None keeps the template. It runs on the executors
    as a pandas UDF, batch by batch. Without a generator, or where it returns
    nothing, the template sentence stays; explanation_source says which.
    """
    out = findings
    if generator is None:
        out = out.withColumn("generated", F.lit(None).cast("string"))
    else:
        @pandas_udf("string")
        def _generate(facts: pd.DataFrame) -> pd.Series:
            texts = pd.Series(generator(facts), index=facts.index, dtype="object")
            return texts.where(texts.notna(), None)

        out = out.withColumn("generated", _generate(F.struct(*GENERATOR_INPUT)))
    return out.select(
        "seq", "discrepancy_id", "transaction_id", "discrepancy_type", "severity",
        F.coalesce("generated", "explanation").alias("explanation"),
        F.when(F.col("generated").isNotNull(), F.lit("model")).otherwise(F.lit("template"))
        .alias("explanation_source"),
        "resolution_hint")
