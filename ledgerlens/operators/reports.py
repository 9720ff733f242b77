"""Views over the final findings and the pairs: listing, search, sorting and
paging, work queue, chart data and reader-facing tables.

Paging is orderBy + offset + limit, which Spark runs as a per-partition top-k
followed by a merge, so a page never needs a full global sort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import iso_date_text
from ledgerlens.functions.money import signed_money_text
from ledgerlens.functions.severity import severity_rank
from ledgerlens.functions.text import spaced_label
from ledgerlens.operators.matching import side_by_side
from ledgerlens.schemas import (
    DUPLICATE_ENTRY, FINAL_COLUMNS, ROUNDING_DIFFERENCE, TIMING_GAP, TOTAL,
)

TABLE_PAGE_SIZE = 25
REPORT_PAGE_SIZE = 50
# Findings whose places within a severity are worked out together.
STRETCH = 100_000
SORTABLE = ("discrepancy_id", "discrepancy_type", "transaction_id", "severity",
            "platform_amount", "bank_amount", "delta", "platform_date")


def list_findings(findings: DataFrame, discrepancy_type: str | None = None,
                  severity: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of findings in id order, optionally filtered by exact type and severity."""
    if not isinstance(limit, int) or not 1 <= limit <= 1000:
        raise ValueError("limit must be an integer from 1 to 1000")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError("offset must be a non-negative integer")
    f = findings
    if discrepancy_type is not None:
        f = f.filter(F.col("discrepancy_type") == discrepancy_type)
    if severity is not None:
        f = f.filter(F.col("severity") == severity)
    return f.orderBy("seq").offset(offset).limit(limit).select(*FINAL_COLUMNS)


def search_filter(findings: DataFrame, types=(), severities=(), search: str = "") -> DataFrame:
    """Type in types AND severity in severities AND a literal, case-insensitive
    substring of transaction_id or explanation. Empty sets and strings do not filter."""
    f = findings
    if types:
        f = f.filter(F.col("discrepancy_type").isin(*list(types)))
    if severities:
        f = f.filter(F.col("severity").isin(*list(severities)))
    if search:
        q = F.lit(search.lower())
        f = f.filter(F.coalesce(F.lower("transaction_id").contains(q), F.lit(False))
                     | F.coalesce(F.lower("explanation").contains(q), F.lit(False)))
    return f


def search_findings(findings: DataFrame, types=(), severities=(), search: str = "") -> DataFrame:
    return search_filter(findings, types, severities, search).orderBy("seq").select(*FINAL_COLUMNS)


def table_order(sort_by: str = "severity", direction: str = "desc") -> list[Column]:
    """Sort on a table column: severity by rank, ids by seq; nulls lowest; ties by seq."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {', '.join(SORTABLE)}")
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    if sort_by == "severity":
        key = severity_rank("severity")
    elif sort_by == "discrepancy_id":
        key = F.col("seq")
    else:
        key = F.col(sort_by)
    first = key.asc_nulls_first() if direction == "asc" else key.desc_nulls_last()
    return [first, F.col("seq").asc()]


def sort_page_findings(findings: DataFrame, sort_by: str = "severity", direction: str = "desc",
                       page: int = 0, page_size: int = TABLE_PAGE_SIZE) -> DataFrame:
    """One page of the sorted table, with positions and the page count."""
    if not isinstance(page, int) or page < 0:
        raise ValueError("page must be a non-negative integer")
    order = table_order(sort_by, direction)
    rows = findings.orderBy(*order).offset(page * page_size).limit(page_size)
    # at most page_size rows remain, so numbering them in one task is bounded
    rows = rows.withColumn("row_number", (F.row_number().over(Window.orderBy(*order))
                                          + F.lit(page * page_size)).cast("bigint"))
    pages = findings.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(page_size)))
                         .cast("bigint").alias("page_count"))
    return side_by_side(rows, pages).select(*FINAL_COLUMNS, "row_number", "page_count")


def triage_queue(findings: DataFrame) -> DataFrame:
    """Every finding with its 1-based position, most severe first, ties by seq.

    The findings are numbered already, so their positions follow from how many of each severity a
    stretch of numbers holds, and the whole list is not sorted again. Sort by position to show it.
    """
    rank, stretch = severity_rank("severity").alias("rank"), F.floor((F.col("seq") - 1) / STRETCH).alias("stretch")
    counts = findings.groupBy(rank, stretch).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(F.col("rank").desc(), "stretch").rowsBetween(Window.unboundedPreceding, -1)
    # four rows per stretch, so one task can add them up
    counts = counts.select("rank", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("rank", "stretch").orderBy("seq"))
    ordered = findings.select("*", rank, stretch).withColumn("inside", inside).join(counts, ["rank", "stretch"])
    return ordered.withColumn("position", F.col("before") + F.col("inside")).select("position", "seq", "discrepancy_id", "transaction_id",
                          "discrepancy_type", "severity", "delta", "explanation", "resolution_hint")


def variance_impact(findings: DataFrame) -> DataFrame:
    return findings.select("seq", spaced_label("discrepancy_type").alias("type_label"),
                           F.abs("delta").cast(TOTAL).alias("abs_delta"))


def variance_by_type(findings: DataFrame) -> DataFrame:
    return (findings.groupBy(spaced_label("discrepancy_type").alias("type_label"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("findings"),
                 F.sum(F.abs("delta")).cast(TOTAL).alias("abs_delta")))


def lag_days() -> Column:
    """Calendar days from platform date to settlement, floored at 0; 0 if unsettled."""
    return F.coalesce(F.greatest(F.lit(0), F.datediff("settlement_date", "platform_date")),
                      F.lit(0)).cast("int")


def matched_report(matched: DataFrame, page: int = 0, page_size: int = REPORT_PAGE_SIZE) -> DataFrame:
    """A page of matched ledger rows in transaction_id order with days to settlement."""
    if not isinstance(page, int) or page < 0:
        raise ValueError("page must be a non-negative integer")
    rows = (matched.orderBy("transaction_id", "file_id", "line_no")
            .offset(page * page_size).limit(page_size))
    return rows.select("file_id", "line_no", "transaction_id", "platform_date", "settlement_date",
                       "platform_gross", "bank_gross", lag_days().alias("lag_days"),
                       signed_money_text("platform_gross").alias("amount_text"))


def finding_report(findings: DataFrame, contributors: DataFrame, cap: int = 100) -> DataFrame:
    """Reader-facing table: spaced type, signed money strings, one display date and
    type-specific detail (rounding lists each contributor with its signed fee delta)."""
    listed = (contributors.orderBy("transaction_id", "file_id", "line_no").limit(cap)
              .select(F.struct("transaction_id", "file_id", "line_no", "fee_delta").alias("c"))
              .agg(F.array_sort(F.collect_list("c")).alias("_contributors")))
    contrib_text = F.concat_ws("; ", F.transform(
        F.col("_contributors"),
        lambda c: F.concat(c["transaction_id"], F.lit(" "), signed_money_text(c["fee_delta"]))))
    t = F.col("discrepancy_type")
    detail = (F.when(t == DUPLICATE_ENTRY, F.format_string(
                  "Original %s; duplicate %s", signed_money_text("platform_amount"),
                  signed_money_text("bank_amount")))
              .when(t == TIMING_GAP, F.format_string(
                  "From %s to %s", F.coalesce(iso_date_text("platform_date"), F.lit("—")),
                  F.coalesce(iso_date_text("bank_date"), F.lit("—"))))
              .when(t == ROUNDING_DIFFERENCE, F.concat(F.lit("Contributors: "), contrib_text)))
    j = (findings.withColumn("_one", F.lit(1))
         .join(F.broadcast(listed.withColumn("_one", F.lit(1))), "_one", "left"))
    return j.select(
        "seq", "discrepancy_id", spaced_label("discrepancy_type").alias("type_label"),
        "transaction_id", "severity",
        signed_money_text("platform_amount").alias("platform_text"),
        signed_money_text("bank_amount").alias("bank_text"),
        signed_money_text("delta").alias("delta_text"),
        F.coalesce("platform_date", "bank_date").alias("report_date"),
        detail.alias("detail"))
