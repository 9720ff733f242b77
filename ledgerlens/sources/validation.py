"""Line rules, file acceptance and the quarantine.

A landed file is accepted or rejected whole. Rules are checked in a fixed
order: the header must hold every required column, then every line needs a
transaction id, three numeric amounts, a gross whose sign fits its type, and
parsable dates. The first rule a file breaks is its failed rule.

Lines delivered twice (same file and line number) count once. Each side's
lines are deduplicated and parsed in one pass; the per-file verdict is a
two-level aggregate (per line, then per file) so no file's lines need to meet
in one task before they are reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_instant
from ledgerlens.functions.money import parse_amount
from ledgerlens.functions.severity import label_at
from ledgerlens.functions.text import strip_ws
from ledgerlens.schemas import (
    ACCEPTED, AMOUNT_COLUMNS, BANK, BANK_REQUIRED, PLATFORM, PLATFORM_REQUIRED, REJECTED,
    LINE_RULES, RULE_AMOUNTS, RULE_COLUMNS, RULE_DATES, RULE_IDS, RULE_SIGNS,
)

# Files are few next to lines; a file status table up to this many rows is
# shipped to every task instead of shuffling the lines to meet it.
FILE_BROADCAST_LIMIT = 2_000_000


def _raw(df: DataFrame, name: str) -> Column:
    """A raw line column, or null when the table does not carry it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _line_rule(ids_ok: Column, amounts_ok: Column, signs_ok: Column, dates_ok: Column) -> Column:
    return (F.when(~ids_ok, F.lit(RULE_IDS))
            .when(~amounts_ok, F.lit(RULE_AMOUNTS))
            .when(~signs_ok, F.lit(RULE_SIGNS))
            .when(~dates_ok, F.lit(RULE_DATES)))


def _sign_ok(type_col: Column, gross: Column) -> Column:
    t = F.lower(type_col)
    bad = ((t == "payment") & (gross <= 0)) | ((t == "refund") & (gross >= 0))
    return ~F.coalesce(bad & gross.isNotNull(), F.lit(False))


_PLATFORM_RULE_INPUTS = ("file_id", "line_no", "transaction_id", "type", "transaction_date",
                         "gross_amount", "processor_fee", "net_amount", "expected_settlement_date")
_PLATFORM_PASSTHROUGH = ("customer_id", "status")
_PLATFORM_FREE_TEXT = ("currency", "description")
_BANK_RULE_INPUTS = ("file_id", "line_no", "transaction_id", "settlement_date", "type",
                     "gross_amount", "processor_fee", "net_amount")
_BANK_PASSTHROUGH = ("settlement_id", "batch_id")
_BANK_FREE_TEXT = ("narrative",)


def _columns(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The columns that a check reads; those a file's table lacks are null."""
    return lines.select(*[_raw(lines, c).alias(c) if c not in ("file_id", "line_no") else F.col(c) for c in columns])


def _once(parsed: DataFrame, copies: bool) -> DataFrame:
    """Lines equal in every column count once (a hash aggregate on the row), unless copies may stay.

    Parsed lines are smaller than their text, so they are what moves between tasks.
    """
    return parsed if copies else parsed.distinct()


def checked_platform_lines(ledger_lines: DataFrame, wide: bool = True,
                           free_text: bool = True, copies: bool = False) -> DataFrame:
    """Distinct ledger lines, cleaned and parsed, with each rule's verdict.

    String columns are stripped of Unicode white space (case kept), amounts
    parsed to decimal(18,2) and dates to UTC instants. line_rule names the
    first rule the line breaks, or is null. With wide=False only the columns
    the rules read are kept (for file verdicts); free_text=False drops the
    free-text columns, which are null then. copies=True leaves lines delivered
    twice as they are, for streams that deal with them later.
    """
    cols = (_PLATFORM_RULE_INPUTS + (_PLATFORM_PASSTHROUGH if wide else ())
            + (_PLATFORM_FREE_TEXT if wide and free_text else ()))
    d = _columns(ledger_lines, cols)
    parsed = d.select(
        F.col("file_id"), F.col("line_no"),
        strip_ws("transaction_id").alias("transaction_id"),
        strip_ws("customer_id" if wide else F.lit(None).cast("string")).alias("customer_id"),
        strip_ws("type").alias("type"),
        strip_ws("status" if wide else F.lit(None).cast("string")).alias("status"),
        parse_instant("transaction_date").alias("transaction_date"),
        *[parse_amount(c).alias(c) for c in AMOUNT_COLUMNS],
        parse_instant("expected_settlement_date").alias("expected_settlement_date"),
        _raw(d, "currency").alias("currency"),
        _raw(d, "description").alias("description"),
    )
    ids_ok = F.coalesce(F.col("transaction_id") != "", F.lit(False))
    amounts_ok = (F.col("gross_amount").isNotNull() & F.col("processor_fee").isNotNull()
                  & F.col("net_amount").isNotNull())
    signs_ok = _sign_ok(F.col("type"), F.col("gross_amount"))
    dates_ok = F.col("transaction_date").isNotNull() & F.col("expected_settlement_date").isNotNull()
    return _once(parsed, copies).withColumn("line_rule", _line_rule(ids_ok, amounts_ok, signs_ok, dates_ok))


def checked_bank_lines(bank_lines: DataFrame, wide: bool = True,
                       free_text: bool = True, copies: bool = False) -> DataFrame:
    """Distinct bank lines, cleaned and parsed, with each rule's verdict."""
    cols = (_BANK_RULE_INPUTS + (_BANK_PASSTHROUGH if wide else ())
            + (_BANK_FREE_TEXT if wide and free_text else ()))
    d = _columns(bank_lines, cols)
    parsed = d.select(
        F.col("file_id"), F.col("line_no"),
        strip_ws(_raw(d, "settlement_id")).alias("settlement_id"),
        strip_ws(_raw(d, "batch_id")).alias("batch_id"),
        strip_ws("transaction_id").alias("transaction_id"),
        parse_instant("settlement_date").alias("settlement_date"),
        strip_ws("type").alias("type"),
        *[parse_amount(c).alias(c) for c in AMOUNT_COLUMNS],
        _raw(d, "narrative").alias("narrative"),
    )
    ids_ok = F.coalesce(F.col("transaction_id") != "", F.lit(False))
    amounts_ok = (F.col("gross_amount").isNotNull() & F.col("processor_fee").isNotNull()
                  & F.col("net_amount").isNotNull())
    signs_ok = _sign_ok(F.col("type"), F.col("gross_amount"))
    dates_ok = F.col("settlement_date").isNotNull()
    return _once(parsed, copies).withColumn("line_rule", _line_rule(ids_ok, amounts_ok, signs_ok, dates_ok))


def _rule_summary(checked: DataFrame, side: str) -> DataFrame:
    """Per file: distinct line count, lines breaking a rule, and the earliest
    rule any line breaks (a file's first failed line rule is the minimum over
    its lines of each line's first failed rule)."""
    r = F.col("line_rule")
    idx = F.array_position(F.array(*[F.lit(x) for x in LINE_RULES]), r)
    return (checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(r).alias("bad_lines"),
        F.min(F.when(r.isNotNull(), idx)).alias("first_rule_idx"),
    ).withColumn("side", F.lit(side)))


def missing_columns(side: Column, header: Column) -> Column:
    """Required columns of the side absent from the header, in reporting order."""
    required = (F.when(side == PLATFORM, F.array(*[F.lit(c) for c in PLATFORM_REQUIRED]))
                .when(side == BANK, F.array(*[F.lit(c) for c in BANK_REQUIRED]))
                .otherwise(F.array().cast("array<string>")))
    return F.filter(required, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def required_columns(files: DataFrame) -> DataFrame:
    """Files whose header lacks at least one required column, naming all of them."""
    m = missing_columns(F.col("side"), F.col("header"))
    return (files.select("file_id", "side", m.alias("missing_columns"))
            .filter(F.size("missing_columns") > 0))


def rule_stats(checked_platform: DataFrame | None, checked_bank: DataFrame | None) -> DataFrame:
    """Per (side, file_id): distinct lines, lines breaking a rule, earliest rule index."""
    summaries = []
    if checked_platform is not None:
        summaries.append(_rule_summary(checked_platform, PLATFORM))
    if checked_bank is not None:
        summaries.append(_rule_summary(checked_bank, BANK))
    stats = summaries[0]
    for s in summaries[1:]:
        stats = stats.unionByName(s)
    return stats


def status_from_stats(files: DataFrame, stats: DataFrame, sides=(PLATFORM, BANK),
                      file_rows: int | None = None) -> DataFrame:
    """ingest_check rows from per-file rule statistics (files without lines pass the line rules).

    stats has at most one row per landed file, so with file_rows known it is broadcast.
    """
    f = files.filter(F.col("side").isin(*sides)).select(
        "file_id", "side", "file_name",
        missing_columns(F.col("side"), F.col("header")).alias("missing_columns"))
    per_file = stats.select("side", "file_id", "line_count", "bad_lines", "first_rule_idx")
    if file_rows is not None:  # lines may name files that never landed
        per_file = per_file.join(_small(f.select("side", "file_id"), file_rows), ["side", "file_id"], "left_semi")
    j = f.join(_small(per_file, file_rows), ["side", "file_id"], "left")
    line_rule = label_at(LINE_RULES, F.col("first_rule_idx"))
    failed = F.when(F.size("missing_columns") > 0, F.lit(RULE_COLUMNS)).otherwise(line_rule)
    return j.select(
        "file_id", "side", "file_name",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.when(failed.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        failed.alias("failed_rule"),
        F.col("missing_columns"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
    )


def file_status(files: DataFrame, checked_platform: DataFrame | None,
                checked_bank: DataFrame | None, file_rows: int | None = None) -> DataFrame:
    """ingest_check: one row per landed file with its verdict.

    Files of a side whose lines are not given are left out.
    """
    sides = [s for s, c in ((PLATFORM, checked_platform), (BANK, checked_bank)) if c is not None]
    return status_from_stats(files, rule_stats(checked_platform, checked_bank), sides, file_rows)


def _small(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Broadcast a file-level table when its row bound is known to be small."""
    if row_bound is not None and row_bound <= FILE_BROADCAST_LIMIT:
        return F.broadcast(df)
    return df


def accepted_lines(lines: DataFrame, status: DataFrame, side: str,
                   file_rows: int | None = None) -> DataFrame:
    """Lines (raw or checked) of accepted files of one side; lines of rejected or
    unknown files drop."""
    ok = status.filter((F.col("side") == side) & (F.col("status") == ACCEPTED)).select("file_id")
    return lines.join(_small(ok, file_rows), "file_id", "left_semi")


def quarantine(checked_platform: DataFrame | None, checked_bank: DataFrame | None, status: DataFrame,
               file_rows: int | None = None) -> DataFrame:
    """Checked lines of rejected files, of the sides given, with the file's rule and the line's own."""
    out = None
    for side, checked in ((PLATFORM, checked_platform), (BANK, checked_bank)):
        if checked is None:
            continue
        bad = (status.filter((F.col("side") == side) & (F.col("status") == REJECTED))
               .select("file_id", F.col("failed_rule").alias("file_rule")))
        part = (checked.join(_small(bad, file_rows), "file_id", "inner")
                .select(F.lit(side).alias("side"), "file_id", "line_no", "transaction_id",
                        "file_rule", "line_rule"))
        out = part if out is None else out.unionByName(part)
    return out


def rejected_lines(ledger_lines: DataFrame, bank_lines: DataFrame, status: DataFrame,
                   file_rows: int | None = None) -> DataFrame:
    """Every distinct line of a rejected file, with the file's rule and its own.

    Lines are narrowed to rejected files before they are deduplicated and parsed.
    """
    out = None
    for side, lines, check in ((PLATFORM, ledger_lines, checked_platform_lines),
                               (BANK, bank_lines, checked_bank_lines)):
        bad = (status.filter((F.col("side") == side) & (F.col("status") == REJECTED))
               .select("file_id", F.col("failed_rule").alias("file_rule")))
        rows = check(lines.join(_small(bad.select("file_id"), file_rows), "file_id", "left_semi"),
                     free_text=False)
        part = (rows.join(_small(bad, file_rows), "file_id", "inner")
                .select(F.lit(side).alias("side"), "file_id", "line_no", "transaction_id",
                        "file_rule", "line_rule"))
        out = part if out is None else out.unionByName(part)
    return out
