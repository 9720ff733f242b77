"""Reference SQL (DuckDB dialect) for the validation and loading queries.

Each constant is one statement over the landed tables registered as views
named landed_files, ledger_lines and bank_lines. The tests run them and
compare the results with the Spark queries. CLEANED_INPUTS is the shared
WITH-clause that states file acceptance and the cleaned tables; statements
built on it start with it.
"""

from __future__ import annotations

from ledgerlens.functions.dates import DATE_PATTERN, OFFSET_SUFFIX
from ledgerlens.functions.money import AMOUNT_PATTERN
from ledgerlens.functions.text import WHITESPACE
from ledgerlens.schemas import BANK_REQUIRED, PLATFORM_REQUIRED

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _amount(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN regexp_matches({s}, '{AMOUNT_PATTERN}') THEN "
            f"TRY_CAST(round_even(TRY_CAST({s} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END")


def _instant(c: str) -> str:
    s = _strip(c)
    canon = (f"CASE WHEN length({s}) = 10 THEN {s} || ' 00:00:00Z' "
             f"WHEN regexp_matches({s}, '{OFFSET_SUFFIX}') THEN {s} ELSE {s} || 'Z' END")
    return (f"CASE WHEN regexp_matches({s}, '{DATE_PATTERN}') THEN "
            f"timezone('UTC', TRY_CAST({canon} AS TIMESTAMPTZ)) END")


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def _rule(ids: str, dates_null: str) -> str:
    return f"""CASE WHEN {ids} IS NULL OR {ids} = '' THEN 'ids'
        WHEN gross_amount IS NULL OR processor_fee IS NULL OR net_amount IS NULL THEN 'amounts'
        WHEN (lower(type) = 'payment' AND gross_amount <= 0)
          OR (lower(type) = 'refund' AND gross_amount >= 0) THEN 'signs'
        WHEN {dates_null} THEN 'dates' END"""


CLEANED_INPUTS = f"""
WITH p_lines AS (
  SELECT DISTINCT file_id, line_no, transaction_id, customer_id, type, status, transaction_date,
         gross_amount, processor_fee, net_amount, expected_settlement_date, currency, description
  FROM ledger_lines
), p_parsed AS (
  SELECT file_id, line_no, {_strip('transaction_id')} AS transaction_id,
         {_strip('customer_id')} AS customer_id, {_strip('type')} AS type,
         {_strip('status')} AS status, {_instant('transaction_date')} AS transaction_date,
         {_amount('gross_amount')} AS gross_amount, {_amount('processor_fee')} AS processor_fee,
         {_amount('net_amount')} AS net_amount,
         {_instant('expected_settlement_date')} AS expected_settlement_date,
         currency, description
  FROM p_lines
), p_checked AS (
  SELECT *, {_rule('transaction_id', 'transaction_date IS NULL OR expected_settlement_date IS NULL')}
         AS line_rule
  FROM p_parsed
), b_lines AS (
  SELECT DISTINCT file_id, line_no, settlement_id, batch_id, transaction_id, settlement_date, type,
         gross_amount, processor_fee, net_amount, narrative
  FROM bank_lines
), b_parsed AS (
  SELECT file_id, line_no, {_strip('settlement_id')} AS settlement_id,
         {_strip('batch_id')} AS batch_id, {_strip('transaction_id')} AS transaction_id,
         {_instant('settlement_date')} AS settlement_date, {_strip('type')} AS type,
         {_amount('gross_amount')} AS gross_amount, {_amount('processor_fee')} AS processor_fee,
         {_amount('net_amount')} AS net_amount, narrative
  FROM b_lines
), b_checked AS (
  SELECT *, {_rule('transaction_id', 'settlement_date IS NULL')} AS line_rule
  FROM b_parsed
), files AS (
  SELECT file_id, side, file_name,
         list_filter(CASE side WHEN 'platform' THEN {_list(PLATFORM_REQUIRED)}
                               WHEN 'bank' THEN {_list(BANK_REQUIRED)} ELSE [] END,
                     lambda c: NOT coalesce(list_contains(header, c), false)) AS missing_columns
  FROM landed_files
), line_stats AS (
  SELECT 'platform' AS side, file_id, count(*) AS line_count, count(line_rule) AS bad_lines,
         min(list_position(['ids', 'amounts', 'signs', 'dates'], line_rule)) AS first_rule
  FROM p_checked GROUP BY file_id
  UNION ALL
  SELECT 'bank' AS side, file_id, count(*), count(line_rule),
         min(list_position(['ids', 'amounts', 'signs', 'dates'], line_rule))
  FROM b_checked GROUP BY file_id
), file_rules AS (
  SELECT f.file_id, f.side, f.file_name, coalesce(s.line_count, 0) AS line_count,
         CASE WHEN len(f.missing_columns) > 0 THEN 'columns'
              ELSE ['ids', 'amounts', 'signs', 'dates'][s.first_rule] END AS failed_rule,
         f.missing_columns, coalesce(s.bad_lines, 0) AS bad_lines
  FROM files f LEFT JOIN line_stats s ON f.file_id = s.file_id AND f.side = s.side
), file_status AS (
  SELECT file_id, side, file_name, line_count,
         CASE WHEN failed_rule IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
         failed_rule, missing_columns, bad_lines
  FROM file_rules
), platform AS (
  SELECT file_id, line_no, transaction_id, customer_id, type, status, transaction_date,
         gross_amount, processor_fee, net_amount, expected_settlement_date,
         strftime(transaction_date, '%Y-%m') AS transaction_month, currency, description
  FROM p_checked
  WHERE file_id IN (SELECT file_id FROM file_status WHERE side = 'platform' AND status = 'accepted')
), bank AS (
  SELECT file_id, line_no, settlement_id, batch_id, transaction_id, settlement_date, type,
         gross_amount, processor_fee, net_amount,
         strftime(settlement_date, '%Y-%m') AS settlement_month, narrative
  FROM b_checked
  WHERE file_id IN (SELECT file_id FROM file_status WHERE side = 'bank' AND status = 'accepted')
)
"""

INGEST_CHECK_SQL = CLEANED_INPUTS + "SELECT * FROM file_status"

LOAD_PLATFORM_SQL = CLEANED_INPUTS + "SELECT * FROM platform"

LOAD_BANK_SQL = CLEANED_INPUTS + "SELECT * FROM bank"

REQUIRED_COLUMNS_SQL = CLEANED_INPUTS + """
SELECT file_id, side, missing_columns FROM files WHERE len(missing_columns) > 0
"""

NORMALIZE_STRINGS_SQL = CLEANED_INPUTS + """
SELECT 'platform' AS side, file_id, line_no, transaction_id, type, customer_id, status,
       NULL::VARCHAR AS settlement_id, NULL::VARCHAR AS batch_id FROM p_checked
UNION ALL
SELECT 'bank', file_id, line_no, transaction_id, type, NULL, NULL, settlement_id, batch_id
FROM b_checked
"""

INVALID_IDS_SQL = CLEANED_INPUTS + """
SELECT 'platform' AS side, file_id, line_no FROM p_checked
WHERE transaction_id IS NULL OR transaction_id = ''
UNION ALL
SELECT 'bank', file_id, line_no FROM b_checked WHERE transaction_id IS NULL OR transaction_id = ''
"""

COERCE_AMOUNTS_SQL = CLEANED_INPUTS + """
SELECT side, file_id, line_no, gross_amount, processor_fee, net_amount,
       gross_amount IS NOT NULL AND processor_fee IS NOT NULL AND net_amount IS NOT NULL
         AS amounts_valid
FROM (SELECT 'platform' AS side, file_id, line_no, gross_amount, processor_fee, net_amount
      FROM p_checked
      UNION ALL
      SELECT 'bank', file_id, line_no, gross_amount, processor_fee, net_amount FROM b_checked)
"""

INVALID_SIGNS_SQL = CLEANED_INPUTS + """
SELECT side, file_id, line_no, type, gross_amount
FROM (SELECT 'platform' AS side, file_id, line_no, type, gross_amount FROM p_checked
      UNION ALL
      SELECT 'bank', file_id, line_no, type, gross_amount FROM b_checked)
WHERE gross_amount IS NOT NULL
  AND ((lower(type) = 'payment' AND gross_amount <= 0)
       OR (lower(type) = 'refund' AND gross_amount >= 0))
"""

PARSE_DATES_SQL = CLEANED_INPUTS + """
SELECT 'platform' AS side, file_id, line_no, transaction_date AS event_date,
       expected_settlement_date,
       transaction_date IS NOT NULL AND expected_settlement_date IS NOT NULL AS dates_valid
FROM p_checked
UNION ALL
SELECT 'bank', file_id, line_no, settlement_date, NULL::TIMESTAMP, settlement_date IS NOT NULL
FROM b_checked
"""

PERIOD_KEYS_SQL = CLEANED_INPUTS + """
SELECT 'platform' AS side, file_id, line_no, transaction_month AS month FROM platform
UNION ALL
SELECT 'bank', file_id, line_no, settlement_month FROM bank
"""

REJECTED_LINES_SQL = CLEANED_INPUTS + """
SELECT 'platform' AS side, p.file_id, p.line_no, p.transaction_id, s.failed_rule AS file_rule,
       p.line_rule
FROM p_checked p JOIN file_status s
  ON s.file_id = p.file_id AND s.side = 'platform' AND s.status = 'rejected'
UNION ALL
SELECT 'bank', b.file_id, b.line_no, b.transaction_id, s.failed_rule, b.line_rule
FROM b_checked b JOIN file_status s
  ON s.file_id = b.file_id AND s.side = 'bank' AND s.status = 'rejected'
"""

MONTHLY_CONTROL_TOTALS_SQL = CLEANED_INPUTS + """
SELECT 'platform' AS side, transaction_month AS month, count(*) AS row_count,
       CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_total
FROM platform GROUP BY transaction_month
UNION ALL
SELECT 'bank', settlement_month, count(*), CAST(sum(gross_amount) AS DECIMAL(28,2))
FROM bank GROUP BY settlement_month
"""

CONTROL_TOTALS_SQL = CLEANED_INPUTS + """
, p_tot AS (SELECT count(*) AS n, CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(28,2)) AS g
            FROM platform)
, b_tot AS (SELECT count(*) AS n, CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(28,2)) AS g
            FROM bank)
SELECT (SELECT n FROM p_tot) AS platform_transaction_count,
       (SELECT g FROM p_tot) AS platform_gross_total,
       (SELECT n FROM b_tot) AS bank_settlement_count,
       (SELECT g FROM b_tot) AS bank_gross_total,
       CAST((SELECT g FROM b_tot) - (SELECT g FROM p_tot) AS DECIMAL(28,2)) AS net_variance
"""

STATEMENTS = {
    "ingest_check": INGEST_CHECK_SQL,
    "load_platform": LOAD_PLATFORM_SQL,
    "load_bank": LOAD_BANK_SQL,
    "required_columns": REQUIRED_COLUMNS_SQL,
    "normalize_strings": NORMALIZE_STRINGS_SQL,
    "invalid_ids": INVALID_IDS_SQL,
    "coerce_amounts": COERCE_AMOUNTS_SQL,
    "invalid_signs": INVALID_SIGNS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "period_keys": PERIOD_KEYS_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "monthly_control_totals": MONTHLY_CONTROL_TOTALS_SQL,
    "control_totals": CONTROL_TOTALS_SQL,
}
