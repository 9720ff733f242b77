"""Reference SQL (DuckDB dialect) for clearing open items and for the day-by-day views.

Each statement compares rows directly, one by one, where the Spark queries work on counts. The tests hold the two
against each other.
"""

from __future__ import annotations

from ledgerlens.operators.sql_reference import MATCHING

REFUND_ORIGINS = MATCHING + """
, refunds AS (SELECT * FROM platform WHERE lower(type) = 'refund'),
payments AS (SELECT * FROM platform WHERE lower(type) = 'payment'),
candidates AS (
  SELECT r.file_id, r.line_no, 'reference' AS basis, p.file_id AS p_file, p.line_no AS p_line, p.transaction_id AS p_id,
         p.transaction_date AS p_date, p.gross_amount AS p_gross
  FROM refunds r JOIN payments p ON p.transaction_id = r.transaction_id AND p.transaction_date <= r.transaction_date
  UNION ALL
  SELECT r.file_id, r.line_no, 'customer', p.file_id, p.line_no, p.transaction_id, p.transaction_date, p.gross_amount
  FROM refunds r JOIN payments p ON p.customer_id = r.customer_id AND p.transaction_date <= r.transaction_date
), best AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY basis DESC, p_date DESC, p_file DESC, p_line DESC) AS rn
  FROM candidates
)
SELECT r.file_id, r.line_no, r.transaction_id, r.customer_id, r.transaction_date AS refund_date, r.gross_amount AS refund_gross,
       b.basis, b.p_file AS payment_file_id, b.p_line AS payment_line_no, b.p_id AS payment_transaction_id, b.p_date AS payment_date,
       b.p_gross AS payment_gross, abs(r.gross_amount) > b.p_gross AS exceeds_payment
FROM refunds r LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON r.file_id = b.file_id AND r.line_no = b.line_no
"""

NET_SETTLEMENTS = MATCHING + """
, near AS (
  SELECT b.file_id, b.line_no, b.settlement_id, b.gross_amount, p.file_id AS p_file, p.line_no AS p_line, p.transaction_id AS p_id,
         p.net_amount, b.gross_amount - p.net_amount AS difference,
         date_diff('day', CAST(p.transaction_date AS DATE), CAST(b.settlement_date AS DATE)) AS days
  FROM unknown_bank b JOIN pairs p ON abs(b.gross_amount - p.net_amount) <= 0.05
  WHERE p.b_file_id IS NULL AND lower(p.type) = 'payment' AND lower(b.type) = 'payment'
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY file_id, line_no) AS candidates,
         row_number() OVER (PARTITION BY file_id, line_no ORDER BY abs(difference), days, p_file, p_line) AS rn
  FROM near WHERE days BETWEEN 0 AND 30
)
SELECT file_id AS bank_file_id, line_no AS bank_line_no, settlement_id, gross_amount, candidates, p_file AS ledger_file_id,
       p_line AS ledger_line_no, p_id AS transaction_id, net_amount, difference, CAST(days AS INTEGER) AS days
FROM ranked WHERE rn = 1
"""

MONEY_IN_TRANSIT = MATCHING + """
, paid AS (
  SELECT platform_date, settlement_date, gross_amount, CAST(expected_settlement_date AS DATE) AS due
  FROM pairs WHERE lower(type) = 'payment'
), days AS (
  SELECT CAST(unnest(generate_series(min(platform_date), greatest(max(platform_date), max(settlement_date)), INTERVAL 1 DAY)) AS DATE) AS day FROM paid
)
SELECT day, count(gross_amount) AS open_rows, coalesce(sum(gross_amount), 0) AS open_gross, count(gross_amount) FILTER (due <= day) AS overdue_rows,
       coalesce(sum(gross_amount) FILTER (due <= day), 0) AS overdue_gross
FROM days LEFT JOIN paid ON platform_date <= day AND (settlement_date IS NULL OR settlement_date > day)
GROUP BY day
"""

SETTLEMENT_GAPS = MATCHING + """
, every AS (
  SELECT CAST(transaction_date AS DATE) AS day FROM platform UNION ALL SELECT CAST(settlement_date AS DATE) FROM bank
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM every
), quiet AS (
  SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS island FROM days
  WHERE day NOT IN (SELECT CAST(settlement_date AS DATE) FROM bank WHERE lower(type) = 'payment')
), gaps AS (
  SELECT min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days FROM quiet GROUP BY island
)
SELECT gap_start, gap_end, days, count(p.file_id) AS expected_rows, coalesce(sum(p.gross_amount), 0) AS expected_gross,
       count(p.file_id) FILTER (p.b_file_id IS NULL) AS unsettled_rows
FROM gaps LEFT JOIN pairs p ON lower(p.type) = 'payment' AND CAST(p.expected_settlement_date AS DATE) BETWEEN gap_start AND gap_end
GROUP BY ALL
"""

CLOSE_TOTALS = MATCHING + """
, every AS (
  SELECT 'platform' AS side, transaction_month AS month, lower(type) AS type, gross_amount, processor_fee, net_amount FROM platform
  UNION ALL SELECT 'bank', settlement_month, lower(type), gross_amount, processor_fee, net_amount FROM bank
), levels AS (
  SELECT 'month_type' AS level, side, month, type, gross_amount, processor_fee, net_amount FROM every
  UNION ALL SELECT 'month', side, month, NULL, gross_amount, processor_fee, net_amount FROM every
  UNION ALL SELECT 'type', side, NULL, type, gross_amount, processor_fee, net_amount FROM every
  UNION ALL SELECT 'side', side, NULL, NULL, gross_amount, processor_fee, net_amount FROM every
)
SELECT level, side, month, type, count(*) AS row_count, sum(gross_amount) AS gross_total, sum(processor_fee) AS fee_total, sum(net_amount) AS net_total
FROM levels GROUP BY ALL
"""

CASH_FORECAST = MATCHING + """
, paid AS (
  SELECT platform_date, settlement_date, gross_amount, DATE '2025-02-01' - platform_date AS age,
         CASE WHEN settlement_date - platform_date <= 30 THEN greatest(settlement_date - platform_date, 0) END AS lag
  FROM pairs WHERE lower(type) = 'payment'
), past AS (SELECT lag FROM paid WHERE age BETWEEN 31 AND 62),
waiting AS (SELECT * FROM paid WHERE age > 0 AND (settlement_date IS NULL OR settlement_date >= DATE '2025-02-01')),
days AS (SELECT CAST(unnest(range(30)) AS INTEGER) AS k), ages AS (SELECT DISTINCT age FROM waiting),
shares AS (
  SELECT age, k, coalesce((SELECT count(*) FROM past WHERE lag = age + k) / nullif((SELECT count(*) FROM past WHERE lag IS NULL OR lag >= age), 0), 0) AS share
  FROM ages, days
)
SELECT DATE '2025-02-01' + k AS day,
       coalesce((SELECT sum(CAST(w.gross_amount AS DOUBLE) * s.share) FROM waiting w JOIN shares s ON w.age = s.age WHERE s.k = days.k), 0) AS expected_gross,
       coalesce((SELECT sum(gross_amount) FROM waiting WHERE settlement_date = DATE '2025-02-01' + days.k), 0) AS actual_gross
FROM days
"""

STATEMENTS = {
    "cash_forecast": CASH_FORECAST,
    "refund_origins": REFUND_ORIGINS,
    "net_settlements": NET_SETTLEMENTS,
    "money_in_transit": MONEY_IN_TRANSIT,
    "settlement_gaps": SETTLEMENT_GAPS,
    "close_totals": CLOSE_TOTALS,
}
