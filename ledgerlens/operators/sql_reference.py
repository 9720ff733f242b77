"""Reference SQL (DuckDB dialect) for matching, detectors, findings and summaries.

Statements extend the cleaned-input WITH-clause of
ledgerlens.sources.sql_reference and run over the landed tables registered as
views. The tests compare each with its Spark query.
"""

from __future__ import annotations

from ledgerlens.sources.sql_reference import CLEANED_INPUTS

MATCHING = CLEANED_INPUTS + """
, primary_s AS (
  SELECT transaction_id, settlement_id, batch_id, settlement_date, gross_amount, processor_fee,
         file_id, line_no, settlement_month
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY settlement_date NULLS FIRST,
                                     settlement_id NULLS FIRST, file_id, line_no) AS rn
        FROM bank WHERE lower(type) = 'payment')
  WHERE rn = 1
), pairs AS (
  SELECT p.*, s.settlement_id AS b_settlement_id, s.batch_id AS b_batch_id,
         s.settlement_date AS b_settled_at, s.gross_amount AS b_gross, s.processor_fee AS b_fee,
         s.file_id AS b_file_id, s.settlement_month AS b_month,
         CAST(p.transaction_date AS DATE) AS platform_date,
         CAST(s.settlement_date AS DATE) AS settlement_date,
         CASE WHEN s.file_id IS NULL THEN 'UNMATCHED_PLATFORM'
              WHEN p.transaction_month <> s.settlement_month THEN 'TIMING_GAP'
              WHEN abs(s.gross_amount - p.gross_amount) > 0.005 THEN 'AMOUNT_MISMATCH'
              ELSE 'MATCHED' END AS pair_status
  FROM platform p LEFT JOIN primary_s s ON p.transaction_id = s.transaction_id
), unknown_bank AS (
  SELECT * FROM bank b
  WHERE NOT EXISTS (SELECT 1 FROM platform p WHERE p.transaction_id = b.transaction_id)
)
"""

DETECTORS = MATCHING + """
, first_p AS (
  SELECT transaction_id, transaction_date, transaction_month, gross_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date NULLS FIRST,
                                     gross_amount NULLS FIRST, file_id, line_no) AS rn
        FROM platform)
  WHERE rn = 1
), timing_settled AS (
  SELECT b.transaction_id, f.gross_amount AS platform_amount, b.gross_amount AS bank_amount,
         CAST(b.gross_amount - f.gross_amount AS DECIMAL(18,2)) AS delta,
         CAST(f.transaction_date AS DATE) AS platform_date,
         CAST(b.settlement_date AS DATE) AS bank_date, b.batch_id AS affected_batch,
         CASE WHEN b.settlement_date >= f.transaction_date + INTERVAL 48 HOUR THEN 'CRITICAL'
              ELSE 'HIGH' END AS severity,
         b.settlement_id, b.settlement_date, b.file_id, b.line_no
  FROM bank b JOIN first_p f ON b.transaction_id = f.transaction_id
  WHERE b.settlement_month <> f.transaction_month
), cutoff AS (
  SELECT transaction_id, gross_amount AS platform_amount, NULL::DECIMAL(18,2) AS bank_amount,
         CAST(-gross_amount AS DECIMAL(18,2)) AS delta, platform_date,
         CAST(expected_settlement_date AS DATE) AS bank_date, NULL::VARCHAR AS affected_batch,
         'HIGH' AS severity, file_id, line_no
  FROM pairs
  WHERE b_file_id IS NULL
    AND CAST(transaction_date AS DATE) = last_day(CAST(transaction_date AS DATE))
    AND strftime(expected_settlement_date, '%Y-%m') <> transaction_month
  ORDER BY gross_amount DESC, transaction_id, file_id, line_no
  LIMIT 1
), contributors AS (
  SELECT file_id, line_no, transaction_id, gross_amount, processor_fee AS platform_fee,
         b_fee AS bank_fee, CAST(b_fee - processor_fee AS DECIMAL(18,2)) AS fee_delta
  FROM pairs
  WHERE b_file_id IS NOT NULL
    AND ((abs(b_fee - processor_fee) > 0 AND abs(b_fee - processor_fee) <= 0.011)
         OR (processor_fee = round_even(gross_amount * 0.029, 2)
             AND b_fee = floor(gross_amount * 0.029 * 100) * 0.01
             AND abs(round_even(gross_amount * 0.029, 2) - floor(gross_amount * 0.029 * 100) * 0.01)
                 >= 0.009))
), rounding AS (
  SELECT 'AGGREGATE' AS transaction_id, CAST(sum(fee_delta) AS DECIMAL(28,2)) AS delta,
         count(*) AS contributing_count,
         (SELECT coalesce(list(transaction_id ORDER BY transaction_id), [])
          FROM (SELECT transaction_id FROM contributors ORDER BY transaction_id LIMIT 100))
           AS contributing_transactions,
         CASE WHEN abs(sum(fee_delta)) < 1 THEN 'LOW' WHEN abs(sum(fee_delta)) <= 50 THEN 'MEDIUM'
              ELSE 'HIGH' END AS severity
  FROM contributors
  HAVING count(*) >= 1 AND abs(sum(fee_delta)) >= 0.009
), dups AS (
  SELECT b.transaction_id, o.gross_amount AS platform_amount, b.gross_amount AS bank_amount,
         b.gross_amount AS delta, CAST(o.settlement_date AS DATE) AS platform_date,
         CAST(b.settlement_date AS DATE) AS bank_date, b.batch_id AS affected_batch,
         'HIGH' AS severity, o.settlement_id AS original_settlement_id,
         b.settlement_id AS duplicate_settlement_id, b.settlement_date, b.file_id, b.line_no
  FROM bank b JOIN primary_s o ON b.transaction_id = o.transaction_id
  WHERE lower(b.type) = 'payment' AND NOT (b.file_id = o.file_id AND b.line_no = o.line_no)
), orphans AS (
  SELECT transaction_id, NULL::DECIMAL(18,2) AS platform_amount, gross_amount AS bank_amount,
         gross_amount AS delta, NULL::DATE AS platform_date,
         CAST(settlement_date AS DATE) AS bank_date, batch_id AS affected_batch,
         'CRITICAL' AS severity, settlement_id, settlement_date, file_id, line_no
  FROM unknown_bank WHERE lower(type) = 'refund'
), unmatched_s AS (
  SELECT transaction_id, NULL::DECIMAL(18,2) AS platform_amount, gross_amount AS bank_amount,
         gross_amount AS delta, NULL::DATE AS platform_date,
         CAST(settlement_date AS DATE) AS bank_date, batch_id AS affected_batch,
         'HIGH' AS severity, settlement_id, settlement_date, file_id, line_no
  FROM unknown_bank u
  WHERE NOT coalesce(lower(type) = 'refund', false)
    AND NOT EXISTS (SELECT 1 FROM orphans o WHERE o.transaction_id = u.transaction_id)
), mismatches AS (
  SELECT transaction_id, gross_amount AS platform_amount, b_gross AS bank_amount,
         CAST(b_gross - gross_amount AS DECIMAL(18,2)) AS delta, platform_date,
         CAST(b_settled_at AS DATE) AS bank_date, b_batch_id AS affected_batch,
         'MEDIUM' AS severity, b_settlement_id AS settlement_id, b_settled_at AS settlement_date,
         file_id, line_no
  FROM pairs
  WHERE b_file_id IS NOT NULL AND abs(b_gross - gross_amount) > 0.005
    AND NOT (transaction_id IN (SELECT transaction_id FROM contributors)
             AND EXISTS (SELECT 1 FROM rounding))
)
"""

_NULLS = """NULL::BIGINT AS contributing_count, NULL::VARCHAR[] AS contributing_transactions,
         NULL::VARCHAR AS original_settlement_id, NULL::VARCHAR AS duplicate_settlement_id"""

FINDINGS = DETECTORS + f"""
, found AS (
  SELECT 1 AS detector_order, transaction_id, 'TIMING_GAP' AS discrepancy_type, severity,
         platform_amount, bank_amount, CAST(delta AS DECIMAL(28,2)) AS delta, platform_date,
         bank_date, affected_batch, {_NULLS}, settlement_id, settlement_date AS settled_at,
         file_id AS source_file_id, line_no AS source_line_no
  FROM timing_settled
  UNION ALL
  SELECT 2, transaction_id, 'TIMING_GAP', severity, platform_amount, bank_amount, delta,
         platform_date, bank_date, affected_batch, {_NULLS}, NULL, NULL, file_id, line_no
  FROM cutoff
  UNION ALL
  SELECT 3, transaction_id, 'ROUNDING_DIFFERENCE', severity, NULL, NULL, delta, NULL, NULL, NULL,
         contributing_count, contributing_transactions, NULL, NULL, NULL, NULL, NULL, NULL
  FROM rounding
  UNION ALL
  SELECT 4, transaction_id, 'DUPLICATE_ENTRY', severity, platform_amount, bank_amount, delta,
         platform_date, bank_date, affected_batch, NULL, NULL, original_settlement_id,
         duplicate_settlement_id, duplicate_settlement_id, settlement_date, file_id, line_no
  FROM dups
  UNION ALL
  SELECT 5, transaction_id, 'ORPHAN_REFUND', severity, platform_amount, bank_amount, delta,
         platform_date, bank_date, affected_batch, {_NULLS}, settlement_id, settlement_date,
         file_id, line_no
  FROM orphans
  UNION ALL
  SELECT 6, transaction_id, 'UNMATCHED_SETTLEMENT', severity, platform_amount, bank_amount, delta,
         platform_date, bank_date, affected_batch, {_NULLS}, settlement_id, settlement_date,
         file_id, line_no
  FROM unmatched_s
  UNION ALL
  SELECT 7, transaction_id, 'AMOUNT_MISMATCH', severity, platform_amount, bank_amount, delta,
         platform_date, bank_date, affected_batch, {_NULLS}, settlement_id, settlement_date,
         file_id, line_no
  FROM mismatches
), graded AS (
  SELECT * REPLACE (
    CASE discrepancy_type
      WHEN 'TIMING_GAP' THEN 'HIGH' WHEN 'DUPLICATE_ENTRY' THEN 'HIGH'
      WHEN 'ORPHAN_REFUND' THEN 'CRITICAL'
      WHEN 'ROUNDING_DIFFERENCE' THEN
        CASE WHEN coalesce(contributing_count, 0) >= 10 OR abs(coalesce(delta, 0)) >= 1
             THEN 'MEDIUM' ELSE 'LOW' END
      WHEN 'UNMATCHED_SETTLEMENT' THEN ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][greatest(3, band)]
      WHEN 'AMOUNT_MISMATCH' THEN ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][greatest(2, band)]
      ELSE severity END AS severity)
  FROM (SELECT *, CASE WHEN abs(coalesce(delta, 0)) < 1 THEN 1 WHEN abs(coalesce(delta, 0)) < 100 THEN 2
                       WHEN abs(coalesce(delta, 0)) < 1000 THEN 3 ELSE 4 END AS band
        FROM found)
), deduped AS (
  SELECT * EXCLUDE (band, rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id, discrepancy_type
      ORDER BY detector_order NULLS FIRST, transaction_id NULLS FIRST, settled_at NULLS FIRST,
               settlement_id NULLS FIRST, platform_date NULLS FIRST, delta NULLS FIRST,
               source_file_id NULLS FIRST, source_line_no NULLS FIRST) AS rn
    FROM graded)
  WHERE rn = 1
), kept AS (
  SELECT * FROM deduped
  WHERE discrepancy_type IN ('TIMING_GAP', 'ROUNDING_DIFFERENCE', 'DUPLICATE_ENTRY', 'ORPHAN_REFUND')
     OR NOT EXISTS (SELECT 1 FROM deduped WHERE discrepancy_type IN
                    ('TIMING_GAP', 'ROUNDING_DIFFERENCE', 'DUPLICATE_ENTRY', 'ORPHAN_REFUND'))
), numbered AS (
  SELECT row_number() OVER (ORDER BY detector_order NULLS FIRST, transaction_id NULLS FIRST,
                            settled_at NULLS FIRST, settlement_id NULLS FIRST,
                            platform_date NULLS FIRST, delta NULLS FIRST,
                            source_file_id NULLS FIRST, source_line_no NULLS FIRST) AS seq, *
  FROM kept
)
"""

_NUMBERED_COLUMNS = """seq, printf('DISC-%05d', seq) AS discrepancy_id, transaction_id, discrepancy_type,
       severity, platform_amount, bank_amount, delta, platform_date, bank_date, affected_batch,
       contributing_count, contributing_transactions, original_settlement_id,
       duplicate_settlement_id, settlement_id"""

STATEMENTS = {
    "primary_settlements": MATCHING + """
SELECT transaction_id, settlement_id, batch_id, settlement_date, gross_amount, processor_fee,
       file_id, line_no FROM primary_s""",
    "match_pairs": MATCHING + """
SELECT file_id, line_no, transaction_id, platform_date, settlement_date,
       gross_amount AS platform_gross, b_gross AS bank_gross, b_settlement_id AS settlement_id,
       pair_status AS status FROM pairs""",
    "matched_transactions": MATCHING + """
SELECT file_id, line_no, transaction_id, platform_date, settlement_date,
       gross_amount AS platform_gross, b_gross AS bank_gross, b_settlement_id AS settlement_id
FROM pairs WHERE pair_status = 'MATCHED'""",
    "unmatched_platform": MATCHING + """
SELECT file_id, line_no, transaction_id, customer_id, type, status, transaction_date, gross_amount,
       processor_fee, net_amount, expected_settlement_date, transaction_month
FROM pairs WHERE b_file_id IS NULL""",
    "unmatched_bank": MATCHING + """
SELECT file_id, line_no, settlement_id, batch_id, transaction_id, settlement_date, type,
       gross_amount, processor_fee, net_amount, settlement_month FROM unknown_bank""",
    "pending_in_period": MATCHING + """
SELECT file_id, line_no, transaction_id, transaction_date, gross_amount FROM platform p
WHERE transaction_month = '2025-01'
  AND NOT EXISTS (SELECT 1 FROM bank b WHERE b.transaction_id = p.transaction_id)""",
    "match_counts": MATCHING + """
SELECT (SELECT count(*) FROM pairs WHERE pair_status = 'MATCHED') AS matched_count,
       (SELECT count(*) FROM pairs WHERE b_file_id IS NULL) AS unmatched_platform_count,
       (SELECT count(*) FROM unknown_bank) AS unmatched_bank_count""",
    "status_totals": MATCHING + """
, statuses AS (SELECT unnest(['MATCHED', 'TIMING_GAP', 'AMOUNT_MISMATCH', 'UNMATCHED_PLATFORM'])
               AS status)
SELECT s.status, count(p.file_id) AS pairs,
       CAST(coalesce(sum(p.gross_amount), 0) AS DECIMAL(28,2)) AS platform_gross,
       CAST(coalesce(sum(p.b_gross), 0) AS DECIMAL(28,2)) AS bank_gross
FROM statuses s LEFT JOIN pairs p ON p.pair_status = s.status GROUP BY s.status""",
    "customer_exposure": MATCHING + """
SELECT customer_id, count(*) AS pairs,
       count(*) FILTER (WHERE pair_status = 'MATCHED') AS matched,
       count(*) FILTER (WHERE pair_status = 'TIMING_GAP') AS timing_gap,
       count(*) FILTER (WHERE pair_status = 'AMOUNT_MISMATCH') AS amount_mismatch,
       count(*) FILTER (WHERE pair_status = 'UNMATCHED_PLATFORM') AS unmatched,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE pair_status = 'UNMATCHED_PLATFORM'), 0)
            AS DECIMAL(28,2)) AS unmatched_gross,
       CAST(coalesce(sum(b_gross - gross_amount) FILTER (WHERE pair_status = 'AMOUNT_MISMATCH'), 0)
            AS DECIMAL(28,2)) AS mismatch_delta
FROM pairs GROUP BY customer_id""",
    "settlement_lag_profile": MATCHING + """
SELECT strftime(platform_date, '%Y-%m') AS month, pair_status AS status,
       CAST(greatest(0, settlement_date - platform_date) AS INTEGER) AS lag_days, count(*) AS pairs
FROM pairs WHERE settlement_date IS NOT NULL GROUP BY ALL""",
    "timing_gaps_settled": DETECTORS + "SELECT * FROM timing_settled",
    "timing_gaps_cutoff": DETECTORS + "SELECT * FROM cutoff",
    "rounding_contributors": DETECTORS + "SELECT * FROM contributors",
    "rounding_difference": DETECTORS + """
SELECT transaction_id, delta, contributing_count, contributing_transactions, severity FROM rounding""",
    "duplicate_settlements": DETECTORS + """
SELECT * EXCLUDE (settlement_date) FROM dups""",
    "orphan_refunds": DETECTORS + "SELECT * FROM orphans",
    "unmatched_settlements": DETECTORS + "SELECT * FROM unmatched_s",
    "amount_mismatches": DETECTORS + "SELECT * FROM mismatches",
    "all_findings": FINDINGS + "SELECT * FROM found",
    "classify_severity": FINDINGS + "SELECT * EXCLUDE (band) FROM graded",
    "dedupe_findings": FINDINGS + "SELECT * FROM deduped",
    "primary_findings": FINDINGS + "SELECT * FROM kept",
    "number_findings": FINDINGS + f"SELECT {_NUMBERED_COLUMNS} FROM numbered",
    "type_breakdown": FINDINGS + """
SELECT discrepancy_type, count(*) AS findings FROM kept GROUP BY discrepancy_type""",
    "severity_breakdown": FINDINGS + """
, levels AS (SELECT * FROM (VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3), ('CRITICAL', 4)) t(severity, r))
SELECT l.severity, count(k.severity) AS findings
FROM levels l LEFT JOIN kept k ON k.severity = l.severity GROUP BY l.severity""",
    "variance_by_type": FINDINGS + """
SELECT replace(discrepancy_type, '_', ' ') AS type_label, count(*) AS findings,
       CAST(sum(abs(delta)) AS DECIMAL(28,2)) AS abs_delta
FROM kept GROUP BY discrepancy_type""",
    "variance_impact": FINDINGS + """
SELECT seq, replace(discrepancy_type, '_', ' ') AS type_label,
       CAST(abs(delta) AS DECIMAL(28,2)) AS abs_delta FROM numbered""",
}


_UNSETTLED = """(SELECT * FROM platform p
                 WHERE NOT EXISTS (SELECT 1 FROM bank b WHERE b.transaction_id = p.transaction_id))"""
_SURPLUS = """(SELECT count(*) - count(DISTINCT transaction_id) FROM bank WHERE lower(type) = 'payment')"""
_RATE = """CASE WHEN (SELECT count(*) FROM platform) > 0
            THEN round_even(CAST((SELECT count(*) FROM pairs WHERE pair_status = 'MATCHED') AS DOUBLE)
                            * 100 / (SELECT count(*) FROM platform), 1)
            ELSE 0.0 END"""
_VARIANCE = """CAST(coalesce((SELECT sum(gross_amount) FROM bank), 0)
                 - coalesce((SELECT sum(gross_amount) FROM platform), 0) AS DECIMAL(28,2))"""

SUMMARY_STATEMENTS = {
    "unmatched_counts": FINDINGS + f"""
SELECT (SELECT count(*) FROM {_UNSETTLED}) AS unmatched_platform_count,
       (SELECT count(*) FROM {_UNSETTLED} u
        WHERE u.transaction_id IN (SELECT transaction_id FROM kept
                                   WHERE discrepancy_type = 'TIMING_GAP')) AS unmatched_timing_count,
       (SELECT count(*) FROM orphans) + {_SURPLUS} AS unmatched_bank_count""",
    "summary": FINDINGS + f"""
, types AS (SELECT discrepancy_type, count(*) AS n FROM kept GROUP BY discrepancy_type)
SELECT '2025-01' AS period,
       (SELECT count(*) FROM platform) AS platform_transaction_count,
       (SELECT count(*) FROM bank) AS bank_settlement_count,
       (SELECT count(*) FROM pairs WHERE pair_status = 'MATCHED') AS matched_count,
       (SELECT count(*) FROM {_UNSETTLED} u WHERE u.transaction_month = '2025-01') AS pending_count,
       (SELECT count(*) FROM pairs WHERE b_file_id IS NOT NULL) AS settled_count,
       (SELECT count(*) FROM {_UNSETTLED}) AS unmatched_platform_count,
       (SELECT count(*) FROM {_UNSETTLED} u
        WHERE u.transaction_id IN (SELECT transaction_id FROM kept
                                   WHERE discrepancy_type = 'TIMING_GAP')) AS unmatched_timing_count,
       (SELECT count(*) FROM orphans) + {_SURPLUS} AS unmatched_bank_count,
       CAST(coalesce((SELECT sum(gross_amount) FROM platform), 0) AS DECIMAL(28,2)) AS platform_gross_total,
       CAST(coalesce((SELECT sum(gross_amount) FROM bank), 0) AS DECIMAL(28,2)) AS bank_gross_total,
       {_VARIANCE} AS net_variance,
       (SELECT count(*) FROM kept) AS discrepancy_count,
       coalesce((SELECT map_from_entries(list(struct_pack(k := discrepancy_type, v := n))) FROM types),
                MAP {{}}) AS discrepancy_breakdown,
       MAP {{'LOW': (SELECT count(*) FROM kept WHERE severity = 'LOW'),
             'MEDIUM': (SELECT count(*) FROM kept WHERE severity = 'MEDIUM'),
             'HIGH': (SELECT count(*) FROM kept WHERE severity = 'HIGH'),
             'CRITICAL': (SELECT count(*) FROM kept WHERE severity = 'CRITICAL')}} AS severity_breakdown,
       {_RATE} AS reconciliation_rate""",
    "headline_metrics": FINDINGS + f"""
SELECT {_VARIANCE} = 0 AND (SELECT count(*) FROM kept) = 0 AS balanced,
       (SELECT ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][max(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity))]
        FROM kept) AS worst_severity,
       CAST(coalesce((SELECT sum(delta) FROM kept WHERE discrepancy_type = 'ROUNDING_DIFFERENCE'), 0)
            AS DECIMAL(28,2)) AS rounding_gap,
       coalesce((SELECT sum(contributing_count) FROM kept
                 WHERE discrepancy_type = 'ROUNDING_DIFFERENCE'), 0) AS rounding_contributors,
       {_VARIANCE} AS net_variance,
       (SELECT count(*) FROM kept) AS discrepancy_count,
       {_RATE} AS reconciliation_rate""",
    "daily_volumes": MATCHING + """
, days AS (SELECT CAST(d AS DATE) AS day
           FROM generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) t(d))
SELECT day, strftime(day, '%b %-d') AS label,
       (SELECT count(*) FROM pairs p WHERE p.platform_date = day) AS recorded,
       (SELECT count(*) FROM pairs p WHERE p.settlement_date = day) AS settled,
       (SELECT count(*) FROM pairs p WHERE p.platform_date = day)
         - (SELECT count(*) FROM pairs p WHERE p.settlement_date = day) AS lag,
       day = last_day(day) AS is_last_day
FROM days""",
    "open_items_rollforward": MATCHING + """
, months AS (
  SELECT strftime(m, '%Y-%m') AS month
  FROM generate_series((SELECT CAST(min(transaction_month) || '-01' AS DATE) FROM pairs),
                       (SELECT CAST(greatest(max(transaction_month), max(b_month)) || '-01' AS DATE)
                        FROM pairs),
                       INTERVAL 1 MONTH) t(m)
), ends AS (
  SELECT month,
         (SELECT count(*) FROM pairs p WHERE p.transaction_month = m.month) AS opened,
         (SELECT count(*) FROM pairs p WHERE p.transaction_month <= m.month
            AND (p.b_month IS NULL OR p.b_month > m.month)) AS carried_out,
         (SELECT coalesce(sum(gross_amount), 0) FROM pairs p WHERE p.transaction_month <= m.month
            AND (p.b_month IS NULL OR p.b_month > m.month)) AS open_gross
  FROM months m
)
SELECT month, coalesce(lag(carried_out) OVER (ORDER BY month), 0) AS carried_in, opened,
       coalesce(lag(carried_out) OVER (ORDER BY month), 0) + opened - carried_out AS closed,
       carried_out, CAST(open_gross AS DECIMAL(28,2)) AS open_gross
FROM ends""",
    "batch_exposure": FINDINGS + """
SELECT affected_batch, count(*) AS findings,
       CAST(coalesce(sum(abs(delta)), 0) AS DECIMAL(28,2)) AS abs_delta,
       ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][max(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity))]
         AS worst_severity,
       list_sort(list(DISTINCT discrepancy_type)) AS types
FROM deduped GROUP BY affected_batch""",
    "approx_heavy_bank_ids": MATCHING + """
SELECT transaction_id, CAST(count(*) AS DOUBLE) AS estimated_rows,
       count(*) / (SELECT count(*) FROM bank) AS share
FROM bank GROUP BY transaction_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bank)""",
}
STATEMENTS.update(SUMMARY_STATEMENTS)
