"""ledgerlens: payments reconciliation on Apache Spark.

The library reconciles a platform's transaction ledger with a bank's settlement
files. It validates landed files, matches ledger rows to settlements on
``transaction_id``, runs seven discrepancy detectors, grades, deduplicates,
numbers and explains the findings, and summarises each run. Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from ledgerlens.config import ReconConfig

__all__ = ["ReconConfig"]
