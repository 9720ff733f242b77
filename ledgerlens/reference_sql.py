"""All reference SQL statements by query name (DuckDB dialect).

They state, independently of the Spark code, what each query returns over
the landed tables registered as views named landed_files, ledger_lines and
bank_lines.
"""

from __future__ import annotations


def reference_statements() -> dict[str, str]:
    from ledgerlens.operators.clearing_sql import STATEMENTS as clearing
    from ledgerlens.operators.sql_reference import STATEMENTS as derived
    from ledgerlens.sources.sql_reference import STATEMENTS as inputs

    return {**inputs, **derived, **clearing}
