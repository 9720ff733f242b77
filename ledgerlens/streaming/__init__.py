"""Continuous reconciliation over landed lines with Structured Streaming.

Lines of both sides arrive as one stream of Parquet files in a landing folder.
Each micro-batch updates per-file verdicts, daily settlement volumes, pair
statuses, duplicate settlements and orphan refunds, keyed tables that readers
see as updated in place. Progress lives in the stream's checkpoint, and every
batch's writes are keyed by its batch id, so a restarted stream neither loses
nor double-counts a line.
"""
