"""Date parsing and calendar helpers. Instants are UTC throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

# 'yyyy-MM-dd', or that date and 'HH:mm:ss' joined by 'T' or a space, with an
# optional fraction of a second and an optional 'Z' or +HH:MM / -HH:MM offset.
DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_instant(c: Column | str) -> Column:
    """Text date or date-time to a UTC timestamp; null when missing, in another
    form ('01/13/2025') or impossible ('2025-02-30'). No offset means UTC.

    The session's time zone must be UTC (see session.use_utc): text without a 'Z' is cast several times as fast.
    """
    text = F.col(c) if isinstance(c, str) else c
    stripped = strip_ws(text)
    cast = lambda s: F.replace(s, F.lit("Z"), F.lit("")).try_cast("timestamp")
    # most text has no white space around it, and is parsed without looking for any
    return F.when(text.rlike(DATE_PATTERN[:-1] + r"\z"), cast(text)).when(stripped.rlike(DATE_PATTERN), cast(stripped))


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of a UTC instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def month_name(d: Column | str, months_ahead: int = 0, unknown: str = "the reporting period") -> Column:
    """'January 2025' for the month of d (plus months_ahead); a phrase when d is null."""
    col = F.col(d) if isinstance(d, str) else d
    shifted = F.add_months(col, months_ahead) if months_ahead else col
    return F.coalesce(F.date_format(shifted, "MMMM yyyy"), F.lit(unknown))


def iso_date_text(d: Column | str) -> Column:
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "yyyy-MM-dd")
