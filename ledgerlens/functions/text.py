"""String cleaning and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000 to U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def lower_label(c: Column | str) -> Column:
    """Stripped, lower-cased label used to compare types ('PAYMENT ' is 'payment')."""
    return F.lower(strip_ws(c))


def spaced_label(c: Column | str) -> Column:
    """'TIMING_GAP' becomes 'TIMING GAP'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, "_", " ")
