"""Exact decimal money: parsing text amounts and rendering currency strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws
from ledgerlens.schemas import MONEY

# Plain decimal number: optional sign, digits, optional point and fraction,
# optional exponent. Thousands separators, currency signs, inf and nan fail.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# The usual form, which decimal(18,2) holds as it is.
PLAIN_PATTERN = r"^-?[0-9]{1,16}\.[0-9]{2}\z"
# A zero mantissa is zero whatever the exponent; Spark's decimal cast cannot
# represent forms such as '0E40', so they are recognised first.
ZERO_PATTERN = r"^[+-]?0+(\.0*)?([eE][+-]?[0-9]+)?$"

# Past the 18 fraction digits that the exact decimal holds, only whether anything follows matters.
LONG_FRACTION = r"^([^.]*\.[0-9]{17})[0-9]*[1-9][0-9]*"


def parse_amount(c: Column | str) -> Column:
    """Text amount to decimal(18,2), rounded half-even; null when not a number
    or beyond decimal(18,2)."""
    text = F.col(c) if isinstance(c, str) else c
    s = strip_ws(text)
    # A 1 as the 18th digit stands for all that follows, so a cut-off tail can't make a tie or round twice.
    cut = F.when(F.length(s) > 19, F.regexp_replace(s, LONG_FRACTION, "$11")).otherwise(s)
    exact = cut.try_cast("decimal(38,18)")
    return (F.when(text.rlike(PLAIN_PATTERN), text.try_cast(MONEY))
            .when(s.rlike(ZERO_PATTERN), F.lit(0).cast(MONEY))
            .when(s.rlike(AMOUNT_PATTERN), F.bround(exact, 2).try_cast(MONEY)))


def money_text(c: Column | str) -> Column:
    """Absolute amount as '$1,234.50'; null renders as '$0.00'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("$"), F.format_number(F.abs(F.coalesce(col, F.lit(0))), 2))


def signed_money_text(c: Column | str, null_text: str = "—") -> Column:
    """Signed amount as '$1,234.50' or '-$150.00'; null renders as a dash."""
    col = F.col(c) if isinstance(c, str) else c
    body = F.concat(F.lit("$"), F.format_number(F.abs(col), 2))
    return (F.when(col.isNull(), F.lit(null_text))
            .when(col < 0, F.concat(F.lit("-"), body))
            .otherwise(body))


def plain_amount_text(c: Column | str) -> Column:
    """Amount with two decimals and no grouping ('-150.00'), for CSV export."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(28,2)").cast("string")
