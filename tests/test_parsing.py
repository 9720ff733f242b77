"""Amount and date parsing against independent Python implementations."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.dates import parse_instant
from ledgerlens.functions.money import parse_amount
from ledgerlens.functions.text import WHITESPACE

MAX_MONEY = Decimal("9999999999999999.99")


def expected_amount(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    except InvalidOperation:
        return None
    return v if abs(v) <= MAX_MONEY else None


def expected_instant(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"
                     r"(Z|[+-][0-9]{2}:[0-9]{2})?)?", s)
    if not m:
        return None
    date, time, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{date}T{time or '00:00:00'}")
    except ValueError:
        return None
    if frac:
        base = base.replace(microsecond=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,20}(\.[0-9]{0,4})?[ \t]?\Z"),
    st.from_regex(r"\A[0-9]{1,3}[eE][+-]?[0-9]{1,2}\Z"),
    st.sampled_from(["abc", "1,234.50", "$12.00", "inf", "nan", "", " ", ".5", "--1", "1e", "147.005",
                     "147.015", "-0.005", "9999999999999999.994", "9999999999999999.995"]),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_amounts_parse_like_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_amount("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_amount(t), t


date_text = st.one_of(
    st.none(),
    st.builds(lambda d, sep, h, f, z: f"{d}{sep}{h}{f}{z}",
              st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)).map(str),
              st.sampled_from(["T", " "]),
              st.times().map(lambda t: t.strftime("%H:%M:%S")),
              st.sampled_from(["", ".000", ".5", ".123456"]),
              st.sampled_from(["", "Z", "+01:00", "-05:00", "+05:30"])),
    st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)).map(str),
    st.sampled_from(["2025-02-30", "2025-02-30 10:00:00", "01/13/2025", "2025-1-5", "2025-01-07 10:00",
                     "2024-02-29", "2025-01-31T23:30:00-05:00", " 2025-01-07\t"]),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_dates_parse_like_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_instant("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_instant(t), t
