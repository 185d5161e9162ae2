"""Property tests: fee amounts and 17-digit times against Python's decimal and datetime."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from topuplens.functions import compact_time, fee_amount

FEE_TEXT = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,9}(\.[0-9]{0,5})? ?\Z", fullmatch=True),
    st.text(alphabet="0123456789.-+ abcN/A元", max_size=8),
)


def python_fee(text):
    t = text.strip(" ")
    import re
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FEE_TEXT, min_size=50, max_size=200))
def test_fee_amount_matches_decimal_half_up(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(fee_amount("t")).collect()]
    assert got == [python_fee(t) for t in texts]


STAMP = st.tuples(st.integers(1990, 2100), st.integers(0, 14), st.integers(0, 32), st.integers(0, 25),
                  st.integers(0, 61), st.integers(0, 61), st.integers(0, 999))


def python_time(parts):
    y, mo, d, h, mi, s, ms = parts
    try:
        return dt.datetime(y, mo, d, h, mi, s, ms * 1000)
    except ValueError:
        return None


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(STAMP, min_size=100, max_size=300))
def test_compact_time_matches_calendar(spark, stamps):
    texts = ["%04d%02d%02d%02d%02d%02d%03d" % p for p in stamps]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(compact_time("t")).collect()]
    assert got == [python_time(p) for p in stamps]
