"""Generated text against plain-Python statements of the number-reading rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from incident_lake.functions import casualty_count, lenient_int, parse_us_date

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?", re.ASCII)
WHOLE = re.compile(r"[+-]?\d+", re.ASCII)
WIDE = Context(prec=200)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Digits, signs, a decimal point, exponents, letters and three kinds of white space.
ALPHABET = "0123456789+-.eEx \t\u00a0"
texts = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=8),
    st.from_regex(DECIMAL, fullmatch=True),
    st.sampled_from(["\u0661", "\u0660", " 7\u00a0", "1e10", "0.9999999999999999999", "-.99999999999999999999", "2147483648", "-2147483648", "NaN", "1d", "0x1p3"]),
)


def casualty_rule(s):
    if s is None:
        return 0
    t = s.strip()
    if not DECIMAL.fullmatch(t):
        return 0
    v = Decimal(t)
    if "e" in t.lower():  # written with an exponent, it is first read to 18 decimals
        v = v.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP, context=WIDE)
    v = int(v)
    return v if INT_MIN <= v <= INT_MAX else 0


def whole_rule(s):
    if s is None:
        return None
    t = s.strip()
    if not WHOLE.fullmatch(t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=300))
def test_number_readers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", casualty_count(F.col("v")).alias("c"), lenient_int(F.col("v")).alias("w")).collect()
    got = {r["i"]: (r["c"], r["w"]) for r in rows}
    for i, v in enumerate(values):
        assert got[i] == (casualty_rule(v), whole_rule(v)), repr(v)


def _us_text(m, d, y, pad):
    return f"{m:02d}/{d:02d}/{y:04d}" if pad else f"{m}/{d}/{y}"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.tuples(st.dates(min_value=dt.date(1000, 1, 1)), st.booleans()), min_size=1, max_size=300))
def test_us_dates_parse_to_the_calendar_date(spark, days):
    values = [_us_text(d.month, d.day, d.year, pad) for d, pad in days]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    value, check = parse_us_date(F.col("v"))
    got = {r["i"]: r["d"] for r in df.where(check).select("i", value.alias("d")).collect()}
    assert got == {i: d for i, (d, _) in enumerate(days)}


@pytest.mark.parametrize("text", ["2/30/2024", "13/1/2024", "0/10/2024", "2/29/2023", "1/1/24", "1-1-2024", " 1/1/2024"])
def test_impossible_us_dates_fail(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    value, check = parse_us_date(F.col("v"))
    with pytest.raises(PySparkException):
        df.where(check).select(value).collect()
