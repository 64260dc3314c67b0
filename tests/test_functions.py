"""Number parsing and UTC buckets against plain Python on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from threadscope.functions.columns import (
    hour_start_utc,
    iso_weekday,
    parse_int64,
    utc_date,
    utc_day_of_month,
    utc_hour,
    week_start,
)

PADDING = " \t\r\n"


def python_parse(text):
    if text is None:
        return None
    t = text.strip(PADDING)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -(2**63) <= value < 2**63 else None


number_text = st.one_of(
    st.none(),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.builds(
        lambda pre, n, post: pre + n + post,
        st.text(alphabet=PADDING, max_size=3),
        st.one_of(st.integers().map(str), st.from_regex(r"[+-]?[0-9]{1,3}(\.[0-9])?", fullmatch=True)),
        st.text(alphabet=PADDING, max_size=3),
    ),
    st.text(alphabet="0123456789+-. eEx\t", max_size=8),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_parse_int64_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(parse_int64("s").alias("v")).collect()]
    assert got == [python_parse(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-(2**33), max_value=2**34), min_size=1, max_size=40))
def test_utc_buckets_match_python(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "t long")
    rows = df.select(
        utc_date("t").alias("d"),
        utc_day_of_month("t").alias("dom"),
        utc_hour("t").alias("h"),
        hour_start_utc("t").alias("hs"),
        iso_weekday(utc_date("t")).alias("wd"),
        week_start(utc_date("t")).alias("ws"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for s, r in zip(seconds, rows):
        when = epoch + dt.timedelta(seconds=s)
        assert r.d == when.date()
        assert r.dom == when.day
        assert r.h == when.hour
        assert r.hs == when.replace(minute=0, second=0)
        assert r.wd == when.isoweekday()
        assert r.ws == when.date() - dt.timedelta(days=when.isoweekday() - 1)
