"""Scalar rules against independent Python versions, on generated inputs."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from possum.functions import cents_to_amount, clean_payment_method, parse_offset_timestamp

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

stamps = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60)


def _text(local: dt.datetime, minutes: int, t_form: bool) -> str:
    sign = "-" if minutes < 0 else "+"
    off = f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
    if t_form:
        return local.strftime("%Y-%m-%dT%H:%M:%S.") + f"{local.microsecond // 1000:03d}" + off
    return local.strftime("%Y-%m-%d %H:%M:%S") + off


@SETTINGS
@given(st.lists(st.tuples(stamps, offsets, st.booleans()), min_size=1, max_size=30))
def test_offset_timestamps_match_python(spark, cases):
    texts = [_text(local, m, t) for local, m, t in cases]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(parse_offset_timestamp("s")).collect()]
    want = []
    for local, m, t in cases:
        wall = local.replace(microsecond=(local.microsecond // 1000) * 1000 if t else 0)
        want.append(wall - dt.timedelta(minutes=m))
    assert got == want


ZS = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Zs"]
pieces = st.lists(st.sampled_from(ZS + ["\t", "card", "Cash", " ", "gift card", "é"]), max_size=6)


@SETTINGS
@given(st.lists(pieces, min_size=1, max_size=30))
def test_payment_cleaning_matches_unicode_categories(spark, values):
    texts = ["".join(p) for p in values]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(clean_payment_method("s")).collect()]

    def clean(s: str):
        i, j = 0, len(s)
        while i < j and unicodedata.category(s[i]) == "Zs":
            i += 1
        while j > i and unicodedata.category(s[j - 1]) == "Zs":
            j -= 1
        return s[i:j] or None

    assert got == [clean(s) for s in texts]


@SETTINGS
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=30))
def test_cents_to_amount_is_exact(spark, cents):
    df = spark.createDataFrame([(c,) for c in cents], "c int")
    got = [r[0] for r in df.select(cents_to_amount("c")).collect()]
    assert got == [Decimal(c).scaleb(-2) for c in cents]
