"""Typed-field parsing agrees with a plain statement of the rules on random text."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockbook.functions import parse as P

# Random made-up field text: digits, signs, points, exponents, spaces and junk.
TEXT = st.text(alphabet="0123456789+-.eE _,x", min_size=0, max_size=14)
WS = "[ \t\n\x0b\f\r]*"


def int_rule(s):
    if not re.fullmatch(WS + r"[+-]?[0-9]+" + WS, s):
        return ("bad", None)
    v = int(s.strip(" \t\n\x0b\f\r"))
    return ("ok", v) if -(2**31) <= v < 2**31 else ("range", None)


def amount_rule(s):
    if not re.fullmatch(WS + r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + WS, s):
        return ("bad", None)
    try:
        exact = Decimal(s.strip(" \t\n\x0b\f\r"))
    except InvalidOperation:
        return ("bad", None)
    if exact < 0:
        return ("range", None)
    if exact == 0 or exact.adjusted() < -3:
        return ("ok", Decimal("0.00"))
    cents = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if exact.adjusted() < 30 else None
    if cents is None or cents >= Decimal("10000000000000"):
        return ("range", None)
    return ("ok", cents)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_parsers_follow_the_rules(spark, texts):
    texts = texts + ["1e3", " 7 ", "0.005", "-0.001", "-0", "9999999999999.995", "2147483648", "1e-9999", "5.", "0e99", " 0.0E+99999999999 ", "1e-99999999999", "-1e-99999999999", "0.00e-5", "1e99"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        "s",
        P.int_form("s").alias("i_ok"),
        P.int_value("s").alias("i"),
        P.amount_form("s").alias("a_ok"),
        P.amount_negative("s").alias("a_neg"),
        P.amount_value("s").alias("a"),
    ).collect()
    for r in rows:
        ik, iv = int_rule(r.s)
        got_i = "bad" if not r.i_ok else ("range" if r.i is None else "ok")
        assert (got_i, r.i if got_i == "ok" else None) == (ik, iv), r.s
        ak, av = amount_rule(r.s)
        got_a = "bad" if not r.a_ok else ("range" if r.a_neg or r.a is None else "ok")
        assert (got_a, r.a if got_a == "ok" else None) == (ak, av), r.s
