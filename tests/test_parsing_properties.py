"""Number parsing agrees with a plain-Python statement of the rules on random text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions.text import non_blank, parse_double, parse_int

INT_RE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RE = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)")
# Characters that count as white space: ASCII controls, space and the Unicode
# space separators except the no-break ones (U+00A0, U+2007, U+202F).
WHITESPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2028\u2029\u205f\u3000") | {
    chr(c) for c in range(0x2000, 0x200B) if c != 0x2007}


def int_rule(text: str) -> int:
    if not INT_RE.fullmatch(text):
        return 0
    value = int(text)
    return value if -2**31 <= value < 2**31 else 0


def double_rule(text: str) -> float:
    body = text.strip("".join(chr(c) for c in range(0x21)))
    if not DOUBLE_RE.fullmatch(body):
        return 0.0
    body = body.rstrip("fFdD") if body[-1] in "fFdD" and not body.endswith("Infinity") else body
    return float(body.replace("Infinity", "inf"))


pieces = st.sampled_from(["", "+", "-", "1", "07", "2147483647", "2147483648", ".", "5", "e", "E3",
                          "-2", " ", "\t", "\r", "\n", "\u3000", "\u00a0", "\u2007", "\u2028", "NaN",
                          "Infinity", "inf", "d", "f", "x", "0x1", "\uff11"])
texts = st.lists(pieces, max_size=5).map("".join)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=40))
def test_number_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", parse_int(F.col("t")).alias("i"), parse_double(F.col("t")).alias("d"),
                     non_blank(F.col("t")).alias("b")).collect()
    for r in rows:
        assert r["i"] == int_rule(r["t"]), r["t"]
        expected = double_rule(r["t"])
        assert (math.isnan(r["d"]) and math.isnan(expected)) or r["d"] == expected, r["t"]
        assert r["b"] == any(ch not in WHITESPACE for ch in r["t"]), r["t"]
