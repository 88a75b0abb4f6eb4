"""Column expressions checked against plain-Python definitions on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions import fields, is_strict_int32, strict_int32, strip_one_trailing_cr

# Characters that make integer parsing go wrong: signs, spaces, line ends,
# a decimal point, Unicode digits (Arabic-Indic three, fullwidth five) and
# the Unicode minus sign.
ALPHABET = "0123456789+- \t\r\n.x٣５−,"


def py_strict(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    n = int(text)
    return n if -2**31 <= n <= 2**31 - 1 else None


def py_strip(text: str) -> str:
    return text[:-1] if text.endswith("\r") else text


def test_strict_integers_match_python(spark):
    edge = ["0", "+0", "-0", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
            "12\r", "12\n", " 12", "12 ", "", "+", "-", "1.5", "0x1F", "1,000", "−5", "٣", "５",
            "9" * 40, "0" * 40 + "1"]

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=200))
    def check(texts):
        texts = texts + edge
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = df.select("t", strict_int32("t").alias("n"), is_strict_int32("t").alias("ok"),
                        strip_one_trailing_cr("t").alias("s")).collect()
        for r in got:
            want = py_strict(r["t"])
            assert r["n"] == want, r
            assert r["ok"] == (want is not None), r
            assert r["s"] == py_strip(r["t"]), r

    check()


def test_fields_keep_empty_and_trailing(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), (",",), ("x",)], "t string")
    got = [r["f"] for r in df.select(fields("t").alias("f")).collect()]
    assert got == [["a", "", "b", ""], [""], ["", ""], ["x"]]
    assert [r[0] for r in df.select(F.size(fields("t"))).collect()] == [4, 1, 2, 1]
