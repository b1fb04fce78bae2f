"""Column parsers against plain-Python statements of their rules, on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tabvec.functions.scalars import first_paren_year, lenient_int, recode_gender, trailing_year


def lenient_by_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    sign = -1 if t.startswith("-") else 1
    whole = t.lstrip("+-").split(".")[0] or "0"
    value = sign * int(whole)
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def first_paren_by_rule(title):
    if title is None or "(" not in title:
        return None
    inside = re.split(r"[()]", title.split("(", 1)[1], maxsplit=1)[0]
    return lenient_by_rule(inside)


def trailing_by_rule(title):
    if title is None:
        return None
    m = re.search(r"\(([0-9]{4})\) *$", title)
    return int(m.group(1)) if m else None


pieces = st.sampled_from(["(", ")", " ", "+", "-", ".", "0", "7", "19", "2004", "99999999999", "e", "x", "–", "年"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_match_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s", lenient_int("s").alias("i"), first_paren_year("s").alias("y1"), trailing_year("s").alias("y2")
    ).collect()
    for r in rows:
        assert r.i == lenient_by_rule(r.s), r.s
        assert r.y1 == first_paren_by_rule(r.s), r.s
        assert r.y2 == trailing_by_rule(r.s), r.s


def test_worked_examples(spark):
    ages = [" 30 ", "+7", "30.7", "-30.7", ".5", "7.", "abc", "", "3e1", "99999999999", None, "30 years"]
    want = [30, 7, 30, -30, 0, 7, None, None, None, None, None, None]
    got = [r[0] for r in spark.createDataFrame([(a,) for a in ages], "a string").select(lenient_int("a")).collect()]
    assert got == want
    titles = ["Alpha (1995)", "Delta (Le Delta) (2004)", "(500) Zeta (2009)", "Eta (2006–2007)",
              "Iota (2046) (1999)", "Kappa (2003", "Epsilon", "X (1999) ", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    rows = df.select(first_paren_year("t"), trailing_year("t")).collect()
    assert [r[0] for r in rows] == [1995, None, 500, None, 2046, 2003, None, 1999, None]
    assert [r[1] for r in rows] == [1995, 2004, 2009, None, 1999, None, None, 1999, None]
    codes = spark.createDataFrame([(c,) for c in ["M", "F", "m", "f", "X", " M", "F ", "Male", "", None]], "g string")
    assert [r[0] for r in codes.select(recode_gender("g")).collect()] == ["Male", "Female"] + ["Unknown"] * 8
