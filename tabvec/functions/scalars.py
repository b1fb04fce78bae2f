"""String parsing and recoding expressions used by the film and people jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then digits with an optional '.' and fraction, or '.' and digits.
LENIENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Four ASCII digits in the last parentheses, followed only by blanks.
TRAILING_YEAR = r"\(([0-9]{4})\) *\z"

# Gender codes recoded by the people job; anything else becomes UNKNOWN_GENDER.
GENDER_WORDS = {"M": "Male", "F": "Female"}
UNKNOWN_GENDER = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text to a 32-bit integer without failing: trim blanks, allow a sign and a decimal
    fraction (cut toward zero); anything else, or a value out of range, gives null."""
    t = F.trim(_col(c))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(t.rlike(LENIENT_NUMBER), F.concat(sign, digits).try_cast("int"))


def first_paren_year(title: Column | str) -> Column:
    """Year as the film ETL reads it: the text after the first '(' up to the next '(' or ')',
    read with :func:`lenient_int`. '(500) X (2009)' gives 500 and 'X (Alt) (2004)' gives null."""
    after_open = F.get(F.split(_col(title), r"\("), 1)
    inside = F.get(F.split(after_open, r"\)"), 0)
    return lenient_int(inside)


def trailing_year(title: Column | str) -> Column:
    """Year as the four digits in the title's last parentheses, only blanks after them."""
    t = _col(title)
    return F.when(t.rlike(TRAILING_YEAR), F.regexp_extract(t, TRAILING_YEAR, 1).cast("int"))


def recode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Exact, case-sensitive recoding; unmatched values and null give ``default``."""
    c = _col(c)
    items = list(mapping.items())
    expr = F.when(c == items[0][0], F.lit(items[0][1]))
    for code, word in items[1:]:
        expr = expr.when(c == code, F.lit(word))
    return expr.otherwise(F.lit(default))


def recode_gender(c: Column | str) -> Column:
    return recode(c, GENDER_WORDS, UNKNOWN_GENDER)


def join_with(sep: str, *parts: Column | str) -> Column:
    """Parts joined by ``sep``, unchanged; null if any part is null (``concat``, not ``concat_ws``)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)
