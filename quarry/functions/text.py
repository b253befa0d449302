"""Splitting, tokenising and strict parsing of text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: $ would also match before a final line feed.
# A plain decimal number: digits, optionally a point and more digits (no sign, no exponent).
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# A calendar date written year-month-day with optional zero padding of month and day.
YMD_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields (also trailing ones)."""
    return F.split(_col(c), re.escape(sep), -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split array, or null when the line is shorter."""
    return F.get(parts, i)


def is_plain_decimal(c: str | Column) -> Column:
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_ymd(c: str | Column) -> Column:
    """``yyyy-M-d`` text (padding optional) to a date; anything else, or an impossible day, to null."""
    c = _col(c)
    return F.when(c.rlike(YMD_DATE), F.try_to_date(c, "yyyy-M-d"))


def tokens(c: str | Column, keep_empty: bool = False) -> Column:
    """Words of a line split on the space character only, empty tokens dropped.

    Tabs, newlines, case and punctuation stay inside the tokens. A null line
    gives a null array, which explodes to nothing. With ``keep_empty`` the
    split follows the JVM's ``String.split(" ")``: inner and leading empty
    tokens stay, trailing ones go, an empty line is one empty token and a
    line of spaces has none.
    """
    c = _col(c)
    if not keep_empty:
        return F.array_remove(F.split(c, " ", -1), "")
    stripped = F.regexp_replace(c, " +$", "")
    return F.when(c == F.lit(""), F.array(F.lit(""))).when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )
