"""Parsing of numbers and dates held as text.

ANSI mode is on, so every parse uses ``try_cast`` and a pattern check first:
Java's number parser would otherwise accept forms such as ``1d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bomwise.functions.text import _col, strip_ws

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

DEC6 = "decimal(18,6)"
DEC38 = "decimal(38,6)"


def _text_like(c: Column | str, pattern: str) -> Column:
    """The cell without outer white space if it has the given form, else NULL; most cells have it as they are."""
    c, s = _col(c), strip_ws(c)
    return F.when(c.rlike(pattern), c).when(s.rlike(pattern), s)


def _numeric_text(c: Column | str) -> Column:
    return _text_like(c, _NUMBER)


def lenient_quantity(c: Column | str) -> Column:
    """Stock-cell reading: NULL, blank or non-numeric is 0; numbers truncate toward zero."""
    s = _numeric_text(c)
    return F.coalesce(s.try_cast("double").try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_decimal6(c: Column | str) -> Column:
    """Exact decimal with six places (rounded half up); NULL when not a number."""
    return _numeric_text(c).try_cast(DEC6)


def parse_decimal(c: Column | str) -> Column:
    """The number in the text as decimal(38,10), NULL when it is not a number."""
    return _numeric_text(c).try_cast("decimal(38,10)")


def whole_of(d: Column | str) -> Column:
    """A parsed decimal as bigint when it is whole, else NULL."""
    d = _col(d)
    return F.when(d.isNotNull() & (d == F.floor(d)), d.try_cast("bigint"))


def parse_whole(c: Column | str) -> Column:
    """The whole number in the text as bigint, NULL when the text is not whole.

    Jobs that read a cell several times first add :func:`parse_decimal` as a
    column and apply :func:`whole_of` to it, so the text is parsed once.
    """
    return whole_of(parse_decimal(c))


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly as yyyy-mm-dd; NULL otherwise."""
    return _text_like(c, _ISO_DATE).try_cast("date")
