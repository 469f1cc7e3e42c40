"""Text helpers for keys typed by hand.

Keys arrive with any kind of outer white space (space, tab, no-break space,
U+3000) and in mixed case. Plain ``trim`` only removes spaces, so the helpers
trim the whole set of Unicode white space characters (``trim`` with a
character set). That and ``upper`` look at every character against the whole
set, while nearly all cells are clean already; a short pattern finds those,
and they are taken as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
_ANY_WS = r"(?U)\s+"
# Visible ASCII characters only: nothing to trim. Without a-z: nothing to upper-case either.
_TRIMMED = r"\A[!-~]+\z"
_NORMAL = r"\A[!-\x60{-~]+\z"
_NOT_BLANK = f"[^{WHITE_SPACE}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space of any kind at both ends; NULL stays NULL."""
    c = _col(c)
    return F.when(c.rlike(_TRIMMED), c).otherwise(F.trim(c, F.lit(WHITE_SPACE)))


def norm_key(c: Column | str) -> Column:
    """Normalised key: outer white space removed, then upper-cased."""
    c = _col(c)
    return F.when(c.rlike(_NORMAL), c).otherwise(F.upper(F.trim(c, F.lit(WHITE_SPACE))))


def remove_ws(c: Column | str) -> Column:
    """Remove every white space character, inner ones included."""
    return F.regexp_replace(_col(c), _ANY_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the cell is NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(_NOT_BLANK)


def blank_to_null(c: Column | str) -> Column:
    """The cell with outer white space removed, NULL when nothing is left."""
    s = strip_ws(c)
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)
