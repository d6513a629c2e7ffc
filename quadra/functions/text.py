"""Text normalisation for categorical fields typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: str | Column) -> Column:
    """Text without surrounding white space (Unicode white space included)."""
    return F.trim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def strip_lower(c: str | Column) -> Column:
    """Lower-case text without surrounding white space.

    Plain ``trim`` removes only spaces; tabs and other white space are
    passed as the explicit character set.
    """
    return F.lower(strip_space(c))


def _normalise_literal(value: str) -> str:
    return str(value).strip().lower()


def offer_matches(c: str | Column, offer: str) -> Column:
    """True when the offer column equals ``offer`` ignoring case and surrounding white space.

    A NULL offer never matches (the comparison is NULL, which filters drop).
    """
    return strip_lower(c) == F.lit(_normalise_literal(offer))
