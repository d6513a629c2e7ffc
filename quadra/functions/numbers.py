"""Lenient numeric coercion.

Scraped feeds deliver prices as free text ("R$ 1.234.567", "450000,00",
"sob consulta", "inf").  Only plain decimal numbers are accepted; anything
else becomes NULL instead of failing the job, so one bad feed cannot stop a
run over the whole table.  NaN and infinities are turned into NULL as well,
because Spark's ``avg`` would propagate NaN where a missing value is meant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadra.functions.text import strip_space

# Optional sign, digits with at most one '.', at least one digit, optional exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """The double value of ``c``, or NULL when it is NULL, NaN or infinite."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def number_from_text(c: str | Column) -> Column:
    """Parse number text: white space around is ignored, anything else gives NULL.

    Text columns are stripped of surrounding white space and must match
    ``NUMBER_TEXT_PATTERN``; overflowing values (``1e999``) give NULL.
    Numeric columns are passed through ``finite_or_null``.
    """
    s = strip_space(_col(c))
    parsed = F.when(s.rlike(NUMBER_TEXT_PATTERN), s.try_cast("double"))
    return finite_or_null(parsed)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; NULL when either side is NULL, ``den`` is zero or the result is not finite."""
    return finite_or_null(F.try_divide(_col(num), _col(den)))
