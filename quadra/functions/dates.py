"""Month arithmetic on year/month parts and date labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years a month date may carry; outside this span the month is unknown.
MIN_YEAR = 1678
MAX_YEAR = 2261


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_from_parts(
    year: str | Column,
    month: str | Column,
    default_year: int = 1970,
    default_month: int = 1,
    month_end: bool = False,
) -> Column:
    """First day (or, with ``month_end``, last day) of the month given by the parts.

    Missing parts (NULL or NaN) take the defaults; fractions truncate toward
    zero.  Months outside 1-12 and years outside MIN_YEAR..MAX_YEAR give NULL, infinite ones too.
    """
    y_raw, m_raw = (
        F.when(c.isNull() | F.isnan(c), F.lit(float(default))).otherwise(c)
        for c, default in ((_col(year).cast("double"), default_year), (_col(month).cast("double"), default_month))
    )
    # trunc(v) lies in [lo, hi] exactly when v lies in [lo, hi + 1) for positive bounds;
    # testing the doubles keeps huge values away from the int cast.
    y_ok = (y_raw >= MIN_YEAR) & (y_raw < MAX_YEAR + 1)
    m_ok = (m_raw >= 1) & (m_raw < 13)
    first = F.make_date(
        y_raw.cast("int"), m_raw.cast("int"), F.lit(1)
    )
    d = F.when(y_ok & m_ok, first)
    return F.last_day(d) if month_end else d


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def day_label(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_index(c: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month``), for month differences."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d)
