"""Error expressions for forecasts on the original price scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor of the denominator of the mean absolute percentage error (double machine epsilon).
MAPE_FLOOR = 2.220446049250313e-16
# Floor of the denominator of the per-row absolute percentage error.
APE_FLOOR = 1e-8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_pct_error(y: str | Column, p: str | Column, floor: float = APE_FLOOR) -> Column:
    """``100 * |y - p| / max(|y|, floor)``; NULL when either side is NULL."""
    y, p = _col(y), _col(p)
    # greatest() skips NULLs, so the NULL check on y is explicit.
    return F.when(
        y.isNotNull() & p.isNotNull(),
        F.lit(100.0) * F.abs(y - p) / F.greatest(F.abs(y), F.lit(floor)),
    )


def mape_sum_terms(y: str | Column, p: str | Column) -> Column:
    """Per-row term of the MAPE (a fraction, not a percentage); NULL unless both sides exist."""
    y, p = _col(y), _col(p)
    return F.when(
        y.isNotNull() & p.isNotNull(),
        F.abs(y - p) / F.greatest(F.abs(y), F.lit(MAPE_FLOOR)),
    )
