"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from quadra.functions.numbers import finite_or_null, number_from_text, safe_ratio
from quadra.functions.dates import month_from_parts, month_label, day_label, month_index
from quadra.functions.text import strip_lower, offer_matches
from quadra.functions.errors import (
    MAPE_FLOOR,
    APE_FLOOR,
    abs_pct_error,
    mape_sum_terms,
)

__all__ = [
    "finite_or_null",
    "number_from_text",
    "safe_ratio",
    "month_from_parts",
    "month_label",
    "day_label",
    "month_index",
    "strip_lower",
    "offer_matches",
    "MAPE_FLOOR",
    "APE_FLOOR",
    "abs_pct_error",
    "mape_sum_terms",
]
