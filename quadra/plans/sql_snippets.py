"""DuckDB expressions used by the reference SQL of the jobs (tests compare against them).

They restate the column rules of ``quadra.functions`` in DuckDB's dialect.
"""

from __future__ import annotations


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def number_text(col: str) -> str:
    """Number-text rule: plain decimal text, else NULL; NaN/inf/overflow -> NULL."""
    s = strip(f"CAST({col} AS VARCHAR)")
    val = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite({val}) THEN {val} END)"
    )


def finite(col: str) -> str:
    return f"(CASE WHEN isfinite({col}) THEN CAST({col} AS DOUBLE) END)"


def ratio(num: str, den: str) -> str:
    q = f"({num}) / NULLIF({den}, 0)"
    return f"(CASE WHEN isfinite({q}) THEN {q} END)"


def month_rule(ano: str = "ano", mes: str = "mes") -> str:
    y = f"coalesce({finite(ano)}, 1970.0)"
    m = f"coalesce({finite(mes)}, 1.0)"
    return (
        f"(CASE WHEN {y} >= 1678 AND {y} < 2262 AND {m} >= 1 AND {m} < 13 "
        f"THEN make_date(CAST(trunc({y}) AS INTEGER), CAST(trunc({m}) AS INTEGER), 1) END)"
    )


def offer_is(col: str, offer: str) -> str:
    return f"(lower({strip(col)}) = '{offer.strip().lower()}')"
