"""Loading a supplied panel (for example a CSV export) for training.

The panel must carry a ``date``; an entity key (``id``, or one of
``bairro``, ``ID``, ``unidade`` to number by first appearance); and the
target ``preco_m2`` or the ``preco`` and ``area_m2`` it derives from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.functions import finite_or_null, number_from_text, safe_ratio
from quadra.operators.ids import attach_codes, first_seen_codes

# Columns tried, in order, when the panel has no ``id``.
ID_SOURCES = ["bairro", "ID", "unidade"]
# Columns that are numbers even when they arrive as text.
MEASURES = {"preco_m2", "preco", "area_m2", "quartos", "suites", "banheiros", "vagas"}
# Text columns that are keys, never measures.
KEY_TEXT = {"bairro", "ID_source", "unidade"}


class PanelSchemaError(ValueError):
    """Raised when a supplied panel lacks a required column."""


def check_panel_columns(df: DataFrame) -> None:
    cols = set(df.columns)
    if "date" not in cols:
        raise PanelSchemaError("the panel needs a 'date' column")
    if "id" not in cols and not any(c in cols for c in ID_SOURCES):
        raise PanelSchemaError("the panel needs 'id' or one of 'bairro', 'ID', 'unidade'")
    if "preco_m2" not in cols and not {"preco", "area_m2"} <= cols:
        raise PanelSchemaError("the panel needs 'preco_m2', or 'preco' and 'area_m2'")


def parse_dates(c: str, fmt: str = "yyyy-MM-dd") -> F.Column:
    """Strict date parse: a text that does not parse fails the job with its value."""
    parsed = F.try_to_date(F.col(c), fmt)
    bad = F.col(c).isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable date: "), F.col(c).cast("string")))).otherwise(parsed)


def _measure(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return number_from_text(name) if name in MEASURES else F.col(name)
    return finite_or_null(name) if isinstance(dtype, T.NumericType) else F.col(name)


def load_unit_panel(
    df: DataFrame, order_col: str = "line_no", date_format: str = "yyyy-MM-dd"
) -> DataFrame:
    """Parse dates, number entities by first appearance and derive the target.

    ``order_col`` gives the file position that defines first appearance.  A
    numeric ``ID`` is renamed ``ID_source`` so it survives beside ``id``.
    Text measures follow the number-text rule; NaN and infinities become NULL.
    """
    check_panel_columns(df)
    if "ID" in df.columns and "id" not in df.columns:
        df = df.withColumnRenamed("ID", "ID_source")
    source = None
    if "id" not in df.columns:
        candidates = ["ID_source" if c == "ID" else c for c in ID_SOURCES]
        source = next(c for c in candidates if c in df.columns)
    cols = []
    for f in df.schema.fields:
        name = f.name
        if name == "date":
            if isinstance(f.dataType, T.StringType):
                cols.append(parse_dates(name, date_format).alias(name))
            else:
                cols.append(F.col(name).cast("date").alias(name))
        elif name in (order_col, "id") or name in KEY_TEXT:
            cols.append(F.col(name))
        else:
            cols.append(_measure(df, name).alias(name))
    out = df.select(*cols)
    if source is not None:
        codes = first_seen_codes(out, source, order_col, "id")
        out = attach_codes(out, codes, source, "id")
        ordered = []
        for c in df.columns:
            ordered.append(c)
            if c == source:
                ordered.append("id")
        out = out.select(*ordered)
    if "preco_m2" not in out.columns:
        out = out.withColumn("preco_m2", safe_ratio("preco", "area_m2"))
    return out
