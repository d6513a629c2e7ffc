"""Time-series features per entity: lags, moving means, complete rows, audits.

Windows partition by the entity id and order by time.  All features of one
table are produced in one ``select``, so Spark plans one exchange, one sort
and one window operator for all of them.  An aggregated panel has one row per
id and month, so its windows stay small.  In a supplied panel one id may hold
any number of rows (those without a key, for example):
``add_lags_rolling_chunked`` cuts its windows by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.functions import month_index
from quadra.operators.ids import sorted_positions

# Measures that get lag and moving-mean features when present, in this order.
LAG_BASE = ["preco_m2", "quartos", "suites", "banheiros", "vagas", "area_m2"]


def lag_base(df: DataFrame, candidates: list[str] | None = None) -> list[str]:
    return [c for c in (candidates or LAG_BASE) if c in df.columns]


def feature_names(base: list[str]) -> list[str]:
    return [f"{c}_{s}" for c in base for s in ("L1", "L2", "MA3")]


def add_lags_rolling(
    df: DataFrame,
    id_col: str | list[str] = "id",
    order: list[str] | None = None,
    base: list[str] | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add ``<c>_L1``, ``<c>_L2`` and ``<c>_MA3`` for each base measure.

    Lags count rows, not months, and do not skip NULLs.  The moving mean is
    the mean of non-NULL values over the current row and the two before it,
    or, with ``include_current=False``, over the three rows before it.
    """
    order = order or ["date"]
    base = base if base is not None else lag_base(df)
    w = Window.partitionBy(id_col).orderBy(*[F.col(c) for c in order])
    frame = w.rowsBetween(-2, 0) if include_current else w.rowsBetween(-3, -1)
    new: list[Column] = []
    for c in base:
        new += [
            F.lag(c, 1).over(w).alias(f"{c}_L1"),
            F.lag(c, 2).over(w).alias(f"{c}_L2"),
            F.avg(c).over(frame).alias(f"{c}_MA3"),
        ]
    return df.select("*", *new)


def prior_means(
    df: DataFrame, id_col: str = "id", order: list[str] | None = None, base: list[str] | None = None
) -> DataFrame:
    """Moving means over the three previous rows only (leak-free), one column per measure."""
    order = order or ["date"]
    base = base if base is not None else lag_base(df)
    w = Window.partitionBy(id_col).orderBy(*[F.col(c) for c in order]).rowsBetween(-3, -1)
    return df.select(*[F.col(c) for c in [id_col, *order]], *[F.avg(c).over(w).alias(f"{c}_MA3") for c in base])


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without a NULL (or NaN) in any column."""
    return df.dropna(how="any", subset=[f"`{c}`" if "." in c else c for c in df.columns])


def numeric_features(df: DataFrame, exclude: list[str]) -> list[str]:
    """Numeric columns of ``df`` in table order, except ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def leak_identity_count(df: DataFrame, target: str = "preco_m2") -> DataFrame:
    """``n_rows`` and how many rows satisfy target = 3*MA3 - L1 - L2 (relative 1e-6)."""
    y = F.col(target)
    rebuilt = 3 * F.col(f"{target}_MA3") - F.col(f"{target}_L1") - F.col(f"{target}_L2")
    hit = F.abs(y - rebuilt) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(y))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(hit, F.lit(1))).alias("n_identity"),
    )


def coverage(panel: DataFrame, id_col: str = "id") -> DataFrame:
    """Per id: first and last month, panel rows and calendar months missing in between."""
    span = month_index(F.max("date")) - month_index(F.min("date")) + 1
    present = F.count_distinct(month_index(F.col("date")))
    return panel.groupBy(id_col).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        (span - present).cast("long").alias("n_missing"),
    )


def duplicate_keys(df: DataFrame, id_col: str = "id", order_col: str = "line_no") -> DataFrame:
    """``(id, date)`` pairs held by two or more rows, with their count and first line."""
    return (
        df.groupBy(id_col, "date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(order_col).alias(f"min_{order_col}"))
        .filter(F.col("n_rows") >= 2)
    )


def gap_audit(df: DataFrame, id_col: str = "id", order: list[str] | None = None) -> DataFrame:
    """Per id: rows, lag steps that jump over missing months, and steps within one month."""
    order = order or ["date", "line_no"]
    months = df.select(id_col, *order, month_index(F.col("date")).alias("_m"))
    lagged = add_lags_rolling_chunked(months, id_col, order, ["_m"])
    steps = lagged.select(id_col, (F.col("_m") - F.col("_m_L1")).alias("_d"))
    return steps.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_d") > 1, 1)).alias("n_gap"),
        F.count(F.when(F.col("_d") == 0, 1)).alias("n_same_month"),
    )


def add_lags_rolling_chunked(
    df: DataFrame,
    id_col: str = "id",
    order: list[str] | None = None,
    base: list[str] | None = None,
    include_current: bool = True,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Same features as ``add_lags_rolling`` with no window partition much larger than ``chunk_rows``.

    The rows are sorted by ``(id, order...)`` across all tasks and numbered.
    Chunks of consecutive rows get windows of their own, and each chunk's last
    rows are carried into the next one, where lags and means look back at
    them.  ``order`` must make the order total within an id.
    """
    order = order or ["date"]
    depth = 2 if include_current else 3
    if chunk_rows < depth:
        raise ValueError(f"chunk_rows must be at least {depth}")
    placed = sorted_positions(df, [F.col(id_col), *[F.col(c) for c in order]], "_qp")
    chunk = F.floor(F.col("_qp") / F.lit(chunk_rows))
    own = placed.withColumns({"_qc": chunk, "_carried": F.lit(False)})
    last = placed.where(F.pmod("_qp", F.lit(chunk_rows)) >= chunk_rows - depth)
    rows = own.unionByName(last.withColumns({"_qc": chunk + 1, "_carried": F.lit(True)}))
    base = base if base is not None else lag_base(df)
    return add_lags_rolling(rows, ["_qc", id_col], ["_qp"], base, include_current).where("NOT _carried").drop("_qp", "_qc", "_carried")
