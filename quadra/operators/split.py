"""Time cutoff and the train/test split by time.

The cutoff is a quantile over rows (repeated dates count), but it is
computed from the per-date row counts: the exact ``percentile`` with a
frequency argument runs over distinct dates only, which stay few (months)
however many rows the panel has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


class EmptySplitError(ValueError):
    """Raised when a time split leaves the training or the test side empty."""


def _date_us(col: str = "date"):
    return F.unix_date(F.col(col)).cast("long") * F.lit(_DAY_US)


def time_cutoff(df: DataFrame, fraction: float = 0.8, date_col: str = "date") -> DataFrame:
    """One row: the linear-interpolated ``fraction`` quantile of row dates and the side sizes.

    Columns ``cutoff`` (timestamp_ntz, to the microsecond), ``cutoff_us``
    (its exact value in microseconds, as double), ``n_rows``, ``n_train``,
    ``n_test``.
    """
    per_date = df.groupBy(F.col(date_col).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    per_date = per_date.select(_date_us("_d").alias("_us"), "_n")
    q = per_date.agg(
        F.percentile(F.col("_us"), F.lit(fraction), F.col("_n")).alias("cutoff_us"),
        F.sum("_n").alias("n_rows"),
    )
    sides = per_date.crossJoin(F.broadcast(q)).agg(
        F.first("cutoff_us").alias("cutoff_us"),
        F.first("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("_us") <= F.col("cutoff_us"), F.col("_n")).otherwise(0)).alias("n_train"),
    )
    cutoff = F.expr(f"timestampadd(MICROSECOND, CAST(floor(cutoff_us) AS BIGINT), {_EPOCH_NTZ})")
    return sides.select(
        cutoff.alias("cutoff"),
        "cutoff_us",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_train").cast("long").alias("n_train"),
        (F.col("n_rows") - F.col("n_train")).cast("long").alias("n_test"),
    )


def approx_time_cutoff(
    df: DataFrame, fraction: float = 0.8, date_col: str = "date", accuracy: int = 10_000
) -> DataFrame:
    """One row: a date among the rows at rank fraction ``fraction`` (rank error 1/accuracy).

    Uses the mergeable quantile sketch of ``percentile_approx``, so it needs
    no exact buffer however many distinct dates there are.
    """
    q = df.agg(F.percentile_approx(F.col(date_col), fraction, accuracy).alias("cutoff"))
    sides = df.select(date_col).crossJoin(F.broadcast(q)).agg(
        F.first("cutoff").alias("cutoff"),
        F.count(F.when(F.col(date_col) <= F.col("cutoff"), 1)).alias("n_train"),
        F.count(F.when(F.col(date_col) > F.col("cutoff"), 1)).alias("n_test"),
    )
    return sides


def check_sides(cut: DataFrame) -> dict:
    """Fetch the one-row cutoff summary and fail clearly if a side is empty."""
    row = cut.first()
    if row is None or not row["n_rows"]:
        raise EmptySplitError("no complete rows to split")
    if row["n_train"] == 0:
        raise EmptySplitError(f"the training side is empty (cutoff {row['cutoff']})")
    if row["n_test"] == 0:
        raise EmptySplitError(
            f"the test side is empty: the cutoff {row['cutoff']} is at or after the last date"
        )
    return row.asDict()


def cutoff_column(cutoff_us: float):
    """The cutoff as a ``timestamp_ntz`` column (floored to the microsecond), free of any time zone."""
    return F.expr(f"timestampadd(MICROSECOND, CAST({int(cutoff_us // 1)} AS BIGINT), {_EPOCH_NTZ})")


def mark_train(df: DataFrame, cutoff_us: float, date_col: str = "date") -> DataFrame:
    """Add ``is_train = date <= cutoff`` for a cutoff given in microseconds."""
    return df.withColumn("is_train", _date_us(date_col) <= F.lit(float(cutoff_us)))
