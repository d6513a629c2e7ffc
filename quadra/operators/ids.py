"""Integer codes for categorical keys (neighbourhoods, units).

Codes are positions in a total order of the distinct keys.  The numbering
never funnels the dictionary through one task: the keys are range-sorted,
each sorted partition counts its rows, a tiny table of per-partition offsets
(one row per partition, so its broadcast is bounded by the partition count)
turns local positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.runtime import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sorted_positions(df: DataFrame, order: list[Column], pos_col: str) -> DataFrame:
    """Add ``pos_col``: the zero-based position (bigint) of each row in ``order``.

    ``order`` must be a total order over ``df`` (unique sort keys), so the
    positions are deterministic.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_qd_mid", F.monotonically_increasing_id())
        .withColumn("_qd_part", F.shiftright("_qd_mid", _LOCAL_BITS))
        .withColumn("_qd_local", F.col("_qd_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    # One physical numbering must serve both the offsets and the rows.
    tagged = materialize(tagged)
    offsets = tagged.groupBy("_qd_part").agg(F.count(F.lit(1)).alias("_qd_n"))
    before = Window.orderBy("_qd_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(
        "_qd_part", F.coalesce(F.sum("_qd_n").over(before), F.lit(0)).alias("_qd_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_qd_part")
        .withColumn(pos_col, F.col("_qd_off") + F.col("_qd_local"))
        .drop("_qd_mid", "_qd_part", "_qd_local", "_qd_off")
    )


def _code(key_col: str, position: str) -> Column:
    """Positions of keys as codes; the NULL key, which is last, gets -1."""
    return F.when(F.col(key_col).isNull(), F.lit(-1)).otherwise(F.col(position)).cast("int")


def sorted_codes(keys: DataFrame, key_col: str, code_col: str = "id") -> DataFrame:
    """Code each distinct non-null ``key_col`` by its rank in binary (code-point) order.

    ``keys`` holds one row per distinct key (NULL allowed); other columns are
    kept.  The NULL key, if present, gets code -1.
    """
    placed = sorted_positions(keys, [F.col(key_col).asc_nulls_last()], code_col)
    return placed.withColumn(code_col, _code(key_col, code_col))


def first_seen_codes(
    df: DataFrame, key_col: str, order_col: str, code_col: str = "id"
) -> DataFrame:
    """Code each distinct non-null key by the order of its first appearance.

    First appearance is the smallest ``order_col`` (e.g. a line number), so
    the result does not depend on partitioning.  One row per distinct key with
    ``first_<order_col>`` and ``n_rows``; the NULL key gets -1.
    """
    first_col = f"first_{order_col}"
    keys = df.groupBy(key_col).agg(
        F.min(order_col).alias(first_col), F.count(F.lit(1)).alias("n_rows")
    )
    order = [F.col(key_col).isNull(), F.col(first_col).asc(), F.col(key_col).asc()]
    # The grouping is read twice, to find the ranges of the sort and to sort: keep it.
    placed = sorted_positions(materialize(keys), order, code_col)
    return placed.select(key_col, _code(key_col, code_col).alias(code_col), first_col, "n_rows")


def attach_codes(
    df: DataFrame, codes: DataFrame, key_col: str, code_col: str = "id"
) -> DataFrame:
    """Left-join the codes of ``key_col`` onto ``df``; a NULL key gets -1.

    Rows with a NULL key match nothing, but would all meet in one shuffle
    partition: a salt, the partition that they come from, deals them out.  The
    code table has one row per key, so a hot named key only meets one partner
    row; AQE splits a skewed partition at run time and turns the join into a
    broadcast when the measured code table is small.
    """
    salt = F.when(F.col(key_col).isNull(), F.spark_partition_id()).otherwise(F.lit(-1))
    named = codes.select(key_col, F.lit(-1).alias("_qd_salt"), code_col)
    joined = df.withColumn("_qd_salt", salt).join(named, [key_col, "_qd_salt"], "left")
    return joined.select(*df.columns, F.coalesce(F.col(code_col), F.lit(-1)).cast("int").alias(code_col))
