"""Per-month test metrics kept current over a stream of forecast rows.

The blend weight depends on the whole table's MAPEs, but it can only be 1
or the loser weight, so the state keeps the additive sums for both possible
blends per month.  Reading the metrics picks the blend from the global sums
and divides: the result equals the batch computation over all rows seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.functions import mape_sum_terms, month_label
from quadra.operators.evaluation import ENET, HGB, LOSER_WEIGHT, Y
from quadra.streaming.common import read_sums, run_sums_stream


def _sums(y: Column, p: Column, tag: str) -> list[Column]:
    ok = y.isNotNull() & p.isNotNull()
    return [
        F.sum(mape_sum_terms(y, p)).alias(f"{tag}_ape"),
        F.count(F.when(ok, 1)).alias(f"{tag}_n"),
        F.sum(F.when(ok, F.abs(y - p))).alias(f"{tag}_abs"),
        F.sum(F.when(ok, F.pow(y - p, 2))).alias(f"{tag}_sq"),
    ]


def metrics_sums(forecasts: DataFrame, loser_weight: float = LOSER_WEIGHT) -> DataFrame:
    """Additive sums per month for each model and both blends."""
    y, h, e = F.col(Y), F.col(HGB), F.col(ENET)
    blend_low = F.lit(loser_weight) * h + F.lit(1.0 - loser_weight) * e
    blend_one = F.lit(1.0) * h + F.lit(0.0) * e
    return forecasts.groupBy(month_label(F.col("date")).alias("mes")).agg(
        F.count(F.lit(1)).alias("n_test"),
        *_sums(y, h, "hgb"),
        *_sums(y, e, "enet"),
        *_sums(y, blend_one, "ens1"),
        *_sums(y, blend_low, "ens0"),
    )


def update_metrics_state(
    forecasts_stream: DataFrame, sums_dir: str, checkpoint_dir: str, until_caught_up: bool = True
):
    return run_sums_stream(forecasts_stream, metrics_sums, sums_dir, checkpoint_dir, until_caught_up)


def read_metrics_by_month(spark: SparkSession, sums_dir: str) -> DataFrame:
    """Per-month metrics from the stored sums, with the blend chosen from the global MAPEs."""
    state = read_sums(spark, sums_dir, ["mes"])
    totals = state.agg(
        F.try_divide(F.sum("hgb_ape"), F.sum("hgb_n")).alias("g_hgb"),
        F.try_divide(F.sum("enet_ape"), F.sum("enet_n")).alias("g_enet"),
    )
    s = state.crossJoin(F.broadcast(totals))
    hgb_wins = F.col("g_hgb") <= F.col("g_enet")

    def ens(part: str) -> Column:
        return F.when(hgb_wins, F.col(f"ens1_{part}")).otherwise(F.col(f"ens0_{part}"))

    def ratio(num: Column, den: Column) -> Column:
        return F.try_divide(num, den)

    return s.select(
        "mes",
        (F.lit(100.0) * ratio(F.col("hgb_ape"), F.col("hgb_n"))).alias("mape_hgb_pct"),
        (F.lit(100.0) * ratio(F.col("enet_ape"), F.col("enet_n"))).alias("mape_enet_pct"),
        (F.lit(100.0) * ratio(ens("ape"), ens("n"))).alias("mape_ens_pct"),
        ratio(ens("abs"), ens("n")).alias("mae_ens"),
        F.sqrt(ratio(ens("sq"), ens("n"))).alias("rmse_ens"),
        F.col("n_test").cast("long").alias("n_test"),
    )
