"""Scoring of test predictions: blend, per-row errors, metrics, ranking, winner.

All metrics are ordinary aggregates: partial aggregation happens before the
shuffle, so a hot id or month never gathers its raw rows in one task.  The
blend weight is a one-row aggregate attached with a broadcast cross join
(its size is one row by construction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.functions import abs_pct_error, day_label, mape_sum_terms, month_label
from quadra.operators.ids import sorted_positions

Y = "y_true"
HGB = "y_pred_hgb"
ENET = "y_pred_enet"
ENS = "y_pred_ens"
# Model names of the report and the prediction column each one scores, in tie-break order.
MODELS = [("HGB", HGB), ("ElasticNet", ENET), ("Ensemble", ENS)]
# Weight of the boosted model when the elastic net has the lower test MAPE.
LOSER_WEIGHT = 0.6


def _both(y: Column, p: Column) -> Column:
    return y.isNotNull() & p.isNotNull()


def mape_pct(y: str | Column, p: str | Column) -> Column:
    """Aggregate: 100 * mean |y - p| / max(|y|, eps) over rows with both values."""
    return F.lit(100.0) * F.avg(mape_sum_terms(y, p))


def mae(y: Column, p: Column) -> Column:
    return F.avg(F.when(_both(y, p), F.abs(y - p)))


def rmse(y: Column, p: Column) -> Column:
    return F.sqrt(F.avg(F.when(_both(y, p), F.pow(y - p, 2))))


def r2(y: Column, p: Column) -> Column:
    """Aggregate coefficient of determination with the edge cases of the usual definition.

    Fewer than two rows -> NULL; constant truth -> 1 if every error is zero, else 0.
    """
    ok = _both(y, p)
    yy = F.when(ok, y)
    n = F.count(yy)
    sse = F.sum(F.when(ok, F.pow(y - p, 2)))
    sst = F.var_pop(yy) * n
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def blend_weights(
    df: DataFrame, y: str = Y, hgb: str = HGB, enet: str = ENET, loser_weight: float = LOSER_WEIGHT
) -> DataFrame:
    """One row: both models' test MAPE and the blend weights chosen from them.

    The boosted model keeps weight 1 when its MAPE is at most the elastic
    net's, otherwise it gets ``loser_weight``.
    """
    m = df.agg(
        mape_pct(F.col(y), F.col(hgb)).alias("mape_hgb_pct"),
        mape_pct(F.col(y), F.col(enet)).alias("mape_enet_pct"),
    )
    w = F.when(F.col("mape_hgb_pct") <= F.col("mape_enet_pct"), F.lit(1.0)).otherwise(
        F.lit(loser_weight)
    )
    return m.select("*", w.alias("w_hgb")).withColumn("w_enet", F.lit(1.0) - F.col("w_hgb"))


def blend(df: DataFrame, weights: DataFrame, hgb: str = HGB, enet: str = ENET) -> DataFrame:
    """Add ``y_pred_ens = w_hgb * hgb + w_enet * enet`` (NULL when either is NULL)."""
    w = F.broadcast(weights.select("w_hgb", "w_enet"))
    out = df.crossJoin(w)
    ens = F.col("w_hgb") * F.col(hgb) + F.col("w_enet") * F.col(enet)
    return out.withColumn(ENS, ens).drop("w_hgb", "w_enet")


def predictions_table(
    df: DataFrame, keys: list[str] | None = None, weights: DataFrame | None = None
) -> DataFrame:
    """The report's predictions: keys, date text, truth, three predictions, three APEs."""
    keys = keys if keys is not None else ["id"]
    weights = weights if weights is not None else blend_weights(df)
    blended = blend(df, weights)
    return blended.select(
        *keys,
        day_label("date").alias("date"),
        F.col(Y).cast("double").alias(Y),
        F.col(HGB).cast("double").alias(HGB),
        F.col(ENET).cast("double").alias(ENET),
        F.col(ENS).cast("double").alias(ENS),
        abs_pct_error(Y, HGB).alias("ape_hgb_pct"),
        abs_pct_error(Y, ENET).alias("ape_enet_pct"),
        abs_pct_error(Y, ENS).alias("ape_ens_pct"),
    )


def metrics_global(preds: DataFrame) -> DataFrame:
    """``modelo, mape_pct, mae, rmse, r2, rank`` for the three predictions.

    One aggregate pass computes all twelve values; ``stack`` turns the single
    row into three.  Rank orders by MAPE with ties in model order.
    """
    y = F.col(Y)
    aggs = []
    for i, (_, col) in enumerate(MODELS):
        p = F.col(col)
        aggs += [
            mape_pct(y, p).alias(f"m{i}_mape"),
            mae(y, p).alias(f"m{i}_mae"),
            rmse(y, p).alias(f"m{i}_rmse"),
            r2(y, p).alias(f"m{i}_r2"),
        ]
    wide = preds.agg(*aggs)
    parts = ", ".join(
        f"'{name}', {i}, m{i}_mape, m{i}_mae, m{i}_rmse, m{i}_r2" for i, (name, _) in enumerate(MODELS)
    )
    long = wide.selectExpr(
        f"stack({len(MODELS)}, {parts}) AS (modelo, _order, mape_pct, mae, rmse, r2)"
    )
    # Three rows: ranking them is a local sort after the aggregate.
    rank = F.row_number().over(Window.orderBy(F.col("mape_pct").asc_nulls_last(), "_order"))
    return long.select("modelo", "mape_pct", "mae", "rmse", "r2", rank.cast("int").alias("rank"))


def metrics_by(preds: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Three MAPEs, the blend's MAE and RMSE, and the row count per ``key``."""
    y = F.col(Y)
    return preds.groupBy(key.alias(key_name)).agg(
        mape_pct(y, F.col(HGB)).alias("mape_hgb_pct"),
        mape_pct(y, F.col(ENET)).alias("mape_enet_pct"),
        mape_pct(y, F.col(ENS)).alias("mape_ens_pct"),
        mae(y, F.col(ENS)).alias("mae_ens"),
        rmse(y, F.col(ENS)).alias("rmse_ens"),
        F.count(F.lit(1)).alias("n_test"),
    )


def metrics_by_id(preds: DataFrame, id_col: str = "id") -> DataFrame:
    return metrics_by(preds, F.col(id_col), id_col)


def metrics_by_month(preds: DataFrame, date_col: str = "date") -> DataFrame:
    """Per calendar month (``mes`` as ``yyyy-MM``); ``date`` may be a date or its ``yyyy-MM-dd`` text."""
    if isinstance(preds.schema[date_col].dataType, T.StringType):
        key = F.substring(F.col(date_col), 1, 7)
    else:
        key = month_label(F.col(date_col))
    return metrics_by(preds, key, "mes")


def ranked_ids(by_id: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids from best to worst blend MAPE: rank 1.. with no gaps, ties to the smaller id, NULLs last."""
    ranked = sorted_positions(
        by_id.select(id_col, "mape_ens_pct", "n_test"),
        [F.col("mape_ens_pct").asc_nulls_last(), F.col(id_col).asc()],
        "rank",
    )
    return ranked.select(id_col, "mape_ens_pct", "n_test", (F.col("rank") + 1).alias("rank"))


def best_model(global_metrics: DataFrame, weights: DataFrame) -> DataFrame:
    """Overall winner, the single model to save, the weights and the saved model's metrics.

    When the blend wins, the better single model by MAPE is saved (the
    boosted model on a tie).
    """
    chosen = global_metrics.filter(F.col("rank") == 1).select(
        F.col("modelo").alias("chosen_global")
    )
    w = weights.select("mape_hgb_pct", "mape_enet_pct", "w_hgb", "w_enet")
    saved = F.when(F.col("chosen_global").isin("HGB", "ElasticNet"), F.col("chosen_global")).otherwise(
        F.when(F.col("mape_hgb_pct") <= F.col("mape_enet_pct"), F.lit("HGB")).otherwise(
            F.lit("ElasticNet")
        )
    )
    pick = chosen.crossJoin(w).withColumn("saved_model", saved)
    row = global_metrics.select(
        F.col("modelo").alias("saved_model"), "mape_pct", "mae", "rmse", "r2"
    )
    return pick.join(row, "saved_model").select(
        "chosen_global", "saved_model", "w_hgb", "w_enet", "mape_pct", "mae", "rmse", "r2"
    )
