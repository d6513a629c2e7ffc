"""Jobs over the ``forecasts`` table: two models' test predictions per id and month.

The blend weight, predictions table, metrics, ranking, winner and the
published report are all computed from the table as Spark aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.runtime import fresh_output_dir
from quadra.sources.report import read_report, write_report
from quadra.sources.tables import read_table


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecasts")


def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.predictions_table(_forecasts(spark, tables_dir), keys=["id"])


# DuckDB reference SQL -------------------------------------------------------

_TERM = (
    "CASE WHEN y_true IS NOT NULL AND {p} IS NOT NULL "
    "THEN abs(y_true - {p}) / greatest(abs(y_true), 2.220446049250313e-16) END"
)
_APE = "100 * abs(y_true - {p}) / greatest(abs(y_true), 1e-8)"

ENSEMBLE_WEIGHTS_SQL = f"""
SELECT m_h AS mape_hgb_pct, m_e AS mape_enet_pct,
       CASE WHEN m_h <= m_e THEN 1.0 ELSE 0.6 END AS w_hgb,
       1.0 - CASE WHEN m_h <= m_e THEN 1.0 ELSE 0.6 END AS w_enet
FROM (SELECT 100 * avg({_TERM.format(p='y_pred_hgb')}) AS m_h,
             100 * avg({_TERM.format(p='y_pred_enet')}) AS m_e FROM forecasts)
"""

PREDICTIONS_TABLE_SQL = f"""
WITH w AS ({ENSEMBLE_WEIGHTS_SQL}),
p AS (
  SELECT id, strftime(date, '%Y-%m-%d') AS date, y_true, y_pred_hgb, y_pred_enet,
         w_hgb * y_pred_hgb + w_enet * y_pred_enet AS y_pred_ens
  FROM forecasts, w
)
SELECT *, {_APE.format(p='y_pred_hgb')} AS ape_hgb_pct, {_APE.format(p='y_pred_enet')} AS ape_enet_pct,
       {_APE.format(p='y_pred_ens')} AS ape_ens_pct
FROM p
"""


def _metric_sql(p: str) -> str:
    ok = f"y_true IS NOT NULL AND {p} IS NOT NULL"
    return f"""100 * avg({_TERM.format(p=p)}) AS mape_pct,
       avg(CASE WHEN {ok} THEN abs(y_true - {p}) END) AS mae,
       sqrt(avg(CASE WHEN {ok} THEN (y_true - {p}) ^ 2 END)) AS rmse,
       CASE WHEN count(CASE WHEN {ok} THEN 1 END) < 2 THEN NULL
            WHEN var_pop(CASE WHEN {ok} THEN y_true END) = 0
              THEN CASE WHEN sum(CASE WHEN {ok} THEN (y_true - {p}) ^ 2 END) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(CASE WHEN {ok} THEN (y_true - {p}) ^ 2 END)
                     / (var_pop(CASE WHEN {ok} THEN y_true END) * count(CASE WHEN {ok} THEN 1 END)) END AS r2"""


METRICS_GLOBAL_SQL = f"""
WITH p AS ({PREDICTIONS_TABLE_SQL}),
m AS (
  SELECT 'HGB' AS modelo, 0 AS o, {_metric_sql('y_pred_hgb')} FROM p
  UNION ALL SELECT 'ElasticNet', 1, {_metric_sql('y_pred_enet')} FROM p
  UNION ALL SELECT 'Ensemble', 2, {_metric_sql('y_pred_ens')} FROM p
)
SELECT modelo, mape_pct, mae, rmse, r2,
       CAST(row_number() OVER (ORDER BY mape_pct NULLS LAST, o) AS INTEGER) AS rank
FROM m
"""


def _by_sql(key: str, name: str) -> str:
    ok = "y_true IS NOT NULL AND y_pred_ens IS NOT NULL"
    return f"""
WITH p AS ({PREDICTIONS_TABLE_SQL})
SELECT {key} AS {name},
       100 * avg({_TERM.format(p='y_pred_hgb')}) AS mape_hgb_pct,
       100 * avg({_TERM.format(p='y_pred_enet')}) AS mape_enet_pct,
       100 * avg({_TERM.format(p='y_pred_ens')}) AS mape_ens_pct,
       avg(CASE WHEN {ok} THEN abs(y_true - y_pred_ens) END) AS mae_ens,
       sqrt(avg(CASE WHEN {ok} THEN (y_true - y_pred_ens) ^ 2 END)) AS rmse_ens,
       count(*) AS n_test
FROM p GROUP BY 1
"""


METRICS_BY_ID_SQL = _by_sql("id", "id")
METRICS_BY_MONTH_SQL = _by_sql("left(date, 7)", "mes")

RANKED_ID_ERRORS_SQL = f"""
SELECT id, mape_ens_pct, n_test,
       row_number() OVER (ORDER BY mape_ens_pct NULLS LAST, id) AS rank
FROM ({METRICS_BY_ID_SQL})
"""

BEST_MODEL_CHOICE_SQL = f"""
WITH g AS ({METRICS_GLOBAL_SQL}), w AS ({ENSEMBLE_WEIGHTS_SQL}),
c AS (
  SELECT g.modelo AS chosen_global,
         CASE WHEN g.modelo IN ('HGB', 'ElasticNet') THEN g.modelo
              WHEN w.mape_hgb_pct <= w.mape_enet_pct THEN 'HGB' ELSE 'ElasticNet' END AS saved_model,
         w.w_hgb, w.w_enet
  FROM g, w WHERE g.rank = 1
)
SELECT c.chosen_global, c.saved_model, c.w_hgb, c.w_enet, g.mape_pct, g.mae, g.rmse, g.r2
FROM c JOIN g ON g.modelo = c.saved_model
"""

EVALUATION_REPORT_SQL = """
SELECT 'predictions' AS dataset, count(*) AS n_rows FROM forecasts
UNION ALL SELECT 'metrics_global', 3
UNION ALL SELECT 'metrics_by_id', count(DISTINCT id) FROM forecasts
UNION ALL SELECT 'metrics_by_month', count(DISTINCT strftime(date, '%Y-%m')) FROM forecasts
"""


# Jobs ----------------------------------------------------------------------


def ensemble_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blend weights of the two models chosen from their test MAPE."""
    return E.blend_weights(_forecasts(spark, tables_dir))


def predictions_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test row: truth, both predictions, the blend and three percentage errors."""
    return _preds(spark, tables_dir)


def metrics_global_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE, MAE, RMSE and R² of the boosted model, the elastic net and the blend, ranked."""
    return E.metrics_global(_preds(spark, tables_dir))


def metrics_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-id errors of the three predictions."""
    return E.metrics_by_id(_preds(spark, tables_dir))


def metrics_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-month errors of the three predictions."""
    return E.metrics_by_month(_preds(spark, tables_dir))


def ranked_id_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids ranked from best to worst blend MAPE."""
    return E.ranked_ids(E.metrics_by_id(_preds(spark, tables_dir)))


def best_model_choice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall winner, saved single model, weights and the saved model's metrics."""
    forecasts = _forecasts(spark, tables_dir)
    weights = E.blend_weights(forecasts)
    preds = E.predictions_table(forecasts, keys=["id"], weights=weights)
    return E.best_model(E.metrics_global(preds), weights)


def evaluation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish predictions and three metric tables; one row per dataset written."""
    out = fresh_output_dir(spark, "evaluation_report")
    return publish_report(spark, _preds(spark, tables_dir), out)


def publish_report(spark: SparkSession, preds: DataFrame, output_dir: str) -> DataFrame:
    """Write the four report datasets of a predictions table to ``output_dir``.

    The predictions are written first and the metrics read them back, so the
    scoring behind them runs once and the metric jobs start from files.
    Each dataset is written in report order: predictions by id and date,
    global metrics by rank, per-id metrics by the blend's MAPE, months in
    calendar order.
    """
    keys = [c for c in ("id", "date", "line_no") if c in preds.columns]
    counts = write_report(spark, output_dir, {"predictions": preds.orderBy(*keys)})
    written = read_report(spark, output_dir, "predictions")
    metrics = write_report(
        spark,
        output_dir,
        {
            "metrics_global": E.metrics_global(written).orderBy("rank"),
            "metrics_by_id": E.metrics_by_id(written).orderBy(F.col("mape_ens_pct").asc_nulls_last(), "id"),
            "metrics_by_month": E.metrics_by_month(written).orderBy("mes"),
        },
    )
    return counts.unionByName(metrics)
