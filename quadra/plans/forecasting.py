"""Forecasts from past months only: rolling backtests and the month after the panel ends.

Features of a month come from the id's earlier rows, so the same code serves
months that have a row and months that have none yet.  Rows whose features
are complete form one table; every cutoff takes its own split of it, with
medians, scaling and models fitted anew.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import features as FT
from quadra.operators import listings as L
from quadra.operators import models as M
from quadra.operators import split as SP
from quadra.plans import training as TR
from quadra.plans.panel_feature_jobs import PANEL_BASE, sale_panel
from quadra.runtime import materialize
from quadra.sources.tables import read_table

KEYS = ["id", "date"]
FEATURES = FT.feature_names(PANEL_BASE)
#: Shares of the rows (by date) up to which the backtest trains.
BACKTEST_FRACTIONS = [0.6, 0.7, 0.8, 0.9]
#: The forecast's models learn from this share, so that later rows can weigh them against each other.
FORECAST_FRACTION = 0.8


def past_features(panel: DataFrame) -> DataFrame:
    """Panel rows with lags and moving means of the id's earlier rows; the first rows of an id lack some."""
    keyed = panel.select(*KEYS, *PANEL_BASE)
    return FT.add_lags_rolling(keyed, "id", ["date"], PANEL_BASE, include_current=False).select(*KEYS, TR.TARGET, *FEATURES)


def trainable(rows: DataFrame) -> DataFrame:
    """Rows with all features and a price that has a logarithm."""
    return rows.dropna(subset=[TR.TARGET, *FEATURES]).where(F.col(TR.TARGET) > -1)


def next_month_features(panel: DataFrame) -> DataFrame:
    """Features of every id for the month after the panel's last one, which has no rows yet."""
    after = panel.agg(F.add_months(F.trunc(F.max("date"), "month"), 1).alias("date"))
    ahead = panel.select("id").distinct().crossJoin(F.broadcast(after))
    last = panel.select("*", F.lit(False).alias("ahead")).unionByName(ahead.withColumn("ahead", F.lit(True)), allowMissingColumns=True)
    keyed = last.select(*KEYS, *PANEL_BASE, "ahead")
    return FT.add_lags_rolling(keyed, "id", ["date"], PANEL_BASE, include_current=False).where("ahead").select(*KEYS, *FEATURES)


@dataclass
class Period:
    """One period of a backtest: the models trained up to ``cutoff`` and the rows that followed, scored."""

    fraction: float
    cutoff_us: float
    split: TR.SplitRows
    fitted: TR.FittedModels
    scored: DataFrame


def fit_period(
    rows: DataFrame, fraction: float, until_us: float | None = None, gbt_rounds: int = TR.DEFAULT_GBT_ROUNDS
) -> Period:
    """Trains on rows up to the quantile ``fraction`` of their dates; scores those after it, up to ``until_us``."""
    cut = SP.time_cutoff(rows, fraction).first()
    if cut["cutoff_us"] is None:
        raise SP.EmptySplitError("no complete rows to train on")
    split = TR.SplitRows(M.with_log_label(SP.mark_train(rows, cut["cutoff_us"])), cut.asDict())
    fitted = TR.fit_models(split, FEATURES, gbt_rounds, keys=KEYS)
    test = split.rows.where("NOT is_train")
    if until_us is not None:
        test = SP.mark_train(test, until_us).where("is_train")
    return Period(fraction, cut["cutoff_us"], split, fitted, materialize(TR.score(test, fitted, KEYS)))


def period_metrics(period: Period) -> DataFrame:
    """One row: sizes of both sides, and the MAPE of the constant forecast, both models and their blend."""
    train = period.split.rows.where("is_train")
    constant = train.agg(F.count("*").alias("n_train"), F.expm1(F.avg(M.LABEL)).alias("constant"))
    blended = E.blend(period.scored, E.blend_weights(period.scored))
    predictions = {"constant": "constant", "enet": E.ENET, "hgb": E.HGB, "ens": E.ENS}
    errors = [E.mape_pct(F.col(E.Y), F.col(p)).alias(f"mape_{name}_pct") for name, p in predictions.items()]
    tested = blended.crossJoin(F.broadcast(constant.select("constant"))).agg(F.count("*").alias("n_test"), *errors)
    return constant.select("n_train").crossJoin(tested).select(
        F.lit(period.fraction).alias("fraction"), SP.cutoff_column(period.cutoff_us).alias("cutoff"), "*"
    )


def backtest(
    rows: DataFrame,
    fractions: list[float] | None = None,
    gbt_rounds: int = TR.DEFAULT_GBT_ROUNDS,
    parallelism: int = 4,
) -> DataFrame:
    """Accuracy of models trained up to each fraction of the rows, on the period up to the next one.

    The last period ends with the rows.  A fit of boosted trees is a chain of
    small jobs, so ``parallelism`` fits run side by side.
    """
    rows = materialize(rows)
    fractions = sorted(fractions or BACKTEST_FRACTIONS)
    ends = [SP.time_cutoff(rows, f).first()["cutoff_us"] for f in fractions[1:]] + [None]

    def run(place: int) -> DataFrame:
        return materialize(period_metrics(fit_period(rows, fractions[place], ends[place], gbt_rounds)))

    with ThreadPool(parallelism) as pool:
        found = pool.map(inheritable_thread_target(rows.sparkSession)(run), range(len(fractions)), chunksize=1)
    result = found[0]
    for row in found[1:]:
        result = result.unionByName(row)
    return result


def forecast_next_month(panel: DataFrame, names: DataFrame, gbt_rounds: int = TR.DEFAULT_GBT_ROUNDS) -> DataFrame:
    """Forecast of every id of the panel for the month after its end: id, bairro, date and three predictions.

    Missing features take the training medians.  The blend weighs the models
    by their errors on the rows after the training period.  ``names`` holds
    the ``bairro`` of each ``id``.
    """
    panel = materialize(panel)
    period = fit_period(materialize(trainable(past_features(panel))), FORECAST_FRACTION, gbt_rounds=gbt_rounds)
    scored = TR.score(next_month_features(panel), period.fitted, KEYS)
    blended = E.blend(scored, E.blend_weights(period.scored))
    named = blended.join(names.where("id >= 0").select("id", L.NAME_COL), "id", "left")
    return named.select("id", L.NAME_COL, "date", E.HGB, E.ENET, E.ENS)


def sale_forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of the sale-price models retrained at four past cutoffs."""
    return backtest(trainable(past_features(sale_panel(spark, tables_dir))))


def next_month_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale price per m² of every neighbourhood in the month after the panel ends."""
    return forecast_next_month(*L.build_panel(read_table(spark, tables_dir, "listings"), L.SALE))
