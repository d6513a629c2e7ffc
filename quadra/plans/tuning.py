"""Choice of the elastic net's penalties by forecasts of months that the fits have not seen."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import models as M
from quadra.operators import split as SP
from quadra.operators.scaling import ScalingConstants
from quadra.plans import forecasting as FC
from quadra.plans import training as TR
from quadra.plans.panel_feature_jobs import sale_panel
from quadra.runtime import fresh_output_dir, materialize
from quadra.sources import artifacts as A

ALPHAS, L1_RATIOS = (0.001, 0.01, 0.1, 1.0), (0.2, 0.5, 0.8)
#: Penalties are chosen on the rows between these shares of the dates; the rows after the last one test the choice.
FRACTIONS = (0.6, 0.7, 0.8)

Penalty = tuple[float, float]  # alpha, l1_ratio


@dataclass
class PenaltyFits:
    """One elastic net per pair of penalties, all trained up to one cutoff, and their forecasts of the rows after it."""

    consts: ScalingConstants
    models: list
    forecasts: DataFrame


def fit_penalties(rows: DataFrame, penalties: list[Penalty], cutoff_us: float, until_us: float | None) -> PenaltyFits:
    """Trains on rows up to ``cutoff_us``, with medians and scaling of their own; forecasts those up to ``until_us``."""
    marked = M.with_log_label(SP.mark_train(rows, cutoff_us))
    _, consts = TR.fit_scaling(TR.SplitRows(marked, {}), FC.FEATURES)
    train = materialize(M.prepare(marked.where("is_train"), consts).select(M.FEATURES_VEC, M.LABEL))
    sigma = M.label_sigma(train)
    models = [
        M.fit_elastic_net(train, sigma, alpha, l1_ratio, pred_col=f"_log_{i}") for i, (alpha, l1_ratio) in enumerate(penalties)
    ]
    later = marked.where("NOT is_train")
    if until_us is not None:
        later = SP.mark_train(later, until_us).where("is_train")
    scored = M.prepare(later, consts)
    for model in models:
        scored = model.transform(scored)
    prices = [F.expm1(f"_log_{i}").alias(f"price_{i}") for i in range(len(models))]
    return PenaltyFits(consts, models, scored.select(F.col(TR.TARGET).alias(E.Y), *prices))


def _errors(forecasts: DataFrame, penalties: list[Penalty], name: str) -> DataFrame:
    """Error of each pair of penalties over all rows together: place, ``name``."""
    errors = [E.mape_pct(F.col(E.Y), F.col(f"price_{i}")) for i in range(len(penalties))]
    return forecasts.agg(F.array(*errors).alias("errors")).select(F.posexplode("errors").alias("place", name))


def tune_elastic_net(
    rows: DataFrame,
    artifacts_dir: str,
    alphas: tuple[float, ...] = ALPHAS,
    l1_ratios: tuple[float, ...] = L1_RATIOS,
) -> DataFrame:
    """Forecast errors of every pair of penalties; the best one's model is saved under ``artifacts_dir``.

    ``mape_pct`` chooses: it covers two periods, each forecast from the months
    before it.  ``test_mape_pct`` covers the rows after both, which have no part in
    the choice.  The saved pipeline holds medians, scaling and the way back
    to prices; it was trained on all rows before the test period.
    """
    rows = materialize(rows)
    penalties = list(product(sorted(alphas), sorted(l1_ratios)))
    first, second, last = (SP.time_cutoff(rows, f).first()["cutoff_us"] for f in FRACTIONS)
    if first is None:
        raise SP.EmptySplitError("no complete rows to train on")
    periods = [fit_penalties(rows, penalties, *ends).forecasts for ends in ((first, second), (second, last))]
    final = fit_penalties(rows, penalties, last, None)
    errors = _errors(periods[0].unionByName(periods[1]), penalties, "mape_pct")
    errors = materialize(errors.join(_errors(final.forecasts, penalties, "test_mape_pct"), "place"))
    best = errors.orderBy(F.asc_nulls_last("mape_pct"), "place").first()["place"]
    A.save_model(M.scoring_model(final.consts, final.models[best], "y_pred"), artifacts_dir, "ElasticNet")
    pair = F.array(*[F.array(F.lit(a), F.lit(r)) for a, r in penalties])[F.col("place")]
    return errors.select(
        pair[0].alias("alpha"), pair[1].alias("l1_ratio"), "mape_pct", "test_mape_pct", (F.col("place") == best).alias("chosen")
    )


def elastic_net_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalties of the sale-price elastic net, chosen on past months and tested on the latest."""
    rows = FC.trainable(FC.past_features(sale_panel(spark, tables_dir)))
    return tune_elastic_net(rows, fresh_output_dir(spark, "elastic_net_tuning"))
