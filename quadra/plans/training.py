"""Train, evaluate and publish: the model half of the panel workflow.

``train_evaluate`` takes complete feature rows and runs the whole flow:
time split, exact scaling constants from training rows, the log-price
elastic net and boosted trees, test scoring, the blend, the four report
datasets, the winning single model and its spec record.

Everything heavy stays distributed: the feature table is materialised once
(checkpoint when a shared checkpoint folder is configured), the scaling
constants and the cutoff are single-row aggregates, the elastic net is one
Gram-matrix aggregation, and scoring is a projection.  Only scalars (cutoff,
constants, the chosen model name) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import models as M
from quadra.operators import split as SP
from quadra.operators.scaling import ScalingConstants, robust_stats
from quadra.plans.forecast_jobs import publish_report
from quadra.runtime import materialize
from quadra.sources import artifacts as A
from quadra.sources.report import read_report

TARGET = "preco_m2"
# Most boosting rounds of a fit, unless given; early stopping usually ends it before.
DEFAULT_GBT_ROUNDS = M.GBT_MAX_ROUNDS


@dataclass
class SplitRows:
    """Complete rows marked ``is_train`` with the log label, and the split summary."""

    rows: DataFrame
    cutoff: dict
    n_set_aside: int = 0


@dataclass
class FittedModels:
    features: list[str]
    consts: ScalingConstants
    stats: DataFrame
    enet: object
    gbt: object | None
    sigma: float
    extra: dict = field(default_factory=dict)

    def pipeline(self, which: str, out_col: str = "y_pred") -> PipelineModel:
        fitted = self.gbt if which == "HGB" else self.enet
        return M.scoring_model(self.consts, fitted, out_col)


def split_rows(
    feats: DataFrame,
    fraction: float = 0.8,
    bad_labels: str = "fail",
    target: str = TARGET,
) -> SplitRows:
    """Materialise the rows, split them at the time quantile and attach the log label.

    Labels at or below -1 have no logarithm: ``bad_labels="fail"`` raises,
    ``"set_aside"`` drops and counts them (after the cutoff is taken over
    all rows), ``"keep"`` leaves them in for work that needs no labels.
    """
    rows = materialize(feats)
    cut = SP.check_sides(SP.time_cutoff(rows, fraction))
    marked = SP.mark_train(rows, cut["cutoff_us"])
    n_bad = marked.filter(F.col(target) <= -1).count()
    if n_bad and bad_labels == "fail":
        raise M.LabelRangeError(f"{n_bad} rows have {target} <= -1, which has no log1p")
    if n_bad and bad_labels == "set_aside":
        marked = marked.filter(F.col(target) > -1)
    return SplitRows(M.with_log_label(marked, target), cut, n_bad)


def fit_scaling(split: SplitRows, features: list[str]) -> tuple[DataFrame, ScalingConstants]:
    train = split.rows.filter("is_train")
    stats = robust_stats(train, features)
    consts = ScalingConstants.from_stats(stats.collect(), features)
    return stats, consts


def fit_models(
    split: SplitRows,
    features: list[str],
    gbt_rounds: int | None = DEFAULT_GBT_ROUNDS,
    early_stopping: bool = True,
    keys: list[str] | None = None,
) -> FittedModels:
    """Fit scaling constants, the elastic net and (unless ``gbt_rounds`` is None) the trees."""
    stats, consts = fit_scaling(split, features)
    keys = keys or ["id", "date"]
    # Tree fits sample rows for their cuts, so equal rows have to lie in the same order in every fit.
    order = [*dict.fromkeys([*keys, *features, M.LABEL])]
    train = split.rows.filter("is_train").repartition(*order).sortWithinPartitions(*order)
    train_vec = M.prepare(train, consts)
    if early_stopping:
        train_vec = train_vec.withColumn("_holdout", M.validation_flag(keys))
    train_vec = materialize(train_vec.select(M.FEATURES_VEC, M.LABEL, *(["_holdout"] if early_stopping else [])))
    sigma = M.label_sigma(train_vec)
    enet = M.fit_elastic_net(train_vec, sigma)
    gbt = None
    if gbt_rounds:
        gbt = M.fit_gbt(
            train_vec, rounds=gbt_rounds, validation_col="_holdout" if early_stopping else None
        )
    return FittedModels(features, consts, stats, enet, gbt, sigma)


def score(rows: DataFrame, fitted: FittedModels, keys: list[str]) -> DataFrame:
    """Both models' predictions on the price scale for ``rows`` (labels not needed)."""
    vec = M.prepare(rows, fitted.consts)
    out = fitted.enet.transform(vec)
    cols = [*keys, F.expm1(F.col("_log_enet")).alias(E.ENET)]
    if fitted.gbt is not None:
        out = fitted.gbt.transform(out)
        cols.append(F.expm1(F.col("_log_hgb")).alias(E.HGB))
    if TARGET in rows.columns:
        cols.append(F.col(TARGET).alias(E.Y))
    return out.select(*cols)


@dataclass
class RunResult:
    predictions: DataFrame
    report: DataFrame
    model_path: str
    spec_path: str
    saved_model: str
    fitted: FittedModels
    split: SplitRows
    output_dir: str
    artifacts_dir: str


def train_evaluate(
    spark: SparkSession,
    feats: DataFrame,
    features: list[str],
    keys: list[str],
    output_dir: str,
    fraction: float = 0.8,
    gbt_rounds: int = DEFAULT_GBT_ROUNDS,
    early_stopping: bool = True,
    bad_labels: str = "fail",
    artifacts_dir: str | None = None,
    carried: list[str] | None = None,
) -> RunResult:
    """Whole flow on complete feature rows; writes report, winning model and spec.

    The report goes to ``<output_dir>/report``, the model and its spec to
    ``artifacts_dir`` (default ``<output_dir>/artifacts``).  ``keys`` identify
    a row (they must include ``date``); the predictions table carries the
    keys, ``date`` as text, truth, both predictions, the blend and the
    per-row percentage errors, and the ``carried`` columns, which have no part
    in the models.  With ``bad_labels="set_aside"`` the number of
    rows set aside is published as the one-row dataset ``report/set_aside``.
    """
    split = split_rows(feats, fraction, bad_labels)
    fitted = fit_models(split, features, gbt_rounds, early_stopping, keys)
    test = split.rows.filter(~F.col("is_train"))
    keys = [*keys, *(carried or [])]
    scored = materialize(score(test, fitted, keys))
    weights = materialize(E.blend_weights(scored))
    table_keys = [k for k in keys if k != "date"]
    preds = E.predictions_table(scored, keys=table_keys, weights=weights)
    report_dir = f"{output_dir}/report"
    counts = publish_report(spark, preds, report_dir)
    if bad_labels == "set_aside":
        spark.createDataFrame([(split.n_set_aside,)], "n_rows long").write.mode("overwrite").parquet(
            f"{report_dir}/set_aside"
        )
    written = read_report(spark, report_dir, "predictions")
    metrics = read_report(spark, report_dir, "metrics_global")
    choice = E.best_model(metrics, weights)
    saved = choice.select("saved_model").first()["saved_model"]
    artifacts_dir = artifacts_dir or f"{output_dir}/artifacts"
    path = A.save_model(fitted.pipeline(saved), artifacts_dir, saved)
    spec = A.spec_record(metrics, choice, features, path)
    spec_dir = A.write_spec(spec, artifacts_dir)
    return RunResult(written, counts, path, spec_dir, saved, fitted, split, output_dir, artifacts_dir)
