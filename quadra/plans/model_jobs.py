"""Model jobs on the supplied unit panel and on the neighbourhood sale panel.

Scaling constants, imputation, the constant baseline, the one-feature
elastic net (closed form), the full elastic net and boosted trees, the whole
train-evaluate-publish flow, and scoring with the saved winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import features as FT
from quadra.operators import listings as L
from quadra.operators import models as M
from quadra.operators.ids import sorted_positions
from quadra.operators.scaling import medians, robust_stats
from quadra.plans import training as TR
from quadra.plans import unit_jobs as U
from quadra.plans.listing_jobs import build_panel_job
from quadra.plans.panel_feature_jobs import PANEL_BASE, panel_features, sale_panel
from quadra.runtime import fresh_output_dir
from quadra.sources import artifacts as A
from quadra.sources.panel_csv import FILE_ORDER, read_panel_csv
from quadra.sources.report import read_report
from quadra.sources.tables import read_table
from quadra.sources.unit_panel import load_unit_panel, parse_dates

UNIT_KEYS = ["line_no", "id", "date"]
# Features of a neighbourhood panel: this month's measures but the price, then lags and moving means.
PANEL_FEATURES = [c for c in PANEL_BASE if c != TR.TARGET] + FT.feature_names(PANEL_BASE)


def _unit_split(spark: SparkSession, tables_dir: str) -> tuple[TR.SplitRows, list[str]]:
    feats = U.unit_features(U.unit_panel(spark, tables_dir))
    names = U.unit_feature_names(feats)
    return TR.split_rows(feats, 0.8, bad_labels="keep"), names


# Scaling and imputation ------------------------------------------------------


def robust_scaler_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training median, quartiles and scale of each unit-panel feature (exact quantiles)."""
    split, names = _unit_split(spark, tables_dir)
    return robust_stats(split.rows.filter("is_train"), names)


def approx_scaler_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust scaling constants from approximate quantiles (rank error 1e-4)."""
    split, names = _unit_split(spark, tables_dir)
    return robust_stats(split.rows.filter("is_train"), names, approx=True)


def median_impute_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training median of each feature, used to fill gaps when scoring."""
    split, names = _unit_split(spark, tables_dir)
    return medians(split.rows.filter("is_train"), names)


def unit_scaled_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete row's scaled features ``z`` (training constants), in feature order."""
    split, names = _unit_split(spark, tables_dir)
    _, consts = TR.fit_scaling(split, names)
    return split.rows.select("line_no", "is_train", consts.z_array().alias("z"))


def incomplete_rows(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    """Feature rows (before the complete-row filter) missing at least one feature."""
    allrows = U.unit_features_all(U.unit_panel(spark, tables_dir))
    missing = F.lit(False)
    for n in names:
        missing = missing | F.col(n).isNull()
    return allrows.filter(missing)


def impute_incomplete_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with missing features, filled with training medians and scaled."""
    split, names = _unit_split(spark, tables_dir)
    _, consts = TR.fit_scaling(split, names)
    rows = incomplete_rows(spark, tables_dir, names)
    return rows.select("line_no", "id", "date", consts.z_array().alias("z"))


# Baselines and models --------------------------------------------------------


def constant_baseline(split: TR.SplitRows) -> DataFrame:
    """Metrics of predicting ``expm1(mean training log price)`` for every test row."""
    const = split.rows.filter("is_train").agg(F.expm1(F.avg(M.LABEL)).alias("constant"))
    test = split.rows.filter(~F.col("is_train")).crossJoin(F.broadcast(const))
    y, p = F.col(TR.TARGET), F.col("constant")
    return test.agg(
        F.first("constant").alias("constant"),
        E.mape_pct(y, p).alias("mape_pct"),
        E.mae(y, p).alias("mae"),
        E.rmse(y, p).alias("rmse"),
        E.r2(y, p).alias("r2"),
        F.count(F.lit(1)).alias("n_test"),
    )


def constant_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The naive constant forecast scored on the unit panel's test rows."""
    split, _ = _unit_split(spark, tables_dir)
    return constant_baseline(split)


def elastic_net_one_feature_job(
    spark: SparkSession, tables_dir: str, feature: str = "preco_m2_L1"
) -> DataFrame:
    """Closed-form elastic net on one scaled feature, predicting the test rows."""
    split, names = _unit_split(spark, tables_dir)
    _, consts = TR.fit_scaling(split, names)
    z = consts.z_expr(feature)
    rows = split.rows.withColumn("_z", z)
    l1, l2 = M.ENET_ALPHA * M.ENET_L1_RATIO, M.ENET_ALPHA * (1 - M.ENET_L1_RATIO)
    fit = rows.filter("is_train").agg(
        F.covar_pop(M.LABEL, "_z").alias("c"),
        F.var_pop("_z").alias("v"),
        F.avg(M.LABEL).alias("my"),
        F.avg("_z").alias("mz"),
    )
    b = F.signum("c") * F.greatest(F.abs("c") - F.lit(l1), F.lit(0.0)) / (F.col("v") + F.lit(l2))
    coef = fit.select(b.alias("b"), "my", "mz").select("b", (F.col("my") - F.col("b") * F.col("mz")).alias("a"))
    test = rows.filter(~F.col("is_train")).crossJoin(F.broadcast(coef))
    return test.select(
        "line_no", "id", "date", F.col(TR.TARGET).alias("y_true"),
        F.expm1(F.col("a") + F.col("b") * F.col("_z")).alias("y_pred"),
    )


def elastic_net_coefficients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weights of the log-price elastic net fitted on the training rows."""
    split, names = _unit_split(spark, tables_dir)
    fitted = TR.fit_models(split, names, gbt_rounds=None)
    rows = [("intercept", float(fitted.enet.intercept))]
    rows += [(n, float(w)) for n, w in zip(names, fitted.enet.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _forecast(split: TR.SplitRows, fitted: TR.FittedModels, col: str) -> DataFrame:
    test = split.rows.filter(~F.col("is_train"))
    scored = TR.score(test, fitted, UNIT_KEYS)
    return scored.select(*UNIT_KEYS, "y_true", F.col(col).alias("y_pred"))


def elastic_net_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the log-price elastic net on the price scale."""
    split, names = _unit_split(spark, tables_dir)
    return _forecast(split, TR.fit_models(split, names, gbt_rounds=None), E.ENET)


def gbt_forecast_job(
    spark: SparkSession, tables_dir: str, rounds: int = TR.DEFAULT_GBT_ROUNDS
) -> DataFrame:
    """Test-row predictions of boosted trees on log price per m²."""
    split, names = _unit_split(spark, tables_dir)
    return _forecast(split, TR.fit_models(split, names, gbt_rounds=rounds), E.HGB)


def validation_curve(split: TR.SplitRows, names: list[str], rounds: int, keys: list[str]) -> DataFrame:
    """Held-out and training loss after each boosting round, and the early-stopping round.

    10% of training rows (by a hash of their keys) are held out; the model is
    fitted on the rest without stopping, then every round is evaluated on
    both parts.  ``stop_round`` applies the patience rule to the held-out loss.
    """
    _, consts = TR.fit_scaling(split, names)
    train = M.prepare(split.rows.filter("is_train"), consts).withColumn(
        "_holdout", M.validation_flag(keys)
    )
    fit_part = train.filter(~F.col("_holdout"))
    hold_part = train.filter(F.col("_holdout"))
    gbt = M.fit_gbt(fit_part, rounds=rounds)
    # One number per round: the evaluation returns a list bounded by the round budget.
    hold = gbt.evaluateEachIteration(hold_part, "squared")
    fit_loss = gbt.evaluateEachIteration(fit_part, "squared")
    stop = M.stop_round(fit_part, hold_part, hold)
    rows = [(i + 1, float(fit_loss[i]), float(hold[i]), stop) for i in range(len(hold))]
    return split.rows.sparkSession.createDataFrame(
        rows, "round int, train_loss double, validation_loss double, stop_round int"
    )


def gbt_validation_curve_job(
    spark: SparkSession, tables_dir: str, rounds: int = TR.DEFAULT_GBT_ROUNDS
) -> DataFrame:
    """Held-out loss per boosting round on the unit panel and where early stopping halts."""
    split, names = _unit_split(spark, tables_dir)
    return validation_curve(split, names, rounds, UNIT_KEYS)


# Whole flows -----------------------------------------------------------------


def train_panel_job(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    fraction: float = 0.8,
    artifacts_dir: str | None = None,
    gbt_rounds: int = TR.DEFAULT_GBT_ROUNDS,
    bad_labels: str = "fail",
) -> TR.RunResult:
    """Train and evaluate on a supplied panel: a DataFrame, or the path of CSV or Parquet files.

    The panel and the folder that ``build_panel_job`` gives can be passed as they are.

    Dates are parsed, ids are numbered by first appearance when missing, the
    target is derived when missing, features are built and the whole flow
    runs with the given training fraction; the report goes under
    ``output_dir`` and the winning model with its spec under ``artifacts_dir``.
    """
    if isinstance(source, DataFrame):
        raw, order = source, "line_no"
    elif spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source).select("path").isEmpty():
        raw, order = read_panel_csv(spark, source), FILE_ORDER
    else:
        raw, order = spark.read.parquet(source), "line_no"
    if order not in raw.columns:  # rows count in the order of their months, then of their other columns
        raw = sorted_positions(raw, [F.col("date"), *[F.col(c) for c in raw.columns if c != "date"]], order)
    loaded = load_unit_panel(raw, order_col=order)
    feats = U.unit_features(loaded, order_col=order)
    names = FT.numeric_features(feats, [*U.NOT_FEATURES, order])
    keys = [order, "id", "date"]
    return TR.train_evaluate(
        spark, feats, names, keys, output_dir, fraction, gbt_rounds,
        bad_labels=bad_labels, artifacts_dir=artifacts_dir,
    )


def unit_train_evaluate(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> TR.RunResult:
    out = output_dir or fresh_output_dir(spark, "unit_panel_train")
    return train_panel_job(spark, U.raw_unit_panel(spark, tables_dir), out)


def unit_panel_train_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training flow on the unit panel; returns the published predictions table."""
    return unit_train_evaluate(spark, tables_dir).predictions


def model_spec_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spec record written beside the saved winning model of the unit-panel run."""
    run = unit_train_evaluate(spark, tables_dir)
    return A.read_spec(spark, run.artifacts_dir)


def saved_model_rescore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved winner in a new session and score the test rows from raw features."""
    run = unit_train_evaluate(spark, tables_dir)
    other = spark.newSession()
    model = A.load_model(run.model_path, other)
    feats = U.unit_features(U.unit_panel(other, tables_dir))
    names = U.unit_feature_names(feats)
    tested = read_report(other, f"{run.output_dir}/report", "predictions").select("line_no")
    test = feats.join(tested, "line_no", "left_semi").select("line_no", *names)
    return model.transform(test).select("line_no", "y_pred")


def score_unlabelled_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows with missing features (and no label) with the saved winner."""
    run = unit_train_evaluate(spark, tables_dir)
    model = A.load_model(run.model_path)
    names = run.fitted.features
    rows = incomplete_rows(spark, tables_dir, names).select("line_no", "id", "date", *names)
    return model.transform(rows).select("line_no", "id", "date", "y_pred")


def unit_forecast_no_leak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test on features from earlier rows only: honest forecast accuracy."""
    loaded = U.unit_panel(spark, tables_dir)
    allrows = U.unit_features_all(loaded, include_current=False)
    names = FT.feature_names(U.UNIT_BASE)
    rows = allrows.select(*UNIT_KEYS, TR.TARGET, *names).dropna(subset=[TR.TARGET, *names])
    out = fresh_output_dir(spark, "unit_no_leak")
    return TR.train_evaluate(spark, rows, names, UNIT_KEYS, out, bad_labels="fail").predictions


def listings_train_evaluate(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> TR.RunResult:
    feats = panel_features(sale_panel(spark, tables_dir))
    out = output_dir or fresh_output_dir(spark, "listings_train")
    return TR.train_evaluate(spark, feats, PANEL_FEATURES, ["id", "date"], out, bad_labels="set_aside")


def listings_train_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings -> sale panel -> features -> split -> two models -> published predictions."""
    return listings_train_evaluate(spark, tables_dir).predictions


def train_panel_files(
    spark: SparkSession, panel_dir: str, output_dir: str, gbt_rounds: int = TR.DEFAULT_GBT_ROUNDS
) -> TR.RunResult:
    """Trains and evaluates on the CSV files of a neighbourhood panel with names, and on nothing else.

    Rows that lack a value in any column take no part; text columns are no features.
    """
    panel = read_panel_csv(spark, panel_dir, file_order=False).withColumn("date", parse_dates("date"))
    feats = FT.complete_rows(FT.add_lags_rolling(panel, "id", ["date"], PANEL_BASE))
    return TR.train_evaluate(
        spark, feats, PANEL_FEATURES, ["id", "date"], output_dir, gbt_rounds=gbt_rounds,
        bad_labels="set_aside", carried=[L.NAME_COL],
    )


def rent_panel_files_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the monthly rent panel, then trains the price models from its files; returns the test predictions."""
    out = fresh_output_dir(spark, "rent_panel_files")
    build_panel_job(spark, read_table(spark, tables_dir, "listings"), out, L.RENT, month_end=True, names=True)
    return train_panel_files(spark, f"{out}/panel", f"{out}/run").predictions


# DuckDB reference SQL -------------------------------------------------------

_FEATURES = ["preco", "area_m2", "quartos", "banheiros", "vagas", *FT.feature_names(U.UNIT_BASE)]
_US = "epoch_us(CAST(date AS TIMESTAMP))"
_SPLIT_CTE = f"""f AS ({U.UNIT_PANEL_FEATURES_SQL}),
cut AS (SELECT quantile_cont({_US}, 0.8) AS c FROM f),
s AS (SELECT f.*, {_US} <= cut.c AS is_train FROM f, cut)"""

_UNPIVOT = f"UNPIVOT (SELECT {', '.join(_FEATURES)} FROM s WHERE is_train) ON {', '.join(_FEATURES)} INTO NAME feature VALUE v"

ROBUST_SCALER_STATS_SQL = f"""
WITH {_SPLIT_CTE}
SELECT feature, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.75) AS q75,
       CASE WHEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) = 0 THEN 1.0
            ELSE quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS scale
FROM ({_UNPIVOT}) GROUP BY feature
"""

MEDIAN_IMPUTE_VALUES_SQL = f"""
WITH {_SPLIT_CTE}
SELECT feature, median(v) AS median FROM ({_UNPIVOT}) GROUP BY feature
"""


def _z_list(source: str) -> str:
    parts = [
        f"(coalesce({source}.{f}, st_{i}.median) - st_{i}.median) / st_{i}.scale"
        for i, f in enumerate(_FEATURES)
    ]
    return "[" + ", ".join(parts) + "]"


def _stat_joins() -> str:
    return " ".join(
        f"CROSS JOIN (SELECT median, scale FROM st WHERE feature = '{f}') st_{i}"
        for i, f in enumerate(_FEATURES)
    )


UNIT_SCALED_FEATURES_SQL = f"""
WITH {_SPLIT_CTE},
st AS (
  SELECT feature, quantile_cont(v, 0.5) AS median,
         CASE WHEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS scale
  FROM ({_UNPIVOT}) GROUP BY feature
)
SELECT s.line_no, s.is_train, {_z_list('s')} AS z FROM s {_stat_joins()}
"""

IMPUTE_INCOMPLETE_ROWS_SQL = f"""
WITH {_SPLIT_CTE},
st AS (
  SELECT feature, quantile_cont(v, 0.5) AS median,
         CASE WHEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS scale
  FROM ({_UNPIVOT}) GROUP BY feature
),
a AS (SELECT * FROM ({U.UNIT_FEATURES_ALL_SQL}) WHERE {' OR '.join(f'{f} IS NULL' for f in _FEATURES)})
SELECT a.line_no, a.id, a.date, {_z_list('a')} AS z FROM a {_stat_joins()}
"""

CONSTANT_BASELINE_SQL = f"""
WITH {_SPLIT_CTE},
k AS (SELECT exp(avg(ln(1 + preco_m2))) - 1 AS c FROM s WHERE is_train),
t AS (SELECT preco_m2 AS y, k.c AS p FROM s, k WHERE NOT is_train)
SELECT max(p) AS constant,
       100 * avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape_pct,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END AS r2,
       count(*) AS n_test
FROM t
"""

ELASTIC_NET_ONE_FEATURE_SQL = f"""
WITH {_SPLIT_CTE},
st AS (
  SELECT quantile_cont(preco_m2_L1, 0.5) AS m,
         CASE WHEN quantile_cont(preco_m2_L1, 0.75) - quantile_cont(preco_m2_L1, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(preco_m2_L1, 0.75) - quantile_cont(preco_m2_L1, 0.25) END AS sc
  FROM s WHERE is_train
),
z AS (SELECT s.*, (preco_m2_L1 - st.m) / st.sc AS z, ln(1 + preco_m2) AS y FROM s, st),
fit AS (SELECT covar_pop(y, z) AS c, var_pop(z) AS v, avg(y) AS my, avg(z) AS mz FROM z WHERE is_train),
b AS (SELECT sign(c) * greatest(abs(c) - 0.002, 0) / (v + 0.008) AS b, my, mz FROM fit)
SELECT line_no, id, date, preco_m2 AS y_true, exp(my - b * mz + b * z) - 1 AS y_pred
FROM z, b WHERE NOT is_train
"""
