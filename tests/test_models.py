"""Model invariants: exact elastic net, quality against a constant, reload, spec, determinism."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import models as M
from quadra.plans import model_jobs as MJ
from quadra.plans import training as TR
from quadra.sources import artifacts as A


def coordinate_descent(Z: np.ndarray, y: np.ndarray, l1: float, l2: float, sweeps: int = 100000):
    """Independent solver of mean((y - a - Zw)^2)/2 + l1*|w|_1 + l2/2*|w|^2."""
    n, p = Z.shape
    zc, yc = Z - Z.mean(0), y - y.mean()
    w = np.zeros(p)
    col = (zc**2).mean(0)
    resid = yc.copy()
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(p):
            old = w[j]
            rho = zc[:, j] @ (resid + zc[:, j] * old) / n
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (col[j] + l2)
            if new != old:
                resid -= zc[:, j] * (new - old)
                w[j] = new
                biggest = max(biggest, abs(new - old))
        if biggest < 1e-13:
            break
    return y.mean() - Z.mean(0) @ w, w


@pytest.fixture(scope="module")
def unit_split(spark, mid_dir):
    return MJ._unit_split(spark, mid_dir)


def test_elastic_net_matches_independent_solver(spark, unit_split):
    split, names = unit_split
    fitted = TR.fit_models(split, names, gbt_rounds=None)
    pdf = split.rows.filter("is_train").select(fitted.consts.z_array().alias("z"), M.LABEL).toPandas()
    Z, y = np.array(pdf["z"].tolist()), pdf[M.LABEL].to_numpy()
    a, w = coordinate_descent(Z, y, 0.002, 0.008)
    got = np.array(fitted.enet.coefficients.toArray())
    assert abs(fitted.enet.intercept - a) <= 1e-4 * max(1.0, abs(a))
    assert np.all(np.abs(got - w) <= np.maximum(1e-4 * np.abs(w), 2e-6))


def test_constant_label_gives_zero_weights(spark):
    rows = [(float(i), float(i % 3), 5.0) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, preco_m2 double")
    from quadra.operators.scaling import ScalingConstants, robust_stats

    consts = ScalingConstants.from_stats(robust_stats(df, ["a", "b"]).collect(), ["a", "b"])
    vec = M.prepare(M.with_log_label(df), consts)
    model = M.fit_elastic_net(vec, M.label_sigma(vec))
    assert list(model.coefficients.toArray()) == [0.0, 0.0]
    assert model.intercept == pytest.approx(math.log1p(5.0))


def test_gbt_is_deterministic(spark, unit_split):
    split, names = unit_split
    one = TR.score(split.rows.filter("NOT is_train"), TR.fit_models(split, names, gbt_rounds=10), ["line_no"])
    two = TR.score(split.rows.filter("NOT is_train"), TR.fit_models(split, names, gbt_rounds=10), ["line_no"])
    a = {r["line_no"]: r[E.HGB] for r in one.collect()}
    b = {r["line_no"]: r[E.HGB] for r in two.collect()}
    assert a == b and all(v > 0 and math.isfinite(v) for v in a.values())


def test_early_stopping_waits_ten_rounds(spark, tmp_path):
    # Made-up labels without any pattern: the held-out loss gets worse from the first rounds on.
    rng = np.random.default_rng(0)
    rows = [(Vectors.dense(rng.normal(size=3)), float(rng.normal()), i % 5 == 0) for i in range(300)]
    table = spark.createDataFrame(rows, ["_features", "_label", "_holdout"]).coalesce(1).cache()
    model = M.fit_gbt(table, rounds=14, learning_rate=0.5, validation_col="_holdout")
    assert M.PATIENCE <= model.getNumTrees < 14
    model.write().save(f"{tmp_path}/trees")
    again = type(model).load(f"{tmp_path}/trees")
    assert [r["_log_hgb"] for r in model.transform(table).collect()] == [r["_log_hgb"] for r in again.transform(table).collect()]


def test_test_rows_do_not_change_fitted_statistics(spark, unit_split):
    split, names = unit_split
    stats = {r["feature"]: r for r in TR.fit_scaling(split, names)[0].collect()}
    shrunk = TR.SplitRows(split.rows.filter("is_train").unionByName(split.rows.filter("NOT is_train").limit(3)), split.cutoff)
    again = {r["feature"]: r for r in TR.fit_scaling(shrunk, names)[0].collect()}
    assert stats == again


@pytest.fixture(scope="module")
def unit_run(spark, mid_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("unit_run"))
    return MJ.unit_train_evaluate(spark, mid_dir, out)


def test_models_beat_constant_forecast(spark, unit_run):
    base = MJ.constant_baseline(unit_run.split).first()["mape_pct"]
    metrics = {r["modelo"]: r["mape_pct"] for r in spark.read.parquet(f"{unit_run.output_dir}/report/metrics_global").collect()}
    assert metrics["HGB"] <= base and metrics["ElasticNet"] <= base


def test_report_datasets_and_spec_agree(spark, unit_run):
    preds = unit_run.predictions
    n_test = preds.count()
    assert n_test == unit_run.split.cutoff["n_test"]
    by_id = spark.read.parquet(f"{unit_run.output_dir}/report/metrics_by_id")
    assert by_id.agg(F.sum("n_test")).first()[0] == n_test
    spec = A.read_spec(spark, f"{unit_run.output_dir}/artifacts").first()
    assert spec["model_name"] == unit_run.saved_model and spec["target"] == "preco_m2"
    assert len(spec["features"]) == 20 and spec["features"][0] == "preco"
    assert spec["ensemble_weights"]["HGB"] + spec["ensemble_weights"]["ElasticNet"] == pytest.approx(1.0)
    again = {r["modelo"]: r for r in E.metrics_global(preds).collect()}
    assert [c["modelo"] for c in spec["candidates"]] == sorted(again, key=lambda m: again[m]["rank"])
    saved = again[spec["model_name"]]
    assert spec["metrics"]["mape_pct"] == pytest.approx(saved["mape_pct"])
    assert os.path.isdir(spec["model_file"])


def test_reloaded_model_scores_like_the_run(spark, unit_run, mid_dir):
    model = A.load_model(unit_run.model_path)
    col = E.HGB if unit_run.saved_model == "HGB" else E.ENET
    expected = {r["line_no"]: r[col] for r in unit_run.predictions.collect()}
    test = unit_run.split.rows.filter("NOT is_train").drop("preco_m2", M.LABEL)
    got = {r["line_no"]: r["y_pred"] for r in model.transform(test).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)


def test_missing_features_are_filled_when_scoring(spark, unit_run, mid_dir):
    model = A.load_model(unit_run.model_path)
    rows = MJ.incomplete_rows(spark, mid_dir, unit_run.fitted.features).drop("preco_m2")
    preds = [r["y_pred"] for r in model.transform(rows).collect()]
    assert preds and all(math.isfinite(v) for v in preds)


def test_bad_labels_fail_or_are_set_aside(spark):
    rows = [(i % 2, f"2024-{1 + i // 2:02d}-01", float(i), -2.0 if i == 5 else 100.0 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "id int, d string, x double, preco_m2 double").withColumn("date", F.to_date("d")).drop("d")
    with pytest.raises(M.LabelRangeError):
        TR.split_rows(df, 0.8, bad_labels="fail")
    kept = TR.split_rows(df, 0.8, bad_labels="set_aside")
    assert kept.n_set_aside == 1 and kept.rows.count() == 19


def test_train_panel_job_from_csv_with_artifacts_folder(spark, small_dir, tmp_path):
    from quadra.plans.unit_jobs import raw_unit_panel

    csv_path = str(tmp_path / "panel.csv")
    raw_unit_panel(spark, small_dir).drop("line_no").orderBy("date").coalesce(1).write.option("header", True).csv(csv_path)
    artifacts = str(tmp_path / "artifacts")
    run = MJ.train_panel_job(spark, csv_path, str(tmp_path / "out"), fraction=0.8, artifacts_dir=artifacts, gbt_rounds=5)
    assert run.model_path.startswith(artifacts) and os.path.isdir(run.model_path)
    spec = A.read_spec(spark, artifacts).first()
    assert spec["features"][:2] == ["preco", "area_m2"]
    assert run.predictions.count() == run.split.cutoff["n_test"]
