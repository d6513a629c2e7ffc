"""Jobs whose result is not fixed by SQL: checked by partition laws, rank bounds and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadra.plans import json_jobs, model_jobs, unit_jobs
from quadra.plans import training as TR
from quadra.sources.tables import read_table


def test_json_lines_are_accepted_or_rejected_exactly_once(spark, odd_dir, workdir):
    accepted, rejected = json_jobs.ingest(spark, odd_dir, workdir)
    total = read_table(spark, odd_dir, "listing_json").count()
    ids = accepted.select("doc_id").unionByName(rejected.select("doc_id"))
    assert ids.count() == total == ids.distinct().count()
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= {"empty", "not_object", "not_json"}
    assert accepted.filter(F.col("preco").isNotNull()).count() > 0


def _rank_ok(values: list[float], v: float, q: float, tol: float = 0.01) -> bool:
    arr = np.array(values)
    below = (arr < v).mean()
    at_or_below = (arr <= v).mean()
    return v in set(values) and below <= q + tol and at_or_below >= q - tol


def test_approx_cutoff_within_rank_error(spark, mid_dir):
    got = unit_jobs.approx_time_cutoff_job(spark, mid_dir).first()
    feats = unit_jobs.unit_features(unit_jobs.unit_panel(spark, mid_dir))
    dates = [r["date"] for r in feats.select("date").collect()]
    ordinals = [d.toordinal() for d in dates]
    assert _rank_ok(ordinals, got["cutoff"].toordinal(), 0.8)
    assert got["n_train"] == sum(d <= got["cutoff"] for d in dates)
    assert got["n_train"] + got["n_test"] == len(dates)


def test_approx_scaler_stats_within_rank_error(spark, mid_dir):
    stats = {r["feature"]: r for r in model_jobs.approx_scaler_stats_job(spark, mid_dir).collect()}
    split, names = model_jobs._unit_split(spark, mid_dir)
    train = split.rows.filter("is_train").select(*names).toPandas()
    for f in names:
        vals = train[f].tolist()
        s = stats[f]
        for q, v in ((0.25, s["q25"]), (0.5, s["median"]), (0.75, s["q75"])):
            assert _rank_ok(vals, v, q), (f, q, v)
        rng = s["q75"] - s["q25"]
        assert s["scale"] == (rng if rng != 0 else 1.0)


def test_validation_curve_and_stopping_round(spark, small_dir):
    split, names = model_jobs._unit_split(spark, small_dir)
    curve = model_jobs.validation_curve(split, names, 15, model_jobs.UNIT_KEYS).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, 16))
    assert all(math.isfinite(r["validation_loss"]) and r["train_loss"] >= 0 for r in curve)
    stop = curve[0]["stop_round"]
    assert stop is None or 10 <= stop <= 15


def _blend_and_constant_mape(run: TR.RunResult, spark):
    metrics = {r["modelo"]: r["mape_pct"] for r in spark.read.parquet(f"{run.output_dir}/report/metrics_global").collect()}
    const = model_jobs.constant_baseline(run.split).first()["mape_pct"]
    return metrics, const


def test_leak_free_forecast_beats_constant(spark, mid_dir):
    preds = model_jobs.unit_forecast_no_leak_job(spark, mid_dir)
    rows = preds.collect()
    assert rows and all(math.isfinite(r["y_pred_ens"]) for r in rows)
    test_rows = preds.select("line_no").distinct().count()
    assert test_rows == len(rows)
    # Constant forecast on the same split: expm1 of the mean training log price.
    from quadra.operators import features as FT

    loaded = unit_jobs.unit_panel(spark, mid_dir)
    names = FT.feature_names(unit_jobs.UNIT_BASE)
    allrows = unit_jobs.unit_features_all(loaded, include_current=False)
    kept = allrows.select(*model_jobs.UNIT_KEYS, TR.TARGET, *names).dropna(subset=[TR.TARGET, *names])
    split = TR.split_rows(kept)
    const = model_jobs.constant_baseline(split).first()["mape_pct"]
    ens = np.mean([abs(r["y_true"] - r["y_pred_ens"]) / abs(r["y_true"]) for r in rows]) * 100
    assert ens <= const


def test_listings_flow_beats_constant(spark, mid_dir, tmp_path):
    run = model_jobs.listings_train_evaluate(spark, mid_dir, str(tmp_path))
    metrics, const = _blend_and_constant_mape(run, spark)
    assert metrics["HGB"] <= const and metrics["ElasticNet"] <= const
    assert run.predictions.columns[:2] == ["id", "date"]
    assert run.split.n_set_aside >= 0
