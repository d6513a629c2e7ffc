"""Penalties are chosen on past months; the saved model gives the forecasts that were tested."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadra.operators import split as SP
from quadra.plans import forecasting as FC
from quadra.plans import tuning
from quadra.plans.panel_feature_jobs import sale_panel
from quadra.sources import artifacts as A


def _minimiser(z: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float) -> tuple[float, np.ndarray]:
    """Plain coordinate descent on mean squares / 2 and both penalties."""
    mean, centre = z.mean(axis=0), y.mean()
    z, y = z - mean, y - centre
    gram, right, w = z.T @ z / len(y), z.T @ y / len(y), np.zeros(z.shape[1])
    for _ in range(20_000):
        before = w.copy()
        for j in range(len(w)):
            pull = right[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - alpha * l1_ratio, 0) / (gram[j, j] + alpha * (1 - l1_ratio))
        if abs(w - before).max() < 1e-12:
            break
    return centre - mean @ w, w


def test_penalties_are_chosen_without_the_test_period(spark, mid_dir, workdir):
    rows = FC.trainable(FC.past_features(sale_panel(spark, mid_dir))).cache()
    got = tuning.tune_elastic_net(rows, workdir).toPandas()
    assert len(got) == 12 and got["chosen"].sum() == 1
    best = got[got["chosen"]].iloc[0]
    assert best["mape_pct"] == got["mape_pct"].min()

    cutoff = SP.time_cutoff(rows, 0.8).first()["cutoff_us"]
    marked = SP.mark_train(rows, cutoff)
    saved = A.load_model(A.model_path(workdir, "ElasticNet"), spark).transform(marked.where("NOT is_train"))
    error = saved.agg(100 * F.avg(F.abs(F.col("preco_m2") - F.col("y_pred")) / F.col("preco_m2"))).first()[0]
    assert error == pytest.approx(best["test_mape_pct"], rel=1e-9)

    data = marked.select("is_train", "preco_m2", *FC.FEATURES).toPandas()
    train, test = data[data["is_train"]], data[~data["is_train"]]
    low, middle, high = (train[FC.FEATURES].quantile(q) for q in (0.25, 0.5, 0.75))
    scale = (high - low).where(high != low, 1.0)
    z, later = (((d[FC.FEATURES] - middle) / scale).to_numpy(float) for d in (train, test))
    for row in got.itertuples():
        level, w = _minimiser(z, np.log1p(train["preco_m2"].to_numpy(float)), row.alpha, row.l1_ratio)
        expected = 100 * np.mean(np.abs(np.expm1(level + later @ w) / test["preco_m2"] - 1))
        assert row.test_mape_pct == pytest.approx(expected, rel=1e-3), (row.alpha, row.l1_ratio)

    changed = F.when(F.col("is_train"), F.col("preco_m2")).otherwise(F.col("preco_m2") * 3).alias("preco_m2")
    other = marked.select(*[changed if c == "preco_m2" else c for c in rows.columns])
    again = tuning.tune_elastic_net(other, workdir).toPandas()
    assert np.allclose(got["mape_pct"], again["mape_pct"], rtol=1e-9)
