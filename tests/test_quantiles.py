"""Exact quantiles by narrowing sketches equal the sorted-array definition."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadra.operators.quantiles import exact_quantiles

QS = [0.0, 0.25, 0.5, 0.75, 0.8, 1.0]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    xs=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 1.0, 1.0])), min_size=1, max_size=300),
    parts=st.integers(1, 4),
)
def test_matches_numpy_with_many_refinement_passes(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(parts)
    got = exact_quantiles(df, ["x"], QS, accuracy=10, most_collected=3)["x"]
    vals = np.array([x for x in xs if x is not None])
    if len(vals) == 0:
        assert got == [None] * len(QS)
    else:
        assert got == pytest.approx(list(np.quantile(vals, QS)), rel=1e-12, abs=1e-9)


def test_skewed_column_with_heavy_mass(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.zeros(20000), rng.lognormal(size=20000) * 1e5])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = exact_quantiles(df, ["x"], QS, accuracy=50, most_collected=50)["x"]
    assert got == pytest.approx(list(np.quantile(vals, QS)), rel=1e-12)


def test_ranks_of_a_column_share_one_sketch(spark, monkeypatch):
    sketched = []
    plain = F.percentile_approx

    def noted(*args):
        sketched.append(args)
        return plain(*args)

    monkeypatch.setattr(F, "percentile_approx", noted)
    df = spark.range(1000).selectExpr("CAST(id AS double) AS a", "CAST(id % 7 AS double) AS b")
    got = exact_quantiles(df, ["a", "b"], QS)
    assert len(sketched) == 2
    assert got["a"] == pytest.approx(list(np.quantile(np.arange(1000), QS)))
    assert got["b"] == pytest.approx(list(np.quantile(np.arange(1000) % 7, QS)))
