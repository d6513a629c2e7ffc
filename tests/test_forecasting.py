"""Backtests and next-month forecasts on small panels made by hand, and training from panel files."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from quadra.plans import forecasting as FC
from quadra.plans.listing_jobs import build_panel_job

SCHEMA = "date date, id int, preco_m2 double, quartos double, suites double, banheiros double, vagas double"


def _month(n: int) -> dt.date:
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


@pytest.fixture(scope="module")
def panel(spark):
    """Ids with gaps, a null measure, a single row and an early end."""
    rnd = random.Random(2)
    rows = []
    for i in range(12):
        months = [m for m in range(40 if i else 20) if rnd.random() < 0.9]
        rows += [(_month(m), i, 1000.0 * (i + 1) + 10 * m, *(float(rnd.randint(1, 4)) for _ in range(4))) for m in months]
    rows += [(_month(5), 90, 500.0, None, 1.0, None, 2.0), (_month(39), -1, None, 1.0, 1.0, 1.0, 1.0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _before(rows, measure):
    """Both lags and the mean of what the last three rows have."""
    last = [r[measure] for r in rows[-3:]]
    known = [v for v in last if v is not None]
    return [last[-1] if last else None, last[-2] if len(last) > 1 else None, sum(known) / len(known) if known else None]


def _by_id(panel):
    by_id = {}
    for r in sorted(panel.collect(), key=lambda r: r.date):
        by_id.setdefault(r.id, []).append(r)
    return by_id


def _same(found, want):
    return all((a is None and b is None) or a == pytest.approx(b) for a, b in zip(found, want, strict=True))


def test_features_of_a_month_without_rows(panel):
    by_id, found = _by_id(panel), FC.next_month_features(panel).collect()
    assert sorted(r.id for r in found) == sorted(by_id)
    for r in found:
        assert r.date == _month(40)
        want = [v for c in FC.PANEL_BASE for v in _before(by_id[r.id], c)]
        assert _same([r[c] for c in FC.FEATURES], want)


def test_features_come_from_earlier_rows_only(panel):
    by_id = _by_id(panel)
    for r in FC.past_features(panel).collect():
        earlier = [x for x in by_id[r.id] if x.date < r.date]
        assert _same([r[c] for c in FC.FEATURES], [v for c in FC.PANEL_BASE for v in _before(earlier, c)])


def test_next_month_has_one_finite_forecast_per_id(spark, panel):
    names = spark.createDataFrame([(i, f"n{i}") for i in range(91)] + [(-1, None)], "id int, bairro string")
    found = {r.id: r for r in FC.forecast_next_month(panel, names, gbt_rounds=5).collect()}
    assert len(found) == 14
    assert all(math.isfinite(r.y_pred_hgb) and math.isfinite(r.y_pred_enet) and math.isfinite(r.y_pred_ens) for r in found.values())
    assert found[3].bairro == "n3" and found[-1].bairro is None
    assert found[5].y_pred_enet == pytest.approx(6400, rel=0.2)


def test_backtest_periods(panel):
    rows = FC.trainable(FC.past_features(panel))
    found = {r.fraction: r for r in FC.backtest(rows, gbt_rounds=5).collect()}
    assert sorted(found) == FC.BACKTEST_FRACTIONS
    dates = [r.date for r in rows.collect()]
    ends = [*(found[f].cutoff.date() for f in FC.BACKTEST_FRACTIONS[1:]), max(dates)]
    for r, end in zip((found[f] for f in FC.BACKTEST_FRACTIONS), ends):
        assert r.n_train == sum(d <= r.cutoff.date() for d in dates)
        assert r.n_test == sum(r.cutoff.date() < d <= end for d in dates)
        assert r.mape_enet_pct <= r.mape_constant_pct and r.mape_ens_pct is not None

    # Prices after a cutoff leave the models trained up to it as they are.
    cutoff = found[0.6].cutoff.date()
    moved = rows.withColumn("preco_m2", F.when(F.col("date") > F.lit(cutoff), F.col("preco_m2") * 3).otherwise(F.col("preco_m2")))
    plain, other = (FC.fit_period(r, 0.6, gbt_rounds=3).fitted.enet for r in (rows, moved))
    assert plain.intercept == pytest.approx(other.intercept, rel=1e-9)
    assert list(plain.coefficients) == pytest.approx(list(other.coefficients), rel=1e-6, abs=1e-9)


def test_backtest_without_later_rows(panel):
    one_month = FC.trainable(FC.past_features(panel)).withColumn("date", F.lit(_month(3)))
    found = FC.backtest(one_month, [0.5, 0.9], gbt_rounds=2).collect()
    assert [(r.n_test, r.mape_enet_pct, r.mape_ens_pct) for r in found] == [(0, None, None)] * 2
