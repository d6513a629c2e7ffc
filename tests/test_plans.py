"""Physical plans: pruned scans, no Python evaluation, one window exchange, map-side aggregation."""

from __future__ import annotations

from quadra.operators import evaluation as E
from quadra.operators import features as FT
from quadra.operators import listings as L
from quadra.plans.panel_feature_jobs import PANEL_BASE
from quadra.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_scan_reads_only_needed_columns(spark, small_dir):
    groups, _ = L.group_listings(read_table(spark, small_dir, "listings"), [L.SALE])
    plan = _plan(groups)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ("descricao", "tags", "geo", "portal", "scraped_at", "listing_id"):
        assert unused not in read_schema
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Partial aggregation happens before the shuffle.
    assert plan.count("HashAggregate") >= 2


def test_all_lag_features_share_one_window(spark, small_dir):
    panel, _ = L.build_panel(read_table(spark, small_dir, "listings"), L.SALE)
    feats = FT.add_lags_rolling(panel, "id", ["date"], PANEL_BASE)
    plan = _plan(feats)
    window_lines = [line for line in plan.splitlines() if line.strip().lstrip("+- :").startswith("Window ")]
    assert len(window_lines) <= 2  # one frame for lags, one for the moving means at most
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(id" in line]
    assert len(exchanges) == 1


def test_metrics_stay_in_the_jvm(spark, small_dir):
    preds = E.predictions_table(read_table(spark, small_dir, "forecasts"), ["id"])
    plan = _plan(E.metrics_by_month(preds))
    assert "EvalPython" not in plan and ("BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan)
