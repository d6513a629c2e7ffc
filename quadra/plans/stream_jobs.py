"""Streaming jobs: the sale panel and per-month metrics kept current as rows arrive.

Each job streams its table's files, stores additive sums for every batch
(with checkpointed progress), and adds them up for the current result.  A later call with the same ``state_dir`` goes on
where the last one stopped and reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadra.plans.forecast_jobs import METRICS_BY_MONTH_SQL
from quadra.plans.listing_jobs import SALE_PANEL_SQL
from quadra.runtime import fresh_output_dir
from quadra.streaming.common import table_stream
from quadra.streaming.forecast_metrics import read_metrics_by_month, update_metrics_state
from quadra.streaming.sale_panel import read_panel, update_panel_state

STREAMING_SALE_PANEL_SQL = SALE_PANEL_SQL
STREAMING_METRICS_BY_MONTH_SQL = METRICS_BY_MONTH_SQL


def streaming_sale_panel_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sale panel maintained by a streaming aggregate over the listings files."""
    out = state_dir or fresh_output_dir(spark, "streaming_sale_panel")
    stream = table_stream(spark, tables_dir, "listings")
    update_panel_state(stream, f"{out}/state", f"{out}/checkpoint")
    return read_panel(spark, f"{out}/state")


def streaming_metrics_by_month_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-month forecast metrics maintained by a streaming aggregate over the forecasts files."""
    out = state_dir or fresh_output_dir(spark, "streaming_metrics")
    stream = table_stream(spark, tables_dir, "forecasts")
    update_metrics_state(stream, f"{out}/state", f"{out}/checkpoint")
    return read_metrics_by_month(spark, f"{out}/state")
