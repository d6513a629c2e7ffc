"""Streaming jobs: batches in any order, restarts without loss or double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import listings as L
from quadra.sources.tables import read_table
from quadra.streaming.common import parquet_stream
from quadra.streaming.forecast_metrics import metrics_sums, read_metrics_by_month, update_metrics_state
from quadra.streaming.sale_panel import read_panel, update_panel_state
from tests.conftest import assert_frames_match


def _land(df, folder: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` in shuffled pieces as separate files; returns the piece folders."""
    pieces = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"piece={i}")
        pieces.filter(F.col("_piece") == i).drop("_piece").write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, src: str, landing: str, name: str) -> None:
    spark.read.parquet(src).write.parquet(os.path.join(landing, name))


def test_metrics_stream_survives_restart(spark, odd_dir, workdir):
    forecasts = read_table(spark, odd_dir, "forecasts")
    staged = _land(forecasts, os.path.join(workdir, "staged"), 4, seed=7)
    landing = os.path.join(workdir, "landing")
    state, ckpt = os.path.join(workdir, "state"), os.path.join(workdir, "ckpt")
    _move_in(spark, staged[0], landing, "b0")
    _move_in(spark, staged[1], landing, "b1")
    update_metrics_state(parquet_stream(spark, landing + "/*", "*.parquet", 1), state, ckpt)
    # A second run with nothing new must not count anything twice.
    update_metrics_state(parquet_stream(spark, landing + "/*", "*.parquet", 1), state, ckpt)
    _move_in(spark, staged[2], landing, "b2")
    _move_in(spark, staged[3], landing, "b3")
    update_metrics_state(parquet_stream(spark, landing + "/*", "*.parquet", 1), state, ckpt)
    got = read_metrics_by_month(spark, state).toPandas()
    exp = E.metrics_by_month(E.predictions_table(forecasts, ["id"])).toPandas()
    assert_frames_match(got, exp)


def test_panel_stream_keeps_late_rows_and_recodes(spark, small_dir, workdir):
    listings = read_table(spark, small_dir, "listings")
    staged = _land(listings, os.path.join(workdir, "staged"), 3, seed=11)
    landing = os.path.join(workdir, "landing")
    state, ckpt = os.path.join(workdir, "state"), os.path.join(workdir, "ckpt")
    for i, path in enumerate(staged):
        _move_in(spark, path, landing, f"b{i}")
        update_panel_state(parquet_stream(spark, landing + "/*", "*.parquet"), state, ckpt)
    got = read_panel(spark, state).toPandas()
    exp = L.build_panel(listings, L.SALE)[0].toPandas()
    assert_frames_match(got, exp)


def test_batches_that_break_off_or_run_again_change_nothing(spark, odd_dir, workdir):
    forecasts = read_table(spark, odd_dir, "forecasts")
    staged = _land(forecasts, os.path.join(workdir, "staged"), 2, seed=5)
    landing = os.path.join(workdir, "landing")
    sums, ckpt = os.path.join(workdir, "sums"), os.path.join(workdir, "ckpt")
    _move_in(spark, staged[0], landing, "b0")
    update_metrics_state(parquet_stream(spark, landing + "/*", "*.parquet"), sums, ckpt)
    before = read_metrics_by_month(spark, sums).toPandas()
    first = os.listdir(f"{sums}/parts")

    # A batch that broke off while it wrote: sums without their line.  Made up for the test.
    metrics_sums(forecasts).write.parquet(f"{sums}/parts/1-broken")
    assert_frames_match(read_metrics_by_month(spark, sums).toPandas(), before)

    # The first batch runs again, as after a crash before its progress was stored.
    update_metrics_state(parquet_stream(spark, landing + "/*", "*.parquet"), sums, os.path.join(workdir, "other"))
    assert len(os.listdir(f"{sums}/parts")) == len(first) + 2
    assert_frames_match(read_metrics_by_month(spark, sums).toPandas(), before)
