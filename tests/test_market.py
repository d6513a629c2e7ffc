"""Market reports against DuckDB, a plain least-squares fit and their own laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadra.operators import listings as L
from quadra.operators import market as M
from quadra.plans import market_jobs
from quadra.sources.tables import read_table
from tests.conftest import assert_frames_match, duck

JOBS = {
    "rental_yield": (market_jobs.rental_yield_job, market_jobs.RENTAL_YIELD_SQL),
    "forecast_intervals": (market_jobs.forecast_intervals_job, market_jobs.FORECAST_INTERVALS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, scale):
    tables_dir = request.getfixturevalue(scale)
    job, sql = JOBS[name]
    got = job(spark, tables_dir).toPandas()
    assert len(got)
    assert_frames_match(got, duck(tables_dir).execute(sql).df())


def _listings(spark, rows):
    columns = "listing_id long, finalidade string, preco string, ano double, mes double"
    return spark.createDataFrame([(i, "Venda", p, 2024.0, m) for i, m, p in rows], columns)


def test_price_index_of_a_hand_made_market(spark):
    """Made-up adverts: two linked groups of months, a repeat, a lone month and unreadable prices."""
    rows = [(1, 1.0, "100"), (1, 2.0, "110"), (2, 1.0, "50"), (2, 3.0, "60"), (3, 2.0, "10"), (3, 3.0, "10"), (3, 3.0, "12.1")]
    rows += [(4, 5.0, "7"), (4, 6.0, "14"), (5, 4.0, "9"), (6, 1.0, "n/a"), (6, 2.0, "0"), (7, None, "5"), (7, 2.0, "6")]
    got = {r["date"].month: r for r in M.price_index(M.advert_moves(_listings(spark, rows))).collect()}
    design = np.array([[1, 0], [0, 1], [-1, 1]])
    moves = np.log([1.1, 1.2, 1.21**0.5])
    b2, b3 = np.linalg.lstsq(design, moves, rcond=None)[0]
    expected = {1: 100, 2: 100 * np.exp(b2), 3: 100 * np.exp(b3), 5: 100, 6: 200}
    assert {m: r["price_index"] for m, r in got.items()} == pytest.approx(expected)
    assert {m: (r["base_date"].month, r["n_pairs"]) for m, r in got.items()} == {1: (1, 2), 2: (1, 2), 3: (1, 2), 5: (5, 1), 6: (5, 1)}


def test_price_index_ignores_the_level_of_an_advert(spark, odd_dir):
    listings = read_table(spark, odd_dir, "listings")
    scaled = listings.withColumn("preco", F.when(F.col("listing_id") % 2 == 0, F.concat(F.trim("preco"), F.lit("0"))).otherwise(F.col("preco")))
    whole = F.trim("preco").rlike("^[0-9]+$")  # a zero more is a factor of ten only there
    results = [M.price_index(M.advert_moves(t.where(whole))).toPandas() for t in (listings, scaled)]
    assert_frames_match(*results)


def test_price_index_without_pairs(spark):
    assert M.price_index(M.advert_moves(_listings(spark, [(1, 1.0, "100"), (2, 2.0, "5")]))).count() == 0


def test_valued_adverts_share_their_neighbourhoods_forecast(spark, small_dir):
    listings = read_table(spark, small_dir, "listings")
    rows = market_jobs.value_adverts(listings, gbt_rounds=3).toPandas()
    assert len(rows) and rows["y_pred_ens"].notna().any()
    assert (rows.groupby(["date", "id"])["y_pred_ens"].nunique() <= 1).all()
    sales = L.offer_filter(listings, "Venda")
    dated = sales.select(L.month_date(sales).alias("date")).where(F.col("date") >= rows["date"].min())
    assert len(rows) == dated.count()
    known = rows.dropna(subset=["preco_m2", "y_pred_ens"])
    assert np.allclose(known["gap_pct"], 100 * (known["preco_m2"] / known["y_pred_ens"] - 1))
