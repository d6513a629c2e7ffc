"""Market reports: rent yields, price index, forecast ranges and what advertised homes should cost.

Each job reads its table from ``tables_dir``; DuckDB reference SQL stands
beside the jobs whose result SQL can state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import listings as L
from quadra.operators import market as M
from quadra.operators import split as SP
from quadra.operators.ids import attach_codes
from quadra.plans import forecasting as FC
from quadra.plans import training as TR
from quadra.plans.forecast_jobs import PREDICTIONS_TABLE_SQL
from quadra.plans.listing_jobs import NEIGHBOURHOOD_CODES_SQL, OFFER_PANELS_SQL
from quadra.runtime import materialize
from quadra.sources.tables import read_table

RENTAL_YIELD_SQL = f"""
WITH panels AS ({OFFER_PANELS_SQL}), codes AS ({NEIGHBOURHOOD_CODES_SQL})
SELECT s.date, s.id, c.bairro, s.preco_m2 AS sale_m2, r.preco_m2 AS rent_m2,
       100 * 12 * r.preco_m2 / s.preco_m2 AS yield_pct
FROM panels s JOIN panels r ON s.date = r.date AND s.id = r.id AND s.offer = 'Venda' AND r.offer = 'Aluguel'
LEFT JOIN codes c ON c.id = s.id AND c.id >= 0
WHERE s.preco_m2 > 0 AND r.preco_m2 > 0
"""

FORECAST_INTERVALS_SQL = f"""
WITH p AS (
  SELECT id, CAST(date AS DATE) AS date, left(date, 7) AS month, y_true, y_pred_ens,
         abs(y_true - y_pred_ens) / nullif(abs(y_pred_ens), 0) AS error
  FROM ({PREDICTIONS_TABLE_SQL})
), margins AS (
  SELECT m.month, list_sort(list(e.error))[(9 * (count(e.error) + 1) + 9) // 10] AS margin
  FROM (SELECT DISTINCT month FROM p) m JOIN p e ON e.month < m.month AND e.error IS NOT NULL
  GROUP BY m.month
)
SELECT id, date, y_true, y_pred_ens, margin, y_pred_ens - margin * abs(y_pred_ens) AS lower,
       y_pred_ens + margin * abs(y_pred_ens) AS upper, error <= margin AS covered
FROM p LEFT JOIN margins USING (month)
"""


def value_adverts(listings: DataFrame, gbt_rounds: int = TR.DEFAULT_GBT_ROUNDS) -> DataFrame:
    """Sale adverts after the training period with the price that their neighbourhood's forecast suggests.

    The models learn from the months up to the cutoff only.  An advert whose
    month and neighbourhood have no forecast keeps its row, without an estimate.
    """
    panel, codes = L.build_panel(listings, L.SALE)
    period = FC.fit_period(materialize(FC.trainable(FC.past_features(panel))), FC.FORECAST_FRACTION, gbt_rounds=gbt_rounds)
    blended = E.blend(period.scored, E.blend_weights(period.scored)).select(*FC.KEYS, E.HGB, E.ENET, E.ENS)
    sales = L.offer_filter(listings, L.SALE)
    adverts = sales.select(
        "listing_id", "scraped_at", L.NAME_COL, L.month_date(sales).alias("date"),
        L.price_per_m2(sales).alias("preco_m2"), L.coerce_number(sales, L.AREA_COL).alias("area"),
    )
    later = SP.mark_train(adverts.where("date IS NOT NULL"), period.cutoff_us).where("NOT is_train")
    valued = attach_codes(later, codes, L.NAME_COL, "id").join(blended, FC.KEYS, "left")
    gap = 100 * (F.try_divide("preco_m2", E.ENS) - 1)
    return valued.select(
        "listing_id", "scraped_at", "date", "id", "preco_m2", E.HGB, E.ENET, E.ENS,
        (F.col(E.ENS) * F.col("area")).alias("estimate"), gap.alias("gap_pct"),
    )


def rental_yield_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross yearly rent as a share of the sale price per neighbourhood and month."""
    return M.rental_yield(*L.build_offer_panels(read_table(spark, tables_dir, "listings"), [L.SALE, L.RENT]))


def sale_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale price index that compares each advert only with itself."""
    return M.price_index(M.advert_moves(read_table(spark, tables_dir, "listings")))


def forecast_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price forecasts with ranges sized by the errors of earlier months."""
    return M.forecast_intervals(read_table(spark, tables_dir, "forecasts"))


def advert_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertised homes that ask more or less than their neighbourhood's forecast."""
    return value_adverts(read_table(spark, tables_dir, "listings"))
