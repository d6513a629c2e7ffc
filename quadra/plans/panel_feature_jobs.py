"""Jobs on the neighbourhood sale panel: coverage, features, leak audit and the time split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import features as FT
from quadra.operators import listings as L
from quadra.operators import split as SP
from quadra.plans.listing_jobs import SALE_PANEL_SQL
from quadra.sources.tables import read_table

# Panel measures that get lag and moving-mean features, in this order.
PANEL_BASE = ["preco_m2", "quartos", "suites", "banheiros", "vagas"]


def sale_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale panel of the listings table (first-day dates), not written anywhere."""
    panel, _ = L.build_panel(read_table(spark, tables_dir, "listings"), L.SALE)
    return panel


def panel_features(panel: DataFrame, include_current: bool = True) -> DataFrame:
    """Complete panel rows with lag and moving-mean features, keyed ``(id, date)``."""
    base = [c for c in PANEL_BASE if c in panel.columns]
    keyed = panel.select("id", "date", *base)
    return FT.complete_rows(FT.add_lags_rolling(keyed, "id", ["date"], base, include_current))


# DuckDB reference SQL -------------------------------------------------------


def _w(frame: str | None = None) -> str:
    tail = f" ROWS BETWEEN {frame}" if frame else ""
    return f"OVER (PARTITION BY id ORDER BY date{tail})"


SALE_PANEL_FEATURES_SQL = f"""
SELECT * FROM (
  SELECT id, date, preco_m2, quartos, suites, banheiros, vagas,
         {", ".join(f"lag({c}, 1) {_w()} AS {c}_L1, lag({c}, 2) {_w()} AS {c}_L2, avg({c}) {_w('2 PRECEDING AND CURRENT ROW')} AS {c}_MA3" for c in PANEL_BASE)}
  FROM ({SALE_PANEL_SQL})
) WHERE COLUMNS(*) IS NOT NULL
"""

PRIOR_ROLLING_MEAN_SQL = f"""
SELECT id, date, {", ".join(f"avg({c}) {_w('3 PRECEDING AND 1 PRECEDING')} AS {c}_MA3" for c in PANEL_BASE)}
FROM ({SALE_PANEL_SQL})
"""

TARGET_LEAK_AUDIT_SQL = f"""
SELECT count(*) AS n_rows,
       count(CASE WHEN abs(preco_m2 - (3 * preco_m2_MA3 - preco_m2_L1 - preco_m2_L2))
                       <= 1e-6 * greatest(1, abs(preco_m2)) THEN 1 END) AS n_identity
FROM ({SALE_PANEL_FEATURES_SQL})
"""

SALE_PANEL_SPLIT_SQL = f"""
WITH f AS ({SALE_PANEL_FEATURES_SQL}),
c AS (SELECT quantile_cont(epoch_us(CAST(date AS TIMESTAMP)), 0.8) AS cut FROM f)
SELECT id, date, make_timestamp(CAST(floor(cut) AS BIGINT)) AS cutoff,
       epoch_us(CAST(date AS TIMESTAMP)) <= cut AS is_train
FROM f, c
"""

PANEL_COVERAGE_SQL = f"""
SELECT id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       (year(max(date)) * 12 + month(max(date))) - (year(min(date)) * 12 + month(min(date))) + 1
         - count(DISTINCT date) AS n_missing
FROM ({SALE_PANEL_SQL}) GROUP BY id
"""


# Jobs ----------------------------------------------------------------------


def panel_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood: first and last month, rows, and months missing in between."""
    return FT.coverage(sale_panel(spark, tables_dir), "id")


def sale_panel_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete sale-panel rows with lags and three-row moving means (current row included)."""
    return panel_features(sale_panel(spark, tables_dir))


def prior_rolling_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free moving means over the three previous panel rows of each neighbourhood."""
    return FT.prior_means(sale_panel(spark, tables_dir), "id", ["date"], PANEL_BASE)


def target_leak_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many feature rows give the target back exactly from lags and the moving mean."""
    return FT.leak_identity_count(sale_panel_features_job(spark, tables_dir))


def sale_panel_split_job(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Feature rows split at the time quantile: cutoff and ``is_train`` per row."""
    feats = sale_panel_features_job(spark, tables_dir)
    sides = SP.check_sides(SP.time_cutoff(feats, fraction))
    return SP.mark_train(feats.select("id", "date"), sides["cutoff_us"]).select(
        "id", "date", SP.cutoff_column(sides["cutoff_us"]).alias("cutoff"), "is_train"
    )
