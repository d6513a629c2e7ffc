"""Listings jobs: cleaning, validity reports, neighbourhood codes and monthly panels.

Each ``*_job(spark, tables_dir)`` reads the ``listings`` table from
``tables_dir`` and returns its result as a DataFrame.  ``build_panel_job`` is
the command-style entry point (input, offer, output folder, month-end flag).
Reference SQL for DuckDB sits beside each job as an upper-case constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators import listings as L
from quadra.plans import sql_snippets as S
from quadra.runtime import fresh_output_dir
from quadra.sources.panel_csv import panel_schema, read_csv, write_csv
from quadra.sources.tables import read_table

KEYS = ["listing_id", "scraped_at"]


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def load_listings(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Listings from a DataFrame, a Parquet path, or a JSON path (document or lines)."""
    if isinstance(source, DataFrame):
        return source
    if source.endswith(".json") or source.endswith(".jsonl"):
        from quadra.sources.json_listings import read_json_listings

        return read_json_listings(spark, source)
    return spark.read.parquet(source)


# ------------------------------------------------------------ per-row rules

LISTING_NUMERIC_COERCION_SQL = f"""
SELECT listing_id, scraped_at,
       {S.number_text('preco')} AS preco, {S.finite('area_m2')} AS area_m2,
       {S.finite('quartos')} AS quartos, {S.finite('suites')} AS suites,
       {S.finite('banheiros')} AS banheiros, {S.finite('vagas')} AS vagas,
       {S.finite('ano')} AS ano, {S.finite('mes')} AS mes
FROM listings
"""


def listing_numeric_coercion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price text and measures of every listing as doubles; unreadable values are NULL."""
    return L.numeric_coercion(_listings(spark, tables_dir), keep=KEYS)


PRICE_PER_M2_SQL = f"""
SELECT listing_id, scraped_at,
       {S.ratio(S.number_text('preco'), S.finite('area_m2'))} AS preco_m2
FROM listings
"""


def price_per_m2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per m² of every listing (no offer filter)."""
    df = _listings(spark, tables_dir)
    return df.select(*KEYS, L.price_per_m2(df).alias("preco_m2"))


SALE_OFFER_FILTER_SQL = f"""
SELECT listing_id, scraped_at, finalidade FROM listings
WHERE {S.offer_is('finalidade', 'Venda')}
"""


def sale_offer_filter_job(spark: SparkSession, tables_dir: str, offer: str = L.SALE) -> DataFrame:
    """Listings whose offer is a sale, ignoring case and surrounding white space."""
    df = L.offer_filter(_listings(spark, tables_dir), offer)
    return df.select(*KEYS, "finalidade")


LISTING_MONTHS_SQL = f"""
SELECT listing_id, scraped_at, {S.month_rule()} AS date, last_day({S.month_rule()}) AS date_month_end
FROM listings
"""


def listing_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day month date of every listing and its month-end form."""
    df = _listings(spark, tables_dir)
    d = L.month_date(df)
    return df.select(*KEYS, d.alias("date"), F.last_day(d).alias("date_month_end"))


# ------------------------------------------------------------ dictionary and panels

NEIGHBOURHOOD_CODES_SQL = """
WITH names AS (SELECT bairro, count(*) AS n_rows FROM listings GROUP BY bairro)
SELECT bairro,
       CAST(CASE WHEN bairro IS NULL THEN -1
                 ELSE row_number() OVER (PARTITION BY bairro IS NULL ORDER BY bairro) - 1 END AS INTEGER) AS id,
       n_rows
FROM names
"""


def neighbourhood_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood dictionary over all listings: sorted code per exact name, NULL -> -1."""
    groups, _ = L.group_listings(_listings(spark, tables_dir), [L.SALE])
    return L.codes_from_groups(groups)


def _panel_sql(offer: str, month_end: bool, measures: list[str], tag: bool = False) -> str:
    date = S.month_rule()
    if month_end:
        date = f"last_day({date})"
    values = {
        "preco_m2": S.ratio(S.number_text("preco"), S.finite("area_m2")),
        **{m: S.finite(m) for m in measures if m != "preco_m2"},
    }
    cols = ", ".join(f"{v} AS {k}" for k, v in values.items())
    means = ", ".join(f"avg({m}) AS {m}" for m in measures)
    tag_col = f"'{offer}' AS offer, " if tag else ""
    return f"""
WITH codes AS (
  SELECT bairro, CAST(row_number() OVER (ORDER BY bairro) - 1 AS INTEGER) AS id
  FROM (SELECT DISTINCT bairro FROM listings WHERE bairro IS NOT NULL)
), rows AS (
  SELECT bairro, {date} AS date, {cols} FROM listings
  WHERE {S.offer_is('finalidade', offer)}
)
SELECT {tag_col}r.date, CAST(coalesce(c.id, -1) AS INTEGER) AS id, {means}
FROM rows r LEFT JOIN codes c ON r.bairro = c.bairro
WHERE r.date IS NOT NULL
GROUP BY ALL
"""


FULL_MEASURES = ["preco_m2", "quartos", "suites", "banheiros", "vagas"]

SALE_PANEL_SQL = _panel_sql("Venda", False, FULL_MEASURES)
RENT_PANEL_MONTH_END_SQL = _panel_sql("Aluguel", True, FULL_MEASURES)
OFFER_PANELS_SQL = (
    "SELECT * FROM (" + _panel_sql("Venda", False, FULL_MEASURES, tag=True) + ") UNION ALL "
    "SELECT * FROM (" + _panel_sql("Aluguel", False, FULL_MEASURES, tag=True) + ")"
)
PANEL_WITHOUT_OPTIONAL_MEASURES_SQL = _panel_sql("Venda", False, ["preco_m2", "quartos"])
PANEL_CSV_ROUNDTRIP_SQL = SALE_PANEL_SQL


def build_panel_job(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    offer: str = L.SALE,
    month_end: bool = False,
    names: bool = False,
) -> DataFrame:
    """Build one offer's monthly panel, write it and its dictionary, return the written panel.

    Writes ``<output_dir>/panel`` (CSV with header, replacing earlier output)
    and ``<output_dir>/neighbourhoods`` (``bairro, id``).  With ``names`` the
    panel has a ``bairro`` column too.  Missing required columns fail before
    any Spark job starts.
    """
    df = load_listings(spark, source)
    L.check_listing_columns(df)
    panel, codes = L.build_panel(df, offer=offer, month_end=month_end, names=names)
    write_csv(panel.orderBy("date", "id"), f"{output_dir}/panel")
    write_csv(codes.select(L.NAME_COL, "id").orderBy("id"), f"{output_dir}/neighbourhoods")
    return read_csv(spark, f"{output_dir}/panel", panel.schema)


def sale_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sale panel per neighbourhood (mean price per m² and room counts), written as CSV."""
    out = fresh_output_dir(spark, "sale_panel")
    return build_panel_job(spark, _listings(spark, tables_dir), out, L.SALE, False)


def rent_panel_month_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rent panel dated at month ends, written as CSV."""
    out = fresh_output_dir(spark, "rent_panel")
    return build_panel_job(spark, _listings(spark, tables_dir), out, L.RENT, True)


def offer_panels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale and rent panels from one pass over the listings, tagged by offer."""
    panel, _ = L.build_offer_panels(_listings(spark, tables_dir), [L.SALE, L.RENT])
    return panel


def panel_without_optional_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale panel from listings carrying only the required fields and bedrooms."""
    df = _listings(spark, tables_dir).select(
        "finalidade", "bairro", "preco", "area_m2", "ano", "mes", "quartos"
    )
    panel, _ = L.build_panel(df, L.SALE)
    return panel


def panel_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale panel written as CSV and read back with its declared schema."""
    out = fresh_output_dir(spark, "panel_csv")
    panel, _ = L.build_panel(_listings(spark, tables_dir), L.SALE)
    write_csv(panel, out)
    return read_csv(spark, out, panel_schema())


LISTING_OFFER_MIX_SQL = f"""
SELECT portal, strftime(scraped_at, '%Y-%m') AS mes, count(*) AS n_rows,
       avg(coalesce({S.offer_is('finalidade', 'Venda')}, false)::INT) AS share_sale,
       avg(coalesce({S.offer_is('finalidade', 'Aluguel')}, false)::INT) AS share_rent,
       avg((NOT coalesce({S.offer_is('finalidade', 'Venda')} OR {S.offer_is('finalidade', 'Aluguel')}, false))::INT)
         AS share_unmatched
FROM listings GROUP BY ALL
"""


def listing_offer_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of sale, rent and unmatched offers per feed and month of capture.

    A feed that changes its offer wording shows as a jump of ``share_unmatched``.
    """
    return L.offer_mix(_listings(spark, tables_dir))


NEIGHBOURHOOD_NAME_MERGE_SQL = f"""
WITH codes AS ({NEIGHBOURHOOD_CODES_SQL}),
places AS (SELECT *, nfc_normalize(lower({S.strip('bairro')})) AS place FROM codes WHERE bairro IS NOT NULL)
SELECT bairro, id, n_rows, first_value(bairro) OVER w AS main_bairro, first_value(id) OVER w AS main_id
FROM places WINDOW w AS (PARTITION BY place ORDER BY n_rows DESC, bairro)
"""


def neighbourhood_name_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood names with the main spelling of their place, to merge panel ids that one place has."""
    return L.main_names(neighbourhood_codes_job(spark, tables_dir))


# ------------------------------------------------------------ validity

LISTING_QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT finalidade IS NULL AS offer_null,
         finalidade IS NOT NULL AND lower({S.strip('finalidade')}) NOT IN ('venda', 'aluguel') AS offer_unknown,
         bairro IS NULL AS bairro_null,
         preco IS NULL AS price_null,
         preco IS NOT NULL AND {S.number_text('preco')} IS NULL AS price_unreadable,
         coalesce({S.finite('area_m2')} <= 0, true) AS area_invalid,
         {S.finite('ano')} IS NULL OR {S.finite('mes')} IS NULL AS month_defaulted,
         {S.month_rule()} IS NULL AS month_invalid
  FROM listings
), sums AS (
  SELECT sum(offer_null::INT)::BIGINT AS offer_null, sum(offer_unknown::INT)::BIGINT AS offer_unknown,
         sum(bairro_null::INT)::BIGINT AS bairro_null, sum(price_null::INT)::BIGINT AS price_null,
         sum(price_unreadable::INT)::BIGINT AS price_unreadable, sum(area_invalid::INT)::BIGINT AS area_invalid,
         sum(month_defaulted::INT)::BIGINT AS month_defaulted, sum(month_invalid::INT)::BIGINT AS month_invalid,
         ((SELECT count(*) FROM listings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)))::BIGINT AS exact_repeat
  FROM f
)
UNPIVOT sums ON offer_null, offer_unknown, bairro_null, price_null, price_unreadable,
               area_invalid, month_defaulted, month_invalid, exact_repeat
INTO NAME "check" VALUE n_rows
"""


def listing_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listings failing each of nine validity checks."""
    return L.quality_report(_listings(spark, tables_dir))


LISTING_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT listing_id, scraped_at,
         CASE WHEN {S.month_rule()} IS NULL THEN 'month_invalid'
              WHEN {S.number_text('preco')} IS NULL THEN 'price_invalid'
              WHEN {S.finite('area_m2')} IS NULL OR {S.finite('area_m2')} = 0 THEN 'area_invalid'
              WHEN {S.ratio(S.number_text('preco'), S.finite('area_m2'))} IS NULL THEN 'ratio_invalid'
         END AS reason
  FROM listings
) WHERE reason IS NOT NULL
"""


def listing_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that cannot give a dated price per m², written to their own table."""
    df = _listings(spark, tables_dir)
    out = fresh_output_dir(spark, "listing_quarantine")
    L.quarantine(df, KEYS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
