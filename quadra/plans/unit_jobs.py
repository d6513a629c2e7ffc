"""Jobs over a supplied unit panel: loading, audits, features and the time split.

The ``unit_panel`` table is a panel as a CSV export would give it: no ``id``
and no ``preco_m2``; units are numbered by first appearance (``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.operators import features as FT
from quadra.operators import split as SP
from quadra.operators.ids import first_seen_codes
from quadra.plans import sql_snippets as S
from quadra.runtime import fresh_output_dir
from quadra.sources.panel_csv import FILE_ORDER, read_csv, with_file_order, write_csv
from quadra.sources.tables import read_table
from quadra.sources.unit_panel import load_unit_panel

ORDER = ["date", "line_no"]
# Measures of the unit panel that get lag and moving-mean features, in this order.
UNIT_BASE = ["preco_m2", "quartos", "banheiros", "vagas", "area_m2"]
# The same for any supplied panel, which may have more.
SUPPLIED_BASE = ["preco_m2", "quartos", "suites", "banheiros", "vagas", "area_m2"]
LOADED_COLS = [
    "line_no", "id", "date", "unidade", "preco", "area_m2", "quartos", "banheiros", "vagas", "preco_m2",
]
NOT_FEATURES = ["preco_m2", "id", "date", "line_no"]


def raw_unit_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "unit_panel")


def unit_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_unit_panel(raw_unit_panel(spark, tables_dir), order_col="line_no")


def unit_features_all(
    loaded: DataFrame, include_current: bool = True, order_col: str = "line_no"
) -> DataFrame:
    """Loaded panel with lag and moving-mean features, before complete rows are kept.

    Rows are ordered by date, then file position.  The plan is chosen by a
    size check of the largest unit (NULL units share id -1 and may form one
    large group).  Columns absent from a supplied panel are skipped.
    """
    cols = [order_col if c == "line_no" else c for c in LOADED_COLS if c in loaded.columns or c == "line_no"]
    extra = [c for c in loaded.columns if c not in cols]
    base = [c for c in SUPPLIED_BASE if c in loaded.columns]
    return FT.add_lags_rolling_chunked(
        loaded.select(*cols, *extra), "id", ["date", order_col], base, include_current=include_current
    )


def unit_features(loaded: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Complete feature rows of the loaded unit panel."""
    return FT.complete_rows(unit_features_all(loaded, order_col=order_col))


def unit_feature_names(features: DataFrame) -> list[str]:
    return FT.numeric_features(features, NOT_FEATURES)


# DuckDB reference SQL -------------------------------------------------------

UNIT_FIRST_SEEN_IDS_SQL = """
WITH k AS (SELECT unidade, min(line_no) AS first_line_no, count(*) AS n_rows FROM unit_panel GROUP BY unidade)
SELECT unidade,
       CAST(CASE WHEN unidade IS NULL THEN -1
                 ELSE row_number() OVER (PARTITION BY unidade IS NULL ORDER BY first_line_no) - 1 END AS INTEGER) AS id,
       first_line_no, n_rows
FROM k
"""

UNIT_PANEL_LOAD_SQL = f"""
WITH codes AS ({UNIT_FIRST_SEEN_IDS_SQL})
SELECT u.line_no, CAST(strptime(u.date, '%Y-%m-%d') AS DATE) AS date, u.unidade,
       CAST(coalesce(c.id, -1) AS INTEGER) AS id,
       {S.finite('u.preco')} AS preco, {S.finite('u.area_m2')} AS area_m2,
       {S.number_text('u.quartos')} AS quartos, {S.finite('u.banheiros')} AS banheiros,
       {S.finite('u.vagas')} AS vagas,
       {S.ratio(S.finite('u.preco'), S.finite('u.area_m2'))} AS preco_m2
FROM unit_panel u LEFT JOIN codes c ON u.unidade = c.unidade
"""

_W = "OVER (PARTITION BY id ORDER BY date, line_no"


def _feature_sql(base: list[str], frame: str) -> str:
    parts = []
    for c in base:
        parts += [
            f"lag({c}, 1) {_W}) AS {c}_L1",
            f"lag({c}, 2) {_W}) AS {c}_L2",
            f"avg({c}) {_W} ROWS BETWEEN {frame}) AS {c}_MA3",
        ]
    return ", ".join(parts)


UNIT_FEATURES_ALL_SQL = f"""
SELECT line_no, id, date, unidade, preco, area_m2, quartos, banheiros, vagas, preco_m2,
       {_feature_sql(UNIT_BASE, '2 PRECEDING AND CURRENT ROW')}
FROM ({UNIT_PANEL_LOAD_SQL})
"""

UNIT_PANEL_FEATURES_SQL = f"SELECT * FROM ({UNIT_FEATURES_ALL_SQL}) WHERE COLUMNS(*) IS NOT NULL"

UNIT_DUPLICATE_MONTHS_SQL = f"""
SELECT id, date, count(*) AS n_rows, min(line_no) AS min_line_no
FROM ({UNIT_PANEL_LOAD_SQL}) GROUP BY id, date HAVING count(*) >= 2
"""

LAG_GAP_AUDIT_SQL = f"""
WITH s AS (
  SELECT id, (year(date) * 12 + month(date))
             - lag(year(date) * 12 + month(date)) OVER (PARTITION BY id ORDER BY date, line_no) AS d
  FROM ({UNIT_PANEL_LOAD_SQL})
)
SELECT id, count(*) AS n_rows, count(CASE WHEN d > 1 THEN 1 END) AS n_gap,
       count(CASE WHEN d = 0 THEN 1 END) AS n_same_month
FROM s GROUP BY id
"""

UNIT_FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, feature FROM (
  SELECT unnest(['preco', 'area_m2', 'quartos', 'banheiros', 'vagas',
                 'preco_m2_L1', 'preco_m2_L2', 'preco_m2_MA3', 'quartos_L1', 'quartos_L2', 'quartos_MA3',
                 'banheiros_L1', 'banheiros_L2', 'banheiros_MA3', 'vagas_L1', 'vagas_L2', 'vagas_MA3',
                 'area_m2_L1', 'area_m2_L2', 'area_m2_MA3']) AS feature
)
"""

_CUT_US = "quantile_cont(epoch_us(CAST(date AS TIMESTAMP)), 0.8)"

UNIT_TIME_CUTOFF_SQL = f"""
WITH f AS ({UNIT_PANEL_FEATURES_SQL}),
c AS (SELECT {_CUT_US} AS cut, count(*) AS n FROM f)
SELECT make_timestamp(CAST(floor(cut) AS BIGINT)) AS cutoff, n AS n_rows,
       (SELECT count(*) FROM f WHERE epoch_us(CAST(date AS TIMESTAMP)) <= cut) AS n_train,
       (SELECT count(*) FROM f WHERE epoch_us(CAST(date AS TIMESTAMP)) > cut) AS n_test
FROM c
"""

UNIT_PANEL_SPLIT_SQL = f"""
WITH f AS ({UNIT_PANEL_FEATURES_SQL}), c AS (SELECT {_CUT_US} AS cut FROM f)
SELECT line_no, id, date, epoch_us(CAST(date AS TIMESTAMP)) <= cut AS is_train FROM f, c
"""


# Jobs ----------------------------------------------------------------------


def unit_first_seen_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit codes numbered by first appearance in the file; NULL unit -> -1."""
    return first_seen_codes(raw_unit_panel(spark, tables_dir), "unidade", "line_no", "id")


def unit_panel_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplied panel with parsed dates, unit ids and the derived price per m²."""
    return unit_panel(spark, tables_dir).select(
        "line_no", "date", "unidade", "id", "preco", "area_m2", "quartos", "banheiros", "vagas", "preco_m2"
    )


def unit_duplicate_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit and month pairs held by more than one row."""
    return FT.duplicate_keys(unit_panel(spark, tables_dir), "id", "line_no")


def lag_gap_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: lag steps that skip months or stay within one month."""
    return FT.gap_audit(unit_panel(spark, tables_dir), "id", ORDER)


def unit_panel_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of the unit panel with lag and moving-mean features."""
    return unit_features(unit_panel(spark, tables_dir))


def unit_feature_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features of the unit panel in table order (from the feature table's schema)."""
    names = unit_feature_names(unit_features(unit_panel(spark, tables_dir)))
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, feature string"
    )


def unit_time_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80% time quantile of the complete feature rows and the resulting side sizes."""
    cut = SP.time_cutoff(unit_features(unit_panel(spark, tables_dir)), 0.8)
    return cut.select("cutoff", "n_rows", "n_train", "n_test")


def unit_panel_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete feature row marked as training past or test future."""
    feats = unit_features(unit_panel(spark, tables_dir))
    sides = SP.check_sides(SP.time_cutoff(feats, 0.8))
    return SP.mark_train(feats.select("line_no", "id", "date"), sides["cutoff_us"])


def approx_time_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training cutoff from an approximate quantile of the feature rows' dates."""
    return SP.approx_time_cutoff(unit_features(unit_panel(spark, tables_dir)), 0.8)


UNIT_PANEL_CSV_ROUNDTRIP_SQL = UNIT_PANEL_LOAD_SQL.replace(
    "FROM unit_panel", "FROM (SELECT * REPLACE (nullif(unidade, '') AS unidade) FROM unit_panel)"
)


def unit_panel_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded unit panel written as CSV and loaded again, units numbered by their order in the files."""
    loaded = unit_panel(spark, tables_dir)
    path = write_csv(loaded.drop("id").orderBy("line_no"), fresh_output_dir(spark, "unit_panel_csv"))
    return load_panel_files(spark, path, loaded.drop("id").schema).select(*loaded.columns)


def load_panel_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Loads a panel from CSV files of known columns; an empty text is NULL."""
    rows = with_file_order(read_csv(spark, path, schema))
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema if isinstance(f.dataType, T.StringType)}
    return load_unit_panel(rows.withColumns(texts), order_col=FILE_ORDER).drop(FILE_ORDER)
