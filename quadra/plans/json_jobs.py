"""Jobs over raw JSON Lines listing records (``listing_json``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.plans import sql_snippets as S
from quadra.plans.listing_jobs import build_panel_job
from quadra.runtime import fresh_output_dir, materialize
from quadra.sources.json_listings import classify_lines, document_listings, listing_columns, read_records
from quadra.sources.tables import read_table


KEYS = ["doc_id", "batch", "line_no", "received_at"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_json")


def classify_and_type(lines: DataFrame) -> DataFrame:
    """Keys, the reject reason (NULL when accepted), an outcome tag and the typed listing columns."""
    classified = classify_lines(lines)
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return classified.select(*KEYS, "reason", *listing_columns(), outcome.alias("outcome"))


def ingest(spark: SparkSession, tables_dir: str, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line once, write accepted listings and rejects to their own tables.

    The classified lines are written once, partitioned by outcome, so the
    JSON parsing runs a single time; both tables are then plain scans.
    """
    classified = classify_and_type(_lines(spark, tables_dir))
    classified.write.mode("overwrite").partitionBy("outcome").parquet(f"{output_dir}/lines")
    lines = spark.read.parquet(f"{output_dir}/lines")
    accepted = lines.filter(F.col("outcome") == "accepted").drop("outcome", "reason")
    rejected = lines.filter(F.col("outcome") == "rejected").select(*KEYS, "reason")
    return accepted, rejected


_VALID = "coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"

JSON_REJECT_LINES_SQL = f"""
SELECT doc_id, batch, line_no,
       CASE WHEN payload IS NULL OR {S.strip('payload')} = '' THEN 'empty'
            WHEN json_valid(payload) THEN 'not_object' ELSE 'not_json' END AS reason
FROM listing_json
WHERE payload IS NULL OR {S.strip('payload')} = '' OR NOT ({_VALID})
"""

_FIELD = "json_extract_string(payload, '$.{f}')"
_ACCEPTED = f"""
SELECT {_FIELD.format(f='finalidade')} AS finalidade, {_FIELD.format(f='bairro')} AS bairro,
       {', '.join(f"{S.number_text(_FIELD.format(f=f))} AS {f}" for f in ['preco', 'area_m2', 'quartos', 'suites', 'banheiros', 'vagas', 'ano', 'mes'])}
FROM listing_json WHERE {S.strip('payload')} <> '' AND {_VALID}
"""

JSON_SALE_PANEL_SQL = f"""
WITH acc AS ({_ACCEPTED}),
codes AS (
  SELECT bairro, CAST(row_number() OVER (ORDER BY bairro) - 1 AS INTEGER) AS id
  FROM (SELECT DISTINCT bairro FROM acc WHERE bairro IS NOT NULL)
),
rows AS (
  SELECT bairro, {S.month_rule()} AS date, {S.ratio('preco', 'area_m2')} AS preco_m2,
         quartos, suites, banheiros, vagas
  FROM acc WHERE {S.offer_is('finalidade', 'Venda')}
)
SELECT r.date, CAST(coalesce(c.id, -1) AS INTEGER) AS id, avg(preco_m2) AS preco_m2, avg(quartos) AS quartos,
       avg(suites) AS suites, avg(banheiros) AS banheiros, avg(vagas) AS vagas
FROM rows r LEFT JOIN codes c ON r.bairro = c.bairro
WHERE r.date IS NOT NULL GROUP BY ALL
"""


def json_listing_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted JSON lines as typed, flattened listings (rejects go to their own table)."""
    accepted, _ = ingest(spark, tables_dir, fresh_output_dir(spark, "json_ingest"))
    return accepted


def json_reject_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON lines that are not one listing object, with the reason, written to their own table."""
    _, rejected = ingest(spark, tables_dir, fresh_output_dir(spark, "json_ingest"))
    return rejected.select("doc_id", "batch", "line_no", "reason")


def json_sale_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sale panel straight from raw JSON lines; rejects quarantined, panel written as CSV."""
    out = fresh_output_dir(spark, "json_sale_panel")
    accepted, _ = ingest(spark, tables_dir, out)
    return build_panel_job(spark, accepted, f"{out}/panel_output")


JSON_DOCUMENT_SCAN_SQL = f"""
WITH documents AS (
  SELECT CASE WHEN json_valid(content) THEN
           CASE json_type(content) WHEN 'OBJECT' THEN [CAST(content AS JSON)]
                                   WHEN 'ARRAY' THEN json_extract(content, '$[*]') END END AS items
  FROM listing_documents
), found AS (
  SELECT CAST(unnest(items) AS VARCHAR) AS payload FROM documents
  WHERE len(list_filter(items, lambda x: json_type(x) <> 'OBJECT')) = 0
), {JSON_SALE_PANEL_SQL.replace("FROM listing_json", "FROM found").strip().removeprefix("WITH ")}
"""


def scan_documents(spark: SparkSession, documents: DataFrame, output_dir: str) -> DataFrame:
    """Monthly sale panel from JSON documents of listings (``doc_id``, ``content``).

    Writes ``rejects`` (the ``doc_id`` of invalid documents), ``lines`` (a
    listing on each line), ``listings`` (all members as columns, nested ones as
    ``parent.child``) and the panel under ``output_dir``.
    """
    found = materialize(document_listings(documents).select("doc_id", "listings"))
    found.where("listings IS NULL").select("doc_id").write.mode("overwrite").parquet(f"{output_dir}/rejects")
    lines = found.select(F.explode("listings").alias("value"))
    flat = read_records(lines, f"{output_dir}/lines")
    if flat.columns:  # without any listing there are no members
        exact = spark.conf.get("spark.sql.caseSensitive")
        spark.conf.set("spark.sql.caseSensitive", "true")  # members may differ in case only
        try:
            flat.write.mode("overwrite").parquet(f"{output_dir}/listings")
        finally:
            spark.conf.set("spark.sql.caseSensitive", exact)
    typed = classify_lines(lines, "value").select(*listing_columns())
    return build_panel_job(spark, typed, f"{output_dir}/panel_output")


def json_document_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sale panel from pretty-printed JSON exports; invalid ones are set aside."""
    documents = read_table(spark, tables_dir, "listing_documents")
    return scan_documents(spark, documents, fresh_output_dir(spark, "json_document_scan"))
