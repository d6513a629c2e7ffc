"""Listings -> monthly panel.

Per-row derivations (numeric coercion, price per m², month date, offer
match) are plain projections.  The panel itself is built from ONE scan and
ONE shuffle: listings are pre-aggregated by ``(bairro, date, offer)`` into
sums and counts (partial aggregation happens map-side, so a neighbourhood
holding a large share of all rows never lands whole in one task).  The
neighbourhood dictionary and every offer's panel are then derived from that
small aggregate, never from raw rows again.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.functions import (
    finite_or_null,
    month_from_parts,
    number_from_text,
    offer_matches,
    safe_ratio,
    strip_lower,
)
from quadra.operators.ids import attach_codes, sorted_codes
from quadra.runtime import materialize

OFFER_COL = "finalidade"
NAME_COL = "bairro"
PRICE_COL = "preco"
AREA_COL = "area_m2"
TARGET_COL = "preco_m2"
# Optional listing measures averaged into the panel, in panel column order.
OPTIONAL_MEASURES = ["quartos", "suites", "banheiros", "vagas"]
# Columns coerced to numbers when present.
NUMERIC_COLS = [PRICE_COL, AREA_COL, *OPTIONAL_MEASURES, "ano", "mes"]
SALE = "Venda"
RENT = "Aluguel"


def coerce_number(df: DataFrame, name: str) -> Column:
    """Numeric value of column ``name``: text follows the number-text rule, numbers lose NaN/inf."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return number_from_text(F.col(name))
    if isinstance(dtype, T.NumericType):
        return finite_or_null(F.col(name))
    return number_from_text(F.col(name).cast("string"))


def require_columns(df: DataFrame, needed: list[str], what: str) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise KeyError(f"{what} needs column(s) {missing}; found {df.columns}")


def check_listing_columns(df: DataFrame, offer_col: str = OFFER_COL) -> None:
    """Fail before any job starts when the listings lack a required column."""
    require_columns(df, [offer_col], "offer filter")
    require_columns(df, [PRICE_COL, AREA_COL], "price per m²")
    if not ({"ano", "mes"} <= set(df.columns) or "date" in df.columns):
        raise KeyError("month date needs 'ano' and 'mes' (or an existing 'date')")
    require_columns(df, [NAME_COL], "neighbourhood codes")


def numeric_coercion(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Coerce price, area, room counts, year and month to doubles (unreadable -> NULL)."""
    keep = keep or []
    cols = [F.col(c) for c in keep]
    cols += [coerce_number(df, c).alias(c) for c in NUMERIC_COLS if c in df.columns]
    return df.select(*cols)


def price_per_m2(df: DataFrame) -> Column:
    """``preco / area_m2`` per listing, NULL for zero area or a non-finite quotient."""
    return safe_ratio(coerce_number(df, PRICE_COL), coerce_number(df, AREA_COL))


def month_date(df: DataFrame, month_end: bool = False) -> Column:
    """Month date of each listing from ``ano``/``mes``; an existing ``date`` passes through."""
    if "ano" in df.columns and "mes" in df.columns:
        return month_from_parts(
            coerce_number(df, "ano"), coerce_number(df, "mes"), month_end=month_end
        )
    return F.col("date")


def offer_filter(df: DataFrame, offer: str = SALE, col: str = OFFER_COL) -> DataFrame:
    """Rows whose offer equals ``offer`` ignoring case and surrounding white space."""
    require_columns(df, [col], "offer filter")
    return df.filter(offer_matches(col, offer))


def offer_tag(col: str, offers: list[str]) -> Column:
    """The first of ``offers`` that the row's offer matches, else NULL."""
    tag = None
    for offer in offers:
        cond = offer_matches(col, offer)
        tag = F.when(cond, F.lit(offer)) if tag is None else tag.when(cond, F.lit(offer))
    return tag


def panel_measures(df: DataFrame) -> list[str]:
    """Measures the panel carries: the target plus the optional ones present."""
    return [TARGET_COL] + [m for m in OPTIONAL_MEASURES if m in df.columns]


def group_listings(
    df: DataFrame,
    offers: list[str],
    month_end: bool = False,
    offer_col: str = OFFER_COL,
) -> tuple[DataFrame, list[str]]:
    """Pre-aggregate listings by ``(bairro, date, offer)``: sums and counts per measure.

    Every row counts towards ``n_rows`` (the dictionary needs all names); rows
    matching none of ``offers`` get offer NULL.  Returns the aggregate and the
    measure names.
    """
    check_listing_columns(df, offer_col)
    measures = panel_measures(df)
    values = {TARGET_COL: price_per_m2(df)}
    for m in measures[1:]:
        values[m] = coerce_number(df, m)
    rows = df.select(
        F.col(NAME_COL).alias(NAME_COL),
        month_date(df, month_end).alias("date"),
        offer_tag(offer_col, offers).alias("offer"),
        *[v.alias(k) for k, v in values.items()],
    )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in measures:
        aggs += [F.sum(m).alias(f"{m}__sum"), F.count(m).alias(f"{m}__n")]
    return rows.groupBy(NAME_COL, "date", "offer").agg(*aggs), measures


def codes_from_groups(groups: DataFrame) -> DataFrame:
    """Neighbourhood dictionary ``(bairro, id, n_rows)`` from the pre-aggregate."""
    names = groups.groupBy(NAME_COL).agg(F.sum("n_rows").alias("n_rows"))
    return sorted_codes(names, NAME_COL, "id").select(NAME_COL, "id", "n_rows")


def panel_from_groups(
    groups: DataFrame, codes: DataFrame, measures: list[str], offer: str | None, names: bool = False
) -> DataFrame:
    """One offer's panel: mean of each measure's non-NULL values per ``(date, id)``, with ``names`` also its name.

    The pre-aggregate has one row per (bairro, date, offer) and bairro maps
    one-to-one onto id, so no second aggregation is needed.
    """
    part = groups.filter(F.col("date").isNotNull())
    if offer is not None:
        part = part.filter(F.col("offer") == offer)
    coded = attach_codes(part, codes, NAME_COL, "id")
    means = [
        F.try_divide(F.col(f"{m}__sum"), F.col(f"{m}__n")).alias(m) for m in measures
    ]
    extra = [F.col("offer")] if offer is None else []
    return coded.select(*extra, "date", "id", *([NAME_COL] if names else []), *means)


def build_panel(
    df: DataFrame, offer: str = SALE, month_end: bool = False, offer_col: str = OFFER_COL, names: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Monthly panel of one offer and the neighbourhood dictionary it was coded with.

    Codes are assigned over all listings, before the offer filter, so panels
    of different offers share them.
    """
    groups, measures = group_listings(df, [offer], month_end, offer_col)
    # The pre-aggregate feeds both the dictionary and the panel: keep it once.
    groups = materialize(groups)
    codes = codes_from_groups(groups)
    panel = panel_from_groups(groups, codes, measures, offer, names)
    return panel, codes


def build_offer_panels(
    df: DataFrame, offers: list[str] | None = None, month_end: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Panels of several offers from one pass, tagged by ``offer``, with shared codes."""
    offers = offers or [SALE, RENT]
    groups, measures = group_listings(df, offers, month_end)
    groups = materialize(groups)
    codes = codes_from_groups(groups)
    panel = panel_from_groups(groups.filter(F.col("offer").isNotNull()), codes, measures, None)
    return panel, codes


# ---------------------------------------------------------------- validity


def _validity_columns(df: DataFrame, offer_col: str = OFFER_COL) -> DataFrame:
    """Parsed values the validity checks need, computed once per row.

    A separate projection keeps the optimizer from re-evaluating the text
    parsing inside every branch of the checks.
    """
    ano = coerce_number(df, "ano") if "ano" in df.columns else F.lit(None).cast("double")
    mes = coerce_number(df, "mes") if "mes" in df.columns else F.lit(None).cast("double")
    return df.select(
        "*",
        F.col(offer_col).alias("_offer_raw"),
        strip_lower(offer_col).alias("_offer"),
        coerce_number(df, PRICE_COL).alias("_price"),
        coerce_number(df, AREA_COL).alias("_area"),
        ano.alias("_ano"),
        mes.alias("_mes"),
        month_date(df).alias("_date"),
    )


def quality_flags() -> dict[str, Column]:
    """Per-row validity checks over ``_validity_columns`` (True = the row fails the check)."""
    price = F.col("_price")
    area = F.col("_area")
    return {
        "offer_null": F.col("_offer_raw").isNull(),
        "offer_unknown": F.col("_offer_raw").isNotNull()
        & ~F.col("_offer").isin(SALE.lower(), RENT.lower()),
        "bairro_null": F.col(NAME_COL).isNull(),
        "price_null": F.col(PRICE_COL).isNull(),
        "price_unreadable": F.col(PRICE_COL).isNotNull() & price.isNull(),
        "area_invalid": area.isNull() | (area <= 0),
        "month_defaulted": F.col("_ano").isNull() | F.col("_mes").isNull(),
        "month_invalid": F.col("_date").isNull(),
    }


QUALITY_CHECKS = [
    "offer_null",
    "offer_unknown",
    "bairro_null",
    "price_null",
    "price_unreadable",
    "area_invalid",
    "month_defaulted",
    "month_invalid",
    "exact_repeat",
]


def quality_report(df: DataFrame) -> DataFrame:
    """``(check, n_rows)``: how many listings fail each validity check.

    The row checks are counted in one aggregate over a single scan.
    ``exact_repeat`` (rows minus distinct rows over all columns, nested ones
    included) needs a grouping on the whole row: its partial aggregation
    collapses repeats before the shuffle, then a one-row total is joined on.
    """
    flags = quality_flags()
    sums = _validity_columns(df).agg(
        *[F.count_if(c).alias(k) for k, c in flags.items()]
    )
    repeats = (
        df.groupBy(*[F.col(c) for c in df.columns])
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("exact_repeat"))
    )
    wide = sums.crossJoin(repeats)
    stack = ", ".join(f"'{k}', `{k}`" for k in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, n_rows)")


def quarantine_reason() -> Column:
    """First reason a row of ``_validity_columns`` cannot give a dated price per m², else NULL."""
    price, area = F.col("_price"), F.col("_area")
    return (
        F.when(F.col("_date").isNull(), F.lit("month_invalid"))
        .when(price.isNull(), F.lit("price_invalid"))
        .when(area.isNull() | (area == 0), F.lit("area_invalid"))
        .when(safe_ratio(price, area).isNull(), F.lit("ratio_invalid"))
    )


def quarantine(df: DataFrame, keep: list[str]) -> DataFrame:
    """Listings failing a validity check, with the first failing reason."""
    return (
        _validity_columns(df)
        .select(*keep, quarantine_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def offer_mix(df: DataFrame) -> DataFrame:
    """Rows and shares of sale, rent and other offers per ``portal`` and month of ``scraped_at``."""
    sale = F.coalesce(offer_matches("finalidade", SALE), F.lit(False))
    rent = F.coalesce(offer_matches("finalidade", RENT), F.lit(False))
    classes = {"share_sale": sale, "share_rent": rent, "share_unmatched": ~(sale | rent)}
    return df.groupBy("portal", F.date_format("scraped_at", "yyyy-MM").alias("mes")).agg(
        F.count("*").alias("n_rows"), *[F.avg(c.cast("int")).alias(name) for name, c in classes.items()]
    )


def main_names(codes: DataFrame) -> DataFrame:
    """Adds the main spelling of each name's place (``main_bairro``, ``main_id``) to a dictionary.

    Names are one place if they differ only in case, surrounding white space
    or accent encoding.  The spelling with the most rows is the main one, on a
    tie the first by code point.  The NULL name is left out.
    """

    @F.arrow_udf("string")
    def composed(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFC")

    places = materialize(codes.where(F.col(NAME_COL).isNotNull()).withColumn("place", composed(strip_lower(NAME_COL))))
    best = F.min(F.struct((-F.col("n_rows")).alias("turn"), F.col(NAME_COL).alias("name"), F.col("id")))
    main = places.groupBy("place").agg(best.alias("main"))
    return places.join(main, "place").select(
        NAME_COL, "id", "n_rows", F.col("main.name").alias("main_bairro"), F.col("main.id").alias("main_id")
    )
