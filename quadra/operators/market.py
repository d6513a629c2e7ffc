"""Market measures over listings and forecasts: rent yields, a like-for-like price index, forecast ranges."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import listings as L
from quadra.runtime import materialize

#: Bins of forecast errors: a step of the logarithm is a thousandth, and errors below the least share a bin.
BINS_PER_E, LEAST_ERROR, LAST_BIN = 1000, 1e-300, (1 << 63) - 1


def rental_yield(panels: DataFrame, codes: DataFrame) -> DataFrame:
    """Yearly rent as a percentage of the sale price, for months and neighbourhoods that have both.

    ``panels`` holds the sale and rent rows of ``build_offer_panels``, ``codes`` its dictionary.
    """
    price = {offer: F.max(F.when(F.col("offer") == offer, F.col(L.TARGET_COL))) for offer in (L.SALE, L.RENT)}
    both = panels.groupBy("date", "id").agg(price[L.SALE].alias("sale_m2"), price[L.RENT].alias("rent_m2"))
    named = both.where("sale_m2 > 0 AND rent_m2 > 0").join(codes.where("id >= 0").select("id", L.NAME_COL), "id", "left")
    return named.select(
        "date", "id", L.NAME_COL, "sale_m2", "rent_m2", (100 * 12 * F.col("rent_m2") / F.col("sale_m2")).alias("yield_pct")
    )


def _given(name: str) -> Column:
    value = F.col(name).cast("double")
    return value.isNotNull() & ~F.isnan(value)


def advert_moves(listings: DataFrame) -> DataFrame:
    """Price moves of adverts between successive months with a price, summed up by pair of months.

    Columns: earlier, later, n, moved (sum of differences of the mean log price).
    """
    sales = L.offer_filter(listings, L.SALE).where(_given("ano") & _given("mes"))
    prices = sales.select("listing_id", L.month_date(sales).alias("date"), L.coerce_number(sales, L.PRICE_COL).alias("price"))
    levels = prices.where("date IS NOT NULL AND price > 0").groupBy("listing_id", "date").agg(F.avg(F.ln("price")).alias("level"))
    own = Window.partitionBy("listing_id").orderBy("date")
    moves = levels.select(
        F.lag("date").over(own).alias("earlier"), F.col("date").alias("later"), (F.col("level") - F.lag("level").over(own)).alias("move")
    )
    return moves.where("earlier IS NOT NULL").groupBy("earlier", "later").agg(F.count("*").alias("n"), F.sum("move").alias("moved"))


def price_index(moves: DataFrame) -> DataFrame:
    """Index per month that fits all moves best by least squares; 100 in the first month of each linked group.

    The moves come summed up by pair of months, so one task can solve for all
    months: their number is bounded by the calendar and not by the listings.
    """

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        months, place = np.unique(pd.concat([pairs["earlier"], pairs["later"]]), return_inverse=True)
        a, b = place[: len(pairs)], place[len(pairs) :]
        n, moved = pairs["n"].to_numpy(), pairs["moved"].to_numpy()
        base, before = np.arange(len(months)), None
        while before is None or (base != before).any():
            before = base.copy()
            np.minimum.at(base, a, base[b])
            np.minimum.at(base, b, base[a])
        normal, right = np.zeros((len(months), len(months))), np.zeros(len(months))
        for i, j in ((a, b), (b, a)):
            np.add.at(normal, (i, i), n)
            np.add.at(normal, (i, j), -n)
        times = np.diag(normal).astype(np.int64)
        np.add.at(right, b, moved)
        np.add.at(right, a, -moved)
        first = np.unique(base)
        normal[first, first] += 1  # holds the first month of each group at zero
        level = np.linalg.solve(normal, right)
        return pd.DataFrame(
            {"date": months, "base_date": months[base], "n_pairs": times, "price_index": 100 * np.exp(level - level[base])}
        )

    return moves.groupBy().applyInPandas(solve, "date date, base_date date, n_pairs long, price_index double")


def _error_margins(errors: DataFrame) -> DataFrame:
    """For each ``month``, the error that nine in ten of all earlier months' errors do not exceed.

    The k-th smallest of n errors with k = 9/10 (n + 1), rounded up; null where
    k exceeds n.  Counts by month and bin of errors find the bin that holds it;
    then only the errors in that bin are put in order.
    """
    log = F.ln(F.greatest("error", F.lit(LEAST_ERROR)))
    bin_ = F.when(F.isnan("error"), LAST_BIN).otherwise(F.floor(BINS_PER_E * log))
    errors = materialize(errors.withColumn("bin", F.when(F.col("error").isNotNull(), bin_)))
    counts = materialize(errors.groupBy("month", "bin").agg(F.count("error").alias("n")))
    months, bins = counts.select("month").distinct(), counts.select("bin").distinct().where("bin IS NOT NULL")
    earlier = Window.partitionBy("bin").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    grid = bins.join(F.broadcast(months)).join(counts, ["month", "bin"], "left")  # calendar months by bins
    grid = grid.select("month", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    lower = Window.partitionBy("month").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumns({
        "below": F.coalesce(F.sum("n").over(lower), F.lit(0)),
        "k": F.expr("(9 * (sum(n) OVER (PARTITION BY month) + 1) + 9) DIV 10"),
    })
    held = materialize(grid.where("below < k AND k <= below + n").select("month", "bin", (F.col("k") - F.col("below")).alias("k")))
    own = errors.alias("e").join(F.broadcast(held.alias("h")), F.expr("e.bin = h.bin AND e.month < h.month"))
    values = own.groupBy("h.month", "h.k", "e.error").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("month").orderBy("error"))
    return values.withColumn("upto", upto).where("upto >= k").groupBy("month").agg(F.min("error").alias("margin"))


def forecast_intervals(forecasts: DataFrame) -> DataFrame:
    """Blended forecasts with a range that should hold the truth nine times in ten.

    Errors count relative to the forecast.  A month's margin comes from the
    errors of earlier months only, so it is known before the month's truths are.
    """
    rows = E.blend(forecasts, E.blend_weights(forecasts)).withColumn("month", F.trunc("date", "month"))
    ens = F.abs(E.ENS)
    rows = rows.withColumn("error", F.try_divide(F.abs(F.col(E.Y) - F.col(E.ENS)), ens))
    margins = materialize(_error_margins(rows.select("month", "error")))
    ranged = rows.join(F.broadcast(margins), "month", "left")
    return ranged.select(
        "id", "date", F.col(E.Y).cast("double").alias(E.Y), E.ENS, "margin",
        (F.col(E.ENS) - F.col("margin") * ens).alias("lower"),
        (F.col(E.ENS) + F.col("margin") * ens).alias("upper"),
        (F.col("error") <= F.col("margin")).alias("covered"),
    )
