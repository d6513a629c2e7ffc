"""The sale panel maintained over a stream of listings.

Each batch of listings leaves its sums and counts per ``(bairro, date,
offer)``, the pre-aggregate of the batch panel.  Neighbourhood codes depend on
every name seen so far, so they are assigned when the panel is read.  A
listing captured months after the month it describes still counts there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import listings as L
from quadra.runtime import materialize
from quadra.streaming.common import read_sums, run_sums_stream


def update_panel_state(
    listings_stream: DataFrame,
    sums_dir: str,
    checkpoint_dir: str,
    offer: str = L.SALE,
    until_caught_up: bool = True,
):
    """Fold newly arrived listings into the stored panel state."""

    def summarise(listings: DataFrame) -> DataFrame:
        return L.group_listings(listings, [offer])[0]

    return run_sums_stream(listings_stream, summarise, sums_dir, checkpoint_dir, until_caught_up)


def read_panel(spark: SparkSession, sums_dir: str, offer: str = L.SALE) -> DataFrame:
    """The current panel from the stored state, coded over all names seen so far."""
    groups = materialize(read_sums(spark, sums_dir, [L.NAME_COL, "date", "offer"]))
    measures = [c[: -len("__sum")] for c in groups.columns if c.endswith("__sum")]
    codes = L.codes_from_groups(groups)
    return L.panel_from_groups(groups, codes, measures, offer)
