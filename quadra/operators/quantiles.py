"""Exact, linearly interpolated quantiles without an unbounded buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a global quantile is one group: on a large training
set that buffer lands in a single task.  Here each wanted value is closed in:

1. one pass sketches approximate quantiles a little below and above the wanted rank,
   with one sketch for all ranks of a column, since a single task merges the sketches;
2. one pass counts the values below, at and between these two, exactly;
3. one pass collects the values in between.

Where more than ``most_collected`` values lie between, the first two steps are
repeated among them; each repeat leaves a small fraction (``4 / accuracy``).
The result equals the sorted-array definition
``x[k] + (h - k) * (x[k+1] - x[k])`` with ``h = (n - 1) * q``, ``k = floor(h)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Wanted:
    """The value of one rank: among ``n`` values strictly between two bounds, after ``skip`` of them."""

    name: str
    column: Column
    skip: int
    n: int
    low: float = -math.inf
    high: float = math.inf
    found: float | None = None

    def span(self) -> tuple[str, float, float]:
        """What ``inside`` depends on: ranks with equal spans can share their passes' work."""
        return self.name, self.low, self.high

    def inside(self) -> Column:
        """The column's value where it lies between the bounds, else NULL (infinities are bounds of their own)."""
        above = F.lit(True) if self.low == -math.inf else self.column > self.low
        below = F.lit(True) if self.high == math.inf else self.column < self.high
        return F.when(above & below, self.column)

    def narrow(self, low: float, high: float, below: int, at_low: int, between: int, at_high: int) -> None:
        """Takes over the part that holds the rank, from counts of what the new bounds cut."""
        steps = [
            (below, self.low, low, None),
            (at_low, low, low, low),
            (between, low, high, None),
            (at_high, high, high, high),
            (self.n - below - at_low - between - at_high, high, self.high, None),
        ]
        for count, first, last, value in steps:
            if self.skip < count:
                self.low, self.high, self.n, self.found = first, last, count, value
                return
            self.skip -= count


def _sketch_and_count(df: DataFrame, wanted: list[_Wanted], accuracy: int) -> None:
    """Closes in on each wanted value: one pass for approximate neighbours, one for exact counts."""
    margin = 2 / accuracy
    ends = []
    sketches: dict[tuple, tuple[Column, list[float]]] = {}
    for w in wanted:
        rank = (w.skip + 0.5) / w.n
        ends.append((max(0.0, rank - margin), min(1.0, rank + margin)))
        sketches.setdefault(w.span(), (w.inside(), []))[1].extend(ends[-1])
    row = df.agg(*[F.percentile_approx(v, points, accuracy) for v, points in sketches.values()]).first()
    found = {span: dict(zip(points, values)) for (span, (_, points)), values in zip(sketches.items(), row)}
    cuts = [(*w.span(), *(found[w.span()][end] for end in pair)) for w, pair in zip(wanted, ends)]
    counts = {}
    for w, cut in zip(wanted, cuts):
        v, (low, high) = w.inside(), cut[-2:]
        counts[cut] = [F.count_if(v < low), F.count_if(v == low), F.count_if((v > low) & (v < high)), F.count_if((v == high) & (v > low))]
    exact = df.agg(*[c.alias(f"n{i}") for i, c in enumerate(c for four in counts.values() for c in four)]).first()
    sizes = {cut: exact[4 * i : 4 * i + 4] for i, cut in enumerate(counts)}
    for w, cut in zip(wanted, cuts):
        w.narrow(*cut[-2:], *sizes[cut])


def _collect(df: DataFrame, wanted: list[_Wanted]) -> None:
    """Fetches what lies between the bounds of each wanted value; the caller has bounded its size."""
    spans = {w.span(): w.inside() for w in wanted}
    parts = F.array(*[F.struct(F.lit(i).alias("i"), v.alias("v")) for i, v in enumerate(spans.values())])
    inside = df.select(F.explode(parts).alias("p")).select("p.*").where("v IS NOT NULL")
    values: dict[int, list[tuple[float, int]]] = {}
    for r in inside.groupBy("i", "v").count().collect():
        values.setdefault(r["i"], []).append((r["v"], r["count"]))
    ordered = {span: sorted(values[i]) for i, span in enumerate(spans)}
    for w in wanted:
        for value, count in ordered[w.span()]:
            if w.skip < count:
                w.found = value
                break
            w.skip -= count


def exact_quantiles(
    df: DataFrame,
    cols: dict[str, Column] | list[str],
    qs: list[float],
    accuracy: int = 10_000,
    most_collected: int = 20_000,
) -> dict[str, list[float | None]]:
    """Exact quantiles ``qs`` of each column (NULLs skipped); NULL for an empty column."""
    if isinstance(cols, list):
        cols = {c: F.col(c) for c in cols}
    cols = {name: c.cast("double") for name, c in cols.items()}
    sizes = dict(zip(cols, df.agg(*[F.count(c) for c in cols.values()]).first()))
    wanted: dict[tuple[str, int], _Wanted] = {}
    for name, n in sizes.items():
        for q in qs if n else []:
            k = math.floor((n - 1) * q)
            for rank in (k, min(k + 1, n - 1)):
                wanted.setdefault((name, rank), _Wanted(name, cols[name], rank, n))
    large = list(wanted.values())
    while large:
        _sketch_and_count(df, large, accuracy)
        large = [w for w in large if w.found is None and w.n > most_collected]
    if rest := [w for w in wanted.values() if w.found is None]:
        _collect(df, rest)

    def quantile(name: str, q: float) -> float | None:
        n = sizes[name]
        if not n:
            return None
        h = (n - 1) * q
        k = math.floor(h)
        low, high = (wanted[name, rank].found for rank in (k, min(k + 1, n - 1)))
        return low + (h - k) * (high - low)

    return {name: [quantile(name, q) for q in qs] for name in cols}
