"""Near-duplicate vectors by tiles of 8-bit products.

Within a label, vectors are cut into tiles, and every two tiles meet in one
task.  There the vectors are compared as 8-bit integers; each vector's own
rounding error bounds how far that product can be off, and only pairs that
could reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.components import components
from quadra.llm.python_tasks import map_groups
from quadra.runtime import materialize

TILE_ROWS = 2048
#: Above so many components, sums of 8-bit products need double precision to be exact.
EXACT_FLOAT = (1 << 24) // 127**2


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the size of a step, and the length of what rounding lost."""
    step = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / step[:, None])
    return small.astype(np.int8), step, np.linalg.norm(vectors - small * step[:, None], axis=1)


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``, in double precision."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
    long_a, long_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    small_a, step_a, lost_a = quantised(a / long_a[:, None])
    small_b, step_b, lost_b = quantised(b / long_b[:, None])
    kind = np.float32 if a.shape[1] <= EXACT_FLOAT else np.float64
    product = (small_a.astype(kind) @ small_b.astype(kind).T).astype(np.float64) * step_a[:, None] * step_b
    # x.y = (x - e).(y - f) + e.y + (x - e).f, with unit x and y and rounding errors e and f
    bound = lost_a[:, None] + (1 + lost_a[:, None]) * lost_b + 1e-9
    rows, columns = np.nonzero(product >= threshold - bound)
    near = np.zeros(product.shape, dtype=bool)
    for i in range(0, len(rows), 50_000):
        r, c = rows[i : i + 50_000], columns[i : i + 50_000]
        near[r, c] = np.einsum("ij,ij->i", a[r], b[c]) / (long_a[r] * long_b[c]) >= threshold
    return near


def vector_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Links and component of each vector: vec_id, n_links, component_id.

    Two vectors link if their labels are equal and their cosine is at least
    ``threshold``.  Vectors that are null, zero or of another length, or have
    null or non-finite components, and those without a label, link with
    nothing.  Equal vectors are compared once.  Rows that repeat an id count as
    vectors of their own.  An empty table gives no rows.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("label", "vector")
    distinct = materialize(distinct.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    sizes = distinct.groupBy("label", F.size("vector").alias("size"))
    sizes = materialize(sizes.agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles")))
    tiled = (
        distinct.withColumn("size", F.size("vector"))
        .join(sizes, ["label", "size"])
        .withColumn("tile", F.pmod(F.xxhash64("first"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .select("label", "size", "low", "high", "tile", "first", "copies", "vector")
    )

    def compare(table: pa.Table) -> pa.Table:
        tile, first, copies = (table[c].to_numpy() for c in ("tile", "first", "copies"))
        flat = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        a, b = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        group, links = np.arange(len(tile)), np.zeros(len(tile), dtype=np.int64)
        order = np.argsort(first, kind="stable")
        group[order] = np.arange(len(tile))  # ranks of ids: the least of a group is its smallest id
        if len(a) and len(b):
            near = near_pairs(flat[a], flat[b], threshold)
            if low == high:
                np.fill_diagonal(near, False)
                links[a] = near @ copies[a]
            else:
                links[a] += near @ copies[b]
                links[b] += near.T @ copies[a]
            rows, columns = np.nonzero(near)
            before = None
            while before is None or (before != group).any():
                before = group.copy()
                np.minimum.at(group, a[rows], before[b[columns]])
                np.minimum.at(group, b[columns], group[a[rows]])
        linked = links > 0
        columns = [first[linked], links[linked], first[order][group[linked]]]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["first", "links", "least"])

    found = materialize(
        map_groups(tiled, ["label", "size", "low", "high"], compare, "first long, links long, least long")
    )
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("first").alias("a"), F.col("least").alias("b")))
    known = distinct.join(links, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    known = materialize(
        known.select(
            F.col("label").alias("l"),
            F.col("vector").alias("v"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    joined = rows.join(known, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
