"""Clusters vectors around centroids in exact integer arithmetic (Lloyd's rounds).

The nearest centroid comes from a threshold algorithm: for each dimension the
centroids lie in a list sorted by their value there.  From a vector's own value
the walk goes outward in all lists at once, and every centroid met is compared
in full.  One that no list has reached is at least as far in every dimension as
the walk's frontier, so the walk ends once the frontier lies beyond the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_batches
from quadra.runtime import materialize

#: Vectors compared at once.
BLOCK_ROWS = 4096
_LONGEST = (1 << 63) - 1


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; on a tie the smaller number."""
    k, dims = centroids.shape
    ranked = np.argsort(centroids, axis=0).T
    inner = np.take_along_axis(centroids.T, ranked, axis=1)
    far = np.full((dims, 1), 1 << 40)  # ends of the lists, never nearer than a centroid
    values = np.concatenate([-far, inner, far], axis=1)
    numbers = np.pad(ranked, ((0, 0), (1, 1)))
    above = np.stack([np.searchsorted(c, x) for c, x in zip(inner, vectors.T, strict=True)], axis=1) + 1
    below = above - 1
    every = np.arange(dims)
    best = np.full(len(vectors), _LONGEST)
    cluster = np.zeros(len(vectors), dtype=np.int64)
    seen = np.zeros((len(vectors), k), dtype=bool)
    walking = np.arange(len(vectors))
    while len(walking):
        own, low, high = vectors[walking], below[walking], above[walking]
        down, up = own - values[every, low], values[every, high] - own
        rises = up < down
        met = np.zeros((len(walking), k), dtype=bool)
        np.put_along_axis(met, numbers[every, np.where(rises, high, low)], True, axis=1)
        met &= ~seen[walking]
        seen[walking] |= met
        row, number = np.nonzero(met)
        distances = np.full(met.shape, _LONGEST)
        distances[row, number] = ((own[row] - centroids[number]) ** 2).sum(axis=1)
        found = distances.argmin(axis=1)
        least = distances[np.arange(len(walking)), found]
        better = (least < best[walking]) | (least == best[walking]) & (found < cluster[walking])
        best[walking[better]], cluster[walking[better]] = least[better], found[better]
        below[walking], above[walking] = low - ~rises, high + rises
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        walking = walking[(frontier <= best[walking]) & ~seen[walking].all(axis=1)]
    return cluster, best


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and components, some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block["vec_id"], block["components"].flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def integer_vectors(vectors: DataFrame, dims: int, scale: int, *, id_col: str, vector_col: str) -> DataFrame:
    """Vectors of ``dims`` finite components ``x``, each as the integer ``floor(scale * x)``; no others.

    Components so large that a squared distance could leave 64 bits leave their vector out as well.
    """
    most = math.isqrt(_LONGEST // dims) // 2

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["vector"]), dims))
            x = batch["vector"].flatten()
            whole = np.floor(x.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims) * scale)
            fits = (np.abs(whole) <= most).all(axis=1)  # nulls have become NaN
            flat = pa.array(whole[fits].astype(np.int32).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(fits.sum() + 1, dtype=np.int32) * dims), flat)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(fits)), lists], ["vec_id", "components"])

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return map_batches(rows, scaled, "vec_id long, components array<int>")


def cluster_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    k: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Cluster of each vector: vec_id, cluster, distance, centroid, cluster_inertia, inertia.

    Components are scaled and cut to integers, so sums, means (rounded down) and
    squared distances are exact and do not depend on the order of rows.  The
    first centroids are the ``k`` vectors whose ids have the smallest SHA-256
    with ``seed``; each round assigns all vectors and moves the centroids, and
    an empty cluster keeps its own.  The inertias sum distances over a cluster
    and over all rows (null if that leaves 64 bits).

    Null vectors and those of another length or with null, infinite or NaN
    components give no row; see ``integer_vectors`` for huge ones.  Repeated
    rows and ids count each on their own, a null id is read as an empty text,
    and with fewer than ``k`` vectors there are fewer clusters.  An empty table
    gives no rows; other columns are ignored.
    """
    rows = materialize(integer_vectors(vectors, dims, scale, id_col=id_col, vector_col=vector_col))
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(turn, "components").limit(k).collect()
    centroids = np.array([r.components for r in first], dtype=np.int64).reshape(-1, dims)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, block in _blocks(batches, dims):
            cluster, _ = nearest(block, centroids)
            np.add.at(total, cluster, block)
            count += np.bincount(cluster, minlength=len(centroids))
        number, place = np.nonzero(np.repeat(count[:, None] > 0, dims, axis=1))
        columns = [number, place, total[number, place], count[number]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "n"])

    for _ in range(rounds):
        parts = map_batches(rows, sums, "cluster long, place long, total long, n long")
        moved = centroids.copy()
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            moved[r.cluster, r.place] = r.total // r.n
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, dims):
            cluster, distance = nearest(block, centroids)
            columns = [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = materialize(map_batches(rows, assign, "vec_id long, cluster int, distance long"))
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    everything = assigned.agg(F.try_sum("distance").alias("inertia"))
    places = [(i, c) for i, c in enumerate(centroids.tolist())]
    clusters = rows.sparkSession.createDataFrame(places, "cluster int, centroid array<long>")
    clusters = clusters.join(F.broadcast(inertia), "cluster").crossJoin(F.broadcast(everything))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"
    )
