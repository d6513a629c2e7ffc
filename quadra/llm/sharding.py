"""A uniform random shuffle of a corpus into shards of exact sizes.

How many rows each part of the input sends to each bucket of the output is one
draw of a communication matrix with fixed row and column sums, so the sizes are
exact before any row moves.  Each part then deals its rows to buckets in random
order, the rows are exchanged, and each bucket is permuted again.  A shard is a
run of buckets: no task holds a whole shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_groups
from quadra.runtime import materialize

#: Rows for which a part or a bucket is made, and the most of either.
GROUP_ROWS, MOST_GROUPS = 50_000, 4096
KEY = ["id", "size", "text_crc32"]


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among ``draws`` without replacement, by inversion from the mode outwards; for any size."""
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    log = math.lgamma
    chance = math.exp(
        log(good + 1) - log(mode + 1) - log(good - mode + 1)
        + log(bad + 1) - log(draws - mode + 1) - log(bad - draws + mode + 1)
        - log(good + bad + 1) + log(draws + 1) + log(good + bad - draws + 1)
    )
    left, up, down = rng.random() - chance, mode, mode
    up_chance = down_chance = chance
    while left > 0 and (up < high or down > low):
        if up < high:
            up_chance *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= up_chance
            if left <= 0:
                return up
        if down > low:
            down_chance *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= down_chance
            if left <= 0:
                return down
        if up_chance + down_chance < 1e-300:
            break
    return mode


def communication_matrix(rng: np.random.Generator, parts: list[int], buckets: list[int]) -> np.ndarray:
    """Rows from each part to each bucket, as often as a uniform shuffle would send them."""
    matrix = np.zeros((len(parts), len(buckets)), dtype=np.int32)
    room = list(buckets)
    for p, rows in enumerate(parts):
        rest = sum(room)
        for b, free in enumerate(room):
            rest -= free
            sent = draw_hypergeometric(rng, free, rest, rows) if rows else 0
            matrix[p, b] = sent
            rows -= sent
            room[b] -= sent
    return matrix


def _permuted(table: pa.Table, seed: tuple[int, int]) -> tuple[pa.Table, np.ndarray]:
    """The rows in one order, whatever order they came in, and a random permutation of them."""
    table = table.sort_by([(k, "ascending") for k in KEY])
    return table, np.random.default_rng(seed).permutation(table.num_rows)


def shuffle_into_shards(
    docs: DataFrame, shards: int = 16, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> DataFrame:
    """Shard and slot of each row: id, size (bytes of the text plus 1), text_crc32, shard, slot.

    Row counts of shards differ by one at most, and slots count from 0 without
    gaps.  Only ids, sizes and checksums move.  Null ids and texts are ordinary
    values, repeated rows get slots of their own, and an empty table gives no
    rows.  The result depends on the rows and the seed, not on how they are
    stored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = materialize(rows)
    n = rows.count()
    n_parts = min(MOST_GROUPS, max(1, -(-n // GROUP_ROWS)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*KEY), F.lit(n_parts)).cast("int"))
    counts = dict(rows.groupBy("part").count().collect())  # at most MOST_GROUPS rows
    in_shard = max(1, -(-n_parts // shards))
    buckets = [(n + s) // shards for s in range(shards)]
    buckets = [(size + b) // in_shard for size in buckets for b in range(in_shard)]
    matrix = communication_matrix(np.random.default_rng(seed), [counts.get(p, 0) for p in range(n_parts)], buckets)
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def deal(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        table, order = _permuted(table, (seed, part))
        bucket = np.repeat(np.arange(len(buckets), dtype=np.int32), shared.value[part])[order]
        return table.select(KEY).append_column("bucket", pa.array(bucket))

    def place(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        table, order = _permuted(table, (seed, len(buckets) + bucket))
        shard = bucket // in_shard
        slots = pa.array(order + sum(buckets[shard * in_shard : bucket]), pa.int64())
        return table.select(KEY).append_column("shard", pa.array([shard] * len(slots), pa.int32())).append_column("slot", slots)

    kinds = "id long, size long, text_crc32 long"
    dealt = map_groups(rows, ["part"], deal, f"{kinds}, bucket int")
    return map_groups(dealt, ["bucket"], place, f"{kinds}, shard int, slot long")


def write_shards(
    docs: DataFrame, folder: str, shards: int = 16, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> DataFrame:
    """Writes id, text and slot of every row to a folder for each shard (``shard=0`` and so on); reads them back.

    Training reads a shard in the order of its slots.
    """
    spark = docs.sparkSession
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.lit(1)))
    placed = shuffle_into_shards(docs, shards, id_col=id_col, text_col=text_col, seed=seed)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumns({"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text)})
    left, right = texts.withColumn("copy", copy).alias("l"), materialize(placed).withColumn("copy", copy).alias("r")
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in [*KEY, "copy"]]
    joined = left.join(right, same).select("l.id", "l.text", "r.shard", "r.slot")
    joined.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    schema = "id long, text string, slot long, shard int"
    return spark.read.schema(schema).parquet(folder)
