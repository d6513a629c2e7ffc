"""Draws the documents of a corpus whose words are spread like those of a target.

Runs of words are hashed to buckets.  A bucket gains where the target uses it
more than the corpus does, and a document's weight is the sum of its gains.
Noise from its id turns the highest weights into a weighted draw.

Hashes are computed for whole blocks of text: each distinct run counts once, runs
of equal length form a byte matrix, and all their CRCs advance column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_batches
from quadra.llm.tokens import slices
from quadra.operators.ids import sorted_positions
from quadra.runtime import materialize

#: Letters, digits and bytes beyond ASCII make words, with A-Z in lower case; the rest separates them.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
#: Longer runs are too few to a length for a matrix and are hashed one by one.
LONGEST_COLUMN = 64

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


def crc32_of_all(values: pa.BinaryArray) -> np.ndarray:
    """CRC-32 of each value."""
    start = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    lengths = np.diff(start)
    out = np.zeros(len(values), dtype=np.uint32)
    order = np.argsort(lengths, kind="stable")
    for length, rows in zip(*_runs(lengths[order], order), strict=True):
        if length > LONGEST_COLUMN:
            out[rows] = [zlib.crc32(data[start[i] : start[i + 1]]) for i in rows]
            continue
        matrix = data[start[rows] + np.arange(length)[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & 0xFF] ^ crc >> 8
        out[rows] = ~crc
    return out


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The values of each key, for sorted keys."""
    own, first = np.unique(keys, return_index=True)
    return own, np.split(values, first[1:]) if len(own) else []


def hashed_features(texts: list[bytes | None], longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the text and bucket of each run of 1 to ``longest_run`` words."""
    split = [t.translate(WORD_BYTES).split() if t else [] for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = pa.array(chain.from_iterable(split), pa.binary())
    text = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words of the text from this one on
    found_text, found_bucket = [], []
    for n in range(1, longest_run + 1):
        first = np.flatnonzero(left >= n)
        runs = words if n == 1 else pc.binary_join_element_wise(*(words.take(pa.array(first + i)) for i in range(n)), b" ")
        distinct = runs.dictionary_encode()
        bucket = crc32_of_all(distinct.dictionary) % np.uint32(buckets)
        found_text.append(text[first])
        found_bucket.append(bucket[distinct.indices.to_numpy()])
    return counts, np.concatenate(found_text), np.concatenate(found_bucket)


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many runs of words fall into each bucket, over all rows of ``text`` (binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for block in (b for batch in batches for b in slices(batch, "text")):
            _, _, bucket = hashed_features(block["text"].to_pylist(), longest_run, buckets)
            total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in map_batches(texts, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log odds of each bucket in the target against the corpus, smoothed by one run a bucket."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    odds = ((t + 1) * s_all / ((s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in odds], dtype=np.int64)


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    longest_run: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Weight of every document and its place in the draw: doc_id, n_words, n_features, weight, score, rank.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    are drawn: those with the highest ``score``, on a tie those with the smaller
    id.  ``rank`` is 1 for the first and null for documents that are not drawn.

    Null and empty texts have no features, weigh 0 and are not drawn.  Equal
    texts weigh the same.  Repeated ids count each on their own; null ids come
    last on a tie and share their noise.  With an empty target only the corpus
    counts; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    wanted = target.select(F.col(target_col).cast("string").cast("binary").alias("text"))
    corpus = bucket_counts(texts.select("text"), longest_run, buckets)
    gains = bucket_gains(corpus, bucket_counts(wanted, longest_run, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in slices(batch, "text")):
            words, text, bucket = hashed_features(block["text"].to_pylist(), longest_run, buckets)
            weight = np.bincount(text, gains[bucket], minlength=len(words)).astype(np.int64)  # exact below 2**53
            columns = [words, np.bincount(text, minlength=len(words)), weight]
            names = ["doc_id", "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([block["doc_id"], *map(pa.array, columns)], names)

    weighed = map_batches(texts, weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise))
    drawn = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    order = [F.col("n_words") < least_words, F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight"), F.col("n_words")]
    placed = sorted_positions(scored, order, "position")
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
