"""Similarity digests of texts from their least probable byte windows.

Every 64-byte window of a text has an entropy; how often that entropy occurs in
the whole corpus ranks the windows.  The rarest window of each neighbourhood is
a feature.  Features go into a chain of Bloom filters, a new one after every
160, and two texts are as alike as the bits of their filters overlap beyond
chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from quadra.llm.python_tasks import map_batches, send_package
from quadra.llm.tokens import slices

WINDOW = 64
LEVELS = 1024
#: A feature is the rarest window for at least so many of the 64 neighbourhoods that it is in.
POPULAR = 16
FILTER_BYTES, FILTER_FEATURES, HASHES = 256, 160, 5
NO_RANK = LEVELS

_N = np.arange(WINDOW + 1)
#: n * log2(n) in whole numbers, so that running sums are exact.
_NLOGN = np.round(_N * np.log2(np.maximum(_N, 1)) * (1 << 16)).astype(np.int64)
_STEP = np.diff(_NLOGN)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the window at each byte, from 0 (one value) to 1023 (64 values)."""
    n = len(data) - WINDOW + 1
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for gap in range(1, WINDOW):  # equal bytes among the 63 before and the 63 after each byte
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        before[gap:] += same
        after[:-gap] += same
    first = _NLOGN[np.bincount(data[:WINDOW])].sum()
    # The next window loses a byte with ``after`` equals in it, and gains one with ``before``.
    change = _STEP[before[WINDOW:]] - _STEP[after[: n - 1]]
    total = first + np.concatenate([[0], np.cumsum(change)])
    return ((_NLOGN[-1] - total) * (LEVELS - 1) // _NLOGN[-1]).astype(np.int32)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with gaps between them, where each begins, and which windows lie in one text."""
    lengths = np.array([len(t) for t in texts])
    gap = bytes(WINDOW)
    data = np.frombuffer(gap + b"".join(t + gap for t in texts) + gap, dtype=np.uint8)
    starts = np.cumsum(lengths + WINDOW) - lengths
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    long = lengths >= WINDOW
    np.add.at(edges, starts[long], 1)
    np.add.at(edges, (starts + lengths - WINDOW + 1)[long], -1)
    return data, starts, np.cumsum(edges, dtype=np.int8)[: len(data) - WINDOW + 1].astype(bool)


def _features(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Distinct hashes of each text's features, in order.  A text under 64 bytes is one feature."""
    data, starts, whole = _joined(texts)
    rank = np.where(whole, ranks[entropy_levels(data)], NO_RANK).astype(np.int64)
    least = rank << 40 | np.arange(len(rank))
    for span in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-span], least[span:])
    popular = np.bincount(least & ((1 << 40) - 1), minlength=len(rank))
    popular[~whole] = 0
    places = np.flatnonzero(popular >= POPULAR)
    hashes = np.zeros(len(places), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(0, WINDOW, 8):
            word = sum(data[places + k + i].astype(np.uint64) << np.uint64(8 * i) for i in range(8))
            hashes = _mixed(hashes ^ word)
    cuts = np.searchsorted(places, [*starts, len(data)])
    out = []
    for text, start, a, b in zip(texts, starts, cuts[:-1], cuts[1:], strict=True):
        own = hashes[a:b]
        if text and not len(own):  # short, or without a window that stands out
            best = popular[start : start + max(1, len(text) - WINDOW + 1)].argmax()
            own = _short_hash(text if len(text) < WINDOW else text[best : best + WINDOW])
        _, first = np.unique(own, return_index=True)
        out.append(own[np.sort(first)])
    return out


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _short_hash(text: bytes) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = np.full(1, len(text), dtype=np.uint64)
        for k in range(0, len(text), 8):
            h = _mixed(h ^ np.uint64(int.from_bytes(text[k : k + 8], "little")))
    return h


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Bloom filters of each text, a row of 256 bytes for every 160 features; none for an empty text."""
    out = []
    for own in _features(texts, ranks):
        n = -(-len(own) // FILTER_FEATURES)
        bits = np.zeros((n, FILTER_BYTES * 8), dtype=bool)
        row = np.arange(len(own)) // FILTER_FEATURES
        for k in range(HASHES):
            bits[row, (own >> np.uint64(11 * k)).astype(np.int64) % (FILTER_BYTES * 8)] = True
        out.append(np.packbits(bits, axis=1))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: for each filter of the shorter chain its best overlap beyond chance, weighted by its bits."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    in_a, in_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for row, bits in zip(a, in_a, strict=True):
        both = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = bits * in_b / (FILTER_BYTES * 8)
        total += bits * float(np.max((both - chance) / np.maximum(np.minimum(bits, in_b) - chance, 1e-9)))
    return min(1.0, max(0.0, total / float(in_a.sum())))


def rarity_ranks(docs: DataFrame, *, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level by the number of windows with it in all texts; the rarest has rank 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, dtype=np.int64)
        for block in (b for batch in batches for b in slices(batch, "text", 250_000)):
            data, _, whole = _joined([(t or "").encode() for t in block["text"].to_pylist()])
            total += np.bincount(entropy_levels(data)[whole], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(total)], ["level", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = map_batches(texts, count, "level int, n long").groupBy("level").agg(F.sum("n")).collect()
    total = np.zeros(LEVELS, dtype=np.int64)
    for level, n in counts:
        total[level] = n
    ranks = np.empty(LEVELS, dtype=np.int64)
    ranks[np.lexsort((np.arange(LEVELS), total))] = np.arange(LEVELS)
    return ranks


def with_next_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, text, run, tail) dealt to sorted runs; each run ends with a copy of the next run's first row.

    The last run ends with the first row of all.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(key.alias("id"), F.col(text_col).cast("string").alias("text"))
    n = min(10_000, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = F.percentile_approx("id", [i / n for i in range(n)], 10 * n)  # ids that occur, the least first
    found = sorted({*(rows.select(cuts).first()[0] or []), *(x for x in rows.select(F.min("id")).first() if x is not None)})
    firsts = np.array(found, dtype=np.int64)
    send_package(spark)

    @F.pandas_udf(ArrayType(IntegerType()))
    def runs(ids):
        import pandas as pd

        run = np.searchsorted(firsts, ids.to_numpy(), side="right") - 1
        leads = firsts[run] == ids.to_numpy()
        return pd.Series([[r, (r - 1) % len(firsts)] if lead else [r] for r, lead in zip(run.tolist(), leads, strict=True)])

    dealt = rows.select("id", "text", F.posexplode(runs("id")).alias("tail", "run"))
    return dealt.repartition(max(1, len(found)), "run").sortWithinPartitions("run", "tail", "id", "text")


def fingerprint_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, and of the text with its second half replaced by the start of the next one.

    The next text is that of the next id; the first follows the last.  Columns:
    doc_id, n_chars, edited (the edited text), fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited and to the next text).
    Null texts count as empty: their fingerprint is empty and like other empty
    ones only.  Rows that repeat an id follow each other in the order of their
    texts.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity_ranks(docs, text_col=text_col))

    def compare(rows: list[tuple[int, str]], following: str) -> pa.RecordBatch:
        texts = [text for _, text in rows]
        others = [*texts[1:], following]
        edited = [t[: len(t) - len(t) // 2] + o[: len(t) // 2] for t, o in zip(texts, others, strict=True)]
        own = digests([t.encode() for t in [*texts, following]], shared.value)
        changed = digests([t.encode() for t in edited], shared.value)
        out = [
            (
                None if doc == -(1 << 63) else doc,
                len(text),
                new,
                a.tobytes().hex(),
                b.tobytes().hex(),
                likeness(a, b),
                likeness(a, after),
            )
            for (doc, text), new, a, b, after in zip(rows, edited, own[:-1], changed, own[1:], strict=True)
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, str]] = []
        size, ended = 0, None
        for batch in batches:
            for doc, text, run, tail in zip(*(batch[c].to_pylist() for c in ("id", "text", "run", "tail")), strict=True):
                text = text or ""
                if run == ended:  # more copies of the row that closed this run
                    continue
                if rows and (tail or size > 250_000):
                    yield compare(rows, text)
                    rows, size = [], 0
                if tail:
                    ended = run
                else:
                    rows.append((doc, text))
                    size += len(text)

    schema = (
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return map_batches(with_next_rows(docs, id_col, text_col), pairs, schema)
