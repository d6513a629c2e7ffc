"""Removes passages that an earlier document already has, down to single bytes.

Every run of 50 bytes goes to the bucket of its rarest-hashed 8 bytes, so equal
runs meet; runs of one document that follow each other travel as one short
string.  A bucket keeps equal strings once, and orders the suffixes of those
that share something by building their Burrows-Wheeler transform column by
column (``suffixes``).  Neighbours with 50 common bytes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_batches, map_groups
from quadra.llm.suffixes import sorted_suffixes
from quadra.llm.tokens import slices
from quadra.runtime import materialize

#: Bytes of a repeat, of the part of it that picks its bucket, and how many repeats start in one string.
LENGTH, KEY = 50, 8
STARTS = LENGTH - KEY + 1
WIDTH = LENGTH + STARTS - 1
#: Text for which a bucket is made.
BUCKET_BYTES = 3 << 20
#: Text that is cut into strings at once.
BLOCK_BYTES = 4 << 20
#: Strings that are turned into spans at once.
ROWS_AT_ONCE = 50_000
LAST_ID = (1 << 63) - 1

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _strings(texts: list[bytes], buckets: int) -> tuple[np.ndarray, ...]:
    """Strings that hold every run of 50 bytes of the texts once: text, first byte, starts in it, bucket.

    First bytes count in the joined texts.
    """
    data = np.frombuffer(b"".join(texts) + bytes(KEY), dtype=np.uint8)
    grams = np.ndarray((len(data) - KEY + 1,), dtype="<u8", buffer=data.data, strides=(1,))
    least = ((grams * _ODD) >> np.uint64(32)).astype(np.uint32)
    least ^= least >> np.uint32(15)
    span = 1
    while span < STARTS:
        step = min(span, STARTS - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    counts = np.maximum(lengths - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    start = np.arange(len(text)) + np.repeat(ends - lengths - (np.cumsum(counts) - counts), counts)
    key = least[start]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    run = np.diff(first, append=len(text))
    long = np.flatnonzero(run > STARTS)
    if len(long):  # text that repeats itself: cut into strings of the usual width
        more = np.concatenate([np.arange(first[i], first[i] + run[i], STARTS) for i in long])
        first = np.union1d(first, more)
        run = np.diff(first, append=len(text))
    bucket = ((key[first].astype(np.uint64) * _ODD) >> np.uint64(33)) % np.uint64(buckets)
    return text[first], start[first], run, bucket.astype(np.int32)


def _least_owners(strings: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner of the 50 bytes at each start of each distinct string (aligned to the right)."""
    power = np.uint64(pow(int(_ODD), LENGTH, 1 << 64))
    hashes = np.zeros((len(strings), STARTS), dtype=np.uint64)
    rolling = np.zeros(len(strings), dtype=np.uint64)
    for column in range(WIDTH):
        rolling = rolling * _ODD + _BYTE_CODES[strings[:, column]]
        if column >= LENGTH:
            rolling -= power * _BYTE_CODES[strings[:, column - LENGTH]]
        if column >= LENGTH - 1:
            hashes[:, column - LENGTH + 1] = rolling
    string = np.repeat(np.arange(len(strings), dtype=np.int32), starts)
    values = hashes[np.arange(STARTS) >= STARTS - starts[:, None]]
    del hashes
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    shared = np.zeros(len(strings), dtype=bool)
    shared[string[order[1:][same]]] = shared[string[order[:-1][same]]] = True
    del values, order, same, string
    least = np.repeat(owners[:, None], STARTS, axis=1)
    chosen = np.flatnonzero(shared)  # the others share no 50 bytes with another string
    if len(chosen):
        owner, size, common = sorted_suffixes(strings[chosen], starts[chosen] + LENGTH - 1)
        first = np.flatnonzero(common < LENGTH)
        smallest = np.minimum.reduceat(owners[chosen[owner]], first)
        smallest = np.repeat(smallest, np.diff(first, append=len(common)))
        whole = size >= LENGTH
        least[chosen[owner[whole]], WIDTH - size[whole]] = smallest[whole]
    return least


def _padded(starts: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings as rows aligned to the right, and a hash of each whole string."""
    strings = np.zeros((len(starts), WIDTH), dtype=np.uint8)
    strings[np.arange(WIDTH) >= WIDTH - (starts + LENGTH - 1)[:, None]] = flat
    whole = starts.astype(np.uint64)
    for column in range(WIDTH):
        whole = whole * _ODD + _BYTE_CODES[strings[:, column]]
    return strings, whole


def _repeats(
    ids: np.ndarray, at: np.ndarray, starts: np.ndarray, string: np.ndarray, least: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, first byte and end of the parts that start in a document with a smaller id, some rows at a time."""
    for first in range(0, len(ids), ROWS_AT_ONCE):
        part = slice(first, first + ROWS_AT_ONCE)
        again = least[string[part]] < ids[part, None]
        again &= np.arange(STARTS) >= STARTS - starts[part, None]
        edges = np.diff(again.astype(np.int8), axis=1, prepend=0, append=0)
        row, begin = np.nonzero(edges == 1)
        _, end = np.nonzero(edges == -1)
        shift = at[part][row] - (STARTS - starts[part][row])
        yield row + first, shift + begin, shift + end - 1 + LENGTH


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Parts of the texts (id, text, mark) that are repeats: id, mark, span (first byte and end in one number).

    Spans of a document may overlap.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for block in (b for batch in batches for b in slices(batch, "text", BLOCK_BYTES)):
            texts = [t.encode() for t in block["text"].to_pylist()]
            ids, marks = block["id"].to_numpy(), block["mark"].to_numpy()
            base = np.cumsum([0, *map(len, texts)])
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            text, start, starts, bucket = _strings(texts, buckets)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            payloads = []
            for own in np.split(order, first[1:]) if len(order) else []:
                length = starts[own] + LENGTH - 1
                places = np.repeat(start[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
                parts = (
                    np.array([len(own)], dtype=np.int64),
                    np.diff(ids[text[own]], prepend=0),
                    marks[text[own]],
                    (start[own] - base[text[own]]).astype(np.int32),
                    starts[own].astype(np.uint8),
                    data[places],
                )
                payloads.append(packer.compress(b"".join(p.tobytes() for p in parts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(payloads, pa.binary())], ["bucket", "payload"]
            )

    def find(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        distinct: list[tuple[np.ndarray, ...]] = []
        for packed in table["payload"]:
            raw = unpack.decompress(packed.as_py())
            n, at = int(np.frombuffer(raw, np.int64, 1)[0]), 8
            for k, kind in enumerate((np.int64, np.int64, np.int32, np.uint8)):
                values = np.frombuffer(raw, kind, n, at)
                at += values.nbytes
                columns[k].append(np.cumsum(values) if k == 0 else values.astype(np.int64) if k == 3 else values.copy())
            strings, whole = _padded(columns[3][-1], np.frombuffer(raw, np.uint8, offset=at))
            columns[4].append(whole)
            found, kept = np.unique(whole, return_index=True)
            distinct.append((found, strings[kept], columns[3][-1][kept]))
        ids, marks, first, starts, whole = (np.concatenate(c) for c in columns)
        found, strings, lengths = (np.concatenate(c) for c in zip(*distinct, strict=True))
        found, kept = np.unique(found, return_index=True)
        string = np.searchsorted(found, whole).astype(np.int32)
        owners = np.full(len(found), LAST_ID)
        np.minimum.at(owners, string, ids)
        least = _least_owners(strings[kept], lengths[kept], owners)
        rows = [
            pa.table([pa.array(ids[row]), pa.array(marks[row]), pa.array(begin << 32 | end)], ["id", "mark", "span"])
            for row, begin, end in _repeats(ids, first.astype(np.int64), starts, string, least)
        ]
        return pa.concat_tables(rows)

    strings = map_batches(docs.select("id", "mark", "text"), cut, "bucket int, payload binary")
    return map_groups(strings, ["bucket"], find, "id long, mark long, span long")


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes that any 50 of them share with a document of a smaller id.

    Columns: ``row`` (the row as it came) and ``cut``, a struct of n_bytes, kept
    (binary: a cut may fall inside a character), n_removed and n_spans.  Matches
    are judged on the texts as they came, and overlaps count.  Null and empty
    texts and those under 50 bytes lose nothing.  A null id counts as the
    largest; rows that repeat an id do not repeat each other.  An empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.crc32(text.cast("binary")).alias("mark"),
    )
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    spans = repeated_spans(rows.select("id", "mark", text.alias("text")))
    spans = materialize(spans.groupBy("id", "mark").agg(F.collect_list("span").alias("spans")))

    @F.arrow_udf("struct<n_bytes: long, kept: binary, n_removed: long, n_spans: long>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            raw, kept, at, n = text.as_py().encode(), [], 0, 0
            for span in sorted(found.as_py() or []):
                begin, end = span >> 32, span & 0xFFFFFFFF
                if begin > at or not n:
                    kept.append(raw[at:begin])
                    n += 1
                at = max(at, end)
            kept = b"".join([*kept, raw[at:]])
            out.append((len(raw), kept, len(raw) - len(kept), n))
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.StructArray.from_arrays(arrays, ["n_bytes", "kept", "n_removed", "n_spans"])

    return rows.join(spans, ["id", "mark"], "left").select("row", keep(text, "spans").alias("cut"))


def kept_text(kept: Column) -> Column:
    """The kept bytes as text; characters that a cut left in part go, all others stay as they are."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array([v.as_py().decode(errors="ignore") if v.is_valid else None for v in column], pa.string())

    return decoded(kept)
