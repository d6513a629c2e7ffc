"""Token files: ids of a corpus in Simple-8b words, in ascending order of documents.

A file is a run of blocks.  A block codes up to ``BLOCK_IDS`` ids in 64-bit
words: the top four bits select how many ids of how many bits the other 60
hold.  An id of more than 60 bits is an escape: selector 15, then the plain id
in the next word.  After the blocks come the block index (first byte, words
and ids of each block) and the document index (doc_id, first id, number of
ids), then three 64-bit numbers: blocks, documents and a format mark.  Blocks
are decoded on their own, a selector at a time, without a loop over ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_batches
from quadra.llm.tokens import encoder, slices
from quadra.runtime import fresh_output_dir, materialize

#: Ids in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 15
BLOCK_IDS = 1 << 20
MARK = 0x38622D6E656B6F74
FILE_SCHEMA = "part long, path string, n_ids long, first_doc long"


def _word_starts(fitting: np.ndarray) -> np.ndarray:
    """Place of each word's first id, from the selector that fits at each id.

    Only every eighth word is followed in a loop; the words between are looked up for all of these at once.
    """
    n = len(fitting)
    following = np.arange(n + 1, dtype=np.int32)
    following[:n] += np.concatenate([COUNTS, [0, 1]]).astype(np.int32)[fitting]
    far = following
    for _ in range(3):
        far = far[far]
    marked, at = [], 0
    while at < n:
        marked.append(at)
        at = int(far[at])
    run = [np.array(marked, dtype=np.int64)]
    for _ in range(7):
        run.append(following[run[-1]])
    starts = np.stack(run, axis=1).ravel()
    return starts[starts < n].astype(np.int64)


def pack_ids(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned ids; each word takes as many of the next ids as fit."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    widest = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)  # bits of the widest of the next ids
    span, fitting = 1, np.full(n, ESCAPE, dtype=np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        if count > n:
            break
        places = n - count + 1
        widest = np.maximum(widest[:places], widest[count - span : count - span + places])
        span = count
        fits = widest <= BITS[selector]
        if not fits.any():
            if selector == len(COUNTS) - 1:
                continue
            break
        np.copyto(fitting[:places], np.uint8(selector), where=fits)
    first = _word_starts(fitting)
    selectors = fitting[first]
    places = np.arange(len(first)) + np.concatenate([[0], np.cumsum(selectors == ESCAPE)[:-1]]) if n else first
    words = np.zeros(len(first) + int((selectors == ESCAPE).sum()), dtype=np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        if selector == ESCAPE:
            words[places[own]] = np.uint64(ESCAPE) << np.uint64(60)
            words[places[own] + 1] = ids[first[own]]
            continue
        held = first[own]
        word = np.full(len(held), int(selector) << 60, dtype=np.uint64)
        for k in range(int(COUNTS[selector])):
            word |= ids[held + k] << np.uint64(k * int(BITS[selector]))
        words[places[own]] = word
    return words


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids of Simple-8b words, a selector at a time."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    plain = np.zeros(len(words), dtype=bool)
    at = np.flatnonzero(selectors == ESCAPE)
    while len(at):  # a plain id may look like an escape itself: escapes count from the left
        first = at[0]
        run = at[: int(np.argmax(np.diff(at, append=at[-1] + 2) != 1)) + 1]
        plain[first + 1 : run[-1] + 2 : 2] = True
        at = at[len(run) :]
        at = at[~plain[at]]
    counts = np.concatenate([COUNTS, [0, 1]])[selectors]
    counts[plain] = 0
    first = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), dtype=np.uint64)
    for selector in np.unique(selectors[~plain]):
        own = np.flatnonzero((selectors == selector) & ~plain)
        if selector == ESCAPE:
            ids[first[own]] = words[own + 1]
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        held, packed = first[own], words[own]
        for k in range(int(COUNTS[selector])):
            ids[held + k] = (packed >> np.uint64(k * int(BITS[selector]))) & mask
    return ids


class TokenFileWriter:
    """Writes documents to one token file, holding one block of ids at a time."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.waiting, self.n_waiting = out, [], 0
        self.blocks: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int, int]] = []
        self.n_ids = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.n_ids, len(ids)))
        self.n_ids += len(ids)
        while len(ids):
            part, ids = ids[: BLOCK_IDS - self.n_waiting], ids[BLOCK_IDS - self.n_waiting :]
            self.waiting.append(part)
            self.n_waiting += len(part)
            if self.n_waiting == BLOCK_IDS:
                self._flush()

    def _flush(self) -> None:
        if self.n_waiting:
            words = pack_ids(np.concatenate(self.waiting)).astype("<u8")
            self.blocks.append((self.out.tell(), len(words), self.n_waiting))
            self.out.write(words.tobytes())
            self.waiting, self.n_waiting = [], 0

    def close(self) -> None:
        self._flush()
        for table in (self.blocks, self.docs):
            self.out.write(np.array(table, dtype="<i8").tobytes())
        self.out.write(np.array([len(self.blocks), len(self.docs), MARK], dtype="<i8").tobytes())


def read_token_file(file: pa.NativeFile) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, first id, ids) of each document of a token file, in order; holds one document and one block."""
    size = file.size()
    n_blocks, n_docs, mark = np.frombuffer(file.read_at(24, size - 24), dtype="<i8").tolist()
    if mark != MARK:
        raise ValueError("not a token file")
    index = np.frombuffer(file.read_at(24 * (n_blocks + n_docs), size - 24 - 24 * (n_blocks + n_docs)), dtype="<i8")
    blocks, docs = index.reshape(-1, 3)[:n_blocks], index.reshape(-1, 3)[n_blocks:]
    left, following = np.zeros(0, dtype=np.uint64), iter(blocks.tolist())
    for doc_id, start, n in docs.tolist():
        parts = []
        while n > len(left):
            parts.append(left)
            n -= len(left)
            at, n_words, _ = next(following)
            left = unpack_ids(np.frombuffer(file.read_at(8 * n_words, at), dtype="<u8"))
        parts.append(left[:n])
        left = left[n:]
        yield doc_id, start, np.concatenate(parts)


def write_token_files(
    docs: DataFrame,
    model: bytes,
    folder: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """Encodes texts and writes them to token files; returns the table of files.

    Files follow each other in ascending order of documents (nulls first,
    written as id -1; repeats of an id lie side by side).  A null or empty text
    is ``end_id`` alone; an empty table gives no files; other columns are
    ignored.  ``folder`` must be one that every executor reaches through
    pyarrow (a shared mount, HDFS or an object store).  Each task attempt
    writes a file of its own, and only files in the returned table count, so a
    lost executor costs its unfinished tasks and nothing else.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer = encoder(shared.value), None
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}.tokens"
        for block in (b for batch in batches for b in slices(batch, "text")):
            if writer is None:
                store.create_dir(root)
                out = store.open_output_stream(path)
                writer = TokenFileWriter(out)
            for doc, ids in zip(block["id"].to_pylist(), words.encode(block["text"].to_pylist()), strict=True):
                writer.add(doc, np.frombuffer(ids + end, dtype="<u4"))
        if writer:
            writer.close()
            out.close()
            row = [[TaskContext.get().partitionId()], [path], [writer.n_ids], [writer.docs[0][0]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["part", "path", "n_ids", "first_doc"])

    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    ranged = rows.repartitionByRange(partitions, "id") if partitions else rows.repartitionByRange("id")
    return materialize(map_batches(ranged.sortWithinPartitions("id"), write, FILE_SCHEMA))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids before it in all files) and its ids, little-endian 32-bit."""
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file, not per document
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for doc, start, ids in read_token_file(file):
                        rows.append((doc, before + start, ids.astype("<u4").tobytes()))
                        size += 4 * len(ids)
                        if size > 8_000_000:
                            yield _documents(rows)
                            rows, size = [], 0
                    if rows:
                        yield _documents(rows)

    spread = placed.repartitionByRange(max(1, files.count()), "part").select("path", "before")  # a task per file
    return map_batches(spread, read, "doc_id long, start long, tokens binary")


def _documents(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "start", "tokens"])


def token_file_round_trip(docs: DataFrame, model: bytes, **columns: str) -> DataFrame:
    """Writes token files to a new shared folder and reads the documents back from them."""
    spark: SparkSession = docs.sparkSession
    folder = fresh_output_dir(spark, "token-files")
    return read_token_files(write_token_files(docs, model, folder, **columns), folder)
