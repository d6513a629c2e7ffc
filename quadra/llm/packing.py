"""Packs token streams of documents into training windows of several lengths.

Documents are cut at the longest window; what is left of each goes to the tier
of the smallest window that holds it.  Every tier is packed, the gaps of long
windows are filled from shorter tiers, and windows of one length are dealt to
step groups of equal size and like attention cost, across all documents.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_batches
from quadra.llm.tokens import encoder, slices
from quadra.runtime import materialize

#: Window lengths from long to short; each is half of the one before.
TIERS = (1024, 512, 256, 128)
PACKED_NAMES = ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset", "window", "cost_class", "place"]
PACKED_TYPES = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int32(), pa.int64()]
PACKED_SCHEMA = (
    "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long, "
    "window int, cost_class int, place long"
)
#: Sequence ids hold the partition above this many bits, and the window's number in it below.
PARTITION_BITS = 40
#: Attention costs of one length are told apart in so many steps.
COST_CLASSES = 8

Piece = tuple[int, int, int]  # document's place in the block, first id, number of ids


class _Rests:
    """What documents leave after their full windows, by the tier that it is routed to."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.waiting: dict[int, deque[Piece]] = {t: deque() for t in tiers}
        self.held = dict.fromkeys(tiers, 0)

    def put(self, doc: int, start: int, length: int) -> None:
        tier = min(t for t in self.tiers if t >= length)
        self.waiting[tier].append((doc, start, length))
        self.held[tier] += length

    def fill(self, room: int, tiers: tuple[int, ...]) -> list[Piece]:
        """Pieces for ``room`` ids: the longest tier that fits goes first, and the last piece is cut."""
        pieces = []
        while room and (ready := [t for t in tiers if self.waiting[t]]):
            tier = next((t for t in ready if t <= room), ready[-1])
            doc, start, length = self.waiting[tier].popleft()
            self.held[tier] -= length
            used = min(length, room)
            pieces.append((doc, start, used))
            room -= used
            if used < length:
                self.put(doc, start + used, length - used)
        return pieces


def pack_block(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> Iterator[tuple[int, list[Piece]]]:
    """Windows (length, pieces) that hold each id of a block of documents once; all but the last are full."""
    top, shorter = tiers[0], tiers[1:]
    rests = _Rests(tiers)
    for doc, n in enumerate(lengths):
        whole = n - n % top
        for start in range(0, whole, top):
            yield top, [(doc, start, top)]
        if n > whole:
            rests.put(doc, whole, n - whole)
    while rests.waiting[top]:
        pieces = rests.fill(rests.waiting[top][0][2], (top,))
        for sources in (shorter, (top,)):
            pieces += rests.fill(top - sum(length for _, _, length in pieces), sources)
        yield top, pieces
    for tier in shorter:
        while rests.held[tier] >= tier:
            yield tier, rests.fill(tier, (tier,))
    while pieces := rests.fill(top, tiers):
        yield top, pieces


def step_groups(packed: DataFrame, step_tokens: int) -> DataFrame:
    """Adds ``step_group`` to pieces of windows: windows of one length are dealt to groups of ``step_tokens`` ids.

    Windows count in the order of their cost class, then of the partition that
    packed them and their ``place`` in it, and are dealt to and fro in that
    order.  So groups of one length differ by one window at most and cost about
    the same.  Pieces stay where they are: only counts by partition are put
    together and sent out, at most a few dozen rows for each partition.
    """
    part = F.shiftright("sequence_id", PARTITION_BITS).alias("part")
    counts = packed.where("offset = 0").groupBy(part, "window", "cost_class").agg(F.count("*").alias("n"))
    counts = materialize(counts)
    own = Window.partitionBy("window").orderBy(F.desc("cost_class"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "window", "cost_class", F.coalesce(F.sum("n").over(own), F.lit(0)).alias("before"))
    tiers = counts.groupBy("window").agg(F.ceil(F.sum("n") * F.col("window") / F.lit(step_tokens)).alias("groups"))
    shorter = Window.orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    tiers = tiers.withColumn("first_group", F.coalesce(F.sum("groups").over(shorter), F.lit(0)))
    placed = packed.withColumn("part", part).join(
        F.broadcast(starts.join(F.broadcast(tiers), "window")), ["part", "window", "cost_class"]
    )
    rank = F.col("before") + F.col("place")
    turn = rank % F.col("groups")
    back = F.floor(rank / F.col("groups")) % 2 == 1
    group = F.col("first_group") + F.when(back, F.col("groups") - 1 - turn).otherwise(turn)
    return placed.withColumn("step_group", group)


def pack_documents(
    docs: DataFrame,
    model: bytes,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 32 * 1024,
) -> DataFrame:
    """One row per piece of a document in a training window.

    ``tokens`` are little-endian 32-bit ids; ``start`` counts the document's
    ids before the piece and ``offset`` those before it in its window.  Each
    document ends with ``end_id``, so a null or empty text gives one piece of
    one id.  Rows are packed where they are read, a few MB at a time, and each
    block pads one window at most; the packed rows are written once, and windows
    are dealt to step groups across all of them.  Repeated documents are packed each on
    its own, an empty table gives no rows, and other columns are ignored.
    """
    if any(a != 2 * b for a, b in zip(tiers, tiers[1:], strict=False)):
        raise ValueError("each window length must be half of the one before")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value)
        sequence = TaskContext.get().partitionId() << PARTITION_BITS
        placed: Counter[tuple[int, int]] = Counter()
        for block in (b for batch in batches for b in slices(batch, "text")):
            ids = block["id"].to_pylist()
            tokens = [t + end for t in words.encode(block["text"].to_pylist())]
            rows = []
            for window, pieces in pack_block([len(t) // 4 for t in tokens], tiers):
                offset, cost = 0, COST_CLASSES * sum(length * length for _, _, length in pieces) // window**2
                for doc, start, length in pieces:
                    part = tokens[doc][4 * start : 4 * (start + length)]
                    rows.append((ids[doc], start, part, len(tokens[doc]) // 4, sequence, offset, window, cost, placed[window, cost]))
                    offset += length
                sequence += 1
                placed[window, cost] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PACKED_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, PACKED_NAMES)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = materialize(map_batches(rows, pack, PACKED_SCHEMA))
    return step_groups(packed, step_tokens).select(*PACKED_NAMES[:-2], "step_group")
