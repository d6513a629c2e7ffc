"""Groups documents whose sets of word shingles have a Jaccard similarity of at least 0.75.

Similar sets share one of their rarest shingles (their prefixes), so documents
meet under the shingles of their prefixes.  Documents with the same set are one
from the start and travel once.  Only groups matter, not every link in them, so
each set is first tried against a few of larger groups, some times over.  What
is still apart then is compared in full: sets with the same prefix and size are
dealt as one, pairs of these are filtered by their sizes, and only the pairs
that are left are taken apart into their members and verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.components import components
from quadra.llm.python_tasks import map_batches, map_groups
from quadra.llm.tokens import slices
from quadra.runtime import materialize

WORDS = 5
#: Counters of shingles, by hash: they only set the order in which shingles count as rare.
COUNTERS, COUNTER_CHUNK = 1 << 23, 1 << 13
#: Text for which a bucket of shingles is made.
BUCKET_BYTES = 8 << 20
#: Words that are hashed at once.
HASHED_WORDS = 50_000
LAST_ID = (1 << 63) - 1
#: Rounds in which each set is tried against a few others before all pairs that are left, and how many.
TRIALS, PARTNERS = 2, 24
#: Similar sets have room for 3/7 of their joint size from the first shingle on that they share.
ROOMY = "7 * least(x.room, y.room) >= 3 * (x.size + y.size)"

MEETING_SCHEMA = "shingle long, node long, size long, room long, single long, alike long"

_R = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_CODES = np.where(_SPACES, 0, np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER])
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, WORDS + 1, dtype=np.uint64) | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _word_hashes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of the word at each start; some words at a time, since their factors take many times the text's memory."""
    hashes = np.empty(len(first), dtype=np.uint64)
    for i in range(0, len(first), HASHED_WORDS):
        starts = first[i : i + HASHED_WORDS]
        codes = _CODES[data[starts[0] : first[i + HASHED_WORDS] if i + HASHED_WORDS < len(first) else len(data)]]
        codes *= _powers(_R, len(codes))
        starts = starts - starts[0]
        hashes[i : i + HASHED_WORDS] = np.add.reduceat(codes, starts) * _powers(pow(_R, -1, 1 << 64), starts[-1] + 1)[starts]
    return _mixed(hashes)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of five words; of all words where there are fewer."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    word = ~_SPACES[data]
    first = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    if not len(first):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    words = _word_hashes(data, first)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    counts = np.diff(np.searchsorted(first, begins))
    text = np.repeat(np.arange(len(texts)), np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1)))
    begin = np.cumsum(counts) - counts
    runs = np.bincount(text, minlength=len(texts))
    start = np.arange(len(text)) + np.repeat(begin - (np.cumsum(runs) - runs), runs)
    length = np.minimum(counts, WORDS)[text]
    padded = np.concatenate([words, np.zeros(WORDS, dtype=np.uint64)])
    found = length.astype(np.uint64) * _PLACES[WORDS]
    for k in range(WORDS):
        found += np.where(length > k, padded[start + k] * _PLACES[k], np.uint64(0))
    return text, _mixed(found)


def _sets(texts: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, rarest first: text, hash; and by text the size and the hash of the set."""
    text, found = shingles(texts)
    rarity = text if counts is None else text << 32 | counts[found & np.uint64(COUNTERS - 1)]
    order = np.lexsort((found, rarity))
    text, found = text[order], found[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    text, found = text[new], found[new]
    sizes = np.bincount(text, minlength=len(texts))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(found ^ _PLACES[0]), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return text, found, sizes, _mixed(total[ends] - total[ends - sizes]).view(np.int64)


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """How often shingles of each hash occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int32)
        for block in (b for batch in batches for b in slices(batch, "text")):
            _, found = shingles([t.encode() for t in block["text"].to_pylist()])
            hit, times = np.unique((found & np.uint64(COUNTERS - 1)).astype(np.int32), return_counts=True)
            total[hit] += times.astype(np.int32)
        packer = zstandard.ZstdCompressor(level=1)
        chunks = [packer.compress(c.tobytes()) for c in total.reshape(-1, COUNTER_CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks)], ["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        total = np.zeros(COUNTER_CHUNK, dtype=np.int64)
        for packed in table["counts"]:
            total += np.frombuffer(unpack.decompress(packed.as_py()), dtype=np.int32)
        total = np.minimum(total, (1 << 16) - 1).astype(np.uint16)
        return pa.table([table["chunk"][:1], pa.array([total.tobytes()])], ["chunk", "counts"])

    parts = map_batches(rows.select("text"), count, "chunk int, counts binary")
    total = np.zeros((COUNTERS // COUNTER_CHUNK, COUNTER_CHUNK), dtype=np.uint16)
    for chunk, counts in map_groups(parts, ["chunk"], add, "chunk int, counts binary").collect():
        total[chunk] = np.frombuffer(counts, dtype=np.uint16)
    return total.ravel()


def _meetings(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """Sets that share a shingle of their prefixes: shingle, node, size, room, single, alike.

    ``room`` counts the set's shingles from this one on, the rarest first;
    ``single`` counts those that no other text has; ``alike`` is equal for sets
    with the same prefix and size.
    """
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for block in (b for batch in batches for b in slices(batch, "text")):
            text, found, sizes, nodes = _sets([t.encode() for t in block["text"].to_pylist()], shared.value)
            once = np.zeros(len(sizes), dtype=bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
            prefix = once[text] & (place <= sizes[text] - (3 * sizes[text] + 3) // 4)
            extent = (sizes[text] << 32 | sizes[text] - place)[prefix]
            alone = shared.value[found & np.uint64(COUNTERS - 1)] <= 1
            single = np.bincount(text, alone, minlength=len(sizes)).astype(np.int64)
            text, found = text[prefix], found[prefix]
            own, first = np.unique(text, return_index=True)
            alike = np.zeros(len(sizes), dtype=np.int64)
            if len(own):
                total = np.add.reduceat(_mixed(found ^ _PLACES[1]), first)
                alike[own] = _mixed(total ^ sizes[own].astype(np.uint64)).view(np.int64)
            bucket = ((found >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            columns = np.stack([found.view(np.int64), nodes[text], extent, single[text], alike[text]])
            payloads = [packer.compress(columns[:, own].tobytes()) for own in (np.split(order, first[1:]) if len(order) else [])]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(payloads, pa.binary())], ["bucket", "payload"])

    def meet(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        parts = []
        for packed in table["payload"]:
            parts.append(np.frombuffer(unpack.decompress(packed.as_py()), dtype=np.int64).reshape(5, -1))
        found = np.concatenate(parts, axis=1)
        shingle, node, extent, single, alike = found[:, np.lexsort((found[1], found[0]))]
        new = np.ones(len(node), dtype=bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
        shingle, node, extent, single, alike = (c[new] for c in (shingle, node, extent, single, alike))
        begin = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        members = np.diff(begin, append=len(shingle))
        met = np.repeat(members > 1, members)
        columns = [shingle, node, extent >> 32, extent & 0xFFFFFFFF, single, alike]
        return pa.table([c[met] for c in columns], ["shingle", "node", "size", "room", "single", "alike"])

    payloads = map_batches(rows.select("text"), deal, "bucket int, payload binary")
    return materialize(map_groups(payloads, ["bucket"], meet, MEETING_SCHEMA))


def _links(pairs: DataFrame, holders: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of sets whose similarity is 0.75 or more, from the whole sets."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in slices(batch, "text")):
            _, found, sizes, _ = _sets([t.encode() for t in block["text"].to_pylist()])
            # 40 bits of a hash tell the shingles of two documents apart.
            cuts = np.cumsum(sizes)[:-1]
            low = np.split((found >> np.uint64(24)).astype("<u4"), cuts)
            high = np.split((found >> np.uint64(56)).astype(np.uint8), cuts)
            packed = [a.tobytes() + b.tobytes() for a, b in zip(low, high, strict=True)]
            yield pa.RecordBatch.from_arrays([block["node"], pa.array(packed, pa.binary())], ["node", "shingles"])

    def unpacked(raw: bytes) -> np.ndarray:
        n = len(raw) // 5
        high = np.frombuffer(raw, np.uint8, n, 4 * n).astype(np.int64)
        return high << 32 | np.frombuffer(raw, "<u4", n)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = unpacked(a.as_py()), unpacked(b.as_py())
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                near.append(100 * shared >= 75 * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    needed = materialize(ends.join(holders, "node"))
    texts = needed.join(rows, ["id", "mark"]).select("node", "text")
    sets = materialize(map_batches(texts, build, "node long, shingles binary").dropDuplicates(["node"]))
    left = sets.toDF("a", "set_a")
    right = sets.toDF("b", "set_b")
    return materialize(map_batches(pairs.join(left, "a").join(right, "b"), compare, "a long, b long"))


def _still_apart(meetings: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Meetings under shingles where more than one group meets, with the ``component`` of each set and its size."""
    if groups is None:
        return meetings.withColumns({"component": F.col("node"), "members": F.lit(1)})
    members = materialize(groups.groupBy("component").agg(F.count("*").alias("members")))
    placed = meetings.join(materialize(groups.join(members, "component")), "node", "left")
    placed = placed.withColumns({"component": F.coalesce("component", "node"), "members": F.coalesce("members", F.lit(1))})
    placed = materialize(placed)
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    several = materialize(several.where("low < high").select("shingle"))
    return materialize(placed.join(several, "shingle"))


def _stands(apart: DataFrame, trial: int) -> DataFrame:
    """A few sets that stand for all under each shingle, each of them once: shingle, y.

    In the first trial it is the one with the fewest shingles of its own, since
    near copies resemble what they were made from more than each other; later
    some that a hash picks anew.
    """
    turns = [F.xxhash64("node", F.lit(trial), F.lit(i)) for i in range(PARTNERS)] if trial else [F.col("single")]
    picks = [F.min(F.struct(t.alias("turn"), "members", "component", "node", "size", "room")) for t in turns]
    stand = apart.groupBy("shingle").agg(F.array(*picks).alias("y"))
    sets = F.array_distinct(F.transform("y", lambda pick: pick.dropFields("turn")))  # several turns may pick one set
    return stand.select("shingle", F.explode(sets).alias("y"))


def _tries(apart: DataFrame, trial: int) -> DataFrame:
    """Pairs (a, b) of sets to try: each set with a few of those in other, larger groups that it meets most often."""
    stand = materialize(_stands(apart, trial))
    tried = apart.alias("x").join(stand, "shingle").where("x.component <> y.component").where(ROOMY)
    if trial:
        tried = tried.where("struct(x.members, x.component) < struct(y.members, y.component)")
    tried = tried.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).count()
    best = F.slice(F.sort_array(F.collect_list(F.struct("count", "b")), asc=False), 1, PARTNERS if trial else 1)
    return tried.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))


def _pairs_left(apart: DataFrame) -> DataFrame:
    """All pairs (a, b) of sets in different groups that could be similar."""
    alike = apart.groupBy("shingle", "alike", "size", "room").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    alike = materialize(alike)
    meet = f"x.shingle = y.shingle AND x.alike <= y.alike AND least(x.low, y.low) < greatest(x.high, y.high) AND {ROOMY}"
    pairs = alike.alias("x").join(alike.alias("y"), F.expr(meet))
    pairs = materialize(pairs.select(F.col("x.alike").alias("alike_a"), F.col("y.alike").alias("alike_b")).distinct())
    members = materialize(apart.select("alike", "node", "component").distinct())
    pairs = pairs.join(members.toDF("alike_a", "a", "component_a"), "alike_a").join(members.toDF("alike_b", "b", "component_b"), "alike_b")
    return pairs.where("component_a <> component_b AND (alike_a < alike_b OR a < b)").select("a", "b")


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of each document's set of shingles and its group.

    Columns: doc_id, n_shingles, component_id, text_crc32, and kept, which is
    true for one document of each group (and for rows that repeat it whole).

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    set holds the distinct runs of five words, or all words as one where there
    are fewer.  Null, empty and blank texts have an empty set and link with
    nothing.  ``component_id`` is the smallest id that links lead to.  Rows that
    repeat an id count on their own; an empty table gives no rows; other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), text.alias("text"))
    rows = rows.withColumn("mark", F.crc32(F.col("text").cast("binary")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in slices(batch, "text")):
            _, _, sizes, nodes = _sets([t.encode() for t in block["text"].to_pylist()])
            columns = [block["id"], block["mark"], pa.array(sizes), pa.array(nodes)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "size", "node"])

    members = materialize(map_batches(rows.select("id", "mark", "text"), measure, "id long, mark long, size long, node long"))
    holder = members.where("size > 0").groupBy("node").agg(F.min(F.struct("id", "mark")).alias("holder"))
    holders = materialize(holder.select("node", "holder.*"))
    meetings = _meetings(rows, shingle_counts(rows))

    links, groups = None, None
    for trial in range(TRIALS):
        found = _links(materialize(_tries(_still_apart(meetings, groups), trial)), holders, rows)
        links = found if links is None else links.union(found)
        groups = components(links)
    pairs = materialize(_pairs_left(_still_apart(meetings, groups)))
    groups = components(links.union(_links(pairs, holders, rows)))

    named = holders.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = materialize(named.select("node", "component", "id", "mark"))
    least = materialize(named.groupBy("component").agg(F.min(F.struct("id", "mark")).alias("least")))
    found = members.join(named.join(least, "component").select("node", "least"), "node", "left")
    own = F.coalesce("least", F.struct("id", "mark"))  # an empty set is a group of its own
    return found.select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif(own["id"], F.lit(LAST_ID)).alias("component_id"),
        F.col("mark").alias("text_crc32"),
        (own == F.struct("id", "mark")).alias("kept"),
    )
