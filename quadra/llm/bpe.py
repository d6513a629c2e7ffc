"""Byte-level BPE as recursive SQL over the rows of each partition.

A word is a set of (word, position, token) rows.  Every round joins
neighbouring tokens with the merge table and contracts the leftmost pair of
the lowest rank, until no word has a pair left.  Decoding joins ids with the
vocabulary and puts the pieces together with an ordered aggregate.  DuckDB runs
these queries inside the tasks; Spark deals out the documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from quadra.llm.python_tasks import map_batches
from quadra.llm.tokens import KEPT_LENGTH, WORDS, slices

#: How the byte-level vocabularies split a text into words, each encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Contracts one pair of each word a round: the leftmost of the lowest rank.  A token knows the
#: one after it; ``pair`` holds the rank and the places (under 256) of the two, so its least one is
#: next.  Only tokens that a round changed (``fresh``, else null) look their pair up anew.
CONTRACT_LEFTMOST = """
WITH RECURSIVE tokens(round, word, pos, id, next_pos, next_id, pair) AS (
    SELECT 0, word, pos, t.id, next_pos, next_id, m.rank * 65536 + pos * 256 + next_pos
    FROM (SELECT *, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos
          FROM letters WINDOW w AS (PARTITION BY word ORDER BY pos)) t
    LEFT JOIN merges m ON t.id * 4294967296 + t.next_id = m.both
  UNION ALL
    SELECT round, word, pos, t.id, next_pos, next_id,
           CASE WHEN fresh IS NULL THEN pair ELSE m.rank * 65536 + pos * 256 + next_pos END
    FROM (SELECT *, CASE WHEN changed THEN id * 4294967296 + next_id END AS fresh,
                 CASE WHEN NOT changed THEN old END AS pair
          FROM (SELECT t.round + 1 AS round, t.word, t.pos, t.pair AS old,
                       t.pos = joined.pos OR coalesce(t.next_pos = joined.pos, false) AS changed,
                       CASE WHEN t.pos = joined.pos THEN joined.id ELSE t.id END AS id,
                       CASE WHEN t.pos = joined.pos THEN joined.next_pos ELSE t.next_pos END AS next_pos,
                       CASE WHEN t.pos = joined.pos THEN joined.next_id
                            WHEN t.next_pos = joined.pos THEN joined.id ELSE t.next_id END AS next_id
                FROM tokens t
                JOIN (SELECT word, least.pair // 65536 AS id, least.pair // 256 % 256 AS pos,
                             gone.pos AS gone, gone.next_pos, gone.next_id
                      FROM (SELECT word, min(pair) AS pair FROM tokens WHERE pair IS NOT NULL GROUP BY word) least
                      JOIN tokens gone USING (word)
                      WHERE gone.pos = least.pair % 256) joined
                ON t.word = joined.word AND t.pos <> joined.gone
                WHERE t.round < $rounds)) t
    LEFT JOIN merges m ON fresh = m.both
)
SELECT word, id, round
FROM tokens JOIN (SELECT word, max(round) AS round FROM tokens GROUP BY word) USING (word, round)
ORDER BY word, pos
"""

#: The same for very long words: from the left, all pairs of the lowest rank that do not overlap.
CONTRACT_ALL = """
WITH RECURSIVE tokens(round, word, pos, id) AS (
    SELECT 0, word, pos, id::BIGINT FROM letters
  UNION ALL
    SELECT round + 1, word, pos, CASE WHEN joined THEN rank ELSE id END
    FROM (SELECT *, lag(joined) OVER w AS gone
          FROM (SELECT *, rank = least AND (place - max(CASE WHEN rank = least THEN 0 ELSE place END) OVER w) % 2 = 1
                       AS joined
                FROM (SELECT t.*, m.rank, min(m.rank) OVER (PARTITION BY word) AS least
                      FROM (SELECT *, lead(id) OVER w AS next_id, row_number() OVER w AS place
                            FROM tokens WHERE round < $rounds
                            WINDOW w AS (PARTITION BY word ORDER BY pos)) t
                      LEFT JOIN merges m ON t.id * 4294967296 + t.next_id = m.both)
                WHERE least IS NOT NULL
                WINDOW w AS (PARTITION BY word ORDER BY pos))
          WINDOW w AS (PARTITION BY word ORDER BY pos))
    WHERE gone IS NOT TRUE
)
SELECT word, id, round
FROM tokens JOIN (SELECT word, max(round) AS round FROM tokens GROUP BY word) USING (word, round)
ORDER BY word, pos
"""

DECODE = """
SELECT word, string_agg(piece, '' ORDER BY pos) AS text FROM letters JOIN vocabulary USING (id) GROUP BY word
"""

#: Bytes from which a word is a very long one, and rounds of one query.
LONG_WORD, LONG_ROUNDS = 200, 16
#: Words of one query, text encoded at once, and runs of text and contracted words that a worker keeps.
QUERY_WORDS, BLOCK_BYTES, KEPT, KEPT_WORDS = 20_000, 2_000_000, 250_000, 600_000

_CODERS: dict[int, SqlBpe] = {}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class SqlBpe:
    """Encodes and decodes with one vocabulary; keeps the words that it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern, self.usual = ranks, regex.compile(pattern), pattern == SPLIT_PATTERN
        self.letters = np.array([ranks[bytes([i])] for i in range(256)], dtype="<u4")
        pairs = [
            (ranks[t[:i]] << 32 | ranks[t[i:]], rank)
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1})
        merges = pa.table([pa.array(c, pa.int64()) for c in zip(*pairs, strict=True)], ["both", "rank"])
        pieces = [t.decode("latin-1") for t in ranks]  # a character for each byte: SQL text holds any piece
        vocabulary = pa.table([pa.array(ranks.values(), pa.int32()), pa.array(pieces)], ["id", "piece"])
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("source", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _rows(self, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Fills the table ``letters`` with the ids of words of these lengths."""
        pos = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        word = np.repeat(np.arange(len(lengths)), lengths)
        columns = [pa.array(c.astype("i8")) for c in (word, pos, ids)]
        self.db.register("letters", pa.table(columns, ["word", "pos", "id"]))

    def _contract(self, words: list[bytes], query: str, rounds: int) -> list[bytes]:
        """Ids of words, as little-endian 32-bit numbers."""
        out, left = [b""] * len(words), np.arange(len(words))
        self._rows(np.fromiter(map(len, words), "i8"), self.letters[np.frombuffer(b"".join(words), "u1")])
        while len(left):
            found = self.db.sql(query.replace("$rounds", str(rounds))).to_arrow_table()
            word, ids, last = (found[c].to_numpy() for c in ("word", "id", "round"))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            place = left[word[first]]
            flat, ends = ids.astype("<u4").tobytes(), [*(4 * first).tolist(), 4 * len(ids)]
            for i, a, b in zip(place.tolist(), ends, ends[1:], strict=False):
                out[i] = flat[a:b]
            left = place[last[first] == rounds]
            if len(left):
                again = [out[i] for i in left]
                self._rows(np.fromiter(map(len, again), "i8") // 4, np.frombuffer(b"".join(again), "<u4"))
        return out

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Little-endian 32-bit ids of words of the split pattern."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        known = {w: self.words[w] for w in words if w in self.words}
        raw = {w: w.encode() for w in words if w not in known}
        found = {w: np.uint32(self.ranks[b]).tobytes() for w, b in raw.items() if b in self.ranks}
        rest = [w for w in raw if w not in found]
        for query, rounds, own in (
            (CONTRACT_LEFTMOST, LONG_WORD, [w for w in rest if len(raw[w]) < LONG_WORD]),
            (CONTRACT_ALL, LONG_ROUNDS, [w for w in rest if len(raw[w]) >= LONG_WORD]),
        ):
            if own:
                for part in (own[i : i + QUERY_WORDS] for i in range(0, len(own), QUERY_WORDS)):
                    found |= zip(part, self._contract([raw[w] for w in part], query, rounds), strict=True)
        self.words.update((w, found[w]) for w in rest if len(w) <= KEPT_LENGTH)
        return found | known

    def _split(self, run: str) -> list[str]:
        """Words of a run; the usual pattern keeps letters together, with the space before them."""
        if self.usual and run[run[0] == " " :].isalpha():
            return [run]
        return self.pattern.findall(run)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; a null text has none."""
        runs = [WORDS.findall(t) if t else [] for t in texts]
        if len(self.known) > KEPT:
            self.known.clear()
        new = {r: self._split(r) for r in set(chain.from_iterable(runs)).difference(self.known)}
        words = self.encode_words(list(set(chain.from_iterable(new.values()))))
        self.known.update((r, b"".join(map(words.__getitem__, w))) for r, w in new.items())
        out = [b"".join(map(self.known.__getitem__, r)) for r in runs]
        for r in new:
            if len(r) > KEPT_LENGTH:
                del self.known[r]
        return out

    def decode(self, lengths: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """The bytes of texts, from the number of ids of each and all their ids."""
        out = [b""] * len(lengths)
        self._rows(lengths, ids)
        found = self.db.sql(DECODE).to_arrow_table()
        for place, text in zip(found["word"].to_pylist(), found["text"].to_pylist(), strict=True):
            out[place] = text.encode("latin-1")
        return out


def _coder(content: bytes, pattern: str) -> SqlBpe:
    key = hash((content, pattern))
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = SqlBpe(read_ranks(content), pattern)
    return _CODERS[key]


def encode_documents(
    docs: DataFrame,
    ranks: bytes,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Token ids of each document: doc_id, ids (array of int), with ``decode`` also decoded.

    Null and empty texts have no ids.  Every row gives a row, repeats
    included; other columns are ignored.  Rows are encoded where they are read.
    ``decoded`` is what ``decode_documents`` adds, by the same worker in the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, pattern)
        for block in (b for batch in batches for b in slices(batch, "text", BLOCK_BYTES)):
            tokens = coder.encode(block["text"].to_pylist())
            coded = pa.RecordBatch.from_arrays([block["doc_id"], _id_lists(tokens)], ["doc_id", "ids"])
            yield _with_texts(coder, coded) if decode else coded

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, encode, "doc_id long, ids array<int>" + ", decoded binary" * decode)


def decode_documents(encoded: DataFrame, ranks: bytes, *, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes that ``ids`` stand for, to encoded documents."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, pattern)
        for batch in batches:
            yield _with_texts(coder, batch)

    return map_batches(encoded, decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def _with_texts(coder: SqlBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch with the texts that its ``ids`` stand for."""
    texts = coder.decode(np.diff(batch["ids"].offsets.to_numpy()), batch["ids"].flatten().to_numpy())
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def _id_lists(tokens: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(t) // 4 for t in tokens)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), dtype="<i4")))
