"""Token ids of whole texts, looked up word by word.

No token of a byte-level BPE vocabulary reaches across the start of a run of
white space, so a text's ids are the ids of its words (each with the white
space before it) put together.  Words repeat: every Python worker keeps the
ids of the words it has met, and the tokenizer only sees new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadra.llm.python_tasks import kept

#: Characters with Unicode's White_Space property, which the split patterns call white space.
WHITE = "\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
MARKS = ".,"
#: Words whose ids a worker keeps at once, and the longest word that it keeps.
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 40


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class WordEncoder:
    """Encodes texts with a ``tokenizers`` byte-level BPE model, as little-endian 32-bit ids."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.line, *marks = self._ids(["\n", *MARKS])
        self.marks = {mark: ids.tobytes() for mark, ids in zip(MARKS, marks, strict=True)}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in encoded]

    def _learn_marked(self, new: set[str]) -> dict[str, bytes]:
        """Ids of words; a full stop or comma after a letter is a token of its own, so the word before it may be known."""
        marked = {w: w[:-1] for w in new if w[-1] in MARKS and w[-2:-1].isalpha()}
        found = self._learn(list(new.difference(marked).union(marked.values()).difference(self.known)))
        for word, bare in marked.items():
            found[word] = (found.get(bare) or self.known[bare]) + self.marks[word[-1]]
        return found

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Ids of words, many to a call: a line end between two words is a token of its own."""
        plain = [w for w in new if w[0] == " " and len(w) > 1 and not w[1].isspace() or not w[0].isspace()]
        rest = list(set(new).difference(plain))
        found = dict(zip(rest, (ids.tobytes() for ids in self._ids(rest)), strict=True))
        groups = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        for words, ids in zip(groups, self._ids(["\n".join(g) for g in groups]), strict=True):
            ends = [*np.flatnonzero(ids == self.line).tolist(), len(ids)]
            flat, start = ids.tobytes(), 0
            for word, end in zip(words, ends, strict=True):
                found[word] = flat[4 * start : 4 * end]
                start = end + 1
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        words = [WORDS.findall(t) if t else [] for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        found = self._learn_marked(set(chain.from_iterable(words)).difference(self.known))
        self.known.update(found)
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for w in found:
            if len(w) > KEPT_LENGTH:
                del self.known[w]
        return out


def encoder(model: bytes) -> WordEncoder:
    """This worker's encoder of a model, kept from task to task."""
    return kept(("encoder", hash(model)), lambda: WordEncoder(model))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``most_bytes`` of ``column`` (one row at least)."""
    sizes = np.cumsum([0 if v is None else v for v in pc.binary_length(batch[column]).to_pylist()])
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end
