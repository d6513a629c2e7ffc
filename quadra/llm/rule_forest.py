"""Quality rules: fixed limits on text statistics, then isolation forests on their rates.

An isolation forest splits random samples at random places; a document that
few splits set apart is unlike the rest.  Each aspect of the rules has a forest
of its own, and labelled documents tell from which anomaly on, if any, it means
poor quality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_batches
from quadra.llm.tokens import slices
from quadra.runtime import materialize

SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Documents under these limits fail without a look at the forests.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Rates that each forest looks at, as SQL over the statistics.
ASPECTS = {
    "wording": ["word_chars / n_words", "ln(1 + 100 * n_symbols / n_words)"],
    "repetition": ["n_dup_lines / n_lines", "n_repeat_words / n_words"],
}
#: Steps in which anomalies (0 to 1) are counted to find a threshold.
STEPS = 1000


def _codes(values: pa.Array) -> np.ndarray:
    """A number for each value, the same for equal ones."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def text_statistics(texts: list[bytes | None]) -> list[np.ndarray]:
    """The columns ``STATISTICS`` of texts in UTF-8.

    Words are runs of anything but ASCII white space.  ``n_lines`` counts lines
    with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in runs of three that the text has twice or more.
    """
    texts = [t or b"" for t in texts]
    split = [t.split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(texts))
    words = pa.array(chain.from_iterable(split), pa.binary())
    text = np.repeat(np.arange(len(texts)), n_words)
    chars = np.bincount(text, pc.utf8_length(words.cast(pa.string())).to_numpy(), minlength=len(texts))
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    code = _codes(words)
    start = np.flatnonzero(text[2:] == text[:-2])
    window = text[start]
    for i in range(3):
        window = _codes(pa.array(window * (len(words) + 1) + code[start + i]))
    again = start[np.bincount(window)[window] > 1]
    repeated = np.zeros(len(words), dtype=bool)
    for i in range(3):
        repeated[again + i] = True
    return [
        n_words,
        chars.astype(np.int64),
        np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], dtype=np.int64),
        np.fromiter(map(len, lines), np.int64, len(texts)),
        np.array([len(own) - len(set(own)) for own in lines], dtype=np.int64),
        np.bincount(text[repeated], minlength=len(texts)),
    ]


def _average_path(n: int) -> float:
    """Splits that set one of ``n`` rows apart on average."""
    return 0.0 if n < 2 else 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n


@dataclass(frozen=True)
class IsolationForest:
    """Trees as tables of nodes: column and place of the split, first child, and path length up to a leaf."""

    column: np.ndarray
    place: np.ndarray
    child: np.ndarray
    length: np.ndarray
    roots: np.ndarray
    usual: float

    @classmethod
    def grow(cls, rows: np.ndarray, *, trees: int = 100, sample: int = 64, seed: int = 1) -> IsolationForest:
        """Grows trees on random samples of the rows, to the depth of a balanced tree."""
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        deepest = math.ceil(math.log2(max(2, sample)))
        nodes: list[list[float]] = []
        roots = []
        for _ in range(trees):
            roots.append(len(nodes))
            nodes.append([])
            todo = [(roots[-1], rows[rng.choice(len(rows), sample, replace=False)], 0)]
            while todo:
                at, own, depth = todo.pop()
                low, high = own.min(axis=0), own.max(axis=0)
                uneven = np.flatnonzero(high > low)
                if depth == deepest or not len(uneven):
                    nodes[at] = [-1, 0.0, at, depth + _average_path(len(own))]
                    continue
                column = int(rng.choice(uneven))
                place = rng.uniform(low[column], high[column])
                child = len(nodes)
                nodes += [[], []]
                nodes[at] = [column, place, child, 0.0]
                below = own[:, column] <= place
                todo += [(child, own[below], depth + 1), (child + 1, own[~below], depth + 1)]
        column, place, child, length = np.array(nodes).T
        return cls(column.astype(int), place, child.astype(int), length, np.array(roots), _average_path(sample))

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; about half for ordinary rows, more for those that few splits set apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.column[at] >= 0).any():
                beyond = rows[every, self.column[at]] > self.place[at]
                at = np.where(inner, self.child[at] + beyond, at)
            total += self.length[at]
        return 2.0 ** (-total / len(self.roots) / max(self.usual, 1.0))


def first_rejected_step(good: np.ndarray, poor: np.ndarray, cost: float) -> int:
    """Step of anomaly from which documents go, from labelled counts by step; beyond all steps if none should.

    It has the largest share of poor documents caught less ``cost`` times the share of good ones
    lost; of several steps in a row that are as good, the middle one is taken.
    """
    if not good.sum() or not poor.sum():
        return len(good)
    caught, lost = (n[::-1].cumsum()[::-1] / n.sum() for n in (poor, good))
    gain = caught - cost * lost
    if gain.max() <= 0:
        return len(good)
    first = int(gain.argmax())
    worse = np.flatnonzero(gain[first:] < gain.max())
    return first + int((worse[0] if len(worse) else len(good) - first) - 1) // 2


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 20_000,
    cost: float = 5.0,
) -> DataFrame:
    """Statistics of every document and the verdict: doc_id, STATISTICS, base_failed, an anomaly per aspect, kept.

    The forests grow on at most ``sample_rows`` different rates, picked by their
    hash; thresholds come from all documents that ``labels`` marks good (1) or poor (0).
    ``cost`` weighs a good document lost against a poor one caught.

    Null, empty and short texts fail the fixed limits and have null anomalies, as
    have all where no document passes.  Without labels of both kinds, or if an
    aspect does not tell them apart, it rejects nothing.  Equal texts get equal
    verdicts.  Labels that are null or have no id are left out; of repeated ones
    the smaller counts.  Every row gives a row; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in slices(batch, "text")):
            columns = map(pa.array, text_statistics(block["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([block["doc_id"], *columns], ["doc_id", *STATISTICS])

    measured = map_batches(texts, measure, f"doc_id long, {', '.join(f'{s} long' for s in STATISTICS)}")
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    measured = materialize(measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats))

    rates = [F.when(~F.col("base_failed"), F.expr(rate)).alias(f"rate_{i}") for i, rate in enumerate(chain(*ASPECTS.values()))]
    names, plain = [f"rate_{i}" for i in range(len(rates))], measured.columns
    found = measured.where(~F.col("base_failed")).select(*rates).distinct()
    sample = np.array(found.orderBy(F.xxhash64(*names), *names).limit(sample_rows).collect(), dtype=float)
    ends = np.cumsum([len(r) for r in ASPECTS.values()])
    forests = {
        aspect: (end - len(ASPECTS[aspect]), end, IsolationForest.grow(sample[:, end - len(ASPECTS[aspect]) : end]))
        for aspect, end in zip(ASPECTS, ends, strict=True)
        if len(sample)
    }

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.stack([batch[n].to_numpy(zero_copy_only=False).astype(float) for n in names], axis=1)
            known = ~np.isnan(every).any(axis=1)
            scores = []
            for aspect in ASPECTS:
                anomaly = np.full(len(every), np.nan)
                if known.any():
                    first, end, forest = forests[aspect]
                    anomaly[known] = forest.anomaly(every[known, first:end])
                scores.append(pa.array(anomaly, from_pandas=True))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in plain), *scores], [*plain, *ASPECTS])

    schema = f"doc_id long, {', '.join(f'{s} long' for s in STATISTICS)}, base_failed boolean, {', '.join(f'{a} double' for a in ASPECTS)}"
    scored = materialize(map_batches(measured.select("*", *rates), score, schema))

    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    steps = F.explode(F.array(*[F.struct(F.lit(a).alias("aspect"), F.floor(F.col(a) * STEPS).alias("step")) for a in ASPECTS]))
    counts = scored.where(~F.col("base_failed")).join(known, "doc_id").select("label", steps.alias("at"))
    by_step = {a: np.zeros((2, STEPS + 1)) for a in ASPECTS}
    for r in counts.groupBy("label", "at.aspect", "at.step").count().collect():
        by_step[r.aspect][r.label, r.step] = r["count"]
    verdict = ~F.col("base_failed")
    for aspect, (poor, good) in by_step.items():
        verdict &= F.coalesce(F.floor(F.col(aspect) * STEPS) < first_rejected_step(good, poor, cost), F.lit(True))
    return scored.withColumn("kept", verdict)
