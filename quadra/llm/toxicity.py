"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

Marks are words and beginnings of words that toxic documents hold more often
than others.  A sentence with marks is offensive with probability
``sigmoid(bias + weights of its marks)``, and a document is toxic if at least
one of its sentences is (a noisy-or).
Training needs labels of documents only; scoring also says where the offence is.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.llm.python_tasks import kept, map_batches, send_package
from quadra.runtime import materialize

#: A sentence has 60 characters at least: shorter ones are read together with what follows.
SENTENCE = re.compile(r"(?s).{60,}?(?:[.!?\n]+|$)|.+")
WORD = re.compile(r"\w+")
#: Features are a word and its first letters, hashed to buckets.
BUCKETS = 1 << 22
PREFIXES = (4, 5, 6)
SCORE_TYPE = "struct<score: double, offences: array<struct<start: int, length: int, score: double>>>"


def word_features(word: str) -> list[int]:
    """Buckets of a word, case aside: the word itself and its first letters."""
    word = word.lower()
    parts = [f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each mark, and the log-odds of a sentence before its marks count."""

    weights: dict[int, float]
    bias: float


class _Features(dict):
    def __missing__(self, word: str) -> list[int]:
        self[word] = found = word_features(word)
        return found


class _Marks(dict):
    """The marks in each word met so far."""

    def __init__(self, marks: Container[int]):
        self.marks = marks

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = tuple(f for f in word_features(word) if f in self.marks)
        return found


def _marks(model: ToxicityModel) -> _Marks:
    """This worker's marks of words for a model, kept from batch to batch."""
    _, marks = kept(("marks", id(model)), lambda: (model, _Marks(model.weights)))  # with the model its id stays taken
    if len(marks) > 1_000_000:
        marks.clear()
    return marks


def marked_sentences(text: str, marks: _Marks) -> list[tuple[int, int, set[int]]]:
    """Start, length and marks of each sentence that has any."""
    if not any(map(marks.__getitem__, set(WORD.findall(text)))):
        return []
    spans = (m.span() for m in SENTENCE.finditer(text))
    found = ((a, b - a, {f for w in WORD.findall(text, a, b) for f in marks[w]}) for a, b in spans)
    return [s for s in found if s[2]]


def fit_noisy_or(
    documents: list[np.ndarray], labels: np.ndarray, n_marks: int, *, rounds: int = 200, decay: float = 5e-4
) -> np.ndarray:
    """Weight of each mark and the bias, by full-batch Adam steps.

    A document holds (sentence, mark) pairs, its sentences numbered from 0 without a gap.
    """
    n_sentences = np.array([int(d[-1, 0]) + 1 if len(d) else 0 for d in documents])
    first = np.cumsum(n_sentences) - n_sentences
    sentence = np.concatenate([d[:, 0] + at for d, at in zip(documents, first, strict=True)]).astype(np.int64)
    mark = np.concatenate([d[:, 1] for d in documents]).astype(np.int64)
    doc = np.repeat(np.arange(len(documents)), n_sentences)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    share = 0.5 * share + 0.5 / len(labels)  # between equal classes and equal documents
    theta = np.zeros(n_marks + 1)
    theta[-1] = -6.0
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = theta[-1] + np.bincount(sentence, theta[mark], minlength=len(doc))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(-1e-3 - np.bincount(doc, np.logaddexp(0, odds), minlength=len(labels)))
        pull = np.where(labels == 1, clean / (1 - clean), -1.0) * share
        by_sentence = chance * pull[doc]
        gradient = np.append(np.bincount(mark, by_sentence[sentence], minlength=n_marks), by_sentence.sum())
        gradient[:-1] -= decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta


def pick_marks(chosen: DataFrame, sizes: tuple[int, int], most_marks: int) -> list[int]:
    """Features that toxic documents hold more often than clean ones, beyond chance; the clearest come first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, found = _Features(), np.zeros((2, BUCKETS), dtype=np.int32)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
                found[label, list({f for w in set(WORD.findall(text.as_py() or "")) for f in features[w]})] += 1
        held = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (held, *found[:, held])], ["mark", "clean", "toxic"])

    counts = map_batches(chosen, count, "mark long, clean int, toxic int")
    counts = counts.groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n_clean, n_toxic = sizes
    rate = (F.col("clean") + F.col("toxic")) / F.lit(float(n_clean + n_toxic))
    chance = F.sqrt(F.greatest(rate * (1 - rate) * (1 / n_clean + 1 / n_toxic), F.lit(1e-12)))
    beyond = (F.col("toxic") / F.lit(float(n_toxic)) - F.col("clean") / F.lit(float(n_clean))) / chance
    clear = counts.withColumn("beyond", beyond).where("toxic >= 2 AND beyond > 2")
    return [r.mark for r in clear.orderBy(F.desc("beyond"), "mark").limit(most_marks).collect()]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_per_class: int = 3000,
    most_marks: int = 2000,
) -> ToxicityModel:
    """Trains on at most ``most_per_class`` documents of each label, picked by a hash of their id.

    Their whole texts are searched for at most ``most_marks`` features that tell
    toxic documents from clean ones; only sentences with such marks are weighed.

    Rows without an id or with a label other than 0 and 1 are left out; of
    repeated labels the larger counts.  Without labelled documents of both
    classes, as with empty tables, every document scores 0.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    picked = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most_per_class) for label in (0, 1)
    ]
    picked = [p.collect() for p in picked]  # bounded by most_per_class
    if not all(picked):
        return ToxicityModel({}, 0.0)
    sample = spark.createDataFrame(picked[0] + picked[1], known.schema)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = materialize(texts.join(F.broadcast(sample), "id").select("label", "text"))
    numbers = {m: i for i, m in enumerate(pick_marks(chosen, (len(picked[0]), len(picked[1])), most_marks))}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _Marks(numbers)
        for batch in batches:
            found = []
            for text in batch["text"]:
                own = enumerate(s for _, _, s in marked_sentences(text.as_py() or "", marks))
                found.append(np.array([(i, numbers[f]) for i, s in own for f in sorted(s)], dtype="<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], ["label", "marks"])

    rows = map_batches(chosen, find, "label int, marks binary").collect()
    if not numbers or not rows:
        return ToxicityModel({}, 0.0)
    documents = [np.frombuffer(r.marks, "<i4").reshape(-1, 2) for r in rows]
    *weights, bias = fit_noisy_or(documents, np.array([r.label for r in rows]), len(numbers)).tolist()
    return ToxicityModel(dict(zip(numbers, weights, strict=True)), bias)


def toxicity(model: ToxicityModel, text: Column, offence: float = 0.5) -> Column:
    """Score of a text from 0 to 1, and the sentences that score at least ``offence``, as a struct.

    A text without any mark, as a null or empty one, scores 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    send_package(SparkSession.active())

    @F.arrow_udf(SCORE_TYPE)
    def score(texts: pa.Array) -> pa.Array:
        weights, bias, marks = shared.value.weights, shared.value.bias, _marks(shared.value)
        scores, offences = [], []
        for text in texts:
            found = marked_sentences(text.as_py() or "", marks)
            odds = np.array([bias + sum(weights[f] for f in sorted(own)) for _, _, own in found])
            scores.append(float(-np.expm1(-np.logaddexp(0, odds).sum())))
            chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            offences.append([(found[i][0], found[i][1], float(chance[i])) for i in np.flatnonzero(chance >= offence)])
        part = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(offences, pa.list_(part))], ["score", "offences"])

    return score(text)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold of documents that is kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0
