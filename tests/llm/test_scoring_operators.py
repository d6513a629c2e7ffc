"""Centroid clusters, importance draws and quality verdicts against brute force on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadra.llm.centroids import cluster_vectors, nearest
from quadra.llm.importance import crc32_of_all, importance_draw
from quadra.llm.rule_forest import IsolationForest, first_rejected_step, judge_documents

WORDS = "alpha Beta gamma delta été river Stone x9 light paper green".split()
ODD_TEXTS = [None, "", " \t\n", "a" * 5000, "word " * 30_000, "Z\x00z é漢🎉 \x1c!\x85a", "same line\n" * 40, "one two\n\n"]


def _texts():
    rnd = random.Random(3)
    own = ["\n".join(" ".join(rnd.choices(WORDS, k=rnd.randint(0, 12))) for _ in range(rnd.randint(1, 25))) for _ in range(150)]
    return own + own[:20] + ODD_TEXTS + ODD_TEXTS


def _documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    schema = "doc_id long, text string, n_words string, rank int, position int, label string"
    return spark.createDataFrame([(i, t, "w", 1, 2, "l") for i, t in rows], schema).repartition(3)


def test_nearest_centroids_equal_a_full_comparison():
    rng = np.random.default_rng(4)
    for k, dims, spread in ((1, 3, 5), (7, 2, 3), (40, 16, 200), (40, 64, 20)):
        centroids = rng.integers(-spread, spread, (k, dims))
        vectors = np.concatenate([rng.integers(-2 * spread, 2 * spread, (300, dims)), centroids])
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == distances.argmin(axis=1)).all()
        assert (distance == distances.min(axis=1)).all()


def _clusters(vectors, dims, k, rounds):
    """Rounds of plain comparisons: cluster, distance and centroid of each (id, vector) that counts."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def own(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        places = [own(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            members = [v for (_, v), place in zip(kept, places) if place == c]
            centroids[c] = [sum(x) // len(members) for x in zip(*members)] or centroids[c]
    found = [(i, *own(v)) for i, v in kept]
    return [(i, c, d, centroids[c], sum(e for _, e, b in found if b == c), sum(e for _, e, _ in found)) for i, d, c in found]


def test_clusters_equal_plain_rounds(spark):
    rnd = random.Random(6)
    vectors = [(i, [rnd.gauss(i % 4, 0.4) for _ in range(6)]) for i in range(120)]
    vectors += vectors[:10] + [(7, vectors[1][1]), (None, vectors[2][1])]  # repeated rows and ids, no id
    vectors += [(200, None), (201, []), (202, [1.0] * 5), (203, [None, *[1.0] * 5]), (204, [math.nan] * 6), (205, [math.inf] * 6)]
    rows = spark.createDataFrame([(i, v, 1, "d") for i, v in vectors], "vec_id long, embedding array<double>, cluster int, distance string")
    for k, rounds in ((5, 3), (500, 1)):
        found = cluster_vectors(rows.repartition(4), dims=6, k=k, rounds=rounds).collect()
        want = _clusters(vectors, 6, k, rounds)
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert cluster_vectors(rows.limit(0), dims=6).collect() == []
    assert cluster_vectors(rows.where("vec_id = 200"), dims=6).collect() == []


def test_column_wise_hashes_equal_the_plain_ones():
    values = [b"", b"a", b"ab", b"b", b"\x00\xff" * 40, *(t.encode() for t in WORDS), b"a" * 65, b"b" * 64]
    array = pa.array(values)
    assert crc32_of_all(array).tolist() == [zlib.crc32(v) for v in values]
    assert crc32_of_all(array.slice(3, 5)).tolist() == [zlib.crc32(v) for v in values[3:8]]


@pytest.mark.parametrize("longest_run", [1, 2])
def test_importance_draw_equals_a_plain_one(spark, longest_run):
    rows = [*enumerate(_texts()), (3, "alpha beta " * 15), (None, "gamma delta " * 15)]
    target = ["Alpha river river", None, "", "été x9 alpha"]
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]

    found = [(i, *features(t)) for i, t in rows]
    s, t = (Counter(b for _, own in texts for b in own) for texts in ([f[1:] for f in found], map(features, target)))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    want = []
    for i, n, own in found:
        noise = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        want.append([i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), None])
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0, r[3], r[1]))
    for place, r in enumerate(able[: len(able) * 30 // 100], 1):
        r[5] = place

    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    docs = _documents(spark, rows)
    options = {"percent": 30, "longest_run": longest_run, "buckets": 500}
    assert sorted(map(str, map(list, importance_draw(docs, wanted, **options).collect()))) == sorted(map(str, want))
    assert importance_draw(docs.limit(0), wanted, **options).collect() == []
    assert importance_draw(docs, wanted.limit(0), **options).count() == len(rows)


def _statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    times = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_verdicts(spark):
    rnd = random.Random(8)
    letters = "abcdefghijklmnop"
    plain = [" ".join("".join(rnd.choices(letters, k=rnd.randint(3, 8))) for _ in range(rnd.randint(60, 90))) for _ in range(300)]
    marked = [t.replace(" ", " ## ", 40) for t in plain[:30]]  # made-up poor texts: many symbols
    rows = [*enumerate(plain + marked), *((1000 + i, t) for i, t in enumerate(_texts())), (5, plain[5]), (None, plain[6])]
    labels = [(i, int(i < 300)) for i in range(0, 330, 2)] + [(1, None), (None, 0), (2, 1)]
    known = spark.createDataFrame([(i, q, "x") for i, q in labels], "doc_id long, quality int, text string")
    docs = _documents(spark, rows)
    found = judge_documents(docs, known).collect()
    assert sorted(str(tuple(r)[:8]) for r in found) == sorted(str((i, *_statistics(t))) for i, t in rows)
    kept = {r.doc_id: r.kept for r in found}
    assert sum(kept[i] for i in range(300)) >= 297 and not any(kept[i] for i in range(300, 330))
    assert all(r.wording is None and not r.kept for r in found if r.base_failed)
    unjudged = judge_documents(docs, known.where("quality = 1")).collect()
    assert all(r.kept != r.base_failed for r in unjudged)
    assert judge_documents(docs.limit(0), known).collect() == []
    assert judge_documents(docs.where("doc_id >= 1170"), known.limit(0)).count() > 0


def test_isolation_forest_sets_outliers_apart():
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.normal(0, 1, (2000, 2)), [[9.0, 9.0], [-8.0, 7.0]]])
    anomaly = IsolationForest.grow(rows).anomaly(rows)
    assert anomaly[-2:].min() > np.quantile(anomaly[:-2], 0.99)
    assert IsolationForest.grow(rows[:1]).anomaly(rows).max() <= 1
    assert first_rejected_step(np.array([5, 5, 0]), np.array([0, 1, 9]), 5.0) == 2
    assert first_rejected_step(np.array([5, 5, 0]), np.array([0, 0, 0]), 5.0) == 3
    assert first_rejected_step(np.array([9, 0, 0, 0, 0]), np.array([0, 0, 0, 0, 9]), 5.0) == 2
