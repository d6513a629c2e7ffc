"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies
from quadra.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents, read_ranks
from quadra.llm.components import components
from quadra.llm.fingerprints import fingerprint_edits
from quadra.llm.packing import pack_documents
from quadra.llm.repeats import remove_repeats
from quadra.llm.set_join import _stands, shingles, similar_documents
from quadra.llm.sharding import communication_matrix, write_shards
from quadra.llm.suffixes import sorted_suffixes
from quadra.llm.token_files import COUNTS, pack_ids, token_file_round_trip, unpack_ids
from quadra.llm.tokens import tokenizer_file
from quadra.llm.toxicity import toxicity, train_toxicity
from quadra.llm.vectors import vector_groups
from quadra.llm.warc import read_records, write_archives

SCHEMA = "doc_id long, text string, id int, mark string, row int"  # with columns that operators use themselves
WORDS = "alpha beta gamma delta river stone cloud light paper green seven maple".split()


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, odd characters, nulls and a very long word."""
    rnd = random.Random(5)
    base = [" ".join(rnd.choice(WORDS) + rnd.choice(["", ",", "."]) for _ in range(rnd.randint(1, 120))) for _ in range(40)]
    near = [b.replace("stone", "Stone", 1) + " end" for b in base[:10]]
    passage = " ".join(rnd.choice(WORDS) for _ in range(30))
    mixed = [f"{b[:50]} {passage} {b[50:]}" for b in base[10:20]]
    odd = [None, "", " ", "\n\n  x\t", "a" * 3000, "é漢🎉" * 60, "don't  we'll\r\n 123,4", "\x1c!\x1f a", "one two"]
    return base + base[:5] + near + mixed + odd + odd


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 1, "m", 2) for k, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_sql_bpe_equals_the_library(docs, texts, empty):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    found = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    assert encode_documents(empty, ranks).count() == 0


def _ids(texts, end):
    model = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    return {k: [*model.encode(t or "", add_special_tokens=False).ids, end] for k, t in texts.items()}


def test_packing_holds_every_id_once(docs, texts, empty):
    want, model = _ids(texts, 0), tokenizer_file("byte_bpe_50k.json")
    pieces = pack_documents(docs, model).collect()
    got = {k: {} for k in want}
    windows = {}
    for p in pieces:
        ids = np.frombuffer(bytes(p.tokens), "<u4").tolist()
        got[p.doc_id] |= dict(enumerate(ids, p.start))
        windows.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    assert {k: [v[i] for i in range(len(v))] for k, v in got.items()} == want
    assert sum(n for w in windows.values() for _, n in w) == sum(map(len, want.values()))
    for w in windows.values():
        w.sort()
        assert [o for o, _ in w] == [sum(n for _, n in w[:i]) for i in range(len(w))]
        assert sum(n for _, n in w) <= 1024
    assert pack_documents(empty, model).count() == 0


def test_step_groups_are_of_equal_size_across_partitions(docs):
    packed = pack_documents(docs.repartition(6), tokenizer_file("byte_bpe_50k.json"), step_tokens=2048).collect()
    windows = {p.sequence_id: (p.window, p.step_group) for p in packed}
    assert len({(p.sequence_id, p.step_group) for p in packed}) == len(windows)
    tiers = Counter(window for window, _ in windows.values())
    assert len(tiers) > 1
    for tier, n in tiers.items():
        sizes = Counter(group for window, group in windows.values() if window == tier).values()
        assert len(sizes) == -(-n * tier // 2048) and max(sizes) - min(sizes) <= 1
    assert len({group for _, group in windows.values()}) == sum(-(-n * tier // 2048) for tier, n in tiers.items())


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for ids in ([], [0], [2**64 - 1, 15 << 60, 15 << 60, 1], rng.integers(0, 50257, 5000), [0] * 500):
        ids = np.array(ids, dtype=np.uint64)
        assert (unpack_ids(pack_ids(ids)) == ids).all()


def test_simple8b_words_follow_each_other_at_any_length():
    rng = np.random.default_rng(1)
    for n in range(1, 70):
        ids = rng.integers(0, 2**60, n, dtype=np.uint64) >> rng.integers(0, 60, n).astype(np.uint64)
        words = pack_ids(ids)
        counts = COUNTS[(words >> np.uint64(60)).astype(np.int64)]
        assert counts.sum() == n and (unpack_ids(words) == ids).all()


def test_token_files_keep_order_and_ids(docs, texts, empty):
    want, model, start = _ids(texts, 2), tokenizer_file("byte_bpe_50k.json"), 0
    for r in sorted(token_file_round_trip(docs, model).collect(), key=lambda r: r.doc_id):
        assert (r.start, np.frombuffer(bytes(r.tokens), "<u4").tolist()) == (start, want[r.doc_id])
        start += len(want[r.doc_id])
    assert start == sum(map(len, want.values()))
    assert token_file_round_trip(empty, model).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for _ in range(30):
        strings = [bytes(rng.integers(97, 99, rng.integers(0, 9)).astype("u1")) for _ in range(5)]
        table = np.array([list(s.rjust(9, b"\0")) for s in strings], dtype=np.uint8)
        owner, size, _ = sorted_suffixes(table, np.array([len(s) for s in strings]))
        got = [strings[o][len(strings[o]) - n :] for o, n in zip(owner, size, strict=True)]
        assert got == sorted(s[i:] for s in strings for i in range(len(s) + 1))


def test_repeats_are_removed_byte_by_byte(docs, texts, empty):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    first = {}
    for k in sorted(raw):
        for i in range(len(raw[k]) - 49):
            first.setdefault(raw[k][i : i + 50], k)
    for r in remove_repeats(docs).select("row.doc_id", "row.mark", "cut.*").collect():
        gone = np.zeros(len(raw[r.doc_id]), dtype=bool)
        for i in range(len(gone) - 49):
            if first[raw[r.doc_id][i : i + 50]] < r.doc_id:
                gone[i : i + 50] = True
        assert bytes(r.kept) == bytes(np.frombuffer(raw[r.doc_id], "u1")[~gone])
        assert (r.n_bytes, r.n_removed, r.mark) == (len(gone), gone.sum(), "m")
    assert remove_repeats(empty).count() == 0


def test_similar_documents_equal_all_pairs(docs, texts, empty):
    sets = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert similar_documents(empty).count() == 0


def test_shingles_take_bounded_memory():
    texts = [" ".join(f"{WORDS[(i + k) % 12]}{k}" for k in range(300)).encode() for i in range(1000)]  # made up
    tracemalloc.start()
    shingles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(map(len, texts))


def test_a_set_stands_once_under_a_shingle(spark):
    # Made-up meetings: two sets under the first shingle, three under the second.
    rows = [(s, node, node, 1, 9, 9, 0) for s, node in [(1, 10), (1, 11), (2, 10), (2, 12), (2, 13)]]
    apart = spark.createDataFrame(rows, "shingle long, node long, component long, members int, size long, room long, single long")
    found = Counter((r.shingle, r.y.node) for r in _stands(apart, 1).collect())
    assert found == dict.fromkeys([(1, 10), (1, 11), (2, 10), (2, 12), (2, 13)], 1)


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    # Made-up texts: copies and near copies whose ids are null or repeated.
    a, b, c, d = (" ".join(f"{w}{k}" for k in range(40)) for w in "abcd")
    rows = [(None, a), (None, a), (None, f"{a} end"), (7, b), (7, b), (7, f"{b} end"), (None, c), (9, c), (8, c), (7, d)]
    table = spark.createDataFrame([*rows, (None, ""), (None, ""), (None, None)], "doc_id long, text string").repartition(3)
    left = drop_near_copies(spark, table, "")
    assert left.columns == table.columns
    found = Counter((r.doc_id, (r.text or "")[:1]) for r in left.collect())
    assert found == {(None, "a"): 1, (7, "b"): 1, (8, "c"): 1, (7, "d"): 1, (None, ""): 3}


def test_shards_have_exact_sizes(spark, docs, texts, empty, workdir):
    rows = write_shards(docs, f"{workdir}/shards", 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {r.id: r.text for r in rows} == texts
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    matrix = communication_matrix(np.random.default_rng(3), [500, 300, 0], [200, 200, 400])
    assert matrix.sum(axis=1).tolist() == [500, 300, 0] and matrix.sum(axis=0).tolist() == [200, 200, 400]


def test_fingerprints(docs, texts, empty):
    found = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    ids = sorted(texts)
    for a, b in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, after = texts[a] or "", texts[b] or ""
        half = len(text) // 2
        assert found[a].edited == text[: len(text) - half] + after[:half]
        assert 0 <= found[a].near_next <= 1 and found[a].n_chars == len(text)
    assert all(found[i].fingerprint == found[i + 40].fingerprint for i in range(5))  # exact copies
    assert np.mean([r.near_edited - r.near_next for r in found.values()]) > 0.2
    assert fingerprint_edits(empty).count() == 0


def test_toxicity_is_learned_from_documents(spark):
    # Made-up sentences; "zorgle" stands for an insult.
    rnd = random.Random(2)
    rows = []
    for k in range(300):
        words = [rnd.choice(WORDS) for _ in range(60)]
        if k % 3 == 0:
            words[rnd.randrange(60)] = "zorgle"
        rows.append((k, " ".join(words) + ".", int(k % 3 == 0)))
    table = spark.createDataFrame([*rows, (300, None, 0), (301, "", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.where("doc_id < 200").select("doc_id", "toxic"))
    found = {r.doc_id: r.t for r in table.select("doc_id", toxicity(model, table.text).alias("t")).collect()}
    assert all((found[k].score >= 0.5) == bool(y) for k, _, y in rows if k >= 200)
    part = found[201].offences[0]
    assert "zorgle" in rows[201][1][part.start : part.start + part.length]
    assert found[300].score == found[301].score == 0


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {31: 30}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16))
    rows = [(i, [float(x) for x in centres[i % 8] + rng.normal(size=16) * 0.12], i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 1), (204, rows[1][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(table).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, y in rows if i <= 200}
    label = {i: y for i, _, y in rows}
    near = {i: [j for j in good if j != i and label[i] == label[j] and good[i] @ good[j] >= 0.98] for i in good}
    assert {i: found[i][0] for i in good} == {i: len(n) for i, n in near.items()}
    assert all(found[i] == (0, i) for i in (201, 202, 203, 204))
    for i in good:
        assert all(found[i][1] == found[j][1] for j in near[i])


def test_archives_store_equal_payloads_once(spark, workdir):
    page = "<p>made-up page</p>" * 20
    rows = [(3, "http://a/\n", page), (1, None, page), (2, "http://b", page), (4, "http://c", "short"), (5, "u", "short")]
    table = spark.createDataFrame([*rows, (6, "u", None), (7, "é", "漢" * 90)], "page_id long, url string, html string")
    index = write_archives(table, f"{workdir}/archives", "2020-01-01T00:00:00Z")
    found = {r.page_id: r for r in read_records(index, f"{workdir}/archives").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if r.record_type == "revisit"} == {
        2: ("revisit", 1),
        3: ("revisit", 1),
    }
    assert all(r.payload_bytes == len((t or "").encode()) for k, _, t in table.collect() for r in [found[k]])
    assert found[3].payload_digest == hashlib.sha256(page.encode()).hexdigest() and bytes(found[1].payload) == page.encode()
    some = read_records(index.where("page_id IN (1, 7)"), f"{workdir}/archives")
    assert {r.page_id for r in some.collect()} == {1, 7}
    none = write_archives(table.limit(0), f"{workdir}/none", "2020-01-01T00:00:00Z")
    assert read_records(none, f"{workdir}/none").count() == 0
