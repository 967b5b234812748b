"""Searches and resampling against brute force on small rows, odd ones included.

All texts and vectors are made up for these tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staylytics.llm import best_scores, ranked_search, target_resampling, vector_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, item_id string, rank string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcXYZ019éß漢", k=rng.randint(1, 6))) for _ in range(150)] + ["w" * 300]
    lines = [rng.choice(["", " ", "-"]) + rng.choice([" ", ", "]).join(rng.choices(words, k=rng.choice([0, 1, 1, 2, 5, 30]))) for _ in range(60)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.choice([1, 2, 6, 20])))) for i in range(120)]
    return rows + [(500, None), (501, ""), (502, " \n.\n"), (None, lines[3] + "\n" + lines[9]), (7, rows[8][1]), (7, rows[8][1]),
                   (503, "\n".join(rng.choices(lines, k=2000))), (504, "x" * 70_000 + " y\nz")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], DOCS).repartition(5)


def resampled(texts, target, percent, least):
    def features(text):
        w = words_of(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    s, t = Counter(), Counter()
    for _, text in texts:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, text in texts:
        own = features(text)
        weight = sum(map(gain, own))
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(own), weight, score, len(words_of(text)) >= least))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = order[:percent * len(order) // 100]
    return Counter([(*r[:4], n) for n, r in enumerate(drawn, 1)] + [(*r[:4], None) for r in list((Counter(rows) - Counter(drawn)).elements())])


@pytest.mark.parametrize("percent,least", [(5, 20), (60, 3)])
def test_resampling_equals_brute_force(spark, docs, texts, percent, least):
    target = [texts[3][1], texts[9][1][:50], None, "", "a b\nc"]
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, weight int")
    got = target_resampling.resampled(docs, wanted, percent, least)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == resampled(texts, target, percent, least)


def test_resampling_of_empty_tables(spark, docs):
    none = docs.limit(0)
    assert target_resampling.resampled(none, docs).count() == 0
    assert target_resampling.resampled(docs, none).count() == docs.count()


def test_crc_of_long_words():
    rng = np.random.default_rng(2)
    sizes = [1, 2, 255, 256, 257, 5000]
    data, ends = rng.integers(0, 256, sum(sizes)).astype(np.uint8), np.cumsum(sizes)
    got = target_resampling.word_crcs(data, ends - sizes, ends)
    assert got.tolist() == [zlib.crc32(data[e - n:e]) for e, n in zip(ends, sizes)]
    assert (target_resampling.followed(got[:1], np.array([5000])) ^ got[5:]).tolist() == [zlib.crc32(bytes(data[:1]) + bytes(data[-5000:]))]


def best_documents(texts, items, k):
    terms = [(i, Counter(words_of(t))) for i, t in texts]
    n, length = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    held = Counter(w for _, t in terms for w in t)
    out = []
    for item, text in items:
        found = []
        for i, tf in terms:
            m = 25 + 75 * tf.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m))
                        for w in words_of(text) if tf[w])
            if score > 0:
                found.append((-score, i is not None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def test_ranked_search_equals_brute_force(spark, docs, texts, monkeypatch):
    items = [(i, texts[i][1]) for i in range(0, 40, 3)] + [(100, None), (101, "..."), (102, "nowhere"), (None, texts[5][1]), (103, "y y Y z")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items + items[:2]], "item_id long, text string, doc_id int")
    for block in (1 << 14, 4):
        monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
        got = ranked_search.best_documents(docs, table)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == best_documents(texts, items, 10)
    assert ranked_search.best_documents(docs.limit(0), table).count() == 0
    assert ranked_search.best_documents(docs, table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=12) * 0.3).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # a vector that many rows share
    nan, inf = float("nan"), float("inf")
    return rows + [(2000, None), (2050, [0.1, None]), (2100, [nan] * 12), (2150, [inf] * 12), (2200, []), (2250, [1.0, 2.0]), (2251, [1e9] * 12),
                   (2300, [-0.0] * 12), (None, rows[3][1]), (50, rows[50][1])]


@pytest.mark.parametrize("cells", [256, 3])
def test_vector_search_equals_brute_force(spark, vectors, cells, monkeypatch):
    good = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q, a in good:
        if q is not None and q % 50 == 0:
            order = sorted((-sum(x * y for x, y in zip(a, b)), i is not None, i) for i, b in good if i != q)
            expected += [(q, rank, i, -score) for rank, (score, _, i) in enumerate(order[:5], 1)]
    table = spark.createDataFrame([(i, v, 3) for i, v in vectors], "vec_id long, embedding array<double>, score int").repartition(4)
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 100 if cells == 3 else 1 << 23)
    got = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), cells=cells)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_vector_search_of_few_rows(spark, vectors):
    table = spark.createDataFrame(vectors[:3], "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(table, table.where("vec_id = 0")).count() == 2
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
    assert vector_search.nearest_vectors(table, table.limit(0)).count() == 0


def test_bounds_spare_most_vectors():
    rng = np.random.default_rng(6)
    vectors = rng.integers(-100, 100, (3000, 16))
    cells = vector_search.Cells(vectors[::3], 32)
    upper, lower = cells.bounds(vectors[:10].astype(float), *cells.encode(vectors))
    scores = vectors[:10] @ vectors.T
    assert (lower <= scores).all() and (scores <= upper).all()
    best = best_scores.BestScores(10, 5)
    read = vector_search.read_by_bound(best, vectors[:10], 0, upper, lower, vectors, np.arange(3000))
    assert read < scores.size / 10
    assert best.scores.tolist() == np.sort(scores)[:, :-6:-1].ravel().tolist()


def test_scores_beyond_64_bits():
    big = np.array([[2**40, 2**40], [-2**40, -2**40]])
    assert vector_search.inner_products(big, big[[0, 0]]).tolist() == [2**63 - 1, -2**63]
    assert vector_search._matrix(pa.array([[1], [], [2, 3]], pa.list_(pa.int64())), 2).tolist() == [[1, 0], [0, 0], [2, 3]]
