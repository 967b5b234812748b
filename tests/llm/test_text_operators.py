"""Text operators against brute force on small rows, odd ones included.

All texts, labels and tool calls are made up for these tests.
"""

import base64
import hashlib
import json
import os
import pickle
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylytics.llm import (byte_bpe, domain_mixing, exact_copies, fingerprints, graded_quality, repeated_lines,
                            repeated_passages, similar_sets, tool_calls, warc)
from staylytics.llm.text_arrays import word_hashes
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, n_words string, n_lines string, digest string, component string, bucket string"
WHITE = " \t\n\v\f\r"
LINE = "the same footer line that a great many pages carry along"


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 7))) for _ in range(4000)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 8, 60, 200]))) for _ in range(40)]
    rows = []
    for i in range(160):
        text = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 9])):
            text[rng.randrange(len(text))] = rng.choice(words)
        text = rng.choice([" ", "\t", " \n"]).join(text)
        rows.append((i * 3, text + ("\n" + LINE.upper() + " " if i % 9 == 0 else "")))
    long = " ".join(rng.choices(words, k=9000))
    return rows + [(1000, long), (1003, long + " end"), (1006, "x " * 300), (1009, ""), (1012, None), (1015, " \n\t"), (1018, "A b"),
                   (1021, "a B"), (1024, "lone" * 400), (3, rows[1][1]), (1009, "")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d", "e") for i, t in rows], SCHEMA).repartition(5)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def pairs(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("percent", [80, 85, 60])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    levels = rng.choice([16, 16, 40, 70, 110, 200], 1 << 25).astype(np.uint8)  # made up: many shingles are too common for a narrow domain
    common, missed = similar_sets.Commonness(levels, 1.0), 0
    for size in [*range(2, 70), *range(70, 900, 23)]:
        both = int(np.ceil(size * percent / 100))
        new = int(rng.integers(0, both * 100 // percent - size + 1)) if both * 100 // percent > size else 0
        values = rng.integers(0, 2**63, size + new, np.uint64)
        a, b = np.sort(values[:size]), np.sort(np.concatenate([values[:both], values[size:]]))
        assert 100 * both >= percent * (size + new)
        found, of = similar_sets.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), percent, common)
        missed += len(a) != len(b) and not len(np.intersect1d(found[of == 0], found[of == 1]))
        missed += len(a) == len(b) and both < size and not len(np.intersect1d(found[of == 0], found[of == 1]))
    assert missed == 0


def test_an_unrelated_text_with_a_repeated_id_stays_alone(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:99])), (2, "something else altogether in a few words"), (3, "more of these words")]
    got = pairs(similar_sets.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id", "n_shingles", "component_id")
    assert got == [(1, 96, 1), (2, 3, 2), (2, 95, 1), (3, 1, 3)]


def test_every_place_of_a_long_word_counts():
    a = bytearray(b"x" * 200_003)
    a[0], a[65536], a[131072] = b"abc"
    b = bytearray(a)
    b[0], b[65536] = a[65536], a[0]
    c = bytearray(a)
    c[65536], c[131072] = a[131072], a[65536]
    hashes = [int(word_hashes(np.frombuffer(bytes(x), np.uint8), np.array([0]))[0]) for x in (a, b, c)]
    assert len(set(hashes)) == 3


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_groups(docs, rows, width, percent):
    sets = defaultdict(set)
    for i, t in rows:
        w = words_of(fold(t))
        sets[i] |= {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    got = similar_sets.similar_groups(docs, width, percent)
    assert pairs(got, "doc_id", "n_shingles", "component_id") == sorted(((i, len(sets[i]), top(i)) for i, _ in rows), key=str)


def test_texts_four_fifths_alike_are_grouped(spark):
    words = [f"w{i}" for i in range(100)]
    edited = lambda n: " ".join(words[:100 - n] + [f"new{n}-{i}" for i in range(n)])
    # Of the runs of five words, 86 of 106 are common after ten new words, 85 of 107 after eleven.
    for n, component in ((10, 1), (11, 2)):
        docs = spark.createDataFrame([(1, " ".join(words)), (2, edited(n))], "doc_id long, text string")
        assert pairs(similar_sets.similar_groups(docs), "doc_id", "component_id") == [(1, 1), (2, component)]


def test_shared_passages_make_no_candidates(spark):
    passage = " ".join(f"p{i}" for i in range(100))
    docs = spark.createDataFrame([(i, passage + "".join(f" own{i}-{j}" for j in range(100))) for i in range(60)], "doc_id long, text string")
    common = spark.sparkContext.broadcast(similar_sets.count_shingles(docs, 5))
    assert similar_sets._candidate_links(docs, 5, 80, 4, common).isEmpty()


def test_near_copies_make_fewer_links_than_copies(spark):
    edited = lambda i, j: " ".join(f"w{i}-{k}" if k != 7 * j else f"new{i}-{j}" for k in range(200))
    docs = spark.createDataFrame([(20 * i + j, edited(i, j)) for j in range(20) for i in range(10)], "doc_id long, text string").repartition(8)
    common = spark.sparkContext.broadcast(similar_sets.count_shingles(docs, 5))
    assert similar_sets._candidate_links(docs, 5, 80, 16, common).count() < 100
    assert similar_sets.similar_groups(docs).select("component_id").distinct().count() == 10


def test_counts_of_few_shingles_are_sent_small(spark):
    docs = spark.createDataFrame([(i, f"a few words of text {i}") for i in range(50)], "doc_id long, text string")
    assert len(pickle.dumps(similar_sets.count_shingles(docs, 5))) < 1 << 20


def test_repeated_lines(docs, rows):
    key = lambda x: fold(x.strip(WHITE))
    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    want = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept), "d"))
    assert sum(w[3] for w in want) > 10
    got = repeated_lines.drop_repeated_lines(docs)
    assert pairs(got, "doc_id", "text", "n_lines", "n_dropped", "component") == sorted(want, key=str)


def test_exact_copies(docs, rows):
    strip = lambda t: (t or "").translate({ord(c): None for c in WHITE})
    groups = defaultdict(list)
    for i, t in rows:
        groups[strip(t)].append((-len(t or ""), i))
    want = [(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(strip(t).encode()).hexdigest())
            for i, t in rows for g in [groups[strip(t)]]]
    got = exact_copies.exact_copies(docs, batches=3)
    assert pairs(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(want, key=str)


def test_fuse_filter_holds_every_key():
    keys = np.random.default_rng(1).integers(0, 2**63, 30_000).astype(np.uint64)
    for n in (0, 1, 2, 50, 20_000):
        made = exact_copies.FuseFilter.build(keys[:n])
        assert made.has(keys[:n]).all()
        assert made.has(keys[20_000:]).mean() < 0.01


def test_repeated_passages(docs, rows):
    first, want = {}, []
    ordered = sorted(rows, key=lambda r: r[0])
    for i, t in ordered:
        w = words_of(t)
        for s in range(len(w) - 19):
            first.setdefault(tuple(w[s:s + 20]), (i, s))
    for i, t in ordered:
        w = words_of(t)
        gone = {k for s in range(len(w) - 19) if first[tuple(w[s:s + 20])] < (i, s) for k in range(s, s + 20)}
        want.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    got = repeated_passages.remove_repeated_passages(docs, filter_bits=1 << 12)
    assert pairs(got, "doc_id", "text", "n_words", "n_removed") == sorted(want, key=str)


def test_fingerprints(docs, rows):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, t in rows for w in [words_of(fold(t))]}
    marked = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("a")).dropDuplicates(["doc_id"])
    both = marked.crossJoin(marked.limit(12).select(F.col("doc_id").alias("other"), F.col("a").alias("b")))
    off = [abs(r.near - (len(sets[r.doc_id] & sets[r.other]) / len(sets[r.doc_id] | sets[r.other]) if sets[r.doc_id] | sets[r.other] else 1))
           for r in both.select("doc_id", "other", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert max(off) < 0.15 and sum(off) / len(off) < 0.03


def test_byte_bpe_equals_tiktoken(spark, docs, rows):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.with_decoded_text(byte_bpe.with_token_ids(docs, path), path)
    want = [(i, np.array(known.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows]
    assert sorted((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in got.collect()) == sorted(want)
    own = byte_bpe.ByteBpe(ranks)
    for text in ["it's I'LL 12½ a_b\x1c\x1d c\x85\x85 d\xa0　 e", " \n\n x  \t", "ab" * 900 + "!" * 700, "<|endoftext|>", "👩‍👩‍👧 ok"]:
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == known.encode_ordinary(text)


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://a.org/ x", b"same"), (2, None, b"same"), (3, "http://b.org", b""), (4, "http://c.org", bytes(range(256)) * 900)]
    marked = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, payload binary"))
    warc.write_warc(marked.select(F.col("page_id").cast("string").alias("record_id"), "record_type", F.col("url").alias("target_uri"),
                                  F.col("refers_to").cast("string").alias("refers_to"), F.lit("2024-01-01T00:00:00Z").alias("date"), "payload"),
                    str(tmp_path / "w"))
    # A plain, uncompressed file written by other software.
    (tmp_path / "w" / "other.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <9>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 2)
    got = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert got == {("1", "response", None, 4, b"same"), ("2", "revisit", "1", 4, None), ("3", "response", None, 0, b""),
                   ("4", "response", None, 230400, pages[3][2]), ("9", "warcinfo", None, 5, b"hello")}
    some = warc.read_warc(spark, str(tmp_path / "w"), payload=False).where("record_type = 'response'")
    assert pairs(some, "record_id", "payload") == [("1", None), ("3", None), ("4", None)]


def test_damaged_payloads_are_measured_as_they_are(spark, tmp_path):
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record = lambda i, kind, payload: (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{i}>\r\nWARC-Payload-Digest: sha1:{digest(b'whole')}\r\n"
                                       f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"
    # The second payload is damaged on purpose for this test: its header states the digest of the first.
    (tmp_path / "a.warc").write_bytes(record(1, "response", b"whole") + record(2, "response", b"who") + record(3, "revisit", b""))
    got = pairs(warc.measured(warc.read_warc(spark, str(tmp_path))), "record_id", "payload_bytes", "payload_digest")
    assert got == [("1", 5, digest(b"whole")), ("2", 3, digest(b"who")), ("3", 0, digest(b"whole"))]


def test_grades_on_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    grades, held = graded_quality.grades_of_labels(labels), F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = graded_quality.train_grades(docs, grades.where(~held), top=2)
    assert np.diff(model.thresholds).min() > 0
    scored = graded_quality.with_grades(docs, model).join(grades.where(held), "doc_id")
    right = scored.groupBy("grade").agg(F.avg(((F.col("top_chance") >= 0.5) == (F.col("grade") == 2)).cast("double"))).collect()
    assert all(share > 0.95 for _, share in right), right


def test_mixing_reaches_the_weights(spark):
    rng = random.Random(2)
    text = lambda kind: " ".join(rng.choices([f"{kind}{i}" for i in range(9)], k=rng.randint(5, 40)))
    docs = spark.createDataFrame([(i, text("ab"[i % 5 == 0]), "x") for i in range(400)] + [(None, None, "x"), (7, "", "x")], "doc_id long, text string, rate string")
    labelled = docs.where("doc_id < 100").select("doc_id", F.when(F.col("doc_id") % 5 == 0, "b").otherwise("a").alias("domain"))
    rates, mix = domain_mixing.mixed(docs, labelled, {"a": 0.5, "b": 0.5})
    shares = np.array(rates.selectExpr("sum(n_tokens * rate * posteriors[0])", "sum(n_tokens * rate * posteriors[1])").first())
    assert abs(shares / shares.sum() - 0.5).max() < 0.01
    assert mix.columns == docs.columns and mix.count() == rates.agg(F.sum("copies")).first()[0]
    assert domain_mixing.mixed(docs, labelled.limit(0), {"a": 1})[0].where("rate != 1").isEmpty()


def test_copies_of_one_text_are_rounded_each_by_itself(spark):
    docs = spark.createDataFrame([(i, "a b c" if i % 3 else f"x y z{i}") for i in range(600)], "doc_id long, text string")
    labelled = docs.where("doc_id < 90").select("doc_id", F.when(F.col("doc_id") % 3 == 0, "x").otherwise("a").alias("domain"))
    rates, mix = domain_mixing.mixed(docs, labelled, {"a": 0.5, "x": 0.5})
    rate, mean = rates.where("doc_id % 3 > 0").agg(F.avg("rate"), F.avg("copies")).first()
    assert 0.6 < rate < 0.9 and abs(mean - rate) < 0.1
    assert pairs(mix.groupBy("doc_id").count(), "doc_id", "count") == pairs(rates.where("copies > 0"), "doc_id", "copies")


def test_every_result_and_every_dependency_counts(spark, monkeypatch):
    monkeypatch.setattr(tool_calls, "HOT_ROWS", 20)
    # Made-up calls: d uses the results of a and c, which comes after b; h has many results.
    calls = spark.createDataFrame([(1, 0, "a", None), (1, 1, "b", None), (1, 2, "c", "b"), (1, 3, "d", "a"), (1, 3, "d", "c"), (1, 4, "h", "d"), (1, 5, None, "d")],
                                  "conv_id long, turn long, call_id string, after string").selectExpr("*", "'t' as tool", "'{}' as arguments")
    results = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), ("gone", "z"), (None, "n")] + [("h", str(i // 2)) for i in range(50)], "call_id string, content string")
    rows = tool_calls.linked_calls(calls, results, {"t": {}}).collect()
    assert {r.call_id: r.level for r in rows if r.call_id} == {"a": 0, "b": 0, "c": 1, "d": 2, "h": 3, "gone": None}
    got = sorted((str(r.call_id), r.status, json.loads(r.message)["result"] or "") for r in rows)
    assert got == sorted([("a", "ok", "x"), ("a", "ok", "y"), ("a", "ok", "y"), ("b", "no result", ""), ("c", "no result", ""),
                          ("d", "no result", ""), ("d", "no result", ""), ("gone", "no call", "z"), ("None", "no call", "n"), ("None", "no id", "")]
                         + [("h", "ok", str(i // 2)) for i in range(50)])


def test_tool_calls_are_ordered_and_checked(spark):
    calls = spark.createDataFrame(
        [(1, i, f"c{i}", f"c{i - 1}", "add", json.dumps({"y": 2, "x": i})) for i in range(70)]
        + [(2, 0, "p", "q", "add", "{}"), (2, 1, "q", "p", "add", "{}"), (2, 2, None, None, None, None), (2, 3, "r", None, "add", "{"),
           (2, 4, "s", None, "add", '{"x":"1"}'), (2, 5, "t", None, "add", '{"x":1,"z":1}'), (2, 6, "u", None, "sub", "{}"), (2, 7, "v", None, "add", "{}")],
        "conv_id long, turn long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([(f"c{i}", 'say "é"\n') for i in range(69)], "call_id string, content string")
    rows = tool_calls.linked_calls(calls, results, {"add": {"x": ("integer", True), "y": ("number", False)}}).collect()
    own = {r.call_id: r for r in rows}
    assert [own[f"c{i}"].level for i in range(70)] == list(range(70))
    assert own["c5"].message == '{"arguments":{"x":5,"y":2},"id":"c5","name":"add","result":"say \\"é\\"\\n"}'
    assert {k: own[k].status for k in own if k is None or k[0] != "c"} == {
        "p": "cycle", "q": "cycle", None: "no id", "r": "not JSON", "s": "argument x is not of type integer",
        "t": "unknown argument z", "u": "unknown tool", "v": "missing argument x"}
    assert own["c69"].status == "no result" and own["c1"].status == "ok"


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for made in (similar_sets.similar_groups(none), repeated_lines.drop_repeated_lines(none), exact_copies.exact_copies(none),
                 repeated_passages.remove_repeated_passages(none, filter_bits=1 << 12), byte_bpe.with_token_ids(none, path),
                 none.select(fingerprints.fingerprint(F.col("text"))),
                 graded_quality.with_grades(none, graded_quality.train_grades(none, none.selectExpr("doc_id", "0 as grade"), 2))):
        assert made.collect() == []


def test_a_mix_that_misses_its_targets_warns(spark):
    members = spark.createDataFrame([(10, [0.5, 0.5])] * 4, "n_tokens long, posteriors array<double>")  # made up: nothing tells the domains apart
    with pytest.warns(UserWarning, match="misses its target weights"):
        _, tokens = domain_mixing.fit_rates(members, {"a": 0.9, "b": 0.1}, ["a", "b"], max_steps=3)
    assert tokens == pytest.approx([20, 20])
