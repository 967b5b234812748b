"""Remove word passages that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.seen_filters import seen_filters
from staylytics.llm.text_arrays import U64, mix, parts, text_bytes, window_hashes, word_hashes, word_spans


def _positions(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word, its text and its place in the text."""
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return of, np.arange(first[-1]) - first[of]


def _earliest(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have no earlier entry of the same hash, and which have one."""
    order = np.lexsort((places, ids, hashes))
    h, i, p = hashes[order], ids[order], places[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(h) else order
    return order[new], order[(i != i[head]) | (p != p[head])]


def _dealt(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix(hashes) >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)


def _runs(ids: np.ndarray, places: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where entries stop following on from the last one in the same document and group."""
    new = np.ones(len(ids), bool)
    new[1:] = (np.diff(ids) != 0) | (np.diff(places) != 1) | (np.diff(group) != 0)
    return np.flatnonzero(new)


def _packed(group: np.ndarray, ids: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> list[tuple]:
    """One row a group: its hashes, and runs of entries as ids, first places and counts."""
    order = np.lexsort((places, ids, group))
    group, ids, places = group[order], ids[order], places[order].astype(np.int64)
    begins = _runs(ids, places, group)
    counts = np.diff(np.append(begins, len(ids))).astype(np.uint32)
    cuts = np.flatnonzero(np.diff(group[begins], prepend=-1)) if len(begins) else []
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(begins)]):
        some = begins[a:b]
        own = None if hashes is None else hashes[order[some[0]:some[-1] + counts[b - 1]]].tobytes()
        rows.append((int(group[some[0]]), own, ids[some].tobytes(), places[some].astype(np.uint32).tobytes(), counts[a:b].tobytes()))
    return rows


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all rows: ids, first places and counts."""
    return tuple(np.frombuffer(b"".join(rows[c]), t) for c, t in (("ids", np.int64), ("places", np.uint32), ("counts", np.uint32)))


def remove_repeated_passages(docs: DataFrame, width: int = 20, filter_bits: int = 1 << 28) -> DataFrame:
    """Remove every word covered by ``width`` words in a row that also start earlier.

    ``docs`` needs ``doc_id`` and ``text``.  A run of ``width`` words of one
    document is a repeat if the same words start earlier: in a smaller doc_id,
    or further up in the same document.  All repeats are found in the texts as
    they came, then their words are removed together.  Returns the columns of
    ``docs`` with the words left, joined by single spaces, as ``text``, and
    n_words (before) and n_removed, which replace columns of these names.

    Null and blank texts have no words.  Rows that share a doc_id count as
    copies of one document: what is removed from one is removed from all, and
    none is earlier than another.  A null doc_id counts as the smallest one.

    Texts are indexed in blocks of half the width that do not overlap, and
    every rolling block of all texts is looked up in the index, a Bloom filter
    of a fixed size.  A repeat always contains such a hit that is not the block
    itself.  Hits are extended to whole runs of ``width`` words, which are sent
    to be compared by their 64-bit hashes; the earliest stays.  Within a batch
    only the earliest run of each kind is sent, so a passage that is in every
    document costs one entry a batch.
    """
    spark, half = docs.sparkSession, width // 2
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
    texts = docs.select("__id", F.col("text").cast("string").alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b, "text")):
            data, offsets = text_bytes(part.column("text"))
            starts, _, first = word_spans(data, offsets)
            of, place = _positions(first)
            whole = np.flatnonzero((place % half == 0) & (place + half <= np.diff(first)[of]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(word_hashes(data, starts), half)[whole].view(np.int64))], ["hash"])

    index = spark.sparkContext.broadcast(seen_filters(texts.mapInArrow(blocks, "hash long"), filter_bits, 1))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = index.value
        for part in (p for b in batches for p in parts(b, "text")):
            data, offsets = text_bytes(part.column("text"))
            starts, _, first = word_spans(data, offsets)
            of, place = _positions(first)
            left, words = np.diff(first)[of] - place, word_hashes(data, starts)
            rolling = window_hashes(words, half)
            aligned = place[:len(rolling)] % half == 0
            hit = np.where(aligned, twice.has(rolling), once.has(rolling)) & (left[:len(rolling)] >= half)
            hits = np.concatenate([[0], np.cumsum(hit)])
            run = np.flatnonzero(left >= width)
            run = run[hits[run + width - half + 1] > hits[run]]
            found, ids, at = (window_hashes(words, width)[run], part.column("__id").to_numpy()[of[run]], place[run])
            sent, repeats = _earliest(found, ids, at)
            # Neighbouring runs mostly share their least block, and so travel together.
            least = rolling[run[sent]]
            for j in range(1, width - half + 1):
                least = np.minimum(least, rolling[run[sent] + j])
            rows = _packed(_dealt(least, buckets), ids[sent], at[sent], found[sent])
            rows += [(-1 - g, *x) for g, *x in _packed(ids[repeats] % buckets, ids[repeats], at[repeats])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] + [pa.binary()] * 4)],
                                                 ["bucket", "hashes", "ids", "places", "counts"])

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return rows.assign(owner=-1 - rows["bucket"])[["owner", "ids", "places", "counts"]]
        ids, at, counts = _unpacked(rows)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ids, at = np.repeat(ids, counts), np.repeat(at, counts) + within
        _, repeats = _earliest(np.frombuffer(b"".join(rows["hashes"]), U64), ids, at)
        found = _packed(ids[repeats] % buckets, ids[repeats], at[repeats])
        return pd.DataFrame([(g, *x) for g, _, *x in found], columns=["owner", "ids", "places", "counts"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids, at, counts = _unpacked(rows)
        order = np.argsort(ids, kind="stable")
        ids, runs = ids[order], np.stack([at, counts], 1)[order]
        cuts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        return pd.DataFrame({"__id": ids[cuts], "__runs": [runs[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(ids)])]})

    repeats = (texts.mapInArrow(probe, "bucket long, hashes binary, ids binary, places binary, counts binary")
               .groupBy("bucket").applyInPandas(meet, "owner long, ids binary, places binary, counts binary")
               .groupBy("owner").applyInPandas(gather, "__id long, __runs binary"))

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def keep(column: pa.Array, repeated: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, runs in zip(column, repeated):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if runs.is_valid:
                at, count = np.frombuffer(runs.as_buffer(), np.uint32).reshape(-1, 2).T.astype(np.int64)
                at, end = np.minimum(at, len(words)), np.minimum(at + count + width - 1, len(words))
                change = np.bincount(at, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                          ["text", "n_words", "n_removed"])

    done = docs.join(repeats, "__id", "left").withColumn("__kept", keep(F.col("text").cast("string").cast("binary"), "__runs"))
    return (done.withColumns({c: F.col(f"__kept.{c}") for c in ("text", "n_words", "n_removed")})
            .drop("__id", "__runs", "__kept"))
