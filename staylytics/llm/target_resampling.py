"""Draw the documents whose words resemble a target collection's.

A document's features are its runs of one to three words, hashed into buckets.
A bucket's gain compares how common it is among the target texts and among all
documents, and a document's weight is the sum over its features.  Noise that
depends on the document's id turns the highest scores into a random draw in
proportion to these weights.

Newlines cut texts into lines, and no feature of a line depends on its
surroundings.  So equal lines are looked at once and multiplied by how often they
occur; features that run over a newline are added apart.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.text_arrays import IS_MARK, parts, text_bytes, word_spans
from staylytics.session import new_run_folder

BUCKETS, LONGEST = 10_000, 3
#: Row n + 3 and byte b: what CRC-32 makes of b followed by n - 1 zero bytes.
_ZEROS = np.zeros((260, 256), np.uint32)
_ZEROS[:4] = np.arange(256, dtype=np.uint32) << np.array([24, 16, 8, 0], np.uint32)[:, None]
_ZEROS[4] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
for _n in range(5, 260):
    _ZEROS[_n] = _ZEROS[4][_ZEROS[_n - 1] & 255] ^ (_ZEROS[_n - 1] >> 8)
_LIMIT = len(_ZEROS) - 4
_EMPTY = np.array([zlib.crc32(bytes(n)) for n in range(_LIMIT + 1)], np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def followed(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 values moved on by ``lengths`` bytes.

    The CRC of two strings end to end is the first one's, moved on by the
    second's length, xor the second one's.
    """
    near = np.minimum(lengths, _LIMIT)
    out = _ZEROS[near + 3, crc & 255]
    for row, shift in ((2, 8), (1, 16), (0, 24)):
        out ^= _ZEROS[near + row, crc >> shift & 255]
    far = np.flatnonzero(lengths > _LIMIT)
    if len(far):
        out[far] = followed(out[far], lengths[far] - _LIMIT)
    return out


def word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, as ``zlib.crc32`` gives it."""
    lengths = ends - starts
    out, short = np.zeros(len(starts), np.uint32), np.flatnonzero(lengths <= _LIMIT)
    if len(short):
        n = lengths[short]
        first = np.cumsum(n) - n
        place = np.arange(n.sum()) - np.repeat(first, n)
        left = np.repeat(n, n) - place
        out[short] = np.bitwise_xor.reduceat(_ZEROS[left + 3, data[np.repeat(starts[short], n) + place]], first) ^ _EMPTY[n]
    for i in np.flatnonzero(lengths > _LIMIT):
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    return out


def feature_buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray,
                    apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of words within one group, and the index of each run's first word.

    ``apart`` limits them to runs whose first and last word differ in it.
    """
    wanted = [np.arange(max(len(starts) - n, 0)) for n in range(LONGEST)]
    wanted = [i[group[i] == group[i + n]] for n, i in enumerate(wanted)]
    if apart is not None:
        wanted = [i[apart[i] != apart[i + n]] for n, i in enumerate(wanted)]
    used = np.zeros(len(starts), bool)
    for n, i in enumerate(wanted):
        for k in range(n + 1):
            used[i + k] = True
    lengths = ends - starts
    alone, spaced = np.zeros((2, len(starts)), np.uint32)
    alone[used] = word_crcs(data, starts[used], ends[used])
    spaced[used] = followed(np.full(used.sum(), zlib.crc32(b" "), np.uint32), lengths[used]) ^ alone[used]
    found = []
    for n, i in enumerate(wanted):
        crc = alone[i]
        for k in range(1, n + 1):
            crc = followed(crc, lengths[i + k] + 1) ^ spaced[i + k]
        found.append(crc % BUCKETS)
    return np.concatenate(found).astype(np.int64), np.concatenate(wanted)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts and ends of the words, the text that each is in, and the first word of each text."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets, IS_MARK)
    return _LOWER[data], starts, ends, np.repeat(np.arange(len(column)), np.diff(first)), first


def _across_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the features that run over a newline, the text each is in, and the texts' numbers of words."""
    data, starts, ends, text, first = _words(column)
    buckets, at = feature_buckets(data, starts, ends, text, np.searchsorted(np.flatnonzero(data == 10), starts))
    return buckets, text[at], np.diff(first)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts in column ``text`` fall into each bucket.

    Spark groups equal lines first, partly before the shuffle, so that a line
    which a great many texts hold is no burden for one task.
    """
    def count(batches: Iterator[pa.RecordBatch], lines: bool) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in (p for b in batches for p in parts(b, "text")):
            if lines:
                data, starts, ends, line, _ = _words(part.column("text"))
                buckets, at = feature_buckets(data, starts, ends, line)
                np.add.at(total, buckets, part.column("repeats").to_numpy()[line[at]])
            else:
                total += np.bincount(_across_lines(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = texts.select(F.col("text").cast("string").alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("repeats"))
    found = (lines.mapInArrow(lambda b: count(b, True), "bucket long, n long")
             .union(texts.mapInArrow(lambda b: count(b, False), "bucket long, n long")))
    table = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down; one is added to all counts."""
    wanted, held = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * held / ((s + 1.0) * wanted)))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the features' gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b, "text")):
            texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
            split = pc.split_pattern(texts, "\n")
            lines = split.flatten().dictionary_encode()
            data, starts, ends, line, _ = _words(lines.dictionary)
            buckets, at = feature_buckets(data, starts, ends, line)
            of_line = np.zeros(len(lines.dictionary), np.int64)
            np.add.at(of_line, line[at], gains[buckets])
            weight = np.zeros(len(texts), np.int64)
            np.add.at(weight, pc.list_parent_indices(split).to_numpy(), of_line[lines.indices.to_numpy()])
            buckets, text, n = _across_lines(texts)
            np.add.at(weight, text, gains[buckets])
            features = sum(np.maximum(n - k, 0) for k in range(LONGEST))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (n, features, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by likeness to ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are not read.  Words are runs of ASCII letters and digits and of all
    other characters beyond ASCII, with A-Z lower-cased.  Returns one row for
    each row of ``docs``: doc_id, n_features, weight, score, and the rank of
    those drawn, from 1 for the highest score; equal scores go to the smaller
    doc_id.  ``seed`` and the doc_id alone decide the noise in the score.

    Null and blank texts have no features and the weight 0.  Rows that repeat a
    doc_id are documents of their own; a null doc_id gets the noise of an
    empty one and comes before others of equal score.  An empty target leaves
    the gains to the corpus alone, and an empty ``docs`` gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "resampling")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((draw.cast("double") + 0.5) / 2.0**32)))
    (with_weights(docs, bucket_gains(bucket_counts(target), bucket_counts(docs)))
     .select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("long"))
     .write.parquet(f"{folder}/scored"))

    # Each range of the order is numbered by itself and then moved on by the sizes of the ranges before it.
    order = [F.desc("long"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    (spark.read.parquet(f"{folder}/scored").repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
     .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered"))
    ordered = spark.read.parquet(f"{folder}/ordered").withColumn("range", F.shiftright("place", 33))
    before, starts = 0, []
    for number, size in sorted(map(tuple, ordered.where("long").groupBy("range").count().collect())):
        starts.append((number, before))
        before += size
    offsets = spark.createDataFrame(starts, "range long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return ordered.join(F.broadcast(offsets), "range", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("long") & (rank <= before * percent // 100), rank).alias("rank"))
