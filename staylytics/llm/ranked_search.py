"""Rank all documents for a set of short texts by the terms they share.

The items' terms form one automaton that every task runs over the documents'
texts, so no index of the documents is needed.  A space stands on both sides of
each term and for every run of text between terms, so only whole terms match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.best_scores import BestScores, ids_of, ranked
from staylytics.llm.text_arrays import IS_MARK, parts, text_bytes, word_spans
from staylytics.session import new_run_folder

#: Most items, and most bytes of their texts, that one scan of the documents looks for.
BLOCK_ITEMS, BLOCK_BYTES = 1 << 14, 1 << 25
#: Most scores that a task holds at once.
SCORES = 1 << 22

_FOLD = np.where(IS_MARK, 32, np.arange(256)).astype(np.uint8)
_FOLD[65:91] += 32


def folded(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as one string of bytes with a space around each, where each ends, and how many terms each has."""
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), *(pa.scalar(x, pa.large_string()) for x in ("", " ")))
    data, offsets = text_bytes(spaced)
    first = word_spans(data, offsets, IS_MARK)[2]
    return " " + _FOLD[data].tobytes().decode("latin-1"), offsets[1:], np.diff(first)


class ItemTerms:
    """The terms of a block of items, and which items hold each of them how often."""

    def __init__(self, texts: pa.Array):
        text, ends, n = folded(texts)
        self.terms, term = np.unique(np.array(text.split(), object), return_inverse=True) if n.sum() else (np.empty(0, object), np.empty(0, int))
        pair, self.repeats = np.unique(term * len(texts) + np.repeat(np.arange(len(texts)), n), return_counts=True)
        self.items, self.count = pair % max(len(texts), 1), len(texts)
        self.first = np.searchsorted(pair, np.arange(len(self.terms) + 1) * len(texts))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        made = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            made.add_word(f" {term} ", number)
        made.make_automaton()
        return made

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and count of each of the terms in each text, and the texts' numbers of terms of any kind."""
        text, ends, n = folded(texts)
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        pair, count = np.unique(np.searchsorted(ends, hits[:, 0]) * len(self.terms) + hits[:, 1], return_counts=True)
        return pair // len(self.terms), pair % len(self.terms), count, n

    def scores(self, text: np.ndarray, term: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
        """Sum of the values of each item's terms in each text, repeats included."""
        n = np.diff(self.first)[term]
        at = np.repeat(self.first[term] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        out = np.zeros(texts * self.count, np.int64)
        np.add.at(out, np.repeat(text, n) * self.count + self.items[at], np.repeat(value, n) * self.repeats[at])
        return out.reshape(texts, self.count)


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in parts(b, "text")):
        yield from (part.slice(i, rows) for i in range(0, len(part), rows))


def term_statistics(docs: DataFrame, shared) -> tuple[np.ndarray, int, int]:
    """How many documents hold each of the terms, how many hold any term at all, and all their terms counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        held = np.zeros(len(terms.terms) + 2, np.int64)
        for part in _slices(batches, 1 << 16):
            _, term, _, n = terms.found(part.column("text"))
            held[:-2] += np.bincount(term, minlength=len(terms.terms))
            held[-2:] += (n > 0).sum(), n.sum()
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "n"])

    table = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(shared.value.terms) + 2, np.int64)
    held[table["term"].to_numpy()] = table["n"].to_numpy()
    return held[:-2], int(held[-2]), int(held[-1])


def _search(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """item_id, doc_id and score of the best documents that each task has for each item."""
    context = docs.sparkSession.sparkContext
    shared, ids = context.broadcast(ItemTerms(items["text"].combine_chunks())), items["item_id"].combine_chunks()
    held, documents, length = term_statistics(docs, shared)
    weights = context.broadcast(np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, best = shared.value, weights.value, BestScores(len(ids), k)
        for part in _slices(batches, max(1, SCORES // len(ids))):
            text, term, count, n = terms.found(part.column("text"))
            spread = 25 + 75 * n * documents // max(length, 1)
            value = weight[term] * (10**9 * count // (1000 * count + 8 * spread[text]))
            scores = terms.scores(text, term, value, len(part))
            text, item = np.nonzero(scores >= np.maximum(best.limit, 1))
            best.add(item, scores[text, item], ids_of(part.column("doc_id"))[text])
        yield best.rows(ids, ["item_id", "doc_id", "score"])

    return docs.mapInArrow(score, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are not read.  Terms are runs of ASCII letters and
    digits and of all other characters beyond ASCII, with A-Z lower-cased.  A
    term counts more the fewer documents hold it, and its repeats in a document
    count less and less, the sooner the shorter the document is.  Returns
    item_id, rank from 1, doc_id and score; equal scores go to the smaller doc_id.

    Null and blank texts have no terms and are never found; items without terms
    find nothing.  Rows that repeat a doc_id are documents of their own.  Rows
    that repeat an item_id are one item with the least of their texts.  An empty
    table on either side gives an empty result.

    Items are looked for in blocks of a bounded size, one block after another,
    each with two scans of the documents.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "ranked-search")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    count, size = items.where("text is not null").agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(count / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    spark.createDataFrame([], "item_id long, doc_id long, score long").write.parquet(folder)
    for block in range(blocks):
        mine = items.where((F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) & F.col("text").isNotNull()).toArrow()
        if len(mine):
            _search(docs, mine, k).write.mode("append").parquet(folder)
    return ranked(spark.read.parquet(folder), "item_id", "doc_id", k)
