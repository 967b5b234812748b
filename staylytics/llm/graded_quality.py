"""Grade documents by ordinal regression on hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.text_arrays import U64, mix, parts, text_bytes, word_hashes, word_spans

SLOTS = 1 << 22
_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES | 32, np.arange(97, 123)) | (_BYTES >= 128)
_UPPER = np.isin(_BYTES, np.arange(65, 91))
_MARK = ~_LETTER & (_BYTES > 32) & (_BYTES < 127)


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of each text, and where each text's begin.

    Features are lower-cased words without ASCII punctuation, the first four
    bytes of each, which inflected forms share, and, in steps, the text's share of
    distinct words, capitals and punctuation, its words' mean length, its size,
    and how often a word repeats the one before it or punctuation marks double.
    """
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(np.where(_MARK[data], 32, data).astype(np.uint8), offsets)
    words, n = word_hashes(np.where(_MARK[data], 32, data).astype(np.uint8), starts, lower=True), np.diff(first)
    stems = np.zeros(len(starts), U64)
    for k in range(4):
        byte = data[np.minimum(starts + k, len(data) - 1)].astype(U64)
        stems = stems * U64(256) + np.where(starts + k < ends, np.where(_UPPER[byte.astype(np.int64)], byte + U64(32), byte), U64(0))
    stems = mix(stems + U64(1 << 40))
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])], float)
    size = np.maximum(np.diff(offsets), 1)
    long = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[first]) / np.maximum(n, 1)
    again, double = np.zeros(len(words) + 1), np.zeros(len(data))
    again[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else again[2:]
    double[1:] = _MARK[data[1:]] & _MARK[data[:-1]]
    often = lambda x: np.minimum(np.ceil(10 * x / np.maximum(n, 1)), 3)  # few steps, so that each has many texts to learn from
    shape = np.stack([distinct / np.maximum(n, 1) * 10, total(_UPPER[data]) / size * 20, total(_MARK[data]) / size * 20,
                      np.minimum(long, 30), np.log2(n + 1),
                      often(again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]), often(total(double))], 1).astype(np.int64)
    shape = mix(shape.astype(U64) + (np.arange(shape.shape[1], dtype=U64) << U64(32)))
    slots = [np.unique(np.concatenate([words[a:b], stems[a:b], s]) & U64(SLOTS - 1)) for a, b, s in zip(first[:-1], first[1:], shape)]
    return (np.concatenate(slots).astype(np.int64) if slots else np.empty(0, np.int64)), np.cumsum([0, *map(len, slots)])


@dataclass
class GradeModel:
    """P(grade > j) = logistic(score - thresholds[j]), with one score for all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, slots: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """P(grade > j) of each text for each threshold."""
        sums = np.diff(np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=np.float64)])[begins])
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -40, 40)))


def _blocks(slots: np.ndarray, begins: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots in blocks of a bounded size, each with the index of the text it is from."""
    for i in range(0, len(slots), size):
        some = slots[i:i + size]
        yield some, np.searchsorted(begins, np.arange(i, i + len(some)), "right") - 1


def informative_slots(slots: np.ndarray, begins: np.ndarray, grades: np.ndarray, share: np.ndarray,
                      min_docs: int, min_deviation: float) -> np.ndarray:
    """Slots that enough texts have, and whose texts' grades are not what chance would give.

    ``share[j]`` is the share of all texts with a grade above ``j``.
    """
    hits = np.zeros((len(share) + 1, SLOTS), np.int32)
    for some, texts in _blocks(slots, begins):
        for j in range(len(hits)):
            np.add.at(hits[j], some[grades[texts] >= j], 1)
    seen = np.flatnonzero(hits[0] >= min_docs)
    count = hits[0][seen]
    off = [abs(hits[j + 1][seen] - count * x) / np.sqrt(count * x * (1 - x)) for j, x in enumerate(share)]
    return seen[np.max(off, axis=0) >= min_deviation]


def fit_grades(slots: np.ndarray, begins: np.ndarray, grades: np.ndarray, top: int,
               min_docs: int = 4, min_deviation: float = 4.5, penalty: float = 1e-3, steps: int = 400) -> GradeModel:
    """Fit shared weights and ordered thresholds by gradient steps on the likelihood.

    A slot keeps the weight 0 if fewer than ``min_docs`` texts have it, or if
    their grades lie less than ``min_deviation`` standard deviations from what
    chance would give.  Else thousands of ordinary words would learn the texts by heart.
    """
    share = np.clip([(grades > j).mean() if len(grades) else 0.5 for j in range(top)], 1e-3, 1 - 1e-3)
    seen = informative_slots(slots, begins, grades, share, min_docs, min_deviation)
    column_of = np.full(SLOTS, -1, np.int32)
    column_of[seen] = np.arange(len(seen))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for some, texts in _blocks(slots, begins):
        column = column_of[some]
        found.append((texts[column >= 0], column[column >= 0].astype(np.int64)))
    text, column = map(np.concatenate, zip(*found))
    del found, column_of
    first = np.minimum.accumulate(np.log(share / (1 - share)))
    # The first threshold, then the logarithm of each gap to the next.
    at = np.concatenate([np.zeros(len(seen)), [-first[0]], np.log(np.maximum(-np.diff(first), 1e-2))])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1 if len(grades) else 1):
        weights, cuts = at[:len(seen)], at[len(seen):]
        limits = np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))
        score = np.bincount(text, weights[column], len(grades))
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - limits, -40, 40)))
        tails = np.column_stack([np.ones(len(grades)), above, np.zeros(len(grades))])
        slope = tails * (1 - tails)
        row = np.arange(len(grades))
        chance = np.maximum(tails[row, grades] - tails[row, grades + 1], 1e-9)
        pull = -(slope[row, grades] - slope[row, grades + 1]) / chance / len(grades)
        by_limit = np.zeros((len(grades), top + 2))
        by_limit[row, grades] = slope[row, grades] / chance / len(grades)
        by_limit[row, grades + 1] = -slope[row, grades + 1] / chance / len(grades)
        limit = by_limit[:, 1:-1].sum(0)
        down = np.concatenate([np.bincount(column, pull[text], len(seen)) + penalty / 100 * weights,
                               [limit.sum()], [limit[j:].sum() * np.exp(cuts[j]) for j in range(1, top)]])
        mean, square = 0.9 * mean + 0.1 * down, 0.99 * square + 0.01 * down**2
        at = at - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = np.zeros(SLOTS, np.float32)
    model[seen] = at[:len(seen)]
    return GradeModel(model, np.cumsum(np.append(at[len(seen)], np.exp(at[len(seen) + 1:]))))


def train_grades(docs: DataFrame, ratings: DataFrame, top: int, max_rows: int = 20_000) -> GradeModel:
    """Fit a model to rated documents.

    ``ratings`` has doc_id and grade, a whole number from 0 to ``top``.  At most
    ``max_rows`` ratings are used, chosen by a hash of their doc_id.  Their
    features go to one task, which fits the model; only the weights that it
    learned come to the driver.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b, "text")):
            slots, begins = features(part)
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.array([slots[a:b].astype(np.int32).tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary())],
                ["grade", "slots"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["grade", "slots"])  # so that the sums do not depend on the order of arrival
        own = [np.frombuffer(x, np.int32) for x in rows["slots"]]
        model = fit_grades(np.concatenate(own), np.cumsum([0, *map(len, own)]), rows["grade"].to_numpy(), top)
        used = np.flatnonzero(model.weights)
        return pd.DataFrame({"slots": [used], "weights": [model.weights[used]], "thresholds": [model.thresholds]})

    some = (ratings.where(F.col("grade").between(0, top) & F.col("doc_id").isNotNull())
            .select("doc_id", F.col("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "grade").limit(max_rows))
    rated = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(some), "doc_id").select("grade", "text")
    learned = (rated.mapInArrow(extract, "grade int, slots binary").groupBy()
               .applyInPandas(fit, "slots array<int>, weights array<float>, thresholds array<double>").first())
    if learned is None:
        return fit_grades(np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.int32), top)
    weights = np.zeros(SLOTS, np.float32)
    weights[np.array(learned.slots, np.int64)] = learned.weights
    return GradeModel(weights, np.array(learned.thresholds))


def with_grades(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add expected_grade and top_chance, the probability of the highest grade.

    Columns of these names are replaced.  A null text is graded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected: double, top: double>")
    def grade(texts: pa.Array) -> pa.Array:
        tails = [np.zeros((0, len(shared.value.thresholds)))]
        for part in parts(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            tails.append(shared.value.tails(*features(part)))
        tails = np.concatenate(tails)
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, -1].copy())], ["expected", "top"])

    return (docs.withColumn("__grade", grade(F.col("text").cast("string")))
            .withColumns({"expected_grade": F.col("__grade.expected"), "top_chance": F.col("__grade.top")}).drop("__grade"))


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic text, 1 for poor text and 2 for good, clean text."""
    return labels.where("quality is not null and toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
