"""The highest scores of each query: within a task, and across all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST = -2**63


class BestScores:
    """The ``k`` best scores of each of ``n`` queries, with the ids they belong to.

    Equal scores go to the smaller id.  ``limit`` holds for each query the score
    that a newcomer has to reach, the least 64-bit value while it has fewer than ``k``.
    A null id is kept as the least 64-bit value.
    """

    def __init__(self, n: int, k: int):
        self.k, self.limit = k, np.full(n, LEAST)
        self.queries, self.scores, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.limit[queries]
        if not good.any():
            return
        queries = np.concatenate([self.queries, queries[good]])
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, ~scores, queries))
        first = np.searchsorted(queries[order], queries[order])
        place = np.arange(len(order)) - first
        kept = order[place < self.k]
        self.queries, self.scores, self.ids = queries[kept], scores[kept], ids[kept]
        last = order[place == self.k - 1]
        self.limit[queries[last]] = scores[last]

    def rows(self, query_ids: pa.Array, columns: list[str]) -> pa.RecordBatch:
        """The id of each query, the id found and the score."""
        ids = pa.array(self.ids)
        ids = pc.if_else(pc.equal(ids, LEAST), pa.scalar(None, pa.int64()), ids)
        return pa.RecordBatch.from_arrays([query_ids.take(pa.array(self.queries)), ids, pa.array(self.scores)], columns)


def ids_of(column: pa.Array) -> np.ndarray:
    return pc.fill_null(column, LEAST).to_numpy(zero_copy_only=False)


def ranked(found: DataFrame, query: str, item: str, k: int) -> DataFrame:
    """Merge what the tasks found: the ``k`` highest scores of each query, ranked from 1."""
    best = Window.partitionBy(query).orderBy(F.desc("score"), F.asc(item))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(query, "rank", item, "score"))
