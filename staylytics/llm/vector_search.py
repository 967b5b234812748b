"""Exact search for the vectors with the highest inner product, by quantised cells.

Each component of a vector is stored as the number of the cell it lies in.  The
cells alone give an upper and a lower bound of every inner product.  Vectors are
then read in the order of their upper bounds, and reading ends once no bound
reaches the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.llm.best_scores import LEAST, BestScores, ids_of, ranked
from staylytics.session import new_run_folder

#: Vectors from which the borders of the cells are taken, about; all vectors are indexed.
SAMPLE = 20_000
#: Most components of the queries that one scan of the index looks for.
BLOCK_COMPONENTS = 1 << 23
#: Queries and vectors whose bounds a task holds at once.
TILE_QUERIES, TILE_VECTORS = 512, 4096


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class Cells:
    """Borders of the cells of each component.

    The outermost cells have no end.  A vector with a component in one of them
    is open: its bounds say nothing and it is always read.
    """

    def __init__(self, sample: np.ndarray, cells: int):
        borders = []
        for values in sample.T:
            found = np.unique(values)
            borders.append(found[np.unique(np.linspace(0, len(found) - 1, min(cells, len(found))).astype(int))])
        self.borders = borders
        high = [np.append(b[1:] - 1, b[-1]) for b in borders]
        width = max(map(len, borders), default=0)
        fill = lambda rows: np.array([np.pad(r.astype(float), (0, width - len(r))) for r in rows]).reshape(len(rows), width)
        self.low, self.high = fill(borders), fill(high)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers of each vector, and whether it is open."""
        codes, open_ = np.zeros(vectors.shape, np.uint8), np.zeros(len(vectors), bool)
        for i, border in enumerate(self.borders):
            cell = np.searchsorted(border, vectors[:, i], "right") - 1
            open_ |= (cell < 0) | (vectors[:, i] > border[-1])
            codes[:, i] = np.maximum(cell, 0)
        return codes, open_

    def bounds(self, queries: np.ndarray, codes: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Upper and lower bounds of the inner product of each query with each vector."""
        at = np.arange(codes.shape[1])
        low, high = self.low[at, codes], self.high[at, codes]
        middle, rest = queries @ ((low + high) / 2).T, np.abs(queries) @ ((high - low) / 2).T
        size = np.abs(queries).sum(1) * max(np.abs(self.low).max(initial=0), np.abs(self.high).max(initial=0))
        rest += np.where(size < 2**50, 0, size / 2**40)[:, None]  # beyond, doubles round
        rest[:, open_] = np.inf
        return middle + rest, middle - rest


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices; those beyond 64 bits become the nearest 64-bit value."""
    if a.shape[1] * float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) < 2**62:
        return np.einsum("ij,ij->i", a, b)
    exact = (a.astype(object) * b.astype(object)).sum(1)
    return np.array([min(max(int(x), LEAST), 2**63 - 1) for x in exact], np.int64)


def read_by_bound(best: BestScores, queries: np.ndarray, first: int, upper: np.ndarray, lower: np.ndarray,
                  vectors: np.ndarray, ids: np.ndarray) -> int:
    """Read vectors for some queries until no bound reaches the k-th best score; returns the number of products computed.

    ``first`` is the index that ``best`` has for the first of these queries.
    """
    mine = slice(first, first + len(queries))
    limit = best.limit[mine].astype(float)
    if (best.limit[mine] == LEAST).any() and lower.shape[1] >= best.k:
        limit = np.maximum(limit, np.partition(lower, -best.k, axis=1)[:, -best.k])
    query, vector = np.nonzero(upper >= limit[:, None])
    bound = upper[query, vector]
    order = np.lexsort((-bound, query))
    query, vector, bound = query[order], vector[order], bound[order]
    turn = (np.arange(len(query)) - np.searchsorted(query, query)) // best.k
    read = 0
    while len(query):
        now = turn == turn.min()
        best.add(query[now] + first, inner_products(queries[query[now]], vectors[vector[now]]), ids[vector[now]])
        read += now.sum()
        left = ~now & (bound >= best.limit[mine][query])
        query, vector, bound, turn = query[left], vector[left], bound[left], turn[left]
    return read


def write_index(vectors: DataFrame, width: int, count: int, cells: int, folder: str) -> Cells:
    """Write vec_id, vector, its cells and whether it is open for every vector; returns the cells' borders."""
    share = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(1, count // SAMPLE))) == 0
    made = Cells(_matrix(vectors.where(share).select("vector").toArrow()["vector"].combine_chunks(), width), cells)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, open_ = made.encode(_matrix(batch.column("vector"), width))
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed, pa.array(open_)], ["vec_id", "vector", "cells", "open"])

    (vectors.select("vec_id", "vector").mapInArrow(encode, "vec_id long, vector array<long>, cells binary, open boolean")
     .write.parquet(folder))
    return made


def _search(index: DataFrame, queries: pa.Table, cells: Cells, width: int, k: int) -> DataFrame:
    """query_id, vec_id and score of the best vectors that each task has for each query."""
    ids = queries["vec_id"].combine_chunks()
    shared = index.sparkSession.sparkContext.broadcast((_matrix(queries["vector"].combine_chunks(), width), ids_of(ids), cells))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, own, cells = shared.value
        best = BestScores(len(wanted), k)
        for part in (b.slice(i, TILE_VECTORS) for b in batches for i in range(0, len(b), TILE_VECTORS)):
            codes = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(len(part), width)
            open_, found = part.column("open").to_numpy(zero_copy_only=False), ids_of(part.column("vec_id"))
            vectors = _matrix(part.column("vector"), width)
            for first in range(0, len(wanted), TILE_QUERIES):
                some = wanted[first:first + TILE_QUERIES]
                upper, lower = cells.bounds(some.astype(float), codes, open_)
                same = own[first:first + TILE_QUERIES, None] == found
                upper[same] = lower[same] = -np.inf
                read_by_bound(best, some, first, upper, lower, vectors, found)
        yield best.rows(ids, ["query_id", "vec_id", "score"])

    return index.mapInArrow(scan, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, cells: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, its own left out.

    Both tables need ``vec_id`` and ``embedding``; other columns are not read.
    Components are multiplied by 256 and rounded down first, so scores are whole
    numbers.  Returns query_id, rank from 1, vec_id and score; equal scores go to
    the smaller vec_id.

    Vectors that are null or hold a null or a component that is not finite take
    no part.  Vectors of different lengths are compared as if filled up with
    zeros.  Rows equal in vec_id and vector count once; other rows that repeat a
    vec_id are vectors of their own, but as a query the least of them stands for
    the id.  Queries without a vec_id are left out.  An empty table on either side
    gives an empty result.

    Of equal vectors, at most ``k + 1`` can be among the best of any query, one
    of them being its own: those with the smallest ids.  Only these are indexed,
    so a vector that very many rows share costs no more than others.  Queries are
    looked for in blocks of a bounded size, each with one scan of the index.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "vector-search")
    whole = lambda df: (df.select(F.col("vec_id").cast("long"), whole_components(F.col("embedding")).alias("vector"))
                        .where("vector is not null"))
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    whole(vectors).withColumn("first", first).where(F.col("first") <= k + 1).select("vec_id", "vector").distinct().write.parquet(f"{folder}/vectors")
    whole(queries).where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).write.parquet(f"{folder}/queries")
    vectors, queries = (spark.read.parquet(f"{folder}/{name}") for name in ("vectors", "queries"))
    (count, width), (wanted, longest) = (df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for df in (vectors, queries))
    width = max(width, longest)
    spark.createDataFrame([], "query_id long, vec_id long, score long").write.parquet(f"{folder}/found")
    if count and wanted:
        made = write_index(vectors, width, count, cells, f"{folder}/index")
        index, blocks = spark.read.parquet(f"{folder}/index"), math.ceil(wanted * max(width, 1) / BLOCK_COMPONENTS)
        for block in range(blocks):
            mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
            if len(mine):
                _search(index, mine, made, width, k).write.mode("append").parquet(f"{folder}/found")
    return ranked(spark.read.parquet(f"{folder}/found"), "query_id", "vec_id", k)
