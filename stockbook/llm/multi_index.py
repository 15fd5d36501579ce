"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised on their own, so two small codebooks
make a fine grid of cells.  A query visits cells in the order of the summed
nearness of their two centroids, which a heap yields one by one, until the
cells hold enough rows; those rows are ranked by the exact inner product.  As
the last cell's sum tells which cells were visited, it is all that the tasks
that rank rows need to know of a visit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.llm.vectors import dealt, lengths, matrices, own_rows, single, usable
from stockbook.plans.workspace import fresh_workspace, stored

CENTROIDS = 192  # of each half
SAMPLE = 10_000  # vectors that the codebooks are fitted to
VISITED = 0.33  # share of the rows that a query's cells hold, at least
HITS = "query_id long, vec_id long, score double"


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, started from evenly spread points; a single zero if there is nothing to group."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:size]]
    for _ in range(rounds):
        own = nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, weights=c, minlength=len(centres)) for c in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def visited_to(first: np.ndarray, second: np.ndarray, rows: np.ndarray, enough: int) -> float:
    """The least sum of their halves' nearness among the cells visited until they hold ``enough`` rows."""
    a, b = np.argsort(-first), np.argsort(-second)
    near, far, rows = first[a].tolist(), second[b].tolist(), rows[np.ix_(a, b)].tolist()
    heap = [(-(near[0] + far[0]), 0, 0)]
    held, least = 0, np.inf
    while heap and held < enough:
        least, i, j = heapq.heappop(heap)
        held += rows[i][j]
        if j + 1 < len(far):
            heapq.heappush(heap, (-(near[i] + far[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (-(near[i + 1] + far[0]), i + 1, 0))
    return -least


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` best scores, ties to smaller ids."""
    return np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=-1)[:, :k]


@dataclass
class Index:
    """Vectors of one length with their cells, the two codebooks, and how many rows each cell holds."""

    vectors: DataFrame
    books: tuple[np.ndarray, np.ndarray]
    rows: np.ndarray


def nearness(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of both halves with their centroids, added up alike however many vectors there are."""
    half = vectors.shape[1] // 2
    return tuple(np.einsum("qd,cd->qc", part, book, optimize=False) for part, book in zip((vectors[:, :half], vectors[:, half:]), books))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, visited: float = VISITED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found, ties to smaller ids.

    Null, empty, zero and non-finite vectors take no part, and vectors meet
    only their own length.  A query's own id is no candidate; of rows that
    repeat a query's id, the first vector asks.  If a query's length has too
    few rows, it gets them all.  Empty tables give no rows.
    """
    some = F.exists("embedding", lambda x: x != 0)
    candidates, asking = usable(vectors).filter(some), usable(queries).filter(some)
    spark = vectors.sparkSession
    path = fresh_workspace(spark, "neighbours")
    spark.createDataFrame([], HITS).write.parquet(path)
    asking = stored(single(asking), "queries")
    for size, count in lengths(asking):
        index = build_index(candidates.filter(F.size("embedding") == size), size)
        enough = max(k + 1 + int(index.rows.max(initial=0) > 0), int(visited * index.rows.sum()))
        visits = stored(visiting(asking.filter(F.size("embedding") == size), index, enough), "visits")
        for rows in dealt(visits, count):
            slab = Slab(*(np.array(column) for column in zip(*rows)))
            reranked(index, slab, k).write.mode("append").parquet(path)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = spark.read.schema(HITS).parquet(path).withColumn("rank", F.row_number().over(best))
    return hits.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def build_index(vectors: DataFrame, size: int) -> Index:
    """Codebooks from a sample of the vectors, and all vectors by cell."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
    points = np.array([r.embedding for r in sample], float).reshape(-1, size)
    half = size // 2
    books = codebook(points[:, :half], CENTROIDS), codebook(points[:, half:], CENTROIDS)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                (_, matrix), = matrices(batch)
                cell = nearest(matrix[:, :half], books[0]) * len(books[1]) + nearest(matrix[:, half:], books[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int64))], names=["vec_id", "embedding", "cell"])

    dealt_out = stored(vectors.mapInArrow(assign, "vec_id long, embedding array<double>, cell long"), "multi_index")
    rows = np.zeros((len(books[0]), len(books[1])), np.int64)
    for cell, count in dealt_out.groupBy("cell").count().collect():
        rows.flat[cell] = count
    return Index(dealt_out, books, rows)


def visiting(queries: DataFrame, index: Index, enough: int) -> DataFrame:
    """(vec_id, embedding, least): how far each query's visit goes."""
    books, held = index.books, index.rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                (_, matrix), = matrices(batch)
                least = [visited_to(first, second, held, enough) for first, second in zip(*nearness(matrix, books))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.float64())], names=["vec_id", "embedding", "least"])

    # The traversal is worth a task for some hundred queries.
    return queries.repartition("vec_id").mapInArrow(run, "vec_id long, embedding array<double>, least double")


@dataclass
class Slab:
    """Queries sent to the executors together."""

    ids: np.ndarray
    vectors: np.ndarray
    least: np.ndarray


def reranked(index: Index, slab: Slab, k: int) -> DataFrame:
    """Each task's ``k`` best rows for every query, from the cells that the query visits."""
    shared = index.vectors.sparkSession.sparkContext.broadcast((slab, index.books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, books = shared.value
        first, second = nearness(asked.vectors, books)
        top = np.full((len(asked.ids), k), -np.inf)
        who = np.full((len(asked.ids), k), np.iinfo(np.int64).max)
        for batch in batches:
            if not batch.num_rows:
                continue
            (own, vectors), = matrices(batch)
            cell = batch.column(2).to_numpy()
            order = np.argsort(cell, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
                i, j = divmod(int(cell[rows[0]]), len(books[1]))
                q = np.flatnonzero(first[:, i] + second[:, j] >= asked.least)
                if not len(q):
                    continue
                # Rounded, equal vectors tie wherever they stand in the matrix.
                scores = np.round(asked.vectors[q] @ vectors[rows].T, 12)
                scores[own_rows(asked.ids[q], own[rows])] = -np.inf
                pick = best_rows(scores, own[rows], k)
                exact = np.einsum("qd,qkd->qk", asked.vectors[q], vectors[rows][pick], optimize=False)
                exact[np.isneginf(np.take_along_axis(scores, pick, 1))] = -np.inf
                both = np.concatenate([top[q], exact], axis=1)
                names = np.concatenate([who[q], own[rows][pick]], axis=1)
                pick = np.lexsort((names, -both), axis=-1)[:, :k]
                top[q], who[q] = np.take_along_axis(both, pick, 1), np.take_along_axis(names, pick, 1)
        q, c = np.nonzero(top > -np.inf)
        columns = [pa.array(asked.ids[q]), pa.array(who[q, c]), pa.array(top[q, c])]
        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return index.vectors.mapInArrow(run, HITS)
