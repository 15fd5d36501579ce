"""Exact top-k search by histograms of the scores.

Every query is scored against every row.  A first pass counts scores in wide
buckets; the bucket that holds a query's kth best score is then split again
until few rows remain above its lower edge, and only those are returned to be
ranked.  Where many rows tie at the kth score, their ids are narrowed down
the same way, so a vector that occurs a million times costs no more to rank.
Between passes only bucket counts move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.llm.vectors import matrices, own_rows, slabs, usable

BUCKETS = 1024
ROWS = 1024  # candidates scored at once
SPARE = 64  # a query is settled when at most so many rows more than k remain
HITS = "query_id long, vec_id long, score long"


def whole(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) of every component."""
    return np.floor(256 * vectors)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of rows; in floating point where that is exact."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Narrowing:
    """For each query of a slab, the range in which its kth best key lies.

    The key is the score at first; once a score is settled but ties remain,
    it is the negated id of the rows with that score.
    """

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int, longest: float, ids: tuple[int, int]):
        n = len(queries)
        self.queries, self.vectors, self.k, self.ids = queries, vectors, k, ids
        reach = np.ceil(np.sqrt((vectors**2).sum(1)) * longest * (1 + 1e-9)).astype(np.int64) + 1
        self.low, self.high = -reach, reach + 1  # the kth best key is in [low, high)
        self.above = np.zeros(n, np.int64)  # rows surely better
        self.tied = np.zeros(n, bool)  # whether the key is the id
        self.score = np.zeros(n, np.int64)  # then: the kth best score
        self.open = np.ones(n, bool)

    def width(self) -> np.ndarray:
        return -(-(self.high - self.low) // BUCKETS)

    def keys(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, keys, and whether each candidate counts for each query."""
        scores = products(self.vectors, vectors)
        keys = np.where(self.tied[:, None], -ids, scores)
        counts = ~self.tied[:, None] | (scores == self.score[:, None])
        counts[own_rows(self.queries, ids)] = False
        return scores, keys, counts

    def settle(self, found: dict[int, tuple[int, int, int]]) -> None:
        """Take in, by query, the bucket that holds the kth key, rows above it and rows in it."""
        width = self.width()
        for q in np.flatnonzero(self.open).tolist():
            if q not in found:  # fewer than k rows: all of them are wanted
                self.open[q] = False
                continue
            bucket, above, inside = found[q]
            self.low[q] += bucket * width[q]
            self.high[q] = min(self.high[q], self.low[q] + width[q])
            self.above[q] += above
            if self.above[q] + inside <= self.k + SPARE or (self.tied[q] and width[q] == 1):
                self.open[q] = False
            elif width[q] == 1:
                self.tied[q], self.score[q] = True, self.low[q]
                self.low[q], self.high[q] = -self.ids[1], -self.ids[0] + 1


def scored(candidates: DataFrame, state: Narrowing, final: bool) -> DataFrame:
    """Bucket counts (query, bucket, rows) of the open queries or, at last, the rows that remain."""
    shared = candidates.sparkSession.sparkContext.broadcast(state)

    def parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for ids, vectors in matrices(batch):
                if vectors.shape[1] == size:
                    for k in range(0, len(ids), ROWS):
                        yield ids[k : k + ROWS], whole(vectors[k : k + ROWS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        width, totals = s.width()[:, None], np.zeros((len(s.queries), BUCKETS), np.int64)
        for ids, vectors in parts(batches, s.vectors.shape[1]):
            _, keys, counts = s.keys(ids, vectors)
            counts &= s.open[:, None] & (keys >= s.low[:, None]) & (keys < s.high[:, None])
            q, c = np.nonzero(counts)
            buckets = (keys[q, c] - s.low[q]) // width[q, 0]
            totals += np.bincount(q * BUCKETS + buckets, minlength=totals.size).reshape(totals.shape)
        # Buckets below this task's own kth best row can't hold the kth best of all.
        better = np.cumsum(totals[:, ::-1], axis=1)[:, ::-1] - totals
        q, b = np.nonzero((totals > 0) & (better < (s.k - s.above)[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (q, b, totals[q, b])], names=["query", "bucket", "rows"])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        for ids, vectors in parts(batches, s.vectors.shape[1]):
            scores, keys, counts = s.keys(ids, vectors)
            counts &= keys >= s.low[:, None]
            better = s.tied[:, None] & (scores > s.score[:, None])
            better[own_rows(s.queries, ids)] = False
            q, c = np.nonzero(counts | better)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (s.queries[q], ids[c], scores[q, c])], names=["query_id", "vec_id", "score"])

    return candidates.mapInArrow(rest, HITS) if final else candidates.mapInArrow(count, "query long, bucket long, rows long")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest integer inner product.

    Ties go to the smaller id; a query's own id is no candidate.  Null, empty
    and non-finite vectors take no part, and vectors meet only their own
    length.  A row that occurs twice can be found twice.  Empty tables give no
    rows.
    """
    candidates = usable(vectors)
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(256 * x).cast("double"), F.lit(2)))
    longest, first, last = candidates.agg(F.sqrt(F.max(squares)), F.min("vec_id"), F.max("vec_id")).first()
    found = vectors.sparkSession.createDataFrame([], HITS)
    for ids, matrix in slabs(usable(queries)):
        state = Narrowing(ids, whole(matrix), k, longest or 0.0, (first or 0, last or 0))
        while state.open.any():
            needed = vectors.sparkSession.createDataFrame(
                [(q, int(k - state.above[q])) for q in np.flatnonzero(state.open).tolist()], "query long, needed long"
            )
            down = Window.partitionBy("query").orderBy(F.desc("bucket"))
            totals = scored(candidates, state, False).groupBy("query", "bucket").agg(F.sum("rows").alias("rows"))
            reached = totals.withColumn("upto", F.sum("rows").over(down)).join(needed, "query")
            hit = reached.filter("upto >= needed AND upto - rows < needed").select("query", "bucket", F.expr("upto - rows"), "rows")
            state.settle({r[0]: (r[1], r[2], r[3]) for r in hit.collect()})
        found = found.union(scored(candidates, state, True))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
