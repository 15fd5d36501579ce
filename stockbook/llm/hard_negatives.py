"""Hard negatives for training embeddings: rows of other labels that score almost like a positive.

Anchors are scored against every row in blocks.  The components of several
candidates share one wide integer, each in a field of its own: a bias makes
them non-negative, so no field's sum can borrow from the next one.  One
multiplication for each component of an anchor then serves all of these
candidates, and the exact scores are unpacked from the sum.

A first pass finds the anchors' best positives, a second one the best
negatives within reach of each positive.  Tasks keep short lists only, so what
is shuffled doesn't grow with the rows of a label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.llm.exact_search import whole
from stockbook.llm.vectors import matrices, usable
from stockbook.plans.workspace import fresh_workspace, stored

BLOCK = 2048  # anchors sent to the executors at once, on average
ROWS = 1024  # candidates scored at once
EXACT_BITS = 53  # integers of so many bits are exact in floating point
LONG = np.iinfo(np.int64)

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = POSITIVES + ", negative_id long, negative_score long"


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, by (anchor, candidate).

    As many candidates share an integer as fit one that floating point holds
    exactly.  If not even one does, unbounded integers are multiplied, and
    scores beyond 64 bits are cut to their limits.
    """
    size = anchors.shape[1]
    low_a, low_c = anchors.min(initial=0), candidates.min(initial=0)
    a, c = anchors - low_a, candidates - low_c
    width = (size * int(a.max(initial=0)) * int(c.max(initial=0))).bit_length() or 1
    # Integers also carry the sums that undo the bias.
    wide = width + 2 > EXACT_BITS or size * max(abs(int(low_a)), abs(int(low_c))) >= 1 << (EXACT_BITS - width)
    if wide:
        exact = np.vectorize(int, otypes=[object])
        a, c, low_a, low_c = exact(anchors) - int(low_a), exact(candidates) - int(low_c), int(low_a), int(low_c)
    fields = 1 if wide else EXACT_BITS // width
    groups = -(-len(c) // fields)
    spread = np.zeros((groups * fields, size), c.dtype)
    spread[: len(c)] = c
    shift = 1 << width
    packed = sum(part * shift**k for k, part in enumerate(np.split(spread, fields)))
    sums = a @ packed.T
    if not wide:
        sums = sums.astype(np.int64)
        low_a, low_c = int(low_a), int(low_c)
        sums = np.concatenate([(sums >> (width * k)) & (shift - 1) for k in range(fields)], axis=1)[:, : len(c)]
        a, c = a.astype(np.int64), c.astype(np.int64)
    scores = sums + low_c * a.sum(1)[:, None] + low_a * c.sum(1) + size * low_a * low_c
    return np.clip(scores, int(LONG.min), int(LONG.max)).astype(np.int64) if wide else scores


class Shortlists:
    """The ``k`` highest scores met so far for each of several askers, ties to smaller ids."""

    def __init__(self, askers: int, k: int):
        self.k = k
        self.asker, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(askers, LONG.min)  # a score must reach this to matter

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``allowed`` candidates of a block of scores (asker, candidate)."""
        allowed = allowed & (scores >= self.least[:, None])
        if scores.shape[1] > self.k:
            kth = np.partition(np.where(allowed, scores, LONG.min), -self.k, axis=1)[:, -self.k]
            allowed &= scores >= kth[:, None]
        row, column = np.nonzero(allowed)
        asker = np.concatenate([self.asker, row])
        found = np.concatenate([self.id, ids[column]])
        score = np.concatenate([self.score, scores[row, column]])
        order = np.lexsort((found, -score, asker))
        asker, found, score = asker[order], found[order], score[order]
        nth = np.arange(len(asker)) - np.searchsorted(asker, asker)
        full = asker[nth == self.k - 1]
        self.least[full] = score[nth == self.k - 1]
        kept = nth < self.k
        self.asker, self.id, self.score = asker[kept], found[kept], score[kept]


@dataclass
class Anchors:
    """A block of anchors and, for the second pass, their positives by (anchor, place)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positive_ids: np.ndarray | None = None
    positive_scores: np.ndarray | None = None
    lowest: np.ndarray | None = None  # score that a negative must reach
    known: np.ndarray | None = None  # whether there is such a positive


def scored_blocks(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(scores, candidate ids, whether the labels are equal), some candidates at a time; own rows are left out."""
    for batch in batches:
        labels = batch.column(2).to_numpy(zero_copy_only=False)
        for ids, vectors in matrices(batch):
            for k in range(0, len(ids), ROWS):
                part = slice(k, k + ROWS)
                scores = packed_products(anchors.vectors, whole(vectors[part]))
                yield scores, ids[part], labels[part]


def by_task(rows: DataFrame, anchors: Anchors, schema: str, run: Callable) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    names = [field.split()[0] for field in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in run(batches, shared.value):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return rows.mapInArrow(task, schema)


def best_positives(rows: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """Each task's ``k`` best rows of an anchor's own label."""

    def run(batches: Iterator[pa.RecordBatch], asked: Anchors) -> Iterator[tuple]:
        best = Shortlists(len(asked.ids), k)
        for scores, ids, labels in scored_blocks(batches, asked):
            best.add(scores, (asked.labels[:, None] == labels) & (asked.ids[:, None] != ids), ids)
        yield asked.ids[best.asker], best.id, best.score

    return by_task(rows, anchors, POSITIVES, run)


def best_negatives(rows: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """Each task's ``k`` best rows of other labels within reach of each positive."""

    def run(batches: Iterator[pa.RecordBatch], asked: Anchors) -> Iterator[tuple]:
        best = [Shortlists(len(asked.ids), k) for _ in range(asked.known.shape[1])]
        for scores, ids, labels in scored_blocks(batches, asked):
            other = (asked.labels[:, None] != labels) & (asked.ids[:, None] != ids)
            for place, lists in enumerate(best):
                near = (scores <= asked.positive_scores[:, place, None]) & (scores >= asked.lowest[:, place, None])
                lists.add(scores, other & near & asked.known[:, place, None], ids)
        for place, lists in enumerate(best):
            a = lists.asker
            yield asked.ids[a], asked.positive_ids[a, place], asked.positive_scores[a, place], lists.id, lists.score

    return by_task(rows, anchors, NEGATIVES, run)


def ranked(hits: DataFrame, by: list[str], score: str, ident: str, k: int) -> DataFrame:
    """The first ``k`` hits of each group, numbered from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), ident)
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training triples.

    Both tables have ``vec_id``, ``embedding`` and ``label``.  Scores are inner
    products of the components' floor(256 x).  An anchor's positives are the
    first rows of its label by score, then id; a positive's negatives are the
    first rows of other labels that score at least ``percent`` of it and not
    more than it.  Rows without a label or with a null, empty or non-finite
    vector take no part, vectors meet only their own length, and a row never
    meets its own id.  Of rows that repeat an anchor's id the first asks, by
    vector and label.  An anchor without positives, or a positive without such
    negatives, gives no rows.
    """
    spark = vectors.sparkSession
    labelled = lambda df: usable(df, "label").filter("label IS NOT NULL")
    asking = labelled(anchors).groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("own")).select("vec_id", "own.*")
    asking = stored(asking.withColumn("size", F.size("embedding")), "anchors")
    rows, path = labelled(vectors), fresh_workspace(spark, "hard_negatives")
    spark.createDataFrame([], NEGATIVES).write.parquet(path)
    for size, count in sorted(map(tuple, asking.groupBy("size").count().collect())):
        parts = -(-count // BLOCK)
        for k in range(parts):
            block = asking.filter((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == k)).orderBy("vec_id").collect()
            if not block:
                continue
            ids = np.array([r.vec_id for r in block])
            asked = Anchors(ids, np.array([r.label for r in block]), whole(np.array([r.embedding for r in block], float)))
            alike = rows.filter(F.size("embedding") == size)
            found = ranked(best_positives(alike, asked, positives), ["anchor_id"], "positive_score", "positive_id", positives).collect()
            shape = len(ids), positives
            asked.known = np.zeros(shape, bool)
            asked.positive_ids, asked.positive_scores, asked.lowest = (np.zeros(shape, np.int64) for _ in range(3))
            for r in {(r.anchor_id, r.positive_id, r.positive_score): r for r in found}.values():
                at = np.searchsorted(ids, r.anchor_id), r.rank - 1
                asked.known[at], asked.positive_ids[at], asked.positive_scores[at] = True, r.positive_id, r.positive_score
                asked.lowest[at] = -(-r.positive_score * percent // 100)
            best_negatives(alike, asked, negatives).write.mode("append").parquet(path)
    hits = spark.read.schema(NEGATIVES).parquet(path)
    triples = ranked(hits, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return triples.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
