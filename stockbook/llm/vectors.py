"""Vectors as matrices, and query sets dealt into slabs that fit every executor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SLAB = 8192  # queries sent to the executors at once, on average


def usable(vectors: DataFrame, *more: str) -> DataFrame:
    """(vec_id, embedding) and ``more`` columns of the rows whose vector has components, all of them finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), *more).filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    )


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) for each vector length in a batch of (vec_id, embedding)."""
    ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    values, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield ids[rows], values[starts[rows][:, None] + np.arange(size)]


def single(queries: DataFrame) -> DataFrame:
    """One row for each id; if an id repeats, its first vector in the order of arrays asks."""
    return queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def lengths(queries: DataFrame) -> list[tuple[int, int]]:
    """(components, rows) for every length of vector."""
    return sorted(map(tuple, queries.groupBy(F.size("embedding")).count().collect()))


def dealt(queries: DataFrame, count: int, size: int = SLAB) -> Iterator[list[Row]]:
    """``count`` rows in lists of about ``size``, ids ascending."""
    parts = -(-count // size)
    for k in range(parts):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == k).collect()
        if rows:
            yield sorted(rows, key=lambda r: r.vec_id)


def slabs(queries: DataFrame, size: int = SLAB) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The queries as (ids, matrix), ids ascending and distinct, about ``size`` at a time; a slab's vectors have one length."""
    asking = single(queries)
    for length, count in lengths(asking):
        for rows in dealt(asking.filter(F.size("embedding") == length), count, size):
            yield np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


def own_rows(queries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) positions at which a query meets its own row."""
    at = np.minimum(np.searchsorted(queries, ids), len(queries) - 1)
    mine = np.flatnonzero(queries[at] == ids)
    return at[mine], mine
