"""Memory of tasks that read whole texts: small batches, and nothing left behind in workers that stay for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = "8m"

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def give_back() -> None:
    """Hand freed memory back to the system, which Arrow and the C library would keep for themselves."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def giving_back(task: Task) -> Task:
    """``task``, for ``mapInArrow``, without the memory that it would leave behind in its worker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            give_back()

    return run


def map_texts(docs: DataFrame, task: Task, schema: T.StructType | str) -> DataFrame:
    """``docs.mapInArrow(task, schema)`` for rows with long texts.

    Spark and the worker each hold a batch whole, and Spark's buffers stay as
    large as their largest batch was.  So the session's batches are limited to
    8 MB from here on, unless it has a limit of its own.
    """
    settings = docs.sparkSession.conf
    if BATCH_BYTES not in settings.getAll:
        settings.set(BATCH_BYTES, SMALL_BATCH)
    return docs.mapInArrow(giving_back(task), schema)
