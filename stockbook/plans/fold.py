"""Ordered per-key folds that stream through sorted partitions.

Some ledger rules are sequential per key: a sale is accepted only if the
stock left by all earlier accepted commands covers it, which no running sum
or window can express.  ``sorted_fold`` hash-partitions rows by the key,
sorts each partition by key and order columns, and runs a Python fold over
the partition as a stream of Arrow batches (``mapInArrow``).  State is kept
for one key at a time and output is emitted batch by batch, so memory does
not grow with the size of a group, not even a hot one; keys are independent,
so the work spreads over the cluster.  The partitioning and sort are
deterministic, so a lost task recomputes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def sorted_fold(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    fold: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: T.StructType,
) -> DataFrame:
    """Run ``fold`` over each partition of ``df`` grouped by ``key_cols``.

    Rows of one key arrive together and in ``order_cols`` order.
    """
    arranged = df.repartition(*key_cols).sortWithinPartitions(*key_cols, *order_cols)
    return arranged.mapInArrow(fold, schema)


class BatchWriter:
    """Collects output rows column by column and turns them into Arrow batches."""

    def __init__(self, schema: T.StructType, arrow_schema: pa.Schema):
        self.names = [f.name for f in schema.fields]
        self.arrow_schema = arrow_schema
        self.reset()

    def reset(self) -> None:
        self.cols: dict[str, list] = {n: [] for n in self.names}

    def add(self, **values: object) -> None:
        for n in self.names:
            self.cols[n].append(values.get(n))

    def __len__(self) -> int:
        return len(self.cols[self.names[0]])

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(self.cols[n], type=self.arrow_schema.field(n).type) for n in self.names],
            schema=self.arrow_schema,
        )
        self.reset()
        return batch


def columns(batch: pa.RecordBatch) -> dict[str, list]:
    """Each column's Python values, None for NULL; for columns without floating-point numbers.

    Many times faster than ``to_pylist``, which makes an Arrow object of every value first.
    """
    return {name: column.to_pandas(integer_object_nulls=True).tolist() for name, column in zip(batch.schema.names, batch.columns)}
