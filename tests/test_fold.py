"""Arrow batches turn into Python values and back; the values are made up."""

import datetime as dt
import time
from decimal import Decimal

import pyarrow as pa

from stockbook.plans.fold import columns

VALUES = {
    "id": ([1, 2**62 + 1, None], pa.int64()),
    "stock": ([7, None, -3], pa.int32()),
    "day": ([dt.date(2026, 1, 2), None, dt.date(1, 1, 1)], pa.date32()),
    "cost": ([Decimal("1.50"), None, Decimal("-0.01")], pa.decimal128(15, 2)),
    "name": (["Đạt", "", None], pa.string()),
    "alive": ([True, None, False], pa.bool_()),
    "never": ([None, None, None], pa.int32()),
}


def batch(times):
    return pa.RecordBatch.from_arrays([pa.array(v * times, kind) for v, kind in VALUES.values()], names=list(VALUES))


def test_values_keep_their_types_and_nulls():
    for part in (batch(1), batch(1).slice(0, 1), batch(0)):
        got, expected = columns(part), part.to_pydict()
        assert got == expected
        assert {n: [type(v) for v in c] for n, c in got.items()} == {n: [type(v) for v in c] for n, c in expected.items()}


def test_values_are_not_made_one_by_one():
    many = batch(30_000)
    took = []
    for turn in (columns, pa.RecordBatch.to_pydict):
        columns(batch(1))
        start = time.process_time()
        turn(many)
        took.append(time.process_time() - start)
    assert 2 * took[0] < took[1]
