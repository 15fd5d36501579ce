"""Streaming replay equals batch replay, survives a restart and rejects late seqs."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stockbook.operators.item_ledger import apply_item_commands
from stockbook.operators.machine_ledger import apply_machine_commands
from stockbook.schema import load_tables, read_table
from stockbook.streaming import commands as cs
from stockbook.streaming import parts
from tests.conftest import data_dir


def _write_parts(src: str, folder: str, ranges: list[tuple[int, int]], tag: str) -> None:
    """Write one file per seq range (low exclusive, high inclusive), oldest first by modification time."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    for i, (lo, hi) in enumerate(ranges):
        part = table.filter(pc.and_(pc.greater(table["seq"], lo), pc.less_equal(table["seq"], hi)))
        path = os.path.join(folder, f"{tag}-{i:03d}.parquet")
        pq.write_table(part, path)
        stamp = time.time() - 1000 + 10 * i
        os.utime(path, (stamp, stamp))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.mark.parametrize("kind,apply", [(cs.ITEM_FEED, apply_item_commands), (cs.MACHINE_FEED, apply_machine_commands)])
def test_stream_equals_batch_and_restarts(spark, scratch_dir, monkeypatch, kind, apply):
    monkeypatch.setattr(parts, "MERGED_AT_ONCE", 2)
    root = data_dir("sf0.001")
    src = os.path.join(root, f"{kind.feed}.parquet")
    feed = os.path.join(scratch_dir, "feed")
    work = os.path.join(scratch_dir, "work")
    _write_parts(src, feed, [(-1, 150), (150, 300)], "a")
    q = cs.start_command_stream(spark, kind, feed, root, work, max_files_per_trigger=1)
    q.awaitTermination()
    first = cs.stream_outcomes(spark, work).count()
    # after a stop, the rest of the feed arrives together with a second delivery of seqs 101-300
    _write_parts(src, feed, [(300, 450), (100, 300), (450, 2**62)], "b")
    # later batches go on from the state of the last one: they never read the stored tables, so a wrong place does no harm
    q = cs.start_command_stream(spark, kind, feed, os.path.join(scratch_dir, "nowhere"), work, max_files_per_trigger=1)
    q.awaitTermination()

    batch = apply(load_tables(spark, root), read_table(spark, root, kind.feed))
    got = cs.stream_outcomes(spark, work)
    exp_out = batch.outcomes.select("seq", "op", "accepted", "reject_reason", "entity_id")
    assert 0 < first < exp_out.count()
    assert _rows(exp_out) == _rows(got)
    state = cs.stream_state(spark, kind, root, work)
    for t in kind.tables:
        assert _rows(getattr(state, t)) == _rows(getattr(batch.tables, t)), t
    # five batches: the first four merged two by two, and the last
    store = cs.SnapshotStore(spark, os.path.join(work, "snapshots"))
    assert [p.level for p in parts.from_text(store.meta(store.latest())["parts"])] == [2, 0]


def test_late_seq_is_out_of_order(spark, scratch_dir):
    root = data_dir("sf0.001")
    src = os.path.join(root, "item_commands.parquet")
    table = pq.read_table(src)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    high = table.filter(pc.greater(table["seq"], 10))
    low = table.filter(pc.less_equal(table["seq"], 10))
    pq.write_table(high, os.path.join(feed, "a.parquet"))
    os.utime(os.path.join(feed, "a.parquet"), (1, 1))
    work = os.path.join(scratch_dir, "work")
    cs.start_command_stream(spark, cs.ITEM_FEED, feed, root, work, max_files_per_trigger=1).awaitTermination()
    pq.write_table(low, os.path.join(feed, "b.parquet"))
    cs.start_command_stream(spark, cs.ITEM_FEED, feed, root, work, max_files_per_trigger=1).awaitTermination()
    out = {r.seq: r for r in cs.stream_outcomes(spark, work).collect()}
    low_seqs = set(low.column("seq").to_pylist())
    assert all(out[s].reject_reason == "out_of_order" and not out[s].accepted for s in low_seqs)
    assert len(out) == len(set(table.column("seq").to_pylist()))


def test_whole_feed_stream_equals_batch_replay(spark):
    from stockbook import jobs

    root = data_dir("sf0.001")
    assert _rows(jobs.stream_item_commands(spark, root)) == _rows(jobs.replay_item_commands(spark, root))


def test_streamed_report_equals_report_on_replayed_tables(spark, scratch_dir):
    from stockbook.operators.item_reports import profit_by_item_type

    root = data_dir("odd")
    src = os.path.join(root, "item_commands.parquet")
    feed = os.path.join(scratch_dir, "feed")
    work = os.path.join(scratch_dir, "work")
    _write_parts(src, feed, [(-1, 2000), (2000, 4000), (4000, 2**62)], "a")
    cs.start_command_stream(spark, cs.ITEM_FEED, feed, root, work, report=True, max_files_per_trigger=1).awaitTermination()
    store = cs.SnapshotStore(spark, os.path.join(work, "snapshots"))
    assert len(store.complete_names()) == 3
    batch = apply_item_commands(load_tables(spark, root), read_table(spark, root, "item_commands"))
    t = batch.tables
    assert _rows(cs.stream_report(spark, work)) == _rows(profit_by_item_type(t.item_sales, t.stock_items, t.item_receipts))
