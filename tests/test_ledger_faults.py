"""Faults that must not stop a feed, empty a table or depend on how a feed is split."""

import pytest

from stockbook.operators.item_ledger import apply_item_commands
from stockbook.plans.snapshot import SnapshotStore
from stockbook.schema import BUSINESS_TABLES, COMMAND_TABLES, Tables
from stockbook.sources.tables import read_or_create


def tables(spark, items):
    empty = {t: spark.createDataFrame([], s) for t, s in BUSINESS_TABLES.items()}
    return Tables(**{**empty, "stock_items": spark.createDataFrame(items, BUSINESS_TABLES["stock_items"])})


def feed(spark, *rows):
    schema = COMMAND_TABLES["item_commands"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema.simpleString()[7:-1].replace(":", " ").replace("cmd_date date", "cmd_date string")).selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields]
    )


def receive(seq, kind, quantity):
    return {"seq": seq, "cmd_date": "2026-01-01", "op": "receive", "item_type": kind, "supplier": "s", "quantity": quantity, "amount": "5"}


def outcomes(result):
    return {r.seq: (r.accepted, r.reject_reason) for r in result.outcomes.collect()}


def test_splitting_a_feed_changes_nothing(spark):
    start = tables(spark, [(10, "ink", "s", 5)])
    sell = {"seq": 2, "cmd_date": "2026-01-01", "op": "sell", "item_id": 11, "quantity": "1", "amount": "9", "customer_name": "A", "customer_phone": "1"}
    rows = [receive(1, "ink", "3"), sell, receive(3, "drum", "3"), {**sell, "seq": 4, "item_id": 12}]
    whole = outcomes(apply_item_commands(start, feed(spark, *rows)))
    first = apply_item_commands(start, feed(spark, rows[0]))
    second = apply_item_commands(first.tables, feed(spark, *rows[1:]), first.bases)
    assert {**outcomes(first), **outcomes(second)} == whole
    assert [whole[seq][0] for seq in (1, 2, 3, 4)] == [True, False, True, True]


def test_a_stock_overflow_is_rejected_and_the_rest_goes_on(spark):
    result = apply_item_commands(tables(spark, [(1, "ink", "s", 1)]), feed(spark, receive(1, "ink", "2147483647"), receive(2, "ink", "4")))
    assert outcomes(result) == {1: (False, "out_of_range"), 2: (True, None)}


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, scratch_dir):
    assert read_or_create(spark, scratch_dir, "stock_items").count() == 0
    with open(f"{scratch_dir}/stock_items.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_or_create(spark, scratch_dir, "stock_items").count()


def test_a_snapshot_keeps_an_unknown_number(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    store.publish("batch=0", {"t": spark.range(1)}, meta={"last_seq": None, "items": 5})
    assert store.meta("batch=0") == {"last_seq": None, "items": 5}
