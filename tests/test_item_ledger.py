"""Item replay equals the sequential model, keeps history, never oversells."""

import datetime as dt
from decimal import Decimal

import pytest

from stockbook.operators.item_ledger import apply_item_commands, item_id_bases
from stockbook.operators.validation import parse_item_commands
from stockbook.schema import ITEM_COMMANDS, Tables, load_tables, read_table
from tests import models
from tests.conftest import data_dir


def _model_inputs(tables, commands):
    items = {r.id: [r.item_type, r.supplier, r.stock_qty] for r in tables.stock_items.collect()}
    receipts = [(r.id, r.item_id, r.receipt_date, r.unit_cost) for r in tables.item_receipts.collect()]
    cmds = [r.asDict() for r in parse_item_commands(commands).collect()]
    return items, receipts, cmds


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replay_equals_sequential_model(spark, sf):
    root = data_dir(sf)
    tables = load_tables(spark, root)
    commands = read_table(spark, root, "item_commands")
    bases = item_id_bases(tables)
    result = apply_item_commands(tables, commands, bases)

    items, receipts, cmds = _model_inputs(tables, commands)
    exp_out, exp_items, exp_receipts, exp_sales, removed = models.replay_items(
        items, receipts, cmds, {"items": bases.items, "sales": bases.sales, "receipts": bases.receipts}
    )
    got_out = {r.seq: (r.op, r.accepted, r.reject_reason, r.entity_id) for r in result.outcomes.collect()}
    assert got_out == exp_out

    got_items = {r.id: [r.item_type, r.supplier, r.stock_qty] for r in result.tables.stock_items.collect()}
    assert got_items == exp_items
    # sells never take stock below zero (only a stock stored negative can stay negative)
    went_negative = [
        k for k, v in got_items.items() if v[2] is not None and v[2] < 0 and ((items.get(k) or [0, 0, 0])[2] or 0) >= 0
    ]
    assert went_negative == []

    n_old_receipts = tables.item_receipts.count()
    got_receipts = result.tables.item_receipts.collect()
    assert len(got_receipts) == n_old_receipts + len(exp_receipts)
    new = {r.id: (r.id, r.item_id, r.quantity, r.receipt_date, r.unit_cost) for r in got_receipts if r.id > bases.receipts}
    for rid, iid, q, d, cost in exp_receipts:
        assert new[rid] == (rid, None if iid in removed else iid, q, d, cost)
    got_sales = result.tables.item_sales.collect()
    assert len(got_sales) == tables.item_sales.count() + len(exp_sales)
    new_s = {r.id: (r.id, r.item_id, r.quantity, r.sale_date, r.unit_price) for r in got_sales if r.id > bases.sales}
    for sid, iid, q, d, price in exp_sales:
        assert new_s[sid] == (sid, None if iid in removed else iid, q, d, price)
    # detached history: no row refers to a removed item
    assert not [r for r in got_sales if r.item_id in removed]


def test_stock_guard_is_not_a_running_sum(spark):
    # made-up items, customers and commands
    items = spark.createDataFrame([(1, "Mực", "NCC", 5)], "id bigint, item_type string, supplier string, stock_qty int")
    from stockbook.schema import BUSINESS_TABLES

    tables = Tables(
        **{n: spark.createDataFrame([], s) for n, s in BUSINESS_TABLES.items() if n != "stock_items"},
        stock_items=items,
    )
    d = dt.date(2026, 1, 1)
    cmds = spark.createDataFrame(
        [
            (1, d, "sell", 1, None, None, "4", "10", "An", "090"),
            (2, d, "sell", 1, None, None, "3", "10", "An", "090"),
            (3, d, "sell", 1, None, None, "1", "10", "An", "090"),
            (4, d, "receive", None, "Mực", "NCC", "2", None, None, None),
            (5, d, "delete", 1, None, None, None, None, None, None),
            (6, d, "receive", None, "Mực", "NCC", "2", None, None, None),
            (7, d, "receive", None, "Mực", "NCC", "2", "7", None, None),
            (8, d, "sell", 1, None, None, "1", "10", "An", "090"),
        ],
        ITEM_COMMANDS,
    )
    res = apply_item_commands(tables, cmds)
    out = {r.seq: (r.accepted, r.reject_reason, r.entity_id) for r in res.outcomes.collect()}
    assert out[1] == (True, None, 1)
    assert out[2] == (False, "insufficient_stock", None)
    assert out[3] == (True, None, 1)
    assert out[4] == (True, None, 1)
    assert out[5] == (True, None, 1)
    assert out[6] == (False, "cost_required", None)
    assert out[7][0] and out[7][2] not in (None, 1)
    assert out[8] == (False, "not_found", None)
    rows = res.tables.stock_items.collect()
    assert [(r.item_type, r.stock_qty) for r in rows] == [("Mực", 2)]
    receipts = res.tables.item_receipts.orderBy("id").collect()
    # the receipt without price took the item's last cost: 0 as it had none
    assert receipts[0].unit_cost == Decimal("0.00") and receipts[0].item_id is None
    assert receipts[1].unit_cost == Decimal("7.00") and receipts[1].item_id == out[7][2]
