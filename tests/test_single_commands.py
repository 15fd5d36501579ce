"""Each job that applies one kind of command: outcomes and every table it publishes, against the sequential model."""

import os

import pytest

from stockbook import jobs
from stockbook.operators.item_ledger import item_id_bases
from stockbook.operators.machine_ledger import machine_id_bases
from stockbook.operators.validation import parse_item_commands, parse_machine_commands
from stockbook.schema import load_tables, read_table
from tests import models
from tests.conftest import data_dir


def published(spark, outcomes, table):
    """A table of the snapshot that ``outcomes`` were read from."""
    folder = os.path.dirname(os.path.dirname(outcomes.inputFiles()[0]))
    return spark.read.parquet(f"{folder}/{table}.parquet")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def detached(found, removed):
    """Rows (id, entity, ...) that no longer name a removed entity."""
    return sorted(((i, None if entity in removed else entity, *rest) for i, entity, *rest in found), key=str)


def accepted(found):
    """The model's outcomes as (seq, accepted, reject_reason, entity_id)."""
    return sorted(((seq, *rest) for seq, (_, *rest) in found.items()), key=str)


ITEM_JOBS = {"receive": jobs.receive_items, "sell": jobs.sell_items, "delete": jobs.delete_items}


@pytest.mark.parametrize("op", ITEM_JOBS)
def test_item_job(spark, op):
    root = data_dir("odd")
    tables, bases = load_tables(spark, root), item_id_bases(load_tables(spark, root))
    commands = [r.asDict() for r in parse_item_commands(read_table(spark, root, "item_commands")).where(f"op = '{op}'").collect()]
    receipt, sale = ("id", "item_id", "quantity", "receipt_date", "unit_cost"), ("id", "item_id", "quantity", "sale_date", "unit_price")
    items = {r.id: [r.item_type, r.supplier, r.stock_qty] for r in tables.stock_items.collect()}
    costs = rows(tables.item_receipts, "id", "item_id", "receipt_date", "unit_cost")
    outcomes, items, receipts, sales, removed = models.replay_items(
        items, costs, commands, {"items": bases.items, "sales": bases.sales, "receipts": bases.receipts}
    )
    got = ITEM_JOBS[op](spark, root)
    assert got.columns == ["seq", "accepted", "reject_reason", "entity_id"]
    assert rows(got, *got.columns) == accepted(outcomes)
    assert any(r[1] for r in accepted(outcomes))
    assert {r.id: [r.item_type, r.supplier, r.stock_qty] for r in published(spark, got, "stock_items").collect()} == items
    if op != "sell":
        assert rows(published(spark, got, "item_receipts"), *receipt) == detached(rows(tables.item_receipts, *receipt) + receipts, removed)
    if op != "receive":
        assert rows(published(spark, got, "item_sales"), *sale) == detached(rows(tables.item_sales, *sale) + sales, removed)


MACHINE_JOBS = {
    "register": (jobs.register_machines, ["counter_readings"]),
    "rent": (jobs.rent_machines, ["rentals"]),
    "return": (jobs.return_machines, ["rentals", "counter_readings"]),
    "sell": (jobs.sell_machines, ["machine_sales", "rentals", "maintenance", "counter_readings"]),
    "delete": (jobs.delete_machines, ["machine_sales", "rentals", "maintenance", "counter_readings"]),
    "counter": (jobs.record_counters, ["counter_readings"]),
    "maintain": (jobs.record_maintenance, ["maintenance"]),
}
HISTORY = {
    "machine_sales": ("id", "machine_id", "sale_date", "price", "cost", "machine_name"),
    "rentals": ("id", "machine_id", "start_date", "end_date", "daily_rate", "return_date", "return_counter"),
    "maintenance": ("id", "machine_id", "maintenance_date", "cost", "description"),
    "counter_readings": ("id", "machine_id", "counter_value", "record_date"),
}


@pytest.mark.parametrize("op", MACHINE_JOBS)
def test_machine_job(spark, op):
    root = data_dir("odd")
    job, histories = MACHINE_JOBS[op]
    tables, bases = load_tables(spark, root), machine_id_bases(load_tables(spark, root))
    commands = [r.asDict() for r in parse_machine_commands(read_table(spark, root, "machine_commands")).where(f"op = '{op}'").collect()]
    machines = {r.id: r.asDict() for r in tables.machines.collect()}
    outcomes, machines, events = models.replay_machines(machines, commands, {"machines": bases.machines})
    got = job(spark, root)
    assert got.columns == ["seq", "accepted", "reject_reason", "entity_id"]
    assert rows(got, *got.columns) == accepted(outcomes)
    assert {r.id: r.asDict() for r in published(spark, got, "machines").collect()} == machines

    removed = {entity for _, _, entity, _, _ in events} if op in ("sell", "delete") else set()
    expected = {name: rows(getattr(tables, name), *HISTORY[name]) for name in histories}
    returned = {}
    for seq, _, entity, c, extra in events:
        if op == "sell":
            expected["machine_sales"].append((bases.sales + seq, entity, c["cmd_date"], c["price"], extra["cost"], extra["name"]))
        elif op == "rent":
            expected["rentals"].append((bases.rentals + seq, entity, c["start_d"], c["end_d"], c["price"], None, None))
        elif op == "maintain":
            expected["maintenance"].append((bases.maintenance + seq, entity, c["cmd_date"], c["price"], c["description"]))
        elif op in ("register", "counter", "return"):
            day = c["return_d"] if op == "return" else c["cmd_date"]
            expected["counter_readings"].append((bases.readings + seq, entity, c["counter_v"], day))
        if op == "return":
            returned.setdefault(entity, (c["return_d"], c["counter_v"]))
    if op == "return":
        expected["rentals"] = [(*r[:5], *(returned.get(r[1], r[5:]) if r[5] is None else r[5:])) for r in expected["rentals"]]
    for name in histories:
        assert rows(published(spark, got, name), *HISTORY[name]) == detached(expected[name], removed), name
