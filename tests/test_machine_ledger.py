"""Machine replay equals the sequential model and keeps the lifecycle laws."""

import datetime as dt

import pytest

from stockbook.operators.machine_ledger import apply_machine_commands, machine_id_bases
from stockbook.operators.validation import parse_machine_commands
from stockbook.schema import BUSINESS_TABLES, MACHINE_COMMANDS, Tables, load_tables, read_table
from tests import models
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replay_equals_sequential_model(spark, sf):
    root = data_dir(sf)
    tables = load_tables(spark, root)
    commands = read_table(spark, root, "machine_commands")
    bases = machine_id_bases(tables)
    result = apply_machine_commands(tables, commands, bases)

    machines = {r.id: r.asDict() for r in tables.machines.collect()}
    cmds = [r.asDict() for r in parse_machine_commands(commands).collect()]
    exp_out, exp_machines, events = models.replay_machines(machines, cmds, {"machines": bases.machines})
    got_out = {r.seq: (r.op, r.accepted, r.reject_reason, r.entity_id) for r in result.outcomes.collect()}
    assert got_out == exp_out

    got_machines = {r.id: r.asDict() for r in result.tables.machines.collect()}
    assert got_machines == exp_machines

    removed = {e[2] for e in events if e[1] in ("sell", "delete")}
    nt = result.tables
    for name in ("machine_sales", "rentals", "maintenance", "counter_readings"):
        assert not nt.__getattribute__(name).where(nt.__getattribute__(name).machine_id.isin(list(removed) or [-1])).count()

    sales = {r.id: r for r in nt.machine_sales.collect()}
    for seq, op, entity, c, extra in events:
        if op == "sell":
            s = sales[bases.sales + seq]
            assert (s.machine_id, s.machine_name, s.cost, s.price, s.sale_date) == (
                None, extra["name"], extra["cost"], c["price"], c["cmd_date"])
    assert nt.machine_sales.count() == tables.machine_sales.count() + sum(e[1] == "sell" for e in events)
    assert nt.maintenance.count() == tables.maintenance.count() + sum(e[1] == "maintain" for e in events)
    assert nt.counter_readings.count() == tables.counter_readings.count() + sum(
        e[1] in ("register", "return", "counter") for e in events
    )
    assert nt.rentals.count() == tables.rentals.count() + sum(e[1] == "rent" for e in events)

    # a rental stays open exactly until the first accepted return of its machine after it opened
    rentals = {r.id: r for r in nt.rentals.collect()}
    old_open = {r.id: r.machine_id for r in tables.rentals.where("return_date is null").collect()}
    returns = [(e[0], e[2], e[3]) for e in events if e[1] == "return"]
    for rid, mid in old_open.items():
        first = next((c for s, m, c in returns if m == mid), None)
        got = rentals[rid]
        assert got.return_date == (first["return_d"] if first else None)
    for seq, op, entity, c, extra in events:
        if op == "rent":
            first = next((r for s, m, r in returns if m == entity and s > seq), None)
            assert rentals[bases.rentals + seq].return_date == (first["return_d"] if first else None)


def test_lifecycle_interplay(spark):
    # made-up machine, customers and commands
    empty = {n: spark.createDataFrame([], s) for n, s in BUSINESS_TABLES.items()}
    d = dt.date(2026, 1, 1)
    machine = spark.createDataFrame(
        [(1, "mono", "X", 100, "in_stock", d, None, "S1", 90, None)], BUSINESS_TABLES["machines"]
    )
    tables = Tables(**{**empty, "machines": machine})
    names = [f.name for f in MACHINE_COMMANDS.fields]

    def cmd(seq, op, **kw):
        row = {n: None for n in names}
        row.update(seq=seq, cmd_date=d, op=op, **kw)
        return tuple(row[n] for n in names)

    base = dict(customer_name="An", customer_phone="090")
    rows = [
        cmd(1, "register", serial_number="S1", machine_type="mono", machine_name="Y", counter="0", amount="5"),
        cmd(2, "rent", machine_id=1, start_date="2026-1-2", end_date="2026-1-1", amount="10", **base),
        cmd(3, "counter", machine_id=1, counter="150"),
        cmd(4, "return", machine_id=1, return_date="2026-1-5", counter="50", **base),
        cmd(5, "counter", machine_id=1, counter="40"),
        cmd(6, "counter", machine_id=1, counter="60"),
        cmd(7, "sell", machine_id=1, quantity="1", amount="9", **base),
        cmd(8, "register", serial_number="S1", machine_type="color", machine_name="Z", counter="0", amount="5"),
        cmd(9, "maintain", machine_id=1, description="lau", amount="0"),
    ]
    res = apply_machine_commands(tables, spark.createDataFrame(rows, MACHINE_COMMANDS))
    out = {r.seq: (r.accepted, r.reject_reason, r.entity_id) for r in res.outcomes.collect()}
    assert out[1] == (False, "duplicate_serial", None)
    assert out[2] == (True, None, 1)
    assert out[3] == (False, "wrong_status", None)
    assert out[4] == (True, None, 1)
    assert out[5] == (False, "counter_decreased", None)
    assert out[6] == (True, None, 1)
    assert out[7] == (True, None, 1)
    assert out[8][0] and out[8][2] not in (None, 1)
    assert out[9] == (False, "not_found", None)
    m = res.tables.machines.collect()
    assert [(r.id, r.serial_number, r.status) for r in m] == [(out[8][2], "S1", "in_stock")]
    (rental,) = res.tables.rentals.collect()
    assert rental.return_date == dt.date(2026, 1, 5) and rental.return_counter == 50 and rental.machine_id is None
    readings = sorted((r.counter_value, r.machine_id) for r in res.tables.counter_readings.collect())
    assert readings == [(0, out[8][2]), (50, None), (60, None)]
    (sale,) = res.tables.machine_sales.collect()
    assert (sale.machine_id, sale.machine_name, sale.price) == (None, "X", 9)
