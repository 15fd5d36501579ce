"""Random command feeds: the Spark replays equal the sequential models exactly."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockbook.operators.item_ledger import apply_item_commands, item_id_bases
from stockbook.operators.machine_ledger import apply_machine_commands, machine_id_bases
from stockbook.operators.validation import parse_item_commands, parse_machine_commands
from stockbook.schema import BUSINESS_TABLES, ITEM_COMMANDS, MACHINE_COMMANDS, Tables
from tests import models

# Made-up items, machines, customers and junk command fields for random feeds.
D0 = dt.date(2026, 1, 1)
TYPES = ["Mực", "Mực ", "mực", None]
SUPPLIERS = ["An", "Bình"]
QTY = ["1", "2", "5", " 3 ", "0", "-1", "x", "", None, "40"]
AMOUNT = ["10", "0", "", "abc", "-5", None, "1.005", "2e2"]

settings.register_profile("spark", max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
settings.load_profile("spark")

item_row = st.tuples(
    st.sampled_from(["receive", "sell", "delete", "undo"]),
    st.sampled_from([1, 2, 3, 9, None]),
    st.sampled_from(TYPES),
    st.sampled_from(SUPPLIERS),
    st.sampled_from(QTY),
    st.sampled_from(AMOUNT),
)


def _empty(spark):
    return {n: spark.createDataFrame([], s) for n, s in BUSINESS_TABLES.items()}


@given(
    stock=st.lists(st.sampled_from([0, 3, 10, None]), min_size=3, max_size=3),
    feed=st.lists(item_row, min_size=20, max_size=60),
)
def test_item_replay_matches_model(spark, stock, feed):
    items = [(1, "Mực", "An", stock[0]), (2, "Mực", "An", stock[1]), (3, None, "An", stock[2])]
    receipts = [(1, 1, 1, dt.date(2025, 1, 1), Decimal("7.00")), (2, 1, 1, None, Decimal("9.00")), (3, 2, 1, dt.date(2025, 1, 1), None)]
    t = _empty(spark)
    t["stock_items"] = spark.createDataFrame(items, BUSINESS_TABLES["stock_items"])
    t["item_receipts"] = spark.createDataFrame(receipts, BUSINESS_TABLES["item_receipts"])
    tables = Tables(**t)
    rows = [
        (i + 1, D0 + dt.timedelta(days=i // 7), op, iid, typ, sup, q, a, "Khách", "090")
        for i, (op, iid, typ, sup, q, a) in enumerate(feed)
    ]
    commands = spark.createDataFrame(rows, ITEM_COMMANDS)
    bases = item_id_bases(tables)
    res = apply_item_commands(tables, commands, bases)
    cmds = [r.asDict() for r in parse_item_commands(commands).collect()]
    exp_out, exp_items, exp_receipts, _, _ = models.replay_items(
        {i[0]: list(i[1:]) for i in items},
        [(r[0], r[1], r[3], r[4]) for r in receipts],
        cmds,
        {"items": bases.items, "sales": bases.sales, "receipts": bases.receipts},
    )
    got = {r.seq: (r.op, r.accepted, r.reject_reason, r.entity_id) for r in res.outcomes.collect()}
    assert got == exp_out
    assert {r.id: [r.item_type, r.supplier, r.stock_qty] for r in res.tables.stock_items.collect()} == exp_items
    new = {r.id: r.unit_cost for r in res.tables.item_receipts.collect() if r.id > bases.receipts}
    assert new == {r[0]: r[4] for r in exp_receipts}


machine_row = st.tuples(
    st.sampled_from(["register", "rent", "return", "sell", "delete", "counter", "maintain"]),
    st.sampled_from([1, 2, 3, 7]),
    st.sampled_from(["S1", "S2", "S3"]),
    st.sampled_from(["0", "50", "100", "150", "-1", "x"]),
    st.sampled_from(["1", "2"]),
)


@given(status=st.lists(st.sampled_from(["in_stock", "rented", "sold"]), min_size=3, max_size=3), feed=st.lists(machine_row, min_size=20, max_size=60))
def test_machine_replay_matches_model(spark, status, feed):
    machines = [
        (1, "mono", "A", 100, status[0], D0, Decimal("1.00"), "S1", 90, None),
        (2, "color", "B", None, status[1], D0, None, None, 90, None),
        (3, "mono", "C", 5, status[2], D0, Decimal("3.00"), "S2", 90, None),
    ]
    t = _empty(spark)
    t["machines"] = spark.createDataFrame(machines, BUSINESS_TABLES["machines"])
    tables = Tables(**t)
    names = [f.name for f in MACHINE_COMMANDS.fields]
    rows = []
    for i, (op, mid, serial, counter, qty) in enumerate(feed):
        c = dict.fromkeys(names)
        c.update(seq=i + 1, cmd_date=D0, op=op, customer_name="An", customer_phone="090", amount="10")
        if op == "register":
            c.update(serial_number=serial, machine_type="mono", machine_name="N", counter=counter)
        else:
            c.update(machine_id=mid, counter=counter, quantity=qty, start_date="2026-1-2", end_date="2026-1-9")
            c.update(return_date="2026-1-5", description="lau")
        rows.append(tuple(c[n] for n in names))
    commands = spark.createDataFrame(rows, MACHINE_COMMANDS)
    bases = machine_id_bases(tables)
    res = apply_machine_commands(tables, commands, bases)
    cmds = [r.asDict() for r in parse_machine_commands(commands).collect()]
    exp_out, exp_machines, _ = models.replay_machines({m[0]: dict(zip(names_of_machines(), m)) for m in machines}, cmds, {"machines": bases.machines})
    got = {r.seq: (r.op, r.accepted, r.reject_reason, r.entity_id) for r in res.outcomes.collect()}
    assert got == exp_out
    assert {r.id: r.asDict() for r in res.tables.machines.collect()} == exp_machines
    # machines the feed rented (stored as not rented) are rented exactly while a contract opened here is open
    stored = {m[0]: m[4] for m in machines}
    opened_here = {r.machine_id for r in res.tables.rentals.where("return_date is null").collect()}
    for mid, m in exp_machines.items():
        if stored.get(mid) != "rented":
            assert (m["status"] == "rented") == (mid in opened_here), mid


def names_of_machines():
    return [f.name for f in BUSINESS_TABLES["machines"].fields]
