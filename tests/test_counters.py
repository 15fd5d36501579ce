"""Counters recorded in stretches, against a plain loop."""

import datetime as dt
import random

from stockbook.operators.counters import record_counters
from stockbook.schema import BUSINESS_TABLES, COMMAND_TABLES, IN_STOCK, RENTED, Tables


def test_busy_machine_in_many_stretches(spark):
    # made-up machines and readings: most commands name machine 1, some a rented or unknown one
    rng = random.Random(4)
    stored = {1: (50, IN_STOCK), 2: (None, IN_STOCK), 3: (7, RENTED), 4: (9, None)}
    tables = {t: spark.createDataFrame([], schema) for t, schema in BUSINESS_TABLES.items()}
    machine = lambda **values: tuple(values.get(f.name) for f in BUSINESS_TABLES["machines"])
    tables["machines"] = spark.createDataFrame(
        [machine(id=i, counter=counter, status=status) for i, (counter, status) in stored.items()], BUSINESS_TABLES["machines"]
    )
    day = dt.date(2026, 3, 1)
    given = []
    for seq in rng.sample(range(1000), 300):
        given.append((seq, rng.choice([1, 1, 1, 1, 2, 3, 4, 5]), rng.choice(["", "x", *(str(seq + rng.randrange(-90, 90)) for _ in range(30))])))
    command = lambda **values: tuple(values.get(f.name) for f in COMMAND_TABLES["machine_commands"])
    rows = [command(seq=s, op="counter", machine_id=m, counter=v, cmd_date=day) for s, m, v in given]
    rows += rows[:20] + [command(seq=2000, op="delete", machine_id=1, cmd_date=day)]
    commands = spark.createDataFrame(rows, COMMAND_TABLES["machine_commands"])

    now, expected, readings = {i: counter for i, (counter, _) in stored.items()}, {}, set()
    for seq, m, value in sorted(given):
        if not value.removeprefix("-").isdigit():
            reason = "invalid"
        elif m not in stored:
            reason = "not_found"
        elif stored[m][1] != IN_STOCK:
            reason = "wrong_status"
        elif int(value) < (now[m] or 0):
            reason = "counter_decreased"
        else:
            reason, now[m] = None, int(value)
            readings.add((m, int(value), day))
        expected[seq] = (reason, None if reason else m)
    following, outcomes = record_counters(Tables(**tables), commands, stretch=40)
    known = {"not_found", "wrong_status", "counter_decreased", None}
    got = {r.seq: (r.reject_reason if r.reject_reason in known else "invalid", r.entity_id) for r in outcomes.collect()}
    assert got == expected
    assert outcomes.count() == len(given)
    assert {reason for reason, _ in expected.values()} == known | {"invalid"}
    assert {r.id: r.counter for r in following.machines.collect()} == now
    assert {(r.machine_id, r.counter_value, r.record_date) for r in following.counter_readings.collect()} == readings
