"""Input checks: each rule, and the order missing -> format -> range."""

import datetime as dt
from decimal import Decimal

from stockbook.operators.validation import validate_item_commands, validate_machine_commands
from stockbook.schema import ITEM_COMMANDS, MACHINE_COMMANDS

D = dt.date(2026, 1, 2)


def _items(spark, rows):
    full = [(i + 1, D, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, ITEM_COMMANDS)


def test_item_rules(spark):
    # made-up clerk input, with junk and padded fields on purpose
    # op, item_id, item_type, supplier, quantity, amount, name, phone
    cases = [
        (("receive", None, "Mực", "NCC", "3", "100", None, None), None, 3, Decimal("100.00")),
        (("receive", None, "Mực", "NCC", " 7 ", None, None, None), None, 7, None),
        (("receive", None, "Mực", "NCC", "3", "", None, None), None, 3, None),
        (("receive", None, "", "NCC", "3", "1", None, None), "missing_field", None, None),
        (("receive", None, " ", "NCC", "3", "1", None, None), None, 3, Decimal("1.00")),
        (("receive", None, "Mực", "NCC", "3.0", "1", None, None), "bad_format", None, None),
        (("receive", None, "Mực", "NCC", "abc", None, None, None), "bad_format", None, None),
        (("receive", None, "Mực", "NCC", "0", None, None, None), "out_of_range", None, None),
        (("receive", None, "Mực", "NCC", "-2", None, None, None), "out_of_range", None, None),
        (("receive", None, "Mực", "NCC", "2", "5tr", None, None), "bad_format", None, None),
        (("receive", None, "Mực", "NCC", "2", "1_000", None, None), "bad_format", None, None),
        (("receive", None, "Mực", "NCC", "2", "nan", None, None), "bad_format", None, None),
        (("receive", None, "Mực", "NCC", "2", "1.000.000", None, None), "bad_format", None, None),
        (("receive", None, "Mực", "NCC", "2", "-0.001", None, None), "out_of_range", None, None),
        (("receive", None, "Mực", "NCC", "2", "1e3", None, None), None, 2, Decimal("1000.00")),
        (("receive", None, "Mực", "NCC", "2", "1.005", None, None), None, 2, Decimal("1.01")),
        (("receive", None, "Mực", "NCC", "2", "1e20", None, None), "out_of_range", None, None),
        (("receive", None, "Mực", "NCC", "99999999999", None, None, None), "out_of_range", None, None),
        (("sell", 5, None, None, "2", "0", "An", "090"), None, 2, Decimal("0.00")),
        (("sell", 5, None, None, "2", "10", "An", None), "missing_field", None, None),
        (("sell", None, None, None, "abc", "10", "An", "090"), "missing_field", None, None),
        (("sell", 5, None, None, "abc", "-1", "An", "090"), "bad_format", None, None),
        (("sell", 5, None, None, "0", "-1", "An", "090"), "out_of_range", None, None),
        (("delete", 5, None, None, "abc", None, None, None), None, None, None),
        (("delete", None, None, None, None, None, None, None), "missing_field", None, None),
        (("restock", 5, None, None, "1", "1", None, None), "bad_format", None, None),
    ]
    df = _items(spark, [c[0] for c in cases])
    got = {r.seq: r for r in validate_item_commands(df.unionByName(df)).collect()}
    assert len(got) == len(cases)
    for i, (_, reason, qty, amount) in enumerate(cases):
        r = got[i + 1]
        assert (r.reject_reason, r.quantity, r.amount) == (reason, qty, amount), (i, cases[i], r)


def test_machine_rules(spark):
    # made-up clerk input, with junk dates and amounts on purpose
    base = dict.fromkeys(
        [
            "machine_id",
            "serial_number",
            "machine_type",
            "machine_name",
            "counter",
            "quantity",
            "amount",
            "start_date",
            "end_date",
            "return_date",
            "description",
            "customer_name",
            "customer_phone",
        ]
    )

    def cmd(op, **kw):
        return {**base, "op": op, **kw}

    rent = dict(machine_id=1, customer_name="An", customer_phone="090", amount="50000")
    cases = [
        (cmd("register", machine_type="mono", machine_name="X", counter="0", amount="1", serial_number="S"), None),
        (cmd("register", machine_type="mono", machine_name="X", counter="-1", amount="1", serial_number="S"), "out_of_range"),
        (cmd("register", machine_type="mono", machine_name="X", counter="1", amount="1", serial_number=""), "missing_field"),
        (cmd("rent", start_date="2026-3-5", end_date="2026-03-06", **rent), None),
        (cmd("rent", start_date="5/3/2026", end_date="2026-03-06", **rent), "bad_format"),
        (cmd("rent", start_date="2026-02-30", end_date="2026-03-06", **rent), "bad_format"),
        (cmd("rent", start_date=" 2026-03-05", end_date="2026-03-06", **rent), "bad_format"),
        (cmd("rent", start_date="2026-03-05", end_date=None, **rent), "missing_field"),
        (cmd("return", machine_id=1, return_date="2026-1-9", counter="5", customer_name="A", customer_phone="1"), None),
        (cmd("counter", machine_id=1, counter="-5"), None),
        (cmd("counter", machine_id=1, counter="x"), "bad_format"),
        (cmd("maintain", machine_id=1, description="", amount="1"), "missing_field"),
        (cmd("maintain", machine_id=1, description="thay mực\nlau", amount="0"), None),
        (cmd("sell", machine_id=1, quantity="2", amount="1", customer_name="A", customer_phone="1"), None),
        (cmd("sell", machine_id=1, quantity="0", amount="1", customer_name="A", customer_phone="1"), "out_of_range"),
        (cmd("delete", machine_id=1), None),
        (cmd("fix", machine_id=1), "bad_format"),
    ]
    names = [f.name for f in MACHINE_COMMANDS.fields]
    rows = []
    for i, (c, _) in enumerate(cases):
        c = {**c, "seq": i + 1, "cmd_date": D}
        rows.append(tuple(c[n] for n in names))
    got = {r.seq: r for r in validate_machine_commands(spark.createDataFrame(rows, MACHINE_COMMANDS)).collect()}
    for i, (_, reason) in enumerate(cases):
        assert got[i + 1].reject_reason == reason, (i, cases[i], got[i + 1])
    assert got[4].start_date == dt.date(2026, 3, 5) and got[4].amount == Decimal("50000.00")
    assert got[9].return_date == dt.date(2026, 1, 9) and got[9].counter == 5
    assert got[10].counter == -5
    assert got[14].quantity == 2
