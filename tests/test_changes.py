"""Changes of several replays combine into the right next tables."""

import datetime as dt
from decimal import Decimal

from stockbook.plans.changes import LedgerChanges, apply_changes
from stockbook.schema import BUSINESS_TABLES, Tables

D = dt.date


def test_appends_detaches_and_closings_combine(spark):
    # made-up machines, rentals and readings
    def df(t, rows):
        return spark.createDataFrame(rows, BUSINESS_TABLES[t])

    base = {t: df(t, []) for t in BUSINESS_TABLES}
    base["rentals"] = df("rentals", [(1, 7, "A", "1", D(2025, 1, 1), D(2025, 2, 1), Decimal("5.00"), None, None, None, None)])
    base["counter_readings"] = df("counter_readings", [(1, 7, 10, D(2025, 1, 1)), (2, 8, 20, D(2025, 1, 1))])
    tables = Tables(**base)
    first = LedgerChanges(
        appended={"counter_readings": df("counter_readings", [(3, 7, 30, D(2026, 1, 1))])},
        closings=spark.createDataFrame(
            [(1, D(2026, 1, 2), 35, "B", "2")],
            "id bigint, return_date date, return_counter int, return_customer_name string, return_customer_phone string",
        ),
    )
    second = LedgerChanges(
        appended={"counter_readings": df("counter_readings", [(4, 8, 25, D(2026, 1, 3))])},
        removed_machines=spark.createDataFrame([(7,)], "id bigint"),
    )
    out = apply_changes(tables, [first, second])
    readings = sorted(tuple(r) for r in out.counter_readings.collect())
    assert readings == [(1, None, 10, D(2025, 1, 1)), (2, 8, 20, D(2025, 1, 1)), (3, None, 30, D(2026, 1, 1)), (4, 8, 25, D(2026, 1, 3))]
    (rental,) = out.rentals.collect()
    assert (rental.machine_id, rental.return_date, rental.return_counter, rental.return_customer_name) == (
        None,
        D(2026, 1, 2),
        35,
        "B",
    )
    assert out.stock_items is tables.stock_items
