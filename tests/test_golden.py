"""Hand-computed cases for the report rules on tiny made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockbook.operators import item_reports as ir
from stockbook.operators import machine_reports as mr
from stockbook.plans.snapshot import SnapshotStore
from stockbook.schema import BUSINESS_TABLES

D = dt.date


def _df(spark, table, rows):
    return spark.createDataFrame(rows, BUSINESS_TABLES[table])


@pytest.fixture()
def shop(spark):
    # made-up items, receipts and sales
    items = _df(spark, "stock_items", [(1, "Mực", "An", 5), (2, "Trống", "Bình", 0)])
    receipts = _df(
        spark,
        "item_receipts",
        [
            (1, 1, 1, D(2025, 1, 1), Decimal("10.00")),
            (2, 1, 1, D(2025, 3, 1), Decimal("30.00")),
            (3, 1, 1, D(2025, 3, 1), Decimal("40.00")),
            (4, 2, 1, D(2025, 2, 1), None),
            (5, None, 1, D(2026, 1, 1), Decimal("99.00")),
        ],
    )
    sales = _df(
        spark,
        "item_sales",
        [
            (1, 1, 2, D(2025, 2, 1), Decimal("50.00"), "A", "1"),
            (2, 2, 1, D(2025, 2, 1), Decimal("20.00"), "B", "2"),
            (3, None, 3, D(2025, 2, 1), Decimal("5.00"), "C", None),
            (4, 1, None, D(2025, 2, 1), Decimal("50.00"), "D", None),
        ],
    )
    return items, receipts, sales


def test_ties_on_latest_date_count_once_per_receipt(spark, shop):
    items, receipts, sales = shop
    got = {r.item_type: tuple(r)[1:] for r in ir.profit_by_item_type(sales, items, receipts).collect()}
    # item 1 has two receipts on its latest date (30 and 40): its sale counts twice
    assert got["Mực"] == (4, Decimal("200.00"), Decimal("200.00") - 2 * (Decimal("30") + Decimal("40")) + Decimal("0"))
    # item 2's latest receipt has no cost: costed at 0
    assert got["Trống"] == (1, Decimal("20.00"), Decimal("20.00"))
    # sales of deleted items form the NULL group, profit equal to revenue
    assert got[None] == (3, Decimal("15.00"), Decimal("15.00"))


def test_last_tie_counts_each_sale_once_and_reconciles(spark, shop):
    items, receipts, sales = shop
    got = {r.item_type: tuple(r)[1:] for r in ir.profit_by_item_type(sales, items, receipts, ties="last").collect()}
    assert got["Mực"] == (2, Decimal("100.00"), Decimal("100.00") - 2 * Decimal("40.00"))
    totals = ir.item_sales_totals(sales).first()
    assert sum(v[0] for v in got.values()) == totals.total_quantity
    assert sum(v[1] for v in got.values()) == totals.total_revenue


def test_latest_cost_keeps_ties_and_null_cost(spark, shop):
    _, receipts, _ = shop
    rows = sorted(tuple(r) for r in ir.latest_item_cost(receipts).collect())
    assert rows == [(2, 1, D(2025, 3, 1), Decimal("30.00")), (3, 1, D(2025, 3, 1), Decimal("40.00")), (4, 2, D(2025, 2, 1), None)]


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.5"),), (Decimal("-1000"),), (None,)], "v decimal(38,2)")
    from stockbook.functions.money import money_text

    assert [r[0] for r in df.select(money_text(F.col("v"))).collect()] == [
        "1,234,567.50 VND",
        "-1,000.00 VND",
        "0.00 VND",
    ]


def test_machine_summary_and_rental_value(spark):
    # made-up machine sales and rental contracts
    sales = _df(
        spark,
        "machine_sales",
        [(1, None, "X", D(2025, 1, 1), Decimal("100.00"), None, "A", "1"), (2, 3, "Y", D(2025, 1, 2), Decimal("50.00"), Decimal("80.00"), "B", "2")],
    )
    rentals = _df(
        spark,
        "rentals",
        [
            (1, 1, "A", "1", D(2025, 1, 1), D(2025, 1, 11), Decimal("7.00"), None, None, None, None),
            (2, 1, "A", "1", D(2025, 1, 5), D(2025, 1, 5), Decimal("7.00"), None, None, None, None),
            (3, 2, "B", "2", D(2025, 1, 5), D(2025, 1, 3), Decimal("7.00"), D(2025, 2, 1), 10, "B", "2"),
        ],
    )
    rows = {r.line: tuple(r)[1:] for r in mr.machine_business_summary(sales, rentals).collect()}
    # a NULL cost counts as 0 in the summary; rental value = rate x signed contracted days
    assert rows["sale"] == (2, Decimal("150.00"), Decimal("100.00") + Decimal("-30.00"))
    assert rows["rental"] == (3, Decimal("56.00"), Decimal("56.00"))
    per_sale = {r.id: r.profit for r in mr.machine_sales_history(sales).collect()}
    assert per_sale == {1: None, 2: Decimal("-30.00")}
    per_rental = {r.id: r.profit for r in mr.rental_history(rentals, _df(spark, "machines", [])).collect()}
    assert per_rental == {1: Decimal("70.00"), 2: Decimal("0.00"), 3: Decimal("-14.00")}


def test_service_due_counts_the_due_day_and_never_serviced(spark):
    # made-up machines
    machines = _df(
        spark,
        "machines",
        [
            (1, "mono", "A", 1, "in_stock", None, None, "S1", 90, D(2025, 10, 3)),
            (2, "mono", "B", 1, "rented", None, None, "S2", 90, D(2025, 10, 4)),
            (3, "mono", "C", 1, "in_stock", None, None, "S3", 90, None),
            (4, "mono", "D", 1, "in_stock", None, None, "S4", None, D(2020, 1, 1)),
        ],
    )
    due = {r.id for r in mr.maintenance_due(machines, D(2026, 1, 1)).collect()}
    assert due == {1}
    assert {r.id for r in mr.maintenance_due(machines, D(2026, 1, 2)).collect()} == {1, 2}


def test_failed_publish_leaves_no_snapshot(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    good = spark.range(3)
    broken = spark.range(3).select(F.raise_error(F.lit("disk gone")).alias("x"))
    with pytest.raises(Exception):
        store.publish("batch=000000000001", {"a": good, "b": broken})
    assert not store.is_complete("batch=000000000001")
    assert store.latest() is None
    store.publish("batch=000000000001", {"a": good, "b": good})
    assert store.latest() == "batch=000000000001"
