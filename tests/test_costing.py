"""Stock value, sales below cost and payback against plain Python over the stored rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from stockbook import jobs
from stockbook.operators.costing import below_cost_sales, machine_payback, stock_valuation
from stockbook.schema import BUSINESS_TABLES
from tests.conftest import data_dir

FIRST = dt.date.min


@pytest.fixture(params=["odd", "sf0.001"])
def root(request):
    return data_dir(request.param)


def rows(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def test_stock_valuation(spark, root):
    receipts = defaultdict(list)
    for r in rows(spark, root, "item_receipts"):
        if r.item_id is not None and (r.quantity or 0) > 0:
            receipts[r.item_id].append((r.receipt_date or FIRST, r.id, r.quantity, r.unit_cost or 0))
    want = Counter()
    for i in rows(spark, root, "stock_items"):
        left = on_hand = max(i.stock_qty or 0, 0)
        value, oldest = Decimal(0), None
        for day, _, quantity, cost in sorted(receipts[i.id], reverse=True):
            if not left:
                break
            taken = min(left, quantity)
            left, value, oldest = left - taken, value + taken * cost, day
        want[i.id, i.item_type, i.supplier, i.stock_qty, on_hand - left, left, value, None if oldest == FIRST else oldest] += 1
    assert Counter(map(tuple, jobs.stock_valuation(spark, root).collect())) == want
    assert any(k[4] for k in want)


def test_below_cost_sales(spark, root):
    receipts = defaultdict(list)
    for r in rows(spark, root, "item_receipts"):
        if None not in (r.item_id, r.receipt_date, r.unit_cost):
            receipts[r.item_id].append((r.receipt_date, r.id, r.unit_cost))
    for known in receipts.values():
        known.sort()
    want = Counter()
    for s in rows(spark, root, "item_sales"):
        if None in (s.item_id, s.sale_date, s.quantity, s.unit_price):
            continue
        before = [cost for day, _, cost in receipts[s.item_id] if day <= s.sale_date]
        if before and s.unit_price < before[-1]:
            want[s.id, s.item_id, s.sale_date, s.quantity, s.unit_price, before[-1], (before[-1] - s.unit_price) * s.quantity] += 1
    assert want and Counter(map(tuple, jobs.below_cost_sales(spark, root).collect())) == want


def test_a_later_receipt_changes_no_sale(spark, root):
    sales, receipts = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("item_sales", "item_receipts"))
    later = receipts.selectExpr("id + 1000000 AS id", "item_id", "quantity", "DATE'2031-01-01' AS receipt_date", "unit_cost * 9 AS unit_cost")
    assert sorted(below_cost_sales(sales, receipts).collect()) == sorted(below_cost_sales(sales, receipts.union(later)).collect())


def test_machine_payback(spark, root):
    events = defaultdict(list)
    for r in rows(spark, root, "rentals"):
        if None not in (r.machine_id, r.start_date, r.end_date, r.daily_rate):
            events[r.machine_id].append((r.start_date, r.daily_rate * (r.end_date - r.start_date).days, 0))
    for m in rows(spark, root, "maintenance"):
        if None not in (m.machine_id, m.maintenance_date, m.cost):
            events[m.machine_id].append((m.maintenance_date, 0, m.cost))
    want = Counter()
    for m in rows(spark, root, "machines"):
        own = events[m.id]
        net = sum(e - c for _, e, c in own)
        reached = None
        for day in sorted({d for d, _, _ in own}):
            if m.cost is not None and reached is None and sum(e - c for d, e, c in own if d <= day) >= m.cost:
                reached = day
        want[m.id, m.machine_name, m.cost, sum(e for _, e, _ in own), sum(c for _, _, c in own), None if m.cost is None else net - m.cost, reached] += 1
    assert any(k[6] for k in want) and Counter(map(tuple, jobs.machine_payback(spark, root).collect())) == want


def test_empty_tables(spark):
    none = {t: spark.createDataFrame([], s) for t, s in BUSINESS_TABLES.items()}
    assert stock_valuation(none["stock_items"], none["item_receipts"]).count() == 0
    assert below_cost_sales(none["item_sales"], none["item_receipts"]).count() == 0
    assert machine_payback(none["machines"], none["rentals"], none["maintenance"]).count() == 0
