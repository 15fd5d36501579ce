"""Overdue rentals and purchase proposals against plain Python over the stored rows."""

import datetime as dt
from collections import Counter

from stockbook import jobs
from tests.conftest import data_dir

AS_OF = dt.date(2026, 1, 1)


def rows(spark, table):
    return spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").collect()


def test_overdue_rentals(spark):
    names = {m.id: m.machine_name for m in rows(spark, "machines")}
    want = Counter()
    for r in rows(spark, "rentals"):
        if r.return_date is None and r.end_date is not None and r.end_date < AS_OF:
            days = (AS_OF - r.end_date).days
            value = None if r.daily_rate is None else r.daily_rate * days
            want[r.id, r.machine_id, names.get(r.machine_id), r.customer_name, r.customer_phone, r.end_date, days, value] += 1
    assert want and Counter(map(tuple, jobs.overdue_rentals(spark, data_dir("odd")).collect())) == want


def test_reorder_plan(spark):
    sold = Counter()
    for s in rows(spark, "item_sales"):
        if s.sale_date and AS_OF - dt.timedelta(days=90) <= s.sale_date < AS_OF and (s.quantity or 0) > 0:
            sold[s.item_id] += s.quantity
    last = {}
    for r in rows(spark, "item_receipts"):
        if r.unit_cost is not None:
            last[r.item_id] = max(last.get(r.item_id, (dt.date.min, 0, 0)), (r.receipt_date or dt.date.min, r.id, r.unit_cost))
    want = Counter()
    for i in rows(spark, "stock_items"):
        order = -(-sold[i.id] * 30 // 90) - (i.stock_qty or 0)
        if order > 0:
            cost = last[i.id][2] if i.id in last else 0
            want[i.id, i.item_type, i.supplier, i.stock_qty, sold[i.id], order, cost, order * cost] += 1
    assert want and Counter(map(tuple, jobs.reorder_plan(spark, data_dir("odd")).collect())) == want
