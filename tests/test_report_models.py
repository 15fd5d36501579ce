"""Reports against plain Python over the stored rows, nulls and repeated keys included."""

import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from stockbook import jobs
from stockbook.operators.machine_reports import monthly_page_volume
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ledger(spark):
    return lambda table: spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").collect()


def latest_costs(receipts):
    """Costs of all receipts on each item's last receipt date."""
    dated = [r for r in receipts if r.item_id is not None and r.receipt_date is not None]
    last = {}
    for r in dated:
        last[r.item_id] = max(last.get(r.item_id, r.receipt_date), r.receipt_date)
    costs = defaultdict(list)
    for r in dated:
        if r.receipt_date == last[r.item_id]:
            costs[r.item_id].append(r.unit_cost)
    return costs


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def times(a, b):
    return None if a is None or b is None else a * b


def folded(text):
    if text is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return plain.lower().replace("đ", "d")


def profits(ledger, key):
    """(key, units, revenue, profit): every sale at each of its item's latest costs."""
    types = {r.id: r.item_type for r in ledger("stock_items")}
    costs, groups = latest_costs(ledger("item_receipts")), defaultdict(list)
    for s in ledger("item_sales"):
        for cost in costs.get(s.item_id) or [None]:
            margin = None if s.unit_price is None else s.unit_price - (cost or 0)
            row = (s.quantity, times(s.unit_price, s.quantity), times(margin, s.quantity))
            groups[key(types.get(s.item_id))].append(row)
    return Counter((k, *map(total, zip(*rows))) for k, rows in groups.items())


def found(df):
    return Counter(map(tuple, df.collect()))


def money(value):
    return f"{value or 0:,.2f} VND"


def test_catalog_and_low_stock(spark, ledger):
    costs = latest_costs(ledger("item_receipts"))
    want = [(i.id, i.item_type, i.supplier, i.stock_qty, c) for i in ledger("stock_items") for c in costs.get(i.id) or [None]]
    assert found(jobs.item_catalog(spark, data_dir("odd"))) == Counter(want)
    low = Counter(r for r in want if r[3] is not None and r[3] < 10)
    assert found(jobs.low_stock(spark, data_dir("odd"))) == low


def test_profit_reports(spark, ledger):
    root, exact = data_dir("odd"), profits(ledger, lambda t: t)
    assert found(jobs.profit_by_item_type(spark, root)) == exact
    assert found(jobs.item_stats_formatted(spark, root)) == Counter((k, n, money(r), money(p)) for k, n, r, p in exact)
    assert found(jobs.profit_by_item_type_ci(spark, root)) == profits(ledger, folded)


def test_sales_history_newest_first(spark, ledger):
    types = {r.id: r.item_type for r in ledger("stock_items")}
    sales = sorted(ledger("item_sales"), key=lambda s: (s.sale_date is not None, s.sale_date or 0, s.id), reverse=True)
    want = [(s.id, types.get(s.item_id), times(s.unit_price, s.quantity)) for s in sales]
    pick = lambda df: [(r.id, r.item_type, r.revenue) for r in df.collect()]
    assert pick(jobs.item_sales_history(spark, data_dir("odd"))) == want
    assert pick(jobs.recent_item_sales(spark, data_dir("odd"))) == want[:10]


def contract(r):
    return None if None in (r.daily_rate, r.start_date, r.end_date) else r.daily_rate * (r.end_date - r.start_date).days


def test_rentals_newest_first(spark, ledger):
    names = {m.id: m.machine_name for m in ledger("machines")}
    rentals = sorted(ledger("rentals"), key=lambda r: (r.start_date is not None, r.start_date or 0, r.id), reverse=True)
    want = [(r.id, names.get(r.machine_id), contract(r)) for r in rentals]
    pick = lambda df: [(r.id, r.machine_name, r.profit) for r in df.collect()]
    assert pick(jobs.rental_history(spark, data_dir("odd"))) == want
    assert pick(jobs.recent_rentals(spark, data_dir("odd"))) == want[:10]


def test_machine_business(spark, ledger):
    sales, value = ledger("machine_sales"), total(map(contract, ledger("rentals")))
    profit = total(None if s.price is None else s.price - (s.cost or Decimal(0)) for s in sales)
    want = {("sale", len(sales), total(s.price for s in sales), profit), ("rental", len(ledger("rentals")), value, value)}
    assert found(jobs.machine_business_summary(spark, data_dir("odd"))) == Counter(want)
    shown = Counter((k, n, money(r), money(p)) for k, n, r, p in want)
    assert found(jobs.machine_stats_formatted(spark, data_dir("odd"))) == shown


def test_stock_with_sold_machines(spark, ledger):
    machines = {m.id: m for m in ledger("machines")}
    row = lambda m, i, status, day: (i, *(getattr(m, c, None) for c in ("machine_type", "machine_name", "counter")), status, day, *(getattr(m, c, None) for c in ("cost", "serial_number")))
    want = {row(m, m.id, "in_stock", m.acquired_date) for m in machines.values() if m.status == "in_stock"}
    want |= {row(machines.get(s.machine_id), s.machine_id, "sold", s.sale_date) for s in ledger("machine_sales")}
    assert found(jobs.machines_with_sold(spark, data_dir("odd"))) == Counter(want)


def newest(rows, day):
    return sorted(rows, key=lambda r: (getattr(r, day) is not None, getattr(r, day) or 0, r.id), reverse=True)


def test_receipts_services_and_machine_sales_newest_first(spark, ledger):
    root = data_dir("odd")
    types = {r.id: r.item_type for r in ledger("stock_items")}
    names = {m.id: m.machine_name for m in ledger("machines")}
    services = [(m.id, names.get(m.machine_id), m.description, m.cost) for m in newest(ledger("maintenance"), "maintenance_date")]
    service = lambda r: (r.id, r.machine_name, r.description, r.cost)
    cases = [
        (jobs.item_receipt_history, jobs.recent_item_receipts, lambda r: (r.id, r.item_type, r.quantity, r.unit_cost),
         [(r.id, types.get(r.item_id), r.quantity, r.unit_cost) for r in newest(ledger("item_receipts"), "receipt_date")]),
        (jobs.maintenance_history, jobs.recent_maintenance, service, services),
        (jobs.machine_sales_history, jobs.recent_machine_sales, lambda r: (r.id, r.machine_name, r.profit),
         [(s.id, s.machine_name, None if None in (s.price, s.cost) else s.price - s.cost) for s in newest(ledger("machine_sales"), "sale_date")]),
    ]
    for history, recent, pick, want in cases:
        assert [pick(r) for r in history(spark, root).collect()] == want
        assert [pick(r) for r in recent(spark, root).collect()] == want[:10]
    own = {m.id for m in ledger("maintenance") if m.machine_id == jobs.SAMPLE_MACHINE_ID}
    assert {service(r) for r in jobs.machine_maintenance(spark, root).collect()} == {s for s in services if s[0] in own}


def test_profit_with_one_cost_for_each_sale(spark, ledger):
    types = {r.id: r.item_type for r in ledger("stock_items")}
    last, groups = {}, defaultdict(list)
    for r in ledger("item_receipts"):
        if r.item_id is not None and r.receipt_date is not None:
            last[r.item_id] = max(last.get(r.item_id, (r.receipt_date, 0)), (r.receipt_date, r.id, r.unit_cost), key=lambda x: x[:2])
    for s in ledger("item_sales"):
        cost = last[s.item_id][2] if s.item_id in last else None
        margin = None if s.unit_price is None else s.unit_price - (cost or 0)
        groups[types.get(s.item_id)].append((s.quantity, times(s.unit_price, s.quantity), times(margin, s.quantity)))
    want = Counter((k, *map(total, zip(*rows))) for k, rows in groups.items())
    assert found(jobs.profit_by_item_type_last(spark, data_dir("odd"))) == want


def test_first_page_of_machines_with_sold_ones(spark, ledger):
    machines = {m.id: m for m in ledger("machines")}
    rows = {(m.id, m.status, m.acquired_date) for m in machines.values() if m.status in ("in_stock", "sold")}
    rows |= {(s.machine_id, "sold", s.sale_date) for s in ledger("machine_sales") if s.machine_id is not None}
    got = [(r.id, r.status, r.acquired_date) for r in jobs.machines_with_sold_after(spark, data_dir("odd")).collect()]
    page = {r[0] for r in got}
    assert page == set(sorted({r[0] for r in rows})[: len(page)]) and len(page) >= 10
    assert [r[0] for r in got] == sorted(r[0] for r in got) and set(got) == {r for r in rows if r[0] in page}


def test_page_volume_spreads_a_rise_over_its_days(spark):
    rows = [(1, 7, 1000, "2024-01-31"), (2, 7, 9999, None), (3, 7, 1910, "2024-05-01"), (4, 7, 100, "2024-05-02"), (5, 7, 130, "2024-05-02"), (6, None, 5, "2024-05-02")]
    readings = spark.createDataFrame(rows, "id long, machine_id long, counter_value int, record_date string").selectExpr(
        "id", "machine_id", "counter_value", "CAST(record_date AS DATE) AS record_date"
    )
    # 910 pages over 91 days: 29 in February, 31 in March, 30 in April, 1 in May; then a reset and 30 pages more.
    got = {str(r.month)[:7]: (r.pages, r.readings) for r in monthly_page_volume(readings).collect()}
    assert got == {"2024-01": (0, 1), "2024-02": (290, 0), "2024-03": (310, 0), "2024-04": (300, 0), "2024-05": (40, 3)}
