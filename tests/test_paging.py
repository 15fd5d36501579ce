"""Paging laws: numbered pages cover the list once; keyset cursors visit every row once, then wrap."""

from pyspark.sql import functions as F

from stockbook.operators import paging as pg
from stockbook.operators.item_reports import item_catalog
from stockbook.operators.machine_reports import available_machines
from stockbook.schema import load_tables
from tests.conftest import data_dir


def test_numbered_pages_cover_catalog_once(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    whole = sorted(map(tuple, item_catalog(t.stock_items, t.item_receipts).collect()), key=str)
    seen, page = [], 1
    while True:
        rows = pg.item_catalog_page(t.stock_items, t.item_receipts, page=page, size=25).collect()
        if not rows:
            break
        seen += [tuple(r) for r in rows]
        page += 1
    assert sorted(seen, key=str) == whole


def test_machine_cursor_visits_each_once_then_wraps(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    in_stock = {r.id for r in t.machines.where("status = 'in_stock'").collect()}
    seen, cursor = [], None
    first = [r.id for r in pg.available_machines_after(t.machines, None, 20).collect()]
    while True:
        ids = [r.id for r in pg.available_machines_after(t.machines, cursor, 20).collect()]
        if cursor is not None and ids == first:
            break
        seen += ids
        cursor = max(ids)
    assert sorted(seen) == sorted(in_stock) and len(seen) == len(set(seen))


def test_item_cursor_visits_each_item_once_then_wraps(spark):
    t = load_tables(spark, data_dir("odd"))
    ids = {r.id for r in t.stock_items.collect()}
    first = {r.id for r in pg.item_catalog_after(t.stock_items, t.item_receipts, None, 20).collect()}
    seen, cursor = [], None
    while True:
        page = {r.id for r in pg.item_catalog_after(t.stock_items, t.item_receipts, cursor, 20).collect()}
        if cursor is not None and page == first:
            break
        seen += sorted(page)
        cursor = max(page)
    assert sorted(seen) == sorted(ids)


def test_sold_cursor_pages_by_distinct_id(spark):
    t = load_tables(spark, data_dir("odd"))
    rows = pg.machines_with_sold_after(t.machines, t.machine_sales, None, 20).collect()
    assert len({r.id for r in rows}) == 20 and all(r.id is not None for r in rows)
    last = max(r.id for r in rows)
    beyond = pg.machines_with_sold_after(t.machines, t.machine_sales, 10**12, 20).collect()
    assert {r.id for r in beyond} == {r.id for r in rows}
    assert min(r.id for r in pg.machines_with_sold_after(t.machines, t.machine_sales, last, 20).collect()) > last


def test_deep_pages_start_near_their_rows(spark):
    t = load_tables(spark, data_dir("odd"))
    catalog = [tuple(r) for r in item_catalog(t.stock_items, t.item_receipts).orderBy("id", F.col("unit_cost").asc_nulls_first()).collect()]
    machines = [r.id for r in available_machines(t.machines).collect()]
    for page in (2, 7, len(catalog) // 10 + 1, len(catalog)):
        # no row may be sorted along, so each start is found by counting
        got = pg.item_catalog_page(t.stock_items, t.item_receipts, page, 10, near=0).collect()
        assert [(r.id, r.unit_cost) for r in got] == [(r[0], r[-1]) for r in catalog[(page - 1) * 10 : page * 10]]
        got = pg.available_machines_page(t.machines, page, 10, near=0).collect()
        assert [r.id for r in got] == machines[(page - 1) * 10 : page * 10]


def test_the_start_of_a_deep_page_leaves_few_rows_before_it(spark):
    places = spark.range(0, 3_000_000, 3)
    assert pg.start_of_page(places, 5) == (None, 5)
    first, skip = pg.start_of_page(places, 777_777, near=100)
    assert skip <= 100 and places.where(f"id < {first}").count() + skip == 777_777
    assert places.where(f"id >= {pg.start_of_page(places, 2_000_000, near=100)[0]}").isEmpty()
    assert pg.start_of_page(places.limit(0), 50_000) == (None, 0)
