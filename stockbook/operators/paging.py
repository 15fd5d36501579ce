"""Numbered (offset) and keyset (after a cursor id) pages of the screen lists.

Numbered pages sort by a total order and use Spark's offset + limit, which
plans as a single top-k (TakeOrderedAndProject); deep ones first find their
start from row counts.  Keyset pages pick the next
ids first and only then expand them, so the expensive part (latest costs)
runs for one page of items instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.operators.item_reports import CATALOG_COLUMNS, item_catalog
from stockbook.operators.machine_reports import MACHINE_COLUMNS, _sold_rows
from stockbook.schema import IN_STOCK, SOLD

ITEM_PAGE_SIZE = 10
MACHINE_PAGE_SIZE = 15
KEYSET_PAGE_SIZE = 20
NEAR_ROWS = 10_000  # that may be sorted along with a page
RANGES = 1000  # in which rows are counted to find a deep page
UNDATED = 10_000_000  # days, beyond every date


def start_of_page(places: DataFrame, skip: int, near: int = NEAR_ROWS) -> tuple[int | None, int]:
    """Where to read from, and how many rows to skip there, to pass the first ``skip`` rows.

    ``places`` has one column of whole numbers that never fall along the list.
    Rows are counted by range of them, and the range that holds the page's
    start is split anew until at most ``near`` rows lie before it, so no task
    sorts the rows of all earlier pages.  None means the list's beginning.
    """
    if skip <= near:
        return None, skip
    places = places.toDF("place")
    low, high = places.agg(F.min("place"), F.max("place")).first()
    if low is None:
        return None, 0
    while skip > near and low < high:
        width = -(-(high - low + 1) // RANGES)
        inside = places.where(F.col("place").between(low, high))
        counts = inside.groupBy(F.expr(f"(place - {low}) div {width}").alias("part")).agg(F.count("*").alias("held"))
        for part, held in counts.orderBy("part").collect():  # one row for each range
            if skip < held:
                break
            skip -= held
        else:
            return high + 1, 0
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low, skip


def page_by_offset(
    df: DataFrame, order: list, page: int = 1, size: int = 20, place: Column | None = None, near: int = NEAR_ROWS
) -> DataFrame:
    """Rows at positions (page - 1) * size + 1 to page * size of ``df`` in ``order``.

    ``place``, a whole number that never falls in ``order``, lets deep pages
    start near their own rows.
    """
    skip = _rows_before(page, size)
    if place is not None:
        first, skip = start_of_page(df.select(place), skip, near)
        df = df if first is None else df.where(place >= first)
    return df.orderBy(*order).offset(skip).limit(size)


def _rows_before(page: int, size: int) -> int:
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    return (page - 1) * size


def _catalog_order() -> list:
    return [F.col("id").asc(), F.col("unit_cost").asc_nulls_first()]


def item_catalog_page(
    stock_items: DataFrame, item_receipts: DataFrame, page: int = 1, size: int = ITEM_PAGE_SIZE, near: int = NEAR_ROWS
) -> DataFrame:
    """One numbered page of the item catalog ordered by id, then cost (NULL first).

    Every item has a row or more, so the page's rows are among those of the
    next few items, and only their receipts are ranked.
    """
    first, skip = start_of_page(item_catalog(stock_items, item_receipts).select("id"), _rows_before(page, size), near)
    items = stock_items if first is None else stock_items.where(F.col("id") >= first)
    items = items.orderBy("id").limit(skip + size)
    receipts = item_receipts.join(items.select(F.col("id").alias("item_id")), "item_id", "left_semi")
    return item_catalog(items, receipts).orderBy(*_catalog_order()).offset(skip).limit(size)


def available_machines_page(
    machines: DataFrame, page: int = 1, size: int = MACHINE_PAGE_SIZE, near: int = NEAR_ROWS
) -> DataFrame:
    """One numbered page of in-stock machines, newest acquisitions first."""
    rows = machines.where(F.col("status") == IN_STOCK).select(*MACHINE_COLUMNS)
    order = [F.col("acquired_date").desc_nulls_last(), F.col("id").desc()]
    age = F.coalesce(-F.unix_date("acquired_date"), F.lit(UNDATED))
    return page_by_offset(rows, order, page, size, age, near)


def page_by_key(df: DataFrame, last_id: int | None, n: int, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` above ``last_id``, by ``key``; an exhausted cursor wraps.

    ``key`` must be unique.  No cursor means the first page.  Deciding the
    wrap takes one small job (is the page empty?).
    """
    page = _after(df, last_id, key).orderBy(key).limit(n)
    if last_id is not None and page.isEmpty():
        return page_by_key(df, None, n, key)
    return page.orderBy(key)


def _after(df: DataFrame, last_id: int | None, col: str = "id") -> DataFrame:
    if last_id is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col) > F.lit(last_id).cast("bigint"))


def item_catalog_after(
    stock_items: DataFrame, item_receipts: DataFrame, last_id: int | None = None, n: int = KEYSET_PAGE_SIZE
) -> DataFrame:
    """Catalog rows of the ``n`` items with the smallest ids above ``last_id``.

    An exhausted cursor wraps to the first page.  Only the receipts of the
    page's items are ranked for their latest cost.
    """
    page_items = page_by_key(stock_items, last_id, n)
    ids = page_items.select(F.col("id").alias("item_id"))
    receipts = item_receipts.join(ids, "item_id", "left_semi")
    return item_catalog(page_items, receipts).select(*CATALOG_COLUMNS).orderBy(*_catalog_order())


def available_machines_after(machines: DataFrame, last_id: int | None = None, n: int = KEYSET_PAGE_SIZE) -> DataFrame:
    """The ``n`` in-stock machines with the smallest ids above ``last_id``; wraps when exhausted."""
    return page_by_key(machines.where(F.col("status") == IN_STOCK).select(*MACHINE_COLUMNS), last_id, n)


def machines_with_sold_after(
    machines: DataFrame, machine_sales: DataFrame, last_id: int | None = None, n: int = KEYSET_PAGE_SIZE
) -> DataFrame:
    """One keyset page over in-stock, stored-sold and sold-by-sale machines.

    The page holds every distinct union row whose id is among the ``n``
    smallest non-NULL ids above the cursor; an id can carry several rows (one
    per sale), so paging is by distinct id.  NULL-id rows never appear.
    """
    stock = _after(machines.where(F.col("status").isin(IN_STOCK, SOLD)), last_id).select(*MACHINE_COLUMNS)
    sales = _after(machine_sales, last_id, "machine_id")
    ids = stock.select("id").union(sales.select("machine_id")).distinct().orderBy("id").limit(n)
    if last_id is not None and ids.isEmpty():
        return machines_with_sold_after(machines, machine_sales, None, n)
    sold = _sold_rows(machines, sales.join(ids.withColumnRenamed("id", "machine_id"), "machine_id", "left_semi"))
    return stock.join(ids, "id", "left_semi").unionByName(sold).distinct().orderBy(
        F.col("id").asc(), F.col("acquired_date").desc_nulls_last(), F.col("status").asc_nulls_last()
    )


# Reference SQL (DuckDB dialect) for the default parameters.

ITEM_CATALOG_PAGE_SQL = """
WITH latest AS (
  SELECT r.item_id, r.unit_cost FROM item_receipts r
  JOIN (SELECT item_id, max(receipt_date) AS d FROM item_receipts
        WHERE item_id IS NOT NULL AND receipt_date IS NOT NULL GROUP BY item_id) m
    ON r.item_id = m.item_id AND r.receipt_date = m.d
)
SELECT v.id, v.item_type, v.supplier, v.stock_qty, i.unit_cost
FROM stock_items v LEFT JOIN latest i ON v.id = i.item_id
ORDER BY v.id, i.unit_cost NULLS FIRST
LIMIT 10 OFFSET 0
"""

AVAILABLE_MACHINES_PAGE_SQL = """
SELECT id, machine_type, machine_name, counter, status, acquired_date, cost, serial_number
FROM machines WHERE status = 'in_stock'
ORDER BY acquired_date DESC NULLS LAST, id DESC
LIMIT 15 OFFSET 0
"""

ITEM_CATALOG_AFTER_SQL = """
WITH page AS (SELECT * FROM stock_items ORDER BY id LIMIT 20),
latest AS (
  SELECT r.item_id, r.unit_cost FROM item_receipts r
  JOIN (SELECT item_id, max(receipt_date) AS d FROM item_receipts
        WHERE item_id IS NOT NULL AND receipt_date IS NOT NULL GROUP BY item_id) m
    ON r.item_id = m.item_id AND r.receipt_date = m.d
)
SELECT v.id, v.item_type, v.supplier, v.stock_qty, i.unit_cost
FROM page v LEFT JOIN latest i ON v.id = i.item_id
ORDER BY v.id, i.unit_cost NULLS FIRST
"""

AVAILABLE_MACHINES_AFTER_SQL = """
SELECT id, machine_type, machine_name, counter, status, acquired_date, cost, serial_number
FROM machines WHERE status = 'in_stock'
ORDER BY id LIMIT 20
"""
