"""Reports over consumables: latest costs, catalog, histories and profit.

The profit reports never join the sales fact table row by row.  Sales are
first reduced to one row per item_id (a partial and final hash aggregate, so a
hot item collapses map-side), and only those item-grain sums meet the item
table and the latest receipt costs.  Because every per-sale term is linear in
the sale, summing per item first gives exactly the same decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions.money import line_revenue, money_sum, money_sum_or_zero, money_text
from stockbook.functions.text import fold_accents

CATALOG_COLUMNS = ["id", "item_type", "supplier", "stock_qty", "unit_cost"]
SALE_COLUMNS = [
    "id",
    "item_type",
    "quantity",
    "sale_date",
    "unit_price",
    "revenue",
    "customer_name",
    "customer_phone",
]
RECEIPT_COLUMNS = ["id", "item_type", "quantity", "receipt_date", "unit_cost"]
LOW_STOCK_THRESHOLD = 10


def latest_item_cost(item_receipts: DataFrame) -> DataFrame:
    """Every receipt on its item's latest receipt date; ties are all kept.

    Receipts with a NULL item_id or date are ignored.  ``rank() == 1`` lets
    Spark insert a partial window-group limit before the shuffle, so only the
    local ties of each map task travel, whatever the skew.
    """
    w = Window.partitionBy("item_id").orderBy(F.col("receipt_date").desc())
    return (
        item_receipts.where(F.col("item_id").isNotNull() & F.col("receipt_date").isNotNull())
        .select("id", "item_id", "receipt_date", "unit_cost")
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select(F.col("id").alias("receipt_id"), "item_id", "receipt_date", "unit_cost")
    )


def latest_item_cost_last(item_receipts: DataFrame) -> DataFrame:
    """One cost per item: the highest-id receipt on its latest receipt date.

    ``row_number() == 1`` plans a partial window-group limit before the
    shuffle, so each map task sends one row per item.
    """
    w = Window.partitionBy("item_id").orderBy(F.col("receipt_date").desc(), F.col("id").desc())
    return (
        item_receipts.where(F.col("item_id").isNotNull() & F.col("receipt_date").isNotNull())
        .select("id", "item_id", "receipt_date", "unit_cost")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("item_id", "unit_cost")
    )


def item_catalog(stock_items: DataFrame, item_receipts: DataFrame) -> DataFrame:
    """Each item once per latest receipt with its cost, or once with NULL cost."""
    latest = latest_item_cost(item_receipts).select("item_id", "unit_cost")
    return stock_items.join(latest, stock_items["id"] == latest["item_id"], "left").select(
        *[stock_items[c] for c in CATALOG_COLUMNS[:-1]], latest["unit_cost"]
    )


def low_stock(stock_items: DataFrame, item_receipts: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Catalog rows of items holding fewer than ``threshold`` units.

    The stock filter is applied to the item table before the join, so it is
    pushed into the Parquet scan.
    """
    return item_catalog(stock_items.where(F.col("stock_qty") < threshold), item_receipts)


def _item_type_lookup(stock_items: DataFrame) -> DataFrame:
    return stock_items.select(F.col("id").alias("_item_key"), "item_type")


def item_sales_history(item_sales: DataFrame, stock_items: DataFrame, n: int | None = None) -> DataFrame:
    """Sales newest first (NULL dates last, then id descending) with type and revenue.

    With ``n`` only the first ``n`` sales are kept: the top-k is taken before
    the join, so just ``n`` rows meet the item table.
    """
    order = [F.col("sale_date").desc_nulls_last(), F.col("id").desc()]
    sales = item_sales if n is None else item_sales.orderBy(*order).limit(n)
    types = _item_type_lookup(stock_items)
    return (
        sales.join(types, sales["item_id"] == types["_item_key"], "left")
        .withColumn("revenue", line_revenue(F.col("unit_price"), F.col("quantity")))
        .select(*SALE_COLUMNS)
        .orderBy(*order)
    )


def recent_item_sales(item_sales: DataFrame, stock_items: DataFrame, n: int = 10) -> DataFrame:
    return item_sales_history(item_sales, stock_items, n)


def item_receipt_history(item_receipts: DataFrame, stock_items: DataFrame, n: int | None = None) -> DataFrame:
    """Receipts newest first (NULL dates last, then id descending) with item type."""
    order = [F.col("receipt_date").desc_nulls_last(), F.col("id").desc()]
    receipts = item_receipts if n is None else item_receipts.orderBy(*order).limit(n)
    types = _item_type_lookup(stock_items)
    return (
        receipts.join(types, receipts["item_id"] == types["_item_key"], "left")
        .select(*RECEIPT_COLUMNS)
        .orderBy(*order)
    )


def recent_item_receipts(item_receipts: DataFrame, stock_items: DataFrame, n: int = 10) -> DataFrame:
    return item_receipt_history(item_receipts, stock_items, n)


def item_sales_totals(item_sales: DataFrame) -> DataFrame:
    """Total units and revenue over every sale; (0, 0.00) on empty input."""
    return item_sales.agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        money_sum_or_zero(line_revenue(F.col("unit_price"), F.col("quantity"))).alias("total_revenue"),
    )


def _sales_by_item(item_sales: DataFrame) -> DataFrame:
    """Item-grain sums from which every per-sale term can be rebuilt exactly.

    quantity sums skip NULL quantities; revenue and the costed quantity cover
    only sales with both a price and a quantity, as their terms would be NULL.
    """
    priced = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
    return item_sales.groupBy("item_id").agg(
        F.sum("quantity").cast("bigint").alias("_qty"),
        F.sum(line_revenue(F.col("unit_price"), F.col("quantity"))).alias("_rev"),
        F.sum(F.when(priced, F.col("quantity"))).cast("bigint").alias("_costed_qty"),
    )


def sales_by_item(item_sales: DataFrame) -> DataFrame:
    """Item-grain sums of sales (``_qty``, ``_rev``, ``_costed_qty``); sums of them stay exact."""
    return _sales_by_item(item_sales)


def merge_sales_by_item(parts: list[DataFrame], removed_ids: DataFrame | None = None) -> DataFrame:
    """Add item-grain sums; items in ``removed_ids`` (column ``id``) move to the NULL item."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    if removed_ids is not None:
        gone = removed_ids.select(F.col("id").alias("_gone")).distinct()
        merged = merged.join(gone, merged["item_id"] == gone["_gone"], "left").select(
            F.when(F.col("_gone").isNull(), F.col("item_id")).alias("item_id"), "_qty", "_rev", "_costed_qty"
        )
    return merged.groupBy("item_id").agg(
        F.sum("_qty").cast("bigint").alias("_qty"),
        F.sum("_rev").cast("decimal(38,2)").alias("_rev"),
        F.sum("_costed_qty").cast("bigint").alias("_costed_qty"),
    )


def profit_from_item_sums(per_item: DataFrame, stock_items: DataFrame, costs: DataFrame) -> DataFrame:
    """The per-type profit report from item-grain sales sums and (item_id, unit_cost) rows."""
    return _sum_by_type(_profit_terms_from(per_item, stock_items, costs))


def _profit_terms(item_sales: DataFrame, stock_items: DataFrame, costs: DataFrame) -> DataFrame:
    """Per item and cost row: item_type, quantity, revenue and profit terms.

    ``costs`` has (item_id, unit_cost) with any number of rows per item; a
    sale is counted once per cost row of its item, or once at cost 0.
    """
    return _profit_terms_from(_sales_by_item(item_sales), stock_items, costs)


def _profit_terms_from(per_item: DataFrame, stock_items: DataFrame, costs: DataFrame) -> DataFrame:
    types = _item_type_lookup(stock_items)
    costs = costs.select(F.col("item_id").alias("_cost_item"), "unit_cost")
    joined = per_item.join(types, per_item["item_id"] == types["_item_key"], "left").join(
        costs, per_item["item_id"] == costs["_cost_item"], "left"
    )
    cost = F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(15,2)"))
    return joined.select(
        "item_type",
        F.col("_qty").alias("quantity"),
        F.col("_rev").alias("revenue"),
        (F.col("_rev") - cost * F.col("_costed_qty")).alias("profit"),
    )


def _sum_by_type(terms: DataFrame, key: str = "item_type") -> DataFrame:
    return terms.groupBy(key).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum(F.col("revenue")).alias("revenue"),
        money_sum(F.col("profit")).alias("profit"),
    )


def profit_by_item_type(
    item_sales: DataFrame, stock_items: DataFrame, item_receipts: DataFrame, ties: str = "all"
) -> DataFrame:
    """Units, revenue and profit of consumable sales per item type.

    Each sale is costed at its item's latest receipt cost (0 when missing),
    even one received after the sale.  With ``ties="all"`` a sale counts once
    per receipt tied on the latest date, as the stock screen lists them; with
    ``ties="last"`` it counts once, at the highest-id receipt of that date, so
    the totals reconcile with :func:`item_sales_totals`.  Sales of deleted or
    unknown items and items without a type form one NULL group; types compare
    exactly.
    """
    if ties == "all":
        costs = latest_item_cost(item_receipts).select("item_id", "unit_cost")
    elif ties == "last":
        costs = latest_item_cost_last(item_receipts)
    else:
        raise ValueError(f"ties must be 'all' or 'last', not {ties!r}")
    return _sum_by_type(_profit_terms(item_sales, stock_items, costs))


def item_stats_formatted(item_sales: DataFrame, stock_items: DataFrame, item_receipts: DataFrame) -> DataFrame:
    """The per-type profit report with money as display text (``1,234.50 VND``)."""
    report = profit_by_item_type(item_sales, stock_items, item_receipts)
    return report.select(
        "item_type",
        "quantity",
        money_text(F.col("revenue")).alias("revenue"),
        money_text(F.col("profit")).alias("profit"),
    )


def profit_by_item_type_ci(item_sales: DataFrame, stock_items: DataFrame, item_receipts: DataFrame) -> DataFrame:
    """Per-type profit where types differing only in case or accents share a group.

    The exact-type report is computed first; the Unicode fold then runs over
    its few distinct types only, and a second small aggregate merges them.
    """
    exact = profit_by_item_type(item_sales, stock_items, item_receipts)
    keyed = exact.withColumn("item_type_key", fold_accents(F.col("item_type")))
    return keyed.groupBy("item_type_key").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum(F.col("revenue")).alias("revenue"),
        money_sum(F.col("profit")).alias("profit"),
    )


def phone_key(phone):
    """A phone number with its spelling folded: digits only, +84 written as a leading 0.

    Empty results are NULL, so walk-in buyers without a phone form no customer.
    """
    digits = F.regexp_replace(phone, r"[^0-9+]", "")
    local = F.when(digits.startswith("+84"), F.regexp_replace(digits, r"^\+84", "0")).otherwise(
        F.regexp_replace(digits, r"\+", "")
    )
    return F.when(local == "", F.lit(None)).otherwise(local)


def customer_sales_summary(item_sales: DataFrame) -> DataFrame:
    """Purchases per customer, keyed by the folded phone number.

    One row per phone key: number of sales, units, revenue, first and last
    sale date, and the most recent name used.  Sales without a phone are left
    out.  The aggregate combines map-side, so a frequent customer does not
    skew the shuffle.
    """
    keyed = item_sales.withColumn("phone_key", phone_key(F.col("customer_phone"))).where(F.col("phone_key").isNotNull())
    return keyed.groupBy("phone_key").agg(
        F.count("*").cast("bigint").alias("sales"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum(line_revenue(F.col("unit_price"), F.col("quantity"))).alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.max_by("customer_name", F.struct(F.col("sale_date").isNotNull(), "sale_date", "id")).alias("latest_name"),
    )


# Reference SQL (DuckDB dialect, tables as views under their own names).

LATEST_RECEIPTS_CTE = """
latest AS (
  SELECT r.id AS receipt_id, r.item_id, r.receipt_date, r.unit_cost
  FROM item_receipts r
  JOIN (SELECT item_id, max(receipt_date) AS d FROM item_receipts
        WHERE item_id IS NOT NULL AND receipt_date IS NOT NULL GROUP BY item_id) m
    ON r.item_id = m.item_id AND r.receipt_date = m.d
)"""

LATEST_ITEM_COST_SQL = f"""
WITH {LATEST_RECEIPTS_CTE}
SELECT receipt_id, item_id, receipt_date, unit_cost FROM latest
"""

ITEM_SALES_TOTALS_SQL = """
SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(unit_price * quantity), 0) AS DECIMAL(38,2)) AS total_revenue
FROM item_sales
"""

CUSTOMER_SALES_SUMMARY_SQL = """
WITH k AS (
  SELECT *, regexp_replace(customer_phone, '[^0-9+]', '', 'g') AS d FROM item_sales
), p AS (
  SELECT *, CASE WHEN starts_with(d, '+84') THEN '0' || substr(d, 4) ELSE replace(d, '+', '') END AS pk FROM k
)
SELECT pk AS phone_key, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS revenue, min(sale_date) AS first_sale,
       max(sale_date) AS last_sale,
       arg_max_null(customer_name, (sale_date IS NOT NULL, sale_date, id)) AS latest_name
FROM p WHERE pk IS NOT NULL AND pk <> ''
GROUP BY pk
"""
