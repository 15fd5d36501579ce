"""What to do next: machines to fetch back and goods to order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.functions.money import SUM_MONEY
from stockbook.operators.resolve import carry_forward_cost


def overdue_rentals(rentals: DataFrame, machines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Open rentals whose contracted end lies before ``as_of`` (default today), with days and value overdue."""
    today = F.lit(as_of or dt.date.today())
    names = machines.select(F.col("id").alias("machine_id"), "machine_name")
    late = rentals.where(F.col("return_date").isNull() & (F.col("end_date") < today))
    days = F.datediff(today, F.col("end_date"))
    return late.join(names, "machine_id", "left").select(
        "id",
        "machine_id",
        "machine_name",
        "customer_name",
        "customer_phone",
        "end_date",
        days.alias("days_overdue"),
        (F.col("daily_rate") * days).cast(SUM_MONEY).alias("overdue_value"),
    )


def reorder_plan(
    stock_items: DataFrame,
    item_sales: DataFrame,
    item_receipts: DataFrame,
    as_of: dt.date | None = None,
    window_days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """Items whose stock won't last ``cover_days`` at the rate of the ``window_days`` before ``as_of``.

    ``as_of`` (default today) isn't part of the window.  Need is rounded up to
    whole units, and priced at what a receipt without a price would take.
    Sales are summed per item before the join, so a hot item doesn't skew it.
    """
    today = as_of or dt.date.today()
    recent = item_sales.where(
        (F.col("sale_date") >= F.lit(today - dt.timedelta(days=window_days)))
        & (F.col("sale_date") < F.lit(today))
        & (F.col("quantity") > 0)
        & F.col("item_id").isNotNull()
    )
    sold = recent.groupBy(F.col("item_id").alias("id")).agg(F.sum("quantity").alias("sold"))
    needed = F.expr(f"(sold * {cover_days} + {window_days - 1}) div {window_days}")
    short = (
        stock_items.join(sold, "id")
        .withColumn("order_qty", needed - F.coalesce(F.col("stock_qty"), F.lit(0)))
        .where("order_qty > 0")
    )
    # Items without sales are short only where the stored stock is negative.
    unsold = stock_items.where("stock_qty < 0").join(sold, "id", "left_anti")
    unsold = unsold.withColumn("sold", F.lit(0).cast("bigint")).withColumn("order_qty", -F.col("stock_qty").cast("bigint"))
    short = short.unionByName(unsold)
    costs = carry_forward_cost(stock_items, item_receipts).withColumnRenamed("item_id", "id")
    return short.join(costs, "id").select(
        "id",
        "item_type",
        "supplier",
        "stock_qty",
        "sold",
        "order_qty",
        F.col("carry_cost").alias("unit_cost"),
        (F.col("order_qty") * F.col("carry_cost")).cast(SUM_MONEY).alias("order_value"),
    )
