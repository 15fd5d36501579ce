"""What goods and machines cost when, against what they earned.

Receipts and sales are reduced to one row per item and day before anything is
ordered in time, so a much-traded item costs one task no more rows than there
are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions.money import SUM_MONEY, contract_value


def stock_valuation(stock_items: DataFrame, item_receipts: DataFrame) -> DataFrame:
    """Value and age of the units on hand, each at the cost of the receipt it came from, first in, first out.

    The units on hand are the newest received: receipts cover them from the
    newest backwards (NULL dates are oldest, then by id), the last one in part.
    Whole days are added up; single receipts matter only on the day on which
    an item's stock runs out.
    """
    on_hand = F.greatest(F.coalesce("stock_qty", F.lit(0)), F.lit(0)).cast("bigint")
    held = stock_items.select(F.col("id").alias("item_id"), on_hand.alias("on_hand")).distinct().where("on_hand > 0")
    received = item_receipts.where("item_id IS NOT NULL AND quantity > 0").select(
        "id", "item_id", "receipt_date", F.col("quantity").cast("bigint").alias("quantity"), F.coalesce("unit_cost", F.lit(0).cast("decimal(15,2)")).alias("cost")
    )
    days = received.groupBy("item_id", "receipt_date").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("cost") * F.col("quantity")).cast(SUM_MONEY).alias("value")
    )
    back = Window.partitionBy("item_id", "on_hand").orderBy(F.col("receipt_date").desc_nulls_last())
    covering = (
        days.join(held, "item_id")
        .withColumn("newer", F.sum("units").over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("units"))
        .where("newer < on_hand")
    )
    last = covering.where("newer + units > on_hand").select("item_id", "on_hand", F.col("receipt_date").alias("last_date"), "newer")
    singly = received.join(last, (received["item_id"] == last["item_id"]) & received["receipt_date"].eqNullSafe(last["last_date"])).drop(received["item_id"])
    within = Window.partitionBy("item_id", "on_hand").orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("on_hand") - (F.col("newer") + F.sum("quantity").over(within) - F.col("quantity"))
    partly = singly.withColumn("taken", F.least(F.col("quantity"), left)).where("taken > 0")
    parts = covering.where("newer + units <= on_hand").select("item_id", "on_hand", "receipt_date", "units", "value").unionByName(
        partly.select("item_id", "on_hand", "receipt_date", F.col("taken").alias("units"), (F.col("cost") * F.col("taken")).cast(SUM_MONEY).alias("value"))
    )
    undated = F.max(F.col("receipt_date").isNull())
    sums = parts.groupBy("item_id", "on_hand").agg(
        F.sum("units").alias("costed"), F.sum("value").cast(SUM_MONEY).alias("value"), F.when(~undated, F.min("receipt_date")).alias("oldest_date")
    )
    items = stock_items.withColumn("on_hand", on_hand).withColumn("item_id", F.col("id"))
    costed = F.coalesce("costed", F.lit(0)).cast("bigint")
    return items.join(sums, ["item_id", "on_hand"], "left").select(
        "id", "item_type", "supplier", "stock_qty", costed.alias("costed_qty"), (F.col("on_hand") - costed).alias("uncosted_qty"),
        F.coalesce("value", F.lit(0)).cast(SUM_MONEY).alias("stock_value"), "oldest_date",
    )


def costs_by_day(days: DataFrame, item_receipts: DataFrame) -> DataFrame:
    """(item_id, day, unit_cost): each item's last cost on or before each of ``days`` (item_id, day)."""
    known = item_receipts.where("item_id IS NOT NULL AND unit_cost IS NOT NULL AND receipt_date IS NOT NULL")
    last = known.groupBy("item_id", F.col("receipt_date").alias("day")).agg(F.max_by("unit_cost", "id").alias("cost"))
    asked = days.distinct().select("item_id", "day", F.lit(None).cast("decimal(15,2)").alias("cost"), F.lit(True).alias("asked"))
    both = last.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("item_id", "day").agg(F.max("cost").alias("cost"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("unit_cost", F.last("cost", ignorenulls=True).over(so_far)).where("asked").select("item_id", "day", "unit_cost")


def below_cost_sales(item_sales: DataFrame, item_receipts: DataFrame) -> DataFrame:
    """Sales priced below what their item had last cost by the day of sale, with the loss.

    Later receipts play no part.  Sales without an earlier cost, or with a
    NULL item, date, quantity or price, are left out.
    """
    sales = item_sales.where("item_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL")
    sales = sales.select("id", "item_id", "sale_date", "quantity", "unit_price")
    costs = costs_by_day(sales.select("item_id", F.col("sale_date").alias("day")), item_receipts).withColumnRenamed("day", "sale_date")
    loss = ((F.col("unit_cost") - F.col("unit_price")) * F.col("quantity")).cast(SUM_MONEY)
    return sales.join(costs, ["item_id", "sale_date"]).where("unit_price < unit_cost").select(
        "id", "item_id", "sale_date", "quantity", "unit_price", "unit_cost", loss.alias("loss")
    )


def machine_payback(machines: DataFrame, rentals: DataFrame, maintenance: DataFrame) -> DataFrame:
    """What each machine earned after servicing, and the first date by whose end it had earned back its cost.

    A rental earns its contracted value on its start date, a service costs
    its price on its own.  Records with a NULL in any of these count nothing.
    """
    none = F.lit(0).cast(SUM_MONEY)
    earned = rentals.where("start_date IS NOT NULL").select(
        "machine_id", F.col("start_date").alias("day"), contract_value(F.col("daily_rate"), F.col("start_date"), F.col("end_date")).cast(SUM_MONEY).alias("rental"), none.alias("service")
    ).where("rental IS NOT NULL")
    spent = maintenance.where("maintenance_date IS NOT NULL AND cost IS NOT NULL").select(
        "machine_id", F.col("maintenance_date").alias("day"), none.alias("rental"), F.col("cost").cast(SUM_MONEY).alias("service")
    )
    days = earned.unionByName(spent).where("machine_id IS NOT NULL").groupBy("machine_id", "day").agg(
        F.sum("rental").cast(SUM_MONEY).alias("rental"), F.sum("service").cast(SUM_MONEY).alias("service")
    )
    so_far = Window.partitionBy("machine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.withColumn("balance", F.sum(F.col("rental") - F.col("service")).over(so_far))
    own = machines.select(F.col("id").alias("machine_id"), "cost").distinct()
    # Costs differ between rows that repeat an id, so the date is found for each of them.
    found = running.join(own, "machine_id").groupBy("machine_id", F.col("cost").alias("own_cost")).agg(
        F.sum("rental").cast(SUM_MONEY).alias("rental_value"), F.sum("service").cast(SUM_MONEY).alias("service_cost"), F.min(F.when(F.col("balance") >= F.col("cost"), F.col("day"))).alias("payback_date")
    )
    rental, service = F.coalesce("rental_value", none), F.coalesce("service_cost", none)
    return machines.join(found, (machines["id"] == found["machine_id"]) & machines["cost"].eqNullSafe(found["own_cost"]), "left").select(
        "id", "machine_name", "cost", rental.alias("rental_value"), service.alias("service_cost"), (rental - service - F.col("cost")).cast(SUM_MONEY).alias("net"), "payback_date"
    )
