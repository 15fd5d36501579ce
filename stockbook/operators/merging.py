"""Merging items that are in the catalog more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.functions.text import fold_spacing
from stockbook.operators.item_ledger import MAX_STOCK
from stockbook.plans.changes import conform
from stockbook.schema import Tables


@dataclass(frozen=True)
class ItemMerge:
    tables: Tables
    merged: DataFrame


def merge_duplicate_items(tables: Tables) -> ItemMerge:
    """One item for each key that differs only in case, spacing or Unicode form; history moves to it.

    The item with the lowest id stays, with its own spelling and the stock of
    all.  Items with a NULL in their key are never merged, nor is a group
    whose stock wouldn't fit.  ``merged`` has a row per item that stays:
    items removed into it, its new stock, and sales and receipts that moved.
    """
    items = tables.stock_items
    keyed = items.where("item_type IS NOT NULL AND supplier IS NOT NULL").select(
        "id", "stock_qty", fold_spacing(F.col("item_type")).alias("_type"), fold_spacing(F.col("supplier")).alias("_supplier")
    )
    groups = keyed.groupBy("_type", "_supplier").agg(
        F.min("id").alias("survivor"), F.count("*").alias("_items"), F.sum(F.coalesce("stock_qty", F.lit(0)).cast("bigint")).alias("_stock")
    ).where((F.col("_items") > 1) & F.col("_stock").between(-MAX_STOCK - 1, MAX_STOCK))
    # Few items are doubled, so this side of the joins below is small and the planner can broadcast it.
    members = keyed.join(groups, ["_type", "_supplier"]).select("id", "survivor").distinct()
    moved = members.where("id != survivor").select(F.col("id").alias("_old"), "survivor")
    kept = groups.select(F.col("survivor").alias("_kept"), "_stock")
    left = items.join(moved, items["id"] == moved["_old"], "left_anti").join(kept, F.col("id") == F.col("_kept"), "left")
    next_items = left.withColumn("stock_qty", F.coalesce(F.col("_stock").cast("int"), F.col("stock_qty")))

    def repointed(history: DataFrame) -> DataFrame:
        return history.join(moved, history["item_id"] == moved["_old"], "left").withColumn("item_id", F.coalesce("survivor", "item_id"))

    def counted(history: DataFrame, name: str) -> DataFrame:
        by_item = history.where("item_id IS NOT NULL").groupBy("item_id").agg(F.count("*").alias("_rows"))
        return by_item.join(moved, by_item["item_id"] == moved["_old"]).groupBy(F.col("survivor").alias("id")).agg(F.sum("_rows").alias(name))

    merged = groups.select(F.col("survivor").alias("id"), (F.col("_items") - 1).alias("items_merged"), F.col("_stock").cast("int").alias("stock_qty"))
    for history, name in ((tables.item_sales, "sales_moved"), (tables.item_receipts, "receipts_moved")):
        merged = merged.join(counted(history, name), "id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    changed = tables.with_(
        stock_items=conform(next_items, "stock_items"),
        item_sales=conform(repointed(tables.item_sales), "item_sales"),
        item_receipts=conform(repointed(tables.item_receipts), "item_receipts"),
    )
    return ItemMerge(changed, merged)
