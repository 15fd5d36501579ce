"""Key lookups of commands, last known costs and detaching history.

Commands name an item or machine by id, or (receive, register) by a natural
key.  A lookup runs as one join per batch of commands instead of one point
query per command, against the stored tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions.text import fold_accents
from stockbook.operators.validation import distinct_commands


def _lowest_per_key(df: DataFrame, keys: list[str], *carry: str) -> DataFrame:
    """One row per key: the lowest id and its carried columns (a limited row_number window)."""
    w = Window.partitionBy(*keys).orderBy("id")
    return (
        df.select(*keys, "id", *carry)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keys, "id", *carry)
    )


def resolve_item_keys(item_commands: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Stored item each command refers to: by id (sell, delete) or exact natural key (receive).

    With several items on one key the lowest id wins.
    """
    cmds = distinct_commands(item_commands).select("seq", "op", "item_id", "item_type", "supplier")
    by_id = stock_items.select(F.col("id").alias("_id_match"), F.col("stock_qty").alias("_id_stock"))
    keyed = stock_items.where(F.col("item_type").isNotNull() & F.col("supplier").isNotNull())
    by_key = _lowest_per_key(keyed, ["item_type", "supplier"], "stock_qty").select(
        F.col("item_type").alias("_kt"),
        F.col("supplier").alias("_ks"),
        F.col("id").alias("_key_match"),
        F.col("stock_qty").alias("_key_stock"),
    )
    named = F.col("op").isin("sell", "delete")
    j = cmds.join(by_id, named & (cmds["item_id"] == by_id["_id_match"]), "left").join(
        by_key,
        (F.col("op") == "receive") & (cmds["item_type"] == by_key["_kt"]) & (cmds["supplier"] == by_key["_ks"]),
        "left",
    )
    match = F.coalesce(F.col("_id_match"), F.col("_key_match"))
    return j.select(
        "seq",
        "op",
        match.alias("item_id"),
        match.isNotNull().alias("found"),
        F.when(F.col("_id_match").isNotNull(), F.col("_id_stock")).otherwise(F.col("_key_stock")).alias("stock_qty"),
    )


def resolve_item_keys_ci(item_commands: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Item each receive names, matching type and supplier regardless of case and accents.

    The Unicode fold runs on the item table and on the distinct keys of the
    commands, not once per command row.
    """
    cmds = distinct_commands(item_commands).where(F.col("op") == "receive").select("seq", "item_type", "supplier")
    keys = cmds.select("item_type", "supplier").distinct().where(
        F.col("item_type").isNotNull() & F.col("supplier").isNotNull()
    )
    folded_keys = keys.select(
        "item_type", "supplier", fold_accents(F.col("item_type")).alias("_ft"), fold_accents(F.col("supplier")).alias("_fs")
    )
    items = stock_items.where(F.col("item_type").isNotNull() & F.col("supplier").isNotNull()).select(
        "id", fold_accents(F.col("item_type")).alias("_ft"), fold_accents(F.col("supplier")).alias("_fs")
    )
    lowest = items.groupBy("_ft", "_fs").agg(F.min("id").alias("_match"))
    key_match = folded_keys.join(lowest, ["_ft", "_fs"], "inner").select("item_type", "supplier", "_match")
    j = cmds.join(key_match, ["item_type", "supplier"], "left")
    return j.select("seq", F.col("_match").alias("item_id"), F.col("_match").isNotNull().alias("found"))


def resolve_machine_keys(machine_commands: DataFrame, machines: DataFrame) -> DataFrame:
    """Stored machine each command refers to: by serial (register) or by id (other ops)."""
    cmds = distinct_commands(machine_commands).select("seq", "op", "machine_id", "serial_number")
    by_id = machines.select(F.col("id").alias("_id_match"), F.col("status").alias("_id_status"))
    with_serial = machines.where(F.col("serial_number").isNotNull() & (F.col("serial_number") != ""))
    by_serial = _lowest_per_key(with_serial, ["serial_number"], "status").select(
        F.col("serial_number").alias("_ser"), F.col("id").alias("_ser_match"), F.col("status").alias("_ser_status")
    )
    j = cmds.join(by_id, (F.col("op") != "register") & (cmds["machine_id"] == by_id["_id_match"]), "left").join(
        by_serial, (F.col("op") == "register") & (cmds["serial_number"] == by_serial["_ser"]), "left"
    )
    match = F.coalesce(F.col("_id_match"), F.col("_ser_match"))
    return j.select(
        "seq",
        "op",
        match.alias("machine_id"),
        match.isNotNull().alias("found"),
        F.coalesce(F.col("_id_status"), F.col("_ser_status")).alias("status"),
    )


def last_known_costs(item_receipts: DataFrame) -> DataFrame:
    """Per item: unit_cost of its last receipt with a cost, by receipt_date (NULL first) then id.

    ``row_number() == 1`` plans a partial window-group limit before the
    shuffle, so a much-received item sends one row per map task.
    """
    w = Window.partitionBy("item_id").orderBy(F.col("receipt_date").desc_nulls_last(), F.col("id").desc())
    return (
        item_receipts.where(F.col("item_id").isNotNull() & F.col("unit_cost").isNotNull())
        .select("id", "item_id", "receipt_date", "unit_cost")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("item_id", F.col("unit_cost").alias("carry_cost"))
    )


def carry_forward_cost(stock_items: DataFrame, item_receipts: DataFrame) -> DataFrame:
    """Cost a new receipt without a price would take, per stock item (0.00 without one)."""
    costs = last_known_costs(item_receipts)
    items = stock_items.select(F.col("id").alias("item_id"))
    return items.join(costs, "item_id", "left").select(
        "item_id", F.coalesce(F.col("carry_cost"), F.lit(0).cast("decimal(15,2)")).alias("carry_cost")
    )


def detach_history(item_sales: DataFrame, item_receipts: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Every consumable history row with item_id set to NULL when its item is deleted.

    ``deleted_ids`` has one column ``id``.  No history row is dropped or added.
    """
    gone = deleted_ids.select(F.col("id").alias("_gone_id")).distinct().withColumn("_gone", F.lit(True))

    def one(df: DataFrame, name: str) -> DataFrame:
        j = df.select("id", "item_id").join(gone, F.col("item_id") == F.col("_gone_id"), "left")
        return j.select(
            F.lit(name).alias("table_name"),
            "id",
            F.when(F.col("_gone").isNull(), F.col("item_id")).alias("item_id"),
        )

    return one(item_sales, "item_sales").unionByName(one(item_receipts, "item_receipts"))


RESOLVE_ITEM_KEYS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM item_commands),
k AS (SELECT item_type, supplier, arg_min(id, id) AS id, arg_min(stock_qty, id) AS stock_qty
      FROM stock_items WHERE item_type IS NOT NULL AND supplier IS NOT NULL GROUP BY item_type, supplier)
SELECT c.seq, c.op, COALESCE(i.id, k.id) AS item_id, COALESCE(i.id, k.id) IS NOT NULL AS found,
       CASE WHEN i.id IS NOT NULL THEN i.stock_qty ELSE k.stock_qty END AS stock_qty
FROM c
LEFT JOIN stock_items i ON c.op IN ('sell', 'delete') AND c.item_id = i.id
LEFT JOIN k ON c.op = 'receive' AND c.item_type = k.item_type AND c.supplier = k.supplier
"""

RESOLVE_MACHINE_KEYS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM machine_commands),
k AS (SELECT serial_number, min(id) AS id, arg_min(status, id) AS status
      FROM machines WHERE serial_number IS NOT NULL AND serial_number <> '' GROUP BY serial_number)
SELECT c.seq, c.op, COALESCE(m.id, k.id) AS machine_id, COALESCE(m.id, k.id) IS NOT NULL AS found,
       COALESCE(m.status, k.status) AS status
FROM c
LEFT JOIN machines m ON c.op <> 'register' AND c.machine_id = m.id
LEFT JOIN k ON c.op = 'register' AND c.serial_number = k.serial_number
"""

CARRY_FORWARD_COST_SQL = """
WITH last AS (
  SELECT item_id, arg_max_null(unit_cost, (receipt_date IS NOT NULL, receipt_date, id)) AS c
  FROM item_receipts WHERE item_id IS NOT NULL AND unit_cost IS NOT NULL GROUP BY item_id
)
SELECT v.id AS item_id, COALESCE(l.c, 0)::DECIMAL(15,2) AS carry_cost
FROM stock_items v LEFT JOIN last l ON v.id = l.item_id
"""
