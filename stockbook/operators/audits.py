"""Audits of the stored tables: constraints, stock, rental status, keys, counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions.text import fold_spacing
from stockbook.schema import ITEM_HISTORY, MACHINE_HISTORY, RENTED, TEXT_LIMITS, Tables

AUDIT_COLUMNS = ["table_name", "id", "rule", "column_name"]


def _violation(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name")
    )


def _row_rules(df: DataFrame, table: str, parent: DataFrame | None, key: str | None) -> DataFrame:
    """All per-row rules of one table in a single pass: parent, non-null and length checks.

    A history table is left-joined to its parent ids (the planner broadcasts
    the parent side when it is small), and every rule becomes an optional
    (rule, column) entry of an array that is exploded into violations.
    """
    checks = []
    if parent is not None:
        ids = parent.select(F.col("id").alias("_parent_id")).distinct().withColumn("_has_parent", F.lit(True))
        df = df.join(ids, F.col(key) == F.col("_parent_id"), "left")
        checks.append((F.col(key).isNotNull() & F.col("_has_parent").isNull(), "missing_parent", key))
    if table == "machines":
        checks.append((F.col("status").isNull(), "null_status", "status"))
    for col, limit in TEXT_LIMITS.items():
        if col in df.columns:
            checks.append((F.char_length(col) > limit, "too_long", col))
    if not checks:
        return None
    entries = F.array(
        *[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for cond, rule, col in checks]
    )
    found = df.select("id", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_v"))
    return found.select(
        F.lit(table).alias("table_name"), F.col("id").cast("bigint"), F.col("_v.rule").alias("rule"), F.col("_v.column_name").alias("column_name")
    )


def check_constraints(tables: Tables) -> DataFrame:
    """One row per violation of the declared keys, uniqueness, non-null, parent and length rules.

    Each table is scanned once for its row rules and once (id column only)
    for duplicate ids; duplicate ids and serials are found with aggregates,
    which combine map-side before the shuffle.
    """
    t = tables.as_dict()
    parents = {name: ("stock_items", key) for name, key in ITEM_HISTORY.items()}
    parents.update({name: ("machines", key) for name, key in MACHINE_HISTORY.items()})
    parts: list[DataFrame] = []
    for name, df in t.items():
        dup = df.groupBy("id").count().where(F.col("count") > 1)
        parts.append(_violation(dup, name, "duplicate_id", "id"))
        parent, key = parents.get(name, (None, None))
        rows = _row_rules(df, name, t[parent] if parent else None, key)
        if rows is not None:
            parts.append(rows)
    machines = t["machines"]
    serial_counts = (
        machines.where(F.col("serial_number").isNotNull()).groupBy("serial_number").count().where(F.col("count") > 1)
    )
    dup_serial = machines.join(serial_counts.select("serial_number"), "serial_number", "left_semi")
    parts.append(_violation(dup_serial, "machines", "duplicate_serial", "serial_number"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stock_reconciliation(stock_items: DataFrame, item_receipts: DataFrame, item_sales: DataFrame) -> DataFrame:
    """Stored stock against units received minus units sold, per item.

    Both histories are reduced to one row per item_id before the join.
    """
    received = item_receipts.groupBy("item_id").agg(F.sum("quantity").alias("_in"))
    sold = item_sales.groupBy("item_id").agg(F.sum("quantity").alias("_out"))
    items = stock_items.select("id", "stock_qty")
    j = items.join(received, items["id"] == received["item_id"], "left").drop("item_id")
    j = j.join(sold, j["id"] == sold["item_id"], "left").drop("item_id")
    r = F.coalesce(F.col("_in"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("_out"), F.lit(0)).cast("bigint")
    return j.select(
        "id",
        "stock_qty",
        r.alias("received"),
        s.alias("sold"),
        (F.col("stock_qty").cast("bigint") - (r - s)).alias("difference"),
    )


def rental_status_audit(machines: DataFrame, rentals: DataFrame) -> DataFrame:
    """Machines whose status disagrees with their open rentals (or with more than one)."""
    open_counts = rentals.where(F.col("return_date").isNull()).groupBy("machine_id").agg(F.count("*").alias("_n"))
    j = machines.select("id", "status").join(open_counts, F.col("id") == F.col("machine_id"), "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    rented = F.col("status") == RENTED
    return j.where((rented & (n == 0)) | (~rented & (n > 0)) | (n > 1)).select("id", "status", n.alias("open_rentals"))


def duplicate_item_keys(stock_items: DataFrame) -> DataFrame:
    """Items whose (type, supplier) repeats another's once case and spacing are ignored.

    Keys are composed (NFC), lower-cased, trimmed and inner white space runs
    collapsed; accents still count.  Items with a NULL in either part are
    never grouped.
    """
    keyed = stock_items.where(F.col("item_type").isNotNull() & F.col("supplier").isNotNull()).select(
        "id", fold_spacing(F.col("item_type")).alias("_ft"), fold_spacing(F.col("supplier")).alias("_fs")
    )
    # Group sizes come from an aggregate (combined map-side), not from a window over a whole
    # group, so a key shared by very many items does not land in one task's buffer.
    groups = (
        keyed.groupBy("_ft", "_fs")
        .agg(F.min("id").alias("canonical_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, ["_ft", "_fs"]).select("id", "canonical_id", F.col("group_size").cast("bigint"))


def previous_readings(counter_readings: DataFrame) -> DataFrame:
    """Each reading with a non-NULL machine and the value of that machine's previous reading.

    Readings are ordered per machine by record_date (NULL first), then id.
    Instead of one window over all readings of a machine (one task for a hot
    machine), the lag runs per machine and day, and the first reading of a
    day takes the last reading of the machine's previous day from a small
    per-day aggregate.
    """
    r = counter_readings.where(F.col("machine_id").isNotNull()).select("id", "machine_id", "record_date", "counter_value")
    day = Window.partitionBy("machine_id", "record_date").orderBy("id")
    in_day = r.withColumn("_rn", F.row_number().over(day)).withColumn("_lag", F.lag("counter_value").over(day))
    tails = r.groupBy("machine_id", "record_date").agg(F.max_by("counter_value", "id").alias("_tail"))
    by_day = Window.partitionBy("machine_id").orderBy(F.col("record_date").asc_nulls_first())
    prev_tails = tails.select(
        F.col("machine_id").alias("_m"), F.col("record_date").alias("_d"), F.lag("_tail").over(by_day).alias("_prev_tail")
    )
    j = in_day.join(
        prev_tails,
        (F.col("machine_id") == F.col("_m")) & F.col("record_date").eqNullSafe(F.col("_d")),
        "left",
    )
    previous = F.when(F.col("_rn") == 1, F.col("_prev_tail")).otherwise(F.col("_lag"))
    return j.select("id", "machine_id", "record_date", "counter_value", previous.alias("previous_value"))


def counter_regressions(counter_readings: DataFrame) -> DataFrame:
    """Readings lower than the previous reading of the same machine (equal values are not)."""
    return previous_readings(counter_readings).where(F.col("counter_value") < F.col("previous_value"))


def duplicate_sales(item_sales: DataFrame) -> DataFrame:
    """Possible double submissions: sales repeating another sale's full content under a higher id.

    Content is item, quantity, date, price, customer name and phone, with
    NULLs equal.  Every copy but the lowest id is listed with that id as
    ``original_id`` and the number of rows sharing the content.
    """
    content = ["item_id", "quantity", "sale_date", "unit_price", "customer_name", "customer_phone"]
    # Only repeated contents survive the aggregate; the join back is then small on one side.
    groups = (
        item_sales.groupBy(*content)
        .agg(F.min("id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select(*[F.col(c).alias(f"_g_{c}") for c in content], "original_id", "copies")
    )
    same = None
    for c in content:
        cond = item_sales[c].eqNullSafe(groups[f"_g_{c}"])
        same = cond if same is None else same & cond
    joined = item_sales.select("id", *content).join(groups, same)
    return joined.where(F.col("id") != F.col("original_id")).select("id", "original_id", F.col("copies").cast("bigint"))


STOCK_RECONCILIATION_SQL = """
WITH r AS (SELECT item_id, SUM(quantity) AS q FROM item_receipts GROUP BY item_id),
s AS (SELECT item_id, SUM(quantity) AS q FROM item_sales GROUP BY item_id)
SELECT v.id, v.stock_qty, CAST(COALESCE(r.q, 0) AS BIGINT) AS received, CAST(COALESCE(s.q, 0) AS BIGINT) AS sold,
       CAST(v.stock_qty - (COALESCE(r.q, 0) - COALESCE(s.q, 0)) AS BIGINT) AS difference
FROM stock_items v LEFT JOIN r ON v.id = r.item_id LEFT JOIN s ON v.id = s.item_id
"""

RENTAL_STATUS_AUDIT_SQL = """
WITH o AS (SELECT machine_id, COUNT(*) AS n FROM rentals WHERE return_date IS NULL GROUP BY machine_id)
SELECT m.id, m.status, CAST(COALESCE(o.n, 0) AS BIGINT) AS open_rentals
FROM machines m LEFT JOIN o ON m.id = o.machine_id
WHERE (m.status = 'rented' AND COALESCE(o.n, 0) = 0) OR (m.status <> 'rented' AND COALESCE(o.n, 0) > 0)
   OR COALESCE(o.n, 0) > 1
"""

COUNTER_REGRESSIONS_SQL = """
WITH o AS (
  SELECT id, machine_id, record_date, counter_value,
         lag(counter_value) OVER (PARTITION BY machine_id ORDER BY record_date ASC NULLS FIRST, id) AS previous_value
  FROM counter_readings WHERE machine_id IS NOT NULL
)
SELECT id, machine_id, record_date, counter_value, previous_value FROM o WHERE counter_value < previous_value
"""

DUPLICATE_ITEM_KEYS_SQL = """
WITH k AS (
  SELECT id, regexp_replace(trim(lower(nfc_normalize(item_type))), '\\s+', ' ', 'g') AS t,
         regexp_replace(trim(lower(nfc_normalize(supplier))), '\\s+', ' ', 'g') AS s
  FROM stock_items WHERE item_type IS NOT NULL AND supplier IS NOT NULL
), g AS (SELECT id, min(id) OVER (PARTITION BY t, s) AS canonical_id, count(*) OVER (PARTITION BY t, s) AS group_size FROM k)
SELECT id, canonical_id, CAST(group_size AS BIGINT) AS group_size FROM g WHERE group_size > 1
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'machines' AS table_name, id, 'duplicate_serial' AS rule, 'serial_number' AS column_name
FROM machines WHERE serial_number IN (
  SELECT serial_number FROM machines WHERE serial_number IS NOT NULL GROUP BY serial_number HAVING count(*) > 1)
UNION ALL SELECT 'machines', id, 'null_status', 'status' FROM machines WHERE status IS NULL
UNION ALL SELECT 'stock_items', id, 'duplicate_id', 'id' FROM stock_items GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'item_sales', id, 'duplicate_id', 'id' FROM item_sales GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'item_receipts', id, 'duplicate_id', 'id' FROM item_receipts GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'machines', id, 'duplicate_id', 'id' FROM machines GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'machine_sales', id, 'duplicate_id', 'id' FROM machine_sales GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'rentals', id, 'duplicate_id', 'id' FROM rentals GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'maintenance', id, 'duplicate_id', 'id' FROM maintenance GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'counter_readings', id, 'duplicate_id', 'id' FROM counter_readings GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'item_sales', id, 'missing_parent', 'item_id' FROM item_sales
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM stock_items)
UNION ALL SELECT 'item_receipts', id, 'missing_parent', 'item_id' FROM item_receipts
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM stock_items)
UNION ALL SELECT 'machine_sales', id, 'missing_parent', 'machine_id' FROM machine_sales
  WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT id FROM machines)
UNION ALL SELECT 'rentals', id, 'missing_parent', 'machine_id' FROM rentals
  WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT id FROM machines)
UNION ALL SELECT 'maintenance', id, 'missing_parent', 'machine_id' FROM maintenance
  WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT id FROM machines)
UNION ALL SELECT 'counter_readings', id, 'missing_parent', 'machine_id' FROM counter_readings
  WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT id FROM machines)
UNION ALL SELECT 'stock_items', id, 'too_long', 'item_type' FROM stock_items WHERE length(item_type) > 255
UNION ALL SELECT 'stock_items', id, 'too_long', 'supplier' FROM stock_items WHERE length(supplier) > 255
UNION ALL SELECT 'item_sales', id, 'too_long', 'customer_name' FROM item_sales WHERE length(customer_name) > 255
UNION ALL SELECT 'item_sales', id, 'too_long', 'customer_phone' FROM item_sales WHERE length(customer_phone) > 20
UNION ALL SELECT 'machines', id, 'too_long', 'machine_type' FROM machines WHERE length(machine_type) > 255
UNION ALL SELECT 'machines', id, 'too_long', 'machine_name' FROM machines WHERE length(machine_name) > 255
UNION ALL SELECT 'machines', id, 'too_long', 'status' FROM machines WHERE length(status) > 50
UNION ALL SELECT 'machines', id, 'too_long', 'serial_number' FROM machines WHERE length(serial_number) > 50
UNION ALL SELECT 'machine_sales', id, 'too_long', 'machine_name' FROM machine_sales WHERE length(machine_name) > 255
UNION ALL SELECT 'machine_sales', id, 'too_long', 'customer_name' FROM machine_sales WHERE length(customer_name) > 255
UNION ALL SELECT 'machine_sales', id, 'too_long', 'customer_phone' FROM machine_sales WHERE length(customer_phone) > 20
UNION ALL SELECT 'rentals', id, 'too_long', 'customer_name' FROM rentals WHERE length(customer_name) > 255
UNION ALL SELECT 'rentals', id, 'too_long', 'customer_phone' FROM rentals WHERE length(customer_phone) > 20
UNION ALL SELECT 'rentals', id, 'too_long', 'return_customer_name' FROM rentals WHERE length(return_customer_name) > 255
UNION ALL SELECT 'rentals', id, 'too_long', 'return_customer_phone' FROM rentals WHERE length(return_customer_phone) > 20
"""

DUPLICATE_SALES_SQL = """
WITH m AS (
  SELECT id,
         min(id) OVER (PARTITION BY item_id, quantity, sale_date, unit_price, customer_name, customer_phone) AS original_id,
         count(*) OVER (PARTITION BY item_id, quantity, sale_date, unit_price, customer_name, customer_phone) AS copies
  FROM item_sales
)
SELECT id, original_id, CAST(copies AS BIGINT) AS copies FROM m WHERE id <> original_id
"""
