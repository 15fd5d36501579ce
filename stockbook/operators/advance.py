"""Carrying the ledger on: both command feeds in, a complete next ledger out.

The next ledger is a folder like the one it came from.  Every report runs on
it, and so does the next pair of feeds: next to the tables it keeps the last
item and machine id given, so an id isn't given again after its item or
machine is gone.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.operators.item_ledger import ItemIdBases, apply_item_commands, item_id_bases
from stockbook.operators.machine_ledger import MachineIdBases, apply_machine_commands, machine_id_bases
from stockbook.plans.snapshot import SnapshotStore
from stockbook.schema import BUSINESS_TABLES, Tables, load_tables

ITEM_OUTCOMES, MACHINE_OUTCOMES = "item_outcomes", "machine_outcomes"


def placed(spark: SparkSession, folder: str) -> tuple[SnapshotStore, str]:
    """A ledger folder as a snapshot's store and name."""
    above, _, name = folder.rstrip("/").rpartition("/")
    return SnapshotStore(spark, above or "."), name


def next_ids(spark: SparkSession, folder: str, tables: Tables) -> tuple[ItemIdBases, MachineIdBases]:
    """Where the next feed's ids start: after all ids in use and all that this ledger ever gave."""
    store, name = placed(spark, folder)
    given = store.meta(name)
    items, machines = item_id_bases(tables), machine_id_bases(tables)
    return (
        replace(items, items=max(items.items, given.get("items") or 0)),
        replace(machines, machines=max(machines.machines, given.get("machines") or 0)),
    )


def compare_tables(before: Tables, after: Tables) -> DataFrame:
    """Per table: rows before and after, and rows added, removed and changed, matched by id.

    Rows are compared by a hash of all their columns, so only ids and hashes
    are shuffled.  If an id repeats, its rows are compared together.
    """
    sides = []
    for table, schema in BUSINESS_TABLES.items():
        columns = [F.col(f.name) for f in schema.fields]
        # A hash skips NULLs; where they are tells (1, NULL) from (NULL, 1).
        content = F.xxhash64(*columns, F.concat(*[c.isNull().cast("int").cast("string") for c in columns]))
        for rows, sign in ((getattr(before, table), 0), (getattr(after, table), 1)):
            sides.append(rows.select(F.lit(table).alias("table_name"), "id", F.lit(sign).alias("side"), content.alias("content")))
    every = sides[0]
    for rows in sides[1:]:
        every = every.unionByName(rows)
    on = lambda side, value: F.sum(F.when(F.col("side") == side, value).otherwise(0))
    by_id = every.groupBy("table_name", "id").agg(
        on(0, 1).alias("old"), on(1, 1).alias("new"), on(0, F.col("content").cast("decimal(20,0)")).alias("was"), on(1, F.col("content").cast("decimal(20,0)")).alias("is")
    )
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    found = by_id.groupBy("table_name").agg(
        total(F.col("old"), "rows_before"),
        total(F.greatest(F.col("new") - F.col("old"), F.lit(0)), "rows_added"),
        total(F.greatest(F.col("old") - F.col("new"), F.lit(0)), "rows_removed"),
        total(F.when((F.col("was") != F.col("is")) & (F.col("old") > 0), F.least("old", "new")).otherwise(0), "rows_changed"),
        total(F.col("new"), "rows_after"),
    )
    names = before.stock_items.sparkSession.createDataFrame([(t,) for t in BUSINESS_TABLES], "table_name string")
    return names.join(found, "table_name", "left").fillna(0)


def advance_ledger(spark: SparkSession, root: str, item_commands: DataFrame, machine_commands: DataFrame, folder: str) -> DataFrame:
    """Apply both feeds to the ledger in ``root``, write the next one to ``folder`` and compare the two.

    ``folder`` is a new one; existing data there is an error and stays as it
    is.  It gets the eight tables, one outcome per command of either feed, the
    last ids given and, last of all, a manifest that marks it complete.
    """
    before = load_tables(spark, root)
    item_ids, machine_ids = next_ids(spark, root, before)
    items = apply_item_commands(before, item_commands, item_ids)
    machines = apply_machine_commands(items.tables, machine_commands, machine_ids)
    store, name = placed(spark, folder)
    data = {**machines.tables.as_dict(), ITEM_OUTCOMES: items.outcomes, MACHINE_OUTCOMES: machines.outcomes}
    store.publish(name, data, {"items": items.bases.items, "machines": machines.bases.machines}, mode="error")
    return compare_tables(before, load_tables(spark, store.path(name)))
