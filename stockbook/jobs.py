"""Ready-to-run jobs: each takes a SparkSession and a folder of stored tables.

A job loads the tables it reads from ``<root>/<table>.parquet`` with their
declared schemas, runs one operator with its default parameters and returns
the resulting DataFrame.  Jobs that write (exports, backups, snapshots,
streams) write below the session's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.functions.text import fold_accents
from stockbook.operators import advance as ad
from stockbook.operators import audits as au
from stockbook.operators import costing as co
from stockbook.operators import counters as ct
from stockbook.operators import item_ledger as il
from stockbook.operators import item_reports as ir
from stockbook.operators import machine_ledger as ml
from stockbook.operators import machine_reports as mr
from stockbook.operators import merging as mg
from stockbook.operators import paging as pg
from stockbook.operators import planning as pn
from stockbook.operators import resolve as rs
from stockbook.operators import validation as va
from stockbook.plans.snapshot import SnapshotStore, batch_name
from stockbook.plans.workspace import fresh_workspace
from stockbook.schema import IN_STOCK, Tables, load_tables, read_table, table_path
from stockbook.sources import backup as bk
from stockbook.sources import exports as ex
from stockbook.sources import tables as st
from stockbook.streaming import commands as cs

# Business date used by the service alert job: the first day after the stored history.
SERVICE_AS_OF = dt.date(2026, 1, 1)
# Machine shown by the per-machine history jobs.
SAMPLE_MACHINE_ID = 1


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Consumable reports


def latest_item_cost(spark: SparkSession, root: str) -> DataFrame:
    (receipts,) = _t(spark, root, "item_receipts")
    return ir.latest_item_cost(receipts)


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    return ir.item_catalog(*_t(spark, root, "stock_items", "item_receipts"))


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    return ir.low_stock(*_t(spark, root, "stock_items", "item_receipts"))


def recent_item_sales(spark: SparkSession, root: str) -> DataFrame:
    return ir.recent_item_sales(*_t(spark, root, "item_sales", "stock_items"))


def item_sales_history(spark: SparkSession, root: str) -> DataFrame:
    return ir.item_sales_history(*_t(spark, root, "item_sales", "stock_items"))


def recent_item_receipts(spark: SparkSession, root: str) -> DataFrame:
    return ir.recent_item_receipts(*_t(spark, root, "item_receipts", "stock_items"))


def item_receipt_history(spark: SparkSession, root: str) -> DataFrame:
    return ir.item_receipt_history(*_t(spark, root, "item_receipts", "stock_items"))


def item_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    (sales,) = _t(spark, root, "item_sales")
    return ir.item_sales_totals(sales)


def profit_by_item_type(spark: SparkSession, root: str) -> DataFrame:
    return ir.profit_by_item_type(*_t(spark, root, "item_sales", "stock_items", "item_receipts"))


def profit_by_item_type_last(spark: SparkSession, root: str) -> DataFrame:
    return ir.profit_by_item_type(*_t(spark, root, "item_sales", "stock_items", "item_receipts"), ties="last")


def item_stats_formatted(spark: SparkSession, root: str) -> DataFrame:
    return ir.item_stats_formatted(*_t(spark, root, "item_sales", "stock_items", "item_receipts"))


def profit_by_item_type_ci(spark: SparkSession, root: str) -> DataFrame:
    return ir.profit_by_item_type_ci(*_t(spark, root, "item_sales", "stock_items", "item_receipts"))


# Machine reports


def available_machines(spark: SparkSession, root: str) -> DataFrame:
    (machines,) = _t(spark, root, "machines")
    return mr.available_machines(machines)


def maintenance_due(spark: SparkSession, root: str) -> DataFrame:
    (machines,) = _t(spark, root, "machines")
    return mr.maintenance_due(machines, SERVICE_AS_OF)


def counter_history(spark: SparkSession, root: str) -> DataFrame:
    (readings,) = _t(spark, root, "counter_readings")
    return mr.counter_history(readings, SAMPLE_MACHINE_ID)


def machine_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return mr.machine_maintenance(*_t(spark, root, "maintenance", "machines"), SAMPLE_MACHINE_ID)


def recent_rentals(spark: SparkSession, root: str) -> DataFrame:
    return mr.recent_rentals(*_t(spark, root, "rentals", "machines"))


def rental_history(spark: SparkSession, root: str) -> DataFrame:
    return mr.rental_history(*_t(spark, root, "rentals", "machines"))


def recent_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return mr.recent_maintenance(*_t(spark, root, "maintenance", "machines"))


def maintenance_history(spark: SparkSession, root: str) -> DataFrame:
    return mr.maintenance_history(*_t(spark, root, "maintenance", "machines"))


def recent_machine_sales(spark: SparkSession, root: str) -> DataFrame:
    (sales,) = _t(spark, root, "machine_sales")
    return mr.recent_machine_sales(sales)


def machine_sales_history(spark: SparkSession, root: str) -> DataFrame:
    (sales,) = _t(spark, root, "machine_sales")
    return mr.machine_sales_history(sales)


def rental_totals(spark: SparkSession, root: str) -> DataFrame:
    (rentals,) = _t(spark, root, "rentals")
    return mr.rental_totals(rentals)


def machine_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    (sales,) = _t(spark, root, "machine_sales")
    return mr.machine_sales_totals(sales)


def machine_business_summary(spark: SparkSession, root: str) -> DataFrame:
    return mr.machine_business_summary(*_t(spark, root, "machine_sales", "rentals"))


def machine_stats_formatted(spark: SparkSession, root: str) -> DataFrame:
    return mr.machine_stats_formatted(*_t(spark, root, "machine_sales", "rentals"))


def machines_with_sold(spark: SparkSession, root: str) -> DataFrame:
    return mr.machines_with_sold(*_t(spark, root, "machines", "machine_sales"))


# Pages


def item_catalog_page(spark: SparkSession, root: str) -> DataFrame:
    return pg.item_catalog_page(*_t(spark, root, "stock_items", "item_receipts"))


def available_machines_page(spark: SparkSession, root: str) -> DataFrame:
    (machines,) = _t(spark, root, "machines")
    return pg.available_machines_page(machines)


def item_catalog_after(spark: SparkSession, root: str) -> DataFrame:
    return pg.item_catalog_after(*_t(spark, root, "stock_items", "item_receipts"))


def available_machines_after(spark: SparkSession, root: str) -> DataFrame:
    (machines,) = _t(spark, root, "machines")
    return pg.available_machines_after(machines)


def machines_with_sold_after(spark: SparkSession, root: str) -> DataFrame:
    return pg.machines_with_sold_after(*_t(spark, root, "machines", "machine_sales"))


# Lookups, audits and validation


def validate_item_commands(spark: SparkSession, root: str) -> DataFrame:
    (cmds,) = _t(spark, root, "item_commands")
    return va.validate_item_commands(cmds)


def validate_machine_commands(spark: SparkSession, root: str) -> DataFrame:
    (cmds,) = _t(spark, root, "machine_commands")
    return va.validate_machine_commands(cmds)


def resolve_item_keys(spark: SparkSession, root: str) -> DataFrame:
    return rs.resolve_item_keys(*_t(spark, root, "item_commands", "stock_items"))


def resolve_item_keys_ci(spark: SparkSession, root: str) -> DataFrame:
    return rs.resolve_item_keys_ci(*_t(spark, root, "item_commands", "stock_items"))


def resolve_machine_keys(spark: SparkSession, root: str) -> DataFrame:
    return rs.resolve_machine_keys(*_t(spark, root, "machine_commands", "machines"))


def carry_forward_cost(spark: SparkSession, root: str) -> DataFrame:
    return rs.carry_forward_cost(*_t(spark, root, "stock_items", "item_receipts"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return au.check_constraints(load_tables(spark, root))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return au.stock_reconciliation(*_t(spark, root, "stock_items", "item_receipts", "item_sales"))


def rental_status_audit(spark: SparkSession, root: str) -> DataFrame:
    return au.rental_status_audit(*_t(spark, root, "machines", "rentals"))


def duplicate_item_keys(spark: SparkSession, root: str) -> DataFrame:
    (items,) = _t(spark, root, "stock_items")
    return au.duplicate_item_keys(items)


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    (readings,) = _t(spark, root, "counter_readings")
    return au.counter_regressions(readings)


# Command replays: each publishes its next tables and outcomes as one snapshot


def _publish_replay(
    spark: SparkSession, purpose: str, tables: Tables, names: tuple[str, ...], outcomes: DataFrame
) -> DataFrame:
    store = SnapshotStore(spark, fresh_workspace(spark, purpose))
    data = {n: getattr(tables, n) for n in names}
    data["outcomes"] = outcomes
    name = batch_name(0)
    store.publish(name, data)
    return store.table(name, "outcomes")


ITEM_TABLES = ("stock_items", "item_sales", "item_receipts")
MACHINE_TABLES = ("machines", "machine_sales", "rentals", "maintenance", "counter_readings")


def _item_replay(spark: SparkSession, root: str, purpose: str, ops, names, with_op: bool) -> DataFrame:
    result = il.apply_item_commands(load_tables(spark, root), read_table(spark, root, "item_commands"), ops=ops)
    cols = il.OUTCOME_COLUMNS if with_op else [c for c in il.OUTCOME_COLUMNS if c != "op"]
    return _publish_replay(spark, purpose, result.tables, names, result.outcomes.select(*cols))


def _machine_replay(spark: SparkSession, root: str, purpose: str, ops, names, with_op: bool) -> DataFrame:
    result = ml.apply_machine_commands(load_tables(spark, root), read_table(spark, root, "machine_commands"), ops=ops)
    cols = ml.OUTCOME_COLUMNS if with_op else [c for c in ml.OUTCOME_COLUMNS if c != "op"]
    return _publish_replay(spark, purpose, result.tables, names, result.outcomes.select(*cols))


def replay_item_commands(spark: SparkSession, root: str) -> DataFrame:
    return _item_replay(spark, root, "replay_item_commands", None, ITEM_TABLES, True)


def receive_items(spark: SparkSession, root: str) -> DataFrame:
    return _item_replay(spark, root, "receive_items", ("receive",), ("stock_items", "item_receipts"), False)


def receive_items_ci(spark: SparkSession, root: str) -> DataFrame:
    """Receipts of goods, whatever the case and accents of their type and supplier."""
    feed = read_table(spark, root, "item_commands")
    result = il.apply_item_commands(load_tables(spark, root), feed, ops=("receive",), same=fold_accents)
    outcomes = result.outcomes.drop("op")
    return _publish_replay(spark, "receive_items_ci", result.tables, ("stock_items", "item_receipts"), outcomes)


def sell_items(spark: SparkSession, root: str) -> DataFrame:
    return _item_replay(spark, root, "sell_items", ("sell",), ("stock_items", "item_sales"), False)


def delete_items(spark: SparkSession, root: str) -> DataFrame:
    return _item_replay(spark, root, "delete_items", ("delete",), ITEM_TABLES, False)


def replay_machine_commands(spark: SparkSession, root: str) -> DataFrame:
    return _machine_replay(spark, root, "replay_machine_commands", None, MACHINE_TABLES, True)


def register_machines(spark: SparkSession, root: str) -> DataFrame:
    return _machine_replay(spark, root, "register_machines", ("register",), ("machines", "counter_readings"), False)


def sell_machines(spark: SparkSession, root: str) -> DataFrame:
    return _machine_replay(spark, root, "sell_machines", ("sell",), MACHINE_TABLES, False)


def rent_machines(spark: SparkSession, root: str) -> DataFrame:
    return _machine_replay(spark, root, "rent_machines", ("rent",), ("machines", "rentals"), False)


def return_machines(spark: SparkSession, root: str) -> DataFrame:
    names = ("machines", "rentals", "counter_readings")
    return _machine_replay(spark, root, "return_machines", ("return",), names, False)


def record_counters(spark: SparkSession, root: str) -> DataFrame:
    tables, outcomes = ct.record_counters(load_tables(spark, root), read_table(spark, root, "machine_commands"))
    return _publish_replay(spark, "record_counters", tables, ("machines", "counter_readings"), outcomes.drop("op"))


def record_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return _machine_replay(spark, root, "record_maintenance", ("maintain",), ("machines", "maintenance"), False)


def delete_machines(spark: SparkSession, root: str) -> DataFrame:
    return _machine_replay(spark, root, "delete_machines", ("delete",), MACHINE_TABLES, False)


# Exports, backups and snapshots


def _export(spark: SparkSession, purpose: str, report: DataFrame, listed: DataFrame) -> DataFrame:
    path = fresh_workspace(spark, purpose)
    ex.export_csv(report, path, listed=listed)
    return ex.read_csv_export(spark, path, report.schema)


def export_items(spark: SparkSession, root: str) -> DataFrame:
    items, receipts = _t(spark, root, "stock_items", "item_receipts")
    return _export(spark, "export_items", ex.items_report(items, receipts), items)


def export_item_sales(spark: SparkSession, root: str) -> DataFrame:
    sales, items = _t(spark, root, "item_sales", "stock_items")
    return _export(spark, "export_item_sales", ex.item_sales_report(sales, items), sales)


def export_machines(spark: SparkSession, root: str) -> DataFrame:
    (machines,) = _t(spark, root, "machines")
    return _export(spark, "export_machines", ex.machines_report(machines), machines.where(F.col("status") == IN_STOCK))


def export_machine_sales(spark: SparkSession, root: str) -> DataFrame:
    (sales,) = _t(spark, root, "machine_sales")
    return _export(spark, "export_machine_sales", ex.machine_sales_report(sales), sales)


def export_rentals(spark: SparkSession, root: str) -> DataFrame:
    rentals, machines = _t(spark, root, "rentals", "machines")
    return _export(spark, "export_rentals", ex.rentals_report(rentals, machines), rentals)


def backup_all(spark: SparkSession, root: str) -> DataFrame:
    return bk.backup_all(spark, load_tables(spark, root), fresh_workspace(spark, "backup_all"))


def clear_all(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_workspace(spark, "clear_all")
    store = SnapshotStore(spark, f"{work}/snapshots")
    return bk.clear_all(spark, load_tables(spark, root), f"{work}/backup", store, batch_name(0))


def setup_snapshot(spark: SparkSession, root: str) -> DataFrame:
    store = SnapshotStore(spark, fresh_workspace(spark, "setup_snapshot"))
    return st.setup_snapshot(spark, root, store, batch_name(0))


# Streams


def _run_stream(spark: SparkSession, root: str, purpose: str, kind, report: bool) -> str:
    work = fresh_workspace(spark, purpose)
    query = cs.start_command_stream(spark, kind, cs.file_as_feed(table_path(root, kind.feed)), root, work, report=report)
    query.awaitTermination()
    return work


def stream_item_commands(spark: SparkSession, root: str) -> DataFrame:
    return cs.stream_outcomes(spark, _run_stream(spark, root, "stream_item_commands", cs.ITEM_FEED, False))


def stream_machine_commands(spark: SparkSession, root: str) -> DataFrame:
    return cs.stream_outcomes(spark, _run_stream(spark, root, "stream_machine_commands", cs.MACHINE_FEED, False))


def stream_profit_by_item_type(spark: SparkSession, root: str) -> DataFrame:
    return cs.stream_report(spark, _run_stream(spark, root, "stream_profit_by_item_type", cs.ITEM_FEED, True))


# Further reports of the business


def duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    (sales,) = _t(spark, root, "item_sales")
    return au.duplicate_sales(sales)


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    (sales,) = _t(spark, root, "item_sales")
    return ir.customer_sales_summary(sales)


def monthly_page_volume(spark: SparkSession, root: str) -> DataFrame:
    (readings,) = _t(spark, root, "counter_readings")
    return mr.monthly_page_volume(readings)


# Period of the utilization job: the last full year of stored history.
UTILIZATION_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def machine_utilization(spark: SparkSession, root: str) -> DataFrame:
    return mr.machine_utilization(*_t(spark, root, "machines", "rentals"), *UTILIZATION_PERIOD)


def overdue_rentals(spark: SparkSession, root: str) -> DataFrame:
    return pn.overdue_rentals(*_t(spark, root, "rentals", "machines"), SERVICE_AS_OF)


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    return pn.reorder_plan(*_t(spark, root, "stock_items", "item_sales", "item_receipts"), SERVICE_AS_OF)


# Costs over time, and the ledger as a whole


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    return co.stock_valuation(*_t(spark, root, "stock_items", "item_receipts"))


def below_cost_sales(spark: SparkSession, root: str) -> DataFrame:
    return co.below_cost_sales(*_t(spark, root, "item_sales", "item_receipts"))


def machine_payback(spark: SparkSession, root: str) -> DataFrame:
    return co.machine_payback(*_t(spark, root, "machines", "rentals", "maintenance"))


def merge_duplicate_items(spark: SparkSession, root: str) -> DataFrame:
    result = mg.merge_duplicate_items(load_tables(spark, root))
    store = SnapshotStore(spark, fresh_workspace(spark, "merge_duplicate_items"))
    tables = {name: getattr(result.tables, name) for name in ITEM_TABLES}
    store.publish(batch_name(0), {**tables, "merged": result.merged})
    return store.table(batch_name(0), "merged")


def advance_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Both command feeds applied; the next ledger lies in a new folder below the checkpoint folder."""
    feeds = _t(spark, root, "item_commands", "machine_commands")
    return ad.advance_ledger(spark, root, *feeds, fresh_workspace(spark, "advance_ledger"))
