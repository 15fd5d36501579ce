"""Exports round-trip exactly; backups are complete; schema setup is idempotent."""

import datetime as dt
from decimal import Decimal

import pytest

from stockbook import jobs
from stockbook.operators.item_ledger import apply_item_commands
from stockbook.plans.snapshot import SnapshotStore, batch_name
from stockbook.schema import BUSINESS_TABLES, ITEM_COMMANDS, Tables, load_tables
from stockbook.sources import backup as bk
from stockbook.sources import tables as st
from tests.conftest import data_dir
from tests.oracle import rows_of


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def _same_rows(a, b):
    key = _key
    assert sorted(rows_of(a), key=key) == sorted(rows_of(b), key=key)


def test_backup_is_complete(spark, scratch_dir):
    root = data_dir("odd")
    tables = load_tables(spark, root)
    manifest = {r.table_name: r.row_count for r in bk.backup_all(spark, tables, scratch_dir).collect()}
    for name, df in tables.as_dict().items():
        assert manifest[name] == df.count()
        copy = spark.read.parquet(f"{scratch_dir}/{name}.parquet")
        assert copy.exceptAll(df).isEmpty() and df.exceptAll(copy).isEmpty()


def test_backup_of_empty_tables_writes_placeholder(spark, scratch_dir):
    empty = Tables(**{n: spark.createDataFrame([], s) for n, s in BUSINESS_TABLES.items()})
    assert bk.backup_all(spark, empty, scratch_dir).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/{bk.PLACEHOLDER}.parquet").count() == 1


def test_clear_all(spark):
    root = data_dir("sf0.001")
    out = {r.table_name: (r.backed_up_rows, r.rows_after) for r in jobs.clear_all(spark, root).collect()}
    tables = load_tables(spark, root)
    assert out == {n: (df.count(), 0) for n, df in tables.as_dict().items()}


def test_setup_snapshot_is_idempotent(spark, scratch_dir):
    root = data_dir("sf0.001")
    store = SnapshotStore(spark, scratch_dir)
    first = {r.table_name: r.row_count for r in st.setup_snapshot(spark, root, store, batch_name(0)).collect()}
    again = {r.table_name: r.row_count for r in st.setup_snapshot(spark, store.path(batch_name(0)), store, batch_name(1)).collect()}
    assert first == again == {n: df.count() for n, df in load_tables(spark, root).as_dict().items()}
    assert store.latest() == batch_name(1)


def test_setup_creates_missing_and_evolves_old_tables(spark, scratch_dir):
    # a made-up machine row in the older column layout
    old = spark.createDataFrame(
        [(1, "mono", "X", 5, "in_stock", dt.date(2024, 1, 1), Decimal("1.00"))],
        "id bigint, machine_type string, machine_name string, counter int, status string, acquired_date date, cost decimal(15,2)",
    )
    old.write.parquet(f"{scratch_dir}/src/machines.parquet")
    store = SnapshotStore(spark, f"{scratch_dir}/snap")
    manifest = {r.table_name: r.row_count for r in st.setup_snapshot(spark, f"{scratch_dir}/src", store, "v1").collect()}
    assert manifest == {n: (1 if n == "machines" else 0) for n in BUSINESS_TABLES}
    (m,) = store.table("v1", "machines").collect()
    assert (m.serial_number, m.maintenance_interval, m.last_maintenance_date) == (None, 90, None)


def test_backup_refuses_a_finished_backup(spark, scratch_dir):
    tables = load_tables(spark, data_dir("sf0.001"))
    bk.backup_all(spark, tables, scratch_dir)
    with pytest.raises(bk.BackupError):
        bk.backup_all(spark, tables, scratch_dir)


def test_create_missing_tables_is_idempotent(spark, scratch_dir):
    assert sorted(st.create_missing_tables(spark, scratch_dir)) == sorted(BUSINESS_TABLES)
    assert st.create_missing_tables(spark, scratch_dir) == []
    tables = load_tables(spark, scratch_dir)
    assert all(df.count() == 0 for df in tables.as_dict().values())


def test_new_ids_start_at_one_after_clearing(spark, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/snapshots")
    bk.clear_all(spark, load_tables(spark, data_dir("sf0.001")), f"{scratch_dir}/backup", store, batch_name(0))
    # a made-up delivery to the empty ledger
    delivery = spark.createDataFrame([(1, dt.date(2026, 1, 1), "receive", None, "ink", "s", "2", "5", None, None)], ITEM_COMMANDS)
    (item,) = apply_item_commands(store.tables(batch_name(0)), delivery).tables.stock_items.collect()
    assert tuple(item) == (1, "ink", "s", 2)


def test_nothing_is_cleared_without_a_backup(spark, scratch_dir):
    tables = load_tables(spark, data_dir("sf0.001"))
    store = SnapshotStore(spark, f"{scratch_dir}/snapshots")
    bk.backup_all(spark, tables, f"{scratch_dir}/backup")
    with pytest.raises(bk.BackupError):  # the folder holds a finished backup
        bk.clear_all(spark, tables, f"{scratch_dir}/backup", store, batch_name(0))
    assert store.latest() is None
