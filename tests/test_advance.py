"""A ledger carried on from feed to feed, receipts in other spellings, and merged items."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockbook import jobs, load_tables
from stockbook.functions.text import fold_accents
from stockbook.operators.advance import advance_ledger, compare_tables
from stockbook.operators.audits import duplicate_item_keys
from stockbook.operators.item_ledger import apply_item_commands
from stockbook.operators.merging import merge_duplicate_items
from stockbook.schema import BUSINESS_TABLES, read_table
from tests.conftest import data_dir
from tests.test_ledger_faults import feed, outcomes, receive, tables

HISTORY = [t for t in BUSINESS_TABLES if t not in ("stock_items", "machines")]


def feeds(spark, root):
    return read_table(spark, root, "item_commands"), read_table(spark, root, "machine_commands")


def without_history_ids(spark, folder):
    """Every table as a list of rows; ids of history rows are left out."""
    found = load_tables(spark, folder).as_dict()
    return {t: sorted(map(str, (df.drop("id") if t in HISTORY else df).collect())) for t, df in found.items()}


def test_a_feed_in_parts_gives_the_ledger_of_the_whole_feed(spark, scratch_dir):
    root = data_dir("odd")
    items, machines = feeds(spark, root)
    half = [c.agg(F.percentile_approx("seq", 0.5)).first()[0] for c in (items, machines)]
    report = advance_ledger(spark, root, items, machines, f"{scratch_dir}/whole").collect()
    assert {r.table_name for r in report} == set(BUSINESS_TABLES)
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in report)
    assert sum(r.rows_added for r in report) and sum(r.rows_changed for r in report)
    advance_ledger(spark, root, items.where(F.col("seq") <= half[0]), machines.where(F.col("seq") <= half[1]), f"{scratch_dir}/first")
    advance_ledger(spark, f"{scratch_dir}/first", items.where(F.col("seq") > half[0]), machines.where(F.col("seq") > half[1]), f"{scratch_dir}/second")
    assert without_history_ids(spark, f"{scratch_dir}/whole") == without_history_ids(spark, f"{scratch_dir}/second")


def test_three_feeds_numbered_alike_repeat_no_id(spark, scratch_dir):
    folder = data_dir("sf0.001")
    commands = feeds(spark, folder)
    for turn in range(3):
        advance_ledger(spark, folder, *commands, f"{scratch_dir}/{turn}")
        folder = f"{scratch_dir}/{turn}"
    for table, df in load_tables(spark, folder).as_dict().items():
        assert df.count() == df.select("id").distinct().count(), table
    assert jobs.profit_by_item_type(spark, folder).count()
    with pytest.raises(AnalysisException):  # a folder in use stays as it is
        advance_ledger(spark, folder, *commands, f"{scratch_dir}/0")


def test_the_id_of_a_removed_item_is_not_given_again(spark, scratch_dir):
    for name, df in {**tables(spark, [(5, "ink", "s", 1)]).as_dict(), "none": spark.range(0)}.items():
        df.write.parquet(f"{scratch_dir}/start/{name}.parquet")
    machines = spark.createDataFrame([], read_table(spark, data_dir("odd"), "machine_commands").schema)
    delete = {"seq": 2, "cmd_date": "2026-01-01", "op": "delete", "item_id": 6}
    advance_ledger(spark, f"{scratch_dir}/start", feed(spark, receive(1, "drum", "1"), delete), machines, f"{scratch_dir}/one")
    advance_ledger(spark, f"{scratch_dir}/one", feed(spark, receive(1, "fuser", "1")), machines, f"{scratch_dir}/two")
    assert sorted(r.id for r in load_tables(spark, f"{scratch_dir}/two").stock_items.collect()) == [5, 7]


def test_a_value_that_changes_its_column_is_a_change(spark):
    before, after = tables(spark, [(1, "ink", None, 1), (2, "a", "b", 1)]), tables(spark, [(1, None, "ink", 1), (3, "a", "b", 1)])
    found = next(r for r in compare_tables(before, after).collect() if r.table_name == "stock_items")
    assert tuple(found)[1:] == (2, 1, 1, 1, 2)


def test_receipts_in_other_case_and_accents_create_no_second_item(spark):
    start = tables(spark, [(3, "MỰC In", "Hà Nội", 1), (7, "mực in", "hà nội", 1)])
    keyed = lambda seq, kind, supplier: {**receive(seq, kind, "2"), "supplier": supplier}
    rows = [keyed(1, "mực in", "hà nội"), keyed(2, "Đèn", "S"), keyed(3, "den", "s"), keyed(4, "den ", "s")]
    result = apply_item_commands(start, feed(spark, *rows), same=fold_accents)
    assert [r.entity_id for r in result.outcomes.orderBy("seq").collect()] == [3, 9, 9, 11]  # 8 and 10 were kept for seq 1 and 3
    assert {r.id: (r.item_type, r.stock_qty) for r in result.tables.stock_items.collect()} == {3: ("MỰC In", 3), 7: ("mực in", 1), 9: ("Đèn", 4), 11: ("den ", 2)}
    exact = apply_item_commands(start, feed(spark, *rows))
    assert exact.tables.stock_items.count() == 5 and outcomes(exact) == outcomes(result)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_merging_keeps_stock_and_history_and_leaves_nothing_to_merge(spark, sf):
    before = load_tables(spark, data_dir(sf))
    result = merge_duplicate_items(before)
    doubled = {r.id: r.canonical_id for r in duplicate_item_keys(before.stock_items).collect()}
    gone = {k: v for k, v in doubled.items() if k != v}
    items = {r.id: r for r in before.stock_items.collect()}
    want = {}
    for kept in set(gone.values()):
        members = [k for k, v in gone.items() if v == kept]
        moved = [sum(r.item_id in members for r in t.collect()) for t in (before.item_sales, before.item_receipts)]
        want[kept] = (len(members), sum(items[k].stock_qty or 0 for k in [kept, *members]), *moved)
    assert want and {r.id: tuple(r)[1:] for r in result.merged.collect()} == want
    after = result.tables
    assert {r.id for r in after.stock_items.collect()} == set(items) - set(gone)
    for table in ("item_sales", "item_receipts"):
        moved = {r.id: gone.get(r.item_id, r.item_id) for r in getattr(before, table).collect()}
        assert {r.id: r.item_id for r in getattr(after, table).collect()} == moved
    assert merge_duplicate_items(after).merged.count() == 0


def test_a_group_whose_stock_does_not_fit_stays(spark):
    start = tables(spark, [(1, "Ink", "s", 2**31 - 1), (2, " ink", "S", 1), (3, "drum", "s", None), (4, "drum", "s ", 2), (5, None, "s", 1), (6, None, "s", 1)])
    result = merge_duplicate_items(start)
    assert [tuple(r) for r in result.merged.collect()] == [(3, 1, 2, 0, 0)]
    assert {r.id: r.stock_qty for r in result.tables.stock_items.collect()} == {1: 2**31 - 1, 2: 1, 3: 2, 5: 1, 6: 1}
