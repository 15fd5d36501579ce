"""Physical plans: no Cartesian products or row-at-a-time Python, filters and columns reach the scan."""

import datetime as dt

import pytest

from stockbook import jobs
from stockbook.operators.item_ledger import apply_item_commands
from stockbook.operators.machine_ledger import apply_machine_commands
from stockbook.schema import BUSINESS_TABLES, ITEM_COMMANDS, ITEM_HISTORY, MACHINE_COMMANDS, MACHINE_HISTORY, Tables
from tests.conftest import data_dir

REPORTS = [
    jobs.profit_by_item_type,
    jobs.profit_by_item_type_last,
    jobs.item_catalog,
    jobs.low_stock,
    jobs.item_sales_history,
    jobs.recent_item_sales,
    jobs.item_sales_totals,
    jobs.stock_reconciliation,
    jobs.check_constraints,
    jobs.counter_regressions,
    jobs.machine_business_summary,
    jobs.rental_history,
    jobs.machines_with_sold,
    jobs.maintenance_due,
    jobs.validate_item_commands,
    jobs.resolve_item_keys,
    jobs.customer_sales_summary,
    jobs.monthly_page_volume,
    jobs.duplicate_sales,
    jobs.rental_status_audit,
    jobs.carry_forward_cost,
    jobs.machine_utilization,
    jobs.resolve_machine_keys,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_cartesian_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_flagship_reads_only_needed_columns_and_aggregates_before_shuffle(spark):
    plan = _plan(jobs.profit_by_item_type(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<item_id:bigint,quantity:int,unit_price:decimal(15,2)>" in plan
    assert "partial_sum" in plan


def test_machine_filter_reaches_the_scan(spark):
    df = jobs.counter_history(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(machine_id), EqualTo(machine_id,1)]" in text


def test_latest_cost_limits_ties_before_the_shuffle(spark):
    plan = _plan(jobs.latest_item_cost(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def _deletion(spark, schema):
    """No stored rows, and one command that deletes number 1."""
    tables = Tables(**{name: spark.createDataFrame([], columns) for name, columns in BUSINESS_TABLES.items()})
    row = [1, dt.date(2026, 1, 1), "delete", 1] + [None] * (len(schema) - 4)
    return tables, spark.createDataFrame([row], schema)


def test_few_deleted_items_leave_the_history_where_it_is(spark):
    after = apply_item_commands(*_deletion(spark, ITEM_COMMANDS)).tables
    for name in ITEM_HISTORY:
        assert "SortMergeJoin" not in _plan(getattr(after, name)), name


def test_few_deleted_machines_and_returns_leave_the_history_where_it_is(spark):
    after = apply_machine_commands(*_deletion(spark, MACHINE_COMMANDS)).tables
    for name in MACHINE_HISTORY:
        assert "SortMergeJoin" not in _plan(getattr(after, name)), name


def test_a_small_feed_is_decided_in_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for apply, schema in ((apply_item_commands, ITEM_COMMANDS), (apply_machine_commands, MACHINE_COMMANDS)):
            assert apply(*_deletion(spark, schema)).outcomes.rdd.getNumPartitions() < 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_exports_are_read_back_as_text_and_cast_by_spark(spark):
    found = jobs.export_item_sales(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "quantity:string" in plan and "sale_date:string" in plan
    assert dict(found.dtypes)["quantity"] == "int" and dict(found.dtypes)["sale_date"] == "date"
    assert found.where("quantity IS NOT NULL AND sale_date IS NOT NULL AND revenue IS NOT NULL").count() > 0
