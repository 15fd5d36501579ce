"""Lookups and audits match their reference SQL; folds of text keys behave."""

import pytest

from stockbook import jobs
from stockbook.functions.text import fold_accents_text, fold_spacing_text
from stockbook.operators import audits as au
from stockbook.operators import item_reports as ir
from stockbook.operators import machine_reports as mr
from stockbook.operators import resolve as rs
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.resolve_item_keys, rs.RESOLVE_ITEM_KEYS_SQL),
    (jobs.resolve_machine_keys, rs.RESOLVE_MACHINE_KEYS_SQL),
    (jobs.carry_forward_cost, rs.CARRY_FORWARD_COST_SQL),
    (jobs.stock_reconciliation, au.STOCK_RECONCILIATION_SQL),
    (jobs.rental_status_audit, au.RENTAL_STATUS_AUDIT_SQL),
    (jobs.counter_regressions, au.COUNTER_REGRESSIONS_SQL),
    (jobs.duplicate_item_keys, au.DUPLICATE_ITEM_KEYS_SQL),
    (jobs.check_constraints, au.CHECK_CONSTRAINTS_SQL),
    (jobs.duplicate_sales, au.DUPLICATE_SALES_SQL),
    (jobs.customer_sales_summary, ir.CUSTOMER_SALES_SUMMARY_SQL),
    (jobs.machine_utilization, mr.MACHINE_UTILIZATION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), sql, root)


def test_text_folds():
    assert fold_accents_text("Mực Đỏ") == "muc do"
    assert fold_accents_text("MUC DO") == "muc do"
    # decomposed accents fold the same as composed ones
    assert fold_accents_text("Mực") == "muc"
    assert fold_accents_text("a  b") == "a  b"
    assert fold_spacing_text("  Hộp   Mực\tĐen ") == "hộp mực đen"
    assert fold_spacing_text("Hộp") == fold_spacing_text("Hộp")
    assert fold_spacing_text("Hộp") != fold_spacing_text("Hop")


def test_resolve_ci_finds_every_exact_match(spark):
    root = data_dir("odd")
    exact = {r.seq: r.item_id for r in jobs.resolve_item_keys(spark, root).where("op = 'receive'").collect()}
    ci = {r.seq: (r.item_id, r.found) for r in jobs.resolve_item_keys_ci(spark, root).collect()}
    assert set(exact) == set(ci)
    for seq, item in exact.items():
        if item is not None:
            assert ci[seq][1]
