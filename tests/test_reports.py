"""Reports match their reference SQL on the generated tables and on the odd tables."""

import pytest

from stockbook import jobs
from stockbook.operators import item_reports as ir
from stockbook.operators import machine_reports as mr
from stockbook.operators import paging as pg
from tests.conftest import data_dir
from tests.oracle import assert_same

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.latest_item_cost, ir.LATEST_ITEM_COST_SQL, False),
    (jobs.item_sales_totals, ir.ITEM_SALES_TOTALS_SQL, False),
    (jobs.available_machines, mr.AVAILABLE_MACHINES_SQL, True),
    (jobs.maintenance_due, mr.MAINTENANCE_DUE_SQL, False),
    (jobs.counter_history, mr.COUNTER_HISTORY_SQL, True),
    (jobs.rental_totals, mr.RENTAL_TOTALS_SQL, False),
    (jobs.machine_sales_totals, mr.MACHINE_SALES_TOTALS_SQL, False),
    (jobs.item_catalog_page, pg.ITEM_CATALOG_PAGE_SQL, True),
    (jobs.available_machines_page, pg.AVAILABLE_MACHINES_PAGE_SQL, True),
    (jobs.item_catalog_after, pg.ITEM_CATALOG_AFTER_SQL, True),
    (jobs.available_machines_after, pg.AVAILABLE_MACHINES_AFTER_SQL, True),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf, job, sql, ordered):
    root = data_dir(sf)
    assert_same(job(spark, root), sql, root, ordered)
