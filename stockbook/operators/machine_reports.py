"""Reports over machines: stock lists, service alerts, histories and totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions.money import contract_value, margin, money_sum, money_sum_or_zero, money_text
from stockbook.schema import IN_STOCK, SOLD

MACHINE_COLUMNS = [
    "id",
    "machine_type",
    "machine_name",
    "counter",
    "status",
    "acquired_date",
    "cost",
    "serial_number",
]
RENTAL_COLUMNS = [
    "id",
    "machine_name",
    "customer_name",
    "customer_phone",
    "start_date",
    "end_date",
    "daily_rate",
    "profit",
    "return_date",
    "return_counter",
    "return_customer_name",
    "return_customer_phone",
]
MAINTENANCE_COLUMNS = ["id", "machine_name", "maintenance_date", "description", "cost"]
MACHINE_SALE_COLUMNS = ["id", "machine_name", "sale_date", "price", "profit", "customer_name", "customer_phone"]

SALE_LINE = "sale"
RENTAL_LINE = "rental"


def _newest(date_col: str) -> list:
    return [F.col(date_col).desc_nulls_last(), F.col("id").desc()]


def available_machines(machines: DataFrame) -> DataFrame:
    """In-stock machines, newest acquisitions first (NULL dates last, then id)."""
    return (
        machines.where(F.col("status") == IN_STOCK)
        .select(*MACHINE_COLUMNS)
        .orderBy(*_newest("acquired_date"))
    )


def maintenance_due(machines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Machines whose last service plus interval falls on or before ``as_of``.

    ``as_of`` defaults to today.  Machines never serviced are never due, and
    status does not matter.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return machines.where(
        F.col("last_maintenance_date").isNotNull()
        & F.col("maintenance_interval").isNotNull()
        & (F.date_add(F.col("last_maintenance_date"), F.col("maintenance_interval")) <= day)
    ).select("id", "machine_name", "last_maintenance_date", "maintenance_interval")


def counter_history(counter_readings: DataFrame, machine_id: int) -> DataFrame:
    """All readings of one machine, newest first; the filter reaches the scan."""
    return (
        counter_readings.where(F.col("machine_id") == F.lit(machine_id).cast("bigint"))
        .select("id", "record_date", "counter_value")
        .orderBy(*_newest("record_date"))
    )


def _machine_names(machines: DataFrame) -> DataFrame:
    return machines.select(F.col("id").alias("_machine_key"), "machine_name")


def machine_maintenance(maintenance: DataFrame, machines: DataFrame, machine_id: int) -> DataFrame:
    """Service records of one machine with its name; no order and no limit."""
    m = F.lit(machine_id).cast("bigint")
    records = maintenance.where(F.col("machine_id") == m)
    names = _machine_names(machines.where(F.col("id") == m))
    return records.join(names, records["machine_id"] == names["_machine_key"], "left").select(*MAINTENANCE_COLUMNS)


def rental_history(rentals: DataFrame, machines: DataFrame, n: int | None = None) -> DataFrame:
    """Rentals newest start first with machine name and contract value.

    profit is the daily rate times the signed contracted days; the return
    date does not enter it.
    """
    order = _newest("start_date")
    top = rentals if n is None else rentals.orderBy(*order).limit(n)
    names = _machine_names(machines)
    return (
        top.join(names, top["machine_id"] == names["_machine_key"], "left")
        .withColumn("profit", contract_value(F.col("daily_rate"), F.col("start_date"), F.col("end_date")))
        .select(*RENTAL_COLUMNS)
        .orderBy(*order)
    )


def recent_rentals(rentals: DataFrame, machines: DataFrame, n: int = 10) -> DataFrame:
    return rental_history(rentals, machines, n)


def maintenance_history(maintenance: DataFrame, machines: DataFrame, n: int | None = None) -> DataFrame:
    """Service records newest first with machine name."""
    order = _newest("maintenance_date")
    top = maintenance if n is None else maintenance.orderBy(*order).limit(n)
    names = _machine_names(machines)
    return (
        top.join(names, top["machine_id"] == names["_machine_key"], "left")
        .select(*MAINTENANCE_COLUMNS)
        .orderBy(*order)
    )


def recent_maintenance(maintenance: DataFrame, machines: DataFrame, n: int = 10) -> DataFrame:
    return maintenance_history(maintenance, machines, n)


def machine_sales_history(machine_sales: DataFrame, n: int | None = None) -> DataFrame:
    """Machine sales newest first with their margin (price minus copied cost)."""
    order = _newest("sale_date")
    top = machine_sales if n is None else machine_sales.orderBy(*order).limit(n)
    return (
        top.withColumn("profit", margin(F.col("price"), F.col("cost")))
        .select(*MACHINE_SALE_COLUMNS)
        .orderBy(*order)
    )


def recent_machine_sales(machine_sales: DataFrame, n: int = 10) -> DataFrame:
    return machine_sales_history(machine_sales, n)


def rental_totals(rentals: DataFrame) -> DataFrame:
    """Number of contracts and total contracted value; (0, 0.00) on empty input."""
    return rentals.agg(
        F.count("id").cast("bigint").alias("total_rentals"),
        money_sum_or_zero(contract_value(F.col("daily_rate"), F.col("start_date"), F.col("end_date"))).alias(
            "total_revenue"
        ),
    )


def machine_sales_totals(machine_sales: DataFrame) -> DataFrame:
    """Number of machine sales and their total price; (0, 0.00) on empty input."""
    return machine_sales.agg(
        F.count("id").cast("bigint").alias("total_sales"),
        money_sum_or_zero(F.col("price")).alias("total_revenue"),
    )


def machine_business_summary(machine_sales: DataFrame, rentals: DataFrame) -> DataFrame:
    """Two rows, ``sale`` and ``rental``: deals, revenue and profit.

    A NULL machine cost counts as 0 in the sale profit; rental profit equals
    rental revenue, as service costs are not deducted.  Sums without a term
    stay NULL.
    """
    zero = F.lit(0).cast("decimal(15,2)")
    sales = machine_sales.agg(
        F.count("id").cast("bigint").alias("deals"),
        money_sum(F.col("price")).alias("revenue"),
        money_sum(F.col("price") - F.coalesce(F.col("cost"), zero)).alias("profit"),
    ).select(F.lit(SALE_LINE).alias("line"), "deals", "revenue", "profit")
    value = contract_value(F.col("daily_rate"), F.col("start_date"), F.col("end_date"))
    rent = rentals.agg(
        F.count("id").cast("bigint").alias("deals"),
        money_sum(value).alias("revenue"),
    ).select(F.lit(RENTAL_LINE).alias("line"), "deals", "revenue", F.col("revenue").alias("profit"))
    return sales.unionByName(rent)


def machine_stats_formatted(machine_sales: DataFrame, rentals: DataFrame) -> DataFrame:
    """The two-line machine summary with money as display text in VND."""
    return machine_business_summary(machine_sales, rentals).select(
        "line",
        "deals",
        money_text(F.col("revenue")).alias("revenue"),
        money_text(F.col("profit")).alias("profit"),
    )


def _sold_rows(machines: DataFrame, machine_sales: DataFrame) -> DataFrame:
    """One row per machine and day of sale, labelled sold.

    Repeated pairs go before the join: most sales name no machine any more
    and would otherwise meet under one key.
    """
    m = machines.select(
        F.col("id").alias("_machine_key"), "machine_type", "machine_name", "counter", "cost", "serial_number"
    )
    s = machine_sales.select(F.col("machine_id").alias("id"), F.col("sale_date").alias("acquired_date")).distinct()
    return s.join(m, s["id"] == m["_machine_key"], "left").select(
        "id",
        "machine_type",
        "machine_name",
        "counter",
        F.lit(SOLD).alias("status"),
        "acquired_date",
        "cost",
        "serial_number",
    )


def machines_with_sold(machines: DataFrame, machine_sales: DataFrame) -> DataFrame:
    """In-stock machines plus sold ones labelled ``sold``, newest date first.

    Exact duplicates are removed, so sales of deleted machines (which keep
    only a label and a date) collapse to one row per sale date.
    """
    stock = machines.where(F.col("status") == IN_STOCK).select(*MACHINE_COLUMNS)
    return (
        stock.unionByName(_sold_rows(machines, machine_sales))
        .distinct()
        .orderBy(
            F.col("acquired_date").desc_nulls_last(),
            F.col("id").desc_nulls_last(),
            F.col("status").asc_nulls_last(),
        )
    )


def monthly_page_volume(counter_readings: DataFrame) -> DataFrame:
    """Pages printed per machine and month, from the rises between readings.

    A rise is spread evenly over the days since the machine's previous
    reading, so a reading taken once a quarter bills each of its months.  A
    fall (a reset or a return with a lower counter) adds nothing.  Readings
    without a machine, date or value say nothing.  ``readings`` counts those
    taken in the month.  Rises within a day are summed per machine and day,
    so only one row per day meets in a machine's window.
    """
    r = counter_readings.where("machine_id IS NOT NULL AND record_date IS NOT NULL AND counter_value IS NOT NULL").select(
        "id", "machine_id", "record_date", F.col("counter_value").cast("bigint").alias("value")
    )
    in_day = Window.partitionBy("machine_id", "record_date").orderBy("id")
    rise = F.greatest(F.col("value") - F.lag("value").over(in_day), F.lit(0))
    days = r.withColumn("rise", rise).groupBy("machine_id", "record_date").agg(
        F.coalesce(F.sum("rise"), F.lit(0)).alias("pages"),
        F.min_by("value", "id").alias("first_value"),
        F.max_by("value", "id").alias("last_value"),
        F.count("*").alias("readings"),
    )
    by_day = Window.partitionBy("machine_id").orderBy("record_date")
    days = days.withColumn("since", F.lag("record_date").over(by_day)).withColumn(
        "between", F.greatest(F.col("first_value") - F.lag("last_value").over(by_day), F.lit(0))
    )
    own = days.select("machine_id", F.trunc("record_date", "month").alias("month"), "pages", "readings")
    months = F.expr("explode(sequence(trunc(date_add(since, 1), 'month'), trunc(record_date, 'month'), interval 1 month))")
    spread = days.where("between > 0").select("machine_id", "record_date", "since", "between", months.alias("month"))
    # Whole pages up to a day, so that a rise's months add up to the rise.
    upto = "between * datediff({}, since) div datediff(record_date, since)"
    until, before = upto.format("least(last_day(month), record_date)"), upto.format("greatest(date_sub(month, 1), since)")
    shares = spread.select("machine_id", "month", F.expr(f"{until} - {before}").alias("pages"), F.lit(0).alias("readings"))
    return own.unionByName(shares).groupBy("machine_id", "month").agg(
        F.sum("pages").cast("bigint").alias("pages"), F.sum("readings").cast("bigint").alias("readings")
    )


def machine_utilization(
    machines: DataFrame, rentals: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Share of the days from ``start`` to ``end`` (inclusive) each machine spent rented.

    A rental covers its start date through its return date, or through the
    period's end while it is still open; overlapping rentals of a machine count
    each day once.  Intervals are clipped to the period and cut at month
    boundaries, so the merging of overlaps runs per machine and month and a
    much-rented machine is spread over many tasks; the running maximum of
    earlier ends is an incremental frame.  Columns: machine_id, rented_days,
    period_days, utilization (rented_days / period_days).
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    clipped = rentals.where(F.col("machine_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "machine_id",
        F.greatest(F.col("start_date"), s).alias("a"),
        F.least(F.coalesce(F.col("return_date"), e), e).alias("b"),
    )
    clipped = clipped.where(F.col("a") <= F.col("b"))
    month = F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"), F.expr("INTERVAL 1 MONTH")))
    pieces = clipped.select("machine_id", "a", "b", month.alias("m")).select(
        "machine_id", "m", F.greatest("a", "m").alias("a"), F.least("b", F.last_day("m")).alias("b")
    )
    earlier = Window.partitionBy("machine_id", "m").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("b").over(earlier)
    first_new = F.when(prev_end.isNull(), F.col("a")).otherwise(F.greatest(F.col("a"), F.date_add(prev_end, 1)))
    new_days = F.greatest(F.lit(0), F.datediff(F.col("b"), first_new) + 1)
    covered = pieces.select("machine_id", new_days.alias("d")).groupBy("machine_id").agg(F.sum("d").alias("days"))
    period_days = F.datediff(e, s) + 1
    out = machines.select(F.col("id").alias("machine_id")).join(covered, "machine_id", "left")
    days = F.coalesce(F.col("days"), F.lit(0)).cast("bigint")
    return out.select(
        "machine_id",
        days.alias("rented_days"),
        period_days.alias("period_days"),
        (days / period_days).alias("utilization"),
    )


# Reference SQL (DuckDB dialect, tables as views under their own names).

AVAILABLE_MACHINES_SQL = """
SELECT id, machine_type, machine_name, counter, status, acquired_date, cost, serial_number
FROM machines WHERE status = 'in_stock'
ORDER BY acquired_date DESC NULLS LAST, id DESC
"""

MAINTENANCE_DUE_SQL = """
SELECT id, machine_name, last_maintenance_date, maintenance_interval
FROM machines
WHERE last_maintenance_date IS NOT NULL AND maintenance_interval IS NOT NULL
  AND last_maintenance_date + maintenance_interval <= DATE '2026-01-01'
"""

COUNTER_HISTORY_SQL = """
SELECT id, record_date, counter_value FROM counter_readings WHERE machine_id = 1
ORDER BY record_date DESC NULLS LAST, id DESC
"""

RENTAL_TOTALS_SQL = """
SELECT CAST(COUNT(id) AS BIGINT) AS total_rentals,
       CAST(COALESCE(SUM(daily_rate * date_diff('day', start_date, end_date)), 0) AS DECIMAL(38,2))
         AS total_revenue
FROM rentals
"""

MACHINE_SALES_TOTALS_SQL = """
SELECT CAST(COUNT(id) AS BIGINT) AS total_sales,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,2)) AS total_revenue
FROM machine_sales
"""

MACHINE_UTILIZATION_SQL = """
WITH r AS (
  SELECT machine_id, greatest(start_date, DATE '2025-01-01') AS a,
         least(COALESCE(return_date, DATE '2025-12-31'), DATE '2025-12-31') AS b
  FROM rentals WHERE machine_id IS NOT NULL AND start_date IS NOT NULL
), days AS (
  SELECT DISTINCT machine_id, d FROM r, generate_series(a, b, INTERVAL 1 DAY) AS g(d) WHERE a <= b
), c AS (SELECT machine_id, COUNT(*) AS n FROM days GROUP BY machine_id)
SELECT m.id AS machine_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS rented_days, 365 AS period_days,
       COALESCE(c.n, 0) / 365.0 AS utilization
FROM machines m LEFT JOIN c ON m.id = c.machine_id
"""
