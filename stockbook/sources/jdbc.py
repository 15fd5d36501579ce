"""Parallel load of the business tables from the operational relational database.

Each table is read over JDBC in ``num_partitions`` id ranges (the bounds come
from one MIN/MAX query per table), so executors pull disjoint slices in
parallel.  Column names of the operational schema are mapped to this
library's names, the machine status labels to their codes, and every table
is evolved to the current schema, so older databases load too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.schema import BUSINESS_TABLES, Tables
from stockbook.sources.tables import evolve_schema

# Operational table names and their tables here.
SOURCE_TABLES = {
    "vat_tu": "stock_items",
    "sales_history": "item_sales",
    "import_history": "item_receipts",
    "photocopy_machines": "machines",
    "photocopy_sales_history": "machine_sales",
    "rental_history": "rentals",
    "maintenance_history": "maintenance",
    "counter_history": "counter_readings",
}

# Operational column names that differ from ours, per table (others keep their names).
SOURCE_COLUMNS = {
    "stock_items": {"loai": "item_type", "nha_cung_cap": "supplier", "so_luong_ton": "stock_qty"},
    "item_sales": {"quantity_sold": "quantity", "selling_price": "unit_price"},
    "item_receipts": {"quantity_imported": "quantity", "import_date": "receipt_date", "import_price": "unit_cost"},
    "machines": {
        "loai_may": "machine_type",
        "ten_may": "machine_name",
        "so_counter": "counter",
        "trang_thai": "status",
        "ngay_nhap": "acquired_date",
        "gia_nhap": "cost",
    },
    "machine_sales": {"selling_price": "price", "gia_nhap": "cost"},
    "rentals": {"rental_price": "daily_rate"},
    "maintenance": {},
    "counter_readings": {},
}

# Machine status labels stored by the operational database, and our codes.
STATUS_CODES = {"Trong Kho": "in_stock", "Đang Cho Thuê": "rented", "Đã Bán": "sold"}


def map_source_table(raw: DataFrame, table: str) -> DataFrame:
    """Rename operational columns, map status labels and evolve to the current schema."""
    renames = SOURCE_COLUMNS[table]
    df = raw.select([F.col(c).alias(renames.get(c, c)) for c in raw.columns])
    if table == "machines":
        mapping = F.create_map(*[F.lit(x) for kv in STATUS_CODES.items() for x in kv])
        df = df.withColumn("status", F.coalesce(mapping[F.col("status")], F.col("status")))
    return evolve_schema(df, table)


def _read_partitioned(spark: SparkSession, url: str, source: str, props: dict, num_partitions: int) -> DataFrame:
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {source}) b", properties=props).first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(
        url,
        source,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def ingest_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None, num_partitions: int = 64
) -> Tables:
    """Load all eight business tables from the operational database at ``url``."""
    props = dict(properties or {})
    frames = {}
    for source, table in SOURCE_TABLES.items():
        raw = _read_partitioned(spark, url, source, props, num_partitions)
        frames[table] = map_source_table(raw, table)
    missing = set(BUSINESS_TABLES) - set(frames)
    if missing:
        raise ValueError(f"no source for {sorted(missing)}")
    return Tables(**frames)
