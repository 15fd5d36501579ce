"""Declared schemas of the business tables and the two clerk command feeds.

Money is DECIMAL(15,2) (never floating point), dates are day-grain DATE and ids
are 64-bit.  ``Tables`` bundles the eight business tables so that operators can
take and return a consistent state of the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

# Status values stored in machines.status.
IN_STOCK = "in_stock"
RENTED = "rented"
SOLD = "sold"


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable=(n != "id")) for n, t in cols])


STOCK_ITEMS = _schema(
    ("id", T.LongType()),
    ("item_type", T.StringType()),
    ("supplier", T.StringType()),
    ("stock_qty", T.IntegerType()),
)
ITEM_SALES = _schema(
    ("id", T.LongType()),
    ("item_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("unit_price", MONEY),
    ("customer_name", T.StringType()),
    ("customer_phone", T.StringType()),
)
ITEM_RECEIPTS = _schema(
    ("id", T.LongType()),
    ("item_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("receipt_date", T.DateType()),
    ("unit_cost", MONEY),
)
MACHINES = _schema(
    ("id", T.LongType()),
    ("machine_type", T.StringType()),
    ("machine_name", T.StringType()),
    ("counter", T.IntegerType()),
    ("status", T.StringType()),
    ("acquired_date", T.DateType()),
    ("cost", MONEY),
    ("serial_number", T.StringType()),
    ("maintenance_interval", T.IntegerType()),
    ("last_maintenance_date", T.DateType()),
)
MACHINE_SALES = _schema(
    ("id", T.LongType()),
    ("machine_id", T.LongType()),
    ("machine_name", T.StringType()),
    ("sale_date", T.DateType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("customer_name", T.StringType()),
    ("customer_phone", T.StringType()),
)
RENTALS = _schema(
    ("id", T.LongType()),
    ("machine_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("customer_phone", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("daily_rate", MONEY),
    ("return_date", T.DateType()),
    ("return_counter", T.IntegerType()),
    ("return_customer_name", T.StringType()),
    ("return_customer_phone", T.StringType()),
)
MAINTENANCE = _schema(
    ("id", T.LongType()),
    ("machine_id", T.LongType()),
    ("maintenance_date", T.DateType()),
    ("description", T.StringType()),
    ("cost", MONEY),
)
COUNTER_READINGS = _schema(
    ("id", T.LongType()),
    ("machine_id", T.LongType()),
    ("counter_value", T.IntegerType()),
    ("record_date", T.DateType()),
)

# Clerk commands arrive as typed-in text: numbers and dates are strings here
# and are parsed by the validation step.
ITEM_COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("cmd_date", T.DateType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
    ]
)
MACHINE_COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("cmd_date", T.DateType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("machine_id", T.LongType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("machine_name", T.StringType()),
        T.StructField("counter", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("return_date", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
    ]
)

BUSINESS_TABLES: dict[str, T.StructType] = {
    "stock_items": STOCK_ITEMS,
    "item_sales": ITEM_SALES,
    "item_receipts": ITEM_RECEIPTS,
    "machines": MACHINES,
    "machine_sales": MACHINE_SALES,
    "rentals": RENTALS,
    "maintenance": MAINTENANCE,
    "counter_readings": COUNTER_READINGS,
}
COMMAND_TABLES: dict[str, T.StructType] = {
    "item_commands": ITEM_COMMANDS,
    "machine_commands": MACHINE_COMMANDS,
}

# Columns added by later versions of the schema, with their defaults.
LATER_COLUMNS: dict[str, dict[str, object]] = {
    "machines": {"serial_number": None, "maintenance_interval": 90, "last_maintenance_date": None},
    "machine_sales": {"cost": None},
    "rentals": {"return_customer_name": None, "return_customer_phone": None},
}

# Character limits of text columns; description has none.
TEXT_LIMITS: dict[str, int] = {
    "customer_phone": 20,
    "return_customer_phone": 20,
    "status": 50,
    "serial_number": 50,
    "item_type": 255,
    "supplier": 255,
    "customer_name": 255,
    "return_customer_name": 255,
    "machine_type": 255,
    "machine_name": 255,
}

# History tables and the parent table their key column refers to.
ITEM_HISTORY = {"item_sales": "item_id", "item_receipts": "item_id"}
MACHINE_HISTORY = {
    "machine_sales": "machine_id",
    "rentals": "machine_id",
    "maintenance": "machine_id",
    "counter_readings": "machine_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (column names and types)."""
    schema = BUSINESS_TABLES.get(name) or COMMAND_TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Tables:
    """The eight business tables: one consistent state of the ledger."""

    stock_items: DataFrame
    item_sales: DataFrame
    item_receipts: DataFrame
    machines: DataFrame
    machine_sales: DataFrame
    rentals: DataFrame
    maintenance: DataFrame
    counter_readings: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Load the eight business tables stored as ``<root>/<name>.parquet``."""
    return Tables(**{n: read_table(spark, root, n) for n in BUSINESS_TABLES})
