"""Loading the business tables with their declared schemas, and schema evolution.

Older versions of the ledger lack six columns; ``evolve_schema`` adds them
with their defaults (maintenance interval 90, the others NULL) as a plain
projection, so evolution costs nothing beyond the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.plans.snapshot import SnapshotStore
from stockbook.schema import BUSINESS_TABLES, LATER_COLUMNS, Tables, table_path


def evolve_schema(df: DataFrame, table: str) -> DataFrame:
    """Bring a table of an older version to the declared schema.

    Absent later columns are added with their defaults; present columns are
    cast to their declared types; values are never changed.
    """
    schema = BUSINESS_TABLES[table]
    defaults = LATER_COLUMNS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{table} lacks column {f.name}, which has no default")
    return df.select(*cols)


def read_or_create(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored table evolved to the current schema, or an empty one if it does not exist.

    A table that exists but cannot be read raises.
    """
    try:
        stored = spark.read.parquet(table_path(root, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], BUSINESS_TABLES[table])
    return evolve_schema(stored, table)


def create_missing_tables(spark: SparkSession, root: str) -> list[str]:
    """Create every business table that is absent below ``root`` as an empty table.

    Existing tables are left alone (write mode ``ignore``), so running it
    again changes nothing.  Returns the names of the tables it created.
    """
    created = []
    for table, schema in BUSINESS_TABLES.items():
        try:
            spark.read.parquet(table_path(root, table)).schema
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            spark.createDataFrame([], schema).write.mode("ignore").parquet(table_path(root, table))
            created.append(table)
    return created


def load_current(spark: SparkSession, root: str) -> Tables:
    """All eight tables at the current schema; missing ones are empty."""
    return Tables(**{t: read_or_create(spark, root, t) for t in BUSINESS_TABLES})


def setup_snapshot(spark: SparkSession, source_root: str, store: SnapshotStore, name: str) -> DataFrame:
    """Load, create missing, evolve, and publish all eight tables as one snapshot.

    Returns the manifest (table_name, row_count).  The snapshot folder is
    itself a table root, so running this again on it gives the same tables.
    """
    tables = load_current(spark, source_root)
    store.publish(name, tables.as_dict())
    return store.manifest(name)
