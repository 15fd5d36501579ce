"""Full backups of the eight business tables, and a wipe guarded by a verified backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockbook.plans.snapshot import MANIFEST_SCHEMA, SnapshotStore, exists
from stockbook.schema import BUSINESS_TABLES, Tables

PLACEHOLDER = "placeholder"
PLACEHOLDER_NOTICE = "no business table had rows at backup time"


class BackupError(RuntimeError):
    """Raised when a backup is incomplete; nothing is cleared then."""


def backup_all(spark: SparkSession, tables: Tables, dest: str) -> DataFrame:
    """Write every non-empty table in full under ``dest``, then the manifest.

    Empty tables are skipped; if all are empty a placeholder data set with
    one notice row is written.  Returns the manifest (table_name, row_count),
    counted on the written copies.  A run that died halfway can be repeated
    into the same folder; a folder that already holds a complete backup (its
    manifest exists) is refused, so no finished backup is overwritten.
    """
    manifest_path = f"{dest.rstrip('/')}/manifest.parquet"
    if exists(spark, manifest_path):
        raise BackupError(f"{dest} already holds a complete backup")
    written = []
    for name, df in tables.as_dict().items():
        if df.isEmpty():
            continue
        path = f"{dest.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count()))
    if not written:
        spark.createDataFrame([(PLACEHOLDER_NOTICE,)], "notice string").coalesce(1).write.mode("overwrite").parquet(
            f"{dest.rstrip('/')}/{PLACEHOLDER}.parquet"
        )
    spark.createDataFrame(written, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


CLEAR_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("backed_up_rows", T.LongType(), False),
        T.StructField("rows_after", T.LongType(), False),
    ]
)


def clear_all(spark: SparkSession, tables: Tables, backup_dest: str, store: SnapshotStore, name: str) -> DataFrame:
    """Back up everything, verify the copies, then publish all eight tables empty.

    The empty snapshot records id bases of 0, so new ids start again at 1.
    If the backup fails or a copy's row count differs from its source, the
    job raises and publishes nothing.
    """
    manifest = {r.table_name: r.row_count for r in backup_all(spark, tables, backup_dest).collect()}
    results = []
    for table, df in tables.as_dict().items():
        source_rows = df.count()
        copied = manifest.get(table, 0)
        if copied != source_rows:
            raise BackupError(f"backup of {table} holds {copied} rows, the table {source_rows}")
        results.append((table, copied, 0))
    empty = {t: spark.createDataFrame([], s) for t, s in BUSINESS_TABLES.items()}
    store.publish(name, empty, meta={"item_base": 0, "machine_base": 0})
    after = {r.table_name: r.row_count for r in store.manifest(name).collect()}
    return spark.createDataFrame([(t, b, after[t]) for t, b, _ in results], CLEAR_SCHEMA)
