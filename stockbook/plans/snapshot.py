"""Snapshots: a set of tables published together, or not at all.

A snapshot is a folder with one Parquet data set per table, an optional
``meta`` row, and a ``manifest`` of row counts written last.  Readers only
trust snapshots whose manifest exists, so a job that dies halfway leaves
nothing visible, and a retried job that finds its manifest does nothing.
Snapshot names sort in publication order (for example ``batch=000000000012``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockbook.schema import BUSINESS_TABLES, Tables

# What Spark reports for a path that isn't there, or that a job left before it wrote any data.
ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

MANIFEST = "manifest"
META = "meta"
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def batch_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a data set is there; one that can't be read raises."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() not in ABSENT:
            raise
        return False


class SnapshotStore:
    """Snapshots below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, table: str | None = None) -> str:
        """Tables live at ``<snapshot>/<table>.parquet``, so a snapshot is itself a table root."""
        return f"{self.root}/{name}" if table is None else f"{self.root}/{name}/{table}.parquet"

    def is_complete(self, name: str) -> bool:
        return exists(self.spark, self.path(name, MANIFEST))

    def publish(
        self, name: str, tables: dict[str, DataFrame], meta: dict[str, object] | None = None, mode: str = "overwrite"
    ) -> str:
        """Write every table, then the meta row, then the manifest (the commit mark).

        A complete snapshot is left as it is; what a dead job left is written
        anew.  With ``mode="error"``, any data already there raises instead.
        """
        if mode == "overwrite" and self.is_complete(name):
            return self.path(name)
        counts = []
        for table, df in tables.items():
            df.write.mode(mode).parquet(self.path(name, table))
            counts.append((table, self.spark.read.parquet(self.path(name, table)).count()))
        if meta:
            kinds = [T.StructField(k, T.StringType() if isinstance(v, str) else T.LongType()) for k, v in meta.items()]
            self.spark.createDataFrame([tuple(meta.values())], T.StructType(kinds)).coalesce(1).write.mode(
                mode
            ).parquet(self.path(name, META))
        self.spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1).write.mode(mode).parquet(
            self.path(name, MANIFEST)
        )
        return self.path(name)

    def manifest(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name, MANIFEST))

    def meta(self, name: str) -> dict[str, object]:
        if not exists(self.spark, self.path(name, META)):
            return {}
        return self.spark.read.parquet(self.path(name, META)).first().asDict()

    def table(self, name: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name, table))

    def tables(self, name: str) -> Tables:
        return Tables(**{t: self.table(name, t) for t in BUSINESS_TABLES})

    def complete_names(self) -> list[str]:
        """Names of all complete snapshots, oldest first."""
        try:
            found = self.spark.read.parquet(f"{self.root}/*/{MANIFEST}.parquet").select(F.input_file_name().alias("f"))
        except AnalysisException as error:
            if error.getCondition() not in ABSENT:
                raise
            return []
        names = found.select(F.regexp_extract("f", r"/([^/]+)/" + MANIFEST + r"\.parquet/", 1).alias("n")).distinct()
        return sorted(r.n for r in names.collect() if r.n)

    def read_all(self, names: list[str], table: str, schema: T.StructType) -> DataFrame:
        """One data set of every named snapshot, read together."""
        return self.spark.read.schema(schema).parquet(*[self.path(n, table) for n in names])

    def latest(self) -> str | None:
        """Name of the newest complete snapshot, or None."""
        try:
            found = self.spark.read.parquet(f"{self.root}/*/{MANIFEST}.parquet").select(
                F.input_file_name().alias("f")
            )
        except AnalysisException as error:
            if error.getCondition() not in ABSENT:
                raise
            return None
        names = found.select(F.regexp_extract("f", r"/([^/]+)/" + MANIFEST + r"\.parquet/", 1).alias("n")).distinct()
        row = names.agg(F.max("n").alias("n")).first()
        return row.n if row and row.n else None
