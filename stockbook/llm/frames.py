"""Helpers shared by the corpus operators: column names and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
