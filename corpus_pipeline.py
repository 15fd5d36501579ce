"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays,
sources are mixed to their target weights, and what is left is packed.  Each
stage's documents are written as Parquet before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockbook.llm.frames import read_table
from stockbook.llm.mixing import mix_sources
from stockbook.llm.near_duplicates import without_near_duplicates
from stockbook.llm.packing import pack_documents
from stockbook.llm.toxicity import without_toxic
from stockbook.plans.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
