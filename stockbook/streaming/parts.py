"""Change sets of a stream, merged as they pile up.

Each micro-batch leaves a set of changes.  Once eight sets of one level have
gathered, the next batch writes them together as one set of the level above.
So n batches leave some 8 log n sets to read, and each row is rewritten log n
times at most.  Merged sets are new folders and the old ones stay, so whoever
still reads those isn't disturbed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockbook.plans.snapshot import SnapshotStore

MERGED_AT_ONCE = 8


class Part(NamedTuple):
    """One change set: of a single batch at level 0, merged from eight of the level below otherwise."""

    level: int
    first: str
    last: str

    @property
    def name(self) -> str:
        return f"{self.first}_to_{self.last}" if self.level else self.first


def to_text(parts: list[Part]) -> str:
    return " ".join(f"{p.level}:{p.first}:{p.last}" for p in parts)


def from_text(text: str) -> list[Part]:
    return [Part(int(level), first, last) for level, first, last in (p.split(":") for p in text.split())]


class ChangeSets:
    """The change sets below ``root``, each with one data set per name in ``schemas``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.schemas = schemas
        self.single = SnapshotStore(spark, f"{root}/snapshots")
        self.merged = SnapshotStore(spark, f"{root}/merged")

    def read(self, parts: list[Part], table: str) -> DataFrame:
        """One data set of all ``parts``, read together."""
        paths = [(self.merged if p.level else self.single).path(p.name, table) for p in parts]
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def compact(self, parts: list[Part]) -> list[Part]:
        """``parts``, oldest first, with the newest eight merged while they are of one level.

        A batch that is tried again finds the merged set and uses it.
        """
        while len(parts) >= MERGED_AT_ONCE and parts[-MERGED_AT_ONCE].level == parts[-1].level:
            old = parts[-MERGED_AT_ONCE:]
            new = Part(old[0].level + 1, old[0].first, old[-1].last)
            self.merged.publish(new.name, {table: self.read(old, table) for table in self.schemas})
            parts = [*parts[:-MERGED_AT_ONCE], new]
        return parts
