"""Consecutive numbers for rows in a given order, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.plans.workspace import stored

# monotonically_increasing_id keeps the partition above this bit.
PARTITION_BIT = 33


def numbered(rows: DataFrame, order: str, after: int, name: str) -> tuple[DataFrame, int]:
    """Each value of ``order`` (unique, never NULL) with its number, counting up from ``after`` + 1.

    Also returns the last number given.  Rows are sorted in ranges and
    stored with their places, so the ranges stay as they are; only the ranges'
    sizes, one row per partition, meet on the driver.
    """
    ranges = rows.select(order).repartitionByRange(order).sortWithinPartitions(order)
    placed = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    placed = placed.select(order, F.shiftright("_place", PARTITION_BIT).alias("_range"), "_place")
    starts, last = [], after
    for found in placed.groupBy("_range").agg(F.count("*").alias("size")).orderBy("_range").collect():
        starts.append((found["_range"], last + 1 - (found["_range"] << PARTITION_BIT)))
        last += found["size"]
    shifts = rows.sparkSession.createDataFrame(starts, "_range bigint, _shift bigint")
    # One row per partition, so it can always be broadcast.
    return placed.join(F.broadcast(shifts), "_range").select(order, (F.col("_place") + F.col("_shift")).alias(name)), last
