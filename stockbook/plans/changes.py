"""What a command replay changes, and how changes turn into next tables.

History tables only grow: a replay appends rows to them.  Two kinds of
change touch stored history rows: a removed item or machine detaches its
history (the reference becomes NULL), and a return closes open rentals.
Both are recorded as small sets (removed ids, rental closings) and applied
when tables are read, so a stream can publish each micro-batch as its new
history rows plus these sets, instead of rewriting whole history tables.
State tables (items, machines) are dimension-sized and published whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.schema import BUSINESS_TABLES, ITEM_HISTORY, MACHINE_HISTORY, Tables

CLOSING_COLUMNS = ["id", "return_date", "return_counter", "return_customer_name", "return_customer_phone"]


@dataclass(frozen=True)
class LedgerChanges:
    state: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    removed_items: DataFrame | None = None
    removed_machines: DataFrame | None = None
    closings: DataFrame | None = None


def conform(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in BUSINESS_TABLES[table].fields])


def detach(history: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """Set ``key`` to NULL on rows that refer to a removed parent; no row is dropped.

    ``removed`` has one column ``id``; the planner broadcasts it when small.
    """
    gone = removed.select(F.col("id").alias("_gone_id")).distinct().withColumn("_gone", F.lit(True))
    joined = history.join(gone, history[key] == gone["_gone_id"], "left")
    return joined.select(
        *[
            F.when(F.col("_gone").isNull(), F.col(c)).cast(history.schema[c].dataType).alias(c) if c == key else F.col(c)
            for c in history.columns
        ]
    )


def close_rentals(rentals: DataFrame, closings: DataFrame) -> DataFrame:
    """Fill the return fields of open rentals from their closing; other rows pass through."""
    c = closings.select(*[F.col(x).alias(f"_c_{x}") for x in CLOSING_COLUMNS])
    joined = rentals.join(c, rentals["id"] == c["_c_id"], "left")
    close = F.col("return_date").isNull() & F.col("_c_id").isNotNull()
    return joined.select(
        *[
            F.when(close, F.col(f"_c_{x}")).otherwise(F.col(x)).alias(x) if x in CLOSING_COLUMNS[1:] else F.col(x)
            for x in rentals.columns
        ]
    )


def _union(frames: list[DataFrame]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def apply_changes(tables: Tables, changes: list[LedgerChanges]) -> Tables:
    """Tables after a sequence of replays: the last state, all appended rows, all detaches and closings.

    Only tables that change are rebuilt; the others pass through as they are.
    """
    out = tables.as_dict()
    changed: set[str] = set()
    for ch in changes:
        out.update(ch.state)
        changed.update(ch.state)
    for table in list(ITEM_HISTORY) + list(MACHINE_HISTORY):
        extra = _union([ch.appended.get(table) for ch in changes])
        if extra is not None:
            out[table] = out[table].unionByName(extra)
            changed.add(table)
    closings = _union([ch.closings for ch in changes])
    if closings is not None:
        out["rentals"] = close_rentals(out["rentals"], closings)
        changed.add("rentals")
    for history, removed in ((ITEM_HISTORY, "removed_items"), (MACHINE_HISTORY, "removed_machines")):
        gone = _union([getattr(ch, removed) for ch in changes])
        if gone is not None:
            for table, key in history.items():
                out[table] = detach(out[table], gone, key)
                changed.add(table)
    return Tables(**{t: conform(df, t) if t in changed else df for t, df in out.items()})
