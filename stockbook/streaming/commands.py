"""Apply a command feed continuously, with the same result as one batch replay.

The feed is read with ``readStream`` from a folder of Parquet files; each
micro-batch runs in ``foreachBatch``:

1. A batch whose snapshot is already complete was applied before a failure
   and is skipped, so retries are harmless.
2. Rows at or below the last applied seq are late: a repeat of an applied
   seq is ignored, any other late seq is rejected as ``out_of_order``.
3. The rest is replayed on the state that the last batch left: the items or
   machines, and the few history rows that decide about later commands (each
   item's last costed receipt, open rentals).  Only the first batch reads the
   stored tables.  New ids go on where the last batch stopped, so they equal
   those of a single batch replay.
4. The batch's changes are published as one snapshot named by the batch id,
   manifest last: the state whole, only the new rows of each history table,
   the removed parent ids and rental closings, the outcomes, a meta row (last
   seq, id bases, change sets so far) and optionally the profit report, kept
   current from item-grain sums rather than recomputed over all sales.

Current tables are the stored tables plus the changes of every batch
(``apply_changes``), which are merged now and then (``parts``).  So a batch
costs what its own commands and the state do, however many came before it and
however long the history is.  Progress of the source is kept in the Structured
Streaming checkpoint, the ledger in the snapshots; a restarted query resumes
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockbook.operators import item_ledger as il
from stockbook.operators import machine_ledger as ml
from stockbook.operators import item_reports as ir
from stockbook.operators.validation import distinct_commands
from stockbook.plans.changes import CLOSING_COLUMNS, LedgerChanges, apply_changes, conform
from stockbook.plans.snapshot import SnapshotStore, batch_name, exists
from stockbook.schema import BUSINESS_TABLES, COMMAND_TABLES, Tables, load_tables
from stockbook.streaming.parts import ChangeSets, Part, from_text, to_text

OUT_OF_ORDER = "out_of_order"
OUTCOMES = "outcomes"
REPORT = "report"
SALES_SUMS = "sales_by_item"
LATEST_COSTS = "latest_costs"
DECIDING = "deciding"
APPENDED = "__appended"
CLOSINGS = "closings"
ID_SCHEMA = T.StructType([T.StructField("id", T.LongType())])
CLOSING_SCHEMA = T.StructType([f for f in BUSINESS_TABLES["rentals"].fields if f.name in CLOSING_COLUMNS])
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("entity_id", T.LongType()),
    ]
)


def last_receipts(before: Tables, ch: LedgerChanges) -> DataFrame:
    """The last receipt with a cost of each item that is left; receipts entered without a price take it over."""
    known = before.item_receipts.join(before.stock_items.select(F.col("id").alias("item_id")), "item_id", "left_semi")
    costed = known.unionByName(ch.appended["item_receipts"]).where("item_id IS NOT NULL AND unit_cost IS NOT NULL")
    last = costed.groupBy("item_id").agg(F.max(F.struct("receipt_date", "id", "quantity", "unit_cost")).alias("last"))
    gone = ch.removed_items.select(F.col("id").alias("item_id"))
    return last.select("item_id", "last.*").join(gone, "item_id", "left_anti")


def open_rentals(before: Tables, ch: LedgerChanges) -> DataFrame:
    """The rentals that a later return can close."""
    known = before.rentals.unionByName(ch.appended["rentals"]).where("machine_id IS NOT NULL AND return_date IS NULL")
    closed = ch.closings.where("return_date IS NOT NULL").select("id")
    gone = ch.removed_machines.select(F.col("id").alias("machine_id"))
    return known.join(closed, "id", "left_anti").join(gone, "machine_id", "left_anti")


@dataclass(frozen=True)
class FeedKind:
    feed: str
    state: str
    history: tuple[str, ...]
    removed: str
    apply: Callable
    bases_of: Callable
    bases_type: type
    deciding: str  # the history table that later commands depend on, and its rows that they need
    still_deciding: Callable[[Tables, LedgerChanges], DataFrame]

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.state, *self.history)

    @property
    def change_schemas(self) -> dict[str, T.StructType]:
        found = {t + APPENDED: BUSINESS_TABLES[t] for t in self.history} | {self.removed: ID_SCHEMA, OUTCOMES: OUTCOME_SCHEMA}
        return found | ({CLOSINGS: CLOSING_SCHEMA} if "rentals" in self.history else {})


ITEM_FEED = FeedKind(
    "item_commands",
    "stock_items",
    ("item_sales", "item_receipts"),
    "removed_items",
    il.apply_item_commands,
    il.item_id_bases,
    il.ItemIdBases,
    "item_receipts",
    last_receipts,
)
MACHINE_FEED = FeedKind(
    "machine_commands",
    "machines",
    ("machine_sales", "rentals", "maintenance", "counter_readings"),
    "removed_machines",
    ml.apply_machine_commands,
    ml.machine_id_bases,
    ml.MachineIdBases,
    "rentals",
    open_rentals,
)


class CommandFeedApplier:
    """The ``foreachBatch`` function of a command stream."""

    def __init__(self, spark: SparkSession, kind: FeedKind, table_root: str, work_root: str, report: bool = False):
        self.spark = spark
        self.kind = kind
        self.table_root = table_root
        self.changes = ChangeSets(spark, work_root.rstrip("/"), kind.change_schemas)
        self.store = self.changes.single
        self.report = report

    def current(self, last: str | None) -> Tables:
        """Stored tables plus the changes of every batch up to ``last``."""
        tables = load_tables(self.spark, self.table_root)
        if last is None:
            return tables
        k = self.kind
        parts = from_text(self.store.meta(last)["parts"])
        changes = LedgerChanges(
            state={k.state: self.store.table(last, k.state)},
            appended={t: self.changes.read(parts, t + APPENDED) for t in k.history},
            **{k.removed: self.changes.read(parts, k.removed)},
            closings=self.changes.read(parts, CLOSINGS) if CLOSINGS in k.change_schemas else None,
        )
        return apply_changes(tables, [changes])

    def left_by(self, last: str | None) -> Tables:
        """What the next commands depend on: all stored tables at first, the last batch's state later."""
        if last is None:
            return load_tables(self.spark, self.table_root)
        none = {t: self.spark.createDataFrame([], schema) for t, schema in BUSINESS_TABLES.items()}
        state = {self.kind.state: self.store.table(last, self.kind.state), self.kind.deciding: self.store.table(last, DECIDING)}
        return Tables(**none | state)

    def before(self, batch_id: int) -> str | None:
        """The snapshot of the batch before this one."""
        name = batch_name(batch_id - 1)
        return name if batch_id and self.store.is_complete(name) else self.store.latest()

    def _report_state(self, last: str | None, ch: LedgerChanges) -> dict[str, DataFrame]:
        """The profit report kept current from the batch's changes only.

        The previous snapshot holds item-grain sales sums and each item's
        latest-date receipt costs.  New sales add to the sums, removed items'
        sums move to the NULL item and their costs drop out, and new receipts
        compete for the latest date; the report is then an item-grain join.
        """
        if last is not None and exists(self.spark, self.store.path(last, SALES_SUMS)):
            sums = self.store.table(last, SALES_SUMS)
            latest = self.store.table(last, LATEST_COSTS)
        else:
            tables = self.current(last)
            sums = ir.sales_by_item(tables.item_sales)
            latest = ir.latest_item_cost(tables.item_receipts).select("item_id", "receipt_date", "unit_cost")
        removed = ch.removed_items
        sums = ir.merge_sales_by_item([sums, ir.sales_by_item(ch.appended["item_sales"])], removed)
        new_costs = ch.appended["item_receipts"].where(
            F.col("item_id").isNotNull() & F.col("receipt_date").isNotNull()
        ).select("item_id", "receipt_date", "unit_cost")
        candidates = latest.unionByName(new_costs).join(
            removed.select(F.col("id").alias("item_id")), "item_id", "left_anti"
        )
        newest = Window.partitionBy("item_id").orderBy(F.col("receipt_date").desc())
        latest = candidates.withColumn("_rank", F.rank().over(newest)).where(F.col("_rank") == 1).drop("_rank")
        report = ir.profit_from_item_sums(sums, ch.state["stock_items"], latest.select("item_id", "unit_cost"))
        return {SALES_SUMS: sums, LATEST_COSTS: latest, REPORT: report}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        if self.store.is_complete(name):
            return
        last = self.before(batch_id)
        tables = self.left_by(last)
        commands = distinct_commands(batch)
        if last is None:
            bases, last_seq, parts = self.kind.bases_of(tables), None, []
        else:
            meta = self.store.meta(last)
            bases = self.kind.bases_type(**{f.name: meta[f.name] for f in fields(self.kind.bases_type)})
            last_seq, parts = meta["last_seq"], self.changes.compact(from_text(meta["parts"]))
        if last_seq is None:
            fresh, late = commands, None
        else:
            fresh = commands.where(F.col("seq") > last_seq)
            late = commands.where(F.col("seq") <= last_seq)
        result = self.kind.apply(tables, fresh, bases)
        outcomes = result.outcomes.select(*il.OUTCOME_COLUMNS)
        if late is not None and not late.isEmpty():
            applied = self.changes.read(parts, OUTCOMES).select("seq")
            rejected = late.join(applied, "seq", "left_anti").select(
                "seq",
                "op",
                F.lit(False).alias("accepted"),
                F.lit(OUT_OF_ORDER).alias("reject_reason"),
                F.lit(None).cast("bigint").alias("entity_id"),
            )
            outcomes = outcomes.unionByName(rejected)
        ch = result.changes
        data = {self.kind.state: ch.state[self.kind.state], DECIDING: conform(self.kind.still_deciding(tables, ch), self.kind.deciding)}
        data.update({t + APPENDED: ch.appended[t] for t in self.kind.history})
        data[self.kind.removed] = getattr(ch, self.kind.removed)
        if ch.closings is not None:
            data[CLOSINGS] = ch.closings
        data[OUTCOMES] = outcomes
        if self.report:
            data.update(self._report_state(last, ch))
        top = batch.agg(F.max("seq")).first()[0]
        new_last = max(x for x in (last_seq, top) if x is not None) if (last_seq, top) != (None, None) else None
        meta_row = {f.name: getattr(result.bases, f.name) for f in fields(result.bases)}
        meta_row |= {"last_seq": new_last, "parts": to_text([*parts, Part(0, name, name)])}
        self.store.publish(name, data, meta=meta_row)


def file_as_feed(path: str) -> str:
    """A glob that names one stored file, so a file source can stream it like a folder."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def start_command_stream(
    spark: SparkSession,
    kind: FeedKind,
    feed_path: str,
    table_root: str,
    work_root: str,
    report: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start applying the feed at ``feed_path``; processes what is there, then stops.

    Snapshots go to ``<work_root>/snapshots``, merged change sets to
    ``<work_root>/merged`` and the stream checkpoint to ``<work_root>/checkpoint``; starting again with the same ``work_root``
    resumes.
    """
    reader = spark.readStream.schema(COMMAND_TABLES[kind.feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    applier = CommandFeedApplier(spark, kind, table_root, work_root, report)
    return (
        reader.parquet(feed_path)
        .writeStream.foreachBatch(applier)
        .option("checkpointLocation", f"{work_root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_outcomes(spark: SparkSession, work_root: str) -> DataFrame:
    """All outcome rows of the batches the stream has applied so far."""
    changes = ChangeSets(spark, work_root.rstrip("/"), {OUTCOMES: OUTCOME_SCHEMA})
    last = changes.single.latest()
    if last is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return changes.read(from_text(changes.single.meta(last)["parts"]), OUTCOMES)


def stream_state(spark: SparkSession, kind: FeedKind, table_root: str, work_root: str) -> Tables:
    """The tables after the newest applied batch."""
    applier = CommandFeedApplier(spark, kind, table_root, work_root)
    return applier.current(applier.store.latest())


def stream_report(spark: SparkSession, work_root: str) -> DataFrame:
    """The report refreshed by the newest applied batch."""
    store = SnapshotStore(spark, f"{work_root.rstrip('/')}/snapshots")
    last = store.latest()
    if last is None or not exists(spark, store.path(last, REPORT)):
        raise RuntimeError("no batch has been applied yet")
    return store.table(last, REPORT)
