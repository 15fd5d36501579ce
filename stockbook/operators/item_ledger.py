"""Replay of consumable commands: receive, sell and delete, in seq order.

The result equals applying the commands one at a time in ascending seq.
Plan:

1. Validate (one row per seq); rejected commands go straight to the outcomes.
2. Give every valid command a group: receives by their exact natural key
   (item_type, supplier); sells and deletes by the key of the item they name,
   or by the id itself for items without a full key or unknown ids.  Ids that
   a receive of this batch would create (``item base + seq``) map to that
   receive's key, so later commands naming them meet it in the same group.
3. Only the stored items of touched groups enter the fold, with their stock
   and the last non-NULL receipt cost (for receipts entered without price).
4. ``sorted_fold`` decides every command; only deciding state is folded.
5. Next tables are set-based: untouched rows pass through, touched items are
   replaced, new receipts and sales are appended with ids ``base + seq``, and
   history of removed items is detached (item_id set to NULL).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stockbook.operators.validation import OUT_OF_RANGE, parse_item_commands, split_valid
from stockbook.plans.changes import LedgerChanges, apply_changes, conform
from stockbook.plans.fold import BatchWriter, columns, sorted_fold
from stockbook.plans.numbering import numbered
from stockbook.plans.workspace import stored
from stockbook.schema import MONEY, Tables

NOT_FOUND = "not_found"
COST_REQUIRED = "cost_required"
INSUFFICIENT_STOCK = "insufficient_stock"

ITEM_OPS = ("receive", "sell", "delete")
OUTCOME_COLUMNS = ["seq", "op", "accepted", "reject_reason", "entity_id"]

KEYED, BY_ID, REJECTED = 0, 1, 2
STATE_ROW, COMMAND_ROW = 0, 1
GROUP = ["g_kind", "g_type", "g_supp", "g_id"]

FOLD_OUT = T.StructType(
    [
        T.StructField("row_kind", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("cost", MONEY),
        T.StructField("cmd_date", T.DateType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("alive", T.BooleanType()),
        T.StructField("stock", T.IntegerType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("supplier", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ItemIdBases:
    """Where new ids start.

    ``items`` is the last item id given; each valid receive with a price takes
    the next one, in seq order.  History rows get their base plus the
    command's seq.
    """

    items: int
    sales: int
    receipts: int


@dataclass(frozen=True)
class ItemReplay:
    tables: Tables
    outcomes: DataFrame
    changes: LedgerChanges
    bases: ItemIdBases  # for the next part of the feed


def _max_ids(groups: dict[str, list[tuple[DataFrame, str]]]) -> dict[str, int]:
    """Highest value per named group of (table, column) pairs, 0 when all are empty.

    All maxima are computed in one job: one single-column aggregate per pair,
    unioned, so each scan reads only its id column.
    """
    parts = [
        df.agg(F.max(F.col(col).cast("bigint")).alias("m")).select(F.lit(name).alias("g"), "m")
        for name, pairs in groups.items()
        for df, col in pairs
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r.g: r.m for r in union.groupBy("g").agg(F.max("m").alias("m")).collect()}
    return {name: int(found.get(name) or 0) for name in groups}


MAX_STOCK = 2**31 - 1  # what the stock column holds

# New history ids start at a multiple of this, above all ids in use; a command's seq is smaller.
ID_GAP = 10**12


def id_base(highest: int) -> int:
    """What the history ids of a new feed add to their command's seq, given the highest id in use.

    Feeds may number their commands alike, so each one starts above all ids
    before it.  The parts of one feed share a base if it is passed along.
    """
    return (highest // ID_GAP + 1) * ID_GAP if highest else 0


def item_id_bases(tables: Tables) -> ItemIdBases:
    """Bases of new ids, from the stored tables alone."""
    m = _max_ids(
        {
            "items": [(tables.stock_items, "id")],
            "sales": [(tables.item_sales, "id")],
            "receipts": [(tables.item_receipts, "id")],
        }
    )
    return ItemIdBases(items=m["items"], sales=id_base(m["sales"]), receipts=id_base(m["receipts"]))


def _carry_key(day, rid):
    return (0, dt.date.min, rid) if day is None else (1, day, rid)


def _make_fold(bases: ItemIdBases):
    arrow_schema = to_arrow_schema(FOLD_OUT)
    zero = __import__("decimal").Decimal("0.00")

    def fold(batches):
        out = BatchWriter(FOLD_OUT, arrow_schema)
        group = None
        items: dict[int, list] = {}  # id -> [stock, carry_key, carry_cost, type, supplier]

        def flush_items():
            for iid, st in items.items():
                out.add(row_kind=STATE_ROW, item_id=iid, stock=st[0], alive=True, item_type=st[3], supplier=st[4])

        for batch in batches:
            c = columns(batch)
            for i in range(batch.num_rows):
                key = (c["g_kind"][i], c["g_type"][i], c["g_supp"][i], c["g_id"][i])
                if key != group:
                    flush_items()
                    items = {}
                    group = key
                if c["row_kind"][i] == STATE_ROW:
                    items[c["item_id"][i]] = [
                        c["stock"][i],
                        None if c["c_id"][i] is None else _carry_key(c["c_date"][i], c["c_id"][i]),
                        c["c_cost"][i],
                        c["item_type"][i],
                        c["supplier"][i],
                    ]
                    continue
                seq, op, day, qty = c["seq"][i], c["op"][i], c["cmd_date"][i], c["qty"][i]
                if c["reject_reason"][i] is not None:
                    out.add(row_kind=COMMAND_ROW, seq=seq, op=op, accepted=False, reject_reason=c["reject_reason"][i])
                    continue
                res = dict(
                    row_kind=COMMAND_ROW,
                    seq=seq,
                    op=op,
                    qty=qty,
                    cmd_date=day,
                    customer_name=c["customer_name"][i],
                    customer_phone=c["customer_phone"][i],
                )
                if op == "receive":
                    price = c["price"][i]
                    rkey = (1, day, bases.receipts + seq)
                    target = min(items, default=None)
                    if items and (items[target][0] or 0) + qty > MAX_STOCK:
                        out.add(**res, accepted=False, reject_reason=OUT_OF_RANGE)
                    elif items:
                        st = items[target]
                        st[0] = (st[0] or 0) + qty
                        cost = price if price is not None else (st[2] if st[2] is not None else zero)
                        if st[1] is None or rkey > st[1]:
                            st[1], st[2] = rkey, cost
                        out.add(**res, accepted=True, entity_id=target, cost=cost)
                    elif price is None:
                        out.add(**res, accepted=False, reject_reason=COST_REQUIRED)
                    else:
                        new_id = c["new_id"][i]
                        items[new_id] = [qty, rkey, price, c["item_type"][i], c["supplier"][i]]
                        out.add(**res, accepted=True, entity_id=new_id, cost=price)
                elif op == "sell":
                    target = c["target"][i]
                    st = items.get(target)
                    if st is None:
                        out.add(**res, accepted=False, reject_reason=NOT_FOUND)
                    elif (st[0] or 0) < qty:
                        out.add(**res, accepted=False, reject_reason=INSUFFICIENT_STOCK)
                    else:
                        st[0] = (st[0] or 0) - qty
                        out.add(**res, accepted=True, entity_id=target, cost=c["price"][i])
                else:  # delete: accepted whatever the stock, even for unknown ids
                    target = c["target"][i]
                    if items.pop(target, None):
                        out.add(row_kind=STATE_ROW, item_id=target, alive=False)
                    out.add(**res, accepted=True, entity_id=target)
            if len(out):
                yield out.flush()
        flush_items()
        if len(out):
            yield out.flush()

    return fold


def _as_typed(text: Column) -> Column:
    return text


def _group_of_items(items: DataFrame, same: Callable[[Column], Column]) -> DataFrame:
    keyed = F.col("item_type").isNotNull() & F.col("supplier").isNotNull()
    return items.select(
        F.when(keyed, F.lit(KEYED)).otherwise(F.lit(BY_ID)).alias("g_kind"),
        F.when(keyed, same(F.col("item_type"))).otherwise(F.lit("")).alias("g_type"),
        F.when(keyed, same(F.col("supplier"))).otherwise(F.lit("")).alias("g_supp"),
        F.when(keyed, F.lit(0).cast("bigint")).otherwise(F.col("id")).alias("g_id"),
        F.col("id").alias("item_id"),
        F.col("stock_qty").alias("stock"),
        "item_type",
        "supplier",
    )


def _command_groups(valid: DataFrame, stock_items: DataFrame, new_ids: DataFrame, same: Callable[[Column], Column]) -> DataFrame:
    """Fold input rows for valid commands, each with its group and the new id it may use."""
    valid = valid.join(new_ids, "seq", "left")
    receives = valid.where(F.col("op") == "receive")
    by_key = receives.select(
        F.lit(KEYED).alias("g_kind"),
        same(F.col("item_type")).alias("g_type"),
        same(F.col("supplier")).alias("g_supp"),
        F.lit(0).cast("bigint").alias("g_id"),
        "item_type",
        "supplier",
        "seq",
        "op",
        "new_id",
        F.lit(None).cast("bigint").alias("target"),
        "qty",
        "price",
        "cmd_date",
        "customer_name",
        "customer_phone",
    )
    named = valid.where(F.col("op") != "receive")
    key = [same(F.col("item_type")).alias("_type"), same(F.col("supplier")).alias("_supp")]
    known = stock_items.where(F.col("item_type").isNotNull() & F.col("supplier").isNotNull()).select(F.col("id").alias("_id"), *key)
    created = receives.where("new_id IS NOT NULL").select(F.col("new_id").alias("_id"), *key)
    # New ids are above the stored ones. A single join lets Spark deal a busy item's commands to many tasks.
    keys = known.unionByName(created)
    named = named.join(keys, named["item_id"] == keys["_id"], "left")
    g_type, g_supp = F.col("_type"), F.col("_supp")
    keyed = g_type.isNotNull()
    by_id = named.select(
        F.when(keyed, F.lit(KEYED)).otherwise(F.lit(BY_ID)).alias("g_kind"),
        F.when(keyed, g_type).otherwise(F.lit("")).alias("g_type"),
        F.when(keyed, g_supp).otherwise(F.lit("")).alias("g_supp"),
        F.when(keyed, F.lit(0).cast("bigint")).otherwise(F.col("item_id")).alias("g_id"),
        "seq",
        "op",
        "new_id",
        F.col("item_id").alias("target"),
        "qty",
        "price",
        "cmd_date",
        "customer_name",
        "customer_phone",
    )
    return by_key.unionByName(by_id, allowMissingColumns=True)


def _last_costs(item_receipts: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Per item: the last receipt with a non-NULL cost by (receipt_date NULL first, id)."""
    r = item_receipts.where(F.col("unit_cost").isNotNull()).join(item_ids, "item_id", "left_semi")
    w = Window.partitionBy("item_id").orderBy(F.col("receipt_date").desc_nulls_last(), F.col("id").desc())
    return (
        r.select("id", "item_id", "receipt_date", "unit_cost")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("item_id", F.col("receipt_date").alias("c_date"), F.col("id").alias("c_id"), F.col("unit_cost").alias("c_cost"))
    )


def apply_item_commands(
    tables: Tables,
    commands: DataFrame,
    bases: ItemIdBases | None = None,
    ops: tuple[str, ...] | None = None,
    checkpoint: bool = True,
    same: Callable[[Column], Column] = _as_typed,
) -> ItemReplay:
    """Apply item commands in seq order; returns the next tables and one outcome per seq.

    ``ops`` restricts the replay to some ops; the others are ignored and get
    no outcome.  ``bases`` says where new ids start; pass the result's
    ``bases`` along with the next part of a feed, and its ids equal those of
    the whole feed at once.  A receive names the items whose type and supplier
    are equal to its own after ``same``, the lowest id first; new items keep
    the command's spelling.
    """
    bases = bases or item_id_bases(tables)
    parsed = parse_item_commands(commands)
    if ops is not None:
        parsed = parsed.where(F.col("op").isin(*ops))
    if checkpoint:
        # Many steps read the commands, each only some of their columns.
        parsed = stored(parsed, "item_commands")
    valid, rejected = split_valid(parsed)

    priced = valid.where((F.col("op") == "receive") & F.col("price").isNotNull())
    new_ids, last_item = numbered(priced, "seq", bases.items, "new_id")
    cmd_rows = _command_groups(valid, tables.stock_items, new_ids, same)
    groups = cmd_rows.select(*GROUP).distinct()
    known = _group_of_items(tables.stock_items, same).join(groups, GROUP, "left_semi")
    costs = _last_costs(tables.item_receipts, known.select("item_id"))
    state_rows = known.join(costs, "item_id", "left").withColumn("row_kind", F.lit(STATE_ROW))
    # Rejected commands pass through the fold untouched, each in a group of its own.
    passing = rejected.select(
        F.lit(REJECTED).alias("g_kind"),
        F.lit("").alias("g_type"),
        F.lit("").alias("g_supp"),
        F.col("seq").alias("g_id"),
        "seq",
        "op",
        "reject_reason",
    )
    cmd_rows = cmd_rows.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(
        passing, allowMissingColumns=True
    )
    cmd_rows = cmd_rows.withColumn("row_kind", F.lit(COMMAND_ROW))
    fold_in = state_rows.unionByName(cmd_rows, allowMissingColumns=True).withColumn(
        "_order", F.coalesce(F.col("seq"), F.col("item_id"))
    )
    decided = sorted_fold(fold_in, GROUP, ["row_kind", "_order"], _make_fold(bases), FOLD_OUT)
    if checkpoint:
        decided = stored(decided, "item_decisions")

    outcomes = decided.where(F.col("row_kind") == COMMAND_ROW).select(*OUTCOME_COLUMNS)
    touched = decided.where(F.col("row_kind") == STATE_ROW)
    removed = touched.where(~F.col("alive")).select(F.col("item_id").alias("id"))
    if checkpoint:
        # Few ids of known size: the planner sends them to the history, which then stays where it is.
        removed = stored(removed, "removed_items")
    accepted = decided.where((F.col("row_kind") == COMMAND_ROW) & F.col("accepted"))

    items = tables.stock_items.join(
        touched.select(F.col("item_id").alias("id")), "id", "left_anti"
    ).unionByName(
        touched.where(F.col("alive")).select(
            F.col("item_id").alias("id"), "item_type", "supplier", F.col("stock").alias("stock_qty")
        )
    )
    new_receipts = accepted.where(F.col("op") == "receive").select(
        (F.col("seq") + F.lit(bases.receipts)).alias("id"),
        F.col("entity_id").alias("item_id"),
        F.col("qty").alias("quantity"),
        F.col("cmd_date").alias("receipt_date"),
        F.col("cost").alias("unit_cost"),
    )
    new_sales = accepted.where(F.col("op") == "sell").select(
        (F.col("seq") + F.lit(bases.sales)).alias("id"),
        F.col("entity_id").alias("item_id"),
        F.col("qty").alias("quantity"),
        F.col("cmd_date").alias("sale_date"),
        F.col("cost").alias("unit_price"),
        "customer_name",
        "customer_phone",
    )
    changes = LedgerChanges(
        state={"stock_items": conform(items, "stock_items")},
        appended={"item_sales": conform(new_sales, "item_sales"), "item_receipts": conform(new_receipts, "item_receipts")},
        removed_items=removed,
    )
    return ItemReplay(apply_changes(tables, [changes]), outcomes, changes, replace(bases, items=last_item))
