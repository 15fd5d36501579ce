"""Replay of machine commands under the machine lifecycle, in seq order.

Lifecycle: register -> in_stock; rent: in_stock -> rented; return: rented ->
in_stock; sell and delete remove the machine (delete refuses a rented one);
counter needs in_stock and a value not below the current counter; maintain
works in any status.  The result equals applying the commands one at a time.

Plan, as for consumables:

1. Validate; rejected commands go straight to the outcomes.
2. Group each valid command: registers by their exact serial number; other
   ops by the serial of the machine they name, or by the id when it has no
   serial or is unknown.  Ids a register of this batch would create
   (``machine base + seq``) map to that register's serial.  So a sold serial
   that is registered again, and every command on the new machine, meet in
   one group.
3. Stored machines of touched groups enter the fold as full rows.
4. ``sorted_fold`` decides every command and tracks each machine's row.
5. Next tables are set-based; open rentals are closed by the first accepted
   return of their machine after they were opened (a forward window over the
   returned machines only), and history of removed machines is detached.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stockbook.operators.item_ledger import _max_ids, id_base
from stockbook.operators.validation import parse_machine_commands, split_valid
from stockbook.plans.changes import LedgerChanges, apply_changes, conform
from stockbook.plans.fold import BatchWriter, columns, sorted_fold
from stockbook.plans.numbering import numbered
from stockbook.plans.workspace import stored
from stockbook.schema import IN_STOCK, MACHINES, MONEY, RENTED, Tables

NOT_FOUND = "not_found"
WRONG_STATUS = "wrong_status"
DUPLICATE_SERIAL = "duplicate_serial"
QUANTITY_NOT_ONE = "quantity_not_one"
COUNTER_DECREASED = "counter_decreased"
DEFAULT_INTERVAL = 90

MACHINE_OPS = ("register", "rent", "return", "sell", "delete", "counter", "maintain")
OUTCOME_COLUMNS = ["seq", "op", "accepted", "reject_reason", "entity_id"]
KEYED, BY_ID, REJECTED = 0, 1, 2
STATE_ROW, COMMAND_ROW = 0, 1
GROUP = ["g_kind", "g_serial", "g_id"]
MACHINE_FIELDS = [f.name for f in MACHINES.fields]

_CMD_FIELDS = [
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("cmd_date", T.DateType()),
    T.StructField("counter_v", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("start_d", T.DateType()),
    T.StructField("end_d", T.DateType()),
    T.StructField("return_d", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_phone", T.StringType()),
    T.StructField("sale_name", T.StringType()),
    T.StructField("sale_cost", MONEY),
]
FOLD_OUT = T.StructType(
    [T.StructField("row_kind", T.IntegerType())]
    + _CMD_FIELDS
    + [T.StructField(f.name, f.dataType) for f in MACHINES.fields]
    + [T.StructField("alive", T.BooleanType())]
)


@dataclass(frozen=True)
class MachineIdBases:
    """Where new ids start: the last machine id given, and for history rows what is added to the command's seq."""

    machines: int
    sales: int
    rentals: int
    maintenance: int
    readings: int


@dataclass(frozen=True)
class MachineReplay:
    tables: Tables
    outcomes: DataFrame
    changes: LedgerChanges
    bases: MachineIdBases  # for the next part of the feed


def machine_id_bases(tables: Tables) -> MachineIdBases:
    """Bases of new ids, from the stored tables alone."""
    m = _max_ids(
        {
            "machines": [(tables.machines, "id")],
            "sales": [(tables.machine_sales, "id")],
            "rentals": [(tables.rentals, "id")],
            "maintenance": [(tables.maintenance, "id")],
            "readings": [(tables.counter_readings, "id")],
        }
    )
    return MachineIdBases(machines=m.pop("machines"), **{name: id_base(highest) for name, highest in m.items()})


def _decide(m: dict[int, dict], c: dict, i: int) -> tuple[str | None, int | None, dict]:
    """Apply one valid command to the group's machines; returns (reason, entity, extra)."""
    op = c["op"][i]
    if op == "register":
        serial = c["serial_number"][i]
        if any(r["serial_number"] == serial for r in m.values()):
            return DUPLICATE_SERIAL, None, {}
        new_id = c["new_id"][i]
        m[new_id] = {
            "id": new_id,
            "machine_type": c["machine_type"][i],
            "machine_name": c["machine_name"][i],
            "counter": c["counter_v"][i],
            "status": IN_STOCK,
            "acquired_date": c["cmd_date"][i],
            "cost": c["price"][i],
            "serial_number": serial,
            "maintenance_interval": DEFAULT_INTERVAL,
            "last_maintenance_date": None,
            "alive": True,
        }
        return None, new_id, {}
    target = c["target"][i]
    r = m.get(target)
    if r is None:
        return NOT_FOUND, None, {}
    status = r["status"]
    if op == "rent":
        if status != IN_STOCK:
            return WRONG_STATUS, None, {}
        r["status"] = RENTED
    elif op == "return":
        if status != RENTED:
            return WRONG_STATUS, None, {}
        r["status"] = IN_STOCK
        r["counter"] = c["counter_v"][i]
    elif op == "sell":
        if status != IN_STOCK:
            return WRONG_STATUS, None, {}
        if c["qty"][i] > 1:
            return QUANTITY_NOT_ONE, None, {}
        r["alive"] = False
        return None, target, {"sale_name": r["machine_name"], "sale_cost": r["cost"]}
    elif op == "delete":
        if status == RENTED:
            return WRONG_STATUS, None, {}
        r["alive"] = False
    elif op == "counter":
        if status != IN_STOCK:
            return WRONG_STATUS, None, {}
        if c["counter_v"][i] < (r["counter"] or 0):
            return COUNTER_DECREASED, None, {}
        r["counter"] = c["counter_v"][i]
    elif op == "maintain":
        r["last_maintenance_date"] = c["cmd_date"][i]
    return None, target, {}


def _make_fold():
    arrow_schema = to_arrow_schema(FOLD_OUT)
    cmd_names = [f.name for f in _CMD_FIELDS if f.name not in ("accepted", "reject_reason", "entity_id", "sale_name", "sale_cost")]

    def fold(batches):
        out = BatchWriter(FOLD_OUT, arrow_schema)
        group = None
        machines: dict[int, dict] = {}

        def flush_machines():
            for r in machines.values():
                out.add(row_kind=STATE_ROW, **r)

        for batch in batches:
            c = columns(batch)
            for i in range(batch.num_rows):
                key = (c["g_kind"][i], c["g_serial"][i], c["g_id"][i])
                if key != group:
                    flush_machines()
                    machines = {}
                    group = key
                if c["row_kind"][i] == STATE_ROW:
                    row = {f: c[f][i] for f in MACHINE_FIELDS}
                    row["alive"] = True
                    machines[row["id"]] = row
                    continue
                if c["reject_reason"][i] is not None:
                    out.add(row_kind=COMMAND_ROW, seq=c["seq"][i], op=c["op"][i], accepted=False, reject_reason=c["reject_reason"][i])
                    continue
                reason, entity, extra = _decide(machines, c, i)
                if reason is None and not machines[entity]["alive"]:
                    out.add(row_kind=STATE_ROW, **machines.pop(entity))
                out.add(
                    row_kind=COMMAND_ROW,
                    accepted=reason is None,
                    reject_reason=reason,
                    entity_id=entity,
                    **{n: c[n][i] for n in cmd_names},
                    **extra,
                )
            if len(out):
                yield out.flush()
        flush_machines()
        if len(out):
            yield out.flush()

    return fold


def _group_of_machines(machines: DataFrame) -> DataFrame:
    keyed = F.col("serial_number").isNotNull()
    return machines.select(
        F.when(keyed, F.lit(KEYED)).otherwise(F.lit(BY_ID)).alias("g_kind"),
        F.coalesce(F.col("serial_number"), F.lit("")).alias("g_serial"),
        F.when(keyed, F.lit(0).cast("bigint")).otherwise(F.col("id")).alias("g_id"),
        *MACHINE_FIELDS,
    )


_PAYLOAD = [
    "seq",
    "new_id",
    "op",
    "cmd_date",
    "counter_v",
    "qty",
    "price",
    "start_d",
    "end_d",
    "return_d",
    "description",
    "customer_name",
    "customer_phone",
    "serial_number",
    "machine_type",
    "machine_name",
]


def _command_groups(valid: DataFrame, machines: DataFrame, new_ids: DataFrame) -> DataFrame:
    valid = valid.join(new_ids, "seq", "left")
    registers = valid.where(F.col("op") == "register")
    by_serial = registers.select(
        F.lit(KEYED).alias("g_kind"),
        F.col("serial_number").alias("g_serial"),
        F.lit(0).cast("bigint").alias("g_id"),
        F.lit(None).cast("bigint").alias("target"),
        *_PAYLOAD,
    )
    named = valid.where(F.col("op") != "register")
    known = machines.where(F.col("serial_number").isNotNull()).select(F.col("id").alias("_id"), F.col("serial_number").alias("_serial"))
    created = registers.select(F.col("new_id").alias("_id"), F.col("serial_number").alias("_serial"))
    # New ids are above the stored ones. A single join lets Spark deal a busy machine's commands to many tasks.
    serials = known.unionByName(created)
    named = named.join(serials, named["machine_id"] == serials["_id"], "left")
    serial = F.col("_serial")
    keyed = serial.isNotNull()
    by_id = named.select(
        F.when(keyed, F.lit(KEYED)).otherwise(F.lit(BY_ID)).alias("g_kind"),
        F.coalesce(serial, F.lit("")).alias("g_serial"),
        F.when(keyed, F.lit(0).cast("bigint")).otherwise(F.col("machine_id")).alias("g_id"),
        F.col("machine_id").alias("target"),
        *_PAYLOAD,
    )
    return by_serial.unionByName(by_id)


def _rental_closings(rentals: DataFrame, returns: DataFrame) -> DataFrame:
    """Return fields for every open rental closed by an accepted return of its machine.

    A rental opened at seq ``_open_seq`` (-1 for stored rows) is closed by
    the first accepted return of its machine with a higher seq.  Only open
    rentals of returned machines are windowed.
    """
    returned = returns.select("machine_id").distinct().withColumn("_returned", F.lit(True))
    candidates = (
        rentals.where(F.col("return_date").isNull())
        .join(returned, "machine_id", "inner")
        .select("id", "machine_id", "_open_seq")
    )
    events = candidates.withColumn("_kind", F.lit(0)).withColumn("_seq", F.col("_open_seq")).unionByName(
        returns.select(
            "machine_id",
            F.col("seq").alias("_seq"),
            F.lit(1).alias("_kind"),
            F.struct(
                F.col("return_d").alias("d"),
                F.col("counter_v").alias("c"),
                F.col("customer_name").alias("n"),
                F.col("customer_phone").alias("p"),
            ).alias("_ret"),
        ),
        allowMissingColumns=True,
    )
    # Newest first with a running frame: the last return seen so far is the first one after the
    # rental.  A running frame is evaluated incrementally, unlike a frame that ends at the last row.
    w = (
        Window.partitionBy("machine_id")
        .orderBy(F.col("_seq").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nxt = events.withColumn("_next", F.last("_ret", ignorenulls=True).over(w))
    return nxt.where((F.col("_kind") == 0) & F.col("_next").isNotNull()).select(
        "id",
        F.col("_next.d").alias("return_date"),
        F.col("_next.c").alias("return_counter"),
        F.col("_next.n").alias("return_customer_name"),
        F.col("_next.p").alias("return_customer_phone"),
    )


def apply_machine_commands(
    tables: Tables,
    commands: DataFrame,
    bases: MachineIdBases | None = None,
    ops: tuple[str, ...] | None = None,
    checkpoint: bool = True,
) -> MachineReplay:
    """Apply machine commands in seq order; returns the next tables and one outcome per seq."""
    bases = bases or machine_id_bases(tables)
    parsed = parse_machine_commands(commands)
    if ops is not None:
        parsed = parsed.where(F.col("op").isin(*ops))
    if checkpoint:
        # Many steps read the commands, each only some of their columns.
        parsed = stored(parsed, "machine_commands")
    valid, rejected = split_valid(parsed)

    new_ids, last_machine = numbered(valid.where(F.col("op") == "register"), "seq", bases.machines, "new_id")
    cmd_rows = _command_groups(valid, tables.machines, new_ids)
    groups = cmd_rows.select(*GROUP).distinct()
    state_rows = (
        _group_of_machines(tables.machines).join(groups, GROUP, "left_semi").withColumn("row_kind", F.lit(STATE_ROW))
    )
    # Rejected commands pass through the fold untouched, each in a group of its own.
    passing = rejected.select(
        F.lit(REJECTED).alias("g_kind"), F.lit("").alias("g_serial"), F.col("seq").alias("g_id"), "seq", "op", "reject_reason"
    )
    cmd_rows = (
        cmd_rows.withColumn("reject_reason", F.lit(None).cast("string"))
        .unionByName(passing, allowMissingColumns=True)
        .withColumn("row_kind", F.lit(COMMAND_ROW))
    )
    fold_in = state_rows.unionByName(cmd_rows, allowMissingColumns=True).withColumn(
        "_order", F.coalesce(F.col("seq"), F.col("id"))
    )
    decided = sorted_fold(fold_in, GROUP, ["row_kind", "_order"], _make_fold(), FOLD_OUT)
    if checkpoint:
        decided = stored(decided, "machine_decisions")

    outcomes = decided.where(F.col("row_kind") == COMMAND_ROW).select(*OUTCOME_COLUMNS)
    touched = decided.where(F.col("row_kind") == STATE_ROW)
    removed = touched.where(~F.col("alive")).select("id")
    if checkpoint:
        # Their size is then known to the planner, which leaves the history where it is if they are few.
        removed = stored(removed, "removed_machines")
    acc = decided.where((F.col("row_kind") == COMMAND_ROW) & F.col("accepted"))

    machines = tables.machines.join(touched.select("id"), "id", "left_anti").unionByName(
        touched.where(F.col("alive")).select(*MACHINE_FIELDS)
    )
    new_sales = acc.where(F.col("op") == "sell").select(
        (F.col("seq") + F.lit(bases.sales)).alias("id"),
        F.col("entity_id").alias("machine_id"),
        F.col("sale_name").alias("machine_name"),
        F.col("cmd_date").alias("sale_date"),
        "price",
        F.col("sale_cost").alias("cost"),
        "customer_name",
        "customer_phone",
    )
    new_rentals = acc.where(F.col("op") == "rent").select(
        (F.col("seq") + F.lit(bases.rentals)).alias("id"),
        F.col("entity_id").alias("machine_id"),
        "customer_name",
        "customer_phone",
        F.col("start_d").alias("start_date"),
        F.col("end_d").alias("end_date"),
        F.col("price").alias("daily_rate"),
        F.lit(None).cast("date").alias("return_date"),
        F.lit(None).cast("int").alias("return_counter"),
        F.lit(None).cast("string").alias("return_customer_name"),
        F.lit(None).cast("string").alias("return_customer_phone"),
        F.col("seq").alias("_open_seq"),
    )
    returns = acc.where(F.col("op") == "return").select(
        F.col("entity_id").alias("machine_id"), "seq", "return_d", "counter_v", "customer_name", "customer_phone"
    )
    new_service = acc.where(F.col("op") == "maintain").select(
        (F.col("seq") + F.lit(bases.maintenance)).alias("id"),
        F.col("entity_id").alias("machine_id"),
        F.col("cmd_date").alias("maintenance_date"),
        "description",
        F.col("price").alias("cost"),
    )
    new_readings = acc.where(F.col("op").isin("register", "return", "counter")).select(
        (F.col("seq") + F.lit(bases.readings)).alias("id"),
        F.col("entity_id").alias("machine_id"),
        F.col("counter_v").alias("counter_value"),
        F.when(F.col("op") == "return", F.col("return_d")).otherwise(F.col("cmd_date")).alias("record_date"),
    )
    closings = _rental_closings(
        tables.rentals.withColumn("_open_seq", F.lit(-1).cast("bigint")).unionByName(new_rentals), returns
    )
    if checkpoint:
        closings = stored(closings, "closings")
    changes = LedgerChanges(
        state={"machines": conform(machines, "machines")},
        appended={
            "machine_sales": conform(new_sales, "machine_sales"),
            "rentals": conform(new_rentals, "rentals"),
            "maintenance": conform(new_service, "maintenance"),
            "counter_readings": conform(new_readings, "counter_readings"),
        },
        removed_machines=removed,
        closings=closings,
    )
    return MachineReplay(apply_changes(tables, [changes]), outcomes, changes, replace(bases, machines=last_machine))
