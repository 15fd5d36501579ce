"""Recording page counters without a fold: one busy machine's commands spread over many tasks.

If only counters are recorded, a machine's counter is the highest value given
so far, since a lower one is refused and changes nothing.  So a running
maximum decides every command.  It is taken in two steps: over the highest
values of whole stretches of the feed, then within each stretch, so no task
holds more than one stretch of a machine's commands.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.operators.item_ledger import _max_ids, id_base
from stockbook.operators.machine_ledger import COUNTER_DECREASED, NOT_FOUND, OUTCOME_COLUMNS, WRONG_STATUS
from stockbook.operators.validation import parse_machine_commands, split_valid
from stockbook.plans.changes import conform
from stockbook.plans.workspace import stored
from stockbook.schema import IN_STOCK, Tables

STRETCH = 100_000  # seq numbers, and so at most as many commands


def decided_counters(machines: DataFrame, commands: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One outcome per counter command, with its value and date; valid commands carry their machine."""
    valid, rejected = split_valid(parse_machine_commands(commands.where("op = 'counter'")))
    given = valid.select("seq", "op", "machine_id", "counter_v", "cmd_date", F.floor(F.col("seq") / stretch).alias("stretch"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    tops = given.groupBy("machine_id", "stretch").agg(F.max("counter_v").alias("top"))
    carried = tops.select("machine_id", "stretch", F.max("top").over(before("machine_id").orderBy("stretch")).alias("carried"))
    running = given.withColumn("running", F.max("counter_v").over(before("machine_id", "stretch").orderBy("seq")))
    stored = machines.select(F.col("id").alias("machine_id"), "status", F.coalesce("counter", F.lit(0)).alias("stored"), F.lit(True).alias("known"))
    least = F.greatest("stored", "carried", "running")  # those that are NULL don't count
    reason = (
        F.when(F.col("known").isNull(), NOT_FOUND)
        .when(~F.col("status").eqNullSafe(IN_STOCK), WRONG_STATUS)
        .when(F.col("counter_v") < least, COUNTER_DECREASED)
    )
    found = running.join(carried, ["machine_id", "stretch"], "left").join(stored, "machine_id", "left")
    found = found.select("seq", "op", reason.alias("reject_reason"), "machine_id", "counter_v", "cmd_date")
    every = found.unionByName(rejected.select("seq", "op", "reject_reason"), allowMissingColumns=True)
    accepted = F.col("reject_reason").isNull()
    return every.withColumn("accepted", accepted).withColumn("entity_id", F.when(accepted, F.col("machine_id")))


def record_counters(tables: Tables, commands: DataFrame, stretch: int = STRETCH) -> tuple[Tables, DataFrame]:
    """The next tables, and one outcome per counter command; other commands are ignored.

    Equal to applying the commands one at a time in ascending seq.
    """
    decided = stored(decided_counters(tables.machines, commands, stretch), "decided_counters")
    accepted = decided.where("accepted")
    highest = accepted.groupBy(F.col("entity_id").alias("id")).agg(F.max("counter_v").alias("highest"))
    machines = tables.machines.join(highest, "id", "left").withColumn("counter", F.coalesce("highest", "counter"))
    base = id_base(_max_ids({"readings": [(tables.counter_readings, "id")]})["readings"])
    readings = accepted.select(
        (F.col("seq") + base).alias("id"),
        F.col("entity_id").alias("machine_id"),
        F.col("counter_v").alias("counter_value"),
        F.col("cmd_date").alias("record_date"),
    )
    following = replace(
        tables,
        machines=conform(machines, "machines"),
        counter_readings=tables.counter_readings.unionByName(conform(readings, "counter_readings")),
    )
    return following, decided.select(*OUTCOME_COLUMNS)
