"""Input checks of clerk commands: required fields, then format, then range.

Every command gets ``reject_reason`` NULL (valid) or the first failure:
``missing_field``, ``bad_format`` or ``out_of_range``.  The rules for each op
are data (``ITEM_RULES``, ``MACHINE_RULES``) turned into one ordered ``CASE``
expression handed to Spark as SQL text, so the whole check is a single
projection in generated code and costs one call to build.  Parsed
values are kept only for valid commands and for the fields their op uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.functions import parse as P

MISSING_FIELD = "missing_field"
BAD_FORMAT = "bad_format"
OUT_OF_RANGE = "out_of_range"


@dataclass(frozen=True)
class OpRule:
    """What one op needs: required fields, typed fields and their lower bounds."""

    required: tuple[str, ...]
    ints: dict[str, int | None] = field(default_factory=dict)  # field -> minimum allowed (None: no bound)
    amounts: tuple[str, ...] = ()  # amounts must be >= 0 before rounding
    optional_amounts: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()


ITEM_RULES: dict[str, OpRule] = {
    "receive": OpRule(("item_type", "supplier", "quantity"), ints={"quantity": 1}, optional_amounts=("amount",)),
    "sell": OpRule(
        ("item_id", "quantity", "amount", "customer_name", "customer_phone"),
        ints={"quantity": 1},
        amounts=("amount",),
    ),
    "delete": OpRule(("item_id",)),
}

MACHINE_RULES: dict[str, OpRule] = {
    "register": OpRule(
        ("machine_type", "machine_name", "counter", "amount", "serial_number"),
        ints={"counter": 0},
        amounts=("amount",),
    ),
    "sell": OpRule(
        ("machine_id", "quantity", "amount", "customer_name", "customer_phone"),
        ints={"quantity": 1},
        amounts=("amount",),
    ),
    "rent": OpRule(
        ("machine_id", "customer_name", "customer_phone", "start_date", "end_date", "amount"),
        amounts=("amount",),
        dates=("start_date", "end_date"),
    ),
    "return": OpRule(
        ("machine_id", "return_date", "counter", "customer_name", "customer_phone"),
        ints={"counter": 0},
        dates=("return_date",),
    ),
    "maintain": OpRule(("machine_id", "description", "amount"), amounts=("amount",)),
    "counter": OpRule(("machine_id", "counter"), ints={"counter": None}),
    "delete": OpRule(("machine_id",)),
}


def _any(conds: list[str]) -> str:
    return "(" + " OR ".join(conds) + ")" if conds else "false"


def _failure(rule: OpRule, string_fields: set[str]) -> str:
    """SQL for the first failing check of one op, or NULL when all pass."""
    missing = _any([P.missing_sql(f, text=f in string_fields) for f in rule.required])
    present = {f: f"NOT {P.missing_sql(f)}" for f in rule.optional_amounts}
    bad = _any(
        [f"NOT {P.int_form_sql(f)}" for f in rule.ints]
        + [f"NOT {P.amount_form_sql(f)}" for f in rule.amounts]
        + [f"({present[f]} AND NOT {P.amount_form_sql(f)})" for f in rule.optional_amounts]
        + [f"(NOT {P.date_form_sql(f)} OR {P.date_value_sql(f)} IS NULL)" for f in rule.dates]
    )
    ranges = []
    for f, low in rule.ints.items():
        v = P.int_value_sql(f)
        ranges.append(f"({v} IS NULL)" if low is None else f"({v} IS NULL OR {v} < {low})")
    for f in rule.amounts:
        ranges.append(f"({P.amount_negative_sql(f)} OR {P.amount_value_sql(f)} IS NULL)")
    for f in rule.optional_amounts:
        ranges.append(f"({present[f]} AND ({P.amount_negative_sql(f)} OR {P.amount_value_sql(f)} IS NULL))")
    return (
        f"CASE WHEN {missing} THEN '{MISSING_FIELD}' WHEN {bad} THEN '{BAD_FORMAT}' "
        f"WHEN {_any(ranges)} THEN '{OUT_OF_RANGE}' ELSE CAST(NULL AS STRING) END"
    )


def _reason(rules: dict[str, OpRule], string_fields: set[str]) -> Column:
    """One expression: the op's first failing check; unknown ops are bad_format."""
    branches = " ".join(f"WHEN op = '{op}' THEN {_failure(rule, string_fields)}" for op, rule in rules.items())
    return F.expr(f"CASE {branches} ELSE '{BAD_FORMAT}' END")


def _parsed(rules: dict[str, OpRule], name: str, kind: str) -> Column:
    """Parsed value of ``name`` for valid commands whose op uses it, else NULL."""
    users = [
        op
        for op, r in rules.items()
        if (kind == "int" and name in r.ints)
        or (kind == "amount" and (name in r.amounts or name in r.optional_amounts))
        or (kind == "date" and name in r.dates)
    ]
    value = {"int": P.int_value_sql, "amount": P.amount_value_sql, "date": P.date_value_sql}[kind](name)
    if kind == "amount":
        value = f"CASE WHEN NOT {P.missing_sql(name)} THEN {value} END"
    ops = ", ".join(f"'{op}'" for op in users)
    return F.expr(f"CASE WHEN reject_reason IS NULL AND op IN ({ops}) THEN {value} END")


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per seq: a feed may deliver the same command twice.

    Rows that share a seq are identical copies, so a plain ``distinct`` is
    exact, and it plans as a hash aggregate with map-side combine.
    """
    return commands.distinct()


def parse_item_commands(commands: DataFrame) -> DataFrame:
    """Distinct item commands with ``reject_reason`` and typed ``qty`` and ``price``.

    All original columns are kept (as text) for the later steps.
    """
    strings = {"item_type", "supplier", "quantity", "amount", "customer_name", "customer_phone"}
    checked = distinct_commands(commands).withColumn("reject_reason", _reason(ITEM_RULES, strings))
    return checked.select(
        "*", _parsed(ITEM_RULES, "quantity", "int").alias("qty"), _parsed(ITEM_RULES, "amount", "amount").alias("price")
    )


def parse_machine_commands(commands: DataFrame) -> DataFrame:
    """Distinct machine commands with ``reject_reason`` and typed values.

    Typed columns: ``counter_v``, ``qty``, ``price`` (cost, price, rate or
    service cost by op), ``start_d``, ``end_d``, ``return_d``.
    """
    strings = {
        "serial_number",
        "machine_type",
        "machine_name",
        "counter",
        "quantity",
        "amount",
        "start_date",
        "end_date",
        "return_date",
        "description",
        "customer_name",
        "customer_phone",
    }
    checked = distinct_commands(commands).withColumn("reject_reason", _reason(MACHINE_RULES, strings))
    return checked.select(
        "*",
        _parsed(MACHINE_RULES, "counter", "int").alias("counter_v"),
        _parsed(MACHINE_RULES, "quantity", "int").alias("qty"),
        _parsed(MACHINE_RULES, "amount", "amount").alias("price"),
        _parsed(MACHINE_RULES, "start_date", "date").alias("start_d"),
        _parsed(MACHINE_RULES, "end_date", "date").alias("end_d"),
        _parsed(MACHINE_RULES, "return_date", "date").alias("return_d"),
    )


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid commands and rejected commands (with their reason), apart."""
    return parsed.where(F.col("reject_reason").isNull()), parsed.where(F.col("reject_reason").isNotNull())


def validate_item_commands(commands: DataFrame) -> DataFrame:
    """One row per distinct seq: op, first failure (NULL if valid), parsed quantity and amount."""
    return parse_item_commands(commands).select(
        "seq", "op", "reject_reason", F.col("qty").alias("quantity"), F.col("price").alias("amount")
    )


def validate_machine_commands(commands: DataFrame) -> DataFrame:
    """One row per distinct seq: op, first failure and the parsed fields of valid commands."""
    return parse_machine_commands(commands).select(
        "seq",
        "op",
        "reject_reason",
        F.col("counter_v").alias("counter"),
        F.col("qty").alias("quantity"),
        F.col("price").alias("amount"),
        F.col("start_d").alias("start_date"),
        F.col("end_d").alias("end_date"),
        F.col("return_d").alias("return_date"),
    )
