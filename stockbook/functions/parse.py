"""Parsing of typed-in command fields, exactly as the clerk's input checks do.

Each rule is a Spark SQL snippet over a column name, so a whole chain of
checks is handed to Spark as one expression and runs inside whole-stage code
generation.  The ``*_sql`` functions return snippets; the others return the
same rule as a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer: optional sign and ASCII digits, white space allowed around.
INT_FORM = r"^\s*[+-]?[0-9]+\s*$"
# Amount: optional sign, digits with an optional point and fraction (or a
# bare fraction), an optional exponent; white space allowed around.
AMOUNT_FORM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Date: four-digit year, one- or two-digit month and day, joined by '-'.
DATE_FORM = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Mantissa of a negative amount with a non-zero digit: below zero before rounding.
NEGATIVE_AMOUNT = r"^\s*-[0-9.]*[1-9]"
# Amounts that are zero whatever their exponent, and ones too small for it to matter.
ZERO_AMOUNT = r"^\s*[+-]?[0.]+([eE].*)?$"
TINY_AMOUNT = r"[eE]-0*[1-9][0-9]{3,}\s*$"
TINY_LENGTH = 900  # a longer mantissa could still make up for the exponent


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def missing_sql(name: str, text: bool = True) -> str:
    """NULL or empty text is missing; white space alone is present."""
    c = _q(name)
    return f"({c} IS NULL OR {c} = '')" if text else f"({c} IS NULL)"


def int_form_sql(name: str) -> str:
    return f"({_q(name)} RLIKE r'{INT_FORM}')"


def int_value_sql(name: str) -> str:
    """The integer, or NULL when it does not fit in INT."""
    return f"try_cast(trim({_q(name)}) AS INT)"


def amount_form_sql(name: str) -> str:
    return f"({_q(name)} RLIKE r'{AMOUNT_FORM}')"


def amount_negative_sql(name: str) -> str:
    """True when the typed amount is below zero before any rounding."""
    return f"({_q(name)} RLIKE r'{NEGATIVE_AMOUNT}')"


def amount_value_sql(name: str) -> str:
    """The amount rounded half away from zero to cents, NULL beyond DECIMAL(15,2).

    The text is cast straight to cents, so it is rounded once.
    """
    c = _q(name)
    zero = f"{c} RLIKE r'{ZERO_AMOUNT}' OR ({c} RLIKE r'{TINY_AMOUNT}' AND length({c}) < {TINY_LENGTH})"
    return f"CASE WHEN {zero} THEN CAST(0 AS DECIMAL(15,2)) ELSE try_cast(trim({c}) AS DECIMAL(15,2)) END"


def date_form_sql(name: str) -> str:
    return f"({_q(name)} RLIKE r'{DATE_FORM}')"


def date_value_sql(name: str) -> str:
    """The calendar date, or NULL when it does not exist (for example 2026-2-30)."""
    return f"try_to_date({_q(name)}, 'yyyy-M-d')"


def missing(name: str) -> Column:
    return F.expr(missing_sql(name))


def int_form(name: str) -> Column:
    return F.expr(int_form_sql(name))


def int_value(name: str) -> Column:
    return F.expr(int_value_sql(name))


def amount_form(name: str) -> Column:
    return F.expr(amount_form_sql(name))


def amount_negative(name: str) -> Column:
    return F.expr(amount_negative_sql(name))


def amount_value(name: str) -> Column:
    return F.expr(amount_value_sql(name))


def date_form(name: str) -> Column:
    return F.expr(date_form_sql(name))


def date_value(name: str) -> Column:
    return F.expr(date_value_sql(name))
