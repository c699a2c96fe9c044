"""Exact decimal money handling.

Money is ``decimal(18,4)`` and tax rates ``decimal(9,6)``; doubles are never
used. Amounts arrive as JSON text or JSON numbers and are read as variants, which
keep both exactly; they are checked before they are cast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
RATE = DecimalType(9, 6)
TOTAL = DecimalType(28, 4)
VAT_RATE = DecimalType(5, 4)

# An optional minus, digits, and an optional point with digits, up to the very end of the text.
NUMBER_TEXT = r"^-?[0-9]+([.][0-9]+)?\z"

# SQL text forms, for expressions built inside higher-order functions.
MONEY_SQL = "DECIMAL(18,4)"
RATE_SQL = "DECIMAL(9,6)"
ZERO_SQL = f"CAST(0 AS {MONEY_SQL})"


def number_ok_sql(x: str) -> str:
    """SQL: the JSON value ``x`` (a variant) is NULL, plain decimal text or a JSON number."""
    text = f"CAST({x} AS STRING)"
    # A JSON number with an exponent is the one number that is not written out as text.
    return f"({text} IS NULL OR {text} RLIKE r'{NUMBER_TEXT}' OR schema_of_variant({x}) = 'DOUBLE')"


def fits_sql(x: str, kind: str) -> str:
    """SQL: the JSON value ``x`` is NULL or within the range of the decimal type ``kind``."""
    return f"(CAST({x} AS STRING) IS NULL OR try_cast({x} AS {kind}) IS NOT NULL)"


def money_sql(x: str) -> str:
    return f"try_cast({x} AS {MONEY_SQL})"


def money_sum_sql(array: str, var: str = "x", value: str | None = None) -> str:
    """SQL: sum of ``value`` (over ``var`` in ``array``), NULLs skipped, 0 when empty or NULL."""
    value = var if value is None else value
    acc = f"sum_{var}"
    step = f"CAST({acc} + coalesce({value}, {ZERO_SQL}) AS {MONEY_SQL})"
    return f"coalesce(aggregate({array}, {ZERO_SQL}, ({acc}, {var}) -> {step}), {ZERO_SQL})"


def money_sum_or_null_sql(array: str, var: str = "x", value: str | None = None) -> str:
    """SQL: like ``money_sum_sql`` but NULL when no element has a value, as SQL ``SUM``."""
    value = var if value is None else value
    return f"CASE WHEN coalesce(exists({array}, {var} -> {value} IS NOT NULL), false) THEN {money_sum_sql(array, var, value)} END"


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def to_money(value: Column) -> Column:
    return value.try_cast(MONEY)


def presentment(money_set: Column) -> Column:
    """The ``presentment_money.amount`` value of a money set."""
    return money_set.getField("presentment_money").getField("amount")


def money_sum(array: Column, value: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum of ``value(element)`` over an array, skipping NULLs; 0 when empty or NULL."""
    total = F.aggregate(
        array,
        zero(),
        lambda acc, x: (acc + F.coalesce(value(x), zero())).cast(MONEY),
    )
    return F.coalesce(total, zero())


def money_sum_or_null(array: Column, value: Callable[[Column], Column] = lambda x: x) -> Column:
    """Like SQL ``SUM``: NULL when no element has a non-NULL value."""
    has_value = F.exists(array, lambda x: value(x).isNotNull())
    return F.when(F.coalesce(has_value, F.lit(False)), money_sum(array, value))
