"""The monthly sales ledger.

One row per order of a month, net of the refunds made in that month, plus one
negative reversal row per refund made in the month on an order of another
month. Every ledger row depends on one order document only, so the ledger of
any set of months is built in a single pass over the current orders: each
order yields an array of its ledger rows (its order row if its month is
wanted, and a reversal row for each wanted refund of another month), which is
then unpacked with ``inline``. No join and no shuffle follows the
current-orders aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from monthclose.functions.clock import ddmmyyyy, ddmmyyyy_sql, yyyymm, yyyymm_sql
from monthclose.functions.money import MONEY, RATE, ZERO_SQL, zero
from monthclose.functions.text import TAG_KEYWORDS, TAX_EXCLUSIVE_COUNTRIES
from monthclose.operators.orders import (
    first_tax_rate,
    gross_original,
    net_original,
    order_date,
    order_month,
    order_note,
    payment_currency,
    shipping_amount,
    state_code,
    tag_flags,
)
from monthclose.operators.refunds import month_literal, refund_details, same_month_summary

_S, _M, _I = StringType(), DecimalType(18, 4), IntegerType()

LEDGER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_name", _S),
        StructField("order_month_yyyymm", _S),
        StructField("order_date", _S),
        StructField("shipping_country_code", _S),
        StructField("shipping_state_code", _S),
        StructField("payment_currency", _S),
        StructField("tax_rate", DecimalType(9, 6)),
        StructField("subtotal_presentment_original", _M),
        StructField("shipping_presentment_original", _M),
        StructField("tax_presentment_original", _M),
        StructField("gross_presentment_original", _M),
        StructField("net_presentment_original", _M),
        StructField("shown_gross_presentment", _M),
        StructField("shown_tax_presentment", _M),
        StructField("shown_net_presentment", _M),
        StructField("is_rever_tag", _I),
        StructField("is_hannun_tag", _I),
        StructField("is_mirakl_tag", _I),
        StructField("is_choose_tag", _I),
        StructField("tags", _S),
        StructField("payment_gateway_names", ArrayType(_S)),
        StructField("order_note", _S),
        StructField("same_month_refund_date", _S),
        StructField("same_month_refund_yyyymm", _S),
        StructField("same_month_refund_amount_presentment", _M),
    ]
)
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)


def shown_amounts(gross: Column, tax: Column, refund_amount: Column, refund_tax: Column) -> tuple[Column, Column, Column]:
    """Shown gross, tax and net after same-month refunds, each floored at 0.

    A NULL original makes its difference NULL and ``greatest`` then gives 0.
    Gross need not equal net plus tax.
    """
    shown_gross = F.greatest((gross - refund_amount).cast(MONEY), zero())
    shown_tax = F.greatest((tax - refund_tax).cast(MONEY), zero())
    shown_net = F.greatest((gross - refund_amount - shown_tax).cast(MONEY), zero())
    return shown_gross, shown_tax, shown_net


def suppress_zero_gross(shown_gross: Column, value: Column, zero_value: Column) -> Column:
    """``zero_value`` where shown gross is 0, else ``value``."""
    return F.when(shown_gross == 0, zero_value).otherwise(value)


def refund_fields(summary: Column) -> tuple[Column, Column, Column]:
    """Last same-month refund date, month and negated amount, if an identified transaction exists."""
    has_ops = summary["refund_ops_count"] > 0
    last = summary["last_refund_at"]
    return (
        F.when(has_ops, ddmmyyyy(last)),
        F.when(has_ops, yyyymm(last)),
        F.when(has_ops, (-summary["refund_amount"]).cast(MONEY)),
    )


def _row_sql(values: dict[str, str]) -> str:
    """SQL ``named_struct`` of the 26 ledger columns, each cast to its ledger type."""
    fields = ", ".join(f"'{f.name}', CAST({values[f.name]} AS {f.dataType.simpleString()})" for f in LEDGER_SCHEMA.fields)
    return f"named_struct({fields})"


def _shared(month: str) -> dict[str, str]:
    """Columns an order row and its reversal rows share."""
    values = {
        "order_id": "order_id",
        "order_name": "order_name",
        "order_month_yyyymm": month,
        "order_date": "_date",
        "shipping_country_code": "country_code",
        "shipping_state_code": "_state",
        "payment_currency": "_pay",
        "tags": "tags",
        "payment_gateway_names": "payment_gateway_names",
        "order_note": "_note",
    }
    values.update({name: name for name in TAG_KEYWORDS})
    return values


ORDER_ROW_SQL = _row_sql(
    {
        **_shared("_om"),
        "tax_rate": "_rate_shown",
        "subtotal_presentment_original": "subtotal",
        "shipping_presentment_original": "_ship",
        "tax_presentment_original": "total_tax",
        "gross_presentment_original": "_gross",
        "net_presentment_original": "_net",
        "shown_gross_presentment": "_shown_gross",
        "shown_tax_presentment": "_tax_shown",
        "shown_net_presentment": "_shown_net",
        "same_month_refund_date": "_refund_date",
        "same_month_refund_yyyymm": "_refund_month",
        "same_month_refund_amount_presentment": "_refund_amount",
    }
)

# The negative row of refund ``r`` (from the ``_refunds`` details) booked in its own month.
REVERSAL_ROW_SQL = _row_sql(
    {
        **_shared("r.month"),
        "tax_rate": "_rate",
        "subtotal_presentment_original": "NULL",
        "shipping_presentment_original": "NULL",
        "tax_presentment_original": "NULL",
        "gross_presentment_original": "NULL",
        "net_presentment_original": "NULL",
        "shown_gross_presentment": "-r.pay_amount",
        "shown_tax_presentment": f"CASE WHEN r.pay_amount = 0 THEN {ZERO_SQL} ELSE -coalesce(r.line_tax, {ZERO_SQL}) END",
        "shown_net_presentment": f"coalesce(r.line_tax, {ZERO_SQL}) - r.pay_amount",
        "same_month_refund_date": ddmmyyyy_sql("r.created_at"),
        "same_month_refund_yyyymm": "r.month",
        "same_month_refund_amount_presentment": "NULL",
    }
)


def _wanted(month: str, months: list[str] | None) -> str:
    if months is None:
        return f"{month} IS NOT NULL"
    return f"{month} IN ({', '.join(month_literal(m) for m in months)})"


def with_ledger_inputs(
    orders: DataFrame, dedupe: bool = False, tax_exclusive: Iterable[str] = TAX_EXCLUSIVE_COUNTRIES
) -> DataFrame:
    """Adds the per-order values the ledger rows are built from (underscore columns)."""
    base = orders.select(
        "*",
        order_month().alias("_om"),
        order_date().alias("_date"),
        state_code().alias("_state"),
        payment_currency().alias("_pay"),
        first_tax_rate().alias("_rate"),
        order_note().alias("_note"),
        shipping_amount().alias("_ship"),
        *tag_flags(),
    )
    base = base.select(
        "*",
        refund_details("refunds", "_pay").alias("_refunds"),
        gross_original(F.col("_ship"), tax_exclusive).alias("_gross"),
    )
    base = base.select(
        "*",
        net_original(F.col("_gross")).alias("_net"),
        same_month_summary("_om", "_refunds", dedupe).alias("_sm"),
    )
    shown_gross, shown_tax, shown_net = shown_amounts(
        F.col("_gross"), F.col("total_tax"), F.col("_sm.refund_amount"), F.col("_sm.refund_tax")
    )
    base = base.select(
        "*", shown_gross.alias("_shown_gross"), shown_tax.alias("_shown_tax"), shown_net.alias("_shown_net")
    )
    refund_date, refund_month, refund_amount = refund_fields(F.col("_sm"))
    return base.select(
        "*",
        suppress_zero_gross(F.col("_shown_gross"), F.col("_rate"), F.lit(0).cast(RATE)).alias("_rate_shown"),
        suppress_zero_gross(F.col("_shown_gross"), F.col("_shown_tax"), zero()).alias("_tax_shown"),
        refund_date.alias("_refund_date"),
        refund_month.alias("_refund_month"),
        refund_amount.alias("_refund_amount"),
    )


def sales_ledger(
    orders: DataFrame,
    months: Iterable[str] | None = None,
    dedupe: bool = False,
    tax_exclusive: Iterable[str] = TAX_EXCLUSIVE_COUNTRIES,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Ledger rows of ``months`` (all months when None) from typed current orders.

    Columns of the order named in ``keep`` come before the ledger's own.

    ``dedupe=False`` multiplies refund amounts as the ledgers already closed do;
    ``dedupe=True`` counts each refund transaction and refund tax once.
    Identical rows are never merged.
    """
    months = None if months is None else sorted(set(months))
    if months is not None:
        in_months = _wanted(yyyymm_sql("r.created_at"), months)
        touched = F.expr(
            f"{_wanted(yyyymm_sql('created_at'), months)} OR coalesce(exists(refunds, r -> {in_months}), false)"
        )
        orders = orders.where(touched)
    src = with_ledger_inputs(orders, dedupe, tax_exclusive)
    order_rows = f"filter(array({ORDER_ROW_SQL}), x -> {_wanted('_om', months)})"
    reversal_filter = f"_om IS NOT NULL AND r.month IS NOT NULL AND r.month <> _om AND {_wanted('r.month', months)}"
    reversals = f"transform(filter(_refunds, r -> {reversal_filter}), r -> {REVERSAL_ROW_SQL})"
    no_rows = f"CAST(array() AS ARRAY<{LEDGER_SCHEMA.simpleString()}>)"
    return src.select(*keep, F.expr(f"inline(concat({order_rows}, coalesce({reversals}, {no_rows})))"))


def is_reversal() -> Column:
    """Whether a ledger row reverses a refund of another month; only such rows have no original shipping amount."""
    return F.col("shipping_presentment_original").isNull()


def booking_date() -> Column:
    """The date a ledger row is booked on: that of the order, or of the refund for a reversal row."""
    text = F.when(is_reversal(), F.col("same_month_refund_date")).otherwise(F.col("order_date"))
    return F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)).try_cast("date")


#: Display date text, refund date text with NULLs first, order id. Column names, so that importing needs no session.
READING_ORDER = ("order_date", "same_month_refund_date", "order_id")


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger in ``READING_ORDER``; Spark sorts NULLs first."""
    return ledger.orderBy(*READING_ORDER)


def month_order_values(orders: DataFrame, month: str, dedupe: bool = False) -> DataFrame:
    """Per order of ``month``: originals, refund summary, shown and suppressed amounts.

    Columns: ``order_id``, the five originals, ``refund_amount``,
    ``refund_tax``, ``first_refund_at``, ``last_refund_at``,
    ``refund_ops_count``, ``shown_gross``, ``shown_tax``, ``shown_net`` (before
    suppression), ``tax_rate`` and ``shown_tax_suppressed`` (after it), and the
    three same-month refund fields.
    """
    from monthclose.operators.orders import in_month

    src = with_ledger_inputs(in_month(orders, month), dedupe)
    return src.select(
        "order_id",
        F.col("subtotal").alias("subtotal_presentment_original"),
        F.col("_ship").alias("shipping_presentment_original"),
        F.col("total_tax").alias("tax_presentment_original"),
        F.col("_gross").alias("gross_presentment_original"),
        F.col("_net").alias("net_presentment_original"),
        F.col("_sm.refund_amount").alias("refund_amount"),
        F.col("_sm.refund_tax").alias("refund_tax"),
        F.col("_sm.first_refund_at").alias("first_refund_at"),
        F.col("_sm.last_refund_at").alias("last_refund_at"),
        F.col("_sm.refund_ops_count").alias("refund_ops_count"),
        F.col("_shown_gross").alias("shown_gross_presentment"),
        F.col("_shown_tax").alias("shown_tax_presentment"),
        F.col("_shown_net").alias("shown_net_presentment"),
        F.col("_rate_shown").alias("tax_rate"),
        F.col("_tax_shown").alias("shown_tax_suppressed"),
        F.col("_refund_date").alias("same_month_refund_date"),
        F.col("_refund_month").alias("same_month_refund_yyyymm"),
        F.col("_refund_amount").alias("same_month_refund_amount_presentment"),
    )


def reversal_rows(orders: DataFrame, month: str) -> DataFrame:
    """Reversal rows of ``month`` with the refund position (one per refund of another month's order)."""
    m = month_literal(month)
    src = with_ledger_inputs(orders)
    rev = src.select(
        "order_id",
        "_date",
        "_rate",
        F.expr(f"explode(filter(_refunds, r -> _om IS NOT NULL AND r.month = {m} AND _om <> {m}))").alias("r"),
    )
    a, x = F.col("r.pay_amount"), F.coalesce(F.col("r.line_tax"), zero())
    return rev.select(
        "order_id",
        F.col("r.pos").alias("refund_pos"),
        F.lit(month).alias("order_month_yyyymm"),
        F.col("_date").alias("order_date"),
        F.col("_rate").alias("tax_rate"),
        (-a).cast(MONEY).alias("shown_gross_presentment"),
        F.when(a == 0, zero()).otherwise((-x).cast(MONEY)).alias("shown_tax_presentment"),
        (x - a).cast(MONEY).alias("shown_net_presentment"),
        ddmmyyyy(F.col("r.created_at")).alias("same_month_refund_date"),
        F.col("r.month").alias("same_month_refund_yyyymm"),
    )
