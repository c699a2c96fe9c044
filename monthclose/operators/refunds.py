"""Refund rules: unnesting, payment-currency totals and the same-month summary.

Refunds live inside their order's document, so every per-order refund figure
is computed with higher-order array functions on the order row itself; no
join or shuffle is needed. The unnesting functions give one row per refund,
transaction or refund line for reports that need them.

Same-month summary (the deduction rule of the ledgers already closed, kept by
default): for an order of month M, take its refunds created in M. ``T`` and
``A`` are the count and sum of their transactions in the order's payment
currency, ``R`` the number of distinct (refund id, refund time) pairs and ``X``
their line tax. Those ledgers joined transactions and per-refund taxes on the
order alone, so they deduct ``A x R`` and ``X x max(T, 1)``; ``dedupe=True``
deducts ``A`` and ``X``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthclose.functions.clock import yyyymm, yyyymm_sql
from monthclose.functions.money import MONEY, MONEY_SQL, money_sum_or_null, money_sum_or_null_sql, money_sum_sql
from monthclose.operators.orders import in_month, payment_currency


PAY_CURRENCY_SQL = "coalesce(presentment_currency, currency)"


def month_literal(month: str) -> str:
    """A ``yyyyMM`` month as a SQL literal."""
    if not (len(month) == 6 and month.isdigit()):
        raise ValueError(f"month must be yyyyMM, not {month!r}")
    return f"'{month}'"


def refund_details_sql(refunds: str = "refunds", pay_currency: str = PAY_CURRENCY_SQL, more: str = "") -> str:
    paid = f"filter(r.transactions, t -> t.currency = {pay_currency})"
    return f"""transform({refunds}, r -> named_struct(
  'pos', r.pos,
  'id', r.id,
  'created_at', r.created_at,
  'month', {yyyymm_sql("r.created_at")},
  'pay_amount', {money_sum_sql(paid, "t", "t.amount")},
  'pay_count', coalesce(array_size({paid}), 0),
  'pay_ids', coalesce(filter(transform({paid}, t -> t.id), i -> i IS NOT NULL), CAST(array() AS ARRAY<STRING>)),
  'line_tax', {money_sum_or_null_sql("r.line_taxes")}{more}))"""


def refund_details(refunds: str = "refunds", pay_currency: str = PAY_CURRENCY_SQL) -> Column:
    """Each refund of the array column ``refunds`` with its month and totals.

    Added fields: ``month``; ``pay_amount`` and ``pay_count`` (sum and count of
    transactions in the payment currency ``pay_currency``, a SQL expression;
    NULL amounts are counted but not summed); ``pay_ids`` (their non-NULL ids);
    ``line_tax`` (sum of line tax, NULL when no line has one).
    """
    return F.expr(refund_details_sql(refunds, pay_currency))


def same_month_summary(month: str, details: str, dedupe: bool = False) -> Column:
    """Struct summarising the refunds of column ``details`` created in ``month`` (SQL text).

    Fields: ``refund_amount``, ``refund_tax``, ``first_refund_at``,
    ``last_refund_at``, ``refund_ops_count``, plus ``refund_groups`` (R) and
    ``paid_transactions`` (T).
    """
    same = f"filter({details}, r -> r.month = {month})"
    t = f"coalesce(aggregate({same}, 0, (acc, r) -> acc + r.pay_count), 0)"
    a = money_sum_sql(same, "r", "r.pay_amount")
    groups = f"coalesce(array_size(array_distinct(transform({same}, r -> named_struct('id', r.id, 'at', r.created_at)))), 0)"
    x = money_sum_sql(same, "r", "r.line_tax")
    times = (
        f"CASE WHEN {t} > 0 THEN transform(filter({same}, r -> r.pay_count > 0), r -> r.created_at) "
        f"ELSE transform({same}, r -> r.created_at) END"
    )
    ops = f"coalesce(array_size(array_distinct(flatten(transform({same}, r -> r.pay_ids)))), 0)"
    if dedupe:
        amount, tax = a, x
    else:
        amount = f"CAST({a} * {groups} AS {MONEY_SQL})"
        tax = f"CAST({x} * greatest({t}, 1) AS {MONEY_SQL})"
    return F.expr(
        f"""named_struct(
  'refund_amount', {amount},
  'refund_tax', {tax},
  'first_refund_at', array_min({times}),
  'last_refund_at', array_max({times}),
  'refund_ops_count', {ops},
  'refund_groups', {groups},
  'paid_transactions', {t})"""
    )


# Further fields of a refund's details.
COUNTS_SQL = """,
  'transaction_count', coalesce(array_size(r.transactions), 0),
  'line_count', coalesce(array_size(r.line_taxes), 0)"""
_FOREIGN = f"filter(r.transactions, t -> NOT coalesce(t.currency = {PAY_CURRENCY_SQL}, false))"
FOREIGN_SQL = f", 'foreign', {money_sum_sql(_FOREIGN, 't', 't.amount')}"


def explode_refunds(orders: DataFrame) -> DataFrame:
    """One row per refund of every order; orders without refunds give none."""
    exploded = orders.select(
        "order_id",
        F.col("created_at").alias("order_created_at"),
        payment_currency().alias("payment_currency"),
        F.explode(F.expr(refund_details_sql(more=COUNTS_SQL))).alias("r"),
    )
    return exploded.select(
        "order_id",
        "order_created_at",
        "payment_currency",
        F.col("r.pos").alias("refund_pos"),
        F.col("r.id").alias("refund_id"),
        F.col("r.created_at").alias("refund_created_at"),
        F.col("r.month").alias("refund_month_yyyymm"),
        F.col("r.pay_amount").alias("refund_amount"),
        F.coalesce(F.col("r.line_tax"), F.lit(0).cast(MONEY)).alias("refund_tax"),
        F.col("r.transaction_count"),
        F.col("r.line_count"),
    )


def refund_booking(orders: DataFrame) -> DataFrame:
    """How the ledger books each dated refund, totalled by refund month, booking and currency.

    ``booking`` is ``netted`` (deducted in its order's row of the same month),
    ``reversed`` (a reversal row in the refund's month) or ``unbooked`` (its
    order has no creation date, so no ledger row). Amounts are counted once per
    refund; ``foreign_amount`` sums the transactions in other currencies, which
    no ledger row carries.
    """
    o = orders.select(
        F.col("created_at").alias("order_created_at"),
        payment_currency().alias("payment_currency"),
        F.explode(F.expr(refund_details_sql(more=FOREIGN_SQL))).alias("r"),
    )
    order_month = yyyymm(F.col("order_created_at"))
    booking = (
        F.when(order_month.isNull(), F.lit("unbooked"))
        .when(order_month == F.col("r.month"), F.lit("netted"))
        .otherwise(F.lit("reversed"))
    )
    rows = o.where(F.col("r.month").isNotNull()).select(
        F.col("r.month").alias("refund_month_yyyymm"),
        booking.alias("booking"),
        "payment_currency",
        F.col("r.pay_amount").alias("amount"),
        F.coalesce(F.col("r.line_tax"), F.lit(0).cast(MONEY)).alias("tax"),
        F.col("r.foreign"),
    )
    return rows.groupBy("refund_month_yyyymm", "booking", "payment_currency").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("amount").cast("decimal(28,4)").alias("refund_amount"),
        F.sum("tax").cast("decimal(28,4)").alias("refund_tax"),
        F.sum("foreign").cast("decimal(28,4)").alias("foreign_amount"),
    )


def refunds_unnest(orders: DataFrame) -> DataFrame:
    return explode_refunds(orders).select(
        "order_id",
        "refund_pos",
        "refund_id",
        "refund_created_at",
        "refund_month_yyyymm",
        "transaction_count",
        "line_count",
    )


def refund_totals(orders: DataFrame) -> DataFrame:
    """Per refund: payment-currency transaction total and line-tax total (0 when none)."""
    return explode_refunds(orders).select("order_id", "refund_pos", "refund_amount", "refund_tax")


def refund_transactions(orders: DataFrame, month: str) -> DataFrame:
    """Payment-currency transactions of refunds in ``month`` on orders of ``month``."""
    m = F.lit(month)
    month_orders = in_month(orders, month).select(
        "order_id", payment_currency().alias("pay"), F.explode(F.col("refunds")).alias("r")
    )
    refunds = month_orders.where(yyyymm(F.col("r.created_at")) == m)
    tx = refunds.select(
        "order_id",
        "pay",
        F.col("r.pos").alias("refund_pos"),
        F.col("r.id").alias("refund_id"),
        F.col("r.created_at").alias("refund_created_at"),
        F.explode(F.col("r.transactions")).alias("t"),
    )
    return tx.where(F.col("t.currency") == F.col("pay")).select(
        "order_id",
        "refund_pos",
        F.col("t.pos").alias("tx_pos"),
        "refund_id",
        F.col("t.id").alias("transaction_id"),
        F.col("t.amount").alias("amount"),
        "refund_created_at",
    )


def booked_transactions(orders: DataFrame) -> DataFrame:
    """Every payment-currency refund transaction with its booking and how often the ledger deducts it.

    A transaction is ``netted`` in its order's row when order and refund are of the
    same month, ``reversed`` in the refund's month when they are not, and ``unbooked``
    when either has no month. Netted amounts are deducted once for each refund
    (id and time) that the order has in the month, as the ledger does.
    """
    same = f"filter(refunds, r -> {yyyymm_sql('r.created_at')} = {yyyymm_sql('created_at')})"
    times = F.expr(f"array_size(array_distinct(transform({same}, r -> struct(r.id, r.created_at))))")
    refunds = orders.select("order_id", payment_currency().alias("payment_currency"), yyyymm(F.col("created_at")).alias("order_month_yyyymm"), times.alias("times"), F.explode("refunds").alias("r"))
    rows = refunds.select("*", yyyymm(F.col("r.created_at")).alias("refund_month_yyyymm"), F.explode("r.transactions").alias("t")).where("t.currency = payment_currency")
    same_month = F.col("order_month_yyyymm") == F.col("refund_month_yyyymm")
    counted = rows.withColumn("booking", F.when(same_month, "netted").when(~same_month, "reversed").otherwise("unbooked")).withColumn(
        "times_counted", F.when(same_month, F.col("times")).when(~same_month, 1).otherwise(0)
    )
    return counted.select(
        "order_id",
        F.col("r.pos").alias("refund_pos"),
        F.col("t.pos").alias("tx_pos"),
        F.col("r.id").alias("refund_id"),
        F.col("t.id").alias("transaction_id"),
        "payment_currency",
        F.col("t.amount").alias("amount"),
        "order_month_yyyymm",
        "refund_month_yyyymm",
        "booking",
        "times_counted",
        (F.col("t.amount") * F.col("times_counted")).cast(MONEY).alias("deducted_amount"),
    )


def explode_refund_lines(orders: DataFrame) -> DataFrame:
    """One row per refund line; a refund without lines keeps one row of NULLs."""
    refunds = orders.select("order_id", F.explode(F.col("refunds")).alias("r"))
    lines = refunds.select(
        "order_id", F.col("r.pos").alias("refund_pos"), F.posexplode_outer(F.col("r.line_taxes")).alias("line_pos", "line_tax")
    )
    return lines


def refund_taxes(orders: DataFrame, month: str) -> DataFrame:
    """Line tax per (order, refund id, refund time) for refunds and orders of ``month``.

    The group key starts with ``order_id``, which the current-orders aggregate
    already hash-partitions on, so the grouping needs no new shuffle.
    """
    m = F.lit(month)
    refunds = in_month(orders, month).select("order_id", F.explode(F.col("refunds")).alias("r"))
    refunds = refunds.where(yyyymm(F.col("r.created_at")) == m)
    per_refund = refunds.select(
        "order_id",
        F.col("r.id").alias("refund_id"),
        F.col("r.created_at").alias("refund_created_at"),
        money_sum_or_null(F.col("r.line_taxes")).alias("tax"),
    )
    return per_refund.groupBy("order_id", "refund_id", "refund_created_at").agg(
        F.sum("tax").cast(MONEY).alias("tax_presentment_sum")
    )


def refund_summary(orders: DataFrame, month: str, dedupe: bool = False) -> DataFrame:
    """Per order of ``month``: refunded amount and tax, first and last refund time, ops count."""
    month_orders = in_month(orders, month).withColumn("_details", refund_details())
    s = same_month_summary(month_literal(month), "_details", dedupe).alias("s")
    return month_orders.select("order_id", s).select(
        "order_id",
        "s.refund_amount",
        "s.refund_tax",
        "s.first_refund_at",
        "s.last_refund_at",
        "s.refund_ops_count",
    )


def attach_refunds(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join of orders to a per-order refund summary; missing amounts become 0."""
    joined = orders.join(summary, "order_id", "left")
    return joined.withColumns(
        {
            "refund_amount": F.coalesce(F.col("refund_amount"), F.lit(0).cast(MONEY)),
            "refund_tax": F.coalesce(F.col("refund_tax"), F.lit(0).cast(MONEY)),
            "refund_ops_count": F.coalesce(F.col("refund_ops_count"), F.lit(0)),
        }
    )
