"""Jobs over refunds: unnesting, same-month summaries, reversals and audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthclose.functions.clock import yyyymm
from monthclose.functions.money import MONEY, TOTAL, money_sum_sql
from monthclose.operators import refunds as rops
from monthclose.operators.ledger import month_order_values, reversal_rows
from monthclose.operators.orders import in_month, payment_currency, with_original_amounts
from monthclose.plans.orders import TARGET_MONTH, feed, orders
from monthclose.session import new_run_dir
from monthclose.sources.feed import latest_deliveries, parse_deliveries


def refunds_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rops.refunds_unnest(orders(spark, data_dir))


def refund_transactions(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return rops.refund_transactions(orders(spark, data_dir), month)


def refund_transactions_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment-currency refund transaction, to trace each ledger deduction to its transactions."""
    return rops.booked_transactions(orders(spark, data_dir))


def refund_lines_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rops.explode_refund_lines(orders(spark, data_dir))


def refund_tax_by_refund(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return rops.refund_taxes(orders(spark, data_dir), month)


def refund_summary(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return rops.refund_summary(orders(spark, data_dir), month, dedupe=False)


def refund_summary_dedupe(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return rops.refund_summary(orders(spark, data_dir), month, dedupe=True)


def refund_booking_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds netted in order rows, reversed or unbooked, per refund month and currency."""
    return rops.refund_booking(orders(spark, data_dir))


def refund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rops.refund_totals(orders(spark, data_dir))


def _values(spark: SparkSession, data_dir: str, month: str, dedupe: bool = False) -> DataFrame:
    return month_order_values(orders(spark, data_dir), month, dedupe)


def orders_with_refunds(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    """Every order of the month with its same-month refund totals (zeros when none)."""
    return _values(spark, data_dir, month).select(
        "order_id",
        "gross_presentment_original",
        "tax_presentment_original",
        "refund_amount",
        "refund_tax",
        "last_refund_at",
        "refund_ops_count",
    )


def order_shown_amounts(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return _values(spark, data_dir, month).select(
        "order_id", "shown_gross_presentment", "shown_tax_presentment", "shown_net_presentment"
    )


def zero_gross_suppression(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return _values(spark, data_dir, month).select(
        "order_id",
        "tax_rate",
        "shown_gross_presentment",
        F.col("shown_tax_suppressed").alias("shown_tax_presentment"),
        "shown_net_presentment",
    )


def same_month_refund_fields(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return _values(spark, data_dir, month).select(
        "order_id", "same_month_refund_date", "same_month_refund_yyyymm", "same_month_refund_amount_presentment"
    )


def refund_reversal_rows(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return reversal_rows(orders(spark, data_dir), month)


def refund_overcount_audit(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    """Orders whose refunded amount or tax changes when each refund is counted once."""
    o = with_original_amounts(in_month(orders(spark, data_dir), month))
    m = rops.month_literal(month)
    o = o.withColumn("_details", rops.refund_details())
    counted = rops.same_month_summary(m, "_details", dedupe=False)
    once = rops.same_month_summary(m, "_details", dedupe=True)
    per = o.select("order_id", "gross_presentment_original", counted.alias("c"), once.alias("o"))
    gross = F.col("gross_presentment_original")

    def shown(amount):
        return F.greatest((gross - amount).cast(MONEY), F.lit(0).cast(MONEY))

    differs = (F.col("c.refund_amount") != F.col("o.refund_amount")) | (F.col("c.refund_tax") != F.col("o.refund_tax"))
    return per.where(differs).select(
        "order_id",
        F.col("c.refund_amount").alias("amount_counted"),
        F.col("o.refund_amount").alias("amount_once"),
        F.col("c.refund_tax").alias("tax_counted"),
        F.col("o.refund_tax").alias("tax_once"),
        shown(F.col("c.refund_amount")).alias("shown_gross_counted"),
        shown(F.col("o.refund_amount")).alias("shown_gross_once"),
        (F.col("c.refund_amount") - F.col("o.refund_amount")).cast(MONEY).alias("excess_amount"),
    )


def foreign_currency_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund transactions not in the order's payment currency, which the ledger ignores."""
    o = orders(spark, data_dir).select("order_id", payment_currency().alias("payment_currency"), F.explode("refunds").alias("r"))
    tx = o.select(
        "order_id",
        "payment_currency",
        F.col("r.pos").alias("refund_pos"),
        yyyymm(F.col("r.created_at")).alias("refund_month_yyyymm"),
        F.explode("r.transactions").alias("t"),
    )
    foreign = ~F.coalesce(F.col("t.currency") == F.col("payment_currency"), F.lit(False))
    return tx.where(foreign).select(
        "order_id",
        "refund_pos",
        F.col("t.pos").alias("tx_pos"),
        F.col("t.id").alias("transaction_id"),
        F.col("t.currency").alias("transaction_currency"),
        "payment_currency",
        F.col("t.amount").alias("amount"),
        "refund_month_yyyymm",
    )


def refund_lag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count and totals by order month and refund month."""
    r = rops.explode_refunds(orders(spark, data_dir))
    r = r.withColumn("order_month_yyyymm", yyyymm(F.col("order_created_at")))
    r = r.where(F.col("order_month_yyyymm").isNotNull() & F.col("refund_month_yyyymm").isNotNull())
    return r.groupBy("order_month_yyyymm", "refund_month_yyyymm", "payment_currency").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("refund_amount").cast(TOTAL).alias("refund_amount"),
        F.sum("refund_tax").cast(TOTAL).alias("refund_tax"),
    )


def _month_close(month_text) -> F.Column:
    """00:00 UTC on the 5th day of the month after ``month_text`` (``yyyyMM``)."""
    first = F.make_date(F.substring(month_text, 1, 4).cast("int"), F.substring(month_text, 5, 2).cast("int"), F.lit(1))
    fifth = F.date_add(F.add_months(first, 1), 4)
    return F.make_timestamp(F.year(fifth), F.month(fifth), F.dayofmonth(fifth), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def late_refunds_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds first seen in the feed after their month closed, so closed ledgers need a rerun.

    The feed is parsed once into a staged table; both the first sighting of
    each refund id (over all readable deliveries) and the current refunds are
    read from it.
    """
    staged_path = os.path.join(new_run_dir(spark, "late_refunds"), "deliveries")
    deliveries = parse_deliveries(feed(spark, data_dir)).select("order_id", "synced_at", "reason", "refunds")
    deliveries.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    readable = staged.where(F.col("reason").isNull())
    seen = (
        readable.select(
            "order_id", "synced_at", F.explode(F.array_distinct(F.transform("refunds", lambda r: r["id"]))).alias("refund_id")
        )
        .where(F.col("refund_id").isNotNull())
        .groupBy("order_id", "refund_id")
        .agg(F.min("synced_at").alias("first_seen_at"))
    )
    current = (
        latest_deliveries(staged)
        .where(F.col("reason").isNull())
        .select("order_id", F.explode("refunds").alias("r"))
        .where(F.col("r.id").isNotNull() & F.col("r.created_at").isNotNull())
        .groupBy("order_id", F.col("r.id").alias("refund_id"))
        .agg(F.min("r.created_at").alias("created_at"))
        .withColumn("refund_month_yyyymm", yyyymm(F.col("created_at")))
    )
    late = current.join(seen, ["order_id", "refund_id"]).withColumn("close_at", _month_close(F.col("refund_month_yyyymm")))
    return late.where(F.col("first_seen_at") >= F.col("close_at")).select(
        "order_id", "refund_id", "refund_month_yyyymm", "first_seen_at", "close_at"
    )


def top_refunded_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest refunded amount on euro orders."""
    o = orders(spark, data_dir).where((payment_currency() == "EUR") & F.col("customer_id").isNotNull())
    per_order = o.select(
        "customer_id",
        F.coalesce(F.array_size("refunds"), F.lit(0)).alias("refunds"),
        F.expr(money_sum_sql(rops.refund_details_sql(), "r", "r.pay_amount")).alias("refund_amount"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("refunds").cast("bigint").alias("refunds"), F.sum("refund_amount").cast(TOTAL).alias("refund_amount")
    )
    top = per_customer.orderBy(F.col("refund_amount").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("refund_amount").desc(), F.col("customer_id").asc()))
    return top.select(rank.alias("rank"), "customer_id", "refunds", "refund_amount")


def refund_before_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds dated before their order was created (wall clock)."""
    o = orders(spark, data_dir).where(F.col("created_at").isNotNull())
    r = o.select("order_id", F.col("created_at").alias("order_created_at"), F.explode("refunds").alias("r"))
    early = r.where(F.col("r.created_at") < F.col("order_created_at"))
    return early.select(
        "order_id",
        F.col("r.pos").alias("refund_pos"),
        "order_created_at",
        F.col("r.created_at").alias("refund_created_at"),
        F.datediff(F.to_date("order_created_at"), F.to_date("r.created_at")).alias("days_early"),
    )
