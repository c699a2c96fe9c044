"""Properties of the ledger and summaries on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from monthclose.operators.ledger import month_order_values, reversal_rows, sales_ledger
from monthclose.operators.orders import in_month
from monthclose.operators.refunds import attach_refunds, refund_details, refund_summary, same_month_summary
from monthclose.operators.summary import sales_summary
from monthclose.sources.feed import current_orders
from tests.support import multiset_diff, spark_rows

MONTH = "202509"


@pytest.fixture(scope="module")
def orders(spark, sf01):
    return current_orders(spark.read.parquet(os.path.join(sf01, "json_orders.parquet")))


def test_order_rows_are_never_negative(orders):
    led = sales_ledger(orders, None).where(F.col("shipping_presentment_original").isNotNull())
    negative = led.where(
        (F.col("shown_gross_presentment") < 0) | (F.col("shown_tax_presentment") < 0) | (F.col("shown_net_presentment") < 0)
    )
    assert led.count() > 0 and negative.count() == 0


def test_rows_are_orders_plus_reversals(orders):
    assert sales_ledger(orders, [MONTH]).count() == in_month(orders, MONTH).count() + reversal_rows(orders, MONTH).count()


def test_multi_month_ledger_is_the_union_of_single_months(orders):
    months = ["202503", "202504", "202505"]
    union = sales_ledger(orders, [months[0]])
    for m in months[1:]:
        union = union.unionByName(sales_ledger(orders, [m]))
    assert not multiset_diff(spark_rows(sales_ledger(orders, months)), spark_rows(union))


def test_all_months_ledger_restricted_to_a_month_is_that_month(orders):
    every = sales_ledger(orders, None).where(F.col("order_month_yyyymm") == MONTH)
    assert not multiset_diff(spark_rows(every), spark_rows(sales_ledger(orders, [MONTH])))


def test_dedupe_agrees_without_fan_out(orders):
    o = in_month(orders, MONTH).withColumn("_d", refund_details())
    s = o.select("order_id", same_month_summary(f"'{MONTH}'", "_d").alias("s"))
    simple = [r.order_id for r in s.where("s.refund_groups <= 1 AND s.paid_transactions <= 1").collect()]
    assert simple
    counted = month_order_values(orders, MONTH).where(F.col("order_id").isin(simple))
    once = month_order_values(orders, MONTH, dedupe=True).where(F.col("order_id").isin(simple))
    assert not multiset_diff(spark_rows(counted), spark_rows(once))


def test_merge_other_keeps_month_totals(orders):
    led = sales_ledger(orders, None)

    def totals(df):
        return spark_rows(df.groupBy("order_month_yyyymm").agg(F.sum("tax"), F.sum("gross"), F.sum("net")))

    split, merged = sales_summary(led), sales_summary(led, merge_other=True)
    assert not multiset_diff(totals(split), totals(merged))
    keys = ["order_month_yyyymm", "shipping_country_code", "payment_currency", "is_rever_tag", "is_hannun_tag", "is_mirakl_tag"]
    assert merged.groupBy(*keys).count().where("count > 1").count() == 0


def test_join_form_of_refund_attachment_agrees(orders):
    month_orders = in_month(orders, MONTH).select("order_id")
    joined = attach_refunds(month_orders, refund_summary(orders, MONTH).where("refund_amount <> 0 OR refund_tax <> 0"))
    per_row = month_order_values(orders, MONTH).select("order_id", "refund_amount", "refund_tax")
    assert not multiset_diff(
        spark_rows(joined.select("order_id", "refund_amount", "refund_tax")), spark_rows(per_row)
    )


def test_results_do_not_depend_on_ansi_mode(spark, sf01):
    from monthclose.plans.orders import parse_orders
    from monthclose.plans.ledgers import sales_ledger as month_ledger

    before = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append((spark_rows(parse_orders(spark, sf01)), spark_rows(month_ledger(spark, sf01))))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert not multiset_diff(results[0][0], results[1][0])
    assert not multiset_diff(results[0][1], results[1][1])
