"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from monthclose.operators.ledger import sales_ledger
from monthclose.operators.vat import default_vat_rates, with_vat_rate
from monthclose.plans.orders import month_order_ids
from monthclose.sources.feed import current_orders
from monthclose.functions.text import zip_number


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_parses_once_and_shuffles_once(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "json_orders.parquet"))
    plan = plan_of(sales_ledger(current_orders(raw), ["202509"]))
    assert plan.count("from_json(") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_all_months_ledger_has_no_further_exchange(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "json_orders.parquet"))
    plan = plan_of(sales_ledger(current_orders(raw), None))
    assert plan.count("Exchange") == 1


def test_scan_reads_only_the_feed_columns(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "json_orders.parquet"))
    plan = plan_of(current_orders(raw).select("order_id", "subtotal"))
    assert "ReadSchema: struct<order_id:bigint,raw_json:string,synced_at:timestamp>" in plan


def test_vat_lookup_broadcasts_the_rate_table(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "json_orders.parquet"))
    orders = current_orders(raw).select("order_id", F.col("country_code").alias("shipping_country_code"), zip_number(F.col("zip")).alias("zip_number"))
    rated = with_vat_rate(orders, default_vat_rates(spark, dt.date(2025, 10, 18)))
    rated.collect()
    assert "BroadcastHashJoin" in plan_of(rated)  # chosen at run time, by the table's measured size


def test_vat_lookup_shuffles_a_large_rate_table(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "json_orders.parquet"))
    orders = current_orders(raw).select("order_id", F.col("country_code").alias("shipping_country_code"), zip_number(F.col("zip")).alias("zip_number"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(with_vat_rate(orders, default_vat_rates(spark, dt.date(2025, 10, 18))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan


def test_superseded_versions_are_dropped_before_parsing(spark, sf001):
    plan = plan_of(month_order_ids(spark, sf001))
    steps = [line.strip(" :+-*()0123456789") for line in plan.splitlines()]
    parse = next(i for i, step in enumerate(steps) if "from_json(" in step)
    # Plans list later steps first: nothing above the parse sorts documents, and the choice is below it.
    assert not any(step.startswith(("Sort ", "Window")) for step in steps[:parse])
    assert any(step.startswith("Filter (_rank") for step in steps[parse:])
