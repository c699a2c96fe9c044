"""The approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from monthclose.operators.orders import with_attributes, with_original_amounts
from monthclose.plans.orders import approx_distinct_customers_by_month, approx_order_value_quantiles, orders


def dated(spark, data_dir):
    o = with_original_amounts(with_attributes(orders(spark, data_dir)))
    return o.where(F.col("created_at").isNotNull())


def test_distinct_customers_within_five_percent(spark, sf01):
    exact = (
        dated(spark, sf01)
        .groupBy("order_month_yyyymm")
        .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"))
    )
    approx = approx_distinct_customers_by_month(spark, sf01)
    rows = exact.join(approx, "order_month_yyyymm", "full").collect()
    assert rows
    for r in rows:
        assert r["orders"] == approx.where(F.col("order_month_yyyymm") == r["order_month_yyyymm"]).first()["orders"]
        assert abs(r["customers_approx"] - r["customers"]) <= 0.05 * r["customers"], r


def test_quantiles_are_group_values_within_rank_error(spark, sf01):
    o = dated(spark, sf01).where(F.col("gross_presentment_original").isNotNull())
    keys = ["order_month_yyyymm", "payment_currency"]
    ranked = o.select(
        *keys,
        F.col("gross_presentment_original").alias("g"),
        F.rank().over(Window.partitionBy(*keys).orderBy("gross_presentment_original")).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, "gross_presentment_original")).alias("ties"),
    )
    ranks = {}
    for r in ranked.collect():
        ranks[(r[keys[0]], r[keys[1]], r["g"])] = (r["lo"], r["lo"] + r["ties"] - 1)
    for row in approx_order_value_quantiles(spark, sf01).collect():
        n = row["orders"]
        slack = math.ceil(0.01 * n)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo, hi = ranks[(row[keys[0]], row[keys[1]], row[name])]
            assert lo - slack <= target <= hi + slack, (row, name)
