"""The refund reserve: what earlier months tell about refunds that are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.functions.money import MONEY_SQL, TOTAL, ZERO_SQL
from monthclose.operators.orders import with_attributes, with_original_amounts
from monthclose.operators.refunds import month_literal, refund_details
from monthclose.plans.orders import TARGET_MONTH, feed
from monthclose.plans.restatement import closing_time
from monthclose.session import new_run_dir
from monthclose.sources.feed import current_orders


def months_sql(month: str) -> str:
    """SQL: the number of a ``yyyyMM`` month, counted in months."""
    return f"(CAST(substr({month}, 1, 4) AS INT) * 12 + CAST(substr({month}, 5, 2) AS INT))"


def sales_and_refunds_by_lag(orders: DataFrame, month: str) -> DataFrame:
    """Totals per order month, currency and ``lag``, the months from order to refund.

    Sales have no lag. Only orders and refunds up to ``month`` count, each refund
    once; a refund dated before its order's month has lag 0.
    """
    until = month_literal(month)
    lag = f"greatest(0, {months_sql('r.month')} - {months_sql('order_month_yyyymm')})"
    sale = f"""named_struct('lag', CAST(NULL AS INT), 'orders', 1,
      'gross', coalesce(gross_presentment_original, {ZERO_SQL}), 'refunded', {ZERO_SQL})"""
    refund = f"named_struct('lag', {lag}, 'orders', 0, 'gross', {ZERO_SQL}, 'refunded', CAST(r.pay_amount AS {MONEY_SQL}))"
    refunds = f"coalesce(transform(filter(details, r -> r.month <= {until}), r -> {refund}), array())"
    sold = with_original_amounts(with_attributes(orders)).withColumn("details", refund_details()).where(f"order_month_yyyymm <= {until}")
    entries = sold.select("order_month_yyyymm", "payment_currency", F.expr(f"inline(concat(array({sale}), {refunds}))"))
    return entries.groupBy("order_month_yyyymm", "payment_currency", "lag").agg(
        F.sum("orders").alias("orders"), F.sum("gross").cast(TOTAL).alias("gross"), F.sum("refunded").cast(TOTAL).alias("refunded")
    )


def refund_reserve(totals: DataFrame, month: str) -> DataFrame:
    """The expected further refunds of each order month and currency at the end of ``month``.

    For every lag, the share of sales refunded after so many months is taken from
    all months old enough to show it. A month's sales times the shares of the
    lags it has not reached yet make its reserve. ``totals`` has one row per
    month, currency and lag, so these joins are small whatever the number of orders.
    """
    age = F.expr(f"{months_sql(month_literal(month))} - {months_sql('order_month_yyyymm')}")
    months = totals.groupBy("order_month_yyyymm", "payment_currency").agg(
        *(F.sum(name).alias(name) for name in ("orders", "gross", "refunded"))
    ).withColumn("age", age)
    lags = totals.where("lag IS NOT NULL").groupBy(F.col("payment_currency").alias("currency"), "lag").agg(F.sum("refunded").alias("after_lag"))
    same_currency = F.col("payment_currency").eqNullSafe(F.col("currency"))
    shares = (
        lags.join(months, same_currency & (F.col("age") >= F.col("lag")))
        .groupBy("currency", "lag", "after_lag")
        .agg(F.sum("gross").alias("sold"))
        .selectExpr("currency", "lag", "IF(sold = 0, 0D, CAST(after_lag AS DOUBLE) / CAST(sold AS DOUBLE)) AS share")
    )
    return (
        months.join(shares, same_currency & (F.col("lag") > F.col("age")), "left")
        .groupBy("order_month_yyyymm", "payment_currency", "orders", "gross", "refunded")
        .agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("share"))
        .select(
            "order_month_yyyymm",
            "payment_currency",
            "orders",
            F.col("gross").cast(TOTAL).alias("gross"),
            F.col("refunded").cast(TOTAL).alias("refunded"),
            (F.col("gross").cast("double") * F.col("share")).alias("reserve"),
        )
    )


def refund_reserve_at_close(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    """The refund reserve when ``month`` is closed, from the deliveries that had arrived by then."""
    arrived = feed(spark, data_dir).where(F.col("synced_at") < closing_time(F.lit(month)))
    path = new_run_dir(spark, "refund_lags")
    sales_and_refunds_by_lag(current_orders(arrived), month).write.parquet(path)
    return refund_reserve(spark.read.parquet(path), month)
