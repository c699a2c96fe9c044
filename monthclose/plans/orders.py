"""Jobs over the order feed and the flat order table.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that must store a table write it
under a fresh folder of ``spark.checkpoint.dir`` and return it read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.functions.clock import has_offset, utc_wall_clock, yyyymm
from monthclose.functions.money import TOTAL
from monthclose.operators import orders as ops
from monthclose.operators.preview import preview, preview_month
from monthclose.session import new_run_dir
from monthclose.sources.feed import current_orders, latest_versions, parse_deliveries
from monthclose.sources.tables import read_table

TARGET_MONTH = "202509"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed. A copy without personal data has customer keys in place of customer ids."""
    raw = read_table(spark, data_dir, "json_orders")
    return raw if "customer_id" in raw.columns else raw.withColumnRenamed("customer_key", "customer_id")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current orders whose latest delivery is readable."""
    return current_orders(feed(spark, data_dir))


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per order whose current document is readable."""
    o = orders(spark, data_dir)
    return o.select(
        "order_id",
        "synced_at",
        "order_name",
        "created_at",
        "currency",
        "presentment_currency",
        "country_code",
        "province_code",
        "zip",
        "tags",
        "note",
        "order_note",
        "subtotal",
        "total_tax",
        F.coalesce(F.array_size("tax_rates"), F.lit(0)).alias("tax_line_count"),
        F.coalesce(F.array_size("shipping_lines"), F.lit(0)).alias("shipping_line_count"),
        F.coalesce(F.array_size("refunds"), F.lit(0)).alias("refund_count"),
        F.coalesce(
            F.aggregate("refunds", F.lit(0), lambda acc, r: acc + F.coalesce(F.array_size(r["transactions"]), F.lit(0))),
            F.lit(0),
        ).alias("transaction_count"),
    )


def orders_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered versions into a current-orders table keyed by ``order_id``."""
    path = os.path.join(new_run_dir(spark, "current_orders"), "current_orders")
    latest_versions(feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine(raw: DataFrame) -> DataFrame:
    """Unreadable deliveries, one row per (order_id, synced_at), with reason and whether current."""
    bad = (
        parse_deliveries(raw)
        .where(F.col("reason").isNotNull())
        .select("order_id", "synced_at", "reason")
        .dropDuplicates(["order_id", "synced_at"])
    )
    newest = raw.groupBy("order_id").agg(F.max("synced_at").alias("_newest"))
    return bad.join(newest, "order_id").select(
        "order_id", "synced_at", "reason", (F.col("synced_at") == F.col("_newest")).alias("is_current")
    )


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unreadable deliveries with their reason to a quarantine table and read it back."""
    path = os.path.join(new_run_dir(spark, "quarantine"), "quarantine")
    quarantine(feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orders_in_month(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    o = ops.in_month(orders(spark, data_dir), month)
    return o.select("order_id", "order_name", "created_at", F.lit(month).alias("order_month_yyyymm"))


def order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    o = ops.with_attributes(orders(spark, data_dir))
    return o.select(
        "order_id",
        "order_name",
        "order_month_yyyymm",
        "order_date",
        "shipping_country_code",
        "shipping_state_code",
        "shipping_zip_code",
        "payment_currency",
        "tags",
        "payment_gateway_names",
    )


def order_tax_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_tax_rate(orders(spark, data_dir)).select("order_id", "tax_rate")


def order_tag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    o = ops.with_tag_flags(orders(spark, data_dir))
    return o.select("order_id", "is_rever_tag", "is_hannun_tag", "is_mirakl_tag", "is_choose_tag")


def order_note_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_clean_note(orders(spark, data_dir)).select("order_id", F.col("clean_note").alias("order_note"))


def order_original_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    o = ops.with_original_amounts(orders(spark, data_dir))
    return o.select(
        "order_id",
        "subtotal_presentment_original",
        "shipping_presentment_original",
        "tax_presentment_original",
        "gross_presentment_original",
        "net_presentment_original",
    )


def shipping_after_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_shipping(orders(spark, data_dir)).select("order_id", "shipping_presentment_original")


def month_order_ids(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    return ops.month_order_ids(orders(spark, data_dir), month)


def preview_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery with the least order id and, for that order, the earliest sync."""
    raw = feed(spark, data_dir)
    return preview(raw, 1, ["order_id", "synced_at"]).select("order_id", "raw_json", "customer_id", "synced_at")


def preview_month_orders(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH, n: int = 100) -> DataFrame:
    """Up to ``n`` flat orders of ``month`` (exact text match), lowest order ids first."""
    return preview_month(read_table(spark, data_dir, "shop_orders"), month, n, ["order_id"])


def order_month_shift_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose month would change if their creation time were converted to UTC."""
    o = orders(spark, data_dir).where(has_offset(F.col("created_at_text")))
    shifted = o.select(
        "order_id",
        yyyymm(F.col("created_at")).alias("written_month"),
        yyyymm(utc_wall_clock(F.col("created_at_text"))).alias("utc_month"),
    )
    return shifted.where(F.col("written_month") != F.col("utc_month"))


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def feed_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC delivery day: deliveries, repeated copies, new orders, updates and unreadable versions.

    Every step is an aggregate that combines map-side: copies per version,
    totals per day, and each order's first delivery (read from the raw
    columns, without parsing) counted per day. Updates
    are the day's distinct versions less its new orders, so no order's
    versions are gathered in one task even when one order is delivered
    extremely often.
    """
    raw = feed(spark, data_dir)
    parsed = parse_deliveries(raw).select("order_id", "synced_at", "reason")
    versions = parsed.groupBy("order_id", "synced_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("reason").isNotNull().cast("int")).alias("bad")
    )
    per_day = versions.groupBy(utc_date(F.col("synced_at")).alias("sync_date")).agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeats"),
        F.count(F.lit(1)).alias("_versions"),
        F.sum("bad").cast("bigint").alias("unreadable"),
    )
    firsts = (
        raw.groupBy("order_id")
        .agg(F.min("synced_at").alias("first_at"))
        .groupBy(utc_date(F.col("first_at")).alias("sync_date"))
        .agg(F.count(F.lit(1)).alias("new_orders"))
    )
    days = per_day.join(firsts, "sync_date", "left").withColumn("new_orders", F.coalesce("new_orders", F.lit(0)))
    return days.select(
        "sync_date",
        "deliveries",
        "repeats",
        F.col("new_orders").cast("bigint").alias("new_orders"),
        (F.col("_versions") - F.col("new_orders")).cast("bigint").alias("updates"),
        "unreadable",
    )


def flat_vs_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders missing on either side, and subtotal or month mismatches between flat table and feed."""
    fd = ops.with_attributes(orders(spark, data_dir)).select(
        "order_id", F.col("subtotal").alias("feed_subtotal"), F.col("order_month_yyyymm").alias("feed_month")
    )
    flat = (
        read_table(spark, data_dir, "shop_orders")
        .dropDuplicates(["order_id"])
        .select("order_id", F.col("subtotal_price").alias("flat_subtotal"), F.col("mes_yyyymm").alias("flat_month"))
        .withColumn("_flat", F.lit(True))
    )
    both = fd.withColumn("_feed", F.lit(True)).join(flat, "order_id", "full")
    in_feed, in_flat = F.col("_feed").isNotNull(), F.col("_flat").isNotNull()
    issues = F.array_compact(
        F.array(
            F.when(in_flat & ~in_feed, F.lit("missing_in_feed")),
            F.when(in_feed & ~in_flat, F.lit("missing_in_flat")),
            F.when(in_feed & in_flat & ~F.col("feed_subtotal").eqNullSafe(F.col("flat_subtotal")), F.lit("subtotal_mismatch")),
            F.when(in_feed & in_flat & ~F.col("feed_month").eqNullSafe(F.col("flat_month")), F.lit("month_mismatch")),
        )
    )
    return both.select(
        "order_id", F.explode(issues).alias("issue"), "feed_subtotal", "flat_subtotal", "feed_month", "flat_month"
    )


def _dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    o = ops.with_original_amounts(ops.with_attributes(orders(spark, data_dir)))
    return o.where(F.col("created_at").isNotNull())


def customer_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and original gross per customer, month and currency (guests as NULL customer)."""
    o = _dated_orders(spark, data_dir)
    return o.groupBy("customer_id", "order_month_yyyymm", "payment_currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_presentment_original").cast(TOTAL).alias("gross")
    )


def monthly_totals_before_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax, gross and net before refunds by month, country and currency."""
    o = _dated_orders(spark, data_dir)
    return o.groupBy("order_month_yyyymm", "shipping_country_code", "payment_currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("tax_presentment_original").cast(TOTAL).alias("tax"),
        F.sum("gross_presentment_original").cast(TOTAL).alias("gross"),
        F.sum("net_presentment_original").cast(TOTAL).alias("net"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct customers (1% standard error) per month."""
    o = _dated_orders(spark, data_dir)
    return o.groupBy("order_month_yyyymm").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers_approx"),
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of original gross per month and currency (rank error 1/10000)."""
    o = _dated_orders(spark, data_dir).where(F.col("gross_presentment_original").isNotNull())
    q = o.groupBy("order_month_yyyymm", "payment_currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("gross_presentment_original", [0.5, 0.9, 0.99], 10000).alias("_q"),
    )
    return q.select(
        "order_month_yyyymm",
        "payment_currency",
        "orders",
        *[F.col("_q")[i].cast("decimal(18,4)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )
