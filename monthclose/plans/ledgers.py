"""Ledger jobs: close months, store and read ledgers, summarise and report.

Closing reads the raw feed once: every delivery is parsed into a staged typed
table (which also cuts the lineage), unreadable deliveries go to a quarantine
table, and the current readable orders feed the ledger, which is written one
partition per month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.functions.money import TOTAL
from monthclose.functions.text import country_label
from monthclose.operators.ledger import LEDGER_COLUMNS, READING_ORDER, sales_ledger as build_ledger, sort_ledger
from monthclose.operators.summary import bucket_countries, exclude_flag, sales_summary
from monthclose.plans.orders import TARGET_MONTH, feed, orders
from monthclose.session import new_run_dir
from monthclose.sources.feed import latest_deliveries, parse_deliveries
from monthclose.sources.ledger_store import (
    read_ledger,
    read_ledger_history,
    replace_ledger,
    write_ledger_month,
    write_ledger_months,
)
from monthclose.sources.tables import read_table

SUMMARY_MONTHS = tuple(f"2025{m:02d}" for m in range(1, 9))
HISTORY_MONTH = "202406"
HISTORY_READ_MONTHS = ("202403", "202404", "202405")
HISTORY_SUMMARY_MONTHS = tuple(f"2024{m:02d}" for m in range(1, 9))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_history").select(*LEDGER_COLUMNS)


def stage_feed(spark: SparkSession, raw: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse every delivery once into a staged table; write the quarantine from it.

    Returns the staged deliveries and the current readable orders built from them.
    """
    staged_path = os.path.join(run_dir, "deliveries")
    parse_deliveries(raw).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    bad = staged.where(F.col("reason").isNotNull()).select("order_id", "synced_at", "reason").dropDuplicates(
        ["order_id", "synced_at"]
    )
    newest = staged.groupBy("order_id").agg(F.max("synced_at").alias("_newest"))
    (
        bad.join(newest, "order_id")
        .select("order_id", "synced_at", "reason", (F.col("synced_at") == F.col("_newest")).alias("is_current"))
        .write.mode("overwrite")
        .parquet(os.path.join(run_dir, "quarantine"))
    )
    current = latest_deliveries(staged).where(F.col("reason").isNull()).drop("reason")
    return staged, current


def close_month(spark: SparkSession, raw: DataFrame, store: str, run_dir: str, month: str, dedupe: bool = False) -> DataFrame:
    """Close ``month``: rebuild its ledger from the feed and replace that month of ``store``."""
    _, current = stage_feed(spark, raw, run_dir)
    write_ledger_month(build_ledger(current, [month], dedupe), store, month)
    return read_ledger(spark, store, [month])


def close_all_months(spark: SparkSession, raw: DataFrame, store: str, run_dir: str, dedupe: bool = False) -> DataFrame:
    """Close every month with an order or a refund; the store is replaced, one partition per month."""
    _, current = stage_feed(spark, raw, run_dir)
    replace_ledger(build_ledger(current, None, dedupe), store)
    return read_ledger(spark, store)


def sales_ledger(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    """The month's ledger rows, refund deductions multiplied as in the ledgers already closed."""
    return build_ledger(orders(spark, data_dir), [month])


def sales_ledger_dedupe(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    """The month's ledger with each refund transaction and refund tax counted once."""
    return build_ledger(orders(spark, data_dir), [month], dedupe=True)


def close_month_ledger(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    run = new_run_dir(spark, "close_month")
    return close_month(spark, feed(spark, data_dir), os.path.join(run, "ledger"), run, month)


def close_all_months_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "close_all")
    return close_all_months(spark, feed(spark, data_dir), os.path.join(run, "ledger"), run)


def all_months_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of every month, unstored (the rows ``close_all_months_ledger`` stores)."""
    return build_ledger(orders(spark, data_dir), None)


def summarize_months(spark: SparkSession, data_dir: str, months: tuple[str, ...] = SUMMARY_MONTHS) -> DataFrame:
    """Close ``months`` into a store, read just those months back and summarise them."""
    run = new_run_dir(spark, "summarize")
    store = os.path.join(run, "ledger")
    _, current = stage_feed(spark, feed(spark, data_dir), run)
    write_ledger_months(build_ledger(current, list(months)), store)
    return sales_summary(read_ledger(spark, store, months))


def ledger_export_sorted(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    """Write the month's ledger as one file in the finance reading order and read it back.

    One file needs one writer, whose sort spills to disk if the month does not
    fit its memory; sorting within that one partition makes the order certain.
    """
    path = os.path.join(new_run_dir(spark, "export"), f"ledger_{month}")
    ledger = build_ledger(orders(spark, data_dir), [month])
    ledger.repartition(1).sortWithinPartitions(*READING_ORDER).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def ledger_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_ledger(history(spark, data_dir))


def ledger_write_month(spark: SparkSession, data_dir: str, month: str = HISTORY_MONTH) -> DataFrame:
    """Store one month of the ledger history as that month's partition and read it back."""
    store = os.path.join(new_run_dir(spark, "write_month"), "ledger")
    write_ledger_month(history(spark, data_dir), store, month)
    return read_ledger(spark, store, [month])


def ledger_read_months(spark: SparkSession, data_dir: str, months: tuple[str, ...] = HISTORY_READ_MONTHS) -> DataFrame:
    """The stored ledgers of ``months``; the scan skips the row groups of other months."""
    return read_ledger_history(read_table(spark, data_dir, "ledger_history"), months)


QUALITY_RULES = (
    "negative_shown",
    "refund_fields_partial",
    "month_date_mismatch",
    "positive_reversal",
    "reversal_month_mismatch",
)


def quality_violations(ledger: DataFrame) -> DataFrame:
    """Violating rows per (month, rule) of the ledger's own rules."""
    reversal = F.col("shipping_presentment_original").isNull()
    order_row = ~reversal
    fields = [F.col(c).isNull() for c in ("same_month_refund_date", "same_month_refund_yyyymm", "same_month_refund_amount_presentment")]
    all_null = fields[0] & fields[1] & fields[2]
    none_null = ~fields[0] & ~fields[1] & ~fields[2]
    date = F.col("order_date")
    date_month = F.concat(F.substring(date, 7, 4), F.substring(date, 4, 2))
    negative = (
        (F.col("shown_gross_presentment") < 0) | (F.col("shown_tax_presentment") < 0) | (F.col("shown_net_presentment") < 0)
    )
    checks = [
        (order_row & negative, "negative_shown"),
        (order_row & ~all_null & ~none_null, "refund_fields_partial"),
        (order_row & ~date_month.eqNullSafe(F.col("order_month_yyyymm")), "month_date_mismatch"),
        (reversal & (F.col("shown_gross_presentment") > 0), "positive_reversal"),
        (
            reversal
            & (
                F.col("same_month_refund_yyyymm").isNull()
                | (F.col("same_month_refund_yyyymm") != F.col("order_month_yyyymm"))
            ),
            "reversal_month_mismatch",
        ),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(rule)) for c, rule in checks]))
    rows = ledger.select("order_month_yyyymm", F.explode(broken).alias("rule"))
    return rows.groupBy("order_month_yyyymm", "rule").agg(F.count(F.lit(1)).alias("violations"))


def ledger_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_violations(history(spark, data_dir))


def country_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_countries(history(spark, data_dir)).select(*LEDGER_COLUMNS)


def exclude_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_flag(history(spark, data_dir))


def _history_months(spark: SparkSession, data_dir: str, months) -> DataFrame:
    return history(spark, data_dir).where(F.col("order_month_yyyymm").isin(list(months)))


def sales_summary_month(spark: SparkSession, data_dir: str, month: str = HISTORY_MONTH) -> DataFrame:
    return sales_summary(_history_months(spark, data_dir, [month]))


def sales_summary_multi_month(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = HISTORY_SUMMARY_MONTHS
) -> DataFrame:
    return sales_summary(_history_months(spark, data_dir, months))


def sales_summary_merge_other(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = HISTORY_SUMMARY_MONTHS
) -> DataFrame:
    return sales_summary(_history_months(spark, data_dir, months), merge_other=True)


def close_control(ledger: DataFrame) -> DataFrame:
    """Control figures per ledger month: row counts, shown totals, orders refunded to zero, refunded orders."""
    order_row = F.col("shipping_presentment_original").isNotNull()
    return ledger.groupBy("order_month_yyyymm").agg(
        F.count(F.when(order_row, 1)).alias("order_rows"),
        F.count(F.when(~order_row, 1)).alias("reversal_rows"),
        F.sum("shown_gross_presentment").cast(TOTAL).alias("gross"),
        F.sum("shown_tax_presentment").cast(TOTAL).alias("tax"),
        F.sum("shown_net_presentment").cast(TOTAL).alias("net"),
        F.count_if((F.col("gross_presentment_original") > 0) & (F.col("shown_gross_presentment") == 0)).alias(
            "zero_gross_orders"
        ),
        F.count(F.when(order_row & F.col("same_month_refund_date").isNotNull(), 1)).alias("refunded_orders"),
    )


def ledger_close_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control figures of every month's ledger built from the feed, for sign-off of a close."""
    return close_control(all_months_ledger(spark, data_dir))


def us_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """US ledger sales by month, state and currency over every month."""
    led = all_months_ledger(spark, data_dir).where(F.col("shipping_country_code") == "US")
    return led.groupBy("order_month_yyyymm", "shipping_state_code", "payment_currency").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.sum("shown_tax_presentment").cast(TOTAL).alias("tax"),
        F.sum("shown_gross_presentment").cast(TOTAL).alias("gross"),
        F.sum("shown_net_presentment").cast(TOTAL).alias("net"),
    )


def gateway_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shown gross by month, payment gateway and currency; a row counts under each gateway it names."""
    led = all_months_ledger(spark, data_dir)
    names = F.col("payment_gateway_names")
    gateways = F.when(F.coalesce(F.array_size(names), F.lit(0)) > 0, F.array_distinct(names)).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    rows = led.select("order_month_yyyymm", "payment_currency", "shown_gross_presentment", F.explode(gateways).alias("gateway"))
    return rows.groupBy("order_month_yyyymm", "gateway", "payment_currency").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("shown_gross_presentment").cast(TOTAL).alias("gross")
    )


def yoy_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shown gross per calendar month, country label and currency: stored 2024 against built 2025."""
    months_2024 = [f"2024{m:02d}" for m in range(1, 11)]
    months_2025 = [f"2025{m:02d}" for m in range(1, 11)]
    old = history(spark, data_dir).where(F.col("order_month_yyyymm").isin(months_2024)).withColumn("_year", F.lit(2024))
    new = build_ledger(orders(spark, data_dir), months_2025).withColumn("_year", F.lit(2025))
    cols = ["order_month_yyyymm", "shipping_country_code", "payment_currency", "shown_gross_presentment", "is_choose_tag", "_year"]
    rows = exclude_flag(old.select(*cols).unionByName(new.select(*cols)))
    rows = rows.select(
        F.substring("order_month_yyyymm", 5, 2).alias("month_of_year"),
        country_label(F.col("shipping_country_code")).alias("shipping_country_code"),
        "payment_currency",
        "shown_gross_presentment",
        "_year",
    )
    g = F.col("shown_gross_presentment")
    return rows.groupBy("month_of_year", "shipping_country_code", "payment_currency").agg(
        F.sum(F.when(F.col("_year") == 2024, g)).cast(TOTAL).alias("gross_2024"),
        F.sum(F.when(F.col("_year") == 2025, g)).cast(TOTAL).alias("gross_2025"),
    )
