"""VAT jobs: validate and load rate tables, normalise ZIPs, look rates up and audit them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.functions.text import zip_number
from monthclose.operators import vat as vops
from monthclose.operators.orders import first_tax_rate, order_month
from monthclose.plans.orders import orders
from monthclose.session import new_run_dir
from monthclose.sources.tables import read_table
from monthclose.sources.vat_store import read_vat_rates, write_vat_rates

LOAD_DATE = dt.date(2025, 10, 18)
SECOND_BATCH_DATE = dt.date(2025, 10, 19)


def submitted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vat_rates")


def vat_rates_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return vops.validate_vat_rates(submitted_rates(spark, data_dir))


def load_rates(spark: SparkSession, rates: DataFrame, table: str, rejected: str, as_of: dt.date) -> DataFrame:
    """Validate, store the rejected rows with their rule, replace the rate table and read it back."""
    vops.validate_vat_rates(rates).write.mode("overwrite").parquet(rejected)
    write_vat_rates(vops.valid_vat_rates(rates, as_of), table, mode="overwrite")
    return read_vat_rates(spark, table)


def load_vat_rates(spark: SparkSession, data_dir: str, as_of: dt.date = LOAD_DATE) -> DataFrame:
    run = new_run_dir(spark, "vat_load")
    return load_rates(
        spark, submitted_rates(spark, data_dir), os.path.join(run, "vat_rates"), os.path.join(run, "rejected"), as_of
    )


def vat_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table with the default rates, append the validated submitted batch, read back."""
    run = new_run_dir(spark, "vat_batches")
    table = os.path.join(run, "vat_rates")
    write_vat_rates(vops.default_vat_rates(spark, LOAD_DATE), table, mode="overwrite")
    batch = submitted_rates(spark, data_dir)
    vops.validate_vat_rates(batch).write.mode("overwrite").parquet(os.path.join(run, "rejected"))
    write_vat_rates(vops.valid_vat_rates(batch, SECOND_BATCH_DATE), table, mode="append")
    return read_vat_rates(spark, table)


def _zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders(spark, data_dir).select(
        "order_id",
        F.col("country_code").alias("shipping_country_code"),
        F.col("zip").alias("shipping_zip_code"),
        zip_number(F.col("zip")).alias("zip_number"),
        first_tax_rate().alias("tax_rate"),
        order_month().alias("order_month_yyyymm"),
    )


def zip_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zips(spark, data_dir).select("order_id", "shipping_country_code", "shipping_zip_code", "zip_number")


def _lookup(spark: SparkSession, data_dir: str, rates: DataFrame) -> DataFrame:
    return vops.with_vat_rate(_zips(spark, data_dir), rates)


def vat_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = vops.valid_vat_rates(submitted_rates(spark, data_dir), LOAD_DATE)
    return _lookup(spark, data_dir, rates).select("order_id", "shipping_country_code", "zip_number", "standard_rate")


def vat_rate_lookup_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = vops.default_vat_rates(spark, LOAD_DATE)
    return _lookup(spark, data_dir, rates).select("order_id", "shipping_country_code", "zip_number", "standard_rate")


def tax_rate_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose first tax-line rate differs from the standard rate for their country and ZIP."""
    rates = vops.valid_vat_rates(submitted_rates(spark, data_dir), LOAD_DATE)
    looked = _lookup(spark, data_dir, rates).where(F.col("standard_rate").isNotNull())
    return looked.where(F.col("tax_rate") != F.col("standard_rate")).select(
        "order_id",
        "shipping_country_code",
        "zip_number",
        "tax_rate",
        "standard_rate",
        (F.col("tax_rate") - F.col("standard_rate")).cast("decimal(10,6)").alias("difference"),
    )


def vat_rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return vops.coverage_gaps(vops.valid_vat_rates(submitted_rates(spark, data_dir), LOAD_DATE))


def orders_without_vat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and orders without a standard rate, per month and shipping country."""
    rates = vops.valid_vat_rates(submitted_rates(spark, data_dir), LOAD_DATE)
    looked = _lookup(spark, data_dir, rates)
    return looked.groupBy("order_month_yyyymm", "shipping_country_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("standard_rate").isNull(), 1)).alias("orders_without_rate"),
    )
