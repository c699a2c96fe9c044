"""Reports in the shop currency, VAT returns and sales-tax thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthclose.functions.money import MONEY, TOTAL
from monthclose.functions.text import country_label, zip_number
from monthclose.operators.exchange import in_shop_currency, with_exchange_rate
from monthclose.operators.ledger import booking_date, sales_ledger
from monthclose.operators.orders import with_attributes, with_original_amounts
from monthclose.operators.refunds import explode_refunds
from monthclose.operators.summary import exclude_flag
from monthclose.operators.vat import valid_vat_rates, with_vat_rate
from monthclose.plans.orders import TARGET_MONTH, orders
from monthclose.plans.vat import LOAD_DATE, submitted_rates
from monthclose.sources.tables import read_table


def shop_currency_summary(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Tax, gross and net in the shop currency per month and country label, without choose-tagged rows.

    Each row is converted at the rate of its booking date and rounded, then
    summed. Rows without a rate are counted and left out of the sums.
    """
    rows = with_exchange_rate(exclude_flag(ledger), rates, booking_date())
    amounts = {name: in_shop_currency(f"shown_{name}_presentment") for name in ("tax", "gross", "net")}
    return (
        rows.withColumn("shipping_country_code", country_label(F.col("shipping_country_code")))
        .groupBy("order_month_yyyymm", "shipping_country_code")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(F.col("rate_to_shop").isNull()).alias("unconverted_rows"),
            *(F.sum(amount).cast(TOTAL).alias(f"{name}_eur") for name, amount in amounts.items()),
        )
    )


def sales_summary_shop_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's sales per country in the shop currency, across all payment currencies."""
    return shop_currency_summary(sales_ledger(orders(spark, data_dir)), read_table(spark, data_dir, "exchange_rates"))


def ledger_with_vat(current: DataFrame, vat_rates: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Ledger rows with ``zip_number``, the standard rate there, the tax it implies and the booked tax beyond that.

    Shown gross includes tax, so the implied tax is gross x rate / (1 + rate),
    rounded once to 4 decimals with halves away from zero. No rate, or one of
    -1, implies no tax amount.
    """
    numbered = current.withColumn("zip_number", zip_number(F.col("zip")))
    rows = with_vat_rate(sales_ledger(numbered, months, keep=["zip_number"]), vat_rates)
    rate = F.col("standard_rate")
    implied = F.when(rate != -1, F.round(F.try_divide(F.col("shown_gross_presentment") * rate, 1 + rate), 4).cast(MONEY))
    return rows.withColumn("implied_tax", implied).withColumn(
        "tax_difference", (F.col("shown_tax_presentment") - F.col("implied_tax")).cast(MONEY)
    )


def _rated_ledger(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    return ledger_with_vat(orders(spark, data_dir), valid_vat_rates(submitted_rates(spark, data_dir), LOAD_DATE), months)


def ledger_with_vat_rate(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH) -> DataFrame:
    """The month's ledger rows with the tax that the VAT table implies, to check the booked tax."""
    return _rated_ledger(spark, data_dir, [month]).select(
        "order_id",
        "order_name",
        "order_month_yyyymm",
        "order_date",
        "same_month_refund_date",
        "shipping_country_code",
        "zip_number",
        "payment_currency",
        "tax_rate",
        "shown_gross_presentment",
        "shown_tax_presentment",
        "standard_rate",
        "implied_tax",
        "tax_difference",
    )


def vat_return(rated: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Sales, booked tax and due tax in the shop currency per quarter, country and standard rate.

    A reversal row lowers the quarter of its refund. Rows without an exchange rate
    are counted and left out of the sums; countries without a VAT rate stay.
    """
    month = F.col("order_month_yyyymm")
    quarter = F.concat(F.substring(month, 1, 4), F.lit("Q"), F.ceil(F.substring(month, 5, 2).cast("int") / 3).cast("string"))
    amounts = {"gross_eur": "shown_gross_presentment", "booked_tax_eur": "shown_tax_presentment", "due_tax_eur": "implied_tax"}
    return (
        with_exchange_rate(rated, exchange_rates, booking_date())
        .groupBy(quarter.alias("quarter"), "shipping_country_code", "standard_rate")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(F.col("rate_to_shop").isNull()).alias("unconverted_rows"),
            *(F.sum(in_shop_currency(amount)).cast(TOTAL).alias(name) for name, amount in amounts.items()),
        )
    )


def quarterly_vat_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly VAT return of every month's ledger."""
    return vat_return(_rated_ledger(spark, data_dir), read_table(spark, data_dir, "exchange_rates"))


def exchange_result(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """What refunds cost at their own day's exchange rate beside their order's, per refund month and currency.

    A gain is positive. Refunds that lack one of the two rates are counted and left
    out of the sums.
    """
    refunds = explode_refunds(orders).where("refund_created_at IS NOT NULL AND order_created_at IS NOT NULL")
    values = {"order_value_eur": "order_created_at", "refund_value_eur": "refund_created_at"}
    for name, time in values.items():
        refunds = with_exchange_rate(refunds, rates, F.to_date(time)).withColumn(name, in_shop_currency("refund_amount")).drop("rate_to_shop")
    converted = F.col("order_value_eur").isNotNull() & F.col("refund_value_eur").isNotNull()
    totals = refunds.groupBy("refund_month_yyyymm", "payment_currency").agg(
        F.count("*").alias("refunds"),
        F.count_if(~converted).alias("unconverted_refunds"),
        *(F.sum(F.when(converted, F.col(name))).cast(TOTAL).alias(name) for name in values),
    )
    return totals.withColumn("exchange_result_eur", (F.col("order_value_eur") - F.col("refund_value_eur")).cast(TOTAL))


def refund_exchange_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the shop gains or loses because refunds are paid at another rate than their orders were."""
    return exchange_result(orders(spark, data_dir), read_table(spark, data_dir, "exchange_rates"))


#: ``net`` in dollars with 4 decimals, halves away from zero, in whole numbers so that nothing is rounded twice.
IN_DOLLARS_SQL = """CASE WHEN payment_currency = 'USD' THEN net ELSE CAST(sign(net) AS INT) * CAST(0.0001 *
  ((2 * CAST(abs(net) * 10000 AS DECIMAL(18,0)) * CAST(own_rate * 100000000 AS DECIMAL(14,0)) + CAST(dollar_rate * 100000000 AS DECIMAL(14,0)))
  div (2 * CAST(dollar_rate * 100000000 AS DECIMAL(14,0)))) AS DECIMAL(18,4)) END"""


def sales_tax_thresholds(orders: DataFrame, rates: DataFrame, amount: int = 100_000, count: int = 200) -> DataFrame:
    """Each US state's orders and net sales per year, and the order that reached ``amount`` dollars or ``count`` orders.

    The threshold is reached within the first ``count`` orders of a year or not at
    all, so only these are put in order, however many a state has. Orders without
    an amount or a rate count with 0 dollars.
    """
    sold = with_original_amounts(with_attributes(orders)).where("created_at IS NOT NULL AND country_code = 'US'").select(
        F.lpad(F.year("created_at").cast("string"), 4, "0").alias("year"),
        "shipping_state_code",
        "order_id",
        "created_at",
        "payment_currency",
        F.col("net_presentment_original").alias("net"),
        F.lit("USD").alias("dollar"),
    )
    for name, currency in {"own_rate": "payment_currency", "dollar_rate": "dollar"}.items():
        sold = with_exchange_rate(sold, rates, F.to_date("created_at"), currency).withColumnRenamed("rate_to_shop", name)
    valued = sold.withColumn("usd", F.coalesce(F.expr(IN_DOLLARS_SQL), F.lit(0)).cast(MONEY))
    in_order = Window.partitionBy("year", "shipping_state_code").orderBy("created_at", "order_id")
    first = valued.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= count)
    running = first.withColumn("running", F.sum("usd").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    reached = (
        running.where((F.col("running") >= amount) | (F.col("place") == count))
        .groupBy(F.col("year").alias("_year"), F.col("shipping_state_code").alias("_state"))
        .agg(F.min(F.struct("place", "order_id", "created_at")).alias("at"))
    )
    totals = valued.groupBy("year", "shipping_state_code").agg(F.count("*").alias("orders"), F.sum("usd").cast(TOTAL).alias("net_usd"))
    same = (F.col("year") == F.col("_year")) & F.col("shipping_state_code").eqNullSafe(F.col("_state"))
    return totals.join(reached, same, "left").select(
        "year",
        "shipping_state_code",
        "orders",
        "net_usd",
        F.col("at.order_id").alias("reached_order_id"),
        F.to_date("at.created_at").alias("reached_date"),
    )


def us_state_tax_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each US state's sales reached the usual threshold for registering for sales tax."""
    return sales_tax_thresholds(orders(spark, data_dir), read_table(spark, data_dir, "exchange_rates"))
