"""Order-level rules: month, attributes, tax rate, tags, note and original amounts.

Each rule is one Column expression over the typed current orders of
``monthclose.sources.feed``; the ``with_*`` functions add it to a DataFrame and
the ledger reuses the same expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthclose.functions.clock import ddmmyyyy, yyyymm
from monthclose.functions.money import MONEY, RATE, money_sum_sql, zero
from monthclose.functions.text import TAG_KEYWORDS, TAX_EXCLUSIVE_COUNTRIES, clean_note, tag_flag


def order_month() -> Column:
    """Creation month ``yyyyMM`` of the wall-clock ``created_at``."""
    return yyyymm(F.col("created_at"))


def order_date() -> Column:
    return ddmmyyyy(F.col("created_at"))


def payment_currency() -> Column:
    """The currency the buyer paid in: presentment currency, else the shop currency."""
    return F.coalesce(F.col("presentment_currency"), F.col("currency"))


def state_code() -> Column:
    """Province code, kept for US orders only."""
    return F.when(F.col("country_code") == "US", F.col("province_code"))


def first_tax_rate() -> Column:
    """Rate of the first tax line; 0 when there is none or it is NULL."""
    return F.coalesce(F.get(F.col("tax_rates"), 0), F.lit(0)).cast(RATE)


def shipping_amount() -> Column:
    """Shipping lines at their discounted price, else price minus allocations."""
    line_value = f"coalesce(sl.discounted_price, sl.price - {money_sum_sql('sl.allocations', 'a')})"
    return F.expr(money_sum_sql("shipping_lines", "sl", line_value))


def tag_flags(keywords: dict[str, str] = TAG_KEYWORDS) -> list[Column]:
    """One 0/1 column per ``{flag column: keyword}`` entry."""
    return [tag_flag(F.col("tags"), kw).alias(name) for name, kw in keywords.items()]


def order_note() -> Column:
    return clean_note(F.col("note"), F.col("order_note"))


def gross_original(shipping: Column, tax_exclusive: Iterable[str] = TAX_EXCLUSIVE_COUNTRIES) -> Column:
    """Subtotal plus shipping, plus tax where prices exclude it; NULL subtotal gives NULL."""
    added_tax = F.when(F.col("country_code").isin(list(tax_exclusive)), F.coalesce(F.col("total_tax"), zero()))
    return (F.col("subtotal") + shipping + F.coalesce(added_tax, zero())).cast(MONEY)


def net_original(gross: Column) -> Column:
    return (gross - F.coalesce(F.col("total_tax"), zero())).cast(MONEY)


def in_month(orders: DataFrame, month: str) -> DataFrame:
    """Orders whose wall-clock creation month is ``month`` (``yyyyMM``)."""
    return orders.where(order_month() == F.lit(month))


def with_attributes(orders: DataFrame) -> DataFrame:
    return orders.select(
        "*",
        order_month().alias("order_month_yyyymm"),
        order_date().alias("order_date"),
        F.col("country_code").alias("shipping_country_code"),
        state_code().alias("shipping_state_code"),
        F.col("zip").alias("shipping_zip_code"),
        payment_currency().alias("payment_currency"),
    )


def with_tax_rate(orders: DataFrame) -> DataFrame:
    return orders.withColumn("tax_rate", first_tax_rate())


def with_tag_flags(orders: DataFrame, keywords: dict[str, str] = TAG_KEYWORDS) -> DataFrame:
    return orders.select("*", *tag_flags(keywords))


def with_clean_note(orders: DataFrame) -> DataFrame:
    return orders.withColumn("clean_note", order_note())


def with_shipping(orders: DataFrame) -> DataFrame:
    return orders.withColumn("shipping_presentment_original", shipping_amount())


def with_original_amounts(
    orders: DataFrame, tax_exclusive: Iterable[str] = TAX_EXCLUSIVE_COUNTRIES
) -> DataFrame:
    """Subtotal, shipping, tax, gross and net before refunds."""
    with_ship = with_shipping(orders)
    shipping = F.col("shipping_presentment_original")
    gross = gross_original(shipping, tax_exclusive)
    return with_ship.select(
        "*",
        F.col("subtotal").alias("subtotal_presentment_original"),
        F.col("total_tax").alias("tax_presentment_original"),
        gross.alias("gross_presentment_original"),
        net_original(gross).alias("net_presentment_original"),
    )


def month_order_ids(orders: DataFrame, month: str) -> DataFrame:
    """Distinct ids of the orders created in ``month``."""
    return in_month(orders, month).select("order_id").distinct()
