"""Conversion of payment currencies to the shop currency by the latest published rate.

Rates are published on some days only. Between two of them the earlier one
holds, and the last one holds from its day on. The table is written out day by
day, so a row finds its rate by equality of currency and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthclose.functions.money import MONEY

SHOP_CURRENCY = "EUR"


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per ``currency`` and ``day`` with ``rate_to_eur``, up to the last ``rate_date`` of the table.

    Repeated rows count once.
    """
    known = rates.select("currency", "rate_date", "rate_to_eur").where("currency IS NOT NULL AND rate_date IS NOT NULL").distinct()
    last = known.agg(F.max("rate_date").alias("last_date"))
    following = "lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date)"
    until = known.crossJoin(F.broadcast(last)).selectExpr(
        "currency", "rate_date", "rate_to_eur", f"coalesce(date_sub({following}, 1), last_date) AS until"
    )
    return until.selectExpr("currency", "explode(sequence(rate_date, until)) AS day", "rate_to_eur")


def with_exchange_rate(rows: DataFrame, rates: DataFrame, date: Column, currency: str = "payment_currency") -> DataFrame:
    """Add ``rate_to_shop``: 1 for the shop currency, else the latest rate on or before ``date``.

    NULL without a currency, a date or a rate by then. The last day of the rate
    table stands for all later ones.
    """
    last = rates.agg(F.max("rate_date").alias("_last"))
    days = daily_rates(rates).select(F.col("currency").alias("_currency"), F.col("day").alias("_rate_day"), "rate_to_eur")
    dated = rows.withColumn("_date", date).crossJoin(F.broadcast(last)).withColumn("_day", F.expr("IF(_date > _last, _last, _date)"))
    joined = dated.join(days, (F.col(currency) == F.col("_currency")) & (F.col("_day") == F.col("_rate_day")), "left")
    rate = F.when(F.col(currency) == SHOP_CURRENCY, F.lit(1).cast("decimal(14,8)")).otherwise(F.col("rate_to_eur"))
    return joined.withColumn("rate_to_shop", rate).drop("_date", "_last", "_day", "_currency", "_rate_day", "rate_to_eur")


def in_shop_currency(amount: str) -> Column:
    """``amount`` times the row's rate, rounded to 4 decimals, halves away from zero."""
    return F.round(F.col(amount) * F.col("rate_to_shop"), 4).cast(MONEY)
