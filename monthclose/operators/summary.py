"""Ledger summaries by month, country label, currency and tag flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthclose.functions.money import TOTAL
from monthclose.functions.text import MAIN_MARKETS, country_label

SUMMARY_KEYS = (
    "order_month_yyyymm",
    "shipping_country_code",
    "payment_currency",
    "is_rever_tag",
    "is_hannun_tag",
    "is_mirakl_tag",
)


def bucket_countries(df: DataFrame, keep: Iterable[str] = MAIN_MARKETS, column: str = "shipping_country_code") -> DataFrame:
    """Relabel codes outside ``keep`` as XX, keeping NULL; other columns unchanged."""
    return df.withColumn(column, country_label(F.col(column), keep))


def exclude_flag(ledger: DataFrame, flag: str = "is_choose_tag") -> DataFrame:
    """Ledger rows whose ``flag`` is 0."""
    return ledger.where(F.col(flag) == 0)


def sales_summary(ledger: DataFrame, merge_other: bool = False, keep: Iterable[str] = MAIN_MARKETS) -> DataFrame:
    """Shown tax, gross and net by the six summary keys, choose-tagged rows excluded.

    By default the country is relabelled after grouping, as the established summaries are, so
    two minor countries give two ``XX`` rows with equal keys.
    ``merge_other=True`` relabels first and merges them.
    """
    rows = exclude_flag(ledger)
    if merge_other:
        rows = bucket_countries(rows, keep)
    summary = rows.groupBy(*SUMMARY_KEYS).agg(
        F.sum("shown_tax_presentment").cast(TOTAL).alias("tax"),
        F.sum("shown_gross_presentment").cast(TOTAL).alias("gross"),
        F.sum("shown_net_presentment").cast(TOTAL).alias("net"),
    )
    if not merge_other:
        summary = bucket_countries(summary, keep)
    return summary.select(*SUMMARY_KEYS, "tax", "gross", "net")
