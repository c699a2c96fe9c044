"""The month-partitioned ledger store.

A store is a Parquet dataset under ``root`` partitioned by
``order_month_yyyymm``. Writing a month replaces exactly that month's
directory, so a rerun is idempotent, an empty result clears the month, and
other months are untouched. Reads use the explicit ledger schema, keep the
month as text and prune to the requested months.

Writes first ``rebalance`` the rows (by month when several months are written):
with adaptive execution each writing task then holds rows of one month at
about the advisory partition size, and skewed months are split, so a large
close produces a few well-sized files per month instead of one small file per
month from every upstream task.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from monthclose.operators.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA

PARTITION = "order_month_yyyymm"


def month_path(root: str, month: str) -> str:
    return os.path.join(root, f"{PARTITION}={month}")


def write_ledger_month(ledger: DataFrame, root: str, month: str) -> None:
    """Replace month ``month`` of the store with the ledger rows of that month."""
    rows = ledger.where(F.col(PARTITION) == F.lit(month)).drop(PARTITION).hint("rebalance")
    rows.write.mode("overwrite").parquet(month_path(root, month))


def write_ledger_months(ledger: DataFrame, root: str) -> None:
    """Replace the months present in ``ledger``; other stored months stay as they are."""
    (
        ledger.hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(root)
    )


def stored_months(spark: SparkSession, root: str) -> list[str]:
    """The months that have rows in the store, which may not exist yet."""
    try:
        rows = read_ledger(spark, root).select(PARTITION).distinct().collect()
    except AnalysisException:
        return []
    return sorted(row[PARTITION] for row in rows)


def close_months(ledger: DataFrame, root: str, months: Iterable[str]) -> None:
    """Make the store hold exactly ``ledger`` for ``months``; other stored months stay as they are.

    ``ledger`` must not read the store. A month without rows is cleared.
    """
    months = set(months)
    write_ledger_months(ledger.where(F.col(PARTITION).isin(sorted(months))), root)
    present = {row[PARTITION] for row in ledger.select(PARTITION).distinct().collect()}
    for month in sorted(months.intersection(stored_months(ledger.sparkSession, root)) - present):
        write_ledger_month(ledger, root, month)


def replace_ledger(ledger: DataFrame, root: str) -> None:
    """Replace the whole store with ``ledger``, one partition per month."""
    (
        ledger.hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION)
        .parquet(root)
    )


def read_ledger(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    """Stored ledger rows of ``months`` (all when None), in ledger column order."""
    stored = spark.read.schema(LEDGER_SCHEMA).option("basePath", root).parquet(root)
    if months is not None:
        stored = stored.where(F.col(PARTITION).isin(sorted(set(months))))
    return stored.select(*LEDGER_COLUMNS)


def read_ledger_history(history: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Rows of an unpartitioned ledger table restricted to ``months``."""
    if months is not None:
        history = history.where(F.col(PARTITION).isin(sorted(set(months))))
    return history.select(*LEDGER_COLUMNS)
