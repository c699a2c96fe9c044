"""Previews for inspecting raw and flat orders.

An unordered ``limit`` may return any rows; passing ``order_by`` makes the
choice deterministic, and Spark plans it as a distributed top-k
(``TakeOrderedAndProject``) rather than a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 1, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows of ``df``, or the first ``n`` by ``order_by``."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def preview_month(
    df: DataFrame, month: str, n: int = 100, order_by: Sequence[str] | None = None, column: str = "mes_yyyymm"
) -> DataFrame:
    """Up to ``n`` rows whose ``column`` equals ``month`` exactly as text."""
    return preview(df.where(F.col(column) == F.lit(month)), n, order_by)
