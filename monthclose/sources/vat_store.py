"""The stored VAT rate table (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthclose.operators.vat import RATE_COLUMNS, RATE_SCHEMA


def write_vat_rates(rates: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store rate rows: ``overwrite`` replaces the table, ``append`` adds a batch."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    rates.select(*RATE_COLUMNS).write.mode(mode).parquet(path)


def read_vat_rates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATE_SCHEMA).parquet(path).select(*RATE_COLUMNS)
