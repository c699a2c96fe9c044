"""Incremental ingestion of the order feed with Structured Streaming.

The feed is read as a file stream, and each micro-batch is appended to the
tables it feeds: its rows go to a folder named by the batch's id. A batch thus
writes its own rows only, and one that Spark repeats after a stop writes the
same folder again, so every delivery counts once. Which delivery of an order is
the latest is decided when a table is read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from monthclose.sources.feed import latest_versions

FEED_SCHEMA = "order_id bigint, raw_json string, customer_id bigint, synced_at timestamp"
DELIVERIES = "deliveries"


def append_batch(rows: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Store ``rows`` as the part of ``table`` that came with batch ``batch_id``."""
    rows.write.mode("overwrite").parquet(os.path.join(root, table, f"batch={batch_id}"))


def read_batches(spark: SparkSession, root: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All appended rows, or those of batches before ``before``; none if nothing was written yet."""
    try:
        rows = spark.read.schema(f"{schema}, batch bigint").parquet(os.path.join(root, table))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def append_deliveries(batch: DataFrame, batch_id: int, root: str) -> None:
    append_batch(batch, root, DELIVERIES, batch_id)


def read_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current-orders table: latest delivery per order with version and delivery counts."""
    return latest_versions(read_batches(spark, root, DELIVERIES, FEED_SCHEMA))


def run_feed_stream(
    spark: SparkSession,
    source: str,
    root: str,
    process: Callable[[DataFrame, int, str], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Give every delivery available under ``source`` to ``process(batch, batch_id, root)`` and stop.

    Progress is kept in ``<root>/checkpoint``, so a later call resumes after
    the last committed batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda batch, batch_id: process(batch, batch_id, root))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
