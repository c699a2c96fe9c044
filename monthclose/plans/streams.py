"""Streaming jobs over the order feed.

Each job streams ``json_orders`` from the data folder with Structured
Streaming until all available deliveries are processed, and returns the table it
keeps. Table and progress are in the folder ``store``: a later call with the same
folder takes up new deliveries only. Without one, the job starts afresh in a new
folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from monthclose.operators.ledger import LEDGER_SCHEMA
from monthclose.session import new_run_dir
from monthclose.sources.ledger_store import read_ledger
from monthclose.streaming.derived import latest_totals, refresh_ledger, update_totals
from monthclose.streaming.feed_stream import append_deliveries, read_current_orders, run_feed_stream


def feed_stream_source(data_dir: str, name: str = "json_orders") -> str:
    """A glob matching exactly ``<data_dir>/<name>.parquet``, usable as a file stream source."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def ingest_order_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the feed into the current-orders table and return that table."""
    root = store or new_run_dir(spark, "ingest")
    run_feed_stream(spark, feed_stream_source(data_dir), root, append_deliveries)
    return read_current_orders(spark, root)


def stream_month_running_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the feed and keep order counts and original gross per month and currency."""
    root = store or new_run_dir(spark, "running_totals")
    run_feed_stream(spark, feed_stream_source(data_dir), root, update_totals)
    return latest_totals(spark, root)


def refresh_ledger_on_late_changes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the feed and keep every stored monthly ledger equal to a full close of all rows so far."""
    root = store or new_run_dir(spark, "ledger_refresh")
    ledger = os.path.join(root, "ledger")
    run_feed_stream(
        spark, feed_stream_source(data_dir), root, lambda batch, batch_id, folder: refresh_ledger(batch, batch_id, folder, ledger)
    )
    try:
        return read_ledger(spark, ledger)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)
