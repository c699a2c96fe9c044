"""The streaming jobs give the batch results whatever the batch boundaries.

The feed of sf0.001 is landed as several files in ``synced_at`` order, except
that a few old deliveries are held back to the last file (late arrivals with
older versions). The stream is stopped after the first files and restarted
once the rest have landed.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from monthclose.operators.ledger import sales_ledger
from monthclose.operators.orders import with_attributes, with_original_amounts
from monthclose.plans import streams
from monthclose.sources.feed import current_orders, latest_versions
from monthclose.sources.ledger_store import read_ledger
from monthclose.streaming.derived import latest_totals, refresh_ledger, update_totals
from monthclose.streaming.feed_stream import append_deliveries, read_current_orders, run_feed_stream
from tests.support import multiset_diff, spark_rows

FILES = 4


def land(raw, landing: str, first: int, last: int) -> None:
    """Write files ``first`` to ``last - 1`` of the feed into ``landing``."""
    ranked = raw.withColumn("_n", F.row_number().over(Window.orderBy("synced_at", "order_id")) - 1)
    total = raw.count()
    late = F.col("_n") % 17 == 3
    part = F.when(late, F.lit(FILES - 1)).otherwise((F.col("_n") * FILES / total).cast("int"))
    ranked = ranked.withColumn("_file", part)
    for i in range(first, last):
        (
            ranked.where(F.col("_file") == i)
            .drop("_n", "_file")
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(os.path.join(landing, f"part{i}"))
        )


@pytest.fixture(scope="module")
def streamed(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "json_orders.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, root = os.path.join(work, "landing"), os.path.join(work, "table")
    store = os.path.join(work, "ledger")

    def process(batch, batch_id, root_):
        append_deliveries(batch, batch_id, root_)
        update_totals(batch, batch_id, root_)
        refresh_ledger(batch, batch_id, root_, store)

    land(raw, landing, 0, 2)
    run_feed_stream(spark, os.path.join(landing, "*"), root, process, max_files_per_trigger=1)
    land(raw, landing, 2, FILES)
    run_feed_stream(spark, os.path.join(landing, "*"), root, process, max_files_per_trigger=1)
    return raw, root, store


def test_current_orders_equal_latest_versions(spark, streamed):
    raw, root, _ = streamed
    got = spark_rows(read_current_orders(spark, root))
    assert not multiset_diff(got, spark_rows(latest_versions(raw)))


def test_running_totals_equal_batch_totals(spark, streamed):
    raw, root, _ = streamed
    o = with_original_amounts(with_attributes(current_orders(raw))).where(F.col("created_at").isNotNull())
    want = o.groupBy("order_month_yyyymm", "payment_currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("gross_presentment_original"), F.lit(0)).cast("decimal(28,4)").alias("gross"),
    )
    got = latest_totals(spark, root).select("order_month_yyyymm", "payment_currency", "orders", "gross")
    assert not multiset_diff(spark_rows(got), spark_rows(want))


def test_refreshed_ledger_equals_full_close(spark, streamed):
    raw, _, store = streamed
    want = sales_ledger(current_orders(raw), None)
    assert not multiset_diff(spark_rows(read_ledger(spark, store)), spark_rows(want))


def test_replayed_batch_changes_nothing(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "json_orders.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append_deliveries(raw.where(F.col("order_id") % 2 == 0), 0, root)
    append_deliveries(raw, 1, root)
    once = spark_rows(read_current_orders(spark, root))
    append_deliveries(raw, 1, root)
    assert not multiset_diff(spark_rows(read_current_orders(spark, root)), once)


def test_a_job_resumes_in_its_folder_and_writes_new_deliveries_only(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "json_orders.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed, store = os.path.join(work, "json_orders.parquet"), os.path.join(work, "store")
    few = F.col("order_id") % 50 == 0
    raw.where(~few).write.parquet(feed)
    streams.ingest_order_feed(spark, work, store)
    raw.where(few).write.mode("append").parquet(feed)
    table = streams.ingest_order_feed(spark, work, store)
    assert not multiset_diff(spark_rows(table), spark_rows(latest_versions(raw)))
    last = spark.read.parquet(os.path.join(store, "deliveries", "batch=1"))
    assert last.count() == raw.where(few).count()
