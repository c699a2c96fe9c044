"""Running totals and monthly ledgers that follow the order feed batch by batch.

* Running totals: each batch appends what its orders add to their month's
  totals. The latest version of an order counts when the totals are read, so a
  newer version replaces an older one and a late older delivery changes nothing.
* Monthly ledgers: a changed order can touch its own month and the months of
  its old and new refunds. Its old rows are found in the stored ledger; only the
  touched months are written again, each as the stored rows of other orders and
  the changed orders' new rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from monthclose.functions.money import TOTAL
from monthclose.operators.ledger import LEDGER_SCHEMA, sales_ledger
from monthclose.operators.orders import with_attributes, with_original_amounts
from monthclose.sources.feed import latest_deliveries, parse_deliveries
from monthclose.sources.ledger_store import PARTITION, read_ledger, write_ledger_month, write_ledger_months
from monthclose.streaming.feed_stream import FEED_SCHEMA, append_batch, read_batches

SHARE_SCHEMA = "order_id bigint, synced_at timestamp, order_month_yyyymm string, payment_currency string, gross decimal(18,4)"
ARRIVAL_SCHEMA = "order_id bigint, synced_at timestamp"


def update_totals(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append each delivered order's share of the totals; unreadable documents have no month and no share."""
    orders = with_original_amounts(with_attributes(parse_deliveries(latest_deliveries(batch))))
    month = F.when(F.col("reason").isNull(), F.col("order_month_yyyymm")).alias("order_month_yyyymm")
    shares = orders.select("order_id", "synced_at", month, "payment_currency", F.col("gross_presentment_original").alias("gross"))
    append_batch(shares, root, "shares", batch_id)


def latest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders and original gross per month and payment currency, by the latest version of each order."""
    current = latest_deliveries(read_batches(spark, root, "shares", SHARE_SCHEMA)).where("order_month_yyyymm IS NOT NULL")
    return current.groupBy("order_month_yyyymm", "payment_currency").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("gross"), F.lit(0)).cast(TOTAL).alias("gross")
    )


def changed_orders(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The batch's deliveries that are newer than all earlier ones of their order, stored as ``changes``."""
    spark = batch.sparkSession
    earlier = read_batches(spark, root, "arrivals", ARRIVAL_SCHEMA, before=batch_id)
    newest = earlier.groupBy("order_id").agg(F.max("synced_at").alias("newest"))
    latest = latest_deliveries(batch).join(newest, "order_id", "left").where("newest IS NULL OR synced_at > newest")
    append_batch(latest.select("order_id", "raw_json", "customer_id", "synced_at"), root, "changes", batch_id)
    append_batch(batch.select("order_id", "synced_at"), root, "arrivals", batch_id)
    return spark.read.schema(FEED_SCHEMA).parquet(os.path.join(root, "changes", f"batch={batch_id}"))


def _stored(spark: SparkSession, store: str) -> DataFrame:
    try:
        return read_ledger(spark, store)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _staged_months(spark: SparkSession, path: str) -> list[str]:
    try:
        return sorted(row.month for row in spark.read.schema("month string").parquet(path).collect())
    except AnalysisException:
        return []


def refresh_ledger(batch: DataFrame, batch_id: int, root: str, store: str) -> list[str]:
    """Rewrite the stored months the batch's changed orders touch; returns those months.

    The new months are staged in full before the store changes. A batch that is
    replayed after a stop publishes what was staged, since by then the store
    may lack the month that was being replaced.
    """
    spark = batch.sparkSession
    unreadable = parse_deliveries(batch).where(F.col("reason").isNotNull())
    append_batch(unreadable.select("order_id", "synced_at", "reason"), root, "quarantine", batch_id)
    staging = os.path.join(root, "ledger_staging", f"batch={batch_id}")
    done = os.path.join(root, "ledger_staged", f"batch={batch_id}")
    touched = _staged_months(spark, done)
    if not touched:
        changes = changed_orders(batch, batch_id, root)
        new_rows = sales_ledger(parse_deliveries(changes).where(F.col("reason").isNull()).drop("reason"), None)
        ids, stored = changes.select("order_id"), _stored(spark, store)
        old_months = stored.join(ids, "order_id", "left_semi").select(PARTITION)
        touched = sorted(row[PARTITION] for row in old_months.unionByName(new_rows.select(PARTITION)).distinct().collect())
        if not touched:
            return []
        kept = stored.where(F.col(PARTITION).isin(touched)).join(ids, "order_id", "left_anti")
        kept.unionByName(new_rows).write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
        spark.createDataFrame([(month,) for month in touched], "month string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(done)
    staged = read_ledger(spark, staging)
    write_ledger_months(staged, store)
    present = {r[PARTITION] for r in staged.select(PARTITION).distinct().collect()}
    for month in sorted(set(touched) - present):
        write_ledger_month(staged, store, month)
    return touched
