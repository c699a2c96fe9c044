"""Closing months on schedule, and what late deliveries change in months already closed.

A month is closed *as of* an instant: only deliveries that had arrived by then
count. Stored months stay in one ledger store, which a caller can keep and
close further months into. Every version of an order is current from its own
delivery to the next one, so all scheduled closes come out of a single pass over
the feed, however many months there are.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.functions.money import TOTAL
from monthclose.operators.ledger import LEDGER_COLUMNS, is_reversal, sales_ledger
from monthclose.plans.orders import TARGET_MONTH, feed
from monthclose.session import new_run_dir
from monthclose.sources.feed import current_orders, parse_deliveries
from monthclose.sources.ledger_store import PARTITION, close_months, read_ledger

#: Months close at midnight UTC on this day of the month after.
CLOSING_DAY = 5


def closing_time(month: Column) -> Column:
    """When ``month`` (``yyyyMM``) first closes."""
    first = F.make_date(F.substring(month, 1, 4).cast("int"), F.substring(month, 5, 2).cast("int"), F.lit(1))
    return F.timestamp_seconds(F.unix_date(F.date_add(F.add_months(first, 1), CLOSING_DAY - 1)).cast("bigint") * 86400)


def ledgers_of_versions(raw: DataFrame) -> DataFrame:
    """Ledger rows of every readable delivery, with the time ``_from`` which and ``_until`` which it is current.

    Of identical deliveries only one is current for any time at all.
    """
    until = F.expr("lead(synced_at) OVER (PARTITION BY order_id ORDER BY synced_at)")
    spans = raw.withColumn("_until", until).where("_until IS NULL OR _until > synced_at")
    typed = parse_deliveries(spans, keep=["_until"]).where(F.col("reason").isNull())
    return sales_ledger(typed.withColumn("_from", F.col("synced_at")), keep=["_from", "_until"])


def current_at(time: Column) -> Column:
    """Whether a version is the latest one that arrived before ``time``."""
    return (F.col("_from") < time) & (F.col("_until").isNull() | (F.col("_until") >= time))


def month_totals(ledger: DataFrame, name: str) -> DataFrame:
    amounts = {"tax": "shown_tax_presentment", "gross": "shown_gross_presentment", "net": "shown_net_presentment"}
    sums = [F.sum(column).cast(TOTAL).alias(f"{name}_{measure}") for measure, column in amounts.items()]
    return ledger.groupBy(PARTITION, "payment_currency").agg(F.count("*").alias(f"{name}_rows"), *sums)


def restate_closed_months(raw: DataFrame, store: str, run_dir: str) -> DataFrame:
    """Close every month on schedule into ``store``, then close all again on the whole feed; compare the totals.

    The first totals are read from the stored months before these are replaced.
    Months of the store that the feed has no rows for stay as they are.
    """
    spark = raw.sparkSession
    versions = os.path.join(run_dir, "versions")
    ledgers_of_versions(raw).write.parquet(versions)
    rows = spark.read.parquet(versions)
    months = [row[0] for row in rows.select(PARTITION).distinct().collect()]
    totals = None
    for name, wanted in (("first", current_at(closing_time(F.col(PARTITION)))), ("final", F.col("_until").isNull())):
        close_months(rows.where(wanted).select(*LEDGER_COLUMNS), store, months)
        path = os.path.join(run_dir, name)
        stored = read_ledger(spark, store, months) if months else rows.select(*LEDGER_COLUMNS)
        month_totals(stored, name).write.parquet(path)
        found = spark.read.parquet(path)
        totals = found if totals is None else totals.unionByName(found, allowMissingColumns=True)
    columns = [f"{name}_{measure}" for name in ("first", "final") for measure in ("rows", "tax", "gross", "net")]
    kind = lambda column: "bigint" if column.endswith("_rows") else TOTAL
    compared = totals.groupBy(PARTITION, "payment_currency").agg(
        *(F.coalesce(F.max(column), F.lit(0)).cast(kind(column)).alias(column) for column in columns)
    )
    return compared.withColumn("gross_change", (F.col("final_gross") - F.col("first_gross")).cast(TOTAL))


def closed_month_restatement(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How each month's totals moved between its scheduled close and a close with all late deliveries.

    ``store`` names a ledger store to keep; without it a new one is made.
    """
    run = new_run_dir(spark, "restatement")
    return restate_closed_months(feed(spark, data_dir), store or os.path.join(run, "ledger"), run)


def compare_ledgers(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Added, removed and changed rows between two ledgers of the same month.

    Order rows are matched by ``order_id``. Reversal rows have no key, so equal
    ones are counted, and each copy that one side has beyond the other is a row.
    """
    shown = ("gross", "tax", "net")

    def amounts(side: str, row: str | None) -> list[Column]:
        return [(F.col(f"{row}.shown_{name}_presentment") if row else F.lit(None).cast("decimal(18,4)")).alias(f"{side}_{name}") for name in shown]

    whole = F.struct(*LEDGER_COLUMNS)
    keyed = lambda ledger, name: ledger.where(~is_reversal()).select("order_id", whole.alias(name))
    pairs = keyed(stored, "old").join(keyed(new, "new"), "order_id", "full")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in LEDGER_COLUMNS)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    orders = pairs.select(
        change.alias("change"),
        F.lit("order").alias("row_type"),
        "order_id",
        *amounts("stored", "old"),
        *amounts("new", "new"),
        F.when(change == "changed", differing).alias("changed_columns"),
    ).where("change IS NOT NULL")

    copies = lambda ledger, count: ledger.where(is_reversal()).select(whole.alias("row"), F.lit(count).alias("count"))
    surplus = copies(new, 1).unionAll(copies(stored, -1)).groupBy("row").agg(F.sum("count").alias("surplus")).where("surplus <> 0")
    each = surplus.select("row", "surplus", F.explode(F.expr("sequence(1, abs(surplus))")))
    side = lambda name, wanted: [F.when(wanted, amount).alias(f"{name}_{part}") for part, amount in zip(shown, amounts(name, "row"))]
    reversals = each.select(
        F.when(F.col("surplus") > 0, "added").otherwise("removed").alias("change"),
        F.lit("reversal").alias("row_type"),
        "row.order_id",
        *side("stored", F.col("surplus") < 0),
        *side("new", F.col("surplus") > 0),
        F.lit(None).cast("array<string>").alias("changed_columns"),
    )
    return orders.unionAll(reversals)


def close_month_diff(spark: SparkSession, data_dir: str, month: str = TARGET_MONTH, store: str | None = None) -> DataFrame:
    """What closing ``month`` again would change, for review before the stored month is replaced.

    The month is first closed as of its closing time into ``store``, or into a new
    store. Comparing leaves the stored month as it is.
    """
    raw = feed(spark, data_dir)
    store = store or os.path.join(new_run_dir(spark, "close_diff"), "ledger")
    after = dt.date(int(month[:4]) + int(month[4:]) // 12, int(month[4:]) % 12 + 1, CLOSING_DAY)
    closing = F.timestamp_seconds(F.lit((after - dt.date(1970, 1, 1)).days * 86400))
    close_months(sales_ledger(current_orders(raw.where(F.col("synced_at") < closing)), [month]), store, [month])
    return compare_ledgers(read_ledger(spark, store, [month]), sales_ledger(current_orders(raw), [month]))
