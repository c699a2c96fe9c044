"""Streaming tables after stops, empty batches and orders that become unreadable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from monthclose.sources.ledger_store import read_ledger, write_ledger_month
from monthclose.streaming.derived import latest_totals, refresh_ledger, update_totals
from tests.support import spark_rows

FEED = "order_id bigint, raw_json string, customer_id bigint, synced_at timestamp"
ORDER = (
    '{"name": "#1", "created_at": "2025-09-01T10:00:00Z", "currency": "EUR", '
    '"subtotal_price_set": {"presentment_money": {"amount": "10"}}}'
)


def deliveries(spark, *rows):
    return spark.createDataFrame([(order, text, None, dt.datetime(2025, 9, day)) for order, text, day in rows], FEED)


def test_an_empty_batch_between_two_full_ones(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = os.path.join(root, "ledger")
    for number, batch in enumerate([deliveries(spark, (1, ORDER, 2)), deliveries(spark), deliveries(spark, (2, ORDER, 3))]):
        update_totals(batch, number, root)
        refresh_ledger(batch, number, root, store)
    assert latest_totals(spark, root).select("orders").first()[0] == 2
    assert read_ledger(spark, store).count() == 2


def test_totals_are_empty_once_the_last_order_is_unreadable(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number, batch in enumerate([deliveries(spark, (1, ORDER, 2)), deliveries(spark, (1, "broken", 3))]):
        update_totals(batch, number, root)
    assert latest_totals(spark, root).count() == 0


def test_a_month_lost_in_the_middle_of_its_replacement_returns(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = os.path.join(root, "ledger")
    first, second = deliveries(spark, (1, ORDER, 2), (2, ORDER, 2)), deliveries(spark, (3, ORDER, 3))
    for number, batch in enumerate([first, second]):
        refresh_ledger(batch, number, root, store)
    whole = spark_rows(read_ledger(spark, store).orderBy("order_id"))
    # A stop between Spark's removal of the old month and its move of the new one leaves the month empty.
    write_ledger_month(read_ledger(spark, store).limit(0), store, "202509")
    refresh_ledger(second, 1, root, store)
    assert len(whole) == 3 and spark_rows(read_ledger(spark, store).orderBy("order_id")) == whole
