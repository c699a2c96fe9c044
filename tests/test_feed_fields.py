"""Field profile and copy without personal data of the order feed, and product sales, on rows worked out by hand."""

from __future__ import annotations

import json

import pytest

from monthclose.plans import feed_fields, ledgers
from tests.support import multiset_diff, spark_rows

FEED = "order_id bigint, raw_json string, customer_id bigint, time string"


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED).selectExpr("order_id", "raw_json", "customer_id", "CAST(time AS TIMESTAMP) AS synced_at")


def test_every_field_is_counted_with_its_types(spark):
    rows = [
        (1, '{"a": 1, "b c": [{"x": "1"}, {"x": null}, [true]]}', None, "2025-01-02"),
        (1, '{"b c": [{"x": "1"}, {"x": null}, [true]], "a": 1}', None, "2025-01-02"),
        (1, '{"a": "1", "": {"": {}}}', None, "2025-01-01"),
        (2, '{"a": 2.5e3}', None, "2025-01-03"),
        *((3 + i, text, None, "2025-01-09") for i, text in enumerate([None, "", "[1]", '{"z": NaN}', '{"z": 1} 2', '{"z": 1'])),
    ]
    found = feed_fields.field_profile(feed(spark, rows)).collect()
    assert {(row.path, row.json_type): (row.occurrences, row.documents, row.first_synced_at.day, row.last_synced_at.day) for row in found} == {
        ("a", "number"): (2, 2, 2, 3),
        ("a", "string"): (1, 1, 1, 1),
        ("b c", "array"): (1, 1, 2, 2),
        ("b c[]", "object"): (2, 1, 2, 2),
        ("b c[]", "array"): (1, 1, 2, 2),
        ("b c[][]", "boolean"): (1, 1, 2, 2),
        ("b c[].x", "string"): (1, 1, 2, 2),
        ("b c[].x", "null"): (1, 1, 2, 2),
        ("", "object"): (1, 1, 1, 1),
        (".", "object"): (1, 1, 1, 1),
    }


@pytest.mark.parametrize(
    ("document", "kept"),
    [
        # Names, mail addresses and notes are made up for the test.
        ('{"id": 12345678901234567890123, "email": "a@b.example", "tags": null}', '{"id":12345678901234567890123,"tags":null}'),
        ('{"subtotal_price_set": {"x": 1.10, "y": "1.10", "z": 1E2}}', '{"subtotal_price_set":{"x":1.10,"y":"1.10","z":1E2}}'),
        ('{"shipping_address": {"first_name": "Ann", "zip": "08001"}, "note": "ring"}', '{"shipping_address":{"zip":"08001"}}'),
        ('{"shipping_address": null, "refunds": [{"id": 1, "note": "Ann"}, null]}', '{"shipping_address":null,"refunds":[{"id":1},null]}'),
        ('{"shipping_address": "Ann, Town 1"}', "{}"),
        ('{"id": 1', None),
        (None, None),
    ],
)
def test_personal_data_is_left_out_and_the_rest_kept_exactly(document, kept):
    assert feed_fields.without_personal_data(document) == kept


def test_the_copy_closes_months_with_the_same_amounts(spark, sf001, scratch_dir):
    copy = feed_fields.pseudonymised_order_feed(spark, sf001, f"{scratch_dir}/copy", b"made up for the test")
    assert copy.columns == ["order_id", "raw_json", "customer_key", "synced_at"]
    ids = spark.read.parquet(f"{sf001}/json_orders.parquet").select("order_id", "synced_at", "customer_id").distinct()
    pairs = copy.select("order_id", "synced_at", "customer_key").distinct().join(ids, ["order_id", "synced_at"]).select("customer_id", "customer_key").distinct().collect()
    assert len({row.customer_id for row in pairs}) == len({row.customer_key for row in pairs}) == len(pairs)
    again = feed_fields.pseudonymised_order_feed(spark, sf001, f"{scratch_dir}/again", b"made up for the test")
    assert not multiset_diff(spark_rows(copy), spark_rows(again))
    closed = [spark_rows(ledgers.close_all_months_ledger(spark, folder).drop("order_note")) for folder in (f"{scratch_dir}/copy", sf001)]
    assert closed[0] and not multiset_diff(*closed)
