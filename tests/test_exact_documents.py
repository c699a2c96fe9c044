"""What counts as a readable order document, with the expected result of each written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from monthclose.sources.feed import current_orders, parse_deliveries

FEED = "order_id bigint, raw_json string, customer_id bigint, synced_at timestamp"


def document(amount: str, more: str = "") -> str:
    return (
        '{"name": "#1", "created_at": "2025-09-01T10:00:00Z", '
        f'"subtotal_price_set": {{"presentment_money": {{"amount": {amount}}}}}{more}}}'
    )


CASES = [
    (document('"12.50"'), None, "12.5000"),
    (document("12.5"), None, "12.5000"),
    (document("1e2"), None, "100.0000"),
    (document("12345678901234.5678"), None, "12345678901234.5678"),
    (document('"7"', ', "shipping_address": []'), None, "7.0000"),
    (document("null"), None, None),
    (document('"1e5"'), "bad_number", None),
    (document('"12.50\\n"'), "bad_number", None),
    (document("true"), "bad_number", None),
    (document('"1"') + " xyz", "not_json_object", None),
    (document('"1"') + document('"1"'), "not_json_object", None),
    (document('"1"') + ", " + document('"1"'), "not_json_object", None),
    (document('"1"')[:-3], "not_json_object", None),
    ("[]", "not_json_object", None),
    ("", "not_json_object", None),
    (None, "null_document", None),
]


def feed(spark, documents):
    at = dt.datetime(2025, 9, 2)
    return spark.createDataFrame([(i, text, None, at) for i, text in enumerate(documents)], FEED)


def test_reasons_and_exact_amounts(spark):
    rows = parse_deliveries(feed(spark, [text for text, _, _ in CASES])).select("order_id", "reason", "subtotal").collect()
    got = {row.order_id: (row.reason, row.subtotal if row.reason is None else None) for row in rows}
    assert got == {i: (reason, value and Decimal(value)) for i, (_, reason, value) in enumerate(CASES)}


@pytest.mark.parametrize("text", [document('"123456789012345"'), document('"1"', ', "tax_lines": [{"rate": 1000}]')])
def test_a_number_out_of_range_stops_the_job_and_names_the_order(spark, text):
    with pytest.raises(Exception, match="Order 0 has an amount or rate out of range"):
        current_orders(feed(spark, [text])).collect()
