"""Closed months, their comparison, exchange rates, implied VAT and refund chances, worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthclose.operators.exchange import in_shop_currency, with_exchange_rate
from monthclose.operators.ledger import LEDGER_COLUMNS, sales_ledger
from monthclose.operators.refunds import booked_transactions
from monthclose.plans import propensity, restatement, returns
from monthclose.sources.feed import current_orders, parse_deliveries
from monthclose.sources.ledger_store import close_months, read_ledger, stored_months
from tests.test_worked_cases import doc, refund

RAW = "order_id long, raw_json string, customer_id long, synced_at timestamp"


def deliveries(spark, rows):
    text_of = lambda document: document if isinstance(document, str) else json.dumps(document)
    return spark.createDataFrame([(i, text_of(document), None, dt.datetime.fromisoformat(at)) for i, document, at in rows], RAW)


@pytest.fixture
def feed(spark):
    """Made-up orders: one refunded late, one delivered late, one that turns unreadable, one delivered twice."""
    plain, refunded = doc(), doc(refunds=[refund()])
    return deliveries(
        spark,
        [
            (1, plain, "2025-09-20T00:00:00+00:00"),
            (1, refunded, "2025-10-05T00:00:00+00:00"),
            (2, plain, "2025-10-09T00:00:00+00:00"),
            (3, plain, "2025-09-21T00:00:00+00:00"),
            (3, "{", "2025-11-01T00:00:00+00:00"),
            (4, plain, "2025-09-22T00:00:00+00:00"),
            (4, plain, "2025-09-22T00:00:00+00:00"),
        ],
    )


def new_path(scratch_dir: str) -> str:
    return os.path.join(scratch_dir, uuid.uuid4().hex)


@pytest.mark.parametrize("number", ["NaN", "Infinity", "-Infinity"])
def test_numbers_that_json_lacks_make_a_document_unreadable(spark, number):
    text = '{"name": "x", "subtotal_price_set": {"presentment_money": {"amount": %s}}}' % number
    rows = parse_deliveries(deliveries(spark, [(1, text, "2025-09-20T00:00:00+00:00")])).collect()
    assert [row.reason for row in rows] == ["not_json_object"]


def test_restatement_equals_closes_one_by_one(spark, feed, scratch_dir):
    store = new_path(scratch_dir)
    rows = restatement.restate_closed_months(feed, store, new_path(scratch_dir)).collect()
    early = feed.where("synced_at < timestamp '2025-10-05 00:00:00'")
    gross = lambda raw: sales_ledger(current_orders(raw), ["202509"]).agg(F.count("*"), F.sum("shown_gross_presentment")).first()
    (row,) = rows
    assert (row.first_rows, row.first_gross) == tuple(gross(early)) and (row.final_rows, row.final_gross) == tuple(gross(feed))
    assert (row.first_rows, row.final_rows) == (3, 3) and row.gross_change == Decimal("-60.5")
    assert restatement.restate_closed_months(feed, store, new_path(scratch_dir)).collect() == rows


def test_months_closed_in_separate_calls_stay_in_one_store(spark, scratch_dir):
    store = new_path(scratch_dir)
    raw = deliveries(spark, [(1, doc(), "2025-09-20T00:00:00+00:00"), (2, doc(created_at="2025-08-02T10:00:00+02:00"), "2025-09-20T00:00:00+00:00")])
    for month in ("202508", "202509", "202508"):
        close_months(sales_ledger(current_orders(raw), [month]), store, [month])
    assert stored_months(spark, store) == ["202508", "202509"] and read_ledger(spark, store).count() == 2
    close_months(sales_ledger(current_orders(raw), ["202509"]).limit(0), store, ["202509"])
    assert stored_months(spark, store) == ["202508"]


def test_compared_ledgers(spark, feed):
    old = sales_ledger(current_orders(feed.where("synced_at < timestamp '2025-10-05 00:00:00'")), ["202509"])
    new = sales_ledger(current_orders(feed), ["202509"])
    found = {row.order_id: row for row in restatement.compare_ledgers(old, new).collect()}
    assert {i: row.change for i, row in found.items()} == {1: "changed", 2: "added", 3: "removed"}
    assert found[1].changed_columns[0] == "shown_gross_presentment" and found[2].stored_gross is None and found[3].new_gross is None
    # Equal reversal rows are counted.
    late = sales_ledger(current_orders(deliveries(spark, [(5, doc(created_at="2025-08-02T10:00:00+02:00", refunds=[refund()]), "2025-09-20T00:00:00+00:00")])), ["202509"])
    (extra,) = restatement.compare_ledgers(late, late.unionAll(late)).collect()
    assert (extra.change, extra.row_type, extra.new_gross, extra.stored_gross) == ("added", "reversal", Decimal("-60.5"), None)
    assert restatement.compare_ledgers(late, late).count() == 0


def test_latest_exchange_rate_and_rounding(spark):
    rates = [("USD", "2025-09-01", "0.9"), ("USD", "2025-09-01", "0.9"), ("USD", "2025-09-05", "0.5"), ("GBP", "2025-09-08", "1.2")]
    rates = spark.createDataFrame(rates, "currency string, day string, rate string").selectExpr("currency", "CAST(day AS date) AS rate_date", "CAST(rate AS decimal(14,8)) AS rate_to_eur")
    rows = [(1, "USD", "2025-08-31"), (2, "USD", "2025-09-04"), (3, "USD", "2026-01-01"), (4, None, "2025-09-04"), (5, "EUR", None), (6, "GBP", "2025-09-07"), (7, "usd", "2025-09-04")]
    rows = spark.createDataFrame(rows, "i int, payment_currency string, day string").withColumn("amount", F.lit("-0.0005").cast("decimal(18,4)"))
    found = with_exchange_rate(rows, rates, F.col("day").cast("date")).withColumn("eur", in_shop_currency("amount")).orderBy("i").collect()
    assert [row.rate_to_shop and float(row.rate_to_shop) for row in found] == [None, 0.9, 0.5, None, 1.0, None, None]
    assert [row.eur and str(row.eur) for row in found] == [None, "-0.0005", "-0.0003", None, "-0.0005", None, None]


def test_implied_vat_and_quarter(spark, feed):
    rates = spark.createDataFrame([("ES", -1, 999999999, "0.21")], "shipping_country_code string, zip_ini long, zip_fin long, rate string")
    rates = rates.withColumn("standard_rate", F.col("rate").cast("decimal(5,4)"))
    current = current_orders(feed)
    rated = returns.ledger_with_vat(current, rates, ["202509"])
    plain = sales_ledger(current, ["202509"])
    assert sorted(map(tuple, rated.select(*LEDGER_COLUMNS[:3]).collect())) == sorted(map(tuple, plain.select(*LEDGER_COLUMNS[:3]).collect()))
    for row in rated.collect():
        assert row.implied_tax == (row.shown_gross_presentment * Decimal("0.21") / Decimal("1.21")).quantize(Decimal("0.0001"), "ROUND_HALF_UP")
        assert row.tax_difference == row.shown_tax_presentment - row.implied_tax
    exchange = spark.createDataFrame([], "currency string, rate_date date, rate_to_eur decimal(14,8)")
    (row,) = returns.vat_return(rated, exchange).collect()
    assert (row.quarter, row.ledger_rows, row.unconverted_rows) == ("2025Q3", 3, 0)


def test_bookings_add_up_to_the_ledger(spark):
    two = [refund(), refund(rid=42, tx_id=421, when="2025-09-16T09:00:00+02:00"), refund(rid=43, tx_id=431, when="2025-10-01T09:00:00+02:00")]
    rows = booked_transactions(current_orders(deliveries(spark, [(1, doc(refunds=two), "2025-10-20T00:00:00+00:00")]))).orderBy("refund_pos").collect()
    assert [(row.booking, row.times_counted, row.deducted_amount) for row in rows] == [("netted", 2, 121), ("netted", 2, 121), ("reversed", 1, Decimal("60.5"))]


def test_refund_chances_beat_the_plain_rate_on_later_orders(spark, sf01):
    rows = propensity.with_features(current_orders(spark.read.parquet(f"{sf01}/json_orders.parquet"))).cache()
    past, later = rows.where("NOT is_open"), rows.where("is_open")
    rate = past.agg(F.avg("refunded")).first()[0]
    scored = propensity.refund_chance(propensity.train(past), later)
    loss = lambda chance: F.avg(-F.ln(F.when(F.col("refunded") == 1, chance).otherwise(1 - chance)))
    model, plain = scored.agg(loss(F.col("refund_chance")), loss(F.lit(rate))).first()
    assert model < plain
