"""Hand-worked ledger cases for month 202509.

All order documents here are made up for the test. The base order is a
Spanish order of 121.00 with 21.00 tax; each case changes one thing.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from monthclose.operators.ledger import sales_ledger
from monthclose.sources.feed import current_orders

RAW_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("raw_json", StringType()),
        StructField("customer_id", LongType()),
        StructField("synced_at", TimestampType()),
    ]
)
SYNC = dt.datetime(2025, 10, 1, 12, 0, 0)


def money(amount: str) -> dict:
    return {"shop_money": {"amount": amount, "currency_code": "EUR"}, "presentment_money": {"amount": amount}}


BASE = {
    "name": "#1004",
    "created_at": "2025-09-10T10:00:00+02:00",
    "currency": "EUR",
    "shipping_address": {"country_code": "ES", "province_code": "M", "zip": "28001"},
    "subtotal_price_set": money("121.00"),
    "total_tax_set": money("21.00"),
    "tax_lines": [{"rate": 0.21}],
    "shipping_lines": [],
}


def refund(amount="60.50", tax="10.50", when="2025-09-15T09:00:00+02:00", rid=41, currency="EUR", tx_id=411):
    tx = {"amount": amount, "currency": currency}
    if tx_id is not None:
        tx["id"] = tx_id
    lines = [] if tax is None else [{"total_tax_set": money(tax)}]
    return {"id": rid, "created_at": when, "transactions": [tx], "refund_line_items": lines}


def doc(**changes) -> dict:
    d = copy.deepcopy(BASE)
    for key, value in changes.items():
        if value is None:
            d.pop(key, None)
        else:
            d[key] = value
    return d


def ledger(spark, documents, months=("202509",), dedupe=False):
    rows = [(i + 1, json.dumps(d) if isinstance(d, dict) else d, None, SYNC) for i, d in enumerate(documents)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    return [r.asDict() for r in sales_ledger(current_orders(raw), list(months), dedupe).collect()]


def shown(row):
    return (row["shown_gross_presentment"], row["shown_tax_presentment"], row["shown_net_presentment"])


def test_c1_base_order(spark):
    [row] = ledger(spark, [doc()])
    assert shown(row) == (D("121.0000"), D("21.0000"), D("100.0000"))
    assert row["tax_rate"] == D("0.210000")
    assert row["shipping_state_code"] is None and row["same_month_refund_date"] is None
    assert row["order_month_yyyymm"] == "202509" and row["order_date"] == "10/09/2025"


def test_c2_us_order_adds_tax(spark):
    d = doc(
        shipping_address={"country_code": "US", "province_code": "NY", "zip": "10001"},
        subtotal_price_set=money("100.00"),
        total_tax_set=money("8.88"),
        tax_lines=[{"rate": 0.04}, {"rate": 0.04875}],
        shipping_lines=[{"price_set": money("10.00")}],
    )
    [row] = ledger(spark, [d])
    assert shown(row) == (D("118.88"), D("8.88"), D("110.00"))
    assert row["tax_rate"] == D("0.04") and row["shipping_state_code"] == "NY"


def test_c3_shipping_lines(spark):
    lines = [
        {"discounted_price_set": money("4.00"), "price_set": money("10.00")},
        {"price_set": money("10.00"), "discount_allocations": [{"amount_set": money("2.00")}, {"amount_set": money("3.00")}]},
        {"title": "no prices"},
    ]
    [row] = ledger(spark, [doc(shipping_lines=lines)])
    assert row["shipping_presentment_original"] == D("9.00")
    assert shown(row) == (D("130.00"), D("21.00"), D("109.00"))


def test_c4_same_month_refund(spark):
    [row] = ledger(spark, [doc(refunds=[refund()])])
    assert shown(row) == (D("60.50"), D("10.50"), D("50.00"))
    assert (row["same_month_refund_date"], row["same_month_refund_yyyymm"]) == ("15/09/2025", "202509")
    assert row["same_month_refund_amount_presentment"] == D("-60.50")


def test_c5_two_refunds_double_counted(spark):
    refunds = [refund("12.10", "2.10", rid=51, tx_id=511), refund("12.10", "2.10", rid=52, tx_id=521)]
    [row] = ledger(spark, [doc(refunds=refunds)])
    assert shown(row) == (D("72.60"), D("12.60"), D("60.00"))
    [once] = ledger(spark, [doc(refunds=refunds)], dedupe=True)
    assert shown(once) == (D("96.80"), D("16.80"), D("80.00"))


def test_c6_two_transactions_one_refund(spark):
    r = refund("12.10", "4.20")
    r["transactions"] = [{"id": 611, "amount": "12.10", "currency": "EUR"}, {"id": 612, "amount": "12.10", "currency": "EUR"}]
    [row] = ledger(spark, [doc(refunds=[r])])
    assert shown(row) == (D("96.80"), D("12.60"), D("84.20"))
    [once] = ledger(spark, [doc(refunds=[r])], dedupe=True)
    assert shown(once) == (D("96.80"), D("16.80"), D("80.00"))


def test_c7_full_refund_without_lines(spark):
    [row] = ledger(spark, [doc(refunds=[refund("121.00", None)])])
    assert shown(row) == (0, 0, 0)
    assert row["tax_rate"] == 0 and row["tax_presentment_original"] == D("21.00")


def test_c8_refund_above_order_amount(spark):
    [row] = ledger(spark, [doc(refunds=[refund("150.00", "21.00")])])
    assert shown(row) == (0, 0, 0)
    assert row["same_month_refund_amount_presentment"] == D("-150.00")


def test_c9_refund_in_other_currency(spark):
    [row] = ledger(spark, [doc(refunds=[refund("60.50", "2.10", currency="USD")])])
    assert shown(row) == (D("121.00"), D("18.90"), D("102.10"))
    assert row["same_month_refund_date"] is None and row["same_month_refund_amount_presentment"] is None


def test_c10_gross_below_tax(spark):
    [row] = ledger(spark, [doc(refunds=[refund("111.00", None)])])
    assert shown(row) == (D("10.00"), D("21.00"), 0)


def test_c11_transaction_without_id(spark):
    [row] = ledger(spark, [doc(refunds=[refund(tx_id=None)])])
    assert shown(row) == (D("60.50"), D("10.50"), D("50.00"))
    assert row["same_month_refund_date"] is None


def test_c12_reversal_of_august_order(spark):
    [row] = ledger(spark, [doc(created_at="2025-08-20T10:00:00+02:00", refunds=[refund()])])
    assert shown(row) == (D("-60.50"), D("-10.50"), D("-50.00"))
    assert row["order_month_yyyymm"] == "202509" and row["order_date"] == "20/08/2025"
    assert row["gross_presentment_original"] is None and row["same_month_refund_amount_presentment"] is None
    assert (row["same_month_refund_date"], row["same_month_refund_yyyymm"]) == ("15/09/2025", "202509")


def test_c13_reversal_without_money(spark):
    r = refund(tax="2.10")
    r["transactions"] = []
    [row] = ledger(spark, [doc(created_at="2025-08-20T10:00:00+02:00", refunds=[r])])
    assert shown(row) == (0, 0, D("2.10"))
    assert row["tax_rate"] == D("0.21")


def test_c14_refund_before_order_month(spark):
    [row] = ledger(spark, [doc(created_at="2025-10-02T10:00:00+02:00", refunds=[refund()])])
    assert shown(row) == (D("-60.50"), D("-10.50"), D("-50.00"))


def test_c15_refund_in_next_month(spark):
    d = doc(refunds=[refund(when="2025-10-03T09:00:00+02:00")])
    [row] = ledger(spark, [d])
    assert shown(row) == (D("121.00"), D("21.00"), D("100.00"))
    [reversal] = ledger(spark, [d], months=("202510",))
    assert reversal["order_month_yyyymm"] == "202510" and reversal["shown_gross_presentment"] == D("-60.50")


def test_c16_wall_clock_month(spark):
    [row] = ledger(spark, [doc(created_at="2025-09-30T23:30:00-05:00")])
    assert row["order_date"] == "30/09/2025"


def test_c17_no_row_outside_month_or_undated(spark):
    assert ledger(spark, [doc(created_at="2025-10-01T00:30:00+02:00"), doc(created_at=None)]) == []


def test_c18_no_subtotal(spark):
    [row] = ledger(spark, [doc(subtotal_price_set=None)])
    assert shown(row) == (0, 0, 0)
    assert row["gross_presentment_original"] is None and row["net_presentment_original"] is None
    assert row["tax_rate"] == 0


def test_c19_no_tax(spark):
    [row] = ledger(spark, [doc(total_tax_set=None, tax_lines=[])])
    assert shown(row) == (D("121.00"), 0, D("121.00"))
    assert row["tax_presentment_original"] is None and row["tax_rate"] == 0


def test_c20_tag_substrings(spark):
    [row] = ledger(spark, [doc(tags="Forever, MIRAKL")])
    assert (row["is_rever_tag"], row["is_hannun_tag"], row["is_mirakl_tag"], row["is_choose_tag"]) == (1, 0, 1, 0)


def test_c21_nested_note_line_breaks(spark):
    [row] = ledger(spark, [doc(order={"note": "a\r\n\nb"})])
    assert row["order_note"] == "a\\nb"


def test_c22_refunds_null(spark):
    [row] = ledger(spark, [doc(refunds=None) | {"refunds": None}])
    assert shown(row) == (D("121.00"), D("21.00"), D("100.00"))


def test_latest_version_wins_and_unreadable_current_drops_order(spark):
    old = (1, json.dumps(doc()), None, SYNC)
    new = (1, json.dumps(doc(refunds=[refund()])), None, SYNC + dt.timedelta(days=1))
    broken_latest = (2, '{"name": "#2", "created_at": "2025-09-11T10:00:00Z"', None, SYNC + dt.timedelta(days=1))
    readable_old = (2, json.dumps(doc()), None, SYNC)
    raw = spark.createDataFrame([new, old, old, broken_latest, readable_old], RAW_SCHEMA)
    rows = sales_ledger(current_orders(raw), ["202509"]).collect()
    assert [(r.order_id, r.shown_gross_presentment) for r in rows] == [(1, D("60.50"))]


@pytest.mark.parametrize(
    "amount, readable",
    [("12.50", True), ("-3", True), ("1 23.40", False), ("12,50", False), ("12.", False), (".5", False)],
)
def test_amount_text_must_be_a_plain_number(spark, amount, readable):
    got = ledger(spark, [doc(subtotal_price_set=money(amount))])
    assert len(got) == (1 if readable else 0), amount


def test_session_time_zone_has_no_effect(spark):
    docs = [doc(created_at="2025-09-30T23:30:00-05:00", refunds=[refund(when="2025-10-01T00:30:00+02:00")])]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(str, ledger(spark, docs, months=("202509", "202510")))))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
