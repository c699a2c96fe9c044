"""Row order of ledgers, VAT rule reports, VAT lookups and close control, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from monthclose.operators.ledger import READING_ORDER, sort_ledger
from monthclose.operators.vat import default_vat_rates, validate_vat_rates, with_vat_rate
from monthclose.plans.ledgers import close_control, ledger_export_sorted


def keys(rows) -> list[tuple]:
    return [tuple(row[name] for name in READING_ORDER) for row in rows]


def expected_order(found: list[tuple]) -> list[tuple]:
    return sorted(found, key=lambda key: [(value is not None, value or 0) if value is None else (True, value) for value in key])


def test_ledgers_are_read_by_date_text_with_missing_refunds_first(spark):
    rows = [("20/08/2025", None, 1), ("01/09/2025", "03/09/2025", 2), ("01/09/2025", None, 9), ("01/09/2025", None, 3)]
    ledger = spark.createDataFrame(rows, "order_date string, same_month_refund_date string, order_id bigint")
    assert keys(sort_ledger(ledger).collect()) == [rows[3], rows[2], rows[1], rows[0]]


def test_the_export_is_one_sorted_file(spark, sf01):
    export = ledger_export_sorted(spark, sf01)
    found = keys(export.collect())
    assert len(export.inputFiles()) == 1
    assert len(found) > 100 and found == expected_order(found)


def test_a_row_with_a_missing_rate_does_not_overlap(spark):
    day = dt.date(2025, 1, 1)
    rows = [
        ("ES", 1, 10, Decimal("0.2100"), day),
        ("ES", 5, 20, Decimal("0.2100"), day),
        ("ES", 5, 20, None, day),
    ]
    kind = "shipping_country_code string, zip_ini bigint, zip_fin bigint, standard_rate decimal(5,4), updated_date date"
    found = {(r.zip_ini, r.standard_rate, r.rule) for r in validate_vat_rates(spark.createDataFrame(rows, kind)).collect()}
    rate = Decimal("0.2100")
    assert found == {
        (1, rate, "overlap"),
        (5, rate, "overlap"),
        (5, rate, "duplicate_key"),
        (5, None, "duplicate_key"),
        (5, None, "null_field"),
    }


def test_rates_change_exactly_at_the_range_ends(spark):
    places = [("ES", 34999, "0.21"), ("ES", 35000, "0.07"), ("ES", 35999, "0.07"), ("ES", 36000, "0.21"), ("ES", -1, "0.21"), ("JP", 35000, None)]
    orders = spark.createDataFrame([place[:2] for place in places], "shipping_country_code string, zip_number bigint")
    rows = with_vat_rate(orders, default_vat_rates(spark, dt.date(2025, 10, 18))).collect()
    assert {tuple(row) for row in rows} == {(code, zip_number, rate and Decimal(rate)) for code, zip_number, rate in places}


def test_close_control_counts_only_orders_refunded_to_zero(spark):
    # Original gross, shown gross, refund date, and shipping, which only an order's own row has.
    rows = [(100, 0, "02/09/2025", 5), (0, 0, None, 0), (None, 0, None, 0), (50, 20, "03/09/2025", 5), (None, -30, "04/09/2025", None)]
    ledger = spark.createDataFrame(
        [("202509", *row, 0, 0) for row in rows],
        "order_month_yyyymm string, gross_presentment_original int, shown_gross_presentment int, same_month_refund_date string, "
        "shipping_presentment_original int, shown_tax_presentment int, shown_net_presentment int",
    )
    row = close_control(ledger).first()
    assert (row.order_rows, row.reversal_rows, row.zero_gross_orders, row.refunded_orders) == (4, 1, 1, 2)
