"""The command line exposes the jobs."""

from __future__ import annotations

from monthclose.__main__ import jobs


def test_jobs_are_discovered():
    found = jobs()
    for name in ("close_month_ledger", "summarize_months", "load_vat_rates", "ingest_order_feed", "parse_orders"):
        assert name in found
    assert "stage_feed" not in found and "close_month" not in found
