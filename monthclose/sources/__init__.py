"""Readers and writers for the feed, flat orders, ledger store and VAT rates."""
