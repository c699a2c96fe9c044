"""Month-close sales accounting on Spark.

The package turns a feed of nested JSON order documents into monthly sales
ledgers (gross, tax and net per order, with same-month refunds netted off and
other refunds booked as reversal rows), summarises stored ledgers, and loads,
validates and looks up VAT rates by country and postal-code range.

Layout:

* ``functions`` -- Column expressions for single business rules (money
  parsing, wall-clock dates, tag flags, note cleaning, ZIP normalisation).
* ``sources``   -- readers and writers: the order feed, the flat order table,
  the month-partitioned ledger store and the VAT rate table.
* ``operators`` -- DataFrame-to-DataFrame steps that compose with
  ``DataFrame.transform``.
* ``plans``     -- end-to-end jobs that read a data folder and return or store
  results.
* ``streaming`` -- incremental ingestion of the feed with Structured Streaming.
"""

__version__ = "0.1.0"
