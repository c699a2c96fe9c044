"""The order feed: raw JSON deliveries to typed current orders.

The feed delivers an order again whenever it changes, so ``order_id`` repeats
and the delivery with the greatest ``synced_at`` is the current state. It is
chosen first, and only current documents are parsed, once, with an explicit
schema that declares only the paths the accounting jobs read. Amounts and rates
are read as variants and cast afterwards, so they stay exact and a bad value is
detected instead of hidden. A number too large for its type stops the job.

A delivery is *readable* when its document is one complete JSON object, every
amount and rate read is a plain number, and every ``created_at`` read is ISO
date-time text. Unreadable deliveries carry a ``reason`` and never reach a
ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from monthclose.functions.clock import wall_clock, wall_clock_sql
from monthclose.functions.money import MONEY_SQL, RATE_SQL, fits_sql, money_sql, number_ok_sql, presentment, to_money

S = StringType()
V = VariantType()


def _money_set() -> StructType:
    return StructType([StructField("presentment_money", StructType([StructField("amount", V)]))])


DOCUMENT_SCHEMA = StructType(
    [
        StructField("name", S),
        StructField("created_at", S),
        StructField("currency", S),
        StructField("presentment_currency", S),
        StructField("tags", S),
        StructField("payment_gateway_names", ArrayType(S)),
        StructField("note", S),
        StructField("order", StructType([StructField("note", S)])),
        StructField(
            "shipping_address",
            StructType([StructField("country_code", S), StructField("province_code", S), StructField("zip", S)]),
        ),
        StructField("subtotal_price_set", _money_set()),
        StructField("total_tax_set", _money_set()),
        StructField("tax_lines", ArrayType(StructType([StructField("rate", V)]))),
        StructField(
            "shipping_lines",
            ArrayType(
                StructType(
                    [
                        StructField("price_set", _money_set()),
                        StructField("discounted_price_set", _money_set()),
                        StructField(
                            "discount_allocations", ArrayType(StructType([StructField("amount_set", _money_set())]))
                        ),
                    ]
                )
            ),
        ),
        StructField(
            "refunds",
            ArrayType(
                StructType(
                    [
                        StructField("id", S),
                        StructField("created_at", S),
                        StructField(
                            "transactions",
                            ArrayType(
                                StructType(
                                    [StructField("id", S), StructField("amount", V), StructField("currency", S)]
                                )
                            ),
                        ),
                        StructField(
                            "refund_line_items", ArrayType(StructType([StructField("total_tax_set", _money_set())]))
                        ),
                    ]
                )
            ),
        ),
    ]
)

#: NaN and Infinity are not JSON, so a document with one is not readable.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REASONS = ("null_document", "not_json_object", "bad_number", "bad_timestamp")


def _all(array: str, var: str, predicate: str) -> str:
    """SQL ``forall`` that treats a NULL array as satisfied."""
    return f"coalesce(forall({array}, {var} -> {predicate}), true)"


def _amount(money_set: str) -> str:
    return f"{money_set}.presentment_money.amount"


def _amounts(money_check: Callable[[str], str], rate_check: Callable[[str], str]) -> str:
    """SQL: every amount and rate of the document ``d`` passes its check."""
    line = " AND ".join(
        [
            money_check(_amount("sl.price_set")),
            money_check(_amount("sl.discounted_price_set")),
            _all("sl.discount_allocations", "da", money_check(_amount("da.amount_set"))),
        ]
    )
    transactions = _all("r.transactions", "t", money_check("t.amount"))
    refund_lines = _all("r.refund_line_items", "li", money_check(_amount("li.total_tax_set")))
    return " AND ".join(
        [
            money_check(_amount("d.subtotal_price_set")),
            money_check(_amount("d.total_tax_set")),
            _all("d.tax_lines", "tl", rate_check("tl.rate")),
            _all("d.shipping_lines", "sl", line),
            _all("d.refunds", "r", f"{transactions} AND {refund_lines}"),
        ]
    )


NUMBERS_OK_SQL = _amounts(number_ok_sql, number_ok_sql)
NUMBERS_FIT_SQL = _amounts(lambda x: fits_sql(x, MONEY_SQL), lambda x: fits_sql(x, RATE_SQL))


def _timestamp_ok(x: str) -> str:
    return f"({x} IS NULL OR {wall_clock_sql(x)} IS NOT NULL)"


TIMESTAMPS_OK_SQL = _timestamp_ok("d.created_at") + " AND " + _all("d.refunds", "r", _timestamp_ok("r.created_at"))

REASON_SQL = f"""CASE
  WHEN _missing THEN 'null_document'
  WHEN d IS NULL THEN 'not_json_object'
  WHEN NOT ({NUMBERS_OK_SQL}) THEN 'bad_number'
  WHEN NOT ({TIMESTAMPS_OK_SQL}) THEN 'bad_timestamp'
  WHEN NOT ({NUMBERS_FIT_SQL}) THEN raise_error(concat('Order ', order_id, ' has an amount or rate out of range'))
END"""

TYPED_REFUNDS_SQL = f"""transform(d.refunds, (r, i) -> named_struct(
  'pos', i,
  'id', r.id,
  'created_at', {wall_clock_sql("r.created_at")},
  'transactions', transform(r.transactions, (t, j) -> named_struct(
      'pos', j, 'id', t.id, 'amount', {money_sql("t.amount")}, 'currency', t.currency)),
  'line_taxes', transform(r.refund_line_items, li -> {money_sql(_amount("li.total_tax_set"))})))"""

TYPED_SHIPPING_LINES_SQL = f"""transform(d.shipping_lines, sl -> named_struct(
  'price', {money_sql(_amount("sl.price_set"))},
  'discounted_price', {money_sql(_amount("sl.discounted_price_set"))},
  'allocations', transform(sl.discount_allocations, da -> {money_sql(_amount("da.amount_set"))})))"""

TAX_RATES_SQL = f"transform(d.tax_lines, tl -> try_cast(tl.rate AS {RATE_SQL}))"


def read_documents(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Each delivery with its document parsed as ``d``, not yet checked or typed, and the columns in ``keep``.

    The text is parsed as the only element of an array, which leaves no room
    for anything before or after one complete object; ``d`` is NULL otherwise.
    The ``explode`` keeps the optimizer from copying ``from_json`` into later
    filters.
    """
    documents = F.from_json(F.concat(F.lit("["), "raw_json", F.lit("]")), ArrayType(DOCUMENT_SCHEMA), JSON_OPTIONS)
    return raw.select(
        *keep,
        "order_id",
        "synced_at",
        "customer_id",
        F.col("raw_json").isNull().alias("_missing"),
        F.explode(F.array(documents)).alias("_documents"),
    ).select(*keep, "order_id", "synced_at", "customer_id", "_missing", F.expr("IF(size(_documents) = 1, _documents[0], NULL)").alias("d"))


def type_documents(documents: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Checks and types parsed documents: ``reason`` plus the typed order columns.

    ``reason`` is NULL for a readable delivery, else the first failing check of
    ``REASONS``.
    """
    d = F.col("d")
    return documents.select(
        *keep,
        "order_id",
        "synced_at",
        "customer_id",
        F.expr(REASON_SQL).alias("reason"),
        d["name"].alias("order_name"),
        d["created_at"].alias("created_at_text"),
        wall_clock(d["created_at"]).alias("created_at"),
        d["currency"].alias("currency"),
        d["presentment_currency"].alias("presentment_currency"),
        d["shipping_address"]["country_code"].alias("country_code"),
        d["shipping_address"]["province_code"].alias("province_code"),
        d["shipping_address"]["zip"].alias("zip"),
        d["tags"].alias("tags"),
        d["payment_gateway_names"].alias("payment_gateway_names"),
        d["note"].alias("note"),
        d["order"]["note"].alias("order_note"),
        to_money(presentment(d["subtotal_price_set"])).alias("subtotal"),
        to_money(presentment(d["total_tax_set"])).alias("total_tax"),
        F.expr(TAX_RATES_SQL).alias("tax_rates"),
        F.expr(TYPED_SHIPPING_LINES_SQL).alias("shipping_lines"),
        F.expr(TYPED_REFUNDS_SQL).alias("refunds"),
    )


def parse_deliveries(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parse, check and type every delivery of ``json_orders``: typed columns, ``reason`` and those in ``keep``."""
    return type_documents(read_documents(raw, keep), keep)


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per ``order_id``: its delivery with the greatest ``synced_at``.

    Rows equal in ``order_id`` and ``synced_at`` are copies, so any of them will
    do. Spark keeps one row per order on each side of the shuffle.
    """
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("synced_at"))
    return deliveries.withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1").drop("_rank")


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per order: its latest delivery, with version and delivery counts.

    The counts need no documents, so only the latest ones are shuffled.
    """
    counts = deliveries.groupBy("order_id").agg(
        F.count_distinct("synced_at").cast("int").alias("versions"), F.count("*").cast("int").alias("deliveries")
    )
    latest = latest_deliveries(deliveries.select("order_id", "synced_at", "raw_json", "customer_id"))
    return latest.join(counts, "order_id").select("order_id", "synced_at", "raw_json", "customer_id", "versions", "deliveries")


def current_orders(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed current orders whose latest delivery is readable (no ``reason`` column), with those in ``keep``.

    The latest delivery of each order is chosen before any document is parsed.
    """
    latest = read_documents(latest_deliveries(raw), keep)
    return type_documents(latest, keep).where(F.col("reason").isNull()).drop("reason")
