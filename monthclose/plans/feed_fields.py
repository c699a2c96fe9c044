"""Jobs on the fields of the delivered order documents, whether or not the accounting reads them.

Field names are data here, at any depth, which no fixed schema can express. So
these jobs read the documents in Python workers, batch by batch, and leave all
grouping to Spark.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.plans.orders import feed
from monthclose.session import new_run_dir
from monthclose.sources.json_text import Number, read_object, write_value
from monthclose.sources.tables import table_path

JSON_TYPES = {dict: "object", list: "array", str: "string", Number: "number", bool: "boolean", type(None): "null"}

#: What a copy of the feed without personal data keeps of each document, and of its shipping address.
SHARED_KEYS = frozenset(
    """id name created_at currency presentment_currency tags payment_gateway_names subtotal_price_set total_tax_set
    tax_lines shipping_lines line_items refunds shipping_address""".split()
)
SHARED_ADDRESS_KEYS = frozenset({"country_code", "province_code", "zip"})


def fields(document: dict[str, Any]) -> Iterator[tuple[str, str]]:
    """Path and JSON type of every value below ``document``: ``refunds[].id`` is the ``id`` of a refund."""
    containers = [("", document)]
    while containers:
        prefix, container = containers.pop()
        for key, value in container.items() if isinstance(container, dict) else (("", item) for item in container):
            path = prefix + key
            yield path, JSON_TYPES[type(value)]
            if isinstance(value, dict):
                containers.append((f"{path}.", value))
            elif isinstance(value, list):
                containers.append((f"{path}[]", value))


def count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of documents and their delivery times, one row per path and type."""
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for text, time in zip(batch.column(0), batch.column(1).to_pylist()):
            own: dict[tuple[str, str], int] = {}
            for field in fields(read_object(text.as_py()) or {}):
                own[field] = own.get(field, 0) + 1
            for field, times in own.items():
                total = found.setdefault(field, [0, 0, time, time])
                total[:] = total[0] + times, total[1] + 1, min(total[2], time), max(total[3], time)
        # A key may hold half of a surrogate pair, which is no text that can be stored.
        rows = [(path.encode("utf-8", "replace").decode(), kind, *total) for (path, kind), total in found.items()]
        names = ["path", "json_type", "occurrences", "documents", "first_at", "last_at"]
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def field_profile(deliveries: DataFrame) -> DataFrame:
    """One row per path and JSON type found in the readable documents of ``deliveries``.

    Repeated deliveries count once, older versions of an order count too. Each
    batch is summed up where it is read, so only a few rows per field are shuffled.
    """
    documents = deliveries.select("order_id", "synced_at", "raw_json").dropDuplicates(["order_id", "synced_at"])
    counts = documents.select("raw_json", F.unix_micros("synced_at").alias("at")).mapInArrow(
        count_fields,
        "path string, json_type string, occurrences bigint, documents bigint, first_at bigint, last_at bigint",
    )
    return counts.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("documents").alias("documents"),
        F.timestamp_micros(F.min("first_at")).alias("first_synced_at"),
        F.timestamp_micros(F.max("last_at")).alias("last_synced_at"),
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the order feed with its types and when each was seen, to notice a changed feed."""
    return field_profile(feed(spark, data_dir))


def without_personal_data(text: str | None) -> str | None:
    """The document with what sales jobs read, without names, addresses and notes; None if it is unreadable."""
    document = read_object(text)
    if document is None:
        return None
    kept = {key: value for key, value in document.items() if key in SHARED_KEYS}
    address = kept.get("shipping_address")
    if isinstance(address, dict):
        kept["shipping_address"] = {key: value for key, value in address.items() if key in SHARED_ADDRESS_KEYS}
    elif address is not None:
        # An address in any other form may tell a person's name.
        del kept["shipping_address"]
    if isinstance(kept.get("refunds"), list):
        kept["refunds"] = [
            {key: value for key, value in refund.items() if key != "note"} if isinstance(refund, dict) else refund
            for refund in kept["refunds"]
        ]
    return write_value(kept)


def pseudonymised(deliveries: DataFrame, secret: bytes) -> DataFrame:
    """Every delivery without personal data, and with ``customer_key`` in place of ``customer_id``.

    The key is a keyed digest: the same id and ``secret`` always give the same
    key, and without the secret nobody can compute a key from an id.
    """

    @F.arrow_udf("string")
    def shared_document(texts: pa.Array) -> pa.Array:
        return pa.array((without_personal_data(text.as_py()) for text in texts), pa.string())

    @F.arrow_udf("string")
    def customer_key(ids: pa.Array) -> pa.Array:
        digests = (hmac.digest(secret, str(i).encode(), hashlib.sha256).hex() if i is not None else None for i in ids.to_pylist())
        return pa.array(digests, pa.string())

    return deliveries.select(
        "order_id", shared_document("raw_json").alias("raw_json"), customer_key("customer_id").alias("customer_key"), "synced_at"
    )


def pseudonymised_order_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None, secret: bytes | None = None
) -> DataFrame:
    """Store a copy of the order feed without personal data, which every job can read as its feed.

    The table is written to ``folder``, a data folder for other jobs, or else to
    a new one. Give the ``secret`` of an earlier copy to get its customer keys
    again; without one a random secret is used and then forgotten.
    """
    folder = folder or new_run_dir(spark, "shared_feed")
    path = table_path(folder, "json_orders")
    pseudonymised(feed(spark, data_dir), secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)
