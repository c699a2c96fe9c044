"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("json_orders", "shop_orders", "vat_rates", "ledger_history", "exchange_rates")


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_value(v) for v in r) for r in rows]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return normalise(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalise(df.collect())


def multiset_diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    g, w = Counter(got), Counter(want)
    extra, missing = g - w, w - g
    if not extra and not missing:
        return ""
    return (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:limit]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:limit]}"
    )
