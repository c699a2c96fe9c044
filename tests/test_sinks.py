"""The ledger store and the VAT table behave as month-close sinks must."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from monthclose.operators.ledger import LEDGER_COLUMNS
from monthclose.operators.vat import default_vat_rates, validate_vat_rates
from monthclose.sources.ledger_store import read_ledger, write_ledger_month, write_ledger_months
from monthclose.sources.vat_store import read_vat_rates, write_vat_rates
from tests.support import multiset_diff, spark_rows


def history(spark, sf01):
    return spark.read.parquet(os.path.join(sf01, "ledger_history.parquet")).select(*LEDGER_COLUMNS)


def test_rewrite_is_idempotent_and_keeps_other_months(spark, sf01):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    h = history(spark, sf01)
    write_ledger_months(h.where(F.col("order_month_yyyymm").isin("202405", "202406")), store)
    may = spark_rows(read_ledger(spark, store, ["202405"]))
    june = h.where(F.col("order_month_yyyymm") == "202406")
    write_ledger_month(h, store, "202406")
    write_ledger_month(h, store, "202406")
    assert not multiset_diff(spark_rows(read_ledger(spark, store, ["202406"])), spark_rows(june))
    assert not multiset_diff(spark_rows(read_ledger(spark, store, ["202405"])), may)


def test_empty_rerun_clears_its_month_only(spark, sf01):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    h = history(spark, sf01)
    write_ledger_months(h.where(F.col("order_month_yyyymm").isin("202405", "202406")), store)
    write_ledger_month(h.limit(0), store, "202406")
    assert read_ledger(spark, store, ["202406"]).count() == 0
    assert read_ledger(spark, store, ["202405"]).count() > 0


def test_month_stays_text_and_columns_keep_ledger_order(spark, sf01):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    write_ledger_month(history(spark, sf01), store, "202406")
    back = read_ledger(spark, store, ["202406"])
    assert tuple(back.columns) == LEDGER_COLUMNS
    assert dict(back.dtypes)["order_month_yyyymm"] == "string"
    assert {r[0] for r in back.select("order_month_yyyymm").distinct().collect()} == {"202406"}


def test_read_prunes_to_requested_months(spark, sf01):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    write_ledger_months(history(spark, sf01), store)
    plan = read_ledger(spark, store, ["202403", "202404"])._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("], ")[0]
    assert re.fullmatch(r"order_month_yyyymm#\d+ IN \(202403,202404\)", partition_filters), partition_filters


def test_vat_seed_validates_and_round_trips(spark):
    seed = default_vat_rates(spark, dt.date(2025, 10, 18))
    assert seed.count() == 34 and seed.select("shipping_country_code").distinct().count() == 27
    assert validate_vat_rates(seed).count() == 0
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "vat")
    write_vat_rates(seed, path)
    write_vat_rates(seed, path)
    assert read_vat_rates(spark, path).count() == 34
    write_vat_rates(seed.where("shipping_country_code = 'ES'"), path, mode="append")
    assert read_vat_rates(spark, path).count() == 42


def test_each_validation_rule_is_reported(spark):
    seed = default_vat_rates(spark, dt.date(2025, 10, 18))
    # Made-up bad rows, one per rule.
    bad = spark.createDataFrame(
        [
            ("FR", 10, 20, None, None),
            ("ESP", -1, 999999999, D("0.21"), None),
            ("DE", 50, 10, D("0.19"), None),
            ("AT", -1, 999999999, D("0.10"), None),
            ("ES", 34000, 35500, D("0.10"), None),
        ],
        seed.schema,
    )
    rules = {(r.shipping_country_code, r.rule) for r in validate_vat_rates(seed.unionByName(bad)).collect()}
    assert ("FR", "null_field") in rules
    assert ("ESP", "code_too_long") in rules
    assert ("DE", "inverted_range") in rules
    assert ("AT", "duplicate_key") in rules
    assert ("ES", "overlap") in rules
    overlapping = {
        (r.zip_ini, r.zip_fin) for r in validate_vat_rates(seed.unionByName(bad)).where("rule = 'overlap'").collect()
    }
    assert overlapping == {(34000, 35500), (-1, 34999), (35000, 35999)}
