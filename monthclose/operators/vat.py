"""VAT rates by country and inclusive postal-code range.

A rate row is ``(shipping_country_code, zip_ini, zip_fin, standard_rate,
updated_date)``; -1 to 999999999 covers a whole country. Spark's file tables
enforce no key or check constraint, so ``validate_vat_rates`` reports the rows
that break the table rules before anything is written, and only valid rows
are stored. Valid rows of one country never overlap, so a lookup finds at most
one rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from monthclose.functions.money import VAT_RATE

RATE_COLUMNS = ("shipping_country_code", "zip_ini", "zip_fin", "standard_rate", "updated_date")
RATE_SCHEMA = StructType(
    [
        StructField("shipping_country_code", StringType()),
        StructField("zip_ini", LongType()),
        StructField("zip_fin", LongType()),
        StructField("standard_rate", VAT_RATE),
        StructField("updated_date", DateType()),
    ]
)

ZIP_MIN, ZIP_MAX = -1, 999999999

# Default table: Spain by postal range (Canary Islands 35xxx and 38xxx at 7%,
# Ceuta 51xxx and Melilla 52xxx at 0%), then one whole-country row per EU
# member at its approximate 2025 standard rate.
SPAIN_RANGES = (
    (-1, 34999, "0.21"),
    (35000, 35999, "0.07"),
    (36000, 37999, "0.21"),
    (38000, 38999, "0.07"),
    (39000, 50999, "0.21"),
    (51000, 51999, "0.00"),
    (52000, 52999, "0.00"),
    (53000, 999999999, "0.21"),
)
COUNTRY_RATES = (
    ("AT", "0.20"),
    ("BE", "0.21"),
    ("BG", "0.20"),
    ("HR", "0.25"),
    ("CY", "0.19"),
    ("CZ", "0.21"),
    ("DK", "0.25"),
    ("EE", "0.22"),
    ("FI", "0.24"),
    ("FR", "0.20"),
    ("DE", "0.19"),
    ("GR", "0.24"),
    ("HU", "0.27"),
    ("IE", "0.23"),
    ("IT", "0.22"),
    ("LV", "0.21"),
    ("LT", "0.21"),
    ("LU", "0.17"),
    ("MT", "0.18"),
    ("NL", "0.21"),
    ("PL", "0.23"),
    ("PT", "0.23"),
    ("RO", "0.19"),
    ("SK", "0.20"),
    ("SI", "0.22"),
    ("SE", "0.25"),
)

RULES = ("null_field", "code_too_long", "inverted_range", "duplicate_key", "overlap")


def default_vat_rates(spark: SparkSession, as_of: dt.date | None = None) -> DataFrame:
    """The 34-row default rate table, dated ``as_of`` (today when None)."""
    from decimal import Decimal

    day = as_of or dt.date.today()
    rows = [("ES", lo, hi, Decimal(rate), day) for lo, hi, rate in SPAIN_RANGES]
    rows += [(code, ZIP_MIN, ZIP_MAX, Decimal(rate), day) for code, rate in COUNTRY_RATES]
    return spark.createDataFrame(rows, RATE_SCHEMA)


def _code() -> Column:
    return F.rtrim(F.col("shipping_country_code"))


def flag_vat_rates(rates: DataFrame) -> DataFrame:
    """Distinct submitted rows, as submitted, with ``rules``: the table rules each breaks."""
    rows = rates.select(*RATE_COLUMNS).distinct().withColumn("_code", _code())
    null_field = (
        F.col("shipping_country_code").isNull()
        | F.col("zip_ini").isNull()
        | F.col("zip_fin").isNull()
        | F.col("standard_rate").isNull()
    )
    inverted = F.col("zip_ini") > F.col("zip_fin")
    key = ["_code", "zip_ini", "zip_fin"]
    keyed = F.col("_code").isNotNull() & F.col("zip_ini").isNotNull() & F.col("zip_fin").isNotNull()
    rows = rows.withColumn("_dup", keyed & (F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1))

    # Overlaps among clean rows: sort the distinct ranges of a code by start; a
    # range overlaps an earlier one when it starts at or before the greatest end
    # seen so far, and a later one when the next start is at or before its end.
    clean = rows.where(~null_field & ~inverted).select(*key).distinct()
    by_start = Window.partitionBy("_code").orderBy("zip_ini", "zip_fin")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    flagged = clean.select(
        *key,
        (
            F.coalesce(F.max("zip_fin").over(before) >= F.col("zip_ini"), F.lit(False))
            | F.coalesce(F.lead("zip_ini").over(by_start) <= F.col("zip_fin"), F.lit(False))
        ).alias("_overlap"),
    )
    rows = rows.join(flagged, key, "left")
    checks = [
        (null_field, "null_field"),
        (F.length("_code") > 2, "code_too_long"),
        (inverted, "inverted_range"),
        (F.col("_dup"), "duplicate_key"),
        (F.col("_overlap") & ~null_field, "overlap"),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(rule)) for c, rule in checks]))
    return rows.select(*RATE_COLUMNS, broken.alias("rules"))


def validate_vat_rates(rates: DataFrame) -> DataFrame:
    """One row per (distinct submitted row, broken rule), with the columns as submitted plus ``rule``."""
    return flag_vat_rates(rates).select(*RATE_COLUMNS, F.explode("rules").alias("rule"))


def valid_vat_rates(rates: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct rows breaking no rule, codes without trailing spaces, missing dates set to ``as_of``."""
    day = F.lit(as_of or dt.date.today())
    good = flag_vat_rates(rates).where(F.array_size("rules") == 0)
    return good.select(
        _code().alias("shipping_country_code"),
        "zip_ini",
        "zip_fin",
        "standard_rate",
        F.coalesce(F.col("updated_date"), day).alias("updated_date"),
    )


def with_vat_rate(
    df: DataFrame,
    rates: DataFrame,
    country: str = "shipping_country_code",
    zip_number: str = "zip_number",
) -> DataFrame:
    """Left-join the rate whose code equals ``country`` and whose range holds ``zip_number``.

    Spark broadcasts a rate table under its size threshold. A larger one is
    joined by country after a shuffle, where adaptive execution splits a country
    that most orders go to.
    """
    r = rates.select(
        F.col("shipping_country_code").alias("_rate_code"),
        F.col("zip_ini").alias("_zip_ini"),
        F.col("zip_fin").alias("_zip_fin"),
        F.col("standard_rate"),
    )
    cond = (
        (F.col(country) == F.col("_rate_code"))
        & (F.col(zip_number) >= F.col("_zip_ini"))
        & (F.col(zip_number) <= F.col("_zip_fin"))
    )
    return df.join(r, cond, "left").drop("_rate_code", "_zip_ini", "_zip_fin")


def coverage_gaps(rates: DataFrame) -> DataFrame:
    """Per code, the maximal ZIP intervals in -1..999999999 that no row covers."""
    by_start = Window.partitionBy("shipping_country_code").orderBy("zip_ini", "zip_fin")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    ranges = rates.select("shipping_country_code", "zip_ini", "zip_fin")
    reach = F.coalesce(F.max("zip_fin").over(before), F.lit(ZIP_MIN - 1))
    inner = ranges.select(
        "shipping_country_code",
        F.greatest(reach + 1, F.lit(ZIP_MIN)).alias("gap_ini"),
        F.least(F.col("zip_ini") - 1, F.lit(ZIP_MAX)).alias("gap_fin"),
    )
    tail = ranges.groupBy("shipping_country_code").agg(
        F.greatest(F.max("zip_fin") + 1, F.lit(ZIP_MIN)).alias("gap_ini"), F.lit(ZIP_MAX).cast("bigint").alias("gap_fin")
    )
    gaps = inner.unionByName(tail)
    return gaps.where(F.col("gap_ini") <= F.col("gap_fin")).select(
        "shipping_country_code", F.col("gap_ini").cast("bigint"), F.col("gap_fin").cast("bigint")
    )
