"""Wall-clock timestamps and their display forms.

Order documents carry ISO text with an offset. The ledger reads the time as
written and ignores the offset, so ``2025-09-30T23:30:00-05:00`` belongs to
September whatever the session time zone. Values are ``timestamp_ntz`` and
every display form is built from calendar fields, never from a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"

# The written date-time without its offset, as one capture group of the whole text.
ISO_LOCAL_PART = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)


def wall_clock_sql(x: str) -> str:
    """SQL form of ``wall_clock``: one regular-expression match, then a cast."""
    return f"try_cast(nullif(regexp_extract({x}, r'{ISO_LOCAL_PART}', 1), '') AS TIMESTAMP_NTZ)"


def yyyymm_sql(x: str) -> str:
    """SQL form of ``yyyymm``."""
    return f"lpad(CAST(year({x}) * 100 + month({x}) AS STRING), 6, '0')"


def ddmmyyyy_sql(x: str) -> str:
    """SQL form of ``ddmmyyyy``."""
    parts = [f"lpad(CAST(day({x}) AS STRING), 2, '0')", f"lpad(CAST(month({x}) AS STRING), 2, '0')", f"lpad(CAST(year({x}) AS STRING), 4, '0')"]
    return f"concat({parts[0]}, '/', {parts[1]}, '/', {parts[2]})"


def wall_clock(text: Column) -> Column:
    """ISO date-time text to ``timestamp_ntz`` as written; NULL if not valid."""
    return F.nullif(F.regexp_extract(text, ISO_LOCAL_PART, 1), F.lit("")).try_cast("timestamp_ntz")



def has_offset(text: Column) -> Column:
    return text.rlike(OFFSET)


def utc_wall_clock(text: Column) -> Column:
    """The UTC wall-clock time of ISO text with an offset; the written time if it has none."""
    sign = F.regexp_extract(text, r"([+-])[0-9]{2}:?[0-9]{2}$", 1)
    hours = F.regexp_extract(text, r"[+-]([0-9]{2}):?[0-9]{2}$", 1)
    minutes = F.regexp_extract(text, r"[+-][0-9]{2}:?([0-9]{2})$", 1)
    shift = F.make_dt_interval(
        F.lit(0),
        F.when(sign == "", 0).otherwise(hours.cast("int")),
        F.when(sign == "", 0).otherwise(minutes.cast("int")),
    )
    local = wall_clock(text)
    return F.when(sign == "-", local + shift).otherwise(local - shift)


def yyyymm(ts: Column) -> Column:
    """``yyyyMM`` text of a timestamp or date; NULL for NULL."""
    return F.lpad((F.year(ts) * 100 + F.month(ts)).cast("string"), 6, "0")


def ddmmyyyy(ts: Column) -> Column:
    """``dd/MM/yyyy`` text of a timestamp or date; NULL for NULL."""
    return F.concat(
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.year(ts).cast("string"), 4, "0"),
    )
