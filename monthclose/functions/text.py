"""Text rules: tag keywords, one-line notes, country labels and ZIP numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag keywords and the flag column each sets, matched as lower-case substrings.
TAG_KEYWORDS = {
    "is_rever_tag": "rever",
    "is_hannun_tag": "hannun",
    "is_mirakl_tag": "mirakl",
    "is_choose_tag": "choose",
}

# The ten main markets kept by name in summaries; other codes become "XX".
MAIN_MARKETS = ("ES", "DE", "FR", "IT", "AT", "NL", "BE", "PT", "GB", "US")
OTHER_MARKET = "XX"

# Countries whose prices exclude tax, so tax is added to gross.
TAX_EXCLUSIVE_COUNTRIES = ("US",)


def tag_flag(tags: Column, keyword: str) -> Column:
    """1 when the lower-cased tags contain ``keyword``; 0 otherwise, also for NULL."""
    return F.when(F.lower(tags).contains(keyword.lower()), 1).otherwise(0)


def clean_note(note: Column, nested_note: Column) -> Column:
    """The note (else the nested one) with each CR/LF run replaced by a literal ``\\n``."""
    return F.regexp_replace(F.coalesce(note, nested_note), r"[\n\r]+", r"\\n")


def country_label(code: Column, keep: Iterable[str] = MAIN_MARKETS) -> Column:
    """Keep the main-market codes, relabel other codes as XX, keep NULL."""
    keep = list(keep)
    return F.when(code.isNull(), F.lit(None).cast("string")).when(code.isin(keep), code).otherwise(
        F.lit(OTHER_MARKET)
    )


def zip_number(zip_text: Column) -> Column:
    """The digits of a free-text ZIP as a number; -1 when none or more than 18 remain."""
    digits = F.regexp_replace(zip_text, r"[^0-9]", "")
    return (
        F.when(zip_text.isNull() | (F.length(digits) == 0) | (F.length(digits) > 18), F.lit(-1).cast("bigint"))
        .otherwise(digits.cast("bigint"))
    )
