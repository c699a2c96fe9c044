"""Text quality rules whose limits follow the data.

Each text gets a few shares, such as that of symbols or of repeated words. How
high a share may be is not fixed: it is read from quantile sketches of each
language and source, so that a source of tables or of poems is measured against
its own kind. The sketches merge, so each text is counted in one of them only,
and those of languages and of all texts are made of them. The fewer texts a source
has, the more its language counts beside it, and all texts beside a language.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthclose.llm.staging import staged

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]
#: The shares that have limits, as part and whole. One is added to both, so that texts without the part differ too.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}
#: Quartile distances that a limit lies above the upper quartile, all on a logarithmic scale.
SPREADS = 2.5
#: A limit is at least this multiple of the group's upper quartile, lest trifles count where all texts are alike.
LEAST_FACTOR = 2.0
#: How many texts the wider group counts for beside a group's own texts.
PRIOR_TEXTS = 100
#: Byte classes: 1 white space, 2 symbols, 3 capital letters, 4 other marks, 5 inner bytes of a character.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[[*b"\t\n\v\f\r "]] = 1
BYTE_CLASS[[*b"!\"'()+,-./:;=?@[\\]^_`{}~"]] = 4
BYTE_CLASS[[*SYMBOLS.encode()]] = 2
BYTE_CLASS[ord("A") : ord("Z") + 1] = 3
BYTE_CLASS[0x80:0xC0] = 5


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all are 0 if it is null or has no word."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS)
    classes = np.bincount(BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=6).tolist()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeats = 0
    if len(found := Counter(windows)) < len(windows):
        covered = 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeats += at + 3 - max(covered, at)
                covered = at + 3
    return (
        len(words),
        len(raw) - classes[1] - classes[5],
        classes[2],
        len(lines) - len(set(lines)),
        repeats,
        len(lines),
        classes[3],
        classes[4],
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    table = np.array([text_counts(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], COUNTS)


def counted(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, the struct ``quality`` with the values of ``COUNTS``, and the whole row as ``document``."""
    return documents.select("lang", "source", counts_of("text").alias("quality"), F.struct("*").alias("document"))


def log_share(name: str) -> Column:
    part, whole = SHARES[name]
    return F.ln((F.col(f"quality.{part}") + 1) / (F.col(f"quality.{whole}") + 1))


def quality_limits(counts: DataFrame) -> DataFrame:
    """The highest logarithm of each share that a language and source allows, one row per pair.

    A limit lies ``SPREADS`` quartile distances above the upper quartile, and at
    ``LEAST_FACTOR`` times that quartile at least. The
    quartiles of a pair with n texts count n times, those of its language
    ``PRIOR_TEXTS`` times, and so on from languages to all texts, so one text more
    never moves a limit far. Null languages and sources are groups like any
    other. Texts without words have no say.
    """
    names = list(SHARES)
    sketches = counts.where("quality.n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(log_share(name)).alias(name) for name in names)
    )
    sketches = staged(sketches, "quality-sketches")

    def quartiles(groups: DataFrame, *by: str) -> DataFrame:
        found = [F.kll_sketch_get_quantile_double(name, F.lit([0.25, 0.75])) for name in names]
        return groups.select(*by, "n", F.array(*found).alias("own"))

    def merged(*by: str) -> DataFrame:
        # A constant groups all rows, and none of an empty table.
        return quartiles(sketches.groupBy(*by, F.lit("all")).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in names)), *by)

    def beside(wider: Column) -> Column:
        blend = lambda own, other: (own * F.col("n") + other * PRIOR_TEXTS) / (F.col("n") + PRIOR_TEXTS)
        return F.zip_with("own", wider, lambda own, other: F.zip_with(own, other, blend))

    everything = merged().select(F.col("own").alias("of_all"))
    languages = merged("lang").crossJoin(F.broadcast(everything)).select(F.col("lang").alias("of_lang"), beside(F.col("of_all")).alias("of_language"))
    pairs = quartiles(sketches, "lang", "source").join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    limit = lambda both: both[1] + F.greatest(SPREADS * (both[1] - both[0]), F.lit(math.log(LEAST_FACTOR)))
    return staged(pairs.select("lang", "source", F.transform(beside(F.col("of_language")), limit).alias("limits")), "quality-limits")


def judged(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``counted``.

    A text fails the base rules if it has fewer than 50 words or if more than
    half of its words stand in three-word windows that occur twice or more. It
    is kept if it passes them and none of its shares is over the limit for its
    language and source. Null and empty texts have no words, so they fail.
    Repeated rows are judged alike.
    """
    groups = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    fits = [F.coalesce(log_share(name) <= F.col("limits")[i], F.lit(True)) for i, name in enumerate(SHARES)]
    return (
        counts.join(groups, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
        .withColumn("base_failed", F.expr("quality.n_words < 50 OR 100 * quality.n_repeat_words > 50 * quality.n_words"))
        .withColumn("kept", ~F.col("base_failed") & reduce(Column.__and__, fits))
        .drop("of_lang", "of_source", "limits")
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (``text``, ``lang``, ``source`` and any others) that are kept, as they were."""
    counts = counted(documents)
    return judged(counts, quality_limits(counts.drop("document"))).where("kept").select("document.*")
