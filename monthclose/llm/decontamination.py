"""Find benchmark passages in training documents by winnowed fingerprints.

Texts become hashes of short word sequences, and of every few neighbouring
hashes only the least is kept as a fingerprint. Two texts that share a passage
of the looked-for length always keep the same fingerprint within it, so an
equality join of the kept ones finds every such passage. Each hit is then
extended to both sides by comparing the words around it. All steps are DataFrame and
SQL expressions, and each document is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthclose.llm.staging import staged

#: The characters that separate words: ASCII without digits and, after lower-casing, letters.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isdigit() and not chr(code).islower())
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A gram is a hash's upper 33 bits and, below them, the position it starts at.
POSITION_BITS = 31
MARK = "struct<gram: bigint, at: int, around: array<string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Lower-case words; null and empty texts have none. Only A to Z are lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, f"[{SEPARATORS}]+"), "")


def over_windows(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every ``length`` neighbours, from values that cover 1, 2, 4, ... of them."""

    def step(values: Column, covered: int) -> Column:
        if covered == length:
            return values
        gap = min(covered, length - covered)

        def pairs(held: Column) -> Column:
            left = F.greatest(F.size(held) - gap, F.lit(0))
            return F.zip_with(F.slice(held, 1, left), F.slice(held, gap + 1, left), lambda a, b: combine(a, b))

        return step(let(values, pairs), covered + gap)

    return step(values, 1)


def gram_length(span: int) -> int:
    return (2 * span + 4) // 5


def grams(words: Column, span: int) -> Column:
    """Each position's hash of ``gram_length(span)`` words, with the position in the low bits."""
    hashes = over_windows(F.transform(words, lambda word: F.xxhash64(word)), gram_length(span), lambda a, b: F.xxhash64(a, b))
    return F.transform(hashes, lambda value, at: F.shiftleft(value, POSITION_BITS).bitwiseOR(at.cast("bigint")))


def fingerprints(words: Column, span: int) -> Column:
    """The kept grams, each with its place and the words around it; null stands for what lies outside the text.

    Any passage of ``span`` words has at least one kept gram, and equal passages the same.
    """
    gram, window = gram_length(span), span - gram_length(span) + 1
    position = lambda kept: kept.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

    def mark(kept: Column, padded: Column) -> Column:
        around = F.slice(padded, position(kept) + 1, 2 * window + gram - 2)
        return F.struct(F.shiftright(kept, POSITION_BITS).alias("gram"), position(kept).alias("at"), around.alias("around"))

    edge = F.array_repeat(F.lit(None).cast("string"), window - 1)
    least = F.array_distinct(over_windows(grams(words, span), window, F.least))
    marks = let(F.concat(edge, words, edge), lambda padded: F.transform(least, lambda kept: mark(kept, padded)))
    return F.when(F.size(words) >= span, marks).otherwise(F.expr(f"CAST(array() AS array<{MARK}>)"))


def shared_starts(here: Column, there: Column, span: int) -> Column:
    """Offsets from a common fingerprint at which ``span`` equal words begin in both texts."""
    window = span - gram_length(span) + 1

    def start(at: int) -> Column:
        within = F.get(here, F.lit(at)).isNotNull() & F.get(here, F.lit(at + span - 1)).isNotNull()
        return F.when(within & (F.slice(here, at + 1, span) == F.slice(there, at + 1, span)), F.lit(at - window + 1))

    return F.array_compact(F.array(*map(start, range(window))))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Where ``benchmark`` (``item_id``, ``text``) occurs in ``documents`` (``doc_id``, ``text``).

    An occurrence is ``span`` consecutive words of an item; an item with fewer
    words, but not none, must occur whole. Returns a row for each document,
    item and place (``start`` counts words from 0, ``length`` words), and for
    every document a row without item, so that each has its ``n_words``. Rows
    that share a ``doc_id`` count as one document, of the longest one's length.
    Hashes only find candidates; a passage counts if all its words are equal.
    """
    items = staged(
        benchmark.select("item_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))
        .where("size(words) > 0")
        .withColumn("length", F.least(F.size("words"), F.lit(span))),
        "benchmark-words",
    )
    lengths = sorted(row.length for row in items.select("length").distinct().collect())
    texts = documents.select("doc_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))

    def marked(length: int) -> Column:
        kept = fingerprints(F.col("words"), length)
        return F.transform(kept, lambda mark: F.struct(F.lit(length).alias("length"), mark["gram"], mark["at"], mark["around"].alias("here")))

    no_mark = F.expr("named_struct('length', 0, 'gram', CAST(NULL AS bigint), 'at', CAST(NULL AS int), 'here', CAST(NULL AS array<string>))")
    found = texts.select("doc_id", F.size("words").alias("n_words"), F.inline(F.concat(F.array(no_mark), *map(marked, lengths))))
    sought = None
    for length in lengths:
        some = items.where(F.col("length") == length).select("item_id", "length", F.inline(fingerprints(F.col("words"), length)))
        sought = some if sought is None else sought.unionAll(some)
    nowhere = F.expr("CAST(array() AS array<int>)")
    if sought is None:
        return found.select("doc_id", "n_words", F.lit(None).alias("item_id"), F.lit(None).cast("int").alias("start"), "length").distinct()
    starts = nowhere
    for length in lengths:
        starts = F.when(F.col("length") == length, shared_starts(F.col("here"), F.col("there"), length)).otherwise(starts)
    return (
        found.join(sought.select("item_id", "length", "gram", F.col("around").alias("there")), ["length", "gram"], "left")
        .where("there IS NOT NULL OR length = 0")
        .select("doc_id", "n_words", "item_id", "length", "at", F.explode_outer(starts).alias("offset"))
        .where("offset IS NOT NULL OR length = 0")
        .groupBy("doc_id", "item_id", (F.col("at") + F.col("offset")).alias("start"), "length")
        .agg(F.max("n_words").alias("n_words"))
    )
