"""Secrets in texts: known forms, and strings that look random.

Passwords and keys in known forms are found by patterns. Other keys have no
form but randomness, so two character Markov models judge every long string:
one of random strings and one of ordinary words, identifiers and numbers, each
learned from labelled samples. The parts of a string whose log-likelihood ratio
favours the random model by enough are secrets too, so a key is found behind a
long path or name as well. All steps are Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group whose length counts, its least length, and strings of which a text with a match has one.
FORMS = [
    ("assign", ASSIGNED, 1, 8, ["password", "passwd", "secret", "token", "apikey", "api_key"]),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16, ["akia"]),
    ("hex", "[0-9a-f]{32,}", 0, 32, []),
]
RANDOM = "random"
KINDS = [form[0] for form in FORMS] + [RANDOM]
#: Strings that the Markov models judge, and the characters these consist of.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Shorter random parts of a long string can be abbreviations.
LEAST_LENGTH, LEAST_PART = 12, 10
LONG_STRING = f"[{ALPHABET}]{{{LEAST_LENGTH},}}"
#: Any known form with its least length, to blank them out.
KNOWN = "|".join([ASSIGNED.replace("=-]+)", "=-]{8,})"), "AKIA[A-Z0-9]{12,}", "[0-9a-f]{32,}"])
SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"
#: Elements and characters that are walked at a time, so that the work grows with the text and not with its square.
STEP = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``start`` combined with the values before each place, and at last with all of them.

    ``combine`` must be associative.
    """

    def along(some: Column, first: Column) -> Column:
        return F.aggregate(some, F.array(first), lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x)))

    steps = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / STEP).cast("int")), lambda i: along(F.slice(values, i * STEP + 1, STEP), start))

    def joined(parts: Column) -> Column:
        before = along(F.transform(parts, lambda part: F.element_at(part, -1)), start)
        shifted = F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda part, x: F.transform(F.slice(part, 1, F.size(part) - 1), lambda y: combine(x, y)))
        return F.array_append(F.flatten(shifted), F.element_at(before, -1))

    return let(steps, joined)


def pattern_spans(text: Column, kind: str, pattern: str, group: int, least: int, hints: list[str]) -> Column:
    """Spans of the pattern's leftmost non-overlapping matches whose group has ``least`` characters.

    Positions are code points from 0, the end exclusive. The text between the
    matches, which ``split`` gives, tells where each match lies.
    """
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda whole, value: F.struct(F.length(whole).alias("length"), value.alias("value")),
    )
    between = F.transform(F.split(text, pattern), F.length)

    def spans(found: Column) -> Column:
        lengths = F.zip_with(found["between"], found["matches"], lambda gap, match: gap + F.coalesce(match["length"], F.lit(0)))

        def span(match: Column, end: Column) -> Column:
            return F.struct((end - match["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), match["value"].alias("value"))

        ends = F.slice(running(lengths, F.lit(0), lambda a, b: a + b), F.lit(2), F.size(found["matches"]))
        return F.filter(F.zip_with(found["matches"], ends, span), lambda found: F.length(found["value"]) >= least)

    possible = [F.contains(F.lower(text), F.lit(hint)) for hint in hints] or [F.regexp_like(text, F.lit(pattern))]
    found = let(F.struct(matches.alias("matches"), between.alias("between")), spans)
    return F.when(reduce(Column.__or__, possible), found).otherwise(F.expr(f"CAST(array() AS {SPANS})"))


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each pair of ``ALPHABET`` characters: random strings against ordinary ones."""

    ratios: list[float]
    least_ratio: float

    def ratio(self, string: Column) -> Column:
        """The sum over all pairs of neighbouring characters."""
        places = F.transform(F.split(string, ""), lambda character: F.instr(F.lit(ALPHABET), character) - 1)

        def total(at: Column) -> Column:
            pairs = F.zip_with(F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(0))), F.slice(at, 2, F.size(at)), lambda a, b: a * len(ALPHABET) + b)
            return F.aggregate(pairs, F.lit(0.0), lambda ratio, pair: ratio + F.coalesce(F.get(F.lit(self.ratios), pair), F.lit(0.0)))

        return let(places, total)

    def random_parts(self, span: Column) -> Column:
        """Spans of the random parts of a long string's span.

        A part is one or more neighbouring runs of letters and digits. The parts
        are those with the greatest sum of ratios, less ``least_ratio`` for each
        part: ``closed`` is the best choice so far, and ``open`` the best one
        whose last part reaches up to the latest run.
        """
        runs = F.transform(
            F.regexp_extract_all(span["value"], F.lit("([A-Za-z0-9]*)([^A-Za-z0-9]+|$)"), F.lit(0)),
            lambda run: F.struct(F.length(run).alias("length"), F.regexp_extract(run, "^[A-Za-z0-9]*", 0).alias("string")),
        )
        rated = F.transform(
            runs, lambda run: F.struct(run["length"].alias("length"), F.length(run["string"]).alias("size"), self.ratio(run["string"]).alias("ratio"))
        )

        def choice(score: Column, parts: Column) -> Column:
            return F.struct(score.alias("score"), parts.alias("parts"))

        def part(start: Column, end: Column) -> Column:
            return F.array(F.struct(start.alias("start"), end.alias("end")))

        def add(state: Column, run: Column) -> Column:
            closed, last = F.greatest(state["closed"], state["open"]), F.element_at(state["open"]["parts"], -1)
            end = state["at"] + run["size"]
            begun = choice(closed["score"] - self.least_ratio + run["ratio"], F.concat(closed["parts"], part(state["at"], end)))
            before = F.slice(state["open"]["parts"], 1, F.size(state["open"]["parts"]) - 1)
            longer = choice(state["open"]["score"] + run["ratio"], F.concat(before, part(last["start"], end)))
            return F.struct(
                (state["at"] + run["length"]).alias("at"), closed.alias("closed"), F.greatest(begun, longer).alias("open")
            )

        none = choice(F.lit(0.0), F.expr("CAST(array() AS array<struct<start: int, end: int>>)"))
        never = choice(F.lit(-math.inf), part(F.lit(0), F.lit(0)))
        start = F.struct(span["start"].alias("at"), none.alias("closed"), never.alias("open"))
        parts = F.aggregate(rated, start, add, lambda state: F.greatest(state["closed"], state["open"])["parts"])
        return F.transform(
            F.filter(parts, lambda found: found["end"] - found["start"] >= LEAST_PART),
            lambda found: F.struct(
                found["start"].alias("start"),
                span["kind"].alias("kind"),
                found["end"].alias("end"),
                F.substring(span["value"], found["start"] - span["start"] + 1, found["end"] - found["start"]).alias("value"),
            ),
        )


def train(samples: DataFrame, least_ratio: float = 5.0) -> RandomnessModel:
    """Learn from labelled strings (``string``, ``random``): first-order Markov models of both classes.

    Pairs of characters are counted over all samples; the driver gets one count
    per class and pair, at most 2 x 66 x 66. Every pair counts once more than
    it occurs. Characters outside ``ALPHABET`` and null strings are passed over.
    """
    pairs = (
        samples.where(F.length("string") > 1)
        .select("random", "string", F.explode(F.expr("sequence(1, length(string) - 1)")).alias("at"))
        .groupBy("random", F.expr("substring(string, at, 2)").alias("pair"))
        .count()
        .collect()
    )
    size = len(ALPHABET)
    counts = {True: [1.0] * size**2, False: [1.0] * size**2}
    for row in pairs:
        first, second = (ALPHABET.find(character) for character in row.pair)
        if row.random is not None and first >= 0 and second >= 0:
            counts[row.random][first * size + second] += row["count"]
    logs = {}
    for label, table in counts.items():
        totals = [sum(table[at : at + size]) for at in range(0, size**2, size)]
        logs[label] = [math.log(n / totals[i // size]) for i, n in enumerate(table)]
    return RandomnessModel([r - o for r, o in zip(logs[True], logs[False])], least_ratio)


#: Ordinary strings made of a word and the one after it, also shortened to consonants, and of ``n``, a number of up to 18 digits.
SHAPES = [
    "word",
    "lower(word)",
    "upper(word)",
    "concat(lower(word), initcap(next))",
    "concat(initcap(word), initcap(next))",
    "concat(lower(word), n % 100)",
    "concat(upper(word), n % 1000)",
    "concat(n % 100, word)",
    "concat(lower(word), n % 100, initcap(next))",
    "translate(lower(word), 'aeiou', '')",
    "concat(translate(upper(word), 'AEIOU', ''), initcap(next))",
    "CAST(n AS string)",
]


def labelled_strings(documents: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Samples for ``train`` out of about ``max_documents`` documents, chosen by a hash of ``doc_id``.

    The random strings are the values of known secret forms and, as these may be
    few or all of one kind, digests of the texts. The ordinary ones are one in eight
    words of each text, chosen by a hash, in the ``SHAPES`` of names, constants, parts of paths,
    versions and numbers, which texts without code lack.
    """
    every = max(1, math.ceil(documents.count() / max_documents))
    texts = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    known = F.concat(*(pattern_spans(F.col("text"), *form) for form in FORMS))
    digests = F.expr("array(base64(unhex(sha2(text, 256))), sha2(text, 224))")
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][a-z]{2,}\b"), F.lit(0))
    words = F.filter(words, lambda word, at: F.pmod(F.xxhash64(word, at), F.lit(8)) == 0)
    shapes = " ".join(f"WHEN {i} THEN {shape}" for i, shape in enumerate(SHAPES))
    ordinary = (
        texts.select(words.alias("words"))
        .select("words", F.posexplode("words").alias("at", "word"))
        .selectExpr("at", "word", "coalesce(get(words, at + 1), '') AS next", "pmod(xxhash64(word, at), 1000000000000000000) AS n")
        .selectExpr(f"CASE at % {len(SHAPES)} {shapes} END AS string", "false AS random")
    )
    return (
        texts.select(F.explode(known["value"]).alias("string"), F.lit(True).alias("random"))
        .unionAll(texts.select(F.explode(digests).alias("string"), F.lit(True).alias("random")))
        .unionAll(ordinary)
    )


def with_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Each row as the struct ``document``, with all ``secrets`` of its ``text`` by start and kind.

    ``secrets`` is an array of ``struct<start, kind, end, value>``. ``kind`` is an
    index into ``KINDS``. Positions are code points from 0, the end exclusive.
    Random strings are looked for in what known forms leave of the text. Null
    and empty texts have no secrets, and repeated rows the same ones.
    """
    # Numbered names, so that no column of the documents meets a working column.
    numbered = {f"column_{i}": name for i, name in enumerate(documents.columns)}
    kept = list(numbered)
    text = F.coalesce(kept[documents.columns.index("text")], F.lit(""))
    known = F.concat(*(pattern_spans(text, *form) for form in FORMS))
    blanks = F.transform(F.regexp_extract_all(text, F.lit(KNOWN), F.lit(0)), lambda form: F.repeat(F.lit(" "), F.length(form)))
    pieces = F.zip_with(F.split(text, KNOWN), blanks, lambda clear, blank: F.concat(clear, F.coalesce(blank, F.lit(""))))
    rest = F.when(F.size("known") > 0, F.array_join(pieces, "")).otherwise(text)
    long = pattern_spans(F.col("rest"), RANDOM, LONG_STRING, 0, LEAST_LENGTH, [])
    found = F.array_sort(F.concat("known", F.flatten(F.transform("long", model.random_parts))))
    # Generators of one row, so that the spans are computed once however often they are used.
    return (
        documents.toDF(*kept)
        .select(*kept, F.explode(F.array(known)).alias("known"))
        .select(*kept, "known", F.explode(F.array(rest)).alias("rest"))
        .select(*kept, "known", F.explode(F.array(long)).alias("long"))
        .select(*kept, F.explode(F.array(found)).alias("secrets"))
        .select(F.struct(*(F.col(column).alias(name) for column, name in numbered.items())).alias("document"), "secrets")
    )


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping ones become one."""
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STEP}}}"), F.lit(0))

    def cut(parts: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, out of parts of ``STEP`` characters."""
        first, last = F.floor(start / STEP).cast("int"), F.floor((end - 1) / STEP).cast("int")

        def piece(i: Column) -> Column:
            left = F.greatest(start - i * STEP, F.lit(0))
            return F.substring(F.get(parts, i), left + 1, F.least(end - i * STEP, F.lit(STEP)) - left)

        return F.when(end > start, F.array_join(F.transform(F.sequence(first, last), piece), "")).otherwise("")

    def clear(both: Column) -> Column:
        ends = running(both["secrets"]["end"], F.lit(0), F.greatest)
        starts = F.array_append(both["secrets"]["start"], F.length(text))
        gaps = F.zip_with(ends, starts, lambda end, start: F.struct(end.alias("start"), start.alias("end")))
        # A secret that begins before an earlier one has ended leaves no gap and adds no mask.
        apart = F.filter(gaps, lambda gap, i: (gap["end"] >= gap["start"]) | (i == 0) | (i == F.size(gaps) - 1))
        return F.array_join(F.transform(apart, lambda gap: cut(both["parts"], gap["start"], gap["end"])), mask)

    return F.when(F.size(secrets) > 0, let(F.struct(secrets.alias("secrets"), parts.alias("parts")), clear)).otherwise(text)
