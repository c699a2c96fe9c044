"""Language identification with unigrams over the pieces of a public vocabulary.

Every language has its own probabilities for the same fixed pieces. A text is
scored by the probability of its letters under each language, summed over all
ways to cut its words into pieces: a forward algorithm adds up the
segmentations instead of choosing one. The pieces come from a public
``.tiktoken`` rank file; only their probabilities are learned, as expected
counts over all segmentations of the training words.
"""

from __future__ import annotations

import base64
import functools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: A word is a whole run of letters, however long; probabilities are added as logarithms, which no length exhausts.
LETTER_RUN = re.compile(r"[^\W\d_]+")
#: Share of each language's probability that is spread evenly over all pieces.
UNIFORM_SHARE = 0.01
#: Letters of distinct words that are worked on at a time, and that a worker keeps; texts that are scored at a time.
#: These bound memory only.
LETTER_BLOCK, REMEMBERED_LETTERS, TEXT_BLOCK = 150_000, 2_500_000, 1_000


def newest(words: dict[str, int], number: int) -> list[str]:
    """The last words added, in their order, found without passing the others."""
    return list(islice(reversed(words), number))[::-1]


def blocks(words: Iterable[str]) -> Iterator[list[str]]:
    """The words in lists of about ``LETTER_BLOCK`` letters."""
    block, letters = [], 0
    for word in words:
        block.append(word)
        letters += len(word)
        if letters >= LETTER_BLOCK:
            yield block
            block, letters = [], 0
    if block:
        yield block


@dataclass
class Matches:
    """All pieces found in some words, whose texts lie in one row of positions.

    ``ends`` has each word's last position. ``start``, ``end`` and ``number``
    describe the pieces, ordered by their start within the word; ``cuts`` tells
    where the pieces of the next start begin.
    """

    ends: np.ndarray
    start: np.ndarray
    end: np.ndarray
    number: np.ndarray
    cuts: np.ndarray

    def steps(self) -> list[slice]:
        return list(map(slice, self.cuts[:-1].tolist(), self.cuts[1:].tolist()))


class Pieces:
    """A trie of the vocabulary's lower-case letter pieces as a table of transitions."""

    def __init__(self, rank_file: bytes):
        tokens = {base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line.strip()}
        fits = re.compile(rb" ?[a-z\x80-\xff]+| ")
        self.pieces = sorted({t for t in tokens if fits.fullmatch(t)} | {bytes([b]) for b in (32, *range(97, 123), *range(128, 256))})
        states, edges, self.piece_at = {b"": 0}, [], {}
        for number, piece in enumerate(self.pieces):
            for end in range(1, len(piece) + 1):
                if piece[:end] not in states:
                    edges.append((states[piece[: end - 1]], piece[end - 1], len(states)))
                    states[piece[:end]] = len(states)
            self.piece_at[states[piece]] = number
        self.step = np.zeros((len(states), 256), np.int32)
        source, byte, target = np.array(edges).T
        self.step[source, byte] = target
        self.number = np.full(len(states), -1, np.int32)
        self.number[list(self.piece_at)] = list(self.piece_at.values())

    def matches(self, words: list[str]) -> Matches:
        texts = [b" " + word.encode("utf-8", "replace") for word in words]
        buffer = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        # One more cell per word, so that a word's end is not the next one's start.
        offsets = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        word = np.repeat(np.arange(len(texts)), lengths)
        at = np.arange(len(offsets))
        state, starts, ends, numbers = np.zeros(len(at), np.int32), [], [], []
        reach = 0
        while at.size:
            state = self.step[state, buffer[at + reach]]
            alive = state > 0
            at, state, reach = at[alive], state[alive], reach + 1
            number = self.number[state]
            found = number >= 0
            starts.append(at[found])
            ends.append(at[found] + reach)
            numbers.append(number[found])
        start, end, number = map(np.concatenate, (starts, ends, numbers))
        last = int(offsets.max())
        # The smallest type that holds the offsets is the fastest to sort.
        order = np.argsort(offsets[start].astype(np.min_scalar_type(last)), kind="stable")
        start, end, number = start[order], end[order], number[order]
        cuts = np.searchsorted(offsets[start], np.arange(last + 2))
        shift = word[start]
        return Matches(np.cumsum(lengths + 1) - 1, start + shift, end + shift, number, cuts)

    def forward(self, found: Matches, log_probability: np.ndarray) -> np.ndarray:
        """Log-probability of each word's text up to each position, by language."""
        total = np.full((found.ends[-1] + 1, log_probability.shape[1]), -np.inf)
        total[np.concatenate([[0], found.ends[:-1] + 1])] = 0
        for step in found.steps():
            end = found.end[step]
            total[end] = np.logaddexp(total[end], total[found.start[step]] + log_probability[found.number[step]])
        return total

    def expected_counts(self, words: dict[str, int]) -> np.ndarray:
        """How often each piece is expected in the words, all pieces being equally likely at first."""
        counts = np.zeros(len(self.pieces))
        equal = -np.log(len(self.pieces))
        for block in blocks(words):
            found = self.matches(block)
            before = self.forward(found, np.full((len(self.pieces), 1), equal))[:, 0]
            # How often each position is expected to lie between two pieces, from the words' ends backwards.
            borders = np.zeros(len(before))
            borders[found.ends] = [words[word] for word in block]
            share = np.exp(before[found.start] + equal - before[found.end])
            for step in reversed(found.steps()):
                share[step] *= borders[found.end[step]]
                np.add.at(borders, found.start[step], share[step])
            counts += np.bincount(found.number, share, len(counts))
        return counts

    def log_likelihood(self, words: Iterable[str], log_probability: np.ndarray) -> np.ndarray:
        """Log-probability of each word by language."""
        rows = [np.zeros((0, log_probability.shape[1]))]
        for block in blocks(words):
            found = self.matches(block)
            rows.append(self.forward(found, log_probability)[found.ends])
        return np.concatenate(rows)


@functools.lru_cache(maxsize=1)
def pieces_of(rank_file: bytes) -> Pieces:
    return Pieces(rank_file)


@dataclass
class LanguageModel:
    """Piece probabilities (pieces by languages) for the pieces of ``rank_file``."""

    languages: list[str]
    probability: np.ndarray
    rank_file: bytes


def train(documents: DataFrame, rank_path: str) -> LanguageModel:
    """Learn each language's piece probabilities from all of ``documents`` (``text``, ``lang``).

    Rows whose text or language is null teach nothing. Each task turns its
    words into expected piece counts, so what Spark adds up and the driver
    receives is at most one number per language and piece of the vocabulary.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def piece_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        totals, words, letters = defaultdict(lambda: np.zeros(len(pieces.pieces))), defaultdict(Counter), Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                name = lang.as_py()
                held, known = words[name], len(words[name])
                held.update(LETTER_RUN.findall(text.as_py().lower()))
                letters[name] += sum(map(len, newest(held, len(held) - known)))
                if letters[name] > REMEMBERED_LETTERS // 2:
                    totals[name] += pieces.expected_counts(held)
                    held.clear()
                    letters[name] = 0
        for lang, held in words.items():
            totals[lang] += pieces.expected_counts(held)
        for lang, total in totals.items():
            piece = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(piece)), pa.array(piece), pa.array(total[piece])], ["lang", "piece", "n"]
            )

    counts = (
        documents.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("text", F.col("lang").cast("string"))
        .mapInArrow(piece_counts, "lang string, piece bigint, n double")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    size = len(pieces_of(rank_file).pieces)
    languages = sorted(counts["lang"].unique())
    table = np.zeros((size, len(languages)))
    table[counts["piece"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    table /= np.maximum(table.sum(0), 1e-9)
    return LanguageModel(languages, (1 - UNIFORM_SHARE) * table + UNIFORM_SHARE / size, rank_file)


class Scorer:
    """Scores whole texts; remembers the words it has met."""

    def __init__(self, model: LanguageModel):
        self.pieces, self.languages = pieces_of(model.rank_file), model.languages
        self.log_probability = np.log(model.probability)
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = defaultdict(count().__next__)
        self.table = np.zeros((0, len(self.languages)))
        self.letters = 0

    def __call__(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        if self.letters > REMEMBERED_LETTERS:
            self.forget()
        found, lettered = [], []
        for text in texts:
            runs = LETTER_RUN.findall((text or "").lower())
            lettered.append(any(map(str.isalpha, chain.from_iterable(runs))))
            found.append(np.fromiter(map(self.words.__getitem__, runs), np.int32, len(runs)))
        new = newest(self.words, len(self.words) - len(self.table))
        self.letters += sum(map(len, new))
        self.table = np.concatenate([self.table, self.pieces.log_likelihood(new, self.log_probability)])
        names, scores = [], []
        for runs, has_letter in zip(found, lettered):
            if not has_letter or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.table[runs].sum(0)
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from text to ``struct<lang: string, score: double>``.

    ``score`` is the language's probability among the learned ones, all equally
    likely beforehand; ties go to the first name in alphabetical order. Texts
    that are null or have no letter are ``und`` with score 0, and so is every
    text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in batches:
            names, scores = [], []
            for start in range(0, len(texts), TEXT_BLOCK):
                found = scorer(text.as_py() for text in texts.slice(start, TEXT_BLOCK))
                names += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict
