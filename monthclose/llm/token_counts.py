"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character, and dynamic programming keeps only the best score up to there and
how many pieces reach it. Equal scores are settled as unigram tokenizers do:
the cut whose last piece starts first stays.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: How much worse an unknown character is than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Word counts that a worker remembers before it starts afresh; it bounds memory only.
REMEMBERED_WORDS = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their log-probabilities; spaces are written as ``SPACE``."""

    pieces: tuple[tuple[str, float], ...]


def ranked_vocabulary(model_path: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model whose scores are ranks, such as a BPE model.

    The rank becomes a probability by Zipf's law, 1 / (rank + 1) without a
    common factor. Its logarithm is rounded to 20 binary places, so that sums
    are exact and ties are real ones.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (model.IsControl, model.IsUnknown, model.IsByte, model.IsUnused)
    ids = [i for i in range(model.GetPieceSize()) if not any(test(i) for test in special)]
    ranked = sorted(ids, key=lambda i: (-model.GetScore(i), i))
    score = lambda rank: -round(math.log(rank + 1) * 2**20) / 2**20 - 2.0
    return Vocabulary(tuple((model.IdToPiece(i), score(rank)) for rank, i in enumerate(ranked)))


class Counter(dict):
    """Number of pieces of each part of a text that no piece can reach beyond."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        inside = re.compile(f"[^{SPACE}]{SPACE}|\n")
        whole = any(inside.search(piece) for piece, _ in vocabulary.pieces)
        self.parts = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __missing__(self, part: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in part]
        for end, piece in self.automaton.iter(part):  # for one end, the longest piece comes first
            ending[end].append(piece)
        best, pieces = [0.0], [0]
        for end, character in enumerate(part):
            top, count = -math.inf, 0
            for length, score in ending[end]:
                if (total := best[end + 1 - length] + score) > top:
                    top, count = total, pieces[end + 1 - length] + 1
            if character not in self.single and best[end] + self.unknown > top:
                top, count = best[end] + self.unknown, pieces[end] + len(character.encode("utf-8", "replace"))
            best.append(top)
            pieces.append(count)
        if len(part) <= 64:
            self[part] = pieces[-1]
        return pieces[-1]

    def count(self, text: str | None) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        return sum(map(self.__getitem__, self.parts.findall(spaced)))


@functools.lru_cache(maxsize=1)
def counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def token_count(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function from text to its number of tokens.

    A text starts with a space that is not written, and a character without a
    piece counts as its UTF-8 bytes. Null and empty texts have no tokens.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = counter(shared.value).count
        for texts in batches:
            yield pa.array((of(text.as_py()) for text in texts), pa.int64())

    return count
