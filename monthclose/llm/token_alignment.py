"""Alignment of two tokenizers' tokens of the same texts.

Tokens are byte ranges. Where tokens of both tokenizers end at the same byte,
a group ends: its tokens spell the same bytes in two ways. To find these places
the ends of both are merged in order. Binary searches along the diagonals of
the merge cut it into pieces of equal work, which know nothing of each other;
each gives the overlaps of its tokens, and groups that reach over the border of
two pieces are stitched together afterwards.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthclose.llm.byte_bpe import SPLIT_PATTERN, WHITE_SPACE
from monthclose.llm.staging import staged

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Cuts that a worker remembers before it starts afresh; it bounds memory only.
REMEMBERED_CUTS = 200_000
#: Texts that are cut into words at a time.
TEXTS = 100
#: Ends of tokens that one piece of the merge holds.
WORK = 1 << 16
ALIGNED = T.StructType([T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("a_ids", "b_ids", "a_ends", "b_ends")])
DIGEST = T.StructType([T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")])
DIGEST = DIGEST.add("groups_sha256", "string").add("pairs", T.ArrayType(T.LongType())).add("times", T.ArrayType(T.IntegerType()))


@dataclass(frozen=True)
class Tokenizer:
    """Encodes cuts of text that start a word or with white space; ``spelled`` has the bytes of each id."""

    encode: Callable[[list[str]], Iterable[list[int]]]
    spelled: list[bytes]
    joined: str = ""

    @functools.cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(token) for token in self.spelled], np.int32)


def byte_level_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a byte-level BPE definition (JSON), whose vocabulary writes each byte as one character.

    Its merges must come in the order of the ids they make, as they do wherever a
    rank file of the same vocabulary exists.
    """
    model = json.loads(definition)["model"]
    made = [model["vocab"]["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in model["merges"]]
    if made != sorted(made):
        raise ValueError("The merges of the byte-level vocabulary are not in the order of its ids")
    # Printable characters of Latin-1 stand for their own bytes; the others follow from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(byte): byte for byte in plain}
    byte_of |= {chr(0x100 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {token["content"] for token in json.loads(definition)["added_tokens"]}
    ranks = {bytes(map(byte_of.get, token)): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return Tokenizer(lambda cuts: map(encoding.encode_ordinary, cuts), spelled)


def piece_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer of a SentencePiece model that puts a space before each text.

    A piece that has a space behind another character would reach from one word
    to the next; such models are refused. Other white space within a longer piece
    is found in ``joined``: no text may be cut before it.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.IdToPiece(i) for i in range(pieces.GetPieceSize())]
    if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
        raise ValueError("The piece vocabulary has pieces that reach from one word to the next")
    joined = "".join(sorted(set(re.findall(f"[{WHITE_SPACE}]", "".join(name for name in names if len(name) > 1)))))
    spelled = [bytes([int(name[1:-1], 16)]) if pieces.IsByte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]

    def encode(cuts: list[str]) -> Iterator[list[int]]:
        # The model's own space replaces a written one, or is taken away again.
        found = pieces.Encode([cut[1:] if cut[0] == " " else cut for cut in cuts], num_threads=1)
        return (ids if cut[0] == " " and ids else ids[1:] or [pieces.PieceToId(SPACE)] for cut, ids in zip(cuts, found))

    return Tokenizer(encode, spelled, joined)


class Words(dict):
    """Maps a cut of text to its ids by both tokenizers, as 32-bit integers.

    The second is None if its tokens do not spell the cut. Cuts that repeat are
    encoded once, so frequent words only cost looking them up.
    """

    def __init__(self, a: Tokenizer, b: Tokenizer):
        super().__init__()
        self.a, self.b = a, b
        white, joined = WHITE_SPACE, re.escape(a.joined + b.joined)
        further = f"(?:[{joined}][{white}]*[^{white}]*)*" if joined else ""
        self.cuts = re.compile(f"[{white}]*[^{white}]+{further}|[{white}]+")

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Both ids of each text; empty for an empty text, and for one that its tokens do not spell."""
        if len(self) > REMEMBERED_CUTS:
            self.clear()
        cuts = [self.cuts.findall(text) for text in texts]
        new = list(set().union(*cuts) - self.keys())
        for cut, a_ids, b_ids in zip(new, self.a.encode(new), self.b.encode(new)):
            same = b"".join(map(self.b.spelled.__getitem__, b_ids)) == cut.encode()
            self[cut] = array("i", a_ids).tobytes(), array("i", b_ids).tobytes() if same else None
        for parts in cuts:
            a_ids, b_ids = zip(*map(self.__getitem__, parts)) if parts else ((), ())
            yield (b"", b"") if None in b_ids else (b"".join(a_ids), b"".join(b_ids))


@functools.lru_cache(maxsize=1)
def shared_words(definition: str, model: bytes) -> Words:
    return Words(byte_level_tokenizer(definition), piece_tokenizer(model))


@dataclass(frozen=True)
class Overlaps:
    """Pairs of overlapping tokens, in order, and whether both end there."""

    a: np.ndarray
    b: np.ndarray
    closed: np.ndarray


def diagonal_cuts(a: np.ndarray, b: np.ndarray, work: int) -> np.ndarray:
    """How many of ``a`` are among the first ``work``, 2 x ``work``, ... merged ends; of equal ends, ``a``'s come first."""
    diagonals = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = (diagonals - len(b)).clip(0), diagonals.clip(max=len(a))
    while (open_cuts := np.flatnonzero(low < high)).size:
        middle = (low[open_cuts] + high[open_cuts]) // 2
        more = a[middle] <= b[diagonals[open_cuts] - middle - 1]
        low[open_cuts[more]], high[open_cuts[~more]] = middle[more] + 1, middle[~more]
    return np.stack([low, diagonals - low])


def piece_overlaps(a: np.ndarray, b: np.ndarray, first_a: int, first_b: int) -> tuple[Overlaps, int, int]:
    """The overlaps that end within one piece, and its first and last end."""
    ends = np.concatenate([a, b])
    order = np.argsort(ends, kind="stable")
    ends, of_a = ends[order], order < len(a)
    at_a, at_b = first_a + np.cumsum(of_a) - of_a, first_b + np.cumsum(~of_a) - ~of_a
    again = np.diff(ends, prepend=-1) == 0
    closed = np.append(again[1:], False)
    return Overlaps(at_a[~again], at_b[~again], closed[~again]), int(ends[0]), int(ends[-1])


def merged_overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> Overlaps:
    """All overlaps of two rows of tokens that are given by their rising ends and end together."""
    pieces: list[Overlaps] = []
    cuts, last = diagonal_cuts(a, b, work), -1
    for (from_a, from_b), (to_a, to_b) in zip(cuts.T, cuts.T[1:]):
        if from_a + from_b == to_a + to_b:
            continue
        piece, first, end = piece_overlaps(a[from_a:to_a], b[from_b:to_b], from_a, from_b)
        if first == last:  # the second token that ends here lies in this piece, the first one in the one before
            pieces[-1].closed[-1] = True
            piece = Overlaps(piece.a[1:], piece.b[1:], piece.closed[1:])
        if len(piece.a):
            pieces.append(piece)
        last = end
    none = np.zeros(0, np.int64)
    return Overlaps(*(np.concatenate([getattr(piece, name) for piece in pieces] or [none]) for name in ("a", "b", "closed")))


def token_aligner(spark: SparkSession, byte_level_path: str, piece_path: str) -> Callable[[Column], Column]:
    """A column function from text to its tokens by two tokenizers, cut into groups that spell the same bytes.

    ``byte_level_path`` names a byte-level BPE definition (JSON), ``piece_path`` a
    SentencePiece model. Both encode the text behind one space, without special
    tokens. The result has ``a_ids`` and ``b_ids``, and ``a_ends`` and ``b_ends``, which
    say how many of them the groups up to each one hold. All are empty for null
    and empty texts, and for those that a tokenizer does not give back byte for
    byte, such as texts with the character that stands for a space.
    """
    with open(byte_level_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        files = spark.sparkContext.broadcast((definition.read(), model.read()))

    @F.arrow_udf(ALIGNED)
    def align(texts: pa.Array) -> pa.Array:
        words = shared_words(*files.value)
        encoded = []
        for start in range(0, len(texts), TEXTS):
            encoded += words.encode([f" {text}" if text else "" for text in texts.slice(start, TEXTS).to_pylist()])
        sides = [[ids[i] for ids in encoded] for i in range(2)]
        starts = [np.cumsum([0, *(len(ids) // 4 for ids in side)]) for side in sides]
        ids = [np.frombuffer(b"".join(side), np.int32) for side in sides]
        ends = [np.cumsum(tokenizer.sizes[some], dtype=np.int64) for tokenizer, some in zip((words.a, words.b), ids)]
        found = merged_overlaps(*ends)
        closing = found.a[found.closed], found.b[found.closed]
        groups = np.searchsorted(closing[0], starts[0])
        columns = [pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(some)) for some, start in zip(ids, starts)]
        for last, start in zip(closing, starts):
            within = last + 1 - np.repeat(start[:-1], np.diff(groups))
            columns.append(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(within.astype(np.int32))))
        return pa.StructArray.from_arrays(columns, ["a_ids", "b_ids", "a_ends", "b_ends"])

    return align


@functools.lru_cache(maxsize=1)
def digit_table(digits: int) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of up to ``digits`` decimal digits, each with a free byte behind, and which bytes it needs."""
    powers = 10 ** np.arange(digits - 1, -1, -1)
    numbers = np.arange(10**digits)[:, None]
    written = np.hstack([numbers // powers % 10 + ord("0"), numbers * 0]).astype(np.uint8)
    return written, np.hstack([numbers >= powers[:-1], numbers >= [0, 0]])


def decimals(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal digits with its mark behind, as one run of bytes, and where each one ends."""
    written, needed = digit_table(len(str(ids.max(initial=0))))
    digits, needed = written[ids], needed[ids]
    digits[:, -1] = marks
    return digits[needed], np.cumsum(needed.sum(1))


@F.arrow_udf(DIGEST)
def group_digest(aligned: pa.Array) -> pa.Array:
    """Sizes of an alignment, the SHA-256 of its groups, and its linked id pairs with how often each occurs.

    The groups are written as ``a1,a2|b1;a3|b2``. A pair of ids is linked by tokens
    that end together, the last ones of a group; it is ``a`` x 2**32 + ``b``. The
    digest of a text without tokens is empty.
    """
    a_ids, b_ids, a_ends, b_ends = (aligned.field(i) for i in range(4))
    a, b = a_ids.flatten().to_numpy(), b_ids.flatten().to_numpy()
    starts = [np.cumsum([0, *lists.value_lengths().to_pylist()]) for lists in (a_ids, b_ids, a_ends)]
    per_text = np.diff(starts[2])
    a_to = a_ends.flatten().to_numpy() + np.repeat(starts[0][:-1], per_text)
    b_to = b_ends.flatten().to_numpy() + np.repeat(starts[1][:-1], per_text)
    a_sizes, b_sizes = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(b_to - b_sizes, a_sizes)] = a
    ids[np.arange(len(b)) + np.repeat(a_to, b_sizes)] = b
    marks[a_to + b_to - b_sizes - 1], marks[a_to + b_to - 1] = ord("|"), ord(";")
    run, ends = decimals(ids, marks)
    borders = np.append(0, ends)[starts[0] + starts[1]].tolist()
    digests = [hashlib.sha256(run[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(borders, borders[1:])]

    text = np.repeat(np.arange(len(aligned)), per_text)
    linked = (a[a_to - 1].astype(np.int64) << 32) + b[b_to - 1]
    order = np.lexsort((linked, text))
    text, linked = text[order], linked[order]
    first = np.flatnonzero(np.diff(linked, prepend=-1).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    times = np.diff(np.append(first, len(linked))).astype(np.int32)
    lists = pa.array(np.searchsorted(text[first], np.arange(len(aligned) + 1)), pa.int32())
    columns = [pa.array(np.diff(start)) for start in starts]
    columns += [pa.array(digests, pa.string()), pa.ListArray.from_arrays(lists, pa.array(linked[first])), pa.ListArray.from_arrays(lists, pa.array(times))]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])


def link_counts(digested: DataFrame) -> DataFrame:
    """How often each linked ``pair`` occurs in all rows, and whether that is the most for its second id."""
    pairs = digested.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy("link.pairs").agg(F.sum("link.times").alias("total"))
    most = F.expr("max(total) OVER (PARTITION BY pairs & 4294967295)")
    return pairs.select(F.col("pairs").alias("pair"), "total", (F.col("total") == most).alias("is_best"))


def align_documents(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of each document align, and how usual its links are among all documents.

    ``documents`` has ``doc_id`` and ``text``; repeated rows and null ids are documents
    like others. Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links that are the most frequent ones of their second id),
    ``count_sum`` (how often the links' pairs occur in all documents, summed) and
    ``groups_sha256``, see ``group_digest``. Documents without tokens have zeros.

    Each document's distinct pairs are joined with the table of counts, which
    Spark broadcasts only if its written size allows.
    """
    align = token_aligner(documents.sparkSession, byte_level_path, piece_path)
    digested = documents.select("doc_id", group_digest(align("text")).alias("found")).select("doc_id", "found.*")
    digested = staged(digested.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = staged(link_counts(digested), "link-counts")
    links = digested.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("total")).alias("count_sum")
    )
    whole = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return digested.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", whole("n_links"), whole("n_best"), whole("count_sum"), "groups_sha256")
