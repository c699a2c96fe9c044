"""Byte-level BPE: text to token ids and token ids back to the raw bytes.

The merge ranks come from a local ``.tiktoken`` rank file that the driver reads
and broadcasts (under 1 MB). Texts are cut where white space follows other
characters. No match of the split pattern spans such a place, so encoding the
cuts one by one gives the ids of the whole text, whatever its length, and words
that repeat are encoded once.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Unicode's White_Space characters, which the pattern's ``\s`` means.
WHITE_SPACE = (
    "\t-\r \x85\xa0\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    "\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
SAFE_CUT = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: Encoded cuts a worker remembers before it starts afresh; it bounds memory only.
REMEMBERED_CUTS = 100_000


class Codec(dict):
    """Maps a cut of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes, pattern: str):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, cut: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(cut)).tobytes()
        if len(cut) <= 64:
            self[cut] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED_CUTS:
            self.clear()
        return b"".join(map(self.__getitem__, SAFE_CUT.findall(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return self.encoding.decode_bytes(array("I", ids or b""))


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Codec:
    return Codec(rank_file, pattern)


def each(values: pa.Array, convert: Callable[[object], bytes], part: int = 500) -> pa.Array:
    """``convert`` of every value, in parts, so that few results are held twice."""
    parts = (values.slice(start, part) for start in range(0, len(values), part))
    converted = [pa.array([convert(value.as_py()) for value in some], pa.binary()) for some in parts]
    return pa.concat_arrays(converted) if converted else pa.array([], pa.binary())


def byte_bpe(spark: SparkSession, rank_path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """The column functions ``encode`` (string to binary ids) and ``decode`` (binary ids to bytes).

    Ids are little-endian unsigned 32-bit integers, four bytes each. Null and
    empty texts have no ids, and no ids decode to no bytes. Text that looks like
    a special token is encoded as ordinary text.
    """
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return each(texts, codec(ranks.value).encode)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return each(ids, codec(ranks.value).decode)

    return encode, decode
