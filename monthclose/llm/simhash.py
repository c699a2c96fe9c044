"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A 64-bit fingerprint is cut into so few segments that one segment of any two
linked fingerprints differs in at most one bit. Each segment is indexed as it
is and with each of its bits deleted, so linked fingerprints meet in an
equality join, where the whole distance is then checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthclose.llm.components import components
from monthclose.llm.staging import staged

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, each counted as often as it occurs; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # for bytes, only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in spans], "<u8")
    ones = np.zeros(64, np.uint64)
    for block in (hashes[i : i + 65_536] for i in range(0, len(hashes), 65_536)):
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint_of(shingle: int = 3):
    """A column function from text to its fingerprint as a signed 64-bit integer."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(text.as_py(), shingle) for text in texts), pa.int64())

    return simhash


def _keys(value: Column, segments: int, low: bool) -> Column:
    """Index keys: (segment, deleted bit, rest), for the deleted bits that are 0 if ``low``, else 1.

    -1 stands for no deleted bit. Fingerprints whose segments differ in one bit
    meet once this way: the one with a 0 there among the low keys, the other
    among the high ones.
    """
    width = 64 // segments
    keys = []
    for segment in range(segments):
        bits = width if segment < segments - 1 else 64 - width * (segments - 1)
        part = F.shiftrightunsigned(value, segment * width).bitwiseAND(F.lit((1 << bits) - 1))

        def key(bit: int, rest: Column, segment: int = segment) -> Column:
            return F.struct(F.lit(segment).alias("segment"), F.lit(bit).alias("bit"), rest.alias("rest"))

        keys.append(key(-1, part))
        for bit in range(bits):
            mask = F.lit(1 << bit)
            has_bit = part.bitwiseAND(mask) != 0
            keys.append(F.when(~has_bit if low else has_bit, key(bit, part if low else part.bitwiseXOR(mask))))
    return F.array_compact(F.array(*keys))


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    A pair comes once for each segment in which it differs in one bit or none.
    Each fingerprint has dozens of keys, which Spark's estimate from the size of
    the file leaves out. So the join is told to shuffle them; broadcast, they
    would all have to fit into the driver.
    """
    segments = (max_distance + 2) // 2  # the most even spread of the bits leaves a segment with one or none
    distinct = staged(fingerprints.select("fingerprint").distinct(), "fingerprints")
    side = lambda name, low: distinct.select(
        F.col("fingerprint").alias(name), F.inline(_keys(F.col("fingerprint"), segments, low))
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    once = (F.col("bit") >= 0) | (F.col("a") < F.col("b"))
    return side("a", True).join(side("b", False).hint("merge"), ["segment", "bit", "rest"]).where(close & once).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns ``doc_id``, ``fingerprint`` (signed) and ``component_id``, the least
    ``doc_id`` that links lead to. Words are what ASCII white space separates, A to
    Z in lower case. Texts with fewer words than a shingle have one shingle of
    all their words. Null and empty texts have fingerprint 0 and are linked
    like any other. Equal fingerprints are linked first, so copies cost one
    row in the search, however many there are.
    """
    marked = staged(documents.select("doc_id", fingerprint_of(shingle)("text").alias("fingerprint")), "simhash")
    values = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")), "simhash-values")
    nodes = staged(components(linked_fingerprints(values, max_distance)), "simhash-components")
    joined = values.join(nodes, values["fingerprint"] == nodes["node"], "left")
    roots = joined.where("root IS NOT NULL").groupBy("root").agg(F.min("least").alias("component_id"))
    groups = joined.where("root IS NOT NULL OR copies > 1").join(roots, "root", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")
    )
    groups = staged(groups, "simhash-groups")
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
