"""The trie of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, so
work on a beginning is needed once. A count-min sketch of all beginnings comes
first. It never counts too few, so a beginning that it counts once belongs to
one conversation alone, and its node is written at once. Only beginnings that
may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthclose.llm.staging import staged

#: Cells of a sketch row for each beginning, and the least and most cells of a row (powers of two).
CELLS_EACH, LEAST_CELLS, MOST_CELLS = 8, 2**16, 2**26
#: Cells and conversation ids that travel as one value.
SLICE, IDS = 2**16, 2**16
PREFIX = ["a", "b"]
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def beginnings(turns: DataFrame) -> DataFrame:
    """One row for each conversation and beginning, with the digest ``a``, ``b`` of the turns up to there.

    A digest combines the hashes of all turns, each taken with its place. The
    digest before the last turn is ``before_a``, ``before_b``.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"), F.length(text).alias("chars")
    )
    order = "OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, x, y"
    placed = hashed.selectExpr("*", f"row_number() {order}) AS depth", f"lead(x) {order}) IS NULL AS is_last")
    so_far = "OVER (PARTITION BY conv_id ORDER BY depth ROWS BETWEEN UNBOUNDED PRECEDING AND"
    digests = {"a": "bit_xor(xxhash64(depth, x, y))", "b": "bit_xor(xxhash64(y, depth, x))"}
    return placed.selectExpr(
        "conv_id",
        "CAST(depth AS bigint) AS depth",
        "chars",
        "is_last",
        *(f"{digest} {so_far} CURRENT ROW) AS {name}" for name, digest in digests.items()),
        *(f"{digest} {so_far} 1 PRECEDING) AS before_{name}" for name, digest in digests.items()),
    )


def shared_cells(prefixes: DataFrame) -> np.ndarray:
    """A count-min sketch of the digests as two rows of bits: whether each cell counts two or more."""
    wanted = min(max(CELLS_EACH * prefixes.count(), LEAST_CELLS), MOST_CELLS)
    cells = 1 << (wanted - 1).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            for row, digests in enumerate(batch.columns):
                found, times = np.unique(digests.to_numpy() & (cells - 1), return_counts=True)
                counts[found + row * cells] = np.minimum(counts[found + row * cells] + times, 2)
        slices = counts.reshape(-1, SLICE)
        for at in np.flatnonzero(slices.any(1)):
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([slices[at].tobytes()])], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        packed = lambda: pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(total >= 2).tobytes()])], ["slice", "bits"])
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != at:
                    if at is not None:
                        yield packed()
                    at, total = number, np.zeros(SLICE, np.uint8)
                total = np.minimum(total + np.frombuffer(counts.as_buffer(), np.uint8), 2)
        if at is not None:
            yield packed()

    partial = prefixes.select(*PREFIX).mapInArrow(count, "slice int, counts binary")
    merged = partial.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "slice int, bits binary").toArrow()
    bits = np.zeros((2 * cells // SLICE, SLICE // 8), np.uint8)
    for at, packed in zip(merged["slice"].to_pylist(), merged["bits"].to_pylist()):
        bits[at] = np.frombuffer(packed, np.uint8)
    return bits.reshape(2, -1)


def may_be_shared(prefixes: DataFrame):
    """A column function of two digests: false if only one conversation has the beginning."""
    bits = prefixes.sparkSession.sparkContext.broadcast(shared_cells(prefixes))

    @F.arrow_udf("boolean")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        both = np.ones(len(a), bool)
        for row, digests in zip(bits.value, (a, b)):
            cell = digests.fill_null(0).to_numpy(zero_copy_only=False) & (8 * len(row) - 1)
            both &= (row[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
        return pa.array(both)

    return shared


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids ``conv_id`` of each ``a``, ``b``, in rising order and joined by commas.

    A group of any size is first joined in parts, on as many tasks as it takes;
    its digest then reads the parts in order, one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.diff(a, prepend=~a[:1]).astype(bool) | np.diff(b, prepend=~b[:1]).astype(bool))
            parts = [",".join(map(str, some.tolist())) for some in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(parts)], ["a", "b", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *found, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
                if found != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = found, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["a", "b", "ends"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*key, state.hexdigest())], ["a", "b", "ends"])

    order = [*PREFIX, "conv_id"]
    parts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "a long, b long, conv_id long, ids string")
    return parts.repartition(*PREFIX).sortWithinPartitions(*order).mapInArrow(digest, "a long, b long, ends string")


def id_digest(is_end: Column) -> Column:
    return F.sha2(F.when(is_end, F.col("conv_id").cast("string")).otherwise(""), 256)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, and one for the empty beginning.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null turn comes
    first, equal turns are ordered by a hash of their content, and a null role
    or text is empty. Rows with a null ``conv_id`` take no part. Repeated rows are
    turns of their own. ``conversations`` (``conv_id``) may name conversations
    without turns. Columns other than these are not looked at.

    A node's ``conv_id`` is the least of its conversations, ``depth`` its number of
    turns and ``parent_conv_id`` that of the node one turn shorter. ``n_convs``
    conversations begin this way and go on in ``n_children`` ways; ``n_leaves``
    nodes without children lie at or below it. ``saved_tokens`` is how many
    characters at or below it need not be read again, as other conversations
    have them too. ``ends_sha256`` digests the ids of those that end here.
    """
    rows = staged(beginnings(turns), "conversation-beginnings")
    shared = may_be_shared(rows)
    marked = rows.select("*", shared("a", "b").alias("shared"), (F.isnull("before_a") | shared("before_a", "before_b")).alias("after_shared"))
    marked = staged(marked.drop("before_a", "before_b"), "conversation-screening")
    tails = marked.where("NOT shared AND NOT after_shared").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("bigint").alias("n_convs"),
        F.when(F.col("is_last"), 0).otherwise(1).cast("bigint").alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"),
        id_digest(F.col("is_last")).alias("ends_sha256"),
    )

    heads = marked.where("shared OR after_shared")
    groups = heads.where("shared").groupBy(*PREFIX).agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.bool_and("is_last").alias("childless"))
    groups = staged(groups.where("n > 1"), "conversation-groups")
    known = heads.join(groups, PREFIX, "left").selectExpr(
        "conv_id", "depth", "a", "b", "is_last", "n IS NOT NULL AS in_group", "coalesce(least, conv_id) AS least",
        "coalesce(childless, is_last) AND coalesce(least, conv_id) = conv_id AS is_leaf",
        "IF(least = conv_id, (n - 1) * chars, 0) AS saved",
    )
    along = "OVER (PARTITION BY conv_id ORDER BY depth"
    # What the least conversation of each node adds to all nodes above it; what follows the last row here is a tail.
    added = staged(
        known.selectExpr(
            "*",
            f"lag(least) {along}) AS parent",
            f"IF(is_last, 0, coalesce(CAST(lead(least) {along}) = conv_id AS int), 1)) AS child",
            f"last_value(IF(is_last, CAST(is_leaf AS int), 1)) {along} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS leaf",
            f"sum(saved) {along} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS saved_below",
        ),
        "conversation-nodes",
    )
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionAll(conversations.select("conv_id"))
    everyone = staged(everyone.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct(), "conversations")
    least = everyone.agg(F.min("conv_id")).first()[0]
    parent = F.coalesce("parent", F.lit(least).cast("bigint")).alias("parent_conv_id")

    alone = added.where("NOT in_group").select(
        "conv_id", "depth", parent, F.lit(1).cast("bigint"), F.col("child").cast("bigint"), F.lit(1).cast("bigint"), F.lit(0).cast("bigint"), id_digest(F.col("is_last"))
    )
    sums = [
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved_below").alias("saved_tokens"),
    ]
    ends = digests_of_ends(added.where("in_group AND is_last"))
    together = (
        added.where("in_group")
        .groupBy(*PREFIX)
        .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min(parent).alias("parent_conv_id"), *sums)
        .join(ends, PREFIX, "left")
        .withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256)))
        .select(*NODE)
    )
    silent = everyone.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), "conv_id")
    root = (
        added.where("depth = 1")
        .agg(F.count_if(F.col("least") == F.col("conv_id")).alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved_below").alias("saved_tokens"))
        .crossJoin(everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
        .crossJoin(digests_of_ends(silent).agg(F.min("ends").alias("ends")))
        .where("n_convs > 0")
        .select(
            "conv_id",
            F.lit(0).cast("bigint").alias("depth"),
            F.lit(None).cast("bigint").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
    return tails.unionAll(alone).unionAll(together).unionAll(root)
