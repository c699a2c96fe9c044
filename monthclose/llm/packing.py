"""Packing token ids of many documents into rows of one fixed length.

Each row is one line of an id matrix. Documents longer than a row are split
without loss: full rows first, and the rest joins the packing. The rests and
the short documents are placed longest first, each into the row with the least
room that still holds it (best-fit decreasing); a segment tree over the
possible amounts of room finds that row in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_SCHEMA = (
    "shard int, row long, n_tokens int, token_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


class RoomTree:
    """Counts open rows by the room they have left; finds the tightest that fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.rows = [0] * (2 * self.leaves)

    def add(self, room: int, count: int) -> None:
        node = room + self.leaves
        while node:
            self.rows[node] += count
            node >>= 1

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that an open row has."""
        node = need + self.leaves
        while not self.rows[node]:
            while node & 1:
                node >>= 1
            if node < 2:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.rows[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: list[int], row_length: int) -> list[list[int]]:
    """Rows as lists of indexes into ``lengths``, each of which is 1 to ``row_length``."""
    tree, open_rows, rows = RoomTree(row_length), {}, []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.tightest(lengths[i])
        if room is None:
            room = row_length
            rows.append([])
            row = rows[-1]
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        row.append(i)
        if left := room - lengths[i]:
            open_rows.setdefault(left, []).append(row)
            tree.add(left, 1)
    return rows


def pack_block(documents: list[tuple[int, np.ndarray]], row_length: int, pad_id: int) -> Iterator[dict]:
    """Rows that hold every token of ``documents`` once."""
    segments = [
        (doc_id, start, ids[start : start + row_length])
        for doc_id, ids in documents
        for start in range(0, len(ids), row_length)
    ]
    for members in best_fit_decreasing([len(ids) for _, _, ids in segments], row_length):
        parts = [segments[i] for i in members]
        ends = np.cumsum([len(ids) for _, _, ids in parts], dtype="<u4")
        tokens = np.full(row_length, pad_id, "<u4")
        tokens[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
        positions = np.arange(row_length, dtype="<u4")
        for start, end in zip(ends, [*ends[1:], row_length]):
            positions[start:end] -= start
        yield {
            "n_tokens": int(ends[-1]),
            "token_ids": tokens.tobytes(),
            "position_ids": positions.tobytes(),
            "cu_seqlens": [0, *ends.tolist()],
            "doc_ids": [doc_id for doc_id, _, _ in parts],
            "doc_offsets": [start for _, start, _ in parts],
        }


def pack_documents(
    documents: DataFrame,
    row_length: int = 2048,
    end_id: int | None = None,
    pad_id: int = 0,
    block_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``token_ids`` as little-endian unsigned 32-bit integers).

    Returns one line of the id matrix per row: ``token_ids`` and
    ``position_ids`` hold ``row_length`` unsigned 32-bit integers; positions
    start again from 0 at each segment and at the padding. ``cu_seqlens`` holds
    the cumulative segment lengths from 0, and ``doc_ids`` and ``doc_offsets``
    say which document each segment belongs to and at which of its tokens it
    starts. (``shard``, ``row``) numbers the rows.

    Every partition packs on its own, in blocks of about ``block_tokens``, so
    no task holds more than a block and nothing is shuffled. With ``end_id``
    set, that id closes every document; without it, a document without tokens
    has no segment. Null ids count as none. Repeated documents are packed as
    often as they occur.
    """
    schema = PACKED_SCHEMA
    end = np.array([] if end_id is None else [end_id], "<u4")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
        block, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), batch.column(1)):
                tokens = np.concatenate([np.frombuffer(ids.as_py() or b"", "<u4"), end])
                block.append((doc_id.as_py(), tokens))
                held += len(tokens)
                if held >= block_tokens:
                    yield block
                    block, held = [], 0
        if block:
            yield block

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, row = TaskContext.get().partitionId(), 0
        for block in blocks(batches):
            lines = []
            for line in pack_block(block, row_length, pad_id):
                lines.append({"shard": shard, "row": row, **line})
                row += 1
                if len(lines) == 512:
                    yield pa.RecordBatch.from_pylist(lines, arrow_schema)
                    lines = []
            if lines:
                yield pa.RecordBatch.from_pylist(lines, arrow_schema)

    arrow_schema = pa.schema(
        [
            ("shard", pa.int32()),
            ("row", pa.int64()),
            ("n_tokens", pa.int32()),
            ("token_ids", pa.binary()),
            ("position_ids", pa.binary()),
            ("cu_seqlens", pa.list_(pa.int32())),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_offsets", pa.list_(pa.int64())),
        ]
    )
    return documents.select(F.col("doc_id").cast("bigint"), "token_ids").mapInArrow(pack, schema)
