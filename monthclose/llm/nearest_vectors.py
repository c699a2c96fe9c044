"""Exact search for the greatest inner products of many queries over many vectors.

Candidates are dealt into shards by descending length. A shard is searched in
that order, so a query stops at the first candidates that are too short for its
best scores so far. The others are judged by a part of the inner product: the
vectors are rotated so that the first few directions hold most of the data
(those of a singular value decomposition), and what the remaining directions
could add is at most the product of the lengths there (Cauchy-Schwarz). Only
pairs that could still reach the best scores are computed in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthclose.llm.staging import staged

#: Components reach this at most, so that the scores of up to 2,048 dimensions fit 64 bits.
GREATEST = 2**26
#: Candidates in a shard at most, candidates compared at a time, queries compared at a time.
SHARD, STRIP, QUERIES = 200_000, 4_096, 256
#: Longest candidates that give each query its first bound.
PILOT = 4_096
#: Share of the squared lengths that the first directions hold.
FIRST_SHARE = 0.8
#: Room for rounding in 32-bit sums, as a share of the product of the lengths.
ROUNDING = 1e-4


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``.

    Null if the vector is null or has a component that is null, not finite or
    too great (``GREATEST``).
    """
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * F.when(F.abs(scale * x.cast("double")) < GREATEST, x.cast("double"))))
    return F.when(~F.exists(scaled, lambda x: x.isNull()), scaled.cast("array<int>"))


@dataclass(frozen=True)
class Rotation:
    """Directions by falling share of the data, and how many of them are looked at first."""

    directions: np.ndarray
    first: int

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Rows whose inner products are upper bounds of those of ``vectors``."""
        turned = vectors @ self.directions
        rest = np.sqrt(np.square(turned[:, self.first :]).sum(1, keepdims=True))
        return np.hstack([turned[:, : self.first], rest]).astype(np.float32)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def find_rotation(vectors: DataFrame, width: int) -> Rotation:
    """The right singular vectors of all ``vector`` rows, from sums of ``width`` x ``width`` products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    table = sums.toArrow()
    gram = np.zeros(width**2)
    gram[table["at"].to_numpy()] = table["value"].to_numpy()
    shares, directions = np.linalg.eigh(gram.reshape(width, width))
    held = np.cumsum(shares[::-1].clip(0))
    return Rotation(directions[:, ::-1], int(np.searchsorted(held, FIRST_SHARE * held.max(initial=0))) + 1)


class Shard:
    """Candidates by descending length, with their upper bound rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation):
        lengths = np.sqrt(np.square(vectors).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.rotation, self.bounds = rotation, rotation.bounds(self.vectors)

    def best(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best candidates of each query that score ``least`` or more: query index, candidate id, score."""
        bounds, lengths = self.rotation.bounds(vectors), np.sqrt(np.square(vectors).sum(1))
        least = least.copy()
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        for start in range(0, len(self.ids), STRIP):
            strip = slice(start, start + STRIP)
            open_queries = np.flatnonzero(lengths * self.lengths[start] * (1 + ROUNDING) >= least)
            if not len(open_queries):
                break
            room = ROUNDING * lengths[open_queries] * self.lengths[start] + 1
            could = bounds[open_queries] @ self.bounds[strip].T >= (least[open_queries] - room).astype(np.float32)[:, None]
            query, candidate = np.nonzero(could)
            query, candidate = open_queries[query], candidate + start
            other = ids[query] != self.ids[candidate]
            query, candidate = query[other], candidate[other]
            scores = np.empty(len(query), np.int64)
            for part in range(0, len(query), 100_000):
                some = slice(part, part + 100_000)
                pairs = vectors[query[some]].astype(np.int64), self.vectors[candidate[some]].astype(np.int64)
                scores[some] = np.einsum("ij,ij->i", *pairs)
            reached = scores >= least[query]
            new = query[reached], self.ids[candidate[reached]], scores[reached]
            found = greatest(*(np.concatenate(pair) for pair in zip(found, new)), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == k)
            last = np.searchsorted(found[0], full, side="right") - 1
            least[full] = np.maximum(least[full], found[2][last])
        return found


def greatest(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` greatest scores of each query, by query and rank; of equal scores, those of the least ids."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``queries``, the ``k`` rows of ``vectors`` with the greatest inner products.

    Both have ``vec_id`` and ``vector``, an array of integers of at most
    ``GREATEST``; see ``fixed_point``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by ``vec_id``. A query is not
    compared with rows of its own id. Rows with a null id or vector take no
    part, repeated rows count once, and missing components count as 0. An id
    with several vectors is a candidate with each of them, and has the best
    scores of all of them as a query.

    Queries travel to the shards that they can still find something in, so each
    task holds one shard (at most ``SHARD`` candidates on average) and a few
    hundred queries.
    """
    spark = vectors.sparkSession
    complete = lambda df: df.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<int>")).distinct()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    candidates = staged(complete(vectors).withColumn("length", F.sqrt(squares)), "vectors")
    sought = staged(complete(queries).withColumn("length", F.sqrt(squares)), "vector-queries")
    count, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, sought.agg(F.max(F.size("vector"))).first()[0] or 0)
    rotation = spark.sparkContext.broadcast(find_rotation(candidates, width))

    def rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width)

    longest = candidates.orderBy(F.desc("length"), "vec_id").limit(PILOT).select("vec_id", "vector").toArrow().combine_chunks()
    pilot = spark.sparkContext.broadcast(longest.to_batches()[0] if len(longest) else None)

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(*rows(pilot.value), rotation.value) if pilot.value is not None else None
        for batch in batches:
            least = np.full(len(batch), -np.inf)
            for start in range(0, len(batch) if shard else 0, QUERIES):
                ids, some = rows(batch.slice(start, QUERIES))
                query, _, scores = shard.best(ids, some, least[start : start + QUERIES], k)
                full = np.flatnonzero(np.bincount(query, minlength=len(ids)) == k)
                least[start + full] = scores[np.searchsorted(query, full, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], [*batch.schema.names, "least"])

    bounded = staged(sought.mapInArrow(first_bounds, "vec_id long, vector array<int>, length double, least double"), "vector-bounds")
    shards = max(spark.sparkContext.defaultParallelism, -(-count // SHARD))
    spread = candidates.repartitionByRange(shards, F.desc("length"), F.xxhash64("vec_id"))
    dealt = staged(spread.withColumn("shard", F.spark_partition_id()), "vector-shards")
    tops = dealt.groupBy("shard").agg(F.max("length").alias("top"))
    hopeful = bounded.join(F.broadcast(tops), F.col("length") * F.col("top") * (1 + ROUNDING) >= F.col("least"))
    both = dealt.select("shard", F.lit(False).alias("is_query"), "vec_id", "vector", F.lit(None).cast("double").alias("least")).unionAll(
        hopeful.select("shard", F.lit(True), "vec_id", "vector", "least")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, shard = None, [], None
        for batch in batches:
            kinds = 2 * batch.column("shard").to_numpy().astype(np.int64) + batch.column("is_query").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(kinds, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                of, is_query = divmod(int(kinds[start]), 2)
                if of != number:
                    number, held, shard = of, [], None
                if not is_query:
                    held.append(rows(batch.slice(start, end - start)))
                    continue
                if shard is None:
                    shard, held = Shard(*(np.concatenate(parts) for parts in zip(*held)), rotation.value), []
                for at in range(start, end, QUERIES):
                    some = batch.slice(at, min(QUERIES, end - at))
                    ids, asked = rows(some)
                    query, found, scores = shard.best(ids, asked, some.column("least").to_numpy(), k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    found = (
        both.repartitionByRange(shards, "shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(search, "query_id long, vec_id long, score long")
        .distinct()
    )
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
