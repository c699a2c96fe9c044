"""Connected components of a graph whose links Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthclose.llm.staging import staged


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    With ``larger``, only neighbours above the node are linked anew; without,
    only those below it, and the node itself.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node each linked node can reach, for links ``a``, ``b`` in either direction.

    Returns ``node`` and ``root``, for every node with a link. Links to itself,
    repeated links and nulls make no difference. Two steps alternate until
    nothing changes: they turn every component into a star around its least
    node, in about as many rounds as the logarithm of its size. Each round is
    written as a table, and the driver only sees its row count and checksum.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = staged(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        links, before = staged(_toward_least(_toward_least(links, larger=True), larger=False), "links"), state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
