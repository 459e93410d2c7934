"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.steps import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every link (a, b) with the smallest b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, its smallest node.

    ``links`` has two columns of one ordered type, ``a`` and ``b``; order,
    repeats and links of a node to itself do not matter, NULLs are ignored. Nodes
    without a link to another node are not in the result, nor are roots.

    Each round hooks larger neighbours, then smaller ones, onto the smallest
    neighbour of a node, until the links form stars; the number of rounds
    grows with the logarithm of the longest path. Every round is written, so no
    lineage builds up. Smallest neighbours are found by a grouped minimum, which
    is combined before the shuffle, so a node with very many links stays cheap.
    """
    downwards = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = written(downwards(links), "components"), None
    while True:
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _to_smallest(both)
            .filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        small = _to_smallest(large)
        stars = written(
            downwards(small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))),
            "components",
        )
