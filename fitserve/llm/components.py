"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitserve.workspace import staged


def components(links: DataFrame) -> DataFrame:
    """The component of every node that appears in ``links`` (columns ``a``, ``b``: longs).

    Returns ``node`` and ``component``, the smallest node that can be reached. Each round
    first links every node's larger neighbours to its smallest one, then its smaller
    neighbours, until all nodes of a component are linked to its smallest; the number of
    rounds grows with the logarithm of the component's length. Nothing is gathered: a node
    with very many links only passes on its smallest neighbour. Links with a null end or to
    a node itself are ignored.
    """
    links = staged(_ordered(links), "links")
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        links = staged(_small_star(_large_star(links)), "links")
    joined = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return joined.unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed),
                           F.sum(F.shiftright(hashed, 20))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return _ordered(both.join(least, "a").where("b > a")
                    .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    neighbours = (links.join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _ordered(neighbours.unionByName(least.select("a", F.col("least").alias("b"))))
