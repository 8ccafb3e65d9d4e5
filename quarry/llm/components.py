"""Connected components of an undirected graph given as pairs of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; ``component`` is the
    smallest node id that it can reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014).
    Each is a minimum per node, combined before the shuffle, and an equi-join
    that adaptive execution can split, so a node with very many neighbours
    never gathers in one task. The number of rounds grows with the logarithm
    of the component size. Edges with a NULL end and self-loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or state[0] == 0:
            return (links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
                    .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        before = state
        links = _small_star(_large_star(links)).distinct().checkpoint()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))
