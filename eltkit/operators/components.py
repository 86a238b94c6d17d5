"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eltkit.session import cut_lineage


def toward_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """One star step: link the neighbours of every node to the smallest among them and the node itself.
    With ``only_larger`` just the neighbours above the node are relinked, else just those below it."""
    if only_larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = both.join(least, "a")
    if only_larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``root``. Rows with equal or null ends link nothing, and a node without links is
    left out. The two star steps alternate until the links stay the same, which takes about as many rounds
    as the logarithm of the longest path; each round is checkpointed.
    """
    state = None
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    while True:
        digest = links.agg(F.count("*"), F.bit_xor(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")))).first()
        if digest == state or digest[0] == 0:
            break
        state = digest
        links = cut_lineage(toward_smallest(toward_smallest(links, True), False))
    return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).unionByName(
        links.select(F.least("a", "b").alias("node"), F.least("a", "b").alias("root"))).distinct()
