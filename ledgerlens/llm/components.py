"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every end of a link: the smallest node
    that can be reached.

    ``links`` has columns ``a`` and ``b`` of one type.  In every round each node
    hands its smallest neighbour to its other neighbours, first to the larger
    ones and then to the smaller ones, until all links point at the root of
    their component.  Rounds grow with the logarithm of the longest path; each
    is written to the shared folder, so a lost executor costs one round.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        down = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(
            down.join(lowest, "a")
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .distinct(),
            "components",
        )
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
