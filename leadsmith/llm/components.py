"""Connected components of a table of links, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but each component's least one, which names it.

    ``links`` has the columns ``a`` and ``b``.  Each step links the larger
    neighbours of a node, then the smaller ones, to the least of them, until
    every component is a star; that takes few steps even for long chains.
    Links stay on the cluster, as a table in the shared folder after each step.
    """
    edges = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "components", narrow=True)
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(
            edges.select(F.col("component").alias("u"), F.col("node").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("node"), F.col("m").alias("component"))
        edges = staged(small.unionByName(least.select(F.col("u").alias("node"), F.col("m").alias("component"))).distinct(), "components", narrow=True)
