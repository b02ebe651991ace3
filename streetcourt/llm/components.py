"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.durable import durable


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Alternates the large-star and small-star steps of Kiveris and others (2014): every node
    hands the smallest neighbour it knows to its larger, then to its smaller neighbours, until
    each component is a star around its smallest node.  Each round is written to the shared
    checkpoint folder, only a digest of it reaches the driver, and the joins leave hot nodes
    to adaptive execution.
    """
    edges = durable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    digest = None
    while True:
        before, digest = digest, edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if digest == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        edges = durable(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("center"), F.least("a", "least").alias("least")
    )
    return (
        both.join(least, both["a"] == least["center"])
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("center"), "least")
    moved = edges.join(least, edges["a"] == least["center"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").union(least).distinct()
