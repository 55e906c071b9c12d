"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each ``(a, b)`` with the least value linked to ``a``, ``a`` itself included, as ``least``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def connected_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: the least node of its component.

    Links are moved towards each neighbourhood's least node, to larger and to
    smaller neighbours in turn, until every component is a star. The number of
    passes grows with the logarithm of a component's size. A link of a node to
    itself keeps the node; links with a null end are left out.
    """
    links = links.select("a", "b").dropna()
    alone = links.select(F.col("a").alias("node"))
    before = None
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pulled = _to_least(large.distinct())
        small = pulled.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a != b").distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return alone.union(links.select("b")).select("node", F.col("node").alias("root")).union(roots).groupBy("node").agg(F.min("root").alias("root"))
