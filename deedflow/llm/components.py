"""Connected components of a graph held as a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has a link; the root is the component's smallest node.

    ``links`` has two long columns ``a`` and ``b``.  Each pass ties every
    node's larger neighbours, then its smaller ones, to the smallest node next
    to it, until all components are stars; the number of passes grows with the
    logarithm of the longest chain.  Every pass is written to the shared
    checkpoint folder, so a lost executor costs one pass at most.
    """
    ordered = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links, before = materialize(ordered.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(least, "b")
        links = materialize(
            smaller.select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b").distinct(), "links")
