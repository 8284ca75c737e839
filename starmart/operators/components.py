"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.materialize import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node in ``links`` (a, b; numbers or strings).

    Large-star and small-star steps in turn hang every node directly below the smallest one it
    reaches.  Each is an aggregation and a join; the links of a node are never gathered.  The number
    of rounds grows with the logarithm of the longest path.
    """
    links = checkpoint(_distinct(links))
    before = None
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = _distinct(both.where("b > a").join(lowest, "a").select("b", "root").toDF("a", "b"))
        # Every link now leads to a smaller node.
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").select("b", "root").union(lowest.select("a", "root")).toDF("a", "b")
        links = checkpoint(_distinct(small))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            break
        before = state
    found = links.toDF("node", "root")
    return found.union(found.select("root", "root").distinct())


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.where("a <> b").distinct()
