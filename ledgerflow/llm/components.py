"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node points its larger
    neighbours to its smallest neighbour, then its smaller neighbours and
    itself.  Links never grow in number, and no node's neighbours are gathered
    in one place: minima are combined before the shuffle.
    """
    links = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high <> low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("smallest"))
        larger = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = stored(smaller.unionByName(lowest.select("high", F.col("lowest").alias("low"))).distinct(), "links")
