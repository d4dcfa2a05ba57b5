"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) the `component` of each `node`: the smallest node reachable.

    Each round gives a node the smallest component among its neighbours and itself,
    and then that component's own; so the rounds grow with the logarithm of the
    longest path. A node with very many links is reduced before the shuffle.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    known = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(known, both.b == known.node).groupBy("a").agg(F.min("component").alias("near"))
        smaller = known.join(near, known.node == near.a).select("node", F.least("component", "near").alias("next"), "component")
        jump = known.select(F.col("node").alias("next"), F.col("component").alias("further"))
        found = smaller.join(jump, "next", "left").select("node", F.coalesce("further", "next").alias("component"), F.col("component").alias("before"))
        found = stored(found, "components")
        known = found.select("node", "component")
        if found.where("component <> before").isEmpty():
            return known
