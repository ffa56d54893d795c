"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in
    ``links``, a table of node pairs ``a`` and ``b``.

    Every round hangs each node's larger neighbours, and then its smaller ones,
    on its least neighbour, until each component is a star around its least node.
    The least neighbour comes from an aggregate and a join, so a node with very
    many neighbours is never gathered in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")),
                       "least")
        large = stored(both.filter("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "large-stars")
        centre = stored(large.groupBy("a").agg(F.min("b").alias("least")), "centres")
        small = stored(large.join(centre, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b")).filter("a > b").distinct(), "small-stars")
        # Done when every node hangs on one other, which hangs on none.
        centres = small.select("b").distinct()
        if (small.count() == small.select("a").distinct().count()
                and small.join(centres.withColumnRenamed("b", "a"), "a", "left_semi").isEmpty()):
            break
        edges = small
    stars = small.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(centres.select("b", "b"))
