"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def neighbour_labels(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``doc_id, component``: the smallest id among each node and its neighbours.

    ``nodes`` may name a node several times.
    """
    own = nodes.select("doc_id", F.col("doc_id").alias("component"))
    near = _both_ways(links).select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
    lowest = own.unionByName(near).groupBy("doc_id").agg(F.min("component").alias("component"))
    return stored(lowest, "component-labels")


def connected_components(links: DataFrame, labels: DataFrame, passes: int | None = None) -> DataFrame:
    """``doc_id, component`` with the smallest id that each node can reach.

    ``labels`` is where to start from: the result of :func:`neighbour_labels`, or of an earlier
    call with fewer links. With ``passes`` it stops early: each label is then the id of some
    node that can be reached, and labels of far nodes may still differ.

    Each pass gives every node the smallest label among its neighbours and then
    that label's own label, which halves the distance to the smallest id. Neighbour
    labels are minima, so a node with very many links is combined before the shuffle.
    """
    both = _both_ways(links)
    done = 0
    while True:
        lowest = (
            both.join(labels.withColumnRenamed("doc_id", "b"), "b")
            .groupBy(F.col("a").alias("doc_id")).agg(F.min("component").alias("near"))
        )
        hooked = labels.join(lowest, "doc_id", "left").select(
            "doc_id", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        # A label is the id of a node, so labels can be followed like links.
        further = labels.select(F.col("doc_id").alias("via"), F.col("component").alias("beyond"))
        stepped = stored(
            hooked.join(further, "via").select("doc_id", "old", F.least("via", "beyond").alias("component")),
            "component-labels",
        )
        labels = stepped.select("doc_id", "component")
        done += 1
        if done == passes or stepped.filter("component != old").isEmpty():
            return labels
