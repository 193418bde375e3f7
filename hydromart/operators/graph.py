"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydromart.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``u, v``, without nulls).

    The component is its smallest node.  Each round gives every node the smallest label
    among itself and its neighbours, then jumps to the label that this label had; rounds
    repeat until no label changes.
    """
    both = cut_lineage(links.select("u", "v").unionByName(
        links.select(F.col("v").alias("u"), F.col("u").alias("v"))), "links")
    labels = cut_lineage(both.groupBy(F.col("u").alias("node"))
                         .agg(F.min("v").alias("v")).select("node", F.least("node", "v").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("v"), "component"), "v")
                .groupBy(F.col("u").alias("node")).agg(F.min("component").alias("_near")))
        step = labels.join(near, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        jumped = cut_lineage(step.join(jump, "component").select(
            "node", "_old", F.least("component", "_next").alias("component")), "labels")
        labels = jumped.select("node", "component")
        if jumped.where("component <> _old").isEmpty():
            return labels
