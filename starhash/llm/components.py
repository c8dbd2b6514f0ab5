"""Distributed connected components, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the ``label`` of its component.

    The label is the component's smallest node, which is itself omitted from the result. In each
    iteration a node takes its smallest neighbour as its parent, moves its other edges to that
    parent, and shortcuts to its grandparent (pointer jumping). Path lengths roughly halve per
    iteration and the edge count never grows. High-degree nodes are partially aggregated before the
    shuffle and split as skewed keys in joins.
    """
    endpoint_cols = edges.columns
    edges_df = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("label")
    )
    edges_df = edges_df.filter(F.col("node") != F.col("label"))
    while True:
        parents_df = stored(
            edges_df.groupBy("node").agg(F.min("label").alias("parent"))
        )
        shortcuts_df = parents_df.join(
            parents_df.toDF("parent", "grandparent"), "parent", "left"
        ).select(
            "node",
            F.coalesce("grandparent", "parent").alias("label"),
            F.col("grandparent").isNotNull().alias("moved"),
        )
        non_parent_edges_df = edges_df.join(parents_df, "node").filter(
            F.col("label") != F.col("parent")
        )
        edges_df = stored(
            shortcuts_df.union(
                non_parent_edges_df.select("label", "parent", F.lit(True))
            )
        )
        if not edges_df.filter("moved").count():
            return edges_df.drop("moved")
