"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.session import WorkTables


def connected_components(edges: DataFrame, tables: WorkTables, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Every round each node takes the smallest label among its own and its
    neighbours', then the label that its label has.  Labels at least double
    their reach each round, so long chains need few rounds.  Rounds are stored
    in the shared checkpoint folder; nothing is gathered on the driver.
    """
    both = tables.store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), f"{name}-edges")
    labels = tables.store(both.groupBy(F.col("a").alias("node"))
                          .agg(F.least("node", F.min("b")).alias("component")), f"{name}-0")
    step = 0
    while True:
        step += 1
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        moved = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("reached"))
        of = labels.select(F.col("node").alias("reached"), F.col("component").alias("next"))
        after = tables.store(moved.join(of, "reached", "left").select(
            "node", "old", F.least("reached", F.coalesce("next", "reached")).alias("component")), f"{name}-{step}")
        done = after.where(F.col("old") != F.col("component")).isEmpty()
        tables.drop(f"{name}-{step - 1}")
        labels = after.select("node", "component")
        if done:
            return labels
