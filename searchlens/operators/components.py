"""Connected components of an undirected graph held as DataFrames.

Every node starts as its own label. In each round a node offers its label to
its neighbours and to the nodes that the neighbours' labels name, and labels
then follow the label of the node they name. Labels thereby jump over long
chains, so the number of rounds grows with the logarithm of a component's
diameter. Rounds repeat until no label changes; each round's labels are
checkpointed to the session's checkpoint folder, so the lineage stays one
round deep and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction). Returns ``node, component``.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    # Isolated nodes keep their own label and take no part in the rounds.
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("node")).alias("label")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select("dst", "label")
        seen = offered.groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")).join(labels, "node")
        best = F.least("offer", "label")
        # The offer also goes to the node that the present label names.
        hooked = seen.select("node", best.alias("label")).unionByName(
            seen.where(F.col("offer") < F.col("label")).select(F.col("label").alias("node"), F.col("offer").alias("label")))
        step = hooked.groupBy("node").agg(F.min("label").alias("label"))
        hop = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").join(
            labels.alias("old"), F.col("a.node") == F.col("old.node")).select(
            F.col("a.node").alias("node"), F.least("a.label", "b.label").alias("label"), F.col("old.label").alias("old"))
        hop = hop.checkpoint()
        labels = hop.select("node", "label")
        if hop.where(F.col("label") != F.col("old")).isEmpty():
            break
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("component"))
