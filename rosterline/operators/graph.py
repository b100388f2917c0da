"""Connected components of records linked through shared items.

Records and items form a bipartite graph (a record links to each of its items), so a
popular item costs one row per holder, never one row per pair of holders. Labels start
as the record's own id and repeatedly take the smallest label among records sharing an
item; after each step every label is replaced by its own label's label (pointer
jumping), which shortens long chains geometrically. At the fixed point each record's
label is the smallest record id of its component. Each step is checkpointed to the
session's shared folder so lineage stays short and a lost executor recomputes only one
step. Every side of a join grows with the graph, so all are shuffled and none is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a ``node`` column (unique); ``edges`` has ``node`` and ``item``.
    Returns ``node``, ``component``. ``max_steps`` only guards against runaway loops:
    reaching it without convergence is an error, never a partial answer.
    """
    links = edges.select("node", "item").filter(F.col("item").isNotNull()).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    step = 0
    while True:
        step += 1
        item_min = links.join(labels.hint("merge"), "node").groupBy("item").agg(F.min("label").alias("il"))
        offer = links.join(item_min.hint("merge"), "item").groupBy("node").agg(F.min("il").alias("offer"))
        moved = (labels.join(offer.hint("merge"), "node", "left")
                 .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        hop = moved.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = (moved.join(hop.hint("merge"), "label", "left")
                  .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
        if max_steps is not None and step >= max_steps:
            raise RuntimeError(f"components did not converge in {max_steps} steps")


def contact_clusters(golden: DataFrame) -> DataFrame:
    """Golden records grouped by shared email or phone items, transitively and across
    teams: agent_id, cluster_id (smallest agent_id of the component), cluster_size."""
    def items(column, kind):
        return (golden.select(F.col("agent_id").alias("node"), F.explode(F.array_distinct(column)).alias("v"))
                .filter(F.col("v").isNotNull() & (F.trim("v") != ""))
                .select("node", F.concat(F.lit(kind), F.col("v")).alias("item")))

    edges = items("emails", "e:").unionByName(items("phone_numbers", "p:"))
    nodes = golden.select(F.col("agent_id").alias("node")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("agent_id"), F.col("component").alias("cluster_id"), "cluster_size"))
