"""Iterative graph operators on edge DataFrames.

Both algorithms keep one row per node as their state and advance it with a
join against the edge list and a grouped aggregate, so every round is a
distributed Spark job with map-side partial aggregation: a node with a huge
degree contributes one partial row per task, never a whole adjacency list
in one task.  Each round reads the previous state twice (join and
aggregate), so its plan would double every round; the state is therefore cut
from its lineage with a reliable checkpoint into the shared checkpoint
folder after every round, which also bounds what a lost executor recomputes
to one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakezones.session import checkpoint_root, cut_lineage


def _keep(state: DataFrame) -> DataFrame:
    """Materialise a new state as a reliable checkpoint."""
    return cut_lineage(state)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 10_000) -> DataFrame:
    """Label every node with the smallest node id of its connected component
    (edges are taken as undirected).

    Each round sets a node's label to the smallest label among itself and its
    neighbours, then jumps to the label of its label.  Labels only decrease,
    so the labelling is final when the sum of labels stops changing.
    Returns ``(node, component)``.
    """
    checkpoint_root(edges.sparkSession)
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .distinct()
            .persist(StorageLevel.MEMORY_AND_DISK))
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")) \
                 .withColumnRenamed("a", "node")
    labels = _keep(labels)
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    for round_no in range(2, max_rounds + 2):
        neighbour = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
                         .groupBy("a").agg(F.min("nl").alias("nl")))
        stepped = (labels.join(neighbour, labels["node"] == neighbour["a"], "left")
                         .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (stepped.alias("s")
                  .join(stepped.select(F.col("node").alias("j"), F.col("label").alias("jl")),
                        F.col("s.label") == F.col("j"), "left")
                  .select(F.col("node"), F.least("label", F.coalesce("jl", "label")).alias("label")))
        new_labels = _keep(jumped)
        new_total = new_labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        labels = new_labels
        if new_total == total:
            break
        total = new_total
    else:
        raise RuntimeError(f"components have not converged after {max_rounds} rounds")
    both.unpersist()
    return labels.select("node", F.col("label").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-9, max_rounds: int = 10_000,
             node: str = "node", src: str = "src", dst: str = "dst") -> DataFrame:
    """PageRank by power iteration over a directed edge list.

    The mass of nodes without out-edges is spread evenly over all nodes, so
    scores always sum to 1.  Iterates until the L1 change of the score vector
    falls below ``tolerance``.  Returns ``(node, score)``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct() \
                 .persist(StorageLevel.MEMORY_AND_DISK)
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    state = (nodes.select(F.col(node).alias("node")).distinct()
             .join(out_degree, F.col("node") == F.col("src"), "left")
             .select("node", F.coalesce("out_degree", F.lit(0)).alias("out_degree")))
    state = _keep(state)
    n = state.count()
    if n == 0:
        links.unpersist()
        return state.select("node", F.lit(0.0).alias("score"))
    state = state.withColumn("score", F.lit(1.0 / n))
    dangling = state.agg(F.sum(F.when(F.col("out_degree") == 0, F.col("score")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    for round_no in range(1, max_rounds + 1):
        shares = (links.join(state.filter(F.col("out_degree") > 0)
                             .select(F.col("node").alias("src"),
                                     (F.col("score") / F.col("out_degree")).alias("share")), "src")
                       .groupBy("dst").agg(F.sum("share").alias("inflow")))
        spread = damping * dangling / n
        new_state = (state.join(shares, state["node"] == shares["dst"], "left")
                          .select("node", "out_degree",
                                  (F.lit(base + spread) + damping * F.coalesce("inflow", F.lit(0.0)))
                                  .alias("score"),
                                  F.col("score").alias("previous")))
        new_state = _keep(new_state)
        change, dangling = new_state.agg(
            F.sum(F.abs(F.col("score") - F.col("previous"))),
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("score"))), F.lit(0.0)),
        ).first()

        state = new_state.drop("previous")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"scores have not converged after {max_rounds} rounds")
    links.unpersist()
    return state.select("node", "score")
