"""Graph algorithms implemented with joins and aggregations.

Every iteration is written to shared storage. Both sides of a join therefore go through plain
shuffles, which lets adaptive query execution split the skewed partitions of high in-degree nodes.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from webstrata.operators.frames import MAX_BROADCAST_ROWS
from webstrata.sources.workspace import Stage, materialize, stage

_JUMPS_PER_ITERATION = 5


def _extend_paths(paths: DataFrame, jumps: DataFrame, n_jumps: int) -> DataFrame:
    """Extend each path by up to ``n_jumps`` jumps. Both inputs have the schema (node, target, hops)."""
    next_jumps = jumps.toDF("target", "next_target", "next_hops")
    extended_cols = (
        "node",
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
    )
    for _ in range(n_jumps):
        paths = paths.join(next_jumps, "target", "left").select(*extended_cols)
    return paths


def _single_hop_paths(pointers: DataFrame) -> DataFrame:
    return pointers.toDF("node", "target").withColumn("hops", F.lit(1).cast("long"))


def follow_pointers(
    start_nodes: DataFrame, pointers: DataFrame, max_hops: int
) -> DataFrame:
    """Follow (node, next node) pointers from each start node, returning the ``target`` and its distance in ``hops``.

    Traversal ends at a node with no outgoing pointer. If ``hops`` exceeds ``max_hops``, treat it as truncated.
    """
    stride = math.isqrt(max_hops) + 1
    single_hops = stage(_single_hop_paths(pointers))
    stride_paths = stage(_extend_paths(single_hops, single_hops, stride - 1))
    initial_paths = start_nodes.toDF("node").withColumns(
        {"target": F.col("node"), "hops": F.lit(0)}
    )
    return _extend_paths(initial_paths, stride_paths, stride)


def _find_roots(pointers: DataFrame, checkpoint: Stage) -> DataFrame:
    """Return each node with its root as ``target``, given a forest of materialized (node, parent) pointers."""
    paths, hop_limit = _single_hop_paths(pointers), 1
    while True:
        paths = checkpoint(_extend_paths(paths, paths, _JUMPS_PER_ITERATION - 1))
        hop_limit = hop_limit * _JUMPS_PER_ITERATION
        if paths.filter(F.col("hops") == hop_limit).isEmpty():
            return paths.drop("hops")


def connected_components(edges: DataFrame, checkpoint: Stage = stage) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum nodes themselves are omitted.

    Every node is attached to its smallest neighbour, and the resulting trees are contracted to their roots.
    This at least halves the node count every two iterations, regardless of the graph's diameter.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            F.greatest(*pairs.columns).alias("high"),
            F.least(*pairs.columns).alias("low"),
        )
        return checkpoint(ordered.filter(F.col("high") != F.col("low")).distinct())

    remaining_edges = canonicalize_edges(edges)
    levels = []
    while not remaining_edges.isEmpty():
        roots = _find_roots(
            checkpoint(remaining_edges.groupBy("high").agg(F.min("low").alias("low"))),
            checkpoint,
        )
        remaining_edges = canonicalize_edges(
            remaining_edges.join(roots.toDF("high", "high_root"), "high")
            .join(roots.toDF("low", "low_root"), "low", "left")
            .select("high_root", F.coalesce("low_root", "low").alias("low_root"))
        )
        levels.append(roots)
    forest = reduce(DataFrame.union, levels or [remaining_edges])
    return (_find_roots(forest, checkpoint) if len(levels) > 1 else forest).toDF(
        "node", "component"
    )


def page_rank(nodes: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Add a PageRank ``score`` to materialized rows of a unique ``node`` and its ``targets``, which must all be nodes.

    Each score is a uniform base score plus contributions from incoming links. The base redistributes the rank
    not propagated through links, which accounts for both teleportation and dangling nodes.
    """
    n_nodes = max(nodes.count(), 1)
    # Cache the adjacency lists partitioned by node to avoid reshuffling them in every iteration.
    adjacency = (
        nodes.filter(F.size("targets") > 0)
        .select("node", "targets")
        .repartition("node")
        .persist()
    )
    join_strategy = "broadcast" if n_nodes <= MAX_BROADCAST_ROWS else "merge"

    def with_score(rows: DataFrame, base_score: float, inflows: DataFrame) -> DataFrame:
        score = base_score + F.coalesce("inflow", F.lit(0.0))
        return rows.join(inflows.hint(join_strategy), "node", "left").select(
            *rows.columns, score.alias("score")
        )

    contribution = (damping * F.col("score") / F.size("targets")).alias("flow")
    base_score, inflows = 1 / n_nodes, nodes.select(
        "node", F.lit(0.0).alias("inflow")
    ).limit(0)
    for _ in range(iterations):
        contributions = with_score(adjacency, base_score, inflows).select(
            contribution, F.explode("targets").alias("node")
        )
        aggregated = contributions.groupBy("node").agg(F.sum("flow").alias("inflow"))
        observation = Observation()
        inflows = materialize(
            aggregated.observe(observation, F.sum("inflow").alias("inflow"))
        )
        base_score = (1 - (observation.get.get("inflow") or 0)) / n_nodes
    adjacency.unpersist()
    return with_score(nodes, base_score, inflows)
