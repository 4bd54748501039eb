"""Iterative graph algorithms implemented with joins and aggregations.

Nodes are rows with a non-null ``node`` id, and edges run from ``source`` to ``target``. Inputs
are read many times, so checkpoint them first. Iteration state is checkpointed too, which
truncates lineage and lets a job recover from executor loss.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_few
from meterhouse.sources.scratch import checkpoint

RANK_STEPS_PER_CHECKPOINT = 10
EDGES_PER_TASK = 1_000_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each node's PageRank ``score`` from edges with positive ``weight``. Scores sum to 1.

    Teleportation and the rank of dangling nodes are routed through a virtual hub node. This keeps
    the fixed point and makes each iteration one join and sum, with no global total to collect.

    :param tolerance: upper bound on the L1 error of the unnormalized scores.
    """
    node_count = nodes.count()
    transitions = checkpoint(_transitions(nodes, edges, node_count, damping))
    transition_count = transitions.count()
    transitions = broadcast_if_few(transitions, transition_count)
    join_condition = F.expr("node <=> source")
    target_node = F.expr("target AS node")
    inflow = [F.expr(f"sum({name} * chance) AS {name}") for name in ("flow", "change")]

    def propagate(state: DataFrame) -> DataFrame:
        return state.join(transitions, join_condition).groupBy(target_node).agg(*inflow)

    # The random walk starts at the hub. The delta between iterations follows the same linear
    # recurrence as the flow, so tracking it in the state avoids a join with the previous iteration.
    state = transitions.filter("source IS NULL").selectExpr(
        "target AS node",
        "chance AS flow",
        "chance - if(target IS NULL, 1, 0) AS change",
    )
    error = math.inf
    while error > tolerance:
        state = state.repartition(math.ceil(transition_count / EDGES_PER_TASK), "node")
        for _ in range(RANK_STEPS_PER_CHECKPOINT):
            state = propagate(state)
        state = checkpoint(state)
        error = (
            state.selectExpr("sum(abs(change))").first()[0] * damping / (1 - damping)
        )

    flows = state.filter("node IS NOT NULL")
    return flows.select(
        "node", (F.col("flow") / flows.agg(F.sum("flow")).scalar()).alias("score")
    )


def _transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build transition probabilities (``chance``). The hub (null node) has a 0.5 self-loop."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", f"{damping}D * weight / total AS chance"
    )
    hub_transitions = nodes.join(
        out_weights, F.expr("node = source"), "left"
    ).selectExpr(
        f"""stack(2, node, NULL, if(total IS NULL, 1, 1 - {damping}D),
                     NULL, node, 0.5D / {max(node_count, 1)})"""
    )
    hub_self_loop = nodes.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", "NULL", "0.5D"
    )
    return edge_transitions.union(hub_transitions).union(hub_self_loop)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by integer ``cost``, breaking ties by fewest ``legs``.

    Each iteration extends only the paths that the previous one improved. Cost and legs are packed
    into one number, so a plain ``min`` picks the best path and allows map-side aggregation.
    """
    edge_count = edges.count()
    scale = edge_count + 2
    legs = edges.selectExpr(
        "source AS via", "target AS onward", f"cost * {scale} + 1 AS extra"
    )
    legs = broadcast_if_few(legs, edge_count)
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    best_paths = frontier = legs.filter("via <> onward").toDF(
        "source", "target", "length"
    )
    while not frontier.isEmpty():
        # The join fans out, so repartition even a small frontier across all cores.
        extended_paths = (
            frontier.repartition(num_partitions, "source")
            .join(legs, F.expr("target = via AND source <> onward"))
            .selectExpr(
                "source",
                "onward AS target",
                "length + extra AS length",
                "NULL AS known",
            )
        )
        best_paths = checkpoint(
            best_paths.selectExpr("source", "target", "length", "length AS known")
            .union(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"), F.min("known").alias("known"))
        )
        frontier = best_paths.filter("length IS DISTINCT FROM known")
    unpacked = [
        f"length DIV {scale} AS cost",
        f"CAST(mod(length, {scale}) AS INT) AS legs",
    ]
    return best_paths.selectExpr("source", "target", *unpacked)


def successor_components(nodes: DataFrame) -> DataFrame:
    """Find the connected components of nodes that have at most one ``successor``.

    Each node gets its ``component`` (the lowest node id in it) and ``component_size``.
    Following successors always ends in a cycle or a sink, and there is one per component. Pointer
    doubling reaches it from every node, and traverses it once, in O(log n) joins.
    """
    state = nodes.selectExpr(
        "node", "coalesce(successor, node) AS ahead", "node AS lowest"
    )

    def join_successor_state(state: DataFrame) -> DataFrame:
        successors = state.selectExpr(
            "node AS ahead", "ahead AS further", "lowest AS lowest_ahead"
        )
        return state.join(broadcast_if_few(successors, node_count), "ahead")

    node_count = nodes.count()
    for _ in range(node_count.bit_length()):
        next_state = join_successor_state(state).selectExpr(
            "node", "further AS ahead", "least(lowest, lowest_ahead) AS lowest"
        )
        state = checkpoint(next_state)

    node_cycles = join_successor_state(state).selectExpr(
        "node", "lowest_ahead AS cycle"
    )
    components = node_cycles.groupBy("cycle").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return node_cycles.join(components, "cycle").drop("cycle")
