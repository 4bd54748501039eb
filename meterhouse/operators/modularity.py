"""Community detection by greedy modularity optimization from an initial assignment."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.dedup import keep_first
from meterhouse.operators.joins import broadcast_if_few
from meterhouse.sources.scratch import checkpoint


def refine_communities(
    edges: DataFrame, members: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Move nodes and merge communities until no modularity gain exceeds ``min_gain``.

    Each node's best move is first applied in parallel. If the combined gain is too low, only moves
    with disjoint communities are applied, since their gains are additive. Modularity therefore
    increases with every iteration, the search terminates, and the result is deterministic.

    :param edges: checkpointed ``source``, ``target`` and integer ``weight``, with every edge in
        both directions and no self-loops.
    :param members: the initial ``community`` of each ``node`` that has an edge.
    """
    edge_count, total_weight = edges.selectExpr("count(*)", "sum(weight)").first()
    if not edge_count:
        return members

    def evaluate(members: DataFrame) -> _CommunityAssignment:
        return _CommunityAssignment(edges, members, edge_count, total_weight, min_gain)

    current = evaluate(members)
    while current.best_move > min_gain or current.best_merge > min_gain:
        if current.best_move > min_gain:
            candidate = evaluate(current.after(current.moves(), on="node"))
            if candidate.modularity <= current.modularity + min_gain:
                candidate = evaluate(
                    current.after(_select_disjoint_changes(current.moves()), on="node")
                )
            current = candidate
        else:
            current = evaluate(
                current.after(
                    _select_disjoint_changes(current.merges()), on="community"
                )
            )
    return current.members()


class _CommunityAssignment:
    """An assignment of nodes to communities, with the modularity gain of each move and merge."""

    def __init__(
        self,
        edges: DataFrame,
        members: DataFrame,
        row_bound: int,
        weight_sum: int,
        min_gain: float,
    ):
        self.row_bound = row_bound
        self.total = f"{weight_sum}D"
        self.min_gain = min_gain
        members = broadcast_if_few(members, row_bound)
        links = checkpoint(
            edges.join(members.selectExpr("node AS source", "community"), "source")
            .join(members.selectExpr("node AS target", "community AS other"), "target")
            .groupBy(F.col("source").alias("node"), "community", "other")
            .agg(F.sum("weight").alias("weight"))
        )
        volumes = links.groupBy("community").agg(F.sum("weight").alias("volume"))
        volumes = broadcast_if_few(volumes, row_bound)
        node_window = Window.partitionBy("node")
        self.links = checkpoint(
            links.join(volumes, "community")
            .join(
                volumes.selectExpr("community AS other", "volume AS other_volume"),
                "other",
            )
            .withColumns(
                {
                    "strength": F.sum("weight").over(node_window),
                    "inside": F.expr("sum(if(other = community, weight, 0))").over(
                        node_window
                    ),
                }
            )
        )
        self.modularity, self.best_move = self.links.selectExpr(
            f"sum(weight * (if(other = community, 1, 0) - volume / {self.total})) / {self.total}",
            f"max(if(other = community, 0, {self._move_gain()}))",
        ).first()

    @cached_property
    def best_merge(self) -> float:
        return self.merges().selectExpr("zeroifnull(max(gain))").first()[0]

    def members(self) -> DataFrame:
        return self.links.select("node", "community").distinct()

    def moves(self) -> DataFrame:
        """Return each node's best move above ``min_gain``. Only adjacent communities can win."""
        candidates = self.links.filter("other <> community").selectExpr(
            "node", "community", "other", f"{self._move_gain()} AS gain"
        )
        improving_moves = candidates.filter(F.col("gain") > self.min_gain)
        return keep_first(improving_moves, ["node"], ["gain DESC", "other"])

    def merges(self) -> DataFrame:
        """Return the merges of adjacent communities whose gain exceeds ``min_gain``."""
        expected_weight = f"volume / {self.total} * other_volume"
        return (
            self.links.filter("community > other")
            .groupBy("community", "other", "volume", "other_volume")
            .agg(
                F.expr(f"2 * (sum(weight) - {expected_weight}) / {self.total} AS gain")
            )
            .filter(F.col("gain") > self.min_gain)
            .select("community", "other", "gain")
        )

    def after(self, changes: DataFrame, on: str) -> DataFrame:
        """Return the membership after reassigning the changed nodes or communities to ``other``."""
        destinations = broadcast_if_few(changes.select(on, "other"), self.row_bound)
        joined = self.members().join(destinations, on, "left")
        return joined.selectExpr("node", "coalesce(other, community) AS community")

    def _move_gain(self) -> str:
        expected_weight = (
            f"strength / {self.total} * (other_volume - volume + strength)"
        )
        return f"2 * (weight - inside - {expected_weight}) / {self.total}"


def _select_disjoint_changes(changes: DataFrame) -> DataFrame:
    """Select changes with the highest gain for both of their communities, so none overlap."""
    change = F.struct("gain", *(name for name in changes.columns if name != "gain"))
    best_per_community = (
        changes.withColumn("touched", F.explode(F.array("community", "other")))
        .groupBy("touched")
        .agg(F.max(change).alias("change"))
    )
    return (
        best_per_community.groupBy("change")
        .count()
        .filter("count = 2")
        .select("change.*")
    )
