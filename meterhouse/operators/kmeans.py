"""Deterministic k-means clustering.

MLlib's initialization depends on partitioning, runs only once and may leave a cluster empty. Here
initial centroids are sampled by hashing ids, and several independent runs share each pass over
the points. Only the centroids are collected to the driver.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Centroids keyed by run number (the ``start`` column).
Centroids = dict[int, list[list[float]]]

NUM_INITIALIZATIONS = 12
MAX_ITERATIONS = 500

# Round sums to this many decimal places so results do not depend on summation order.
ROUNDING_DIGITS = 12


def kmeans(points: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """Add each point's ``cluster`` number and its ``distance`` from that cluster's centroid.

    There are ``k`` non-empty clusters unless there are fewer distinct points, and each point is
    assigned to its nearest centroid. All runs iterate to convergence, and the lowest-cost run is
    used. ``points`` is read once per iteration, so checkpoint it first.
    """
    vectors = points.selectExpr(f"{id_col} AS id", f"{vector_col} AS point")
    active, converged = _init_centroids(vectors, k), []
    for _ in range(MAX_ITERATIONS):
        updated, costs = _update_centroids(vectors, active)
        converged += [
            (costs[run], run, new) for run, new in updated.items() if new == active[run]
        ]
        active = {run: new for run, new in updated.items() if new != active[run]}
        if not active:
            best = {run: centroids for _, run, centroids in sorted(converged)[:1]}
            assigned = _with_nearest_centroid(points, vector_col, best)
            return assigned.selectExpr(
                *points.columns, "cluster", "sqrt(squared) AS distance"
            )
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def _init_centroids(points: DataFrame, k: int) -> Centroids:
    """Seed with k-means++, weighting points by squared distance to the nearest chosen centroid."""
    centroids: Centroids = {}
    candidates = points.selectExpr(
        "*", f"explode(sequence(1, {NUM_INITIALIZATIONS})) AS start", "1D AS squared"
    )
    for draw in range(k):
        uniform = (
            f"(shiftrightunsigned(xxhash64(id, start, {draw}), 12) + 0.5D) / {2**52}"
        )
        sampled = F.expr(f"max_by(point, struct(squared / -ln({uniform}), id))")
        for run, seed in (
            candidates.filter("squared > 0").groupBy("start").agg(sampled).collect()
        ):
            centroids.setdefault(run, []).append(seed)
        candidates = _with_nearest_centroid(points, "point", centroids)
    return centroids


def _update_centroids(
    points: DataFrame, centroids: Centroids
) -> tuple[Centroids, dict[int, float]]:
    """Run one Lloyd iteration, returning the new centroids and each run's pre-update cost."""
    num_dims = max((len(vectors[0]) for vectors in centroids.values()), default=0)
    means_sql = ", ".join(f"avg(point[{axis}])" for axis in range(num_dims))
    cluster_stats = (
        _with_nearest_centroid(points, "point", centroids)
        .groupBy("start", "cluster")
        .agg(
            F.expr(f"array({means_sql}) AS mean"),
            F.expr("sum(squared) AS cost"),
            F.expr("max(struct(squared, point)) AS farthest"),
        )
        .collect()
    )
    updated, costs = {}, {}
    for run, previous in centroids.items():
        run_stats = [row for row in cluster_stats if row.start == run]
        means = {
            row.cluster: [round(x, ROUNDING_DIGITS) for x in row.mean]
            for row in run_stats
        }
        # Reinitialize empty clusters at the point farthest from its assigned centroid.
        farthest_point = max(row.farthest for row in run_stats).point
        updated[run] = [
            means.get(cluster, farthest_point) for cluster in range(len(previous))
        ]
        costs[run] = round(sum(row.cost for row in run_stats), ROUNDING_DIGITS)
    return updated, costs


def _with_nearest_centroid(
    points: DataFrame, vector_col: str, centroids: Centroids
) -> DataFrame:
    """Return one row per point and run, with its nearest ``cluster`` and ``squared`` distance."""
    runs = json.dumps(
        [{"start": run, "centres": vectors} for run, vectors in centroids.items()]
    )
    schema = "array<struct<start: int, centres: array<array<double>>>>"
    sq_diffs = f"zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b))"
    nearest = f"""array_min(transform(centres, (centre, position) -> struct(
        aggregate({sq_diffs}, 0D, (total, gap) -> total + gap) AS squared, position AS cluster)))"""
    return points.select("*", F.inline(F.from_json(F.lit(runs), schema))).selectExpr(
        "* EXCEPT (centres)", f"inline(array({nearest}))"
    )
