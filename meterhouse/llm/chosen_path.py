"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash sketch with 128 permutations. A run buckets all sets by their
MinHash values under a few sampled permutations, then splits each bucket recursively. A bucket
samples ``1 / threshold`` permutations on average, so two similar sets are expected to collide in
at least one child. Small buckets are searched by brute force on the sketches. To terminate the
recursion, a large bucket whose members are mostly similar is treated as one candidate group.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import batches
from meterhouse.llm.components import min_connected_nodes
from meterhouse.llm.words import mix64
from meterhouse.sources.scratch import Store

NUM_PERMUTATIONS = 128
BRUTE_FORCE_SETS = 1024
DENSITY_SAMPLE_SETS = 48
SKETCH_MARGIN_DEVIATIONS = 4
SPLITS_PER_SHUFFLE = 3
PLANNED_DEPTH = 13
MAX_RUNS_PER_WAVE = 32


@dataclass(frozen=True)
class Wave:
    """A batch of search runs that recurse together and share one sketch per set."""

    threshold: float
    runs: int
    seed: int

    @classmethod
    def planned(cls, threshold: float, miss_chance: float, seed: int) -> "Wave":
        """Use the fewest runs that meet ``miss_chance`` at the planned depth, up to the run cap."""
        for runs in range(1, MAX_RUNS_PER_WAVE):
            if (wave := cls(threshold, runs, seed)).miss_chance(
                PLANNED_DEPTH
            ) <= miss_chance:
                return wave
        return cls(threshold, MAX_RUNS_PER_WAVE, seed)

    @property
    def least_agreement(self) -> float:
        """Minimum fraction of matching sketch entries for a pair to need an exact comparison."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / NUM_PERMUTATIONS)
        return max(
            self.threshold - SKETCH_MARGIN_DEVIATIONS * std_dev, self.threshold / 2
        )

    def miss_chance(self, depth: int) -> float:
        """Return the false negative rate at the similarity threshold if all paths reach ``depth``."""
        matches = np.arange(NUM_PERMUTATIONS + 1)
        likelihood = np.array(
            [math.comb(NUM_PERMUTATIONS, count) for count in matches], float
        )
        likelihood *= self.threshold**matches * (1 - self.threshold) ** (
            NUM_PERMUTATIONS - matches
        )
        agreement = matches / NUM_PERMUTATIONS
        p_extra_child, num_children = math.modf(1 / self.threshold)
        p_miss = np.zeros(NUM_PERMUTATIONS + 1)
        for _ in range(depth):
            p_child_miss = 1 - agreement * (1 - p_miss)
            p_miss = p_child_miss**num_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        return float(
            likelihood
            @ np.where(agreement >= self.least_agreement, p_miss**self.runs, 1)
        )

    def sketch(self, sets: Sequence[np.ndarray]) -> dict[str, pa.Array]:
        """Compute ``sketch`` (a byte per permutation) and initial ``paths`` of 64-bit hash sets."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 64, size=NUM_PERMUTATIONS, dtype=np.uint64) | 1
        num_branches = int(np.floor(1 / self.threshold + rng.random(self.runs)).sum())
        branch_ids = np.arange(num_branches, dtype=np.uint64)

        tokens = np.concatenate(sets)
        starts = batches.sizes_to_offsets(list(map(len, sets)))[:-1]
        minhashes = np.stack(
            [np.minimum.reduceat(tokens * m, starts) for m in multipliers], axis=1
        )
        paths = mix64(minhashes[:, branch_ids % NUM_PERMUTATIONS] + branch_ids).view(
            np.int64
        )
        sketches = [row.tobytes() for row in mix64(minhashes).astype(np.uint8)]
        return {
            "sketch": pa.array(sketches, pa.binary()),
            "paths": pa.array(list(paths)),
        }


def search(sets: DataFrame, wave: Wave, store: Store) -> tuple[DataFrame, float]:
    """Return edges from ``node`` to ``other`` that connect candidate similar sets.

    ``sets`` has a unique integer ``node`` and the columns of ``Wave.sketch``. Each bucket emits at
    most one edge per member. Also returns an upper bound on the false negative rate.
    """

    def assign_buckets(paths_df: DataFrame) -> DataFrame:
        members = paths_df.select("node", F.explode("paths").alias("path"))
        sizes = (
            members.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
        )
        return store(
            members.join(store(sizes), "path").join(
                sets.select("node", "sketch"), "node"
            )
        )

    levels, edges = [assign_buckets(sets)], []
    while not (
        large_buckets := levels[-1].filter(F.col("size") > BRUTE_FORCE_SETS)
    ).isEmpty():
        representatives = store(
            _dense_bucket_representatives(large_buckets, wave.least_agreement)
        )
        edges.append(
            large_buckets.join(representatives, "path").select("node", "other")
        )
        sparse = large_buckets.join(representatives, "path", "left_anti")
        levels.append(
            assign_buckets(
                sparse.withColumn("paths", _descendant_paths(wave.threshold))
            )
        )

    small_buckets = reduce(DataFrame.unionByName, levels).filter(
        F.col("size") <= BRUTE_FORCE_SETS
    )
    brute_force_edges = (
        small_buckets.select("path", "node", "sketch")
        .repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(
            partial(_brute_force, least=wave.least_agreement), "node long, other long"
        )
    )
    depth = 1 + SPLITS_PER_SHUFFLE * (len(levels) - 1)
    return reduce(DataFrame.unionByName, edges, brute_force_edges), wave.miss_chance(
        depth
    )


def _dense_bucket_representatives(
    members: DataFrame, min_agreement: float
) -> DataFrame:
    """Pick a member, ``other``, of each bucket whose mean agreement reaches ``min_agreement``."""
    sample = members.filter(f"pmod(xxhash64(path, node), size) < {DENSITY_SAMPLE_SETS}")
    buckets = sample.groupBy("path").agg(
        F.min("node").alias("other"), F.collect_list("sketch").alias("sketches")
    )
    agreement = F.arrow_udf(_mean_agreement, "double")("sketches")
    return buckets.filter(agreement >= min_agreement).drop("sketches")


def _mean_agreement(samples: pa.Array) -> pa.Array:
    means = []
    for sample in samples:
        sketches = batches.raw_bytes(sample.values)[0].reshape(-1, NUM_PERMUTATIONS)
        left, right = np.triu_indices(len(sketches), 1)
        means.append(np.mean(sketches[left] == sketches[right]) if len(left) else 0.0)
    return pa.array(means, pa.float64())


def _descendant_paths(threshold: float) -> Column:
    """Expand a path by ``SPLITS_PER_SHUFFLE`` levels. Each path seeds its permutation sample."""

    def child_path(path: Column, branch: Column) -> Column:
        permutation = F.pmod(F.xxhash64(path, branch), F.lit(NUM_PERMUTATIONS)).cast(
            "int"
        )
        return F.xxhash64(path, branch, F.substring("sketch", permutation + 1, 1))

    def expand_path(path: Column) -> Column:
        uniform_draw = F.pmod(F.xxhash64(path), F.lit(1 << 30)) / (1 << 30)
        branches = F.sequence(F.lit(1), F.floor(1 / threshold + uniform_draw))
        return F.transform(branches, lambda branch: child_path(path, branch))

    paths = F.array("path")
    for _ in range(SPLITS_PER_SHUFFLE):
        paths = F.flatten(F.transform(paths, expand_path))
    return paths


def _brute_force(
    members: Iterable[pa.RecordBatch], least: float
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise per bucket and link each node to its component's minimum node."""
    for batch in batches.rebatch_by_key(members, "path"):
        paths = batch["path"].to_numpy()
        nodes = batch["node"].to_numpy()
        sketches = batches.raw_bytes(batch["sketch"])[0].reshape(-1, NUM_PERMUTATIONS)
        remaining_in_bucket = (
            np.searchsorted(paths, paths, "right") - np.arange(len(paths)) - 1
        )
        pairs = []
        for offset in range(1, remaining_in_bucket.max() + 1):
            rows = np.flatnonzero(remaining_in_bucket >= offset).astype(np.int32)
            equal = sketches.take(rows, axis=0) == sketches.take(rows + offset, axis=0)
            rows = rows[
                equal.view(np.uint8).sum(axis=1, dtype=np.uint8)
                >= least * NUM_PERMUTATIONS
            ]
            pairs.append((rows, rows + offset))
        roots = min_connected_nodes(nodes, *np.concatenate(pairs, axis=1))
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)
