"""Exact Jaccard similarity within candidate groups, computed in tiles of bounded size.

Each group is split into blocks, and a tile is a pair of blocks. A tile emits link counts and local
connected components, so pairs are never materialized as rows and no task holds more than two
blocks at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import batches
from meterhouse.llm.components import connected_components, min_connected_nodes
from meterhouse.llm.shingles import shingle_sets
from meterhouse.sources.scratch import Store

MIN_BLOCK_SETS = 96
MAX_BLOCK_SETS = 1024
BLOCK_SHINGLES = 500_000
MATRIX_COLUMNS = 4096

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SimilarityVerifier:
    """Verifies candidates with columns ``node``, ``group``, ``text``, ``size`` and ``copies``.

    Results have one row per tile and linked ``node``. ``links`` is the number of rows it matches
    in that tile, and ``other`` is the lowest node ID reachable from it within the tile.
    """

    shingle_words: int
    threshold: float
    store: Store

    def all_links(self, members: DataFrame) -> DataFrame:
        """Compare all pairs within each group. The cost is quadratic in the group size."""
        return self._compare(members.withColumn("seeking", F.lit(True)))

    def connecting_links(self, members: DataFrame) -> DataFrame:
        """Return enough links to produce the same connected components as ``all_links``.

        The first pass compares one block of each group with the whole group. For a group of
        near-duplicates, this connects almost every member at linear cost. The second pass compares
        only the members outside the largest component with all the others.
        """
        sizes = self.store(
            members.groupBy("group").agg(_block_count("true").alias("blocks"))
        )
        sampled = members.join(sizes, "group").withColumn(
            "seeking", _block("blocks") == 0
        )
        first_pass = self._compare(sampled.drop("blocks"))
        if sizes.filter("blocks > 1").isEmpty():
            return first_pass
        components = connected_components(first_pass, self.store)
        multi_block = self.store(
            sampled.filter("blocks > 1").join(components, "node", "left")
        )
        counts = (
            multi_block.groupBy("group", "component")
            .count()
            .filter("component IS NOT NULL")
        )
        largest = F.expr("max_by(component, struct(count, component)) AS largest")
        unresolved = ~F.col("seeking") & F.expr("(component = largest) IS NOT TRUE")
        joined = multi_block.join(
            self.store(counts.groupBy("group").agg(largest)), "group", "left"
        )
        second_pass = self._compare(
            joined.select(*members.columns, unresolved.alias("seeking"))
        )
        return first_pass.union(second_pass)

    def _compare(self, members: DataFrame) -> DataFrame:
        """Compare each member flagged as ``seeking`` with every other member of its group.

        Flagged members are assigned to the first blocks. ``side`` is -1 or 1 to distinguish a
        tile's two blocks, or 0 when a block is compared with itself.
        """
        block_counts = members.groupBy("group").agg(
            _block_count("seeking").alias("first"),
            _block_count("NOT seeking").alias("rest"),
        )
        block = F.when(F.col("seeking"), _block("first")).otherwise(
            F.col("first") + _block("rest")
        )
        assigned = members.join(
            self.store(block_counts.filter("first > 0")), "group"
        ).select(
            *("node", "group", "copies", "text"),
            block.alias("own"),
            F.expr("if(seeking, first + rest, first) AS faced"),
        )
        # Tile IDs are consecutive within a group, so they are partitioned round-robin.
        high = "greatest(own, facing)"
        low = "least(own, facing)"
        tile = f"shiftright(xxhash64(group), 1) + {high} * ({high} + 1) DIV 2 + {low} AS tile"
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        compare = partial(
            _compare_tiles, width=self.shingle_words, threshold=self.threshold
        )
        return self.store(
            assigned.selectExpr("*", "explode(sequence(0, faced - 1)) AS facing")
            .selectExpr(
                tile, "int(sign(own - facing)) AS side", "node", "copies", "text"
            )
            .repartitionById(
                num_partitions, F.expr(f"int(pmod(tile, {num_partitions}))")
            )
            .sortWithinPartitions("tile", "side")
            .mapInArrow(compare, "node long, other long, links long")
        )


def _block_count(condition: str) -> Column:
    """Return the number of blocks needed for the group members matching ``condition``.

    Block size grows with the square root of the group size, so a medium group still yields enough
    tiles for many tasks, while a very large one replicates each text to fewer tiles.
    """
    count = f"count_if({condition})"
    by_count = f"{count} / least(greatest(2 * sqrt({count}), {MIN_BLOCK_SETS}), {MAX_BLOCK_SETS})"
    return F.expr(
        f"ceil(greatest({by_count}, sum(if({condition}, size, 0)) / {BLOCK_SHINGLES}))"
    )


def _block(num_blocks_col: str) -> Column:
    return F.expr(f"pmod(xxhash64(node, {num_blocks_col}), {num_blocks_col})")


def _compare_tiles(
    members: Batches, width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_key(batches.small_batches(members, "text"), "tile"):
        sets = shingle_sets(batch["text"], width)
        sides, nodes, copies = (
            batch[name].to_numpy() for name in ("side", "node", "copies")
        )
        starts = batches.run_starts(batch["tile"].to_numpy())
        pairs = [
            start + _similar_pairs(sets[start:stop], sides[start:stop], threshold)
            for start, stop in zip(starts, [*starts[1:], len(batch)])
        ]
        left, right = np.concatenate(pairs, axis=1)
        links = np.zeros(len(batch), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        min_nodes = min_connected_nodes(nodes, left, right)
        yield pa.record_batch(
            {"node": nodes, "other": min_nodes, "links": links}
        ).filter(links > 0)


def _similar_pairs(
    sets: Sequence[np.ndarray], sides: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a tile's similar pairs as a 2 x N index array, using an incidence matrix product."""
    sizes = np.array(list(map(len, sets)))
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(batches.run_starts(shingles[order]), append=len(order))
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    columns, _ = batches.list_indices_and_positions(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((len(left), len(right)))
    chunk_starts = batches.run_starts(columns // MATRIX_COLUMNS)
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(columns)]):
        chunk_columns = columns[start:stop] % MATRIX_COLUMNS
        incidence = np.zeros((len(sets), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:stop], chunk_columns] = 1
        intersections += incidence[left] @ incidence[right].T
    is_similar = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    left_indices, right_indices = np.nonzero(is_similar & (left[:, None] < right))
    return np.stack([left[left_indices], right[right_indices]])
