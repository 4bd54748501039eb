"""Sort a bucket of byte strings and group them by prefixes of any length."""

import numpy as np
import pyarrow as pa

from meterhouse.llm.batches import (
    sizes_to_offsets,
    list_indices_and_positions,
    raw_bytes,
)

KEY_BYTES = 8


class SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for zero-padded byte strings."""

    def __init__(self, strings: pa.Array):
        data, offsets = raw_bytes(strings)
        self.sizes = np.diff(offsets)
        width = KEY_BYTES * (int(self.sizes.max()) // KEY_BYTES + 1)
        padded = np.zeros((len(strings), width), np.uint8)
        padded[np.arange(width) < self.sizes[:, None]] = data
        order = multikey_quicksort(padded.view(f">u{KEY_BYTES}"))
        self._ranks = np.empty_like(order)
        self._ranks[order] = np.arange(len(order))
        padded = padded[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        self._shared = np.append(width, mismatches.argmax(axis=1))

    def prefix_classes(
        self, rows: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group the given rows by their first ``length`` bytes.

        Returns each row's class id and whether that class is the first or last in sort order.
        """
        classes = np.cumsum(self._shared < length)
        row_classes = classes[self._ranks[rows]]
        return row_classes, (row_classes == classes[0]) | (row_classes == classes[-1])


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort matrix rows lexicographically (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways around a pivot in one column, and only rows equal to the
    pivot advance to the next column. All unsorted ranges are partitioned in one vectorized step.
    """
    order = np.arange(len(keys))
    starts, sizes, columns = np.array([[0], [len(keys)], [0]])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        columns = columns[unsorted]
        range_ids, positions = list_indices_and_positions(sizes)
        rows = order[starts[range_ids] + positions]
        values = keys[rows, columns[range_ids]].astype(np.uint64)
        pivots = values[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        subranges = []
        for mask, advance in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.bincount(range_ids[mask], minlength=len(sizes))
            subrange_ids, positions = list_indices_and_positions(counts)
            order[starts[subrange_ids] + positions] = rows[mask]
            subranges.append((starts, counts, columns + advance))
            starts = starts + counts
        starts, sizes, columns = np.concatenate(subranges, axis=1)
    return order
