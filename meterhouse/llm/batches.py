"""Working through Arrow batches inside a task, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.llm.frames import text_or_empty

SLICE_BYTES = 2 * 1024 * 1024

ArrayFunction = Callable[[pa.Array], pa.Array]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most. A larger item stands alone."""
    bounds = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of strings or binaries without nulls that hold about ``limit`` bytes each."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def small_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        for part in text_slices(batch[text_col]):
            yield batch[part]


def map_texts(
    text_col: str, start_task: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """One result per text, null texts being empty, from the function that ``start_task`` makes."""

    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start_task()
        for texts in batches:
            for part in text_slices(texts):
                yield compute(texts[part])

    return F.arrow_udf(over_texts, result_type)(text_or_empty(text_col))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut only where a whole-number key changes. Runs of a key must be bounded."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_run = int(run_starts(rows[key].to_numpy())[-1])
        if last_run:
            yield rows[:last_run]
        pending = rows[last_run:]
    if pending is not None:
        yield pending


def python_values(values: pa.Array) -> list:
    """Strings or binaries as Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the bounds of each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_indices_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of lists of these sizes: the number of its list and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """For each value, whether another one equals it."""
    order = np.argsort(values)
    ordered = values[order]
    equal = np.flatnonzero(ordered[1:] == ordered[:-1])
    repeated = np.zeros(len(values), bool)
    repeated[order[equal]] = repeated[order[equal + 1]] = True
    return repeated


def make_struct_array(**fields) -> pa.StructArray:
    """A struct array from equally long columns."""
    return pa.record_batch(fields).to_struct_array()
