"""Exact substring deduplication with a distributed, sparse suffix array.

1. Each window of the given length is assigned to the suffix at its anchor (see ``anchors``). A
   suffix whose leading bytes have a unique hash cannot repeat, so its bytes are never shuffled.
2. The remaining suffixes are range-partitioned into fixed-size buckets using sampled boundaries.
   The document key breaks ties between equal suffixes, so a passage may span any number of buckets.
3. Each bucket sorts its suffixes, and the bytes preceding them, with multikey quicksort. Two
   windows are equal if and only if they match both before the anchor and from the anchor onwards.
4. A window can have a duplicate in another bucket only if it shares a prefix with its bucket's
   first or last suffix. These windows are deduplicated per bucket, then compared across buckets.

Hashes are only used to prune candidates. Every repeat is verified by comparing bytes.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm import batches
from meterhouse.llm.anchors import MAX_WINDOW_BYTES, SEGMENT_DTYPE, find_segments
from meterhouse.llm.frames import (
    hint_shuffle_join,
    row_key,
    text_or_empty,
    join_results,
)
from meterhouse.llm.spans import covered_length, merge_spans
from meterhouse.llm.suffix_sort import SortedStrings
from meterhouse.sources.scratch import Store, stored, working_tables

SUFFIXES_PER_BUCKET = 100_000

SEGMENT_SCHEMA = "key binary, stretch binary, fingerprint long, seen_twice boolean"
SUFFIX_SCHEMA = "key binary, anchor long, echo long, suffix binary, before binary"
MATCH_SCHEMA = "key binary, start long, stop long, open_window binary"

Batches = Iterable[pa.RecordBatch]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Find the bytes covered by any substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``spans`` (maximal repeated ranges as UTF-8 byte offsets ``start`` and ``stop``),
    ``n_removed`` (their total length), ``kept_bytes`` (the remaining bytes) and ``kept_text`` (the
    remaining text, without any character split by a span). All occurrences are removed, including
    those that overlap or are in the same text. Matches never cross document boundaries. Null text
    is treated as empty. Duplicate rows count as repeats, and ids may be null or duplicated.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW_BYTES}")
    spark = docs.sparkSession
    key = row_key(id_col, text_col)
    text_bytes = text_or_empty(text_col).cast("binary")
    texts = docs.select(key.alias("key"), text_bytes.alias("data"))

    with working_tables(spark) as store:
        candidates = store(_find_candidate_segments(texts, min_bytes, store))
        suffix_count = candidates.agg(F.sum("occurrences")).first()[0] or 0
        parallelism = spark.sparkContext.defaultParallelism
        matches = store(
            texts.join(hint_shuffle_join(candidates.drop("occurrences")), "key")
            .mapInArrow(partial(_extract_suffixes, length=min_bytes), SUFFIX_SCHEMA)
            .repartitionByRange(
                max(parallelism, math.ceil(suffix_count / bucket_size)),
                "suffix",
                "key",
                "anchor",
            )
            .mapInArrow(partial(_search_bucket, length=min_bytes), MATCH_SCHEMA)
        )
        spans = stored(merge_spans(_compare_across_buckets(matches), "spans"))

    docs_with_spans = join_results(docs, key, hint_shuffle_join(spans))
    docs_with_spans = docs_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return docs_with_spans.withColumns(
        {
            "n_removed": covered_length("spans"),
            "kept_bytes": F.arrow_udf(_remove_spans_from_bytes, "binary")(
                text_bytes, "spans"
            ),
            "kept_text": F.arrow_udf(_remove_spans_from_text, "string")(
                text_bytes, "spans"
            ),
        }
    )


def _find_candidate_segments(texts: DataFrame, length: int, store: Store) -> DataFrame:
    """Collect each document's segments whose anchor fingerprint occurs more than once.

    A batch's output depends on which rows it contains, so it is materialized before the shuffle.
    Otherwise a retried task could route a segment differently from its first attempt.
    """
    segments = store(
        texts.mapInArrow(partial(_list_segments, length=length), SEGMENT_SCHEMA)
    )
    fingerprint_count = F.count("*").over(Window.partitionBy("fingerprint"))
    with_counts = segments.filter("fingerprint IS NOT NULL").withColumn(
        "alike", fingerprint_count
    )
    return (
        with_counts.unionByName(
            segments.filter("fingerprint IS NULL"), allowMissingColumns=True
        )
        .filter("seen_twice OR alike > 1")
        .groupBy("key")
        .agg(
            F.collect_set("stretch").alias("stretches"),
            F.count("*").alias("occurrences"),
        )
    )


def _list_segments(texts: Batches, length: int) -> Batches:
    """Yield the segments of each text, emitting each fingerprint once per batch to avoid skew."""
    for batch in batches.small_batches(texts, "data"):
        chunks = list(find_segments(*batches.raw_bytes(batch["data"]), length))
        if not chunks:
            continue
        row_ids, segments, fingerprints = map(np.concatenate, zip(*chunks))
        _, first_indices, counts = np.unique(
            fingerprints, return_index=True, return_counts=True
        )
        already_emitted, seen_twice = np.ones((2, len(row_ids)), bool)
        already_emitted[first_indices], seen_twice[first_indices] = False, counts > 1
        packed = pa.array(
            segments.view(f"S{SEGMENT_DTYPE.itemsize}"),
            pa.binary(SEGMENT_DTYPE.itemsize),
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "stretch": packed.cast(pa.binary()),
                "fingerprint": pa.array(
                    fingerprints.view(np.int64), mask=already_emitted
                ),
                "seen_twice": seen_twice,
            }
        )


def _extract_suffixes(texts: Batches, length: int) -> Batches:
    """Split each segment's bytes at the anchor into a suffix and the reversed preceding bytes."""
    for batch in batches.small_batches(texts, "data"):
        batch = batch.filter(_first_two_per_key_mask(batch["key"]))
        data, offsets = batches.raw_bytes(batch["data"])
        row_ids, _ = batches.list_indices_and_positions(
            batch["stretches"].value_lengths().to_numpy()
        )
        segments = batches.raw_bytes(batch["stretches"].flatten())[0].view(
            SEGMENT_DTYPE
        )
        starts = offsets[row_ids] + segments["first"]
        anchors = starts + segments["lead"]
        stops = starts + segments["count"] + (length - 1)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "anchor": anchors - offsets[row_ids],
                "echo": segments["echo"].astype(np.int64),
                "suffix": _substrings(data, anchors, stops),
                "before": _substrings(
                    data[::-1], len(data) - anchors, len(data) - starts
                ),
            }
        )


def _first_two_per_key_mask(keys: pa.Array) -> list[bool]:
    """Return a mask that selects the first two rows for each key.

    Rows with the same key have the same text and result, so two are enough to detect all repeats.
    """
    key_counts, mask = Counter(), []
    for key in batches.python_values(keys):
        key_counts[key] += 1
        mask.append(key_counts[key] <= 2)
    return mask


def _substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[a:b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()
    )


def _search_bucket(suffixes: Batches, length: int) -> Batches:
    """Yield spans repeated within a bucket and boundary windows that may repeat in others."""
    if not (input_batches := list(filter(len, suffixes))):
        return
    bucket = pa.concat_batches(input_batches)
    input_batches.clear()
    after = SortedStrings(bucket["suffix"])
    before = SortedStrings(bucket["before"])
    min_lead = np.full(len(bucket), length)
    max_lead = np.full(len(bucket), -1)

    for lead in range(before.sizes.max() + 1):
        rows = np.flatnonzero((before.sizes >= lead) & (after.sizes >= length - lead))
        suffix_classes, at_boundary = after.prefix_classes(rows, length - lead)
        window_ids = suffix_classes * len(bucket) + before.prefix_classes(rows, lead)[0]
        repeated = rows[batches.is_duplicated(window_ids)]
        min_lead[repeated] = np.minimum(min_lead[repeated], lead)
        max_lead[repeated] = lead
        if at_boundary.any():
            unique_indices = np.unique(window_ids[at_boundary], return_index=True)[1]
            candidates = bucket.take(rows[at_boundary][unique_indices])
            halves = zip(
                *map(
                    batches.python_values, (candidates["before"], candidates["suffix"])
                )
            )
            windows = [
                left[:lead][::-1] + right[: length - lead] for left, right in halves
            ]
            yield _build_span_batch(
                candidates, lead, length - lead, pa.array(windows, pa.binary())
            )

    hits = np.flatnonzero(max_lead >= 0)
    matches = bucket.select(["key", "anchor", "echo"]).take(hits)
    yield _build_span_batch(
        matches,
        max_lead[hits],
        length - min_lead[hits],
        pa.nulls(len(hits), pa.binary()),
    )


def _build_span_batch(
    suffixes: pa.RecordBatch, n_before, n_after, open_windows: pa.Array
) -> pa.RecordBatch:
    anchors = suffixes["anchor"].to_numpy()
    stops = anchors + n_after + suffixes["echo"].to_numpy()
    columns = [suffixes["key"], anchors - n_before, stops, open_windows]
    return pa.record_batch(columns, names=["key", "start", "stop", "open_window"])


def _compare_across_buckets(matches: DataFrame) -> DataFrame:
    """Union the spans confirmed within a bucket with boundary windows found in multiple buckets.

    A bucket emits each boundary window at most once, so counting rows counts buckets.
    """
    bucket_count = F.count("*").over(Window.partitionBy("open_window"))
    boundary_windows = matches.filter("open_window IS NOT NULL").withColumn(
        "buckets", bucket_count
    )
    confirmed = matches.filter("open_window IS NULL").select("key", "start", "stop")
    return confirmed.union(
        boundary_windows.filter("buckets > 1").select(confirmed.columns)
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for data, row_spans in zip(batches.python_values(texts), spans.to_pylist()):
        starts = [0, *(span["stop"] for span in row_spans)]
        stops = [*(span["start"] for span in row_spans), len(data)]
        yield [data[start:stop] for start, stop in zip(starts, stops)]


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = [
        "".join(chunk.decode(errors="ignore") for chunk in chunks)
        for chunks in _split_around_spans(texts, spans)
    ]
    return pa.array(cleaned_texts, pa.string())
