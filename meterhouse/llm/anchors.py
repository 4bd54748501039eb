"""Select the suffixes a sparse suffix array needs to find every repeat of a given length.

A window's anchor is its minimizer: the position of the short substring with the lowest hash.
Identical windows have their anchors at the same offset, and adjacent windows usually share an
anchor, so one suffix per anchor represents a whole segment of windows.
"""

from collections.abc import Iterator

import numpy as np

from meterhouse.llm.batches import distinct, run_starts
from meterhouse.llm.words import MIX_FIRST, mix64

MAX_WINDOW_BYTES = 1 << 15
WINDOWS_PER_CHUNK = 1 << 15
POSITION_MASK = np.uint64(MAX_WINDOW_BYTES + WINDOWS_PER_CHUNK - 1)
BYTE_HASHES = mix64(np.arange(1, 257))

# A segment is ``count`` windows starting at byte ``first``, anchored at ``first + lead``.
# The next ``echo`` windows are periodic repeats, as in a long run of one character or word.
SEGMENT_DTYPE = np.dtype(
    [("first", "<u4"), ("count", "<u2"), ("lead", "<u2"), ("echo", "<u2")]
)


def anchor_width(length: int) -> int:
    """Return the anchor size in bytes: a power of two, up to a third of the window."""
    return 1 << (max(length // 3, 1).bit_length() - 1)


def find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of text indices, segments and anchor hashes covering every text window."""
    width = anchor_width(length)
    text_edges = np.concatenate([offsets[:-1], offsets[1:] - length + 1])
    for base in range(0, len(data) - length + 1, WINDOWS_PER_CHUNK):
        chunk = data[base : base + WINDOWS_PER_CHUNK + length - 1]
        hashes = _hash_substrings(chunk, width)
        anchors = _minimizer_positions(hashes, length - width + 1)
        edges = (
            text_edges[(text_edges > base) & (text_edges < base + len(anchors))] - base
        )
        starts = distinct(np.concatenate([run_starts(anchors), edges]))
        text_indices = np.searchsorted(offsets, base + starts, "right") - 1

        segments = np.zeros(len(starts), SEGMENT_DTYPE)
        segments["first"] = base + starts - offsets[text_indices]
        segments["count"] = np.diff(starts, append=len(anchors))
        segments["lead"] = anchors[starts] - starts
        fingerprints = hashes[anchors[starts]]
        keep_mask = base + starts + length <= offsets[text_indices + 1]
        segment_keys = fingerprints + mix64(text_indices << 16 | segments["count"])
        for original, num_copies in _periodic_runs(chunk, starts, segment_keys, length):
            segments["echo"][original + 1] = (num_copies - 1) * segments["count"][
                original
            ]
            keep_mask[original + 2 : original + 1 + num_copies] = False
        yield text_indices[keep_mask], segments[keep_mask], fingerprints[keep_mask]


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by repeatedly doubling the hashed span."""
    hashes, span = BYTE_HASHES.take(data), 1
    while span < width:
        hashes = hashes[:-span] * MIX_FIRST + hashes[span:]
        hashes ^= hashes >> 29
        span *= 2
    return hashes


def _minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of hashes."""
    minima = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & POSITION_MASK).view(np.int64)


def _periodic_runs(
    data: np.ndarray, segment_starts: np.ndarray, segment_keys: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the index and copy count of each segment directly followed by two or more copies."""
    starts = run_starts(segment_keys)
    stops = np.append(starts[1:], len(segment_keys))
    long_enough = stops - starts > 3
    for original, stop in zip(starts[long_enough] + 1, stops[long_enough]):
        period = segment_starts[original + 1] - segment_starts[original]
        run = data[
            segment_starts[original] : segment_starts[stop - 1] + period + length - 1
        ]
        match_length = np.append(run[period:] != run[:-period], True).argmax()
        num_copies = (match_length - length + 1) // period
        if num_copies >= 2:
            yield original, num_copies
