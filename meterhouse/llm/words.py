"""Dictionary encoding for a batch of texts, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.batches import ArrayFunction

WORD_CACHE_BYTES = 32 * 1024 * 1024

# The multipliers of the SplitMix64 finalizer.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


class IndexedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, in their original order.

    Word ``i`` is ``spellings[codes[i]]`` and belongs to the text with index ``texts[i]``.
    """

    spellings: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    per_text: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.texts, values, len(self.per_text)).astype(np.int64)


def index_words(word_lists: pa.ListArray) -> IndexedWords:
    """Dictionary-encode word lists (one per text), dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    texts = np.repeat(np.arange(len(word_lists)), word_lists.value_lengths().to_numpy())
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    codes, texts = codes[non_empty], texts[non_empty]
    return IndexedWords(
        encoded.dictionary, codes, texts, np.bincount(texts, minlength=len(word_lists))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * MIX_FIRST
    mixed = (mixed ^ (mixed >> 27)) * MIX_SECOND
    return mixed ^ (mixed >> 31)


def window_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every ``width``-word window within a single text."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for offset in range(1, width):
        combined = combined * MIX_FIRST + hashes[offset : offset + count]
    starts = np.flatnonzero(text_indices[:count] == text_indices[width - 1 :])
    return starts, mix64(combined[starts])


class WordCache:
    """Caches the results of an expensive per-word function for the lifetime of a task.

    Once full, the cache accepts no new entries. Frequent words tend to appear early, so they are
    already cached by then.
    """

    def __init__(self, compute: ArrayFunction, value_type: pa.DataType):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def lookup(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each distinct word, computing it on a cache miss."""
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        words, values = self._words, self._values
        if is_miss.any():
            indices[is_miss] = len(words) + np.arange(is_miss.sum())
            words = pa.concat_arrays([words, distinct_words.filter(is_miss)])
            values = pa.concat_arrays(
                [values, self._compute(distinct_words.filter(is_miss))]
            )
        if words.nbytes + values.nbytes <= WORD_CACHE_BYTES:
            self._words, self._values = words, values
        return values.take(indices)
