"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterhouse.llm import batches
from meterhouse.llm.words import index_words, window_hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Texts shorter than ``width`` words are zero-padded, so no set is empty.
    """
    words = index_words(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    vocabulary = batches.python_values(words.spellings.cast(pa.binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    sizes = np.maximum(words.per_text, width)
    row_ids, positions = batches.list_indices_and_positions(sizes)
    padded = np.zeros(len(row_ids), np.uint64)
    padded[positions < words.per_text[row_ids]] = word_hashes[words.codes]
    _, shingles = window_hashes(padded, row_ids, width)
    return list(
        map(batches.distinct, np.split(shingles, np.cumsum(sizes - width + 1)[:-1]))
    )
