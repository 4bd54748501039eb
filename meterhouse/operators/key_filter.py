"""Split rows by key without shuffling them, using a Bloom filter of bounded size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.sources.scratch import checkpoint

# A fingerprint encodes the index of one of 2**20 64-bit words, and three bit positions in it.
WORD_NUMBER_BITS = 20
BIT_POSITION_WIDTH = 6
NUM_HASHES = 3


def fingerprint(key: Sequence[str]) -> Column:
    """Return a truncated hash of the key columns. Equal keys, including nulls, hash the same."""
    unused_bits = 64 - WORD_NUMBER_BITS - NUM_HASHES * BIT_POSITION_WIDTH
    return F.shiftrightunsigned(F.xxhash64(*key), unused_bits).alias("fingerprint")


def split_by_keys(
    df: DataFrame, key: Sequence[str], fingerprints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the key ``fingerprints``.

    Rows with the same key go to the same output. The Bloom filter is built eagerly from the
    ``fingerprint`` column and broadcast. Its size is bounded, so more keys mean more false
    positives in the first output.
    """
    word, positions = _word_and_bit_positions(F.col("fingerprint"))
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    set_bits = F.bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)).alias(
        "_bits"
    )
    bloom = F.broadcast(
        checkpoint(fingerprints.groupBy(word.alias("_word")).agg(set_bits))
    )

    word, positions = _word_and_bit_positions(fingerprint(key))
    might_contain = word == F.col("_word")
    for pos in positions:
        might_contain &= F.bit_get("_bits", pos) == 1
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with unique keys. Only hashes are shuffled."""
    counts = df.select(fingerprint(key)).groupBy("fingerprint").count()
    return split_by_keys(df, key, counts.filter("count > 1"))


def _word_and_bit_positions(key_hash: Column) -> tuple[Column, list[Column]]:
    *parts, word = (
        F.shiftright(key_hash, n * BIT_POSITION_WIDTH) for n in range(NUM_HASHES + 1)
    )
    return word, [
        part.bitwiseAND(2**BIT_POSITION_WIDTH - 1).cast("int") for part in parts
    ]
