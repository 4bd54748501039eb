"""Byte-level BPE encoding and decoding using DuckDB queries within each Spark partition.

Each task explodes its distinct words into one row per token position. A recursive query joins
those rows with the merge table and merges each word's leftmost lowest-rank pair until none
remain. Decoding joins ids with their bytes and aggregates them in order. No shuffle is needed.
"""

import base64
from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import batches
from meterhouse.llm.frames import with_fields
from meterhouse.llm.words import WordCache, index_words

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ROWS_PER_QUERY = 200_000
WINDOW_BYTES = 192
OVERLAP_BYTES = 64

# Each row stores the next token and that pair's rank, which avoids a self-join per step. The
# merged token is kept in the pair's right row, which already holds the following token.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, place, token, neighbour, rank, false AS settled
    FROM symbols LEFT JOIN merges USING (token, neighbour)
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(rank::BIGINT << 32 | place) AS pair
            FROM state WHERE NOT settled GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INTEGER AS merged, (pair & 4294967295)::INTEGER AS site
            FROM lowest
        ), contracted AS (
            SELECT word,
                   if(place > site, place - 1, place) AS place,
                   if(place = site + 1, merged, token) AS token,
                   if(place = site - 1, merged, neighbour) AS neighbour,
                   site IS NULL AS settled
            FROM state JOIN chosen USING (word)
            WHERE place IS DISTINCT FROM site
        )
        SELECT word, place, token, neighbour, rank, settled
        FROM contracted LEFT JOIN merges USING (token, neighbour)
    )
)
SELECT word, place, token FROM state WHERE settled
"""

JOIN_TOKEN_BYTES_SQL = """
SELECT list, unhex(string_agg(digits, '' ORDER BY place)) AS bytes, count(*) AS known
FROM ids JOIN token_digits USING (token)
GROUP BY list
"""


class Vocabulary(NamedTuple):
    """Lookup tables for a byte-level BPE tokenizer. A token's rank is also its id."""

    tokens: pa.RecordBatch
    merges: pa.RecordBatch
    byte_tokens: np.ndarray
    pattern: str


def build_vocabulary(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary in which two tokens merge if their concatenation is also a token."""
    if missing := [value for value in range(256) if bytes([value]) not in ranks]:
        raise ValueError(f"the vocabulary has no token for the bytes {missing}")
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    merge_columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
    return Vocabulary(
        pa.record_batch(
            {"token": np.array(list(ranks.values()), np.int32), "bytes": list(ranks)}
        ),
        pa.record_batch(merge_columns, names=["token", "neighbour", "rank"]),
        np.array([ranks[bytes([value])] for value in range(256)], np.int32),
        pattern,
    )


def read_vocabulary(rank_file: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(rank_file).read_bytes().splitlines()))
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without special tokens.

    Null and empty texts produce no ids. Cost is linear in text length, even for one long word.
    Letter and digit classes follow the Unicode version of the installed ``regex`` package.
    """
    ids = batches.map_texts(
        text_col, lambda: _Encoder(vocabulary).encode_texts, "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which may contain partial characters.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    tokens = vocabulary.tokens

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _Decoder(tokens).decode_ids(id_lists)

    return docs.withColumn("decoded", F.arrow_udf(decode_ids, "binary")(ids_col))


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Like ``encode``, but also add ``round_trips``: whether the ids decode to the original text.

    Both steps run in one UDF to avoid sending the ids to a second Python worker.
    """

    def make_mapper() -> batches.ArrayFunction:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary.tokens)

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode_texts(texts)
            round_trips = pc.equal(decoder.decode_ids(ids), texts.cast(pa.binary()))
            return batches.make_struct_array(token_ids=ids, round_trips=round_trips)

        return encode_and_verify_batch

    schema = "token_ids array<int>, round_trips boolean"
    return with_fields(docs, batches.map_texts(text_col, make_mapper, schema))


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory database limited to the task's single core, with spilling disabled."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class _Decoder:
    """BPE decoder backed by a DuckDB lookup table of token bytes."""

    def __init__(self, tokens: pa.RecordBatch):
        self._database = _connect()
        as_hex = self._database.from_arrow(pa.table(tokens)).select(
            "token, hex(bytes) AS digits"
        )
        as_hex.create("token_digits")

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        chunks = batches.bounded_slices(sizes, ROWS_PER_QUERY)
        decoded = [
            self._join_bytes(id_lists[chunk].flatten(), sizes[chunk])
            for chunk in chunks
        ]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    def _join_bytes(self, ids: pa.Array, sizes: np.ndarray) -> pa.Array:
        rows, positions = np.array(batches.list_indices_and_positions(sizes), np.int32)
        self._database.register(
            "ids", pa.table({"list": rows, "place": positions, "token": ids})
        )
        decoded = [None if size else b"" for size in sizes]
        for row, row_bytes, num_matched in self._database.execute(
            JOIN_TOKEN_BYTES_SQL
        ).fetchall():
            if num_matched == sizes[row]:
                decoded[row] = row_bytes
        return pa.array(decoded, pa.binary())


class _Encoder:
    """Per-task BPE encoder with a DuckDB connection and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        self._cache = WordCache(self._encode_words, pa.list_(pa.int32()))
        tokens = vocabulary.tokens
        self._token_sizes = np.zeros(pc.max(tokens["token"]).as_py() + 1, np.int64)
        self._token_sizes[tokens["token"].to_numpy()] = pc.binary_length(
            tokens["bytes"]
        )
        self._database = _connect()
        self._database.from_arrow(pa.table(vocabulary.merges)).create("merges")

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its words."""
        matches = [
            self._split(text, concurrent=False) for text in batches.python_values(texts)
        ]
        words = index_words(pa.array(matches, pa.list_(pa.string())))
        encoded = self._cache.lookup(words.spellings).take(words.codes)
        return _id_lists(
            words.total(encoded.value_lengths().to_numpy()), encoded.flatten()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Look up single-token words and apply merges to the rest, windowing long words."""
        words = words.cast(pa.binary())
        tokens = self._vocabulary.tokens
        token_ids = tokens["token"].take(pc.index_in(words, tokens["bytes"]))
        is_token = token_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~is_token & (pc.binary_length(words).to_numpy() > WINDOW_BYTES)
        is_short = ~is_token & ~is_long
        encoded = [
            _id_lists(np.ones(is_token.sum(), int), token_ids.drop_null()),
            self._contract(words.filter(is_short)),
            self._contract_by_windows(words.filter(is_long).to_pylist()),
        ]
        order = np.concatenate(
            [np.flatnonzero(mask) for mask in (is_token, is_short, is_long)]
        )
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _contract(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to each word's bytes until none remain, and return the token ids."""
        encoded = []
        for chunk in batches.text_slices(words, ROWS_PER_QUERY):
            data, offsets = batches.raw_bytes(words[chunk])
            word_idx, pos = np.array(
                batches.list_indices_and_positions(np.diff(offsets)), np.int32
            )
            token = self._vocabulary.byte_tokens[data]
            next_token = np.roll(token, -1)
            next_token[offsets[1:] - 1] = -1
            symbols = {
                "word": word_idx,
                "place": pos,
                "token": token,
                "neighbour": next_token,
            }
            self._database.register("symbols", pa.table(symbols))
            merged = self._database.execute(CONTRACT_PAIRS_SQL).fetchnumpy()
            sizes = np.bincount(merged["word"])
            ids = np.empty(sizes.sum(), np.int32)
            ids[batches.sizes_to_offsets(sizes)[merged["word"]] + merged["place"]] = (
                merged["token"]
            )
            encoded.append(_id_lists(sizes, ids))
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def _contract_by_windows(self, words: list[bytes]) -> pa.Array:
        """Run ``_contract`` on overlapping windows to avoid quadratic cost in word length."""
        windows = list(
            {word[start:stop] for word in words for start, stop in _windows(word)}
        )
        cache = dict(
            zip(windows, self._contract(pa.array(windows, pa.binary())).to_pylist())
        )
        return pa.array(
            [self._splice(word, cache) for word in words], pa.list_(pa.int32())
        )

    def _splice(self, word: bytes, cache: dict[bytes, list[int]]) -> list[int]:
        """Splice the encodings of overlapping windows at a token they share at the same offset.

        The result is exact: a token sequence is the encoding of its bytes if and only if the same
        holds for every adjacent pair, and each pair here comes from some window's encoding.
        A window with no shared token is retried from progressively earlier token boundaries.
        """
        spliced: list[tuple[int, int]] = []
        for start, stop in _windows(word):
            while True:
                window = word[start:stop]
                if window not in cache:
                    cache[window] = self._contract(pa.array([window]))[0].as_py()
                sizes = self._token_sizes[cache[window]].tolist()
                new_tokens = list(zip(accumulate(sizes, initial=start), cache[window]))
                overlap = spliced[bisect_left(spliced, (start,)) :]
                shared = (
                    set(overlap).intersection(new_tokens) if start else new_tokens[:1]
                )
                if shared:
                    break
                start = spliced[max(len(spliced) - 2 * len(overlap) - 1, 0)][0]
            boundary = min(shared)
            spliced[bisect_left(spliced, boundary[:1]) :] = new_tokens[
                new_tokens.index(boundary) :
            ]
        return [token for _, token in spliced]


def _windows(word: bytes) -> list[tuple[int, int]]:
    starts = range(0, len(word) - OVERLAP_BYTES, WINDOW_BYTES - OVERLAP_BYTES)
    return [(start, start + WINDOW_BYTES) for start in starts]


def _id_lists(sizes: np.ndarray, ids) -> pa.ListArray:
    return pa.ListArray.from_arrays(batches.sizes_to_offsets(sizes), ids)
