"""Tests that byte-level BPE matches tiktoken's token IDs and decodes back to the original text."""

import base64
import random
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path

import pytest
import tiktoken

from meterhouse.llm import bpe, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_texts,
    tokenizer_file,
)

BYTES = {bytes([value]): value for value in range(256)}


def read_ranks(name):
    lines = Path(tokenizer_file(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def expected_ids(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_and_long_words_match_tiktoken_and_round_trip(spark, name):
    long_words = [
        "a" * 20_001,
        " " + "-" * 999,
        "abc" * 700,
        generate_text(1, 2000).replace(" ", ""),
    ]
    texts = [*EDGE_CASE_TEXTS, *long_words, "".join(map(chr, range(0x530)))]
    vocabulary = bpe.read_vocabulary(tokenizer_file(name))
    result_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    ids, decoded = zip(*collect_by_doc_id(result_df, "token_ids", "decoded"))
    assert list(ids) == expected_ids(read_ranks(name), texts)
    assert list(decoded) == [(text or "").encode() for text in texts]


def test_windowed_encoding_matches_tiktoken_with_random_merge_ranks(spark):
    rng = random.Random(5)
    tokens = [
        bytes(letters)
        for size in range(2, 7)
        for letters in product(b"ab", repeat=size)
    ]
    sampled_tokens = rng.sample(tokens, 90)
    ranks = BYTES | {token: 256 + rank for rank, token in enumerate(sampled_tokens)}
    texts = [
        "".join(rng.choices("ab", k=size))
        for size in (2, 5, 6, 191, 192, 193, 257, 3000)
    ]
    texts += ["b" + "a" * 1500, "aab" * 500, "ababb" * 300]
    encoded_df = bpe.encode(documents(spark, texts), bpe.build_vocabulary(ranks))
    assert collect_by_doc_id(encoded_df, "token_ids") == expected_ids(ranks, texts)


def test_merges_leftmost_pair_on_rank_tie(spark):
    vocabulary = bpe.build_vocabulary(BYTES | {b"aa": 256})
    assert collect_by_doc_id(
        bpe.encode(documents(spark, ["aaa"]), vocabulary), "token_ids"
    ) == [[256, 97]]


def test_decodes_unknown_ids_to_null_and_empty_input_to_empty_bytes(spark):
    id_lists = [[104, 105], [195], [], None, [104, 999], [104, None]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded_df = bpe.decode(df, bpe.build_vocabulary(BYTES))
    assert collect_by_doc_id(decoded_df, "decoded") == [
        b"hi",
        b"\xc3",
        b"",
        b"",
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="no token for the bytes"):
        bpe.build_vocabulary({b"a": 0})


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, small_dir):
    texts = read_texts(small_dir)
    expected = [
        (
            len(ids),
            *(
                sha256(x).hexdigest()
                for x in (struct.pack(f"<{len(ids)}I", *ids), data)
            ),
        )
        for ids, data in zip(
            expected_ids(read_ranks(queries.BYTE_BPE_FILE), texts),
            map(str.encode, texts),
        )
    ]
    result_df = queries.bpe_round_trip(spark, small_dir)
    assert (
        collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
