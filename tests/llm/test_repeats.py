"""Tests that repeated passage detection matches a brute-force count of all sliding windows."""

import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.anchors import find_segments
from meterhouse.llm.repeats import find_repeats
from meterhouse.llm.suffix_sort import multikey_quicksort
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)


def brute_force_repeated_spans(texts, length):
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        keep_mask = [True] * len(data)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                keep_mask[start : start + length] = [False] * length
        runs = [
            list(run)
            for keep, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not keep
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(compress(data, keep_mask))


def assert_matches_brute_force(spark, texts, length, **options):
    repeats_df = find_repeats(documents(spark, texts), length, **options)
    assert collect_by_doc_id(repeats_df, "spans", "kept_bytes") == list(
        brute_force_repeated_spans(texts, length)
    )


@pytest.mark.parametrize(
    "length, alphabet", [(1, "abcdefgh"), (7, "ab\x00é"), (19, "a\x00")]
)
def test_dense_random_repeats_across_many_buckets(spark, length, alphabet):
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 120))) for _ in range(80)]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *texts], length, bucket_size=150
    )


def test_passages_near_minimum_length(spark):
    texts = []
    for size in range(196, 340, 3):
        passage = generate_text(size, 100).encode("ascii", "ignore").decode()[:size]
        for n in (1, 2):
            texts.append(
                f"{generate_text(1000 * n + size, 40)}{n}{passage}{n}{generate_text(999 * size + n, 9)}"
            )
    assert_matches_brute_force(spark, texts, 200, bucket_size=10)


def test_heavily_duplicated_passage_and_document(spark):
    passage = generate_text(0, 60)
    texts = [
        generate_text(n, n % 50) + passage[n % 7 :] + generate_text(n + 999, n % 3)
        for n in range(1, 300)
    ]
    assert_matches_brute_force(
        spark, texts + [generate_text(5000, 80)] * 200, 200, bucket_size=100
    )


def test_overlapping_repeats_within_one_text(spark):
    runs = [
        "x" * 200,
        "y" * 201,
        "z" * 100_000,
        "tick " * 41,
        "tock " * 20_000,
        generate_text(1, 9) * 30,
    ]
    assert_matches_brute_force(
        spark, [f"{generate_text(n, 50)}{n}{run}{n}" for n, run in enumerate(runs)], 200
    )


def test_matches_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(spark, ["abc", "def", "abcdef", "aaaaa", "aaaaa"], 6)


def test_kept_text_drops_partial_utf8_characters(spark):
    repeats_df = find_repeats(documents(spark, ["1sharedé", "2sharedè"]), 6)
    assert collect_by_doc_id(repeats_df, "kept_bytes", "kept_text") == [
        (b"1\xa9", "1"),
        (b"2\xa8", "2"),
    ]


def test_detects_duplicates_by_content_not_doc_id(spark):
    texts = ["same text"] * 5 + ["one thing", "another", "no id here", "nor there"]
    repeats_df = find_repeats(documents(spark, texts, [1] * 5 + [2, 2, None, None]), 7)
    assert sorted(row.kept_text for row in repeats_df.collect()) == sorted(
        [""] * 5 + texts[5:]
    )


def test_long_single_character_run_produces_few_suffixes():
    data = np.zeros(1_000_000, np.uint8)
    chunks = find_segments(data, np.array([0, len(data)]), 200)
    assert sum(len(segments) for _, segments, _ in chunks) < 200


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3), max_size=60)
)
def test_multikey_quicksort(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[position] for position in order] == sorted(rows)
