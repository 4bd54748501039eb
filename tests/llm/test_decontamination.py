"""Tests that benchmark contamination detection matches a brute-force sliding-window search."""

import math
import random
import re
from fractions import Fraction

import pytest

from meterhouse.llm.decontamination import WORD_PATTERN, find_contamination
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_by_doc_id

# Synthetic benchmark question.
QUESTION = "Which of the four rivers reaches the sea at Port Élan in 1902?"


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window_size, containment):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        windows = [
            item[i : i + window_size]
            for i in range(max(len(item) - window_size + 1, 1))
        ]
        for window in filter(None, windows):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[start + i :][:ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(Fraction(str(containment)) * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids), bool(hit_positions)


@pytest.mark.parametrize(
    "size, containment, options",
    [(10, 1.0, {}), (7, 0.6, {}), (6, 1.0, {"broadcast_bytes": 9000})],
)
def test_matches_brute_force_on_small_vocabulary_texts(
    spark, size, containment, options
):
    rng = random.Random(size)

    def random_text(length):
        return "".join(rng.choices(["a ", "A, ", "é-", "É\n"], k=length))

    items = list(
        enumerate(
            [None, "", "?!", "end", "ΣΟΦΟΣ", "it s", *map(random_text, range(5, 17))]
        )
    )
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng.randint(0, 50)) for _ in range(60))]
    texts += [
        f"{random_text(n % 3)}{item} {random_text(n % 2)}" for n, item in items[6:]
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark(spark, items),
        size,
        containment,
        **options,
    )
    expected = [
        brute_force_contamination(text, items, size, containment) for text in texts
    ]
    assert (
        collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    texts = [
        "So: WHICH of the four_rivers reaches the sea... at port? Nobody knows.",
        "which of the four rivers reaches the sea at last",
        "the four rivers reaches the sea at port élan in",
    ]
    items = [(3, QUESTION), (3, QUESTION), (12, QUESTION), (None, QUESTION)]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_by_doc_id(result_df, "hit_spans", "item_ids") == [
        ([(1, 11)], [3, 12]),
        ([], []),
        ([], []),
    ]


@pytest.mark.parametrize(
    "items, expected", [([], (0, [])), ([(None, QUESTION)], (13, []))]
)
def test_handles_empty_benchmark_and_null_item_ids(spark, items, expected):
    result_df = find_contamination(
        documents(spark, [QUESTION]), make_benchmark(spark, items)
    )
    assert collect_by_doc_id(result_df, "n_hit", "item_ids") == [expected]


def test_word_boundaries_match_reference_without_slow_regex_ranges(spark):
    texts = [
        f"a{chr(code_point)}b"
        for code_point in (*range(258), 0x2028, 0xFFFF, 0x1F600, 0x10FFFF)
    ]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark(spark, [(1, "a b")])
    )
    expected = [
        brute_force_contamination(text, [(1, "a b")], 10, 1.0)[:2] for text in texts
    ]
    assert collect_by_doc_id(result_df, "n_words", "n_hit") == expected
    assert "-" not in WORD_PATTERN
