"""Tests that quality metrics are exact and the divergence filter rejects only corrupted text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm import queries
from meterhouse.llm.text_quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_texts,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text):
    find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find_words(text)
    lines = list(filter(find_words, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark, small_dir):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *read_texts(small_dir)]
    texts += [
        "".join(rng.choices("aé#  \n\r\x0b\xa0", k=rng.randint(0, 400)))
        for _ in range(200)
    ]
    quality_df = evaluate_quality(documents(spark, texts), [])
    assert collect_by_doc_id(quality_df, *METRIC_COLUMNS) == [
        brute_force_metrics(text or "") for text in texts
    ]


def test_base_rules_at_threshold_boundaries(spark):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    texts = [
        make_unique_words(9),
        make_unique_words(10),
        *(f"a b c d e {make_unique_words(n)} a b c d e" for n in (39, 40)),
    ]
    result = collect_by_doc_id(
        evaluate_quality(documents(spark, texts), []), "kept", "nearest_lang"
    )
    assert result == [(False, None), (True, None), (False, None), (True, None)]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_evaluates_texts_against_nearest_language_profile(spark):
    vowel_map = str.maketrans("aeiou", "uoaei")
    rows = [("one", generate_text(n, 200)) for n in range(30)] + [
        ("one", None),
        ("one", ""),
    ]
    rows += [("two", generate_text(n, 200).translate(vowel_map)) for n in range(30)]
    rows += [(None, generate_text(1, 5000)), ("rare", "too few words")]
    profiles = build_language_profiles(
        spark.createDataFrame(rows, "lang string, text string")
    )
    assert [profile.lang for profile in profiles] == ["one", "two"]

    # Deliberately corrupted texts; the last is too short for the distance filter to apply.
    text = generate_text(99, 300)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", " ### "),
        generate_text(99, 15).upper(),
    ]
    quality_df = evaluate_quality(
        documents(spark, [text, text.translate(vowel_map), None, *corrupted_texts]),
        profiles,
    )
    assert collect_by_doc_id(quality_df, "kept") == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert collect_by_doc_id(quality_df, "nearest_lang")[:3] == ["one", "two", None]


def test_verdicts_agree_with_unseen_labels(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    quality_df = queries.quality_verdicts(spark, large_dir).join(labels_df, "doc_id")
    rows = quality_df.select("quality", "base_failed", "kept").collect()
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        >= 0.99
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05
