"""Text quality filters based on heuristic metrics and distance from a language profile.

A language profile consists of two corpus-level histograms: character classes and common words.
Each document's histograms are compared with them using Jensen-Shannon distance. Building the
profiles shuffles only counts, and evaluation is a single pass with no shuffle.
"""

import math
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import batches
from meterhouse.llm.frames import text_or_empty, with_fields
from meterhouse.llm.words import IndexedWords, index_words, mix64, window_hashes
from meterhouse.sources.scratch import working_tables

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Character classes by Unicode category prefix, followed by per-character overrides.
CLASS_BY_CATEGORY = {
    "Ll": "lower case",
    "Lu": "upper case",
    "L": "other letter",
    "M": "other letter",
    "N": "digit",
    "Z": "space",
    "P": "other punctuation",
    "S": "symbol",
    "C": "control",
}
CHARACTERS_BY_CLASS = {
    "space": string.whitespace,
    "stop": ".,;:",
    "exclamation": "!?",
    "symbol": "#*%&@\\",
}
CHARACTER_CLASSES = list(
    dict.fromkeys([*CLASS_BY_CATEGORY.values(), *CHARACTERS_BY_CLASS])
)

COMMON_WORD_SHARE = 0.002
WORD_BIN_SHARE = 0.04
SHARE_BINS = 1000
MIN_REFERENCE_WORDS = 2000
MAX_LANGUAGES = 2000

COUNTS_SCHEMA = "lang string, item string, share long, n long"
RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, nearest_lang string, char_distance double, "
    "word_distance double"
)


class LanguageProfile(NamedTuple):
    """A language's reference distributions over character classes and word bins.

    Common words of similar frequency share a bin so that even a short text populates every bin.
    The last bin holds all other words.
    """

    lang: str
    class_shares: np.ndarray
    bin_of_word: dict[str, int]
    bin_shares: np.ndarray


class QualityThresholds(NamedTuple):
    """Maximum allowed distances, and the minimum word count at which they apply.

    Short texts deviate from their source distribution through sampling noise, so each threshold
    is relaxed by the expected divergence for the text's word count.
    """

    char_distance: float = 0.22
    word_distance: float = 0.25
    min_words: int = 20


def build_language_profiles(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
) -> list[LanguageProfile]:
    """Build a profile for each language from all the given documents.

    Each character class uses its median share across documents, which is robust to a minority of
    junk. A common word makes up at least ``COMMON_WORD_SHARE`` of all words, which bounds the
    vocabulary size. Null languages and those with fewer than ``MIN_REFERENCE_WORDS`` are skipped.
    """
    texts = docs.select(F.col(lang_col).cast("string"), text_or_empty(text_col)).toDF(
        "lang", "text"
    )
    partial_counts = texts.filter("lang IS NOT NULL").mapInArrow(
        _count_by_language, COUNTS_SCHEMA
    )
    with working_tables(docs.sparkSession) as store:
        counts = store(
            partial_counts.groupBy("lang", "item", "share").agg(F.sum("n").alias("n"))
        )
        words = counts.filter("share IS NULL")
        classes = counts.filter("share IS NOT NULL")
        totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
        totals = store(totals.filter(F.col("words") >= MIN_REFERENCE_WORDS))
        if totals.count() > MAX_LANGUAGES:
            raise ValueError(
                f"{lang_col} has over {MAX_LANGUAGES} values; is it a language tag?"
            )
        medians = (
            classes.join(F.broadcast(totals), "lang")
            .groupBy("lang", "item")
            .agg(F.percentile("share", 0.5, F.col("n")))
        )
        common_words = (
            words.join(F.broadcast(totals), "lang")
            .filter(f"item <> '' AND n >= {COMMON_WORD_SHARE} * words")
            .selectExpr("lang", "item", "n / words")
        )
        class_shares = _group_by_language(medians)
        word_shares = _group_by_language(common_words)
    return [
        _build_profile(lang, shares, word_shares[lang])
        for lang, shares in class_shares.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag, computed over each full text.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated 5-grams). ``base_failed`` flags texts with under 10 words or over 20% repeated
    words. Other texts are kept unless ``char_distance`` or ``word_distance`` from the
    ``nearest_lang`` profile exceeds its threshold. The document's own language tag is ignored.

    Null is treated as empty text. With no words or no profiles, those three columns are null and
    only the base rules apply. Ties between profiles go to the first one.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        words = index_words(pc.ascii_split_whitespace(texts))
        counts = _defect_counts(texts, words)
        repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.per_text
        )
        failed = (words.per_text < MIN_WORDS) | repetitive
        divergent, distances = _compare(texts, words, profiles, thresholds)
        passed = ~(failed | divergent)
        return batches.make_struct_array(
            **counts, base_failed=failed, kept=passed, **distances
        )

    return with_fields(
        docs, batches.map_texts(text_col, lambda: evaluate, RESULT_SCHEMA)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance, in [0, 1], between each row of counts and a reference distribution."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _histograms(
    texts: np.ndarray, bins: np.ndarray, text_count: int, width: int
) -> np.ndarray:
    return np.bincount(texts * width + bins, minlength=text_count * width).reshape(
        -1, width
    )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    overrides = [
        name for name, chars in CHARACTERS_BY_CLASS.items() if character in chars
    ]
    default_class = CLASS_BY_CATEGORY.get(category) or CLASS_BY_CATEGORY[category[0]]
    return CHARACTER_CLASSES.index(overrides[0] if overrides else default_class)


def _class_counts(texts: pa.Array) -> np.ndarray:
    """Count the characters in each class, returning one row per text."""
    code_points = np.frombuffer(
        "".join(batches.python_values(texts)).encode("utf-32-le"), "<u4"
    )
    classes = np.bincount(code_points)
    present = np.flatnonzero(classes)
    classes[present] = [_character_class(chr(code_point)) for code_point in present]
    text_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return _histograms(
        text_indices, classes.take(code_points), len(texts), len(CHARACTER_CLASSES)
    )


def _normalize_words(words: IndexedWords) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words.spellings, string.punctuation))


def _count_by_language(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts and histograms of character class shares for each language."""
    for batch in texts:
        for lang in batch["lang"].unique():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text_slice in batches.text_slices(lang_texts):
                for items, shares, counts in _count_items(lang_texts[text_slice]):
                    columns = [pa.repeat(lang, len(items)), items, shares, counts]
                    yield pa.record_batch(columns, names=["lang", "item", "share", "n"])


def _count_items(texts: pa.Array) -> Iterator[tuple]:
    words = index_words(pc.ascii_split_whitespace(texts))
    word_counts = np.bincount(words.codes, minlength=len(words.spellings))
    yield _normalize_words(words), pa.nulls(len(word_counts), pa.int64()), word_counts
    by_class = _class_counts(texts)[words.per_text > 0]
    bins = np.rint(SHARE_BINS * by_class / by_class.sum(axis=1, keepdims=True)).astype(
        np.int64
    )
    for name, class_bins in zip(CHARACTER_CLASSES, bins.T):
        shares, counts = np.unique(class_bins, return_counts=True)
        yield pa.repeat(name, len(shares)), shares, counts


def _group_by_language(shares: DataFrame) -> dict[str, dict[str, float]]:
    shares_by_lang = defaultdict(dict)
    for lang, item, share in sorted(shares.collect()):
        shares_by_lang[lang][item] = share
    return shares_by_lang


def _build_profile(
    lang: str, classes: dict[str, float], words: dict[str, float]
) -> LanguageProfile:
    word_to_bin, bins = {}, []
    for word in sorted(words, key=words.get, reverse=True):
        if not bins or bins[-1] >= WORD_BIN_SHARE:
            bins.append(0)
        bins[-1] += words[word]
        word_to_bin[word] = len(bins) - 1
    class_shares = np.array([classes[name] for name in CHARACTER_CLASSES])
    bin_shares = np.array([*bins, max(1 - sum(bins), 0)])
    return LanguageProfile(
        lang, class_shares / max(class_shares.sum(), 1), word_to_bin, bin_shares
    )


def _defect_counts(texts: pa.Array, words: IndexedWords) -> dict[str, np.ndarray]:
    text_word_hashes = mix64(words.texts << 32 | words.codes)
    starts, ngrams = window_hashes(text_word_hashes, words.texts, REPEAT_WINDOW_WORDS)
    repeated = np.zeros(len(words.codes), bool)
    repeated[
        starts[batches.is_duplicated(ngrams), None] + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    encoded = batches.python_values(texts.cast(pa.binary()))
    text_lines = (list(filter(bytes.strip, text.split(b"\n"))) for text in encoded)
    return {
        "n_words": words.per_text,
        "word_chars": words.total(
            pc.utf8_length(words.spellings).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in text_lines], np.int64
        ),
        "n_repeat_words": words.total(repeated),
    }


def _compare(
    texts: pa.Array,
    words: IndexedWords,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return a mask of texts too far from their nearest profile, plus the result columns."""

    def check_distance(counts: np.ndarray, shares: np.ndarray, limit: float) -> tuple:
        distance = jensen_shannon_distance(counts, shares)
        noise = (len(shares) - 1) / (8 * math.log(2) * np.maximum(words.per_text, 1))
        return distance, (distance**2 > limit**2 + noise) & (
            words.per_text >= thresholds.min_words
        )

    class_counts = _class_counts(texts)
    normalized_words = _normalize_words(words)
    nearest_lang = np.full(len(texts), None)
    best_distances = np.full((2, len(texts)), np.inf)
    divergent = np.zeros(len(texts), bool)
    for lang, class_shares, word_to_bin, bin_shares in profiles:
        word_indices = pc.index_in(
            normalized_words, pa.array(word_to_bin.keys(), pa.string())
        )
        bins = pa.array(word_to_bin.values(), pa.int64()).take(word_indices)
        bins = bins.fill_null(len(bin_shares) - 1).to_numpy()[words.codes]
        bin_counts = _histograms(words.texts, bins, len(texts), len(bin_shares))
        distances, exceeds_threshold = zip(
            check_distance(class_counts, class_shares, thresholds.char_distance),
            check_distance(bin_counts, bin_shares, thresholds.word_distance),
        )
        is_closer = (sum(distances) < best_distances.sum(axis=0)) & (words.per_text > 0)
        nearest_lang[is_closer] = lang
        best_distances = np.where(is_closer, distances, best_distances)
        divergent = np.where(is_closer, np.any(exceeds_threshold, axis=0), divergent)
    char_distance, word_distance = (
        pa.array(row, mask=np.isinf(row)) for row in best_distances
    )
    return divergent, {
        "nearest_lang": pa.array(nearest_lang, pa.string()),
        "char_distance": char_distance,
        "word_distance": word_distance,
    }
