"""Token counts for a unigram tokenizer, computed without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recurrence
tracks the best score and its token count, so no backpointers are needed. Each task does this once
per distinct word, with no shuffle.
"""

import math
import re
from collections.abc import Callable, Mapping
from heapq import merge
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from meterhouse.llm import batches
from meterhouse.llm.words import WordCache, index_words

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

MARKED_WORD = f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
WHOLE_TEXT = "(?s).+"


def mark_spaces(text: str) -> str:
    """Prepend a space to non-empty text and replace every space with ``SPACE_MARKER``."""
    return (" " + text).replace(" ", SPACE_MARKER) if text else ""


class UnigramVocabulary(NamedTuple):
    """Unigram tokenizer pieces and their scores.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte.
    Without it, consecutive out-of-vocabulary characters count as a single unknown token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces


def read_unigram_vocabulary(model_file: str) -> UnigramVocabulary:
    """Load the normal pieces, their scores and the normalizer from a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece for piece in ids if not any(check(piece) for check in special_checks)
    ]
    scores = {model.id_to_piece(piece): model.get_score(piece) for piece in normal_ids}
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)), model.normalize)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best-scoring segmentation of each full text.

    Ties go to the segmentation with the longest last piece, applied right to left, as in the
    SentencePiece and Hugging Face unigram tokenizers. Scores are summed in double precision, as in
    Hugging Face; SentencePiece's single precision can lose small scores added to very large ones.
    Null and empty texts have zero tokens.
    """
    counts = batches.map_texts(
        text_col, lambda: _TokenCounter(vocabulary).count_texts, "long"
    )
    return docs.withColumn("n_tokens", counts)


class _TokenCounter:
    """Per-task token counter holding the automaton and a cache of token counts by word."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary.scores
        )
        self._split = re.compile(WHOLE_TEXT if spans_words else MARKED_WORD).findall
        self._cache = WordCache(self._count_words, pa.int64())

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalized = map(self._vocabulary.normalize, batches.python_values(texts))
        words = index_words(
            pa.array(map(self._split, normalized), pa.list_(pa.string()))
        )
        return pa.array(
            words.total(self._cache.lookup(words.spellings).to_numpy()[words.codes])
        )

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(map(self._count_word, batches.python_values(words)), pa.int64())

    def _count_word(self, word: str) -> int:
        """Count the tokens in a word's best segmentation.

        Matches with the same end arrive longest first, so only a strictly higher score may replace
        the current best.
        """
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            matches = merge(matches, self._unknown_matches(word), key=itemgetter(0))
        # Index i covers the prefix ending at character i (inclusive); index -1 is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        unknown_run_end = None
        for end, (length, score, num_tokens) in matches:
            if (total := best_scores[end - length] + score) > best_scores[end]:
                if not num_tokens:
                    num_tokens = int(unknown_run_end != end - 1)
                    unknown_run_end = end
                best_scores[end], counts[end] = total, counts[end - length] + num_tokens
        return counts[len(word) - 1]

    def _unknown_matches(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a match for each out-of-vocabulary character.

        A token count of 0 means the character is merged with adjacent unknown characters.
        """
        fallback = self._vocabulary.byte_fallback
        return [
            (
                position,
                (1, self._unknown_score, len(character.encode()) if fallback else 0),
            )
            for position, character in enumerate(word)
            if character not in self._characters
        ]
