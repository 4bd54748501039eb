"""Tests that token counts match a reference unigram tokenizer with the same vocabulary."""

import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from meterhouse.llm import queries
from meterhouse.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    read_unigram_vocabulary,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    read_texts,
    tokenizer_file,
)


def tokenizer_counts(vocabulary, texts):
    min_score = min(vocabulary.scores.values())
    byte_pieces = [(f"<0x{value:02X}>", min_score) for value in range(256)]
    pieces = [("<unk>", min_score), *vocabulary.scores.items(), *byte_pieces]
    model = Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    return [len(model.tokenize(vocabulary.normalize(text or ""))) for text in texts]


def sentencepiece_counts(scores, texts):
    """Count tokens with a SentencePiece unigram model built from a hand-encoded protobuf."""

    def serialize_piece(token, score, piece_type):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(token),
            token,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    pieces = [
        serialize_piece(b"<unk>", 0, 2),
        *(serialize_piece(p.encode(), score, 1) for p, score in scores.items()),
    ]
    preserve_whitespace_spec = b"\x1a\x02\x20\x00"
    model = SentencePieceProcessor(
        model_proto=b"".join(pieces) + preserve_whitespace_spec
    )
    return [len(model.encode(text)) for text in texts]


@pytest.fixture(scope="module")
def stored_vocabulary():
    return read_unigram_vocabulary(tokenizer_file(queries.SCORED_PIECES_FILE))


def test_query_matches_reference_tokenizer(spark, small_dir, stored_vocabulary):
    counts = collect_by_doc_id(
        queries.unigram_token_counts(spark, small_dir), "n_tokens"
    )
    assert counts == tokenizer_counts(stored_vocabulary, read_texts(small_dir))


def test_edge_case_texts_and_very_long_word(spark, stored_vocabulary):
    texts = [*EDGE_CASE_TEXTS, "na" * 50_000]
    counts = collect_by_doc_id(
        count_tokens(documents(spark, texts), stored_vocabulary), "n_tokens"
    )
    assert counts == tokenizer_counts(stored_vocabulary, texts)
    assert counts[:2] == [0, 0]


@pytest.mark.parametrize(
    "alphabet, byte_fallback", [("ab", False), ("ab", True), ("ab▁", False)]
)
def test_tie_breaking_and_unknown_characters_match_reference(
    spark, alphabet, byte_fallback
):
    rng = random.Random(2)
    pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product(alphabet, repeat=size)
    ]
    # Each piece scores -1 per character, so all segmentations of a word tie.
    selected_pieces = [
        "a",
        "b",
        "▁",
        "aé",
        "éxb",
        *rng.sample(pieces, len(pieces) // 2),
    ]
    vocabulary = UnigramVocabulary(
        {piece: -float(len(piece)) for piece in selected_pieces}, byte_fallback
    )
    texts = [
        "".join(rng.choices("aaaabbbb éx", k=rng.randint(1, 60))) for _ in range(400)
    ]
    counts = collect_by_doc_id(
        count_tokens(documents(spark, texts), vocabulary), "n_tokens"
    )
    assert counts == tokenizer_counts(vocabulary, texts)
    assert byte_fallback or counts == sentencepiece_counts(vocabulary.scores, texts)


def test_tie_breaking_prefers_longest_last_piece_over_fewest_pieces(spark):
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "▁ab": -3.0, "bc": -2.0}
    counts_df = count_tokens(documents(spark, ["abc"]), UnigramVocabulary(scores))
    assert collect_by_doc_id(counts_df, "n_tokens") == [len(["▁", "a", "bc"])]
