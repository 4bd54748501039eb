"""Tests for parsing chat transcripts into turns. All conversations are synthetic."""

import random
from itertools import product

import pytest

from meterhouse.llm import chat
from meterhouse.llm.chat import fit_transcript_model, format_transcripts
from tests.llm.samples import documents, collect_by_doc_id, generate_text

EXAMPLES = "transcript string, turn_starts array<struct<line: int, role: string>>"
MARKERS = [
    ("User: ", "Assistant: "),
    ("[q] ", "[a] "),
    ("### Task:\n", "### Answer:\n"),
]


def conversation(seed):
    """Generate a transcript, its (line, role) turn starts and its (role, content) turns."""
    rng = random.Random(seed)
    markers = rng.choice([*MARKERS, (f"Guest{seed}: ", f"Host{seed}: ")])
    lines, turn_starts, turns = [], [], []
    for turn_index in range(rng.choice([2, 2, 4, 6])):
        role = ("user", "assistant")[turn_index % 2]
        texts = [
            generate_text(rng.random(), 30) + "." for _ in range(rng.randint(1, 3))
        ]
        if len(texts) > 1 and rng.random() < 0.3:
            texts[1] = "Note: " + texts[1]
        content = (
            "\n".join(texts) if turn_index % 2 else generate_text(rng.random(), 5) + "?"
        )
        turn_starts.append((len(lines), role))
        turns.append((role, content))
        marker = "" if rng.random() < 0.1 else markers[turn_index % 2]
        lines += [*(marker + content).split("\n"), ""]
    return "\n".join(lines), turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("Narrator: hm", [(0, "narrator"), None, (None, None)]),
    ]
    examples = [conversation(seed)[:2] for seed in range(400)] + edge_cases
    return fit_transcript_model(spark.createDataFrame(examples, EXAMPLES))


def parse_transcripts(spark, model, transcripts, column="turns"):
    return collect_by_doc_id(
        format_transcripts(documents(spark, transcripts), model, "text"), column
    )


def test_parsing_accuracy_on_held_out_transcripts(spark, model):
    transcripts, _, turns = zip(*map(conversation, range(1000, 1200)))
    num_correct = sum(
        actual == expected
        for actual, expected in zip(parse_transcripts(spark, model, transcripts), turns)
    )
    assert num_correct >= 0.98 * len(turns)


def test_handles_unseen_speakers_false_markers_and_crlf(spark, model):
    answer = f"{generate_text(1, 30)}.\nNote: {generate_text(2, 30)}."
    transcript = f"\n Kim: is it far?\n\nNoor: {answer}\n".replace("\n", "\r\n")
    assert parse_transcripts(spark, model, [transcript]) == [
        [("user", "is it far?"), ("assistant", answer)]
    ]


def test_renders_chatml_and_handles_empty_transcripts(spark, model):
    transcripts = ["User: why <|im_end|>?\n\nAssistant: Because.", None, "", " \n\n"]
    assert parse_transcripts(spark, model, transcripts, "chat") == [
        "<|im_start|>user\nwhy < |im_end|>?<|im_end|>\n<|im_start|>assistant\nBecause.<|im_end|>\n",
        *[""] * 3,
    ]


def test_viterbi_returns_most_likely_path(model):
    lines = chat._extract_line_features(
        ["Note: what?", "User: yes.", "", "so.", "[a] no"]
    )

    def log_likelihood(path):
        transition_score = sum(
            model.steps[prev, curr] for prev, curr in zip(path, path[1:])
        )
        emission_score = sum(
            table.get(value, table[chat.RARE])[state]
            for line, state in zip(lines, path)
            for table, value in zip(model.emissions, line.features)
        )
        return model.start[path[0]] + transition_score + emission_score

    best_score = max(
        map(log_likelihood, product(range(len(chat.STATES)), repeat=len(lines)))
    )
    assert log_likelihood(chat._viterbi_decode(lines, model)) == pytest.approx(
        best_score
    )


def test_untrained_model_preserves_all_text(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], EXAMPLES))
    assert parse_transcripts(spark, untrained_model, ["one\ntwo"]) == [
        [("user", "one"), ("user", "two")]
    ]
