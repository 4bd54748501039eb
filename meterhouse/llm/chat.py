"""Parse plain-text transcripts into role-tagged turns in a canonical format.

A hidden Markov model predicts each line's role and whether it starts a turn, based on its speaker
marker, if any, and its layout. This lets it ignore false markers, infer the roles of named
speakers, and detect turns with a missing marker.
Training is a single count aggregation, and parsing is a single pass with no shuffle.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import batches
from meterhouse.llm.frames import text_or_empty
from meterhouse.sources.scratch import working_tables

ROLES = ("user", "assistant", "system", "tool")
STATES = [(role, is_start) for role in ROLES for is_start in (True, False)]

# Matches speaker markers: "<|name|>", "[name]", "### Name:", "**Name:**" and "Name:".
_NAME = r"([^\W\d_][\w .'-]{0,23})"
MARKER = re.compile(
    rf" {{0,3}}(?:<\|{_NAME}\|>|\[{_NAME}\]:?|#+ {_NAME}:|\*\*{_NAME}(?::\*\*|\*\*:)|{_NAME}:)"
    r"(?: |$)"
)

# Observed line features. The previous state is counted as an extra feature to derive transitions.
FEATURES = ("speaker", "marker", "after_gap", "length", "ending")
PREVIOUS_STATE = "previous state"
START = "start"
RARE = "<rare>"
MIN_VALUE_SHARE = 1e-4
SMOOTHING = 0.1

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


class Line(NamedTuple):
    """A non-blank line with its line number, text offset after any marker, and features."""

    number: int
    text_start: int
    features: tuple[str, ...]


class TranscriptModel(NamedTuple):
    """Initial-state, transition and per-feature emission log-probabilities."""

    start: np.ndarray
    steps: np.ndarray
    emissions: list[dict[str, np.ndarray]]


def fit_transcript_model(
    examples: DataFrame,
    transcript_col: str = "transcript",
    starts_col: str = "turn_starts",
) -> TranscriptModel:
    """Fit a model to transcripts with labelled turns.

    ``starts_col`` holds a struct of zero-based ``line`` and ``role`` for each turn. Null
    transcripts, null lists and turns whose role is not in ``ROLES`` are ignored. Speakers on less
    than ``MIN_VALUE_SHARE`` of all lines are pooled to bound the model size. With no examples,
    the model assigns the first role to every turn.
    """
    train_df = examples.select(text_or_empty(transcript_col), starts_col).toDF(
        "transcript", "starts"
    )
    partials = train_df.mapInArrow(
        _count_features, "feature string, value string, state long, n long"
    )
    with working_tables(examples.sparkSession) as store:
        counts = store(
            partials.groupBy("feature", "value", "state").agg(F.sum("n").alias("n"))
        )
        num_lines = (
            counts.filter(F.col("feature") == PREVIOUS_STATE).agg(F.sum("n")).first()[0]
            or 0
        )
        frequency = F.expr("sum(n) OVER (PARTITION BY feature, value)")
        is_rare = (F.col("feature") == "speaker") & (
            frequency < max(MIN_VALUE_SHARE * num_lines, 2)
        )
        pooled = counts.withColumn(
            "value", F.when(is_rare, RARE).otherwise(F.col("value"))
        )
        rows = pooled.groupBy("feature", "value", "state").sum("n").collect()

    tables = defaultdict(lambda: defaultdict(lambda: np.full(len(STATES), SMOOTHING)))
    for feature, value, state, count in sorted(rows):
        tables[feature][value][state] += count
    trans = np.array(
        [tables[PREVIOUS_STATE][str(state)] for state in (START, *range(len(STATES)))]
    )
    # A continuation line must have the same role as the previous line.
    prev_roles = [None, *(role for role, _ in STATES)]
    allowed = [
        [is_start or role == prev for role, is_start in STATES] for prev in prev_roles
    ]
    trans = np.where(allowed, np.log(trans / trans.sum(axis=1, keepdims=True)), -np.inf)
    emissions = []
    for feature in FEATURES:
        table = {RARE: tables[feature][RARE], **tables[feature]}
        total = sum(table.values())
        emissions.append(
            {value: np.log(count / total) for value, count in table.items()}
        )
    return TranscriptModel(trans[0], trans[1:], emissions)


def format_transcripts(
    df: DataFrame, model: TranscriptModel, transcript_col: str = "transcript"
) -> DataFrame:
    """Add each transcript's parsed ``turns`` (``role``, ``content``) and rendered ``chat`` text.

    A turn's content is stripped of its marker and surrounding whitespace; all other lines are kept.
    A null, empty or blank transcript produces no turns and an empty chat. Ties between equally
    likely parses are broken by the order of ``ROLES``.
    """
    turn_type = pa.struct([("role", pa.string()), ("content", pa.string())])

    def parse(transcripts: pa.Array) -> pa.Array:
        turns = [
            _parse(transcript, model)
            for transcript in batches.python_values(transcripts)
        ]
        return pa.array(turns, pa.list_(turn_type))

    schema = "array<struct<role: string, content: string>>"
    parsed = df.withColumn(
        "turns", batches.map_texts(transcript_col, lambda: parse, schema)
    )
    return parsed.withColumn("chat", render_chat("turns"))


def render_chat(turns_col: str) -> Column:
    """Render turns as ChatML, escaping delimiters in the content so they cannot end a turn."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            turn["content"], r"<\|(?=im_(?:start|end)\|>)", "< |"
        )
        return F.format_string(f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], content)

    return F.array_join(F.transform(turns_col, render_turn), "")


def _extract_line_features(raw_lines: Sequence[str]) -> list[Line]:
    """Extract features from non-blank lines. Marker features are relative to the other markers."""
    markers = [MARKER.match(text) for text in raw_lines]
    format_counts = Counter(marker.lastindex for marker in markers if marker)
    lines, speaker_order = [], {}
    for line_number, (text, marker) in enumerate(zip(raw_lines, markers)):
        if not text.strip():
            continue
        speaker, marker_type, text_start = "", "none", 0
        if marker:
            speaker = marker[marker.lastindex].strip().lower()
            text_start = marker.end()
            ordinal = speaker_order.setdefault(
                speaker, min(len(speaker_order), len(ROLES))
            )
            is_main_format = (
                2 * format_counts[marker.lastindex] >= format_counts.total()
            )
            marker_type = f"speaker {ordinal} in {'the usual' if is_main_format else 'another'} form"
        body = text[text_start:].strip()
        after_gap = not lines or lines[-1].number < line_number - 1
        length_bucket = min(len(body).bit_length(), 12)
        ending = body[-1:] if body[-1:] in ".?!:" else "other"
        features = (speaker, marker_type, str(after_gap), str(length_bucket), ending)
        lines.append(Line(line_number, text_start, features))
    return lines


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _count_features(examples: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences of each (feature, value, state) combination per batch."""
    for batch in batches.small_batches(examples, "transcript"):
        counts = Counter()
        for transcript, starts in zip(*batch.to_pydict().values()):
            role_by_line = {
                start["line"]: start["role"] for start in starts or [] if start
            }
            role, prev_state = None, START
            for line in _extract_line_features(_split_lines(transcript)):
                role = role_by_line.get(line.number, role)
                if role in ROLES:
                    state = STATES.index((role, line.number in role_by_line))
                    observed = [
                        (PREVIOUS_STATE, str(prev_state)),
                        *zip(FEATURES, line.features),
                    ]
                    counts.update(
                        (feature, value, state) for feature, value in observed
                    )
                    prev_state = state
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(columns, names=["feature", "value", "state", "n"])


def _viterbi_decode(lines: Sequence[Line], model: TranscriptModel) -> list[int]:
    """Return the most likely state sequence using the Viterbi algorithm."""
    scores, backpointers = None, []
    for line in lines:
        if scores is None:
            prior_scores = model.start
        else:
            transition_scores = scores[:, None] + model.steps
            backpointers.append(transition_scores.argmax(axis=0))
            prior_scores = transition_scores.max(axis=0)
        observed = zip(model.emissions, line.features)
        scores = sum(
            (table.get(value, table[RARE]) for table, value in observed), prior_scores
        )
    path = [int(scores.argmax())] if lines else []
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _parse(transcript: str, model: TranscriptModel) -> list[tuple[str, str]]:
    raw_lines = _split_lines(transcript)
    lines = _extract_line_features(raw_lines)
    states = [STATES[state] for state in _viterbi_decode(lines, model)]
    turn_starts = [
        (line, role) for line, (role, is_start) in zip(lines, states) if is_start
    ]
    stops = [*(line.number for line, _ in turn_starts[1:]), len(raw_lines)]
    return [
        (role, "\n".join(raw_lines[line.number : stop])[line.text_start :].strip())
        for (line, role), stop in zip(turn_starts, stops)
    ]
