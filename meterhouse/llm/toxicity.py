"""Toxicity scoring with a weighted finite-state grammar.

Words are mapped to classes, which the grammar in ``abuse_grammar`` converts to clause patterns such
as a targeted insult or a reported threat. The weights of the matched patterns sum to the text's
log-odds of being toxic. Labeled data can extend the lexicon and refit the weights. Scoring is a
single pass with no shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import abuse_words, batches
from meterhouse.llm.abuse_grammar import PATTERNS, Symbol, compile_grammar
from meterhouse.llm.frames import text_or_empty, with_fields
from meterhouse.llm.words import WordCache, index_words
from meterhouse.operators.joins import broadcast_if_few
from meterhouse.sources.scratch import working_tables

MAX_TRAINING_DOCUMENTS = 20_000

# Prior log-odds: the bias for a text with no patterns, and (untargeted, targeted) for each kind.
PRIOR_BIAS = -3.0
PRIOR_WEIGHTS = {"insult": (2.0, 4.5), "threat": (1.0, 5.5), "violence": (0.0, 2.5)}
NEGATED_WEIGHT_FACTOR = 0.2
REPORTED_WEIGHT_FACTOR = 0.3
PRIOR_STDDEV = 2.0

WORDS_PER_LENGTH_UNIT = 1000
MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-9


class ToxicityModel(NamedTuple):
    """A word-to-class lexicon, and weights for the intercept, text length and each pattern."""

    lexicon: Mapping[str, int]
    weights: np.ndarray


def untrained_model() -> ToxicityModel:
    """Return a model with the built-in lexicon and hand-tuned prior weights."""
    weights = [
        PRIOR_WEIGHTS[kind][targeted]
        * NEGATED_WEIGHT_FACTOR**negated
        * REPORTED_WEIGHT_FACTOR**reported
        for kind, targeted, negated, reported in PATTERNS
    ]
    return ToxicityModel(
        abuse_words.built_in_lexicon(), np.array([PRIOR_BIAS, 0.0, *weights])
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn additional insults and fit all weights from ``labels`` (``id_col`` and ``toxic``).

    At most ``max_documents`` labeled documents are sampled by ID hash. Null IDs and labels are
    dropped, texts are deduplicated, and conflicting labels resolve to toxic. Returns the untrained
    model unless both classes are present.
    """
    prior = untrained_model()
    valid_labels = (
        labels.select(id_col, F.col("toxic").cast("boolean"))
        .toDF("id", "toxic")
        .dropna()
    )
    texts = docs.select(id_col, text_or_empty(text_col)).toDF("id", "text")
    labels_by_id = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sample = labels_by_id.orderBy(F.xxhash64("id"), "id").limit(max_documents)

    with working_tables(docs.sparkSession) as store:
        train_labels = broadcast_if_few(sample, max_documents)
        labeled_texts = (
            texts.join(train_labels, "id").groupBy("id", "toxic").agg(F.max("text"))
        )
        examples = store(
            labeled_texts.toDF("id", "toxic", "text")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
        if examples.select("toxic").distinct().count() < 2:
            return prior
        insults = dict.fromkeys(
            abuse_words.learn_insults(examples, store), int(Symbol.INSULT)
        )
        model = prior._replace(lexicon=insults | prior.lexicon)
        featurized = examples.withColumn(
            "features", _match_patterns("text", model)["features"]
        )
        train_rows = sorted(featurized.groupBy("features", "toxic").count().collect())
    return model._replace(
        weights=_fit_weights(*map(np.array, zip(*train_rows)), prior.weights)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the full text is toxic) and ``patterns`` (match counts).

    The score depends only on the text. Null and empty texts match no patterns and score low.
    """
    matched = _match_patterns(text_col, model or untrained_model())
    return with_fields(docs, matched, ["score", "patterns"])


def _match_patterns(text_col: str, model: ToxicityModel) -> Column:
    arcs = compile_grammar()
    schema = "score double, patterns map<string, long>, features array<double>"
    return batches.map_texts(
        text_col, lambda: _Matcher(model, arcs).match_texts, schema
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps. Unseen patterns keep their prior."""
    precision = np.eye(len(prior)) / PRIOR_STDDEV**2

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        delta = weights - prior
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + delta @ precision @ delta / 2

    weights = prior
    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + precision @ (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + precision
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < TOLERANCE * counts.sum():
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    raise RuntimeError(
        f"the pattern weights did not converge in {MAX_NEWTON_STEPS} steps"
    )


class _Matcher:
    """Per-task pattern matcher holding the compiled grammar and a cache of word classes."""

    def __init__(self, model: ToxicityModel, arcs: list):
        self._model = model
        self._arcs = arcs
        punctuation = regex.escape(
            "".join(word for word in model.lexicon if not word[0].isalnum())
        )
        self._split = regex.compile(
            f"{abuse_words.WORD_PATTERN}|[{punctuation}]"
        ).findall
        self._cache = WordCache(self._classify, pa.list_(pa.int8()))

    def match_texts(self, texts: pa.Array) -> pa.Array:
        """Return the score, pattern counts and feature vector for each text."""
        marked_texts = pc.replace_substring(
            texts, "\n", f" {abuse_words.NEWLINE_MARKER} "
        )
        words = index_words(pc.utf8_split_whitespace(marked_texts))
        word_classes = self._cache.lookup(words.spellings).take(words.codes)
        symbols = word_classes.flatten().to_numpy()
        offsets = batches.sizes_to_offsets(
            words.total(word_classes.value_lengths().to_numpy())
        )

        # Every pattern starts with one of these two classes, so skip texts that contain neither.
        triggers = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        counts = np.zeros((len(texts), len(PATTERNS)), np.int64)
        named_counts = [[] for _ in range(len(texts))]
        for i in batches.distinct(np.searchsorted(offsets, triggers, "right") - 1):
            counts[i] = self._walk(symbols[offsets[i] : offsets[i + 1]].tobytes())
            named_counts[i] = [
                (p.name, n) for p, n in zip(PATTERNS, counts[i].tolist()) if n
            ]

        lengths = words.per_text / WORDS_PER_LENGTH_UNIT
        features = np.column_stack([np.ones(len(texts)), lengths, counts])
        return batches.make_struct_array(
            score=_sigmoid((features * self._model.weights).sum(axis=1)),
            patterns=pa.array(named_counts, pa.map_(pa.string(), pa.int64())),
            features=list(features),
        )

    def _walk(self, symbols: bytes) -> list[int]:
        arcs = self._arcs
        state = 0
        counts = [0] * len(PATTERNS)
        for symbol in symbols + bytes([Symbol.LINE_END]):
            state, outputs = arcs[state][symbol]
            for pattern in outputs:
                counts[pattern] += 1
        return counts

    def _classify(self, tokens: pa.Array) -> pa.Array:
        """Classify the words and punctuation within each whitespace-delimited token."""
        normalized = batches.python_values(
            pc.replace_substring(pc.utf8_lower(tokens), "’", "'")
        )
        parts = pa.array(map(self._split, normalized), pa.list_(pa.string()))
        words = parts.flatten()
        stems = [
            pc.utf8_replace_slice(words, size, 1 << 30, abuse_words.WILDCARD)
            for size in abuse_words.STEM_LENGTHS
        ]
        entries = pa.array(self._model.lexicon.keys())
        entry_indices = pc.coalesce(
            *[pc.index_in(form, entries) for form in (words, *stems)]
        )
        classes = pa.array(self._model.lexicon.values(), pa.int8()).take(entry_indices)
        return pa.ListArray.from_arrays(
            parts.offsets, classes.fill_null(int(Symbol.WORD))
        )
