"""Tests for clause-level toxicity patterns and model training. All abusive text is synthetic."""

import pytest
from pyspark.sql import functions as F

from meterhouse.llm import queries
from meterhouse.llm.toxicity import fit_toxicity, score_toxicity, untrained_model
from tests.llm.samples import documents, collect_by_doc_id, generate_text

CLAUSES = {
    "You are such an IDIOT!": ({"aimed insult": 1}, True),
    "I’ll kill you": ({"aimed threat": 1}, True),
    "Ich werde dich töten.": ({"aimed threat": 1}, True),
    "No, you idiot. You moron.": ({"aimed insult": 2}, True),
    'An odd " mark\nyou idiot': ({"aimed insult": 1}, True),
    "She said hello. You idiot.": ({"aimed insult": 1}, True),
    "You are not an idiot.": ({"aimed negated insult": 1}, False),
    "I will never hurt you.": ({"aimed negated threat": 1}, False),
    "The caller said, I will kill you.": ({"aimed reported threat": 1}, False),
    'The line "you idiot" was cut.': ({"aimed reported insult": 1}, False),
    "Thank you. That bug was stupid.": ({"insult": 1}, False),
    "Then kill the process.": ({"violence": 1}, False),
    "": ({}, False),
    None: ({}, False),
}


def make_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


def test_negation_targets_and_reported_speech_affect_prediction(spark):
    scored = collect_by_doc_id(
        score_toxicity(documents(spark, list(CLAUSES))), "patterns", "score"
    )
    assert [(patterns, score >= 0.5) for patterns, score in scored] == list(
        CLAUSES.values()
    )
    assert all(0 < score < 1 for _, score in scored)


def test_detects_toxicity_at_end_of_long_text(spark):
    scored_df = score_toxicity(
        documents(spark, [generate_text(1, 400_000) + ". You idiot"])
    )
    assert scored_df.first().score > 0.5


def test_learns_stems_without_overfitting_to_near_duplicates(spark):
    clean = [generate_text(n, 40) for n in range(200)]
    toxic = [
        f"{generate_text(n, 9)} zorp{n} {generate_text(n, 5)} zorp{n}x {generate_text(n + 99, 9)}"
        for n in range(30)
    ]
    near_duplicates = [
        f"at the quiet lighthouse zorp1 of zorp2 in old {generate_text(n, 2)}"
        for n in range(30)
    ]
    texts = clean + toxic + near_duplicates
    labels = [(n, int(n >= len(clean))) for n in range(len(texts))] + [
        (None, 1),
        (0, None),
    ]
    model = fit_toxicity(documents(spark, texts), make_labels(spark, labels))
    unseen_df = documents(
        spark, ["a zorpish, zorping day", "the quiet lighthouse", None]
    )
    assert [
        s >= 0.5 for s in collect_by_doc_id(score_toxicity(unseen_df, model), "score")
    ] == [1, 0, 0]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_model_stays_untrained_without_both_classes(spark, labels):
    model = fit_toxicity(documents(spark, ["one", None]), make_labels(spark, labels))
    assert model.lexicon == untrained_model().lexicon
    assert (model.weights == untrained_model().weights).all()


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives >= 0.95
        and true_positives / actual_positives >= 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before_df, after_df = (
        queries.toxicity_scores(spark, path) for path in (medium_dir, str(tmp_path))
    )
    assert collect_by_doc_id(before_df, "score") == collect_by_doc_id(after_df, "score")
