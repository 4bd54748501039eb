"""Tests that operators return each input row once despite nulls, duplicates and extra columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterhouse.llm import bpe, chat, queries
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.html_text import extract_main_text
from meterhouse.llm.jaccard import jaccard_join
from meterhouse.llm.repeats import find_repeats
from meterhouse.llm.text_quality import evaluate_quality, build_language_profiles
from meterhouse.llm.token_counts import UnigramVocabulary, count_tokens
from meterhouse.llm.toxicity import fit_toxicity, score_toxicity
from meterhouse.llm.url_filter import judge_urls
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

BYTES = bpe.build_vocabulary({bytes([value]): value for value in range(256)})
INTERNAL_COLUMN_NAMES = (
    "key _key _KEY_ _result id node words data digest window token count a.b".split()
)


def train_and_score(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS toxic", "text")
    return score_toxicity(docs, fit_toxicity(docs, labels_df))


def train_and_parse(docs):
    training_df = docs.withColumn(
        "turn_starts", F.expr("array(struct(0 AS line, 'user' AS role))")
    )
    return chat.format_transcripts(
        docs, chat.fit_transcript_model(training_df, "text"), "text"
    )


def check_against_own_texts(docs):
    benchmark_df = docs.filter("length(text) < 1000").withColumn(
        "item_id", F.col("doc_id")
    )
    return find_contamination(docs, benchmark_df)


def apply_url_rules(docs):
    rules_df = docs.sparkSession.sql(queries.URL_RULES_SQL).withColumn(
        "digest", F.lit(1)
    )
    return judge_urls(docs, rules_df, url_col="text")


# Each operator is keyed by one of its output columns that is never null.
OPERATORS = {
    "decoded": lambda docs: bpe.decode(bpe.encode(docs, BYTES), BYTES),
    "text": lambda docs: extract_main_text(docs, "text"),
    "n_tokens": lambda docs: count_tokens(docs, UnigramVocabulary({"a": -1.0})),
    "kept_bytes": find_repeats,
    "n_links": jaccard_join,
    "score": train_and_score,
    "chat": train_and_parse,
    "n_hit": check_against_own_texts,
    "verdict": apply_url_rules,
    "kept": lambda docs: evaluate_quality(docs, build_language_profiles(docs)),
}


def with_clashing_columns(docs, result_column):
    names = {*INTERNAL_COLUMN_NAMES, result_column} - {"text"}
    extra_columns = dict.fromkeys(names, F.lit("mine")) | {
        "lang": F.expr("if(doc_id < 9, NULL, 'xx')")
    }
    return docs.withColumns(extra_columns)


@pytest.mark.parametrize("column", OPERATORS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, column):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 300_000)),
        (None, "no id"),
        (None, None),
    ]
    rows += [
        (30, generate_text(2, 80)),
        (30, generate_text(2, 80)),
        (30, "the same id"),
    ]
    ids, texts = zip(*rows)
    invalid_utf8_df = spark.sql("SELECT 40L AS doc_id, string(X'61FF62') AS text")
    docs = with_clashing_columns(
        documents(spark, texts, ids).union(invalid_utf8_df), column
    )
    result = OPERATORS[column](docs).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter([*ids, 40])
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        set(result[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )
    assert not {None, "mine"} & set(result[column].to_pylist())


@pytest.mark.parametrize("column", OPERATORS)
def test_handles_empty_input(spark, column):
    result = OPERATORS[column](with_clashing_columns(documents(spark, []), "text"))
    assert column in result.columns and result.collect() == []
