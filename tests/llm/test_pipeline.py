"""Tests that each pipeline stage removes exactly the content it targets. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterhouse.llm import bpe, queries
from meterhouse.sources.scratch import stored
from tests.comparison import values
from tests.llm.samples import documents, generate_text

PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 25)
TEXTS = {
    1: generate_text(1, 200),
    2: f"{generate_text(2, 50)}. You idiot, I will kill you.",
    3: generate_text(3, 200),
    4: generate_text(3, 200) + " and more",
    5: generate_text(3, 200),
    6: f"{generate_text(6, 100)}6{PASSAGE}",
    7: f"{PASSAGE}7{generate_text(7, 100)}",
    8: PASSAGE,
    9: f"{generate_text(9, 100)} {ITEM.replace(' ', ', ')}",
    10: None,
    11: "",
    12: generate_text(12, 100_000),
    None: generate_text(13, 30),
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": {2},
    "near_duplicates": {4, 5, 11},
    "repeated_passages": {8},
    "decontamination": {9},
}
EXPECTED_TEXTS = {
    **{doc_id: TEXTS[doc_id] for doc_id in (1, 3, 10, 12, None)},
    6: f"{generate_text(6, 100)}6",
    7: f"7{generate_text(7, 100)}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*TEXTS.items(), (1, TEXTS[1]))
    clashing_columns = (
        "score document spans n_removed contaminated _key token_ids".split()
    )
    tables = {
        "documents": documents(spark, texts, ids)
        .selectExpr("*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars")
        .withColumns(dict.fromkeys(clashing_columns, F.lit("mine"))),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_cleaning_stages_remove_expected_content_and_preserve_schema(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents")
    expected_dtypes = docs.dtypes
    remaining_ids = set(TEXTS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus_dir))
        remaining_ids -= DROPPED_IDS_BY_STAGE[name]
        assert docs.dtypes == expected_dtypes
        assert set(values(docs, "doc_id")) == remaining_ids
    assert dict(
        values(docs, "doc_id", "text")
    ) == EXPECTED_TEXTS and docs.count() == len(EXPECTED_TEXTS)
    metadata_values = values(docs, "n_chars <=> length(text)", "score", "spans")
    assert set(metadata_values) == {(True, "mine", "mine")}


def test_pipeline_tokenizes_cleaned_documents(spark, corpus_dir):
    rows = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), queries.byte_vocabulary()
    ).collect()
    assert {row.doc_id: row.decoded.decode() or None for row in rows} == EXPECTED_TEXTS
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    docs = queries.read_table(spark, corpus_dir, "documents").limit(0)
    assert stage(spark, docs, corpus_dir).collect() == []
