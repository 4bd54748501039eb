"""Tests that queries match their reference SQL and keep the physical plans needed at scale."""

import re

import duckdb
import pytest

from meterhouse.definitions import sql_definition
from meterhouse.llm import queries
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.benchmark_overlap, queries.url_verdicts],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql_definition(query)).to_arrow_table()
    assert_same_rows(query(spark, small_dir), expected)


@pytest.mark.parametrize(
    "query, python_steps",
    [
        (queries.bpe_round_trip, 2),
        (queries.page_main_texts, 1),
        (queries.unigram_token_counts, 1),
        (queries.toxicity_scores, 1),
        (queries.quality_verdicts, 1),
    ],
)
def test_scoring_plan_has_no_shuffle_or_redundant_udfs(
    spark, small_dir, capsys, query, python_steps
):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == python_steps
