"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from meterhouse import streaming
from meterhouse.catalogue import QUERIES
from meterhouse.definitions import sql_definition
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]
BATCH_QUERIES = [name for name in QUERIES if name not in streaming.__all__]


class QueryResult(NamedTuple):
    plan: str
    rows: pa.Table


def _run_queries_concurrently(spark, data_dir, names):
    """Yield a future per query, run concurrently because a small query leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(
            result_df._jdf.queryExecution().executedPlan().toString(),
            result_df.toArrow(),
        )

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(spark, data_dir, awkward_dir):
    names = (
        dict.fromkeys([*QUERIES_WITH_SQL, *BATCH_QUERIES])
        if data_dir == awkward_dir
        else QUERIES_WITH_SQL
    )
    yield from _run_queries_concurrently(spark, data_dir, names)


@pytest.fixture(scope="module")
def results_without_trips(spark, empty_dir):
    yield from _run_queries_concurrently(spark, empty_dir, QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data_dir", ["awkward", "medium"], indirect=True)
def test_query_matches_sql_definition(results, data_dir, name):
    expected = run_sql(data_dir, sql_definition(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result().rows, expected)


@pytest.mark.parametrize("name", BATCH_QUERIES)
@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_query_avoids_python_workers_and_cartesian_or_nested_loop_joins(
    results, data_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", results[name].result().plan
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name != "monthly_run"])
def test_query_handles_empty_input(results_without_trips, empty_dir, name):
    result = results_without_trips[name].result().rows
    if name in QUERIES_WITH_SQL:
        assert_same_rows(result, run_sql(empty_dir, sql_definition(QUERIES[name])))


def test_monthly_run_fails_without_input_files(results_without_trips):
    with pytest.raises(FileNotFoundError):
        results_without_trips["monthly_run"].result()
