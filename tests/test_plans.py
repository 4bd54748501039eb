"""Test the physical plan properties that performance on large inputs depends on."""

import re
from datetime import date

import pytest

from meterhouse import Dataset, Warehouse, jobs, reports
from meterhouse.sources.tables import MonthlyTable


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan_text: str) -> list[str]:
    """Return the operator names in a formatted plan, ordered bottom-up from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_keyed_trips_deduplicates_before_single_shuffle(spark, small_dir, plan):
    operators = get_plan_operators(plan(jobs.keyed_trips(spark, small_dir)))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    assert operators.index("BroadcastHashJoin") > operators.index("Exchange")


def test_monthly_staging_pushes_down_filters_without_shuffle(spark, small_dir, plan):
    plan_text = plan(jobs.stage_yellow_month(spark, small_dir))
    assert "EqualTo(source_file,yellow_tripdata_2025-07.parquet)" in plan_text
    assert "IsNotNull(vendorid)" in plan_text
    assert "Exchange" not in get_plan_operators(plan_text)


def test_trip_count_prunes_non_key_columns(spark, small_dir, plan):
    plan_text = plan(reports.green_share_by_zone(spark, small_dir))
    assert (
        "pulocationid" in plan_text
        and "dropoff_datetime" not in plan_text
        and "fare_amount" not in plan_text
    )


def test_monthly_model_prunes_landed_partitions(spark, small_dir, plan):
    data = Dataset(spark, small_dir)
    warehouse = Warehouse.temporary(spark, data.lookups)
    warehouse.land_all(data.first_issues)
    warehouse.register_landed()
    filters = re.findall(
        r"PartitionFilters: .*", plan(warehouse.staged([date(2025, 7, 1)]))
    )
    assert len(filters) == 2 and all(
        "= 2025)" in text and "= 7)" in text for text in filters
    )


@pytest.mark.parametrize(
    "job, pushed_filter",
    [
        (
            jobs.monthly_summary_incremental,
            r"StringEndsWith\(source_file,-07.parquet\)",
        ),
        (
            jobs.borough_summary_incremental,
            r"GreaterThanOrEqual\(source_file,\w+_2025-05.parquet",
        ),
    ],
)
def test_incremental_refresh_pushes_down_file_filter(
    spark, small_dir, plan, monkeypatch, job, pushed_filter
):
    batches = []
    monkeypatch.setattr(
        MonthlyTable, "upsert", lambda table, batch: batches.append(batch)
    )
    job(spark, small_dir)
    scans = re.findall(
        r"(?:trips|reissues).parquet\]\nPushedFilters: (.*)", plan(batches[0])
    )
    assert len(scans) == 4 and all(
        re.search(pushed_filter, filters) for filters in scans
    )
