"""End-to-end tests for warehouse loads, reruns and refreshes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from meterhouse import (
    LoadOptions,
    Warehouse,
    backfill,
    full_refresh,
    restate,
    run_month,
)
from meterhouse.plans.summaries import refresh_calendar_month, refresh_from_newest_month
from tests.builders import ride
from tests.comparison import values

OLD_FEB = date(2024, 2, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)


@pytest.fixture
def data(dataset):
    """Build a dataset whose January yellow reissue updates, deletes and inserts one trip each."""
    return dataset(
        yellow=[
            ride("2024-02-05", total_amount=1.0),
            ride("2025-01-05", total_amount=2.0, cbd_congestion_fee=0.75),
            ride("2025-01-06", total_amount=4.0),
            ride("2025-02-05", total_amount=8.0, cbd_congestion_fee=1.5),
        ],
        green=[ride("2025-01-05", total_amount=16.0)] * 2,
        yellow_reissues=[
            ride("2025-01-05", total_amount=32.0),
            ride("2025-01-07", total_amount=64.0),
        ],
    )


@pytest.fixture
def warehouse(spark, data):
    return Warehouse.temporary(spark, data.lookups)


def read_published_table(warehouse, name):
    return warehouse.spark.table(warehouse.table_name(name))


def expected_revenue(yellow_january=6):
    january = [(JAN, "green", 16), (JAN, "yellow", yellow_january)]
    return [(OLD_FEB, "yellow", 1), *january, (FEB, "yellow", 8)]


def read_revenue(warehouse):
    summary_df = read_published_table(warehouse, "monthly_summary")
    return values(summary_df, "report_month", "taxi_type", "total_monthly_revenue")


@pytest.mark.parametrize(
    "taxi_types, error",
    [
        (["Yellow"], ValueError),
        ([], ValueError),
        (["yellow", "green"], FileNotFoundError),
    ],
)
def test_rejected_run_writes_nothing(warehouse, data, taxi_types, error):
    with pytest.raises(error):
        run_month(warehouse, data.first_issues, 2025, 2, taxi_types)
    assert not list(Path(warehouse.root).iterdir())


def test_monthly_runs_are_order_independent_and_idempotent(warehouse, data):
    run_month(warehouse, data.first_issues, 2025, 2, ["yellow"])
    run_month(warehouse, data.first_issues, 2025, 1)
    run_month(warehouse, data.first_issues, 2025, 1, ["green"])
    assert read_revenue(warehouse) == expected_revenue()[1:]
    borough_df = read_published_table(warehouse, "borough_summary")
    assert values(borough_df, "report_month", "pickup_count") == [(JAN, 3), (FEB, 1)]
    assert read_published_table(warehouse, "trip_fact").count() == 4
    assert read_published_table(warehouse, "ext_green_taxi").count() == 2
    assert read_published_table(warehouse, "airport_summary").count() == 0


def test_source_deletes_are_applied_by_full_refresh_but_not_upsert(warehouse, data):
    backfill(warehouse, data.first_issues)
    assert backfill(warehouse, data.reissues, [JAN, FEB], ["yellow"]) == {
        "yellow": [JAN]
    }
    assert read_revenue(warehouse) == expected_revenue(yellow_january=100)

    full_refresh(warehouse, [JAN])
    assert read_revenue(warehouse) == [(JAN, "green", 16), (JAN, "yellow", 96)]


def test_restate_applies_source_deletes_without_rewriting_other_partitions(
    warehouse, data
):
    backfill(warehouse, data.first_issues)
    other_files = sorted(warehouse.fact.read_months([OLD_FEB, FEB]).inputFiles())
    warehouse.land_all(data.reissues)
    restate(warehouse, [JAN])
    assert read_revenue(warehouse) == expected_revenue(yellow_january=96)
    assert (
        sorted(warehouse.fact.read_months([OLD_FEB, FEB]).inputFiles()) == other_files
    )


def test_interrupted_load_resumes_without_repeating_steps(spark, warehouse, data):
    interrupted_steps, started_steps = set(), []

    def interrupt_once(step):
        if step not in interrupted_steps:
            interrupted_steps.add(step)
            raise InterruptedError(step)
        started_steps.append(step)

    options = LoadOptions(
        load_id="history", months_per_step=2, before_step=interrupt_once
    )
    while "summarise" not in started_steps:
        reopened = Warehouse(spark, warehouse.root, data.lookups, warehouse.namespace)
        try:
            backfill(reopened, data.first_issues, options=options)
        except InterruptedError as exc:
            assert not (str(exc).startswith("land") and reopened.fact.exists())
    assert (
        sorted(started_steps) == sorted(interrupted_steps) and len(started_steps) == 5
    )
    assert read_revenue(warehouse) == expected_revenue()

    backfill(reopened, data.reissues, options=replace(options, before_step=None))
    assert (JAN, "yellow", 100) in read_revenue(warehouse)


def test_large_monthly_partitions_are_processed_one_at_a_time(
    warehouse, data, monkeypatch
):
    months = [OLD_FEB, JAN, FEB]
    warehouse.land_all(data.first_issues)
    assert warehouse.steps(months) == [months]

    monkeypatch.setattr("meterhouse.plans.warehouse.STEP_BYTES", 1)
    assert warehouse.steps(months) == [[OLD_FEB], [JAN], [FEB]]
    backfill(warehouse, data.first_issues)
    assert read_revenue(warehouse) == expected_revenue()
    full_refresh(warehouse, [JAN, FEB])
    assert read_revenue(warehouse) == expected_revenue()[1:]


def test_subsequent_loads_populate_added_column(spark, warehouse, data):
    source = data.first_issues
    new_column_options = LoadOptions(new_columns=["cbd_congestion_fee"])
    run_month(warehouse, source, 2024, 2, ["yellow"])
    run_month(warehouse, source, 2025, 1, ["yellow"], new_column_options)
    reopened = Warehouse(spark, warehouse.root, data.lookups, warehouse.namespace)
    run_month(reopened, source, 2025, 2, ["yellow"])
    assert values(
        read_published_table(warehouse, "trip_fact"), "cbd_congestion_fee"
    ) == [None, 0, 0.75, 1.5]


def test_summary_refreshes_update_only_target_months(warehouse, data):
    backfill(warehouse, data.first_issues, taxi_types=["yellow"])
    duplicated_df = warehouse.fact.read().unionAll(warehouse.fact.read())

    refresh_calendar_month(warehouse.monthly_summary, duplicated_df, 2)
    monthly_df = warehouse.monthly_summary.read()
    assert values(monthly_df, "report_month", "total_trips") == [
        (OLD_FEB, 2),
        (JAN, 2),
        (FEB, 2),
    ]

    refresh_from_newest_month(warehouse.borough_summary, duplicated_df)
    borough_df = warehouse.borough_summary.read()
    assert values(borough_df, "report_month", "pickup_count") == [
        (OLD_FEB, 1),
        (JAN, 2),
        (FEB, 2),
    ]


def test_incremental_refresh_of_empty_borough_summary_is_noop(warehouse, data):
    backfill(warehouse, data.first_issues, [JAN])
    warehouse.borough_summary.overwrite(warehouse.borough_summary.read_months([]))
    refresh_from_newest_month(warehouse.borough_summary, warehouse.fact.read())
    assert warehouse.borough_summary.read().isEmpty()
