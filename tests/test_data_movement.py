"""Tests that jobs minimise full-row shuffles, write compact output and limit task size."""

from datetime import date

import pytest

from meterhouse import jobs, quality, reports
from meterhouse.definitions import sql_definition
from meterhouse.operators import joins
from meterhouse.sources import scratch, storage
from meterhouse.sources.tables import LargeMonthlyTable
from tests.builders import ride
from tests.comparison import assert_same_rows, run_sql, values

FACT_WRITERS = [
    jobs.recover_failed_fact_replacement,
    jobs.trip_fact_full_refresh,
    jobs.trip_fact_upsert_reissues,
    jobs.stale_summary_rows,
    jobs.replay_run_requests,
    jobs.zone_edition_refresh,
    jobs.restate_reissued_months,
    jobs.incremental_mart_runs,
    quality.quality_gated_load,
    jobs.monthly_run,
    jobs.trip_fact_new_column,
    jobs.selective_backfill,
    jobs.trip_fact_build,
    jobs.restart_interrupted_run,
    jobs.publish_model_catalog,
]


@pytest.mark.parametrize("job", FACT_WRITERS)
def test_unique_trips_are_written_to_fact_without_shuffle(assert_lean_fact_writes, job):
    assert_lean_fact_writes(job)


def test_audit_avoids_full_shuffle_with_many_duplicate_keys(
    spark, dataset, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = dataset(yellow=[ride(), ride(), ride("2025-01-11")]).folder
    audit_df = quality.duplicate_key_audit(session, data_dir)
    audit_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert values(audit_df, "row_count", "kind") == [(2, "identical")]


@pytest.mark.parametrize(
    "job, task_size",
    [
        (jobs.monthly_summary_incremental, "spark.sql.files.maxPartitionBytes"),
        (reports.airport_fee_audit, "spark.sql.files.maxPartitionBytes"),
        (
            reports.peak_concurrent_trips,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        ),
    ],
)
def test_jobs_that_sort_trips_limit_partition_size(spark, dataset, job, task_size):
    session = spark.newSession()
    session.conf.unset(task_size)
    assert job(session, dataset(yellow=[ride()]).folder).count() == 1
    assert session.conf.get(task_size) == "16m"


def test_corrections_to_large_partitions_are_upserted_month_by_month(
    result_of, monkeypatch
):
    original_upsert = LargeMonthlyTable.upsert
    upserted_months = []

    def spy_upsert(table, batch_df, months):
        upserted_months.append([month.month for month in months])
        original_upsert(table, batch_df, months)

    monkeypatch.setattr("meterhouse.plans.warehouse.STEP_BYTES", 1)
    monkeypatch.setattr(LargeMonthlyTable, "upsert", spy_upsert)
    stale_rows = result_of(
        jobs.stale_summary_rows,
        yellow=[ride("2025-01-10"), ride("2025-05-10")],
        yellow_reissues=[ride("2025-01-11"), ride("2025-02-11"), ride("2025-05-11")],
    )
    assert stale_rows == [
        (date(2025, 1, 1), "North", "City", "outdated", "pickup_count"),
        (date(2025, 2, 1), "North", "City", "missing", None),
    ]
    assert upserted_months == [[1], [2], [5]]


def test_quality_gate_writes_trips_only_to_fact_table(result_of, monkeypatch):
    original_stored = scratch.stored
    stored_columns = set()

    def spy_stored(df, folder):
        stored_columns.update(df.columns)
        return original_stored(df, folder)

    monkeypatch.setattr(scratch, "stored", spy_stored)
    yellow = [
        ride(),
        ride(seconds=700, total_amount=-1.0),
        ride("2025-02-10", total_amount=-1.0),
    ]
    assert result_of(quality.quality_gated_load, yellow=yellow) == [
        ("yellow", date(2025, 1, 1), 1, None, True, 1, 1),
        ("yellow", date(2025, 2, 1), 1, "total_not_negative", False, 0, 0),
    ]
    assert "failed_rows" in stored_columns and "pickup_datetime" not in stored_columns


def test_restart_audit_finds_duplicate_ids_without_shuffling_unique_ids(
    spark, dataset, monkeypatch, capsys
):
    original_read = LargeMonthlyTable.read

    def read_with_duplicate_trip(table):
        return original_read(table).unionByName(
            original_read(table).filter("vendor_id = 2")
        )

    monkeypatch.setattr(LargeMonthlyTable, "read", read_with_duplicate_trip)
    audit_df = jobs.restart_interrupted_run(
        spark, dataset(yellow=[ride(), ride(vendorid=2)]).folder
    )
    assert values(audit_df, "fact_rows", "distinct_trip_ids", "total_amount") == [
        (3, 2, 39.0)
    ]
    audit_df.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "count(distinct" not in plan


@pytest.mark.parametrize("padding, sifted", [(0, False), (1024**3, True)])
def test_reports_on_large_tables_sort_only_duplicate_candidates(
    spark, awkward_dir, monkeypatch, capsys, padding, sifted
):
    original_folder_size = storage.folder_size
    monkeypatch.setattr(
        storage, "folder_size", lambda *args: original_folder_size(*args) + padding
    )
    audit_df = reports.airport_fee_audit(spark, awkward_dir)
    assert_same_rows(
        audit_df, run_sql(awkward_dir, sql_definition(reports.airport_fee_audit))
    )
    audit_df.explain()
    assert ("LeftAnti" in capsys.readouterr().out) == sifted
