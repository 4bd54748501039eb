"""Test that crashes, corrections and unusual inputs never silently lose or alter stored trips."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse import (
    Dataset,
    RawFolder,
    Warehouse,
    backfill,
    full_refresh,
    jobs,
    reports,
    restate,
)
from meterhouse.jobs import models, runs
from meterhouse.plans import warehouse as warehouse_module
from meterhouse.plans.arrivals import load_new_files, read_load_log
from meterhouse.plans.catalog import publish_models
from meterhouse.plans.late_trips import add_late_trips
from meterhouse.sources.tables import MonthlyTable
from tests.builders import raw_table, ride, write_monthly_file
from tests.comparison import assert_same_rows, values

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
FIRST_QUARTER_RIDES = [ride("2025-01-05"), ride("2025-02-05"), ride("2025-03-05")]
LATE_ARRIVING_RIDE = ride("2025-01-20", file="2025-02")


def loaded_warehouse(data):
    warehouse = Warehouse.temporary(data.spark, data.lookups)
    warehouse.seed(data.lookups)
    backfill(warehouse, data.first_issues)
    return warehouse


def read_pickup_days(warehouse):
    return values(
        warehouse.reopened().fact.read(), "date_format(pickup_datetime, 'MM-dd')"
    )


def test_upsert_crash_during_swap_loses_no_data(dataset, crash_in_swap):
    data = dataset(yellow=FIRST_QUARTER_RIDES, yellow_reissues=[ride("2025-01-06")])
    warehouse = loaded_warehouse(data)
    with crash_in_swap(warehouse.fact.path):
        backfill(warehouse, data.reissues)
    expected = ["01-05", "01-06", "02-05", "03-05"]
    assert read_pickup_days(warehouse) == expected
    warehouse.reopened().publish()
    assert data.spark.table(warehouse.table_name("trip_fact")).count() == len(expected)

    backfill(warehouse.reopened(), data.first_issues, [MAR])
    assert read_pickup_days(warehouse) == expected
    assert data.spark.read.parquet(warehouse.fact.path).count() == len(expected)
    assert not list(Path(warehouse.root).glob("_staged/*/*"))


def test_full_refresh_is_atomic(dataset, crash_in_swap, monkeypatch):
    data = dataset(
        yellow=FIRST_QUARTER_RIDES,
        yellow_reissues=[ride("2025-01-06"), ride("2025-02-06")],
    )
    warehouse = loaded_warehouse(data)
    warehouse.land_all(data.reissues)
    monkeypatch.setattr(warehouse_module, "STEP_BYTES", 1)
    failing_warehouse = warehouse.reopened()
    failing_warehouse.model = lambda months: warehouse.model({JAN: months}[months[0]])
    with pytest.raises(KeyError):
        full_refresh(failing_warehouse, [JAN, FEB])
    assert read_pickup_days(warehouse) == ["01-05", "02-05", "03-05"]

    with crash_in_swap(warehouse.fact.path):
        full_refresh(warehouse.reopened(), [JAN, FEB])
    assert read_pickup_days(warehouse) == ["01-06", "02-06"]
    full_refresh(warehouse.reopened(), [JAN, FEB])
    assert read_pickup_days(warehouse) == ["01-06", "02-06"]
    assert not list(Path(warehouse.root).glob("_staged/*/*"))


def test_restating_emptied_month_leaves_other_partitions_unchanged(dataset):
    data = dataset(
        yellow=[*FIRST_QUARTER_RIDES, LATE_ARRIVING_RIDE],
        yellow_reissues=[ride("2025-03-05", vendorid=None)],
    )
    warehouse = loaded_warehouse(data)
    add_late_trips(warehouse, data.first_issues)
    files = warehouse.fact.read_months([JAN, FEB]).inputFiles()
    warehouse.land_all(data.reissues)
    restate(warehouse, [MAR])
    assert read_pickup_days(warehouse) == ["01-05", "01-20", "02-05"]
    assert sorted(warehouse.fact.read().inputFiles()) == sorted(files)
    assert (
        warehouse.monthly_summary.months()
        == warehouse.borough_summary.months()
        == [JAN, FEB]
    )


def test_late_trips_are_appended_once_and_included_in_reports(spark, dataset):
    data = dataset(
        yellow=[
            *FIRST_QUARTER_RIDES,
            LATE_ARRIVING_RIDE,
            ride("2025-02-05", file="2025-03"),
        ]
    )
    warehouse = loaded_warehouse(data)
    file_sets = [set(warehouse.fact.read().inputFiles())]
    for _ in range(2):
        add_late_trips(warehouse, data.first_issues)
        file_sets.append(set(warehouse.fact.read().inputFiles()))
    assert (
        file_sets[0] < file_sets[1] == file_sets[2]
        and len(file_sets[1] - file_sets[0]) == 1
    )
    for report in (reports.payment_mix, reports.congestion_fee_before_after):
        assert sum(values(report(spark, warehouse.root), "trips")) == 4


def test_large_fact_table_is_built_per_month_with_one_shuffle_each(
    spark, small_dir, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    monkeypatch.setattr(warehouse_module, "STEP_BYTES", 1)
    monkeypatch.setattr(MonthlyTable, "_write", lambda table, df, folder: df.explain())
    models.warehouse_with_fact(Dataset(session, small_dir))
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) == 14
    assert all(
        plan.count(" Exchange ") == 1 and "EqualTo(source_file" in plan
        for plan in plans
    )


def test_upsert_preserves_64_bit_payment_type(spark, dataset):
    data = dataset(yellow_reissues=[ride()])
    reissued = raw_table("yellow", [ride()], reissued=True)
    column_index = reissued.schema.get_field_index("payment_type")
    reissued = reissued.set_column(column_index, "payment_type", pa.array([2**53 + 1]))
    pq.write_table(reissued, f"{data.folder}/yellow_reissues.parquet")
    assert values(
        jobs.trip_fact_upsert_reissues(spark, data.folder), "payment_type"
    ) == [2**53 + 1]
    with pytest.raises(Exception, match="does not fit in a double"):
        jobs.reland_reissued_files(spark, data.folder)


def test_landing_preserves_new_column_and_rejects_lossy_casts(spark, dataset, tmp_path):
    def write_raw_file(day, value):
        table = raw_table("yellow", [ride(day)]).append_column(
            "meter", pa.array([value])
        )
        write_monthly_file(tmp_path, table)

    warehouse = Warehouse.temporary(spark, dataset().lookups)
    source = RawFolder(spark, str(tmp_path))
    write_raw_file("2025-01-05", 2**60 + 1)
    warehouse.land(source, "yellow")
    write_raw_file("2025-02-05", 7.0)
    warehouse.land(source, "yellow", [FEB])
    write_raw_file("2025-03-05", 7.5)
    for months in ([MAR], [JAN, FEB]):
        with pytest.raises(Exception, match="does not fit in a"):
            warehouse.land(source, "yellow", months)
    assert values(warehouse.read_landed(), "meter") == [7, 2**60 + 1]


@pytest.mark.parametrize(
    "taxi_types, error", [(["blue"], ValueError), (["green"], OSError)]
)
def test_invalid_monthly_run_fails_before_loading_history(
    dataset, monkeypatch, taxi_types, error
):
    data = dataset(yellow=FIRST_QUARTER_RIDES)
    monkeypatch.delattr(runs, "load")
    with pytest.raises(error):
        jobs.monthly_run(data.spark, data.folder, 2025, 3, taxi_types)


def test_load_new_files_retries_failed_load_and_rejects_invalid_filenames(
    dataset, tmp_path
):
    data = dataset()
    warehouse = Warehouse.temporary(data.spark, data.lookups)
    input_dir = str(tmp_path)
    write_monthly_file(tmp_path, raw_table("green", [ride()]))
    failing_warehouse = warehouse.reopened()
    failing_warehouse.publish = None
    with pytest.raises(TypeError):
        load_new_files(failing_warehouse, input_dir)
    assert load_new_files(warehouse, input_dir) == ["green_tripdata_2025-01.parquet"]
    assert load_new_files(warehouse, input_dir) == []
    assert values(read_load_log(warehouse), "run_no", "fact_rows") == [(2, 1)]
    (tmp_path / "green_tripdata.parquet").touch()
    with pytest.raises(ValueError, match="green_tripdata.parquet"):
        load_new_files(warehouse, input_dir)


def test_published_views_match_job_output_in_new_session(spark, awkward_dir):
    warehouse = loaded_warehouse(Dataset(spark, awkward_dir))
    for _ in range(2):
        publish_models(warehouse, 2025, 7)
    for job, (view, _) in list(runs.PUBLISHED_MODELS.items())[:5]:
        expected_df = getattr(jobs, job)(spark, awkward_dir)
        if "pickup_month" in expected_df.columns:
            expected_df = expected_df.filter("pickup_month = '2025-07-01'")
        published_df = spark.newSession().table(warehouse.table_name(view))
        assert published_df.columns == expected_df.columns
        assert_same_rows(published_df, expected_df)
