"""Test that streams match batch results regardless of arrival order, restarts and replays."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse import Dataset, streaming
from meterhouse.definitions import sql_definition
from meterhouse.streaming.landing import LandingStream
from meterhouse.streaming.trips import (
    FactStream,
    HourlyDemandStream,
    MonthlySummaryStream,
)
from meterhouse.streaming.windows import BusySpellStream
from tests.builders import raw_table, ride, write_monthly_file
from tests.comparison import assert_same_rows, run_sql, values


class StreamingJobHarness:
    """Write input files and start a new job instance from the saved state on each run."""

    def __init__(self, data: Dataset, job_type, folder: Path, **options):
        self.folder = folder
        self.job = lambda: job_type(
            data.spark,
            str(folder / "inbox"),
            str(folder / "job"),
            data.lookups,
            **options,
        )

    def deliver(self, taxi_type, table):
        input_dir = self.folder / "inbox" / taxi_type
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, self.folder / "upload")
        (self.folder / "upload").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    def catch_up(self, *yellow_rows):
        if yellow_rows:
            self.deliver("yellow", raw_table("yellow", yellow_rows))
        job = self.job()
        job.catch_up()
        return job.result()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after a micro-batch's writes."""
        for first_commit in (self.folder / "job" / "progress").glob("*/commits/0"):
            last_commit = max(first_commit.parent.glob("[0-9]*"))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_landing_writes_each_input_row_exactly_once(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), LandingStream, tmp_path)
    harness.catch_up(ride(), ride(file="2025-02"))
    harness.catch_up(ride(), ride("2019-01-01"))
    harness.forget_last_commit()
    assert values(harness.catch_up(), "year") == [2019, 2025, 2025]


def test_backlog_is_processed_in_bounded_batches(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), LandingStream, tmp_path, max_batch_bytes=1)
    harness.deliver("yellow", raw_table("yellow", [ride()]))
    assert harness.catch_up(ride()).count() == 2
    assert (tmp_path / "job" / "progress" / "yellow" / "commits" / "1").exists()


def test_running_job_processes_new_files(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), MonthlySummaryStream, tmp_path)
    job = harness.job()
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        for vendor in (1, 2):
            harness.deliver("green", raw_table("green", [ride(vendorid=vendor)]))
            query.processAllAvailable()
            assert values(job.result(), "total_trips") == [vendor]
    finally:
        query.stop()


def test_deduplication_keeps_stored_trip_with_null_payment_type(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), FactStream, tmp_path)
    harness.catch_up(ride(payment_type=None))
    assert values(harness.catch_up(ride(payment_type=1.0)), "payment_type") == [5]


def test_voided_version_retracts_replaced_trip(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), MonthlySummaryStream, tmp_path)
    assert values(harness.catch_up(ride(seconds=600)), "total_trips") == [1]
    assert harness.catch_up(ride(seconds=300, payment_type=6.0)).isEmpty()


def test_late_pickup_merges_sessions_across_month_boundary(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), BusySpellStream, tmp_path)
    assert (
        harness.catch_up(ride("2025-01-31 23:50"), ride("2025-02-01 00:10")).count()
        == 2
    )
    assert harness.catch_up(ride("2025-02-01 00:00")).collect() == [
        (1, datetime(2025, 1, 31, 23, 50), datetime(2025, 2, 1, 0, 10), 3)
    ]


@pytest.mark.parametrize(
    "job_type", [FactStream, MonthlySummaryStream, HourlyDemandStream]
)
def test_day_partition_is_rewritten_for_late_trip_but_not_duplicate(
    dataset, tmp_path, job_type
):
    harness = StreamingJobHarness(dataset(), job_type, tmp_path)
    harness.catch_up(ride("2025-01-10"), ride("2025-01-11"), ride("2025-01-12"))
    files_before = set(harness.job().trips.read().inputFiles())
    harness.catch_up(ride("2025-01-10 23:59:59"), ride("2025-01-11"))
    changed_files = files_before ^ set(harness.job().trips.read().inputFiles())
    assert {Path(file).parent.name for file in changed_files} == {
        "pickup_day=2025-01-10"
    }


def test_batch_is_retried_without_data_loss_after_crash_during_swap(
    dataset, tmp_path, crash_in_swap
):
    harness = StreamingJobHarness(dataset(), FactStream, tmp_path)
    harness.catch_up(ride(vendorid=1), ride("2025-02-01", vendorid=2))
    with crash_in_swap(harness.job().trips.path):
        harness.catch_up(ride(vendorid=3))
    assert values(harness.catch_up(), "vendor_id") == [1, 2, 3]
    assert values(harness.catch_up(ride("2025-03-01", vendorid=4)), "vendor_id") == [
        1,
        2,
        3,
        4,
    ]


def test_landing_accepts_monthly_file_and_rejects_file_without_month(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), LandingStream, tmp_path)
    (tmp_path / "inbox").mkdir()
    write_monthly_file(tmp_path / "inbox" / "yellow", raw_table("yellow", [ride()]))
    assert values(harness.catch_up(), "taxi_type", "year", "month") == [
        ("yellow", 2025, 1)
    ]
    harness.deliver("yellow", raw_table("yellow", [ride()]).drop_columns("source_file"))
    with pytest.raises(Exception, match="not named as a yellow monthly file"):
        harness.catch_up()


def test_compaction_is_crash_safe_idempotent_and_allows_file_cleanup(dataset, tmp_path):
    harness = StreamingJobHarness(dataset(), LandingStream, tmp_path)
    january = date(2025, 1, 1)
    harness.catch_up(ride(), ride("2025-02-01"))
    expected = harness.catch_up(ride(), ride("2025-02-01", vendorid=None)).toArrow()
    sink = harness.job().landed["yellow"]
    with pytest.raises(ZeroDivisionError):
        sink.compact(before_record=lambda: 1 / 0)
    assert_same_rows(harness.job().result(), expected)

    for _ in range(2):
        sink.compact([january])
        assert list(map(len, sink.live_files().values())) == [1, 2]
        assert len(sink.replaced_files()) == 2
    for file in sink.replaced_files():
        Path(file).unlink()
    assert_same_rows(harness.job().result(), expected)
    assert harness.catch_up(ride()).count() == 5


def test_compaction_preserves_row_counts_and_leaves_one_file_per_month(
    spark, awkward_dir
):
    report_df = streaming.compact_streamed_months(spark, awkward_dir)
    expected = run_sql(awkward_dir, sql_definition(streaming.stream_land_files))
    for count_column in ("rows_before", "rows_during", "rows_after"):
        totals_df = report_df.withColumnRenamed(count_column, "landed_rows").select(
            expected.column_names
        )
        assert_same_rows(totals_df, expected)
    assert (
        set(values(report_df, "files_after")) == {1}
        and max(values(report_df, "files_before")) > 1
    )
