"""Replay the stored raw tables through the streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from posixpath import join
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import DEFAULT_MONTH, Dataset
from meterhouse.functions.numbers import money_sum
from meterhouse.months import month_range
from meterhouse.plans.landing import LANDED_MONTH
from meterhouse.plans.loads import find_files, months_with_files
from meterhouse.schemas import landed_name
from meterhouse.session import map_concurrently
from meterhouse.sources import storage
from meterhouse.sources.raw import file_month_sql, union_by_name
from meterhouse.sources.scratch import checkpoint, scratch_folder
from meterhouse.streaming.job import StreamJob
from meterhouse.streaming.landing import (
    TARGET_FILE_BYTES,
    LandingStream,
    StreamedFolder,
)
from meterhouse.streaming.trips import (
    FactStream,
    HourlyDemandStream,
    MonthlySummaryStream,
)
from meterhouse.streaming.windows import AirportRevenueStream, BusySpellStream

Job = TypeVar("Job", bound=StreamJob)

DELIVERIES = 3

# Small row groups let many tasks read each delivery in parallel.
ROW_GROUP_ROWS = 100_000


def replay(
    dataset: Dataset, job_type: type[Job], num_deliveries: int = DELIVERIES
) -> Job:
    """Replay all first-issue rows, unchanged, through a new job in scratch space and return it.

    Files are delivered oldest first, with half of each file's rows delayed until the next file.
    This simulates out-of-order data and versions of a trip arriving separately. The job runs after
    each delivery, stops, and resumes from its checkpoint for the next one.
    """
    spark = dataset.spark
    folder = scratch_folder(dataset.spark)
    job = job_type(spark, join(folder, "inbox"), join(folder, "job"), dataset.lookups)
    pending_path = join(folder, "pending")
    months = months_with_files(
        find_files(spark, dataset.first_issues, None, job.taxi_types)
    )
    all_months = month_range(months[0], months[-1]) if months else [DEFAULT_MONTH]

    def stage_deliveries(taxi_type: str) -> None:
        raw_df = dataset.first_issues.table(taxi_type)
        columns = [name for name in raw_df.columns if landed_name(name) in job.columns]
        month_index = (
            f"int(months_between({file_month_sql(taxi_type)}, DATE '{all_months[0]}'))"
        )
        arrival_index = f"{month_index} + pmod(hash(_metadata.row_index), 2)"
        delivery = f"({arrival_index}) * {num_deliveries} DIV {len(all_months) + 1} AS delivery"
        writer = raw_df.selectExpr("source_file", *columns, delivery).write.partitionBy(
            "delivery"
        )
        writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
        writer.parquet(join(pending_path, taxi_type))
        storage.make_folder(spark, join(job.inbox, taxi_type))

    map_concurrently(spark, stage_deliveries, job.taxi_types)
    for delivery_id in range(num_deliveries):
        for taxi_type in job.taxi_types:
            partition = join(taxi_type, f"delivery={delivery_id}")
            if storage.exists(spark, join(pending_path, partition)):
                storage.move(
                    spark, join(pending_path, partition), join(job.inbox, partition)
                )
        job.catch_up()
    return job


def stream_land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rows exactly once as they arrive and return control totals per taxi type and month."""
    landed_df = replay(Dataset(spark, data_dir), LandingStream).result()
    return landed_df.groupBy("taxi_type", "year", "month").agg(
        F.count("*").alias("landed_rows"),
        money_sum("total_amount").alias("total_amount"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def compact_streamed_months(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Run the landing stream, compact its output and return monthly compaction statistics.

    Rows are counted before, during and after compaction; files are counted before and after.
    """

    def compact_with_stats(folder: StreamedFolder) -> DataFrame:
        key = ["taxi_type", "year", "month"]
        snapshots = []

        def record_counts(name: str, *extra_aggs: Column) -> None:
            by_month = folder.read().groupBy(key)
            snapshots.append(
                checkpoint(by_month.agg(F.count("*").alias(name), *extra_aggs))
            )

        def build_metric_column(
            files: Mapping[date, list[str]], func: Callable
        ) -> Column:
            entries = [
                F.lit(x)
                for month, paths in files.items()
                for x in (str(month), func(paths))
            ]
            lookup = F.create_map(*entries).cast("map<string, bigint>")
            return lookup[F.expr(LANDED_MONTH).cast("string")]

        files_before = folder.live_files()
        record_counts("rows_before")
        folder.compact(
            months, target_bytes, before_record=lambda: record_counts("rows_during")
        )
        last_pickup = F.max("pickup_datetime").alias("last_pickup")
        record_counts(
            "rows_after", money_sum("total_amount").alias("total_amount"), last_pickup
        )
        file_stats = {
            "files_before": build_metric_column(files_before, len),
            "bytes_before": build_metric_column(files_before, folder.size_of),
            "files_after": build_metric_column(folder.live_files(), len),
        }
        return (
            snapshots[0]
            .join(snapshots[1], key)
            .join(snapshots[2], key)
            .withColumns(file_stats)
        )

    landed_folders = replay(Dataset(spark, data_dir), LandingStream).landed
    return union_by_name(
        map_concurrently(spark, compact_with_stats, landed_folders.values())
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed trips, handling duplicates and updates, and return the fact table."""
    return replay(Dataset(spark, data_dir), FactStream).result()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running monthly trips and revenue per taxi type, using each trip's best version."""
    return replay(Dataset(spark, data_dir), MonthlySummaryStream).result()


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running hourly pickup counts per zone over deduplicated trips."""
    return replay(Dataset(spark, data_dir), HourlyDemandStream).result()


def stream_sliding_airport_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport revenue per pickup zone over a one-hour window sliding every 15 minutes."""
    return replay(Dataset(spark, data_dir), AirportRevenueStream).result()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, merging sessions when late rows close the gap between them."""
    return replay(Dataset(spark, data_dir), BusySpellStream).result()
