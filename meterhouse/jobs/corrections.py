"""Jobs that update stored models: file corrections, schema evolution, zone renames, refreshes."""

from collections.abc import Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import DEFAULT_MONTH, Dataset
from meterhouse.jobs.landing import load_zone_csv
from meterhouse.jobs.models import warehouse_with_fact
from meterhouse.months import add_months
from meterhouse.operators.reconciliation import reconcile
from meterhouse.plans.late_trips import add_late_trips
from meterhouse.plans.loads import backfill, restate
from meterhouse.plans.summaries import (
    BOROUGH_INPUTS,
    MONTHLY_INPUTS,
    refresh_calendar_month,
    refresh_from_newest_month,
    summarise_boroughs,
    summarise_months,
)
from meterhouse.plans.trips import fact_rows
from meterhouse.plans.warehouse import Warehouse, batch_months_by_size
from meterhouse.plans.zone_edition import apply_zone_lookup_update
from meterhouse.schemas import BOROUGH_SUMMARY_KEY, FACT_COLUMNS
from meterhouse.sources.lookups import as_zone_dimension
from meterhouse.sources.raw import (
    FileFilter,
    from_month,
    in_calendar_month,
    up_to_month,
)
from meterhouse.sources.tables import MonthlyTable, collect_distinct_dates

REPORTED_THROUGH = date(2025, 5, 1)
LATE_MONTH = date(2025, 3, 1)


def trip_fact_upsert_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reissued files into the fact table and return it.

    Matching trips are updated and new ones inserted. Trips missing from a reissue are not deleted.
    """
    dataset = Dataset(spark, data_dir)
    fact = warehouse_with_fact(dataset).fact
    _upsert_reissues(fact, dataset)
    return fact.read()


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving trips into the fact table and return the monthly summary."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_fact(dataset)
    add_late_trips(warehouse, dataset.first_issues)
    return summarise_months(warehouse.fact.read())


def trip_fact_new_column(
    spark: SparkSession,
    data_dir: str,
    month: date = DEFAULT_MONTH,
    column: str = "cbd_congestion_fee",
) -> DataFrame:
    """Load a month that adds a new column to the fact table, and return the table.

    Earlier partitions are not rewritten and return null for the new column.
    """
    dataset = Dataset(spark, data_dir)
    fact = warehouse_with_fact(
        Dataset(spark, data_dir, _files_before_month(month))
    ).fact
    staged = dataset.first_issues.staged([month])
    fact.upsert(
        fact_rows(staged, dataset.lookups, [*FACT_COLUMNS, column], sift=True), [month]
    )
    return fact.read()


def trip_fact_full_refresh(
    spark: SparkSession, data_dir: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Land the reissued files in a loaded warehouse, then rebuild and return the fact table.

    The table is rebuilt from the given landed months (all by default), so trips missing from a
    reissue are removed.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_fact(dataset)
    warehouse.land_all(dataset.first_issues)
    warehouse.land_all(dataset.reissues)
    warehouse.register_landed()
    warehouse.rebuild_fact(warehouse.landed_months() if months is None else months)
    return warehouse.fact.read()


def restate_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the reissued files, rebuild only the affected months and return the monthly summary.

    The result matches a full refresh, but no other fact partitions are read or written.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    backfill(warehouse, dataset.first_issues)
    landing_results = warehouse.land_all(dataset.reissues).values()
    restate(warehouse, [month for result in landing_results for month in result.months])
    return warehouse.monthly_summary.read()


def monthly_summary_incremental(
    spark: SparkSession, data_dir: str, target: date = DEFAULT_MONTH
) -> DataFrame:
    """Refresh the monthly summary table for the target's calendar month and return it.

    The summary is first built from the original files for the months before ``target``. That
    calendar month is then recomputed for every year with corrections; other months are unchanged.
    """
    history = Dataset(spark, data_dir, _files_before_month(target))
    table = Warehouse.temporary(spark, history.lookups).monthly_summary
    refresh_calendar_month(table, history.trips(*MONTHLY_INPUTS), target.month)
    refresh_dataset = Dataset(spark, data_dir, in_calendar_month(target.month))
    refresh_calendar_month(
        table, refresh_dataset.corrected_trips(*MONTHLY_INPUTS), target.month
    )
    return table.read()


def borough_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    reported_through: date = REPORTED_THROUGH,
    late_month: date = LATE_MONTH,
) -> DataFrame:
    """Refresh the borough summary table from its latest month onward and return it.

    The summary initially covers the months up to ``reported_through``, except ``late_month``. The
    result shows a limitation of this strategy: a late-arriving month requires a backfill.
    """
    history = Dataset(spark, data_dir, up_to_month(reported_through))
    table = Warehouse.temporary(spark, history.lookups).borough_summary
    is_on_time = F.col("pickup_month") != late_month
    refresh_from_newest_month(table, history.trips(*BOROUGH_INPUTS).filter(is_on_time))
    refresh_dataset = Dataset(
        spark, data_dir, from_month(max(table.months(), default=date.max))
    )
    refresh_from_newest_month(table, refresh_dataset.corrected_trips(*BOROUGH_INPUTS))
    return table.read()


def stale_summary_rows(
    spark: SparkSession,
    data_dir: str,
    reported_through: date = REPORTED_THROUGH,
    late_month: date = LATE_MONTH,
) -> DataFrame:
    """Return the borough summary rows that are missing or stale after an incremental refresh.

    The summary is built as in ``borough_summary_incremental`` and reconciled against the
    corrected fact table.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_fact(dataset)
    fact = warehouse.fact
    summary = warehouse.borough_summary
    month = F.col("pickup_month")
    is_reported = (month <= reported_through) & (month != late_month)
    refresh_from_newest_month(summary, fact.read().filter(is_reported))
    _upsert_reissues(fact, dataset)
    refresh_from_newest_month(summary, fact.read())
    return reconcile(
        summary.read(), summarise_boroughs(fact.read()), BOROUGH_SUMMARY_KEY
    )


def zone_edition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updated zone lookup CSV to the fact table and return trips with renamed zones."""
    warehouse = warehouse_with_fact(Dataset(spark, data_dir))
    zones = as_zone_dimension(load_zone_csv(spark, data_dir))
    return apply_zone_lookup_update(
        warehouse.fact, zones, join(warehouse.root, "renamed_trips")
    )


def _files_before_month(month: date) -> FileFilter:
    return up_to_month(add_months(month, -1))


def _upsert_reissues(fact: MonthlyTable, dataset: Dataset) -> None:
    """Upsert the reissued months in batches based on their stored partition sizes.

    Every existing trip that no correction replaces is added to the upsert's key filter. Too many
    in one job would saturate the filter, causing updated and new trips to be shuffled as well.
    """
    months = collect_distinct_dates(dataset.reissues.staged(), "pickup_month")
    for batch in batch_months_by_size(fact.month_sizes(months)):
        fact.upsert(
            fact_rows(dataset.reissues.staged(batch), dataset.lookups, sift=True), batch
        )
