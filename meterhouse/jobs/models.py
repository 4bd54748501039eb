"""Jobs that each build a single model, from staging views to summary tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.dataset import DEFAULT_MONTH, Dataset
from meterhouse.plans.landing import landed_rows
from meterhouse.plans.loads import find_files, months_with_files
from meterhouse.plans.staging import stage_trips
from meterhouse.plans.summaries import (
    AIRPORT_INPUTS,
    BOROUGH_INPUTS,
    MONTHLY_INPUTS,
    summarise_airport_trips,
    summarise_boroughs,
    summarise_months,
)
from meterhouse.plans.trips import fact_rows
from meterhouse.plans.warehouse import (
    AIRPORT_SUMMARY_VIEW,
    Warehouse,
    batch_months_by_size,
    fits_one_batch,
)
from meterhouse.schemas import KEYED_COLUMNS, STAGED_COLUMNS, UNIFIED_COLUMNS


def stage_yellow_month(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_MONTH.year,
    month: int = DEFAULT_MONTH.month,
) -> DataFrame:
    """Publish one month of typed yellow records with a vendor as the view ``staged_yellow``."""
    return _stage_month(Dataset(spark, data_dir), "yellow", date(year, month, 1))


def stage_green_month(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_MONTH.year,
    month: int = DEFAULT_MONTH.month,
) -> DataFrame:
    """Publish one month of typed green records with a vendor as the view ``staged_green``."""
    return _stage_month(Dataset(spark, data_dir), "green", date(year, month, 1))


def unify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged records of both taxi types and all months, keeping duplicates."""
    return Dataset(spark, data_dir).first_issues.staged().selectExpr(*UNIFIED_COLUMNS)


def keyed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trips with a stable ``trip_id`` and a payment type description."""
    dataset = Dataset(spark, data_dir)
    return fact_rows(dataset.first_issues.staged(), dataset.lookups, KEYED_COLUMNS)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone lookup table as the view ``zone_dimension``."""
    return _as_view(Dataset(spark, data_dir).zones(), "zone_dimension")


def trip_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trip fact table for all months, with payment and location names."""
    return warehouse_with_fact(Dataset(spark, data_dir)).fact.read()


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return revenue, charges, volume and efficiency per month and taxi type."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse.temporary(spark, dataset.lookups).monthly_summary
    table.overwrite(summarise_months(dataset.trips(*MONTHLY_INPUTS)))
    return table.read()


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return demand, fares and tips per month, pickup borough and trip category."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse.temporary(spark, dataset.lookups).borough_summary
    table.overwrite(summarise_boroughs(dataset.trips(*BOROUGH_INPUTS)))
    return table.read()


def airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish airport revenue per month and destination as the view ``airport_summary``.

    Only yellow taxis charge the airport fee, so green files are not read.
    """
    trips = Dataset(spark, data_dir).trips(*AIRPORT_INPUTS, taxi_types=["yellow"])
    return _as_view(summarise_airport_trips(trips), AIRPORT_SUMMARY_VIEW)


def warehouse_with_fact(dataset: Dataset) -> Warehouse:
    """Create a temporary warehouse with a fact table built from all original source files.

    As in a regular load, a large history is processed in batches. A table does not expose
    per-month sizes, so all months are assumed to be the same size.
    """
    warehouse = Warehouse.temporary(dataset.spark, dataset.lookups)
    total_bytes = dataset.first_issue_bytes()
    if fits_one_batch(total_bytes):
        warehouse.fact.overwrite(
            fact_rows(dataset.first_issues.staged(), dataset.lookups, sift=True)
        )
        return warehouse
    months = months_with_files(find_files(dataset.spark, dataset.first_issues))
    for batch in batch_months_by_size(
        {month: total_bytes / len(months) for month in months}
    ):
        trips = fact_rows(
            dataset.first_issues.staged(batch), dataset.lookups, sift=True
        )
        warehouse.fact.replace_months(trips, batch)
    return warehouse


def _stage_month(dataset: Dataset, taxi_type: str, month: date) -> DataFrame:
    staged = stage_trips(landed_rows(dataset.first_issues.read(taxi_type, [month])))
    return _as_view(
        staged.selectExpr(*STAGED_COLUMNS[taxi_type]), f"staged_{taxi_type}"
    )


def _as_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
