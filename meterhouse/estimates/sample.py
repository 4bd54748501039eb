"""Deterministic trip sampling."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.dataset import Dataset
from meterhouse.operators.sampling import stratified_sample
from meterhouse.schemas import TRIP_KEY_COLUMNS


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Return a weighted trip sample (one percent by default), stratified by month and taxi type."""
    dataset = Dataset(spark, data_dir)
    strata = ["pickup_month", "taxi_type"]
    trips = dataset.trips("trip_distance", "total_amount")
    return stratified_sample(
        trips, strata, TRIP_KEY_COLUMNS, one_in, census=dataset.trips()
    )
