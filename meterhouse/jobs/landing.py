"""Jobs that ingest raw files and lookup tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import DEFAULT_MONTH, Dataset
from meterhouse.plans.landing import land, landed_table
from meterhouse.plans.warehouse import LANDED_TABLES, Warehouse
from meterhouse.schemas import TAXI_TYPES
from meterhouse.session import map_concurrently
from meterhouse.sources.lookups import ZONE_SCHEMA, parse_zone_lines, read_lookup
from meterhouse.sources.raw import RawFolder, union_by_name
from meterhouse.sources.scratch import scratch_folder


def land_yellow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all yellow taxi files with standardised column names and return the landed table.

    Only rows with a pickup in their file's month are kept. Values are unchanged and duplicates
    are preserved.
    """
    return _land_files(Dataset(spark, data_dir), "yellow")


def land_green_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all green taxi files with standardised column names and return the landed table.

    The same rules apply as for yellow files. ``ehail_fee`` is cast to double from any raw type.
    """
    return _land_files(Dataset(spark, data_dir), "green")


def land_folder(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Land a directory of monthly files with schema drift and return control totals per month.

    The totals are read back from the landed tables and cover the columns known to drift.
    """
    source = RawFolder(spark, raw_folder)
    target_dir = scratch_folder(spark)

    def land_taxi_type(taxi_type: str) -> DataFrame:
        table = landed_table(spark, target_dir, taxi_type)
        land(source.read(taxi_type), table)
        return table.read()

    landed = union_by_name(map_concurrently(spark, land_taxi_type, TAXI_TYPES))
    return landed.groupBy("taxi_type", "year", "month").agg(
        F.count("*").alias("landed_rows"),
        F.sum("passenger_count").alias("passengers"),
        *(
            F.sum(name).alias(name)
            for name in ("total_amount", "ehail_fee", "cbd_congestion_fee")
        ),
    )


def reland_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the original files, then the reissues, and report the outcome for each landed month.

    The outcome is 'replaced' if a reissue overwrote the month, 'empty_reissue' if the month was
    kept because its reissue had no rows for that month, or 'untouched' if it had no reissue.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    warehouse.land_all(dataset.first_issues)
    replaced = {
        t: result.months for t, result in warehouse.land_all(dataset.reissues).items()
    }
    reissued = dict(
        zip(TAXI_TYPES, map_concurrently(spark, dataset.reissues.months, TAXI_TYPES))
    )

    def in_partitions(months_by_type: Mapping[str, Sequence[date]]) -> Column:
        keys = [
            f"{t}-{m.year}-{m.month}"
            for t, months in months_by_type.items()
            for m in months
        ]
        return F.concat_ws("-", "taxi_type", "year", "month").isin(keys)

    outcome = (
        F.when(in_partitions(replaced), "replaced")
        .when(in_partitions(reissued), "empty_reissue")
        .otherwise("untouched")
    )
    return (
        warehouse.read_landed()
        .groupBy("taxi_type", "year", "month")
        .agg(
            F.count("*").alias("landed_rows"),
            F.sum("total_amount").alias("total_amount"),
        )
        .withColumn("outcome", outcome)
    )


def register_landed_tables(
    spark: SparkSession, data_dir: str, new_month: date = DEFAULT_MONTH
) -> DataFrame:
    """Register the landed tables in the catalog, land one more month and register them again.

    Returns the row count and the first and last pickup for each month in the registered tables.
    """
    dataset = Dataset(spark, data_dir)
    source = dataset.first_issues
    warehouse = Warehouse.temporary(spark, dataset.lookups)

    def land_history(taxi_type: str) -> None:
        history = source.read(taxi_type).filter(F.col("file_month") != new_month)
        land(history, warehouse.landed[taxi_type])

    map_concurrently(spark, land_history, TAXI_TYPES)
    warehouse.register_landed()
    map_concurrently(
        spark, lambda t: warehouse.land(source, t, [new_month]), TAXI_TYPES
    )
    warehouse.register_landed()

    landed = union_by_name(
        spark.table(warehouse.table_name(name)).withColumn("table_name", F.lit(name))
        for name in LANDED_TABLES.values()
    )
    return landed.groupBy("table_name", "year", "month").agg(
        F.count("*").alias("landed_rows"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def load_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hand-edited zone CSV, write it as a lookup table and return it."""
    path = join(scratch_folder(spark), "zone_lookup")
    parse_zone_lines(Dataset(spark, data_dir).zone_csv_lines()).write.parquet(path)
    return read_lookup(spark, path, ZONE_SCHEMA)


def _land_files(dataset: Dataset, taxi_type: str) -> DataFrame:
    table = landed_table(dataset.spark, scratch_folder(dataset.spark), taxi_type)
    land(dataset.first_issues.read(taxi_type), table)
    return table.read()
