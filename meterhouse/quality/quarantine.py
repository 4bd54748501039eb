"""Validate raw rows and split them into clean and quarantine partitions."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.operators.joins import with_lookup
from meterhouse.plans.landing import IN_FILE_MONTH
from meterhouse.schemas import TAXI_TYPES, raw_name
from meterhouse.session import map_concurrently
from meterhouse.sources.raw import union_by_name
from meterhouse.sources.scratch import scratch_folder
from meterhouse.sources.tables import PartitionedTable

# Rejection reason -> condition a valid row must meet, in reporting order. A null condition fails.
VALIDATION_RULES = {
    "no_vendor": "vendor_id IS NOT NULL",
    "outside_month": IN_FILE_MONTH,
    "bad_duration": (
        "dropoff_datetime > pickup_datetime "
        "AND dropoff_datetime - pickup_datetime <= INTERVAL 24 HOURS"
    ),
    "bad_distance": "trip_distance > 0 AND trip_distance <= 200",
    "bad_amount": "fare_amount >= 0 AND total_amount >= 0",
    "unknown_zone": "pickup_listed AND dropoff_listed",
}

REPORTED_COLUMNS = (
    "source_file",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
    "reasons",
)


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and rejected raw rows separately and return the rejected rows with reasons."""
    dataset = Dataset(spark, data_dir)
    base_dir = scratch_folder(spark)

    def quarantine_taxi_type(taxi_type: str) -> DataFrame:
        df = dataset.first_issues.read(taxi_type)
        table = validate_and_quarantine(
            df, taxi_type, dataset.zones(), join(base_dir, taxi_type)
        )
        select_exprs = [
            f"{raw_name(name, taxi_type)} AS {name}" for name in REPORTED_COLUMNS
        ]
        return table.read().filter("verdict = 'quarantine'").selectExpr(*select_exprs)

    return union_by_name(map_concurrently(spark, quarantine_taxi_type, TAXI_TYPES))


def with_failure_reasons(conformed_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules a row fails (empty for valid rows)."""
    df = conformed_df
    for prefix in ("pickup", "dropoff"):
        match_flag = {f"{prefix}_listed": "true"}
        df = with_lookup(df, f"{prefix}_location_id", zones, "location_id", match_flag)
    failures = ", ".join(
        f"if({rule}, NULL, '{name}')" for name, rule in VALIDATION_RULES.items()
    )
    return df.select(
        *conformed_df.columns, F.expr(f"concat_ws(',', {failures}) AS reasons")
    )


def validate_and_quarantine(
    conformed_df: DataFrame, taxi_type: str, zones: DataFrame, path: str
) -> PartitionedTable:
    """Write rows with raw column names to ``verdict=clean`` or ``verdict=quarantine`` in ``path``.

    Both partitions are written in a single pass, so every row ends up in exactly one of them.
    """
    checked_df = with_failure_reasons(conformed_df, zones).drop(
        "taxi_type", "file_month"
    )
    raw_df = checked_df.withColumnsRenamed(
        {c: raw_name(c, taxi_type) for c in checked_df.columns}
    )
    output_df = raw_df.withColumn(
        "verdict", F.expr("if(reasons = '', 'clean', 'quarantine')")
    )
    table = PartitionedTable(
        conformed_df.sparkSession, path, dict(output_df.dtypes), ["verdict"]
    )
    table.overwrite(output_df)
    return table
