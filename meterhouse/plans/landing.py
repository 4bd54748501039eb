"""Landing layer: ingest raw monthly files into Parquet tables partitioned by year and month."""

import logging
from dataclasses import dataclass
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.times import month_of_sql
from meterhouse.schemas import landed_types
from meterhouse.sources.raw import cast_numeric_columns
from meterhouse.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

# True if the pickup month matches the file month; null if the pickup timestamp is null.
IN_FILE_MONTH = f"{month_of_sql('pickup_datetime')} = file_month"

# The month of a landed row, derived from its partition columns.
LANDED_MONTH = "make_date(year, month, 1)"


@dataclass(frozen=True)
class LandingResult:
    """The number of rows written and the month partitions overwritten."""

    rows: int
    months: list[date]


def landed_table(
    spark: SparkSession, base_path: str, taxi_type: str
) -> PartitionedTable:
    """Return the landed table for a taxi type, stored at ``base_path/taxi_type``."""
    path = join(base_path, taxi_type)
    return PartitionedTable(spark, path, landed_types(taxi_type), ["year", "month"])


def landed_rows(conformed_df: DataFrame) -> DataFrame:
    """Filter to rows picked up in their file month and add the partition columns.

    Files also contain late-arriving rows and bad timestamps. Dropping them makes each partition
    depend on exactly one file, so it can be overwritten independently.
    """
    in_month_df = conformed_df.filter(IN_FILE_MONTH)
    output_df = in_month_df.selectExpr(
        "*", "year(file_month) AS year", "month(file_month) AS month"
    )
    return output_df.drop("source_file", "file_month")


def land(conformed_df: DataFrame, table: PartitionedTable) -> LandingResult:
    """Overwrite the month partitions for the input files in one pass, without a shuffle.

    A file with no rows in its own month writes nothing, so a misnamed file cannot wipe a partition.
    Numeric columns are cast to the table schema; a value that does not fit fails the write.
    """
    observation = Observation()
    observed_df = cast_numeric_columns(landed_rows(conformed_df), table.types).observe(
        observation,
        F.expr("count(*) AS row_count"),
        F.expr(f"collect_set({LANDED_MONTH}) AS months"),
    )
    table.overwrite_partitions(observed_df)
    result = LandingResult(
        observation.get["row_count"], sorted(observation.get["months"])
    )
    log.info(
        "landed %d rows of %d months in %s", result.rows, len(result.months), table.path
    )
    return result
