"""Apply an updated zone lookup to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.plans.trips import with_zone_attributes
from meterhouse.schemas import ZONE_ATTRIBUTE_COLUMNS, TRIP_KEY_COLUMNS
from meterhouse.sources.tables import MonthlyTable, collect_distinct_dates


def find_trips_with_renamed_zones(fact_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return trips whose zone attributes differ from ``zones_df``, with the updated values."""

    def build_change_predicate(columns: list[str]) -> str:
        return " OR ".join(f"{name} IS DISTINCT FROM stored_{name}" for name in columns)

    stored_df = fact_df.withColumnsRenamed(
        {name: f"stored_{name}" for name in ZONE_ATTRIBUTE_COLUMNS}
    )
    return (
        with_zone_attributes(stored_df, zones_df, *ZONE_ATTRIBUTE_COLUMNS)
        .filter(build_change_predicate(ZONE_ATTRIBUTE_COLUMNS))
        .select(
            *TRIP_KEY_COLUMNS,
            "dropoff_location_id",
            *ZONE_ATTRIBUTE_COLUMNS,
            F.expr(build_change_predicate(["pickup_borough", "dropoff_borough"])).alias(
                "borough_changed"
            ),
            "pickup_month",
        )
    )


def apply_zone_lookup_update(
    fact_table: MonthlyTable, zones_df: DataFrame, log_path: str
) -> DataFrame:
    """Update zone attributes in the fact table and return a change log of the affected trips.

    The log is written first, to the new directory ``log_path``, because the update overwrites the
    old values. Only affected month partitions are rewritten, file by file and without a shuffle.
    """
    changes_df = find_trips_with_renamed_zones(fact_table.read(), zones_df)
    changes_df.write.parquet(log_path)
    change_log_df = fact_table.spark.read.schema(changes_df.schema).parquet(log_path)

    trips_df = fact_table.read_months(
        collect_distinct_dates(change_log_df, "pickup_month")
    ).drop(*ZONE_ATTRIBUTE_COLUMNS)
    fact_table.rewrite_partitions(
        with_zone_attributes(trips_df, zones_df, *ZONE_ATTRIBUTE_COLUMNS).select(
            *fact_table.types
        )
    )
    return change_log_df.drop("pickup_month")
