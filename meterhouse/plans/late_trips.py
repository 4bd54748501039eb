"""Load late-arriving trips, which the landing layer drops, into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.plans.staging import stage_trips, union_taxi_types
from meterhouse.plans.trips import fact_rows
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import TAXI_TYPES
from meterhouse.sources.raw import RawSource


def add_late_trips(warehouse: Warehouse, source: RawSource) -> None:
    """Insert trips that appear only in later months' files, leaving existing trips unchanged.

    Pickups in a month with no source file are treated as bad timestamps and ignored.
    Late trips bypass the landing layer, so call this again after rebuilding their months.
    """

    def read_late_trips(taxi_type: str) -> DataFrame:
        pickup_month = F.col("pickup_month")
        is_late = (pickup_month < F.col("file_month")) & pickup_month.isin(
            source.months(taxi_type)
        )
        return stage_trips(source.read(taxi_type)).filter(is_late)

    staged_df = union_taxi_types(
        {taxi_type: read_late_trips(taxi_type) for taxi_type in TAXI_TYPES}
    )
    warehouse.fact.insert_missing(
        fact_rows(staged_df, warehouse.lookups, list(warehouse.fact.types))
    )
