"""Data quality tests for the modelled trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.operators.joins import with_lookup
from meterhouse.schemas import TRIP_KEY
from meterhouse.sources.lookups import Lookups
from meterhouse.sources.raw import union_by_name

# Row-level test name -> failure condition. A condition that evaluates to null passes.
FAILURE_CONDITIONS = {
    "dropoff_not_null": "dropoff_datetime IS NULL",
    "total_not_null": "total_amount IS NULL",
    "pickup_zone_known": "pickup_location_id IS NOT NULL AND pickup_location_id_listed IS NULL",
    "dropoff_zone_known": "dropoff_location_id IS NOT NULL AND dropoff_location_id_listed IS NULL",
    "payment_known": "payment_type_listed IS NULL",
    "flag_accepted": "store_and_fwd_flag NOT IN ('Y', 'N')",
    "total_not_negative": "total_amount < 0",
    "times_ordered": "dropoff_datetime < pickup_datetime",
}

TESTED_COLUMNS = (
    "dropoff_datetime",
    "store_and_fwd_flag",
    "dropoff_location_id",
    "total_amount",
    "payment_type",
)


def model_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that fail each uniqueness, null, relationship, value and range test."""
    dataset = Dataset(spark, data_dir)
    return run_trip_tests(dataset.trips(*TESTED_COLUMNS), dataset.lookups)


def run_trip_tests(
    trips: DataFrame, lookups: Lookups, by: Sequence[str] = ()
) -> DataFrame:
    """Run 'key_unique' and the ``FAILURE_CONDITIONS`` tests, grouped by the ``by`` columns.

    Returns one row per group and test. All tests run in a single pass over the trips. Failures are
    reported, not raised.
    """
    for column, (lookup, join_key) in _foreign_keys(lookups).items():
        trips = with_lookup(
            trips, column, lookup, join_key, {f"{column}_listed": "true"}
        )
    key_counts = trips.groupBy(*dict.fromkeys([*TRIP_KEY, *by])).agg(
        F.expr("count(*) AS tested_rows"),
        F.expr("if(count(*) > 1, count(*), 0) AS key_unique"),
        *(
            F.expr(f"count_if({cond}) AS {name}")
            for name, cond in FAILURE_CONDITIONS.items()
        ),
    )
    test_names = ["key_unique", *FAILURE_CONDITIONS]
    sums = (
        F.expr(f"zeroifnull(sum({name})) AS {name}")
        for name in ["tested_rows", *test_names]
    )
    totals = key_counts.groupBy(*by).agg(*sums)
    results = totals.unpivot(
        [*by, "tested_rows"], test_names, "test_name", "failed_rows"
    )
    passed = F.col("failed_rows") == 0
    return results.select(
        *by, "test_name", "tested_rows", "failed_rows", passed.alias("passed")
    )


def unmatched_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone IDs and payment codes that appear in trips but not in the lookup tables."""
    dataset = Dataset(spark, data_dir)
    return find_unmatched_codes(
        dataset.trips("dropoff_location_id", "payment_type"), dataset.lookups
    )


def find_unmatched_codes(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the trip count and first and last pickup per taxi type, column and unmatched code.

    Null locations are also reported. Trips are aggregated per code first, so only the aggregated
    rows are joined to the lookups.
    """
    foreign_keys = _foreign_keys(lookups)
    used_codes = (
        trips.unpivot(
            ["taxi_type", "pickup_datetime"], list(foreign_keys), "column_name", "code"
        )
        .groupBy("taxi_type", "column_name", "code")
        .agg(
            F.count("*").alias("trips"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    known_codes = union_by_name(
        lookup.selectExpr(f"'{column}' AS column_name", f"{join_key} AS code")
        for column, (lookup, join_key) in foreign_keys.items()
    )
    return used_codes.join(known_codes, ["column_name", "code"], "left_anti").select(
        used_codes.columns
    )


def _foreign_keys(lookups: Lookups) -> dict[str, tuple[DataFrame, str]]:
    return {
        "pickup_location_id": (lookups.zones, "location_id"),
        "dropoff_location_id": (lookups.zones, "location_id"),
        "payment_type": (lookups.payment_types, "payment_type"),
    }
