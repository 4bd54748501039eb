"""Deduplicate staged trips and add surrogate keys, payment descriptions and zone attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import surrogate_key_sql
from meterhouse.functions.times import month_of
from meterhouse.operators.dedup import keep_first
from meterhouse.operators.joins import with_lookup
from meterhouse.schemas import (
    FACT_COLUMNS,
    ZONE_ATTRIBUTE_COLUMNS,
    TRIP_KEY,
    UNKNOWN_PAYMENT,
    VERSION_ORDER,
)
from meterhouse.sources.lookups import Lookups

TRIP_ID = surrogate_key_sql(
    "vendor_id", "pickup_datetime", "pickup_location_id", "taxi_type"
)
HAS_ROUTE = "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"

# The fact table keeps every trip. Duration and speed metrics use only trips within these bounds.
PLAUSIBLE_SECONDS = (60, 10800)
IS_PLAUSIBLE_RIDE = (
    "trip_distance > 0 AND trip_distance <= 100 AND dropoff_datetime - pickup_datetime "
    f"BETWEEN INTERVAL {PLAUSIBLE_SECONDS[0]} SECONDS AND INTERVAL {PLAUSIBLE_SECONDS[1]} SECONDS"
)

# Maps lookup columns to their staged join keys, for join keys outside the trip key.
_LOOKUP_JOIN_KEYS = {
    "payment_type_description": "payment_type",
    "dropoff_borough": "dropoff_location_id",
    "dropoff_zone": "dropoff_location_id",
}


def required_order_columns(columns: Sequence[str]) -> list[str]:
    """Return the shortest prefix of ``VERSION_ORDER`` that determines the values of ``columns``.

    Versions that tie on this prefix agree on every requested column, so the remaining sort keys
    cannot change the result and need not be read or shuffled. Catalyst cannot prune them itself.
    """
    required_columns = {_LOOKUP_JOIN_KEYS.get(name, name) for name in columns}
    prefix_length = max(
        (i + 1 for i, name in enumerate(VERSION_ORDER) if name in required_columns),
        default=0,
    )
    return list(VERSION_ORDER[:prefix_length])


def deduplicate_trips(
    staged_df: DataFrame,
    columns: Sequence[str],
    prefer: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
    sift: bool = False,
) -> DataFrame:
    """Return the top-ranked version of each trip, with its key and at least the staged ``columns``.

    :param prefer: ascending sort columns that take precedence over ``VERSION_ORDER``.
    :param tie_breakers: columns that break ties between otherwise equal versions.
    :param sift: shuffle only records with potentially duplicate keys; see ``keep_first``.
    """
    known_columns = {*TRIP_KEY, *VERSION_ORDER, "pickup_month"}
    extra_columns = [
        name
        for name in columns
        if name in staged_df.columns and name not in known_columns
    ]
    version_columns = (
        VERSION_ORDER if extra_columns else required_order_columns(columns)
    )
    order_by = [*prefer, *version_columns, *extra_columns, *tie_breakers]
    trips_df = keep_first(
        staged_df.selectExpr(*TRIP_KEY, *order_by), TRIP_KEY, order_by, sift
    )
    return trips_df.withColumn("pickup_month", month_of("pickup_datetime"))


def with_zone_attributes(
    df: DataFrame, zones_df: DataFrame, *columns: str
) -> DataFrame:
    """Add zone attributes such as ``pickup_borough`` or ``dropoff_zone``; null if unmatched."""
    for prefix in ("pickup_", "dropoff_"):
        attributes = {
            name: name.removeprefix(prefix)
            for name in columns
            if name.startswith(prefix)
        }
        if attributes:
            df = with_lookup(
                df, f"{prefix}location_id", zones_df, "location_id", attributes
            )
    return df


def with_payment_description(df: DataFrame, payment_types_df: DataFrame) -> DataFrame:
    """Add ``payment_type_description`` from the lookup table, defaulting to 'Unknown'."""
    column = "payment_type_description"
    df = with_lookup(
        df, "payment_type", payment_types_df, "payment_type", {column: "description"}
    )
    return df.withColumn(column, F.expr(f"coalesce({column}, 'Unknown')"))


def enrich_trips(
    trips_df: DataFrame, lookups: Lookups, columns: Sequence[str]
) -> DataFrame:
    """Derive the requested fact columns for deduplicated trips, joining only required lookups."""
    if "trip_id" in columns:
        trips_df = trips_df.withColumn("trip_id", F.expr(TRIP_ID))
    if "payment_type" in trips_df.columns:
        payment_type = F.expr(f"coalesce(payment_type, {UNKNOWN_PAYMENT})")
        trips_df = trips_df.withColumn("payment_type", payment_type)
    if "payment_type_description" in columns:
        trips_df = with_payment_description(trips_df, lookups.payment_types)
    if zone_columns := [name for name in columns if name in ZONE_ATTRIBUTE_COLUMNS]:
        trips_df = with_zone_attributes(trips_df, lookups.zones, *zone_columns)
    return trips_df.selectExpr(*columns)


def fact_rows(
    staged_df: DataFrame,
    lookups: Lookups,
    columns: Sequence[str] = FACT_COLUMNS,
    sift: bool = False,
) -> DataFrame:
    """Build fact rows from staged records in a single shuffle.

    IDs and lookup attributes are added afterwards to reduce shuffle size. ``columns`` may omit
    fact columns or include staged columns that are not yet in the fact table.

    :param sift: count keys eagerly and shuffle only records with potentially duplicate keys.
        Intended for rows about to be written, not for views.
    """
    return enrich_trips(
        deduplicate_trips(staged_df, columns, sift=sift), lookups, columns
    )


def build_corrected_fact_rows(
    staged_df: DataFrame,
    corrections_df: DataFrame,
    lookups: Lookups,
    columns: Sequence[str],
) -> DataFrame:
    """Build fact rows as if ``corrections_df`` were upserted, in one shuffle without writing."""
    combined_df = corrections_df.selectExpr("*", "0 AS _age").unionByName(
        staged_df.selectExpr("*", "1 AS _age"), allowMissingColumns=True
    )
    return enrich_trips(
        deduplicate_trips(combined_df, columns, prefer=["_age"]), lookups, columns
    )
