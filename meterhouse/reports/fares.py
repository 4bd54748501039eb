"""Reports on fares, tips, payment types and fees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.numbers import (
    money_sum,
    share_of,
    sum_or_zero,
    cents_as_double,
)
from meterhouse.functions.times import date_of, exact_minutes
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.plans.summaries import (
    IS_AIRPORT_TRIP,
    is_reportable,
    report_month,
    trip_category,
)
from meterhouse.plans.trips import (
    IS_PLAUSIBLE_RIDE,
    with_payment_description,
    with_zone_attributes,
)
from meterhouse.schemas import CARD_PAYMENT, ZONE_ATTRIBUTE_COLUMNS, ROUTE
from meterhouse.sources.scratch import checkpoint

# Airport service_zone values: in the city's official zone lookup, and across all lookups in use.
AIRPORT_SERVICE_ZONES = ("Airfield",)
ANY_AIRPORT_SERVICE_ZONES = ("Airfield", "Airports", "EWR")

TIP_BAND_PERCENT = 5
TOP_TIP_BAND = 50
FARE_PERCENTILES = {"fare_p25": 25, "fare_p50": 50, "fare_p75": 75, "fare_p99": 99}


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment type shares of each vendor's monthly trips, including disputes and voids."""
    dataset = Dataset(spark, data_dir)
    return compute_payment_shares(
        dataset.trips("total_amount", "payment_type"), dataset.lookups.payment_types
    )


def compute_payment_shares(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Compute trips, ``amount`` and ``trip_share`` per month, taxi type, vendor and payment code.

    Shares sum to 1 per month, taxi type and vendor. Codes missing from the lookup keep their own
    rows, so new or invalid codes stay visible.
    """
    payments = trips.groupBy(
        report_month(), "taxi_type", "vendor_id", "payment_type"
    ).agg(F.count("*").alias("trips"), money_sum("total_amount").alias("amount"))
    vendor_month_keys = ["report_month", "taxi_type", "vendor_id"]
    return with_payment_description(payments, payment_types).select(
        *vendor_month_keys,
        "payment_type",
        "payment_type_description",
        "trips",
        "amount",
        share_of("trips", *vendor_month_keys).alias("trip_share"),
    )


def card_tip_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of card tips per pickup borough, in bands of 5% of the fare."""
    columns = ("fare_amount", "creditcard_tip_amount", "payment_type", "pickup_borough")
    return bucket_tip_percentages(Dataset(spark, data_dir).trips(*columns))


def bucket_tip_percentages(trips: DataFrame) -> DataFrame:
    """Count card trips per borough and tip percentage band; the top band is open-ended.

    Only trips with a positive fare and a non-negative tip are included. Bands are computed from
    whole cents, so floating-point error cannot put a tip of exactly 20% in a lower band.
    """
    tip_percent_sql = f"least(100 * tip / fare, {TOP_TIP_BAND})"
    band_sql = f"int({tip_percent_sql}) DIV {TIP_BAND_PERCENT} * {TIP_BAND_PERCENT}"
    amounts = {
        "fare": cents_as_double("fare_amount"),
        "tip": cents_as_double("creditcard_tip_amount"),
    }
    return (
        trips.withColumns(amounts)
        .filter(f"payment_type = {CARD_PAYMENT} AND fare > 0 AND tip >= 0")
        .groupBy("pickup_borough", F.expr(f"CAST({band_sql} AS INT) AS band_start"))
        .agg(F.count("*").alias("trips"), F.expr("count_if(tip = 0) AS untipped_trips"))
        .withColumn("trip_share", share_of("trips", "pickup_borough"))
    )


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact fare percentiles per month, taxi type and trip category."""
    trips = Dataset(spark, data_dir).trips("fare_amount", "payment_type", "airport_fee")
    return compute_fare_percentiles(trips)


def compute_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute nearest-rank fare percentiles for reportable trips.

    Each percentile is an observed fare and is robust to outliers. Fares may include fractional
    cents, so they are bucketed by whole currency unit for ranking.
    """
    fares = trips.filter(is_reportable()).select(
        report_month(), "taxi_type", trip_category(), "fare_amount"
    )
    keys = ["report_month", "taxi_type", "trip_category"]
    stats = exact_percentiles(
        fares, keys, "fare_amount", FARE_PERCENTILES, F.floor("fare_amount")
    )
    return stats.selectExpr(*keys, "row_count AS trips", *FARE_PERCENTILES)


def airport_fee_audit(
    spark: SparkSession,
    data_dir: str,
    airport_zones: Sequence[str] = AIRPORT_SERVICE_ZONES,
) -> DataFrame:
    """Report airport fees that yellow taxis missed at airports or charged elsewhere, per vendor."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.trips("airport_fee", taxi_types=["yellow"])
    return audit_airport_fees(trips, dataset.zones(), airport_zones)


def audit_airport_fees(
    yellow_trips: DataFrame,
    zones: DataFrame,
    airport_zones: Sequence[str] = AIRPORT_SERVICE_ZONES,
) -> DataFrame:
    """Compare airport fees charged with actual airport pickups, per month and vendor.

    A fee is missed if an airport pickup has no positive fee, and misplaced if any other pickup has
    one. Null and unknown zones are treated as non-airport zones.

    :param airport_zones: the ``service_zone`` values that identify airports in the zone lookup.
    """
    is_airport = F.col("pickup_service_zone").isin(list(airport_zones)).eqNullSafe(True)
    has_fee = F.expr(f"({IS_AIRPORT_TRIP}) IS TRUE")
    is_misplaced = has_fee & ~is_airport
    return (
        with_zone_attributes(yellow_trips, zones, "pickup_service_zone")
        .groupBy(report_month(), "vendor_id")
        .agg(
            F.count_if(is_airport).alias("airport_pickups"),
            F.count_if(is_airport & ~has_fee).alias("missed_fees"),
            F.count_if(is_misplaced).alias("misplaced_fees"),
            sum_or_zero(F.when(is_misplaced, F.col("airport_fee"))).alias(
                "misplaced_amount"
            ),
        )
        .withColumn("missed_rate", F.try_divide("missed_fees", "airport_pickups"))
    )


def airport_ground_traffic(
    spark: SparkSession,
    data_dir: str,
    airport_zones: Sequence[str] = ANY_AIRPORT_SERVICE_ZONES,
) -> DataFrame:
    """Report monthly trips to and from each airport per borough, with or without an airport fee."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.trips(
        "dropoff_location_id", "fare_amount", "total_amount", "airport_fee"
    )
    return count_airport_traffic(trips, dataset.zones(), airport_zones)


def count_airport_traffic(
    trips: DataFrame,
    zones: DataFrame,
    airport_zones: Sequence[str] = ANY_AIRPORT_SERVICE_ZONES,
) -> DataFrame:
    """Aggregate trips per month, airport, ``direction`` and origin or destination borough.

    A trip between two airports is counted for both. Trips are aggregated per route first, so only
    route totals are joined to the zone lookup and unpivoted by direction.
    """
    routes = trips.groupBy(report_month(), *ROUTE).agg(
        F.count("*").alias("trips"),
        F.expr(f"count_if({IS_AIRPORT_TRIP}) AS fee_trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"),
        F.count("fare_amount").alias("priced"),
    )
    unpivot_sql = """stack(
        2,
        'from', pickup_location_id, pickup_zone, pickup_service_zone, dropoff_borough,
        'to', dropoff_location_id, dropoff_zone, dropoff_service_zone, pickup_borough
    ) AS (direction, airport_id, airport_zone, service_zone, other_borough)"""
    return (
        with_zone_attributes(
            routes,
            zones,
            *ZONE_ATTRIBUTE_COLUMNS,
            "pickup_service_zone",
            "dropoff_service_zone",
        )
        .selectExpr("*", unpivot_sql)
        .filter(F.col("service_zone").isin(list(airport_zones)))
        .groupBy(
            "report_month", "airport_id", "airport_zone", "direction", "other_borough"
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "fee_trips", "revenue")),
            F.expr("try_divide(sum(fares), sum(priced)) AS avg_fare"),
        )
    )


def congestion_fee_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, fee income and speed per service zone before and after the CBD fee began."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.trips("dropoff_datetime", "trip_distance", "cbd_congestion_fee")
    return compare_fee_periods(trips, dataset.zones())


def compare_fee_periods(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips per pickup service zone and ``period`` ('before' or 'after').

    The fee's start date is the first day any trip paid it. It is derived from daily totals, so the
    trips are scanned only once. Speed is total miles divided by total hours for plausible rides.
    """
    has_fee = F.expr("cbd_congestion_fee > 0")
    is_plausible = F.expr(IS_PLAUSIBLE_RIDE)
    daily_totals = checkpoint(
        with_zone_attributes(trips, zones, "pickup_service_zone")
        .groupBy(date_of("pickup_datetime").alias("day"), "pickup_service_zone")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(has_fee).alias("charged_trips"),
            F.sum(F.when(has_fee, F.col("cbd_congestion_fee"))).alias("fees"),
            F.sum(F.when(is_plausible, F.col("trip_distance"))).alias("miles"),
            F.sum(F.when(is_plausible, exact_minutes() / 60)).alias("hours"),
        )
    )
    fee_start = daily_totals.filter("charged_trips > 0").agg(F.min("day")).scalar()
    return (
        daily_totals.withColumn(
            "period", F.when(F.col("day") >= fee_start, "after").otherwise("before")
        )
        .groupBy("period", F.expr("pickup_service_zone AS service_zone"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("charged_trips").alias("charged_trips"),
            sum_or_zero("fees").alias("fee_income"),
            F.expr("sum(miles) / sum(hours) AS miles_per_hour"),
        )
    )
