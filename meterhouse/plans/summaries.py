"""Build the three trip summaries and incrementally refresh the two that are materialised."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.times import whole_minutes, whole_seconds
from meterhouse.schemas import CARD_PAYMENT, DISPUTED_OR_VOIDED
from meterhouse.sources.tables import MonthlyTable

# The fact columns that each summary reads besides the trip key and month.
_MEASURED = ("trip_distance", "fare_amount", "total_amount", "airport_fee")
MONTHLY_INPUTS = (
    *_MEASURED,
    "dropoff_datetime",
    "payment_type",
    "tolls_amount",
    "mta_tax",
)
BOROUGH_INPUTS = (
    *_MEASURED,
    "dropoff_datetime",
    "payment_type",
    "creditcard_tip_amount",
    "pickup_borough",
)
AIRPORT_INPUTS = (*_MEASURED, "creditcard_tip_amount", "dropoff_zone")

IS_AIRPORT_TRIP = "airport_fee > 0"

# Defined in SQL because the catalog stores views as text. Includes disputed and voided trips.
AIRPORT_VIEW = f"""
    SELECT pickup_month, dropoff_zone,
           sum(total_amount) AS airport_total_amount, sum(fare_amount) AS airport_net_fare,
           count(*) AS airport_trips,
           avg(creditcard_tip_amount) AS avg_tips, avg(trip_distance) AS avg_distance
    FROM {{fact}}
    WHERE {IS_AIRPORT_TRIP}
    GROUP BY pickup_month, dropoff_zone
"""


def is_reportable(payment_column: str = "payment_type") -> Column:
    """Return a predicate for trips that count toward revenue: all but disputed or voided ones."""
    return F.expr(f"({payment_column} IN {DISPUTED_OR_VOIDED}) IS NOT TRUE")


def trip_category() -> Column:
    """Classify a trip as 'Airport' if it paid an airport fee, otherwise 'City'."""
    return F.expr(f"if({IS_AIRPORT_TRIP}, 'Airport', 'City') AS trip_category")


def report_month() -> Column:
    """Return ``pickup_month`` aliased as ``report_month``."""
    return F.expr("pickup_month AS report_month")


def summarise_months(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, pass-through charges, volume and efficiency by month and taxi type."""
    revenue = F.sum("total_amount")
    trip_count = F.count("*")
    return (
        fact.filter(is_reportable())
        .groupBy(report_month(), "taxi_type")
        .agg(
            revenue.alias("total_monthly_revenue"),
            F.sum("fare_amount").alias("net_fare"),
            F.sum("tolls_amount").alias("total_tolls_amount"),
            F.sum("mta_tax").alias("total_mta_tax"),
            F.sum("airport_fee").alias("total_airport_fee"),
            trip_count.alias("total_trips"),
            (F.avg(whole_seconds()) / 60).alias("avg_trip_duration_minutes"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.try_divide(revenue, trip_count).alias("avg_revenue_per_trip"),
        )
    )


def summarise_boroughs(fact: DataFrame) -> DataFrame:
    """Aggregate demand, fares and tips by month, pickup borough and trip category.

    Meters record only card tips, so tip metrics use card trips only.
    """
    is_card_payment = F.col("payment_type") == CARD_PAYMENT
    is_airport_trip = F.expr(IS_AIRPORT_TRIP)

    def sum_where(condition: Column, amount_column: str) -> Column:
        return F.sum(F.when(condition, F.col(amount_column)).otherwise(0))

    card_tips = sum_where(is_card_payment, "creditcard_tip_amount")
    return (
        fact.filter(is_reportable())
        .groupBy(report_month(), "pickup_borough", trip_category())
        .agg(
            F.count("*").alias("pickup_count"),
            F.avg("fare_amount").alias("avg_fare_per_trip"),
            F.avg("total_amount").alias("avg_total_per_trip"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg(whole_minutes()).alias("avg_duration_min"),
            F.avg(F.when(is_card_payment, F.col("creditcard_tip_amount"))).alias(
                "avg_credit_tip"
            ),
            F.try_divide(card_tips, sum_where(is_card_payment, "fare_amount")).alias(
                "tip_rate"
            ),
            sum_where(is_airport_trip, "total_amount").alias("total_airport_revenue"),
            F.count_if(is_airport_trip).alias("airport_pickup_count"),
        )
    )


def summarise_airport_trips(fact: DataFrame) -> DataFrame:
    """Aggregate revenue from trips with an airport fee by month and dropoff zone name."""
    return fact.sparkSession.sql(AIRPORT_VIEW, fact=fact)


def refresh_calendar_month(
    monthly_summary: MonthlyTable, fact: DataFrame, month: int
) -> None:
    """Recompute one calendar month (1 to 12) across all years in the monthly summary table."""
    _refresh(monthly_summary, summarise_months, fact, F.month("pickup_month") == month)


def refresh_from_newest_month(borough_summary: MonthlyTable, fact: DataFrame) -> None:
    """Recompute the borough summary from its latest month onward, leaving older months as is."""
    latest_month = max(borough_summary.months(), default=None)
    refresh_filter = (
        F.col("pickup_month") >= latest_month if latest_month else F.lit(False)
    )
    _refresh(borough_summary, summarise_boroughs, fact, refresh_filter)


def _refresh(
    table: MonthlyTable,
    summarise: Callable[[DataFrame], DataFrame],
    fact: DataFrame,
    refresh_filter: Column,
) -> None:
    if table.exists():
        table.upsert(summarise(fact.filter(refresh_filter)))
    else:
        table.overwrite(summarise(fact))
