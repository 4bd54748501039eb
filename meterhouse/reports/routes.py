"""Trip flow, travel time and fare reports. A route is an ordered pair of location ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.numbers import cents, share_of
from meterhouse.functions.times import whole_seconds
from meterhouse.operators.joins import checkpoint_for_join
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.plans.summaries import report_month
from meterhouse.plans.trips import HAS_ROUTE, PLAUSIBLE_SECONDS, with_zone_attributes
from meterhouse.schemas import ROUTE, TRIP_KEY_COLUMNS
from meterhouse.sources.scratch import checkpoint, working_tables

TOP_ROUTES = 10
DAY_BLOCK_HOURS = 6
MIN_TIMED_TRIPS = 5
MIN_PRICED_TRIPS = 20
IQR_MULTIPLIER = 3
QUARTILES = {"q1_cents": 25, "q3_cents": 75}


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trips between boroughs, with origin shares and reverse flows."""
    trips = Dataset(spark, data_dir).trips(
        "trip_distance", "pickup_borough", "dropoff_borough"
    )
    return count_borough_flows(trips)


def count_borough_flows(trips: DataFrame) -> DataFrame:
    """Count trips per month and ordered borough pair, treating null as a separate borough.

    ``origin_share`` is the pair's fraction of all trips from its pickup borough, and
    ``reverse_trips`` counts the trips in the opposite direction.
    """
    flows = trips.groupBy(report_month(), "pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("trips"), F.avg("trip_distance").alias("avg_distance")
    )
    pair_key = F.sort_array(F.array("pickup_borough", "dropoff_borough"))
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy("report_month", pair_key)
    )
    outbound_trips = F.expr("if(pickup_borough <=> dropoff_borough, 0, trips)")
    return flows.withColumns(
        {
            "origin_share": share_of("trips", "report_month", "pickup_borough"),
            "reverse_trips": bidirectional_trips - outbound_trips,
        }
    )


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest routes per month and taxi type."""
    dataset = Dataset(spark, data_dir)
    return rank_routes(dataset.trips("dropoff_location_id"), dataset.zones())


def rank_routes(
    trips: DataFrame, zones: DataFrame, top_n: int = TOP_ROUTES
) -> DataFrame:
    """Return the ``top_n`` routes by trip count with zone names, breaking ties by lowest ids."""
    rank_window = Window.partitionBy("report_month", "taxi_type").orderBy(
        F.desc("trips"), *ROUTE
    )
    top_routes = (
        trips.filter(HAS_ROUTE)
        .groupBy(report_month(), "taxi_type", *ROUTE)
        .agg(F.count("*").alias("trips"))
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
    )
    zone_cols = ("pickup_zone", "dropoff_zone")
    return with_zone_attributes(top_routes, zones, *zone_cols).select(
        "report_month", "taxi_type", "route_rank", *ROUTE, *zone_cols, "trips"
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, median and 90th-percentile travel time per route and six-hour block."""
    return compute_route_duration_percentiles(
        Dataset(spark, data_dir).trips("dropoff_datetime", "dropoff_location_id")
    )


def compute_route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute duration statistics per route and ``day_block``, the start hour of a six-hour block.

    Percentiles are exact and use the nearest-rank method. Implausible durations are excluded, as
    are groups with too few trips to be reliable.
    """
    day_block = F.expr(
        f"hour(pickup_datetime) DIV {DAY_BLOCK_HOURS} * {DAY_BLOCK_HOURS}"
    ).cast("int")
    durations = (
        trips.filter(HAS_ROUTE)
        .withColumns({"day_block": day_block, "seconds": whole_seconds()})
        .filter(F.col("seconds").between(*PLAUSIBLE_SECONDS))
    )
    keys = [*ROUTE, "day_block"]
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    return (
        exact_percentiles(durations, keys, "seconds", percentiles)
        .filter(F.col("row_count") >= MIN_TIMED_TRIPS)
        .selectExpr(*keys, "row_count AS trips", "mean AS avg_seconds", *percentiles)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose fare is an outlier for their route."""
    return find_fare_outliers(
        Dataset(spark, data_dir).trips("dropoff_location_id", "fare_amount")
    )


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips with fares more than ``IQR_MULTIPLIER`` IQRs outside their route's quartiles.

    Fares are compared in integer cents, and low-volume routes are skipped. Quartiles are computed
    from counts per fare and joined back to the trips, which avoids skew on busy routes.
    """
    fares = trips.filter(f"{HAS_ROUTE} AND fare_amount IS NOT NULL").select(
        *TRIP_KEY_COLUMNS,
        "dropoff_location_id",
        cents("fare_amount").alias("fare_cents"),
    )
    margin_sql = f"{IQR_MULTIPLIER} * (q3_cents - q1_cents)"
    with working_tables(trips.sparkSession) as materialize:
        fares = materialize(fares)
        quartiles = exact_percentiles(fares, ROUTE, "fare_cents", QUARTILES)
        eligible_routes = quartiles.filter(
            F.col("row_count") >= MIN_PRICED_TRIPS
        ).select(*ROUTE, *QUARTILES)
        return checkpoint(
            fares.join(checkpoint_for_join(eligible_routes), list(ROUTE))
            .filter(
                f"fare_cents NOT BETWEEN q1_cents - {margin_sql} AND q3_cents + {margin_sql}"
            )
            .select(*fares.columns, *QUARTILES)
        )
