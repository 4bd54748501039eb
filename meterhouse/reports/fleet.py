"""Time-ordered trip reports: concurrency, pickup headways and return fares."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.numbers import sum_or_zero
from meterhouse.functions.times import month_of, time_slot, whole_seconds
from meterhouse.operators.asof import with_next_event
from meterhouse.operators.intervals import daily_peak_overlap
from meterhouse.schemas import TRIP_KEY_COLUMNS

LONG_GAP_SECONDS = 1800
HEADWAY_BLOCK_SECONDS = 3600
RETURN_FARE_SECONDS = 7200


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak of concurrent trips, a lower bound on fleet size."""
    return find_daily_peaks(Dataset(spark, data_dir).trips("dropoff_datetime"))


def find_daily_peaks(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and when it first occurs, per taxi type and date.

    A trip that spans midnight counts on both dates. Trips with a non-positive duration or lasting
    over 24 hours are excluded as meter faults.
    """
    valid_trips = trips.filter(
        "dropoff_datetime > pickup_datetime "
        "AND dropoff_datetime - pickup_datetime <= INTERVAL 24 HOURS"
    )
    peaks = daily_peak_overlap(
        valid_trips, ["taxi_type"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.selectExpr(
        "taxi_type", "day AS service_date", "peak AS peak_trips", "peak_at"
    )


def zone_pickup_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between consecutive pickups per zone and month."""
    return measure_headways(Dataset(spark, data_dir).trips())


def measure_headways(trips: DataFrame) -> DataFrame:
    """Compute the pickup gap count, mean, maximum and long-gap count per zone and month.

    Each gap is attributed to the month of its later pickup. Pickups are partitioned by zone and
    hour before sorting, so a skewed zone is spread over many tasks. Gaps that cross an hour
    boundary are then derived from each hour's first and last pickups.
    """
    zone_col = "pickup_location_id"
    pickup_col = "pickup_datetime"
    hour_window = Window.partitionBy("slot", zone_col).orderBy(pickup_col)
    hourly_stats = (
        trips.filter(F.isnotnull(zone_col))
        .withColumn("slot", time_slot(pickup_col, HEADWAY_BLOCK_SECONDS))
        .withColumn("previous", F.lag(pickup_col).over(hour_window))
        .withColumn("gap", whole_seconds("previous", pickup_col))
        .groupBy("slot", zone_col)
        .agg(
            F.min(pickup_col).alias("first_pickup"),
            F.max(pickup_col).alias("last_pickup"),
            F.count("gap").alias("inner_gaps"),
            sum_or_zero("gap").alias("inner_seconds"),
            F.max("gap").alias("inner_max"),
            F.count_if(F.col("gap") > LONG_GAP_SECONDS).alias("inner_long"),
        )
    )
    zone_window = Window.partitionBy(zone_col).orderBy("slot")
    count_sql = "sum(inner_gaps) + count(gap)"
    return (
        hourly_stats.withColumn("previous", F.lag("last_pickup").over(zone_window))
        .withColumn("gap", whole_seconds("previous", "first_pickup"))
        .groupBy(zone_col, month_of("first_pickup").alias("report_month"))
        .agg(
            F.expr(f"{count_sql} AS gaps"),
            F.expr(
                f"try_divide(sum(inner_seconds + zeroifnull(gap)), {count_sql}) AS avg_gap_seconds"
            ),
            F.expr("max(greatest(inner_max, gap)) AS max_gap_seconds"),
            F.expr(
                f"sum(inner_long) + count_if(gap > {LONG_GAP_SECONDS}) AS long_gaps"
            ),
        )
        .filter("gaps > 0")
    )


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next pickup of the same taxi type in each trip's dropoff zone within two hours."""
    trips = Dataset(spark, data_dir).trips("dropoff_datetime", "dropoff_location_id")
    return find_return_fares(trips)


def find_return_fares(trips: DataFrame) -> DataFrame:
    """As-of join each trip with a known dropoff to the next pickup for that zone and taxi type.

    ``next_pickup`` and ``wait_seconds`` are null if there is no pickup within the time limit. One
    pickup can match many dropoffs, so this measures fare opportunities, not actual assignments.
    """
    output_cols = [*TRIP_KEY_COLUMNS, "dropoff_datetime", "dropoff_location_id"]
    dropoffs = trips.filter(
        "dropoff_datetime IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )
    pickups = trips.selectExpr(
        "taxi_type",
        "pickup_location_id AS dropoff_location_id",
        "pickup_datetime AS next_pickup",
    )
    joined = with_next_event(
        dropoffs.select(output_cols),
        pickups,
        by=["dropoff_location_id", "taxi_type"],
        time="dropoff_datetime",
        event_time="next_pickup",
        within_seconds=RETURN_FARE_SECONDS,
    )
    wait_seconds = whole_seconds("dropoff_datetime", "next_pickup")
    return joined.select(
        *output_cols, "next_pickup", wait_seconds.alias("wait_seconds")
    )
