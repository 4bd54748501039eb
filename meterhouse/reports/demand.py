"""Taxi demand reports by time and location. All payment types are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.numbers import share_of
from meterhouse.functions.times import date_of, hour_start
from meterhouse.sources.scratch import checkpoint

BASELINE_WEEKS = 4
SPIKE_SCORE_THRESHOLD = 3


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average pickups per weekday and hour in each borough."""
    return profile_weekly_demand(Dataset(spark, data_dir).trips("pickup_borough"))


def profile_weekly_demand(trips: DataFrame) -> DataFrame:
    """Return one row per borough, ``weekday`` (Monday is 1) and hour that has pickups.

    ``avg_trips`` averages over every occurrence of the weekday between the first and last pickup,
    including days with no trips. ``week_share`` is the hour's share of the borough's trips.
    """
    day = date_of("pickup_datetime")
    hourly_counts = checkpoint(
        trips.groupBy(
            "pickup_borough",
            (F.weekday(day) + 1).alias("weekday"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        ).agg(
            F.count("*").alias("trips"),
            F.min(day).alias("since"),
            F.max(day).alias("until"),
        )
    )
    span = hourly_counts.selectExpr(
        "struct(min(since) AS since, max(until) AS until)"
    ).scalar()
    weekday_offset = "pmod(weekday - 1 - weekday(span.since), 7)"
    weekday_count = f"(datediff(span.until, span.since) - {weekday_offset}) DIV 7 + 1"
    return hourly_counts.withColumn("span", span).select(
        "pickup_borough",
        "weekday",
        "pickup_hour",
        "trips",
        F.expr(f"trips / ({weekday_count}) AS avg_trips"),
        share_of("trips", "pickup_borough").alias("week_share"),
    )


def green_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickups by taxi type for every zone in the lookup, including zones with no pickups."""
    dataset = Dataset(spark, data_dir)
    return count_zone_pickups_by_type(dataset.trips(), dataset.zones())


def count_zone_pickups_by_type(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups by taxi type, and days with pickups, for every zone in the lookup.

    A zone with no pickups has zero counts and a null ``green_share``. Pickups in unknown zones are
    ignored. Trips are aggregated first, so only one row per zone is joined to the lookup.
    """
    zone_stats = trips.groupBy(F.expr("pickup_location_id AS location_id")).agg(
        F.expr("count_if(taxi_type = 'yellow') AS yellow_pickups"),
        F.expr("count_if(taxi_type = 'green') AS green_pickups"),
        F.expr("count_if(taxi_type = 'green') / count(*) AS green_share"),
        F.count_distinct(date_of("pickup_datetime")).alias("served_days"),
    )
    count_cols = ["yellow_pickups", "green_pickups", "served_days"]
    return (
        zones.drop("service_zone")
        .join(zone_stats, "location_id", "left")
        .fillna(0, count_cols)
    )


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly arrivals and departures per zone, with the running balance since midnight."""
    return compute_zone_net_flow(
        Dataset(spark, data_dir).trips("dropoff_datetime", "dropoff_location_id")
    )


def compute_zone_net_flow(trips: DataFrame) -> DataFrame:
    """Count arrivals and departures for each location and clock hour with a pickup or dropoff.

    ``running_balance`` is arrivals minus departures since midnight; a positive value means empty
    taxis are accumulating. Pickups and dropoffs are unpivoted in a single pass, and events with a
    null location or timestamp are skipped.
    """
    events = trips.selectExpr("""stack(2, pickup_location_id, pickup_datetime, false,
                    dropoff_location_id, dropoff_datetime, true)
           AS (location_id, instant, arrives)""")
    counts = (
        events.filter("location_id IS NOT NULL AND instant IS NOT NULL")
        .groupBy("location_id", hour_start("instant").alias("hour_start"))
        .agg(
            F.expr("count_if(NOT arrives) AS departures"),
            F.expr("count_if(arrives) AS arrivals"),
        )
    )
    window = Window.partitionBy(date_of("hour_start"), "location_id").orderBy(
        "hour_start"
    )
    return counts.withColumn(
        "running_balance", F.expr("sum(arrivals - departures)").over(window)
    )


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a zone had far more pickups than on the same weekday in previous weeks."""
    return find_spikes(Dataset(spark, data_dir).trips())


def find_spikes(trips: DataFrame) -> DataFrame:
    """Return the zones and dates whose ``score`` is at least ``SPIKE_SCORE_THRESHOLD``.

    ``baseline`` is the zone's mean count on the same weekday over the preceding weeks, so the first
    weeks of data are excluded for lack of history. The score is the excess over the baseline in
    Poisson standard deviations.
    """
    lookback_days = 7 * BASELINE_WEEKS
    daily_counts = checkpoint(
        trips.groupBy(
            "pickup_location_id", date_of("pickup_datetime").alias("pickup_date")
        ).agg(F.count("*").alias("trips"))
    )
    scoring_start = daily_counts.agg(
        F.date_add(F.min("pickup_date"), lookback_days)
    ).scalar()
    window = (
        Window.partitionBy("pickup_location_id", F.weekday("pickup_date"))
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_counts.filter("pickup_location_id IS NOT NULL")
        .withColumn(
            "baseline", F.zeroifnull(F.sum("trips").over(window)) / BASELINE_WEEKS
        )
        .withColumn("score", F.expr("(trips - baseline) / sqrt(baseline + 1)"))
        .filter(
            (F.col("score") >= SPIKE_SCORE_THRESHOLD)
            & (F.col("pickup_date") >= scoring_start)
        )
    )
