"""Pickup demand forecasting and clustering of zones by hourly demand profile."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import DEFAULT_MONTH, Dataset
from meterhouse.functions.times import date_of
from meterhouse.months import add_months
from meterhouse.operators.kmeans import kmeans
from meterhouse.sources.scratch import checkpoint

# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.95

# Prior weight, in records, for smoothing a zone's weekday shares towards the citywide shares.
CITY_PATTERN_RECORDS = 200

PROFILE_CLUSTERS = 4
MIN_PROFILE_RECORDS = 20


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Forecast daily pickups per zone for ``month``, alongside actuals and a naive baseline."""
    return forecast_month(Dataset(spark, data_dir).records(), month)


def forecast_month(records: DataFrame, month: date) -> DataFrame:
    """Forecast pickups for each known zone and day of the month, using only earlier records.

    A zone's expected count is its smoothed weekly volume times its share for that weekday. The
    forecast is the median of a Poisson distribution with that mean, which minimises absolute error.
    ``naive_rows`` is a seasonal naive baseline that repeats the last week before the month.
    """
    zone_col = "pickup_location_id"
    daily_counts = checkpoint(
        records.filter(F.isnotnull(zone_col))
        .groupBy(zone_col, date_of("pickup_datetime").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    weekday_stats = (
        daily_counts.selectExpr(
            "*", f"(datediff(DATE '{month}', day) - 1) DIV 7 AS weeks_ago"
        )
        .filter(F.col("day") < month)
        .groupBy(zone_col, F.weekday("day").alias("weekday"))
        .agg(
            F.expr(f"sum(n * pow({WEEKLY_DECAY}, weeks_ago)) AS weighted"),
            F.expr("sum(if(weeks_ago = 0, n, 0)) AS naive_rows"),
            F.expr("max(weeks_ago) + 1 AS weeks"),
        )
    )
    zone_totals = weekday_stats.groupBy(zone_col).agg(
        F.sum("weighted").alias("zone_weighted")
    )
    city_stats = weekday_stats.groupBy("weekday").agg(
        (F.sum("weighted") / zone_totals.agg(F.sum("zone_weighted")).scalar()).alias(
            "city_share"
        ),
        F.expr(
            f"(1 - pow({WEEKLY_DECAY}, max(weeks))) / (1 - {WEEKLY_DECAY}) AS exposure"
        ),
    )

    last_day = add_months(month, 1) - timedelta(days=1)
    prior = CITY_PATTERN_RECORDS
    weekday_share = F.expr(
        f"(weighted + {prior} * city_share) / (zone_weighted + {prior})"
    )
    expected = F.try_divide("zone_weighted", "exposure") * weekday_share
    return (
        zone_totals.selectExpr(
            "*", f"explode(sequence(DATE '{month}', DATE '{last_day}')) AS day"
        )
        .withColumn("weekday", F.weekday("day"))
        .join(weekday_stats, [zone_col, "weekday"], "left")
        .join(city_stats, "weekday", "left")
        .join(daily_counts, [zone_col, "day"], "left")
        .fillna(0)
        .select(
            zone_col,
            F.col("day").alias("forecast_date"),
            F.col("n").alias("actual_rows"),
            "naive_rows",
            _poisson_median(expected).alias("forecast_rows"),
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median in closed form, returning 0 if the mean is 0 or null."""
    median = F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean))
    return F.greatest(median, F.lit(0)).cast("double")


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly pickup profile, e.g. into commuter and nightlife zones."""
    return cluster_profiles(Dataset(spark, data_dir).records())


def cluster_profiles(
    records: DataFrame, num_clusters: int = PROFILE_CLUSTERS
) -> DataFrame:
    """Return the k-means cluster and centroid distance for each zone with enough records.

    A zone's profile is its share of pickups in each of the 24 hours, so it is independent of
    volume. Each cluster is identified by its lowest location ID.
    """
    zone_col = "pickup_location_id"
    hourly_counts = (
        records.filter(F.isnotnull(zone_col))
        .groupBy(zone_col, F.hour("pickup_datetime").alias("hour"))
        .agg(F.count("*").alias("n"))
    )
    shares = ", ".join(f"sum(if(hour = {hour}, n, 0)) / sum(n)" for hour in range(24))
    profiles = checkpoint(
        hourly_counts.groupBy(zone_col)
        .agg(F.sum("n").alias("row_count"), F.expr(f"array({shares}) AS profile"))
        .filter(F.col("row_count") >= MIN_PROFILE_RECORDS)
    )
    assignments = kmeans(profiles, zone_col, "profile", num_clusters)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min(zone_col).alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        zone_col, "row_count", "cluster_id", "distance"
    )
