"""Estimate the meter tariff from observed fares using linear regression."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.times import exact_minutes
from meterhouse.plans.trips import IS_PLAUSIBLE_RIDE

METERED_RATE_CODE = 1
MAX_METERED_FARE = 400

# Miles and minutes are treated as collinear when 1 - r^2 between them is at most this value.
COLLINEARITY_TOLERANCE = 1e-12


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each taxi type's base fare and per-mile and per-minute rates from metered trips."""
    columns = ("dropoff_datetime", "rate_code_id", "trip_distance", "fare_amount")
    return fit_tariffs(Dataset(spark, data_dir).trips(*columns))


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Regress fare on miles and minutes per taxi type and return the coefficients and ``rmse``.

    The least-squares fit is solved in closed form from means and covariances computed in a single
    pass. The results are null if either predictor is constant or the two are collinear.
    """
    metered = trips.filter(
        f"{IS_PLAUSIBLE_RIDE} AND rate_code_id = {METERED_RATE_CODE} "
        f"AND fare_amount > 0 AND fare_amount <= {MAX_METERED_FARE}"
    ).select(
        "taxi_type",
        F.col("trip_distance").alias("miles"),
        exact_minutes().alias("minutes"),
        F.col("fare_amount").alias("fare"),
    )
    variables = ("miles", "minutes", "fare")
    pairs = combinations_with_replacement(variables, 2)
    moments = metered.groupBy("taxi_type").agg(
        F.count("*").alias("trips"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
        F.expr("min(miles) < max(miles) AND min(minutes) < max(minutes) AS both_vary"),
    )
    variance_product = "miles_miles * minutes_minutes"
    determinant = f"{variance_product} - miles_minutes * miles_minutes"
    divisor = f"if(both_vary AND {determinant} > {COLLINEARITY_TOLERANCE} * {variance_product}, {determinant}, NULL)"
    slopes = moments.selectExpr(
        "*",
        f"(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / {divisor} AS per_mile",
        f"(minutes_fare * miles_miles - miles_fare * miles_minutes) / {divisor} AS per_minute",
    )
    return slopes.selectExpr(
        "taxi_type",
        "trips",
        "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
        "per_mile",
        "per_minute",
        "sqrt(abs(fare_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
    )
