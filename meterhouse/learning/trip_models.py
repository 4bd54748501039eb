"""Models that predict trip duration and the probability of a generous tip."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import DEFAULT_MONTH, Dataset
from meterhouse.functions.numbers import cents_as_double
from meterhouse.functions.times import exact_minutes, is_before
from meterhouse.operators.linear_model import (
    Features,
    LinearModel,
    fit_least_squares,
    fit_logistic,
)
from meterhouse.plans.trips import IS_PLAUSIBLE_RIDE, PLAUSIBLE_SECONDS
from meterhouse.schemas import CARD_PAYMENT, TRIP_KEY_COLUMNS

DURATION_FEATURES = Features(
    categories={
        "origin": "pickup_location_id",
        "destination": "dropoff_location_id",
        "clock": "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)",
    },
    numbers={"log_miles": "ln(trip_distance)"},
)

# The tip and total amounts must be excluded to avoid target leakage.
TIP_FEATURES = Features(
    categories={
        "service": "taxi_type",
        "vendor": "vendor_id",
        "origin": "pickup_location_id",
        "clock": "hour(pickup_datetime)",
        "fare_band": "floor(3 * ln(least(greatest(fare_amount, 1), 500)))",
    }
)

# Fallback prediction when there is no training data.
DEFAULT_MINUTES = 15


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_MONTH
) -> DataFrame:
    """Train on trips before ``cutoff`` and predict durations for the remaining trips."""
    columns = ("dropoff_datetime", "dropoff_location_id", "trip_distance")
    trips = Dataset(spark, data_dir).trips(*columns).filter(IS_PLAUSIBLE_RIDE)
    is_train = is_before("pickup_datetime", cutoff)
    predictions = predict_minutes(
        fit_duration_model(trips.filter(is_train)), trips.filter(~is_train)
    )
    actual = exact_minutes().alias("actual_minutes")
    return predictions.select(*TRIP_KEY_COLUMNS, actual, "predicted_minutes")


def fit_duration_model(trips: DataFrame) -> LinearModel:
    """Fit log duration so that origin, destination and hourly traffic effects are multiplicative."""
    labelled = trips.withColumn("log_minutes", F.log(exact_minutes()))
    return fit_least_squares(
        labelled, DURATION_FEATURES, "log_minutes", math.log(DEFAULT_MINUTES)
    )


def predict_minutes(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to trips with a positive distance. No dropoff time is needed."""
    min_minutes, max_minutes = (seconds // 60 for seconds in PLAUSIBLE_SECONDS)
    prediction_expr = f"least(greatest(exp(margin), {min_minutes}), {max_minutes}) AS predicted_minutes"
    return model.with_margin(trips).selectExpr(*trips.columns, prediction_expr)


def generous_tip_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_MONTH
) -> DataFrame:
    """Train on card trips before ``cutoff`` and score the rest for a tip of at least 20% of fare."""
    is_generous = 5 * cents_as_double("creditcard_tip_amount") >= cents_as_double(
        "fare_amount"
    )
    trips = (
        Dataset(spark, data_dir)
        .trips("fare_amount", "creditcard_tip_amount", "payment_type")
        .filter(f"payment_type = {CARD_PAYMENT} AND fare_amount > 0")
        .filter("creditcard_tip_amount IS NOT NULL")
        .withColumn("generous", is_generous)
    )
    is_train = is_before("pickup_datetime", cutoff)
    model = fit_logistic(trips.filter(is_train), TIP_FEATURES, "generous")
    return model.with_margin(trips.filter(~is_train)).selectExpr(
        *TRIP_KEY_COLUMNS, "generous", "1 / (1 + exp(-margin)) AS probability"
    )
