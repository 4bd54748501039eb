"""Tests that estimates match exact results within their error bounds."""

import math
from collections import Counter

import pytest

from meterhouse import estimates
from meterhouse.schemas import TRIP_KEY_COLUMNS
from tests.comparison import query_layers

pytestmark = pytest.mark.parametrize("data_dir", ["awkward", "large"], indirect=True)


def test_stratified_sample_draws_unbiased_one_percent_per_stratum(spark, data_dir):
    columns = [*TRIP_KEY_COLUMNS, "pickup_month", "trip_distance", "total_amount"]
    trips = query_layers(data_dir, f"SELECT {', '.join(columns)} FROM trips")
    sample = estimates.stratified_trip_sample(spark, data_dir).collect()
    sample_set = {tuple(row[name] for name in columns) for row in sample}
    assert len(sample_set) == len(sample) and sample_set <= {
        tuple(trip.values()) for trip in trips
    }

    stratum_sizes = Counter((trip["pickup_month"], trip["taxi_type"]) for trip in trips)
    quotas = {stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()}
    assert Counter((row.pickup_month, row.taxi_type, row.weight) for row in sample) == {
        (*stratum, stratum_sizes[stratum] / quota): quota
        for stratum, quota in quotas.items()
    }

    for predicate in (
        lambda t: t["pickup_datetime"].day <= 15,
        lambda t: t["vendor_id"] == 2,
    ):
        error = sum(row.weight for row in sample if predicate(row)) - sum(
            map(predicate, trips)
        )
        assert abs(error) / len(trips) <= 2.5 / math.sqrt(len(sample))
