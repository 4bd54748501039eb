"""Tests for ML models using held-out months, injected anomalies and brute-force references."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from meterhouse import learning
from meterhouse.operators import linear_model
from meterhouse.operators.kmeans import _init_centroids, kmeans
from meterhouse.schemas import TRIP_KEY_COLUMNS
from tests.builders import ride
from tests.comparison import query_layers, values

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward", "large"], indirect=True
)

CUTOFF = datetime(2025, 7, 1)
KEY = ", ".join(TRIP_KEY_COLUMNS)
PLAUSIBLE_RIDES = """
    (SELECT *, microseconds / 6e7 AS minutes FROM trips
     WHERE minutes BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 100)
"""


def metered_rides(month: str, count: int, **overrides) -> list[dict]:
    """Build rides on one route with a fare of 3 plus 2 per mile plus 0.5 per minute."""
    rng = random.Random(month)
    miles_and_minutes = [
        (rng.uniform(2, 3), rng.randrange(9, 14)) for _ in range(count)
    ]
    return [
        ride(
            f"{month}-10 08:00",
            60 * minutes,
            vendorid=n,
            trip_distance=miles,
            tip_amount=n % 7,
        )
        | {"fare_amount": 3 + 2 * miles + 0.5 * minutes, **overrides}
        for n, (miles, minutes) in enumerate(miles_and_minutes)
    ]


def test_tariff_fit_recovers_coefficients_unless_features_are_collinear(spark, dataset):
    collinear = [
        ride(seconds=180 * n, vendorid=n, trip_distance=0.1 * n) for n in range(1, 30)
    ]
    data = dataset(yellow=metered_rides("2025-01", 50), green=collinear)
    green, yellow = sorted(learning.fare_tariff_fit(spark, data.folder).collect())
    assert green == ("green", 29, None, None, None, None)
    assert yellow[1:] == pytest.approx((50, 3, 2, 0.5, 0), abs=1e-6)


@parametrize_datasets
def test_durations_are_predicted_for_every_holdout_trip(spark, data_dir, large_dir):
    holdout = query_layers(
        data_dir,
        f"""SELECT {KEY}, minutes, trip_distance * (
                       SELECT sum(minutes) / sum(trip_distance) FROM {PLAUSIBLE_RIDES}
                       WHERE pickup_datetime < '{CUTOFF}') AS at_mean_pace
            FROM {PLAUSIBLE_RIDES} WHERE pickup_datetime >= '{CUTOFF}'""",
    )
    result = learning.trip_duration_model(spark, data_dir).collect()
    assert Counter(row[:4] for row in result) == Counter(
        tuple(t.values())[:4] for t in holdout
    )
    assert all(0 < row.predicted_minutes <= 180 for row in result)
    if data_dir == large_dir:
        error = sum(abs(row.predicted_minutes - row.actual_minutes) for row in result)
        assert error <= 0.7 * sum(
            abs(trip["at_mean_pace"] - trip["minutes"]) for trip in holdout
        )


@parametrize_datasets
def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir, large_dir):
    holdout = query_layers(
        data_dir,
        f"""SELECT {KEY}, 5 * round(100 * creditcard_tip_amount) >= round(100 * fare_amount)
            FROM trips
            WHERE payment_type = 1 AND fare_amount > 0 AND creditcard_tip_amount IS NOT NULL
              AND pickup_datetime >= '{CUTOFF}'""",
    )
    result = learning.generous_tip_model(spark, data_dir).collect()
    assert Counter(row[:5] for row in result) == Counter(
        tuple(trip.values()) for trip in holdout
    )
    assert all(0 <= row.probability <= 1 for row in result)
    if data_dir == large_dir:
        is_generous, probs = (
            np.array([row[column] for row in result]) for column in (4, 5)
        )
        roc_auc = (
            np.sign(probs[is_generous, None] - probs[~is_generous]).mean() + 1
        ) / 2
        assert roc_auc >= 0.66
        assert abs(probs.mean() - is_generous.mean()) <= 0.04


@pytest.mark.parametrize(
    "query, prediction",
    [
        (learning.trip_duration_model, "predicted_minutes"),
        (learning.generous_tip_model, "probability"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, dataset, query, prediction):
    outcome = {
        "dropoff_datetime": datetime(2025, 7, 10, 10),
        "tip_amount": 50,
        "total_amount": 70,
    }

    def predict(**overrides):
        rides = metered_rides("2025-06", 60) + metered_rides("2025-07", 20, **overrides)
        return values(query(spark, dataset(yellow=rides).folder), prediction)

    assert predict(**outcome) == pytest.approx(predict())


@parametrize_datasets
def test_forecast_covers_month_and_beats_seasonal_naive_baseline(
    spark, data_dir, large_dir
):
    pickups_sql = "SELECT pickup_location_id, pickup_datetime::DATE FROM records"
    counts = Counter(
        tuple(record.values()) for record in query_layers(data_dir, pickups_sql)
    )
    zones = {zone for zone, day in counts if zone is not None and day < CUTOFF.date()}
    baseline_days = {
        date(2025, 7, 1 + n): date(2025, 6, 24) + timedelta(n % 7) for n in range(31)
    }

    result = learning.zone_demand_forecast(spark, data_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (zone, day, counts[zone, day], counts[zone, baseline_days[day]])
        for zone in zones
        for day in baseline_days
    )
    actual, naive, forecast = np.array([row[2:] for row in result], dtype=float).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if data_dir == large_dir:
        assert abs(forecast - actual).mean() <= 0.9 * abs(naive - actual).mean()


@parametrize_datasets
def test_every_zone_is_assigned_to_nearest_centroid(spark, data_dir, large_dir):
    zones = query_layers(
        data_dir,
        """SELECT pickup_location_id AS id, list(hour(pickup_datetime)) AS hours FROM records
           WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 20""",
    )
    zones.sort(key=lambda zone: zone["id"])
    profiles = np.array(
        [np.bincount(z["hours"], minlength=24) / len(z["hours"]) for z in zones]
    )

    result = sorted(learning.zone_profile_clusters(spark, data_dir).collect())
    assert [row[:2] for row in result] == [
        (zone["id"], len(zone["hours"])) for zone in zones
    ]
    cluster_ids, first_indices, labels = np.unique(
        [row.cluster_id for row in result], True, True
    )
    assert (
        len(cluster_ids) == 4
        and [zones[i]["id"] for i in first_indices] == cluster_ids.tolist()
    )

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(zones)), labels]
    np.testing.assert_allclose(
        [row.distance for row in result], assigned_distances, atol=1e-9
    )
    np.testing.assert_allclose(distances.min(axis=1), assigned_distances, atol=1e-9)
    if data_dir == large_dir:
        assert (assigned_distances**2).sum() <= 0.3 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = spark.range(9).selectExpr("id", "array(double(id % 2), 1D) AS place")
    clusters_df = (
        kmeans(points_df, "id", "place", k=4).select("cluster", "distance").distinct()
    )
    assert values(clusters_df, "distance") == [0.0, 0.0]


def test_injected_anomalies_are_flagged_with_correct_reason(spark, dataset):
    anomalies = [
        ride(vendorid=-1, trip_distance=2.5, fare_amount=300.0),
        ride(vendorid=-2, trip_distance=2.5, fare_amount=13.0, seconds=36000),
        ride(vendorid=-3, trip_distance=900.0, fare_amount=13.0),
    ]
    data = dataset(yellow=metered_rides("2025-01", 300) + anomalies)
    flagged_df = learning.trip_anomaly_scores(spark, data.folder).filter("needs_review")
    assert values(flagged_df, "vendor_id", "main_reason") == [
        (-3, "distance_for_route"),
        (-2, "duration_for_distance"),
        (-1, "fare_for_ride"),
    ]


def test_every_trip_gets_one_finite_anomaly_score(spark, awkward_dir):
    trips = query_layers(awkward_dir, f"SELECT {KEY} FROM trips")
    result = learning.trip_anomaly_scores(spark, awkward_dir).collect()
    assert Counter(row[:4] for row in result) == Counter(
        tuple(trip.values()) for trip in trips
    )
    assert np.isfinite([row.anomaly_score for row in result]).all()


def test_predicted_duration_scales_with_distance_for_same_route_and_hour(
    spark, dataset
):
    rng = random.Random(1)
    pickups = [f"2025-0{month}-02 08:00:{n:02d}" for month in (6, 7) for n in range(50)]
    miles = {pickup: rng.uniform(0.5, 12) for pickup in pickups}
    yellow = [
        ride(pickup, 360 * dist**0.6, trip_distance=dist)
        for pickup, dist in miles.items()
    ]
    rows = learning.trip_duration_model(spark, dataset(yellow=yellow).folder).collect()
    actual = [row.actual_minutes for row in rows]
    assert [row.predicted_minutes for row in rows] == pytest.approx(actual, rel=0.02)


def test_fit_raises_when_solver_does_not_converge(spark, small_dir, monkeypatch):
    monkeypatch.setitem(linear_model.SOLVER_SETTINGS, "maxIter", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        learning.trip_duration_model(spark, small_dir)


def test_kmeans_selects_initialisation_with_lowest_converged_cost(spark):
    coords = np.random.default_rng(2).random((150, 2))
    df = spark.createDataFrame(
        list(enumerate(coords.tolist())), "id long, point array<double>"
    )
    costs = []
    for centroids in map(np.array, _init_centroids(df, 5).values()):
        for _ in range(100):
            sq_dists = ((coords[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [coords[sq_dists.argmin(axis=1) == n].mean(axis=0) for n in range(5)]
            )
        costs.append(sq_dists.min(axis=1).sum())
    result = values(
        kmeans(df.coalesce(1).cache(), "id", "point", 5), "distance * distance"
    )
    assert sum(result) == pytest.approx(min(costs))


def test_small_groups_are_scored_against_global_baseline(spark, dataset):
    yellow = [*metered_rides("2025-01", 8), ride("2025-02-01", fare_amount=900.0)]
    scores_df = learning.trip_anomaly_scores(spark, dataset(yellow=yellow).folder)
    assert values(scores_df.filter("needs_review"), "fare_amount") == [900.0]
