"""Tests for staging, the trip fact table and summaries against hand-computed results."""

from datetime import date

import pytest

from meterhouse.plans.summaries import (
    summarise_airport_trips,
    summarise_boroughs,
    summarise_months,
)
from meterhouse.plans.trips import required_order_columns, fact_rows
from meterhouse.schemas import FACT_TYPES
from tests.builders import ride
from tests.comparison import values

JAN = date(2025, 1, 1)


@pytest.fixture
def fact(dataset):
    def build(**tables):
        data = dataset(**tables)
        return fact_rows(data.first_issues.staged(), data.lookups)

    return build


def test_staging_drops_only_rows_with_null_vendor(dataset):
    outlier = ride(seconds=-5, fare_amount=-1.0, passenger_count=2.5, ratecodeid=-0.5)
    staged_df = dataset(
        yellow=[outlier, outlier, ride(vendorid=None)]
    ).first_issues.staged()
    result = values(
        staged_df, "fare_amount", "passenger_count", "rate_code_id", "pickup_month"
    )
    assert result == [(-1.0, 3, -1, JAN)] * 2


def test_union_fills_missing_columns_and_preserves_nulls(dataset):
    rides_with_nulls = [ride(airport_fee=None, ehail_fee=None, trip_type=None)]
    staged_df = dataset(
        yellow=rides_with_nulls, green=rides_with_nulls
    ).first_issues.staged()
    assert values(staged_df, "taxi_type", "airport_fee", "ehail_fee", "trip_type") == [
        ("green", 0.0, None, None),
        ("yellow", None, 0.0, 1),
    ]


def test_dedup_keeps_first_version_by_dropoff_then_source_column_order(fact):
    trips_df = fact(
        yellow=[
            ride(vendorid=1, seconds=60, total_amount=1.0),
            ride(vendorid=1, seconds=None, total_amount=2.0),
            ride(vendorid=2, pulocationid=None, tip_amount=5.0, total_amount=3.0),
            ride(vendorid=2, pulocationid=None, tip_amount=4.0, total_amount=4.0),
            ride(vendorid=3, passenger_count=1.6, total_amount=6.0),
            ride(vendorid=3, passenger_count=2.4, total_amount=5.0),
        ],
        green=[ride(vendorid=1, total_amount=7.0)],
    )
    assert dict(trips_df.dtypes) == FACT_TYPES
    assert values(trips_df, "total_amount") == [2.0, 4.0, 5.0, 7.0]
    assert len(set(values(trips_df, "trip_id"))) == 4


def test_dedup_orders_only_by_columns_that_affect_output():
    assert required_order_columns(["pickup_borough", "trip_id"]) == []
    assert required_order_columns(["dropoff_zone"])[-1] == "dropoff_location_id"


def test_lookup_joins_enrich_trips_and_keep_unmatched_rows(fact):
    trips_df = fact(
        yellow=[
            ride(vendorid=1, payment_type=None, pulocationid=4, dolocationid=99),
            ride(vendorid=2, payment_type=7.0, pulocationid=None, dolocationid=3),
        ]
    )
    columns = (
        "payment_type",
        "payment_type_description",
        "pickup_zone",
        "dropoff_borough",
    )
    assert values(trips_df, *columns) == [
        (5, "Not known", "Runway", None),
        (7, "Unknown", None, "South"),
    ]


@pytest.fixture
def five_trips(fact):
    return fact(
        yellow=[
            ride(
                vendorid=1,
                seconds=90,
                total_amount=30.0,
                fare_amount=20.0,
                tip_amount=5.0,
            ),
            ride(vendorid=2, seconds=150, total_amount=None, payment_type=None),
            ride(
                vendorid=3,
                seconds=None,
                total_amount=60.0,
                payment_type=2.0,
                airport_fee=1.75,
            ),
            ride(
                vendorid=4,
                total_amount=40.0,
                payment_type=4.0,
                airport_fee=1.75,
                dolocationid=3,
            ),
            ride(vendorid=5, payment_type=6.0),
        ]
    )


def test_monthly_summary_counts_null_total_trips_and_keeps_fractional_minutes(
    five_trips,
):
    (row,) = summarise_months(five_trips).collect()
    assert row == (JAN, "yellow", 90.0, 40.0, 0.0, 1.5, 1.75, 3, 2.0, 2.0, 30.0)


def test_borough_summary_truncates_minutes_and_limits_tip_rate_to_card_payments(
    five_trips,
):
    assert sorted(summarise_boroughs(five_trips).collect()) == [
        (JAN, "North", "Airport", 1, 10.0, 60.0, 2.0, None, None, None, 60.0, 1),
        (JAN, "North", "City", 2, 15.0, 30.0, 2.0, 1.5, 5.0, 0.25, 0.0, 0),
    ]


def test_airport_summary_keeps_disputed_trips_and_groups_by_zone_name(five_trips):
    (row,) = summarise_airport_trips(five_trips).collect()
    assert row == (JAN, "Market", 100.0, 20.0, 2, 2.0, 2.0)
