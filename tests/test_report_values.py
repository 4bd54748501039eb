"""Test each report against hand-computed results for rides with nulls, ties and boundary values."""

from datetime import date, datetime

import pytest

from meterhouse import reports
from tests.builders import ZONES, ride, rides

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
parse_timestamp = datetime.fromisoformat


def test_revenue_cube_distinguishes_null_borough_from_subtotal(result_of):
    yellow = rides(
        {"total_amount": 10.0},
        {"total_amount": None, "payment_type": None},
        {"total_amount": 5.0, "pulocationid": None},
        {"total_amount": 99.0, "payment_type": 3.5},
    )
    cube = result_of(
        reports.revenue_cube, yellow=yellow, green=[ride(total_amount=1.0)]
    )
    assert [row[2:] for row in cube if row[0] == 0] == [
        ("green", "North", 1, 1.0, 1),
        ("yellow", None, 1, 5.0, 0),
        ("yellow", "North", 2, 10.0, 1),
    ]
    assert cube[-3:] == [
        (6, None, None, None, 1, 5.0, 0),
        (6, None, None, "North", 3, 11.0, 1),
        (7, None, None, None, 4, 16.0, 1),
    ]


def test_revenue_growth_is_null_when_base_month_is_missing_or_zero(result_of):
    totals = {
        "2024-01": 10.0,
        "2024-12": 40.0,
        "2025-01": 20.0,
        "2025-03": None,
        "2025-04": 5.0,
    }
    yellow = [
        ride(f"{month}-01", total_amount=total) for month, total in totals.items()
    ]
    assert [row[3:] for row in result_of(reports.revenue_growth, yellow=yellow)] == [
        (10.0, None, None, 10.0),
        (40.0, None, None, 50.0),
        (20.0, 0.5, 2.0, 20.0),
        (0.0, None, None, 20.0),
        (5.0, None, None, 25.0),
    ]


def test_daily_volume_trend_fills_missing_days_only_within_date_range(result_of):
    yellow = [
        ride("2025-01-01"),
        ride("2025-01-01 23:59", total_amount=None),
        ride("2025-01-08"),
    ]
    days = result_of(
        reports.daily_volume_trend, yellow=[*yellow, ride(payment_type=6.0)]
    )
    assert len(days) == 8
    assert [days[n][2:] for n in (0, 1, 6, 7)] == [
        (2, 13.0, 2.0, None),
        (0, 0.0, 1.0, None),
        (0, 0.0, pytest.approx(2 / 7), None),
        (1, 13.0, pytest.approx(1 / 7), 2),
    ]


def test_zone_revenue_ranking_gives_ties_same_rank_and_cumulative_share(result_of):
    totals = [(1, 50.0), (2, 25.0), (9, 25.0), (3, None), (None, 70.0)]
    yellow = [ride(pulocationid=zone, total_amount=total) for zone, total in totals]
    assert [
        row[1:] for row in result_of(reports.zone_revenue_ranking, yellow=yellow)
    ] == [
        (1, "Docks", 1, 50.0, 1, 0.5),
        (2, "Market", 1, 25.0, 2, 1.0),
        (3, "Market", 1, 0.0, 4, 1.0),
        (9, None, 1, 25.0, 2, 1.0),
    ]


def test_payment_mix_merges_null_with_unknown_and_keeps_unmatched_codes(result_of):
    yellow = rides(
        {"payment_type": None}, {"payment_type": 4.5}, {"payment_type": 7.0}, {}
    )
    yellow[-1]["total_amount"] = None
    assert [row[3:] for row in result_of(reports.payment_mix, yellow=yellow)] == [
        (1, "Card", 1, 0.0, 0.25),
        (5, "Not known", 2, 26.0, 0.5),
        (7, "Unknown", 1, 13.0, 0.25),
    ]


def test_card_tip_bands_handle_boundaries_and_extreme_amounts(result_of):
    payments = [
        (5.5, 1.1),
        (5.5, 1.09),
        (1.0, 1e300),
        (1e17, 0.0),
        (0.004, 1.0),
        (5.0, None),
    ]
    yellow = rides(
        *({"fare_amount": fare, "tip_amount": tip} for fare, tip in payments)
    )
    assert result_of(reports.card_tip_bands, yellow=yellow) == [
        ("North", 0, 1, 1, 0.25),
        ("North", 15, 1, 0, 0.25),
        ("North", 20, 1, 0, 0.25),
        ("North", 50, 1, 0, 0.25),
    ]


def test_fare_percentiles_are_not_interpolated(result_of):
    yellow = rides(*({"fare_amount": fare} for fare in (9.5, -1.0, 4.0, None, 4.0)))
    yellow.append(ride("2025-01-20", airport_fee=0.01))
    assert [row[2:] for row in result_of(reports.fare_percentiles, yellow=yellow)] == [
        ("Airport", 1, 10.0, 10.0, 10.0, 10.0),
        ("City", 4, -1.0, 4.0, 4.0, 9.5),
    ]


def test_airport_fee_audit_accepts_custom_airport_zones(result_of):
    fees = [(4, 1.75), (4, 0.0), (4, None), (4, -1.75), (1, 2.0), (None, 1.0)]
    yellow = rides(*({"pulocationid": zone, "airport_fee": fee} for zone, fee in fees))
    assert result_of(reports.airport_fee_audit, yellow=yellow) == [
        (JAN, 1, 4, 3, 2, 3.0, 0.75)
    ]
    custom_zone_audit = result_of(reports.airport_fee_audit, ["Outer"], yellow=yellow)
    assert custom_zone_audit == [(JAN, 1, 0, 0, 3, 4.75, None)]


def test_airport_ground_traffic_counts_trip_at_origin_and_destination(result_of):
    yellow = rides(
        {"pulocationid": 4, "dolocationid": 5, "airport_fee": 1.0},
        {"pulocationid": None, "dolocationid": 4, "fare_amount": None},
        {"pulocationid": 9, "dolocationid": 4},
    )
    zones = [*ZONES, (5, "West", "Jetty", "EWR")]
    traffic = result_of(reports.airport_ground_traffic, yellow=yellow, zones=zones)
    assert [row[1:] for row in traffic] == [
        (4, "Runway", "from", "West", 1, 1, 13.0, 10.0),
        (4, "Runway", "to", None, 2, 0, 26.0, 10.0),
        (5, "Jetty", "to", "South", 1, 1, 13.0, 10.0),
    ]


def test_congestion_fee_period_starts_at_midnight_before_first_charge(result_of):
    yellow = [
        ride("2025-01-04 23:59:59", seconds=59, cbd_congestion_fee=None),
        ride(
            "2025-01-05 00:00", seconds=60, trip_distance=1.0, cbd_congestion_fee=-1.0
        ),
        ride(
            "2025-01-05 12:00", seconds=540, trip_distance=4.0, cbd_congestion_fee=0.75
        ),
    ]
    assert result_of(reports.congestion_fee_before_after, yellow=yellow) == [
        ("after", "Core", 2, 1, 0.75, pytest.approx(30)),
        ("before", "Core", 1, 0, 0.0, None),
    ]


def test_borough_flow_matrix_keeps_null_borough_as_group(result_of):
    outbound = {"dolocationid": None}
    inbound = {"pulocationid": 9, "trip_distance": None}
    assert [
        r[1:]
        for r in result_of(
            reports.borough_flow_matrix, yellow=rides(outbound, {}, inbound)
        )
    ] == [
        (None, "North", 1, None, 1.0, 1),
        ("North", None, 1, 2.0, 0.5, 1),
        ("North", "North", 1, 2.0, 0.5, 1),
    ]


def test_top_routes_break_ties_by_id_and_are_limited_to_ten(result_of):
    yellow = rides(
        *({"dolocationid": zone} for zone in (*range(1, 13), 12, None, None, None))
    )
    top_routes = result_of(reports.top_routes_per_month, yellow=yellow)
    assert [row[4] for row in top_routes] == [12, *range(1, 10)]
    assert top_routes[0] == (JAN, "yellow", 1, 1, 12, "Docks", None, 2)


def test_route_travel_times_require_five_valid_durations(result_of):
    durations = [59.9, 60, 100, 100, 940, 10800.9, 10801, None]
    yellow = [
        ride(f"2025-01-10 06:0{n}", seconds) for n, seconds in enumerate(durations)
    ]
    yellow += [ride(f"2025-01-10 05:5{n}") for n in range(4)]
    assert result_of(reports.route_travel_times, yellow=yellow) == [
        (1, 2, 6, 5, 2400, 100, 10800)
    ]


def test_route_fare_outliers_are_strictly_outside_iqr_bounds(result_of):
    fares = [6.99, 7.0, *[10.0] * 8, *[11.0] * 8, 14.0, 14.005, None]
    yellow = rides(*({"fare_amount": fare} for fare in fares))
    outliers = result_of(reports.route_fare_outliers, yellow=yellow)
    assert [row[5:] for row in outliers] == [(699, 1000, 1100), (1401, 1000, 1100)]
    assert result_of(reports.route_fare_outliers, yellow=yellow[1:]) == []


def test_green_share_returns_exactly_the_lookup_zones(result_of):
    yellow = [
        ride("2025-01-10 23:59:59"),
        ride("2025-01-11"),
        ride(),
        ride(pulocationid=None),
    ]
    shares = result_of(
        reports.green_share_by_zone, yellow=yellow, green=[ride()], zones=ZONES[:2]
    )
    assert shares == [
        (1, "North", "Docks", 3, 1, 0.25, 2),
        (2, "North", "Market", 0, 0, None, 0),
    ]


def test_hour_of_week_demand_average_includes_days_without_trips(result_of):
    yellow = [ride("2025-01-06 00:00"), ride("2025-01-20 00:59:59")]
    yellow.append(ride("2025-01-12 23:00", pulocationid=None))
    assert result_of(reports.hour_of_week_demand, yellow=yellow) == [
        (None, 7, 23, 1, 0.5, 1.0),
        ("North", 1, 0, 2, pytest.approx(2 / 3), 1.0),
    ]


def test_zone_demand_spikes_require_28_days_of_history(result_of):
    counts = {"2025-01-28": 9, "2025-01-29": 3, "2025-01-30": 2}
    yellow = [
        ride(f"{day} 08:0{n}") for day, count in counts.items() for n in range(count)
    ]
    yellow.append(ride("2025-01-01", pulocationid=None))
    assert result_of(reports.zone_demand_spikes, yellow=yellow) == [
        (1, date(2025, 1, 29), 3, 0, 3)
    ]


def test_zone_hourly_balance_resets_at_midnight(result_of):
    yellow = [
        ride("2025-01-10 22:10", seconds=None),
        ride("2025-01-10 23:00", dolocationid=None),
        ride("2025-01-10 23:50", dolocationid=1),
    ]
    assert result_of(reports.zone_hourly_balance, yellow=yellow) == [
        (1, parse_timestamp("2025-01-10 22:00"), 1, 0, -1),
        (1, parse_timestamp("2025-01-10 23:00"), 2, 0, -3),
        (1, parse_timestamp("2025-01-11 00:00"), 0, 1, 1),
    ]


def test_zone_pickup_headways_are_assigned_to_month_of_later_pickup(result_of):
    yellow = [
        ride("2025-01-31 23:00"),
        ride("2025-01-31 23:30:00.9"),
        ride("2025-02-01 00:00:02"),
    ]
    green = [ride("2025-01-31 23:00"), ride("2025-01-31 23:10", pulocationid=None)]
    assert result_of(reports.zone_pickup_headways, yellow=yellow, green=green) == [
        (1, JAN, 2, 900.0, 1800, 0),
        (1, FEB, 1, 1801.0, 1801, 1),
    ]


def test_next_pickup_is_strictly_later_and_within_two_hours(result_of):
    yellow = [ride("2025-01-31 22:50"), ride("2025-01-31 20:49:59")]
    pickups = ("2025-01-31 23:00", "2025-02-01 01:00")
    yellow += [ride(time, None, pulocationid=2) for time in pickups]
    green = [ride("2025-01-31 23:05", None, pulocationid=2)]
    waits = result_of(reports.dropoff_to_next_pickup, yellow=yellow, green=green)
    assert [row[6:] for row in waits] == [
        (None, None),
        (parse_timestamp("2025-02-01 01:00"), 7200),
    ]


def test_peak_concurrent_trips_span_midnight_and_use_half_open_intervals(result_of):
    yellow = [
        ride("2025-01-31 08:00"),
        ride("2025-01-31 08:10"),
        ride("2025-01-31 08:05", None),
    ]
    yellow += [ride("2025-01-31 23:55"), ride("2025-01-31 07:00", seconds=86401)]
    assert result_of(reports.peak_concurrent_trips, yellow=yellow) == [
        ("yellow", date(2025, 1, 31), 1, parse_timestamp("2025-01-31 08:00")),
        ("yellow", FEB, 1, parse_timestamp("2025-02-01 00:00")),
    ]
