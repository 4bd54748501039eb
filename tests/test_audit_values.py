"""Tests for each audit against hand-computed results, covering nulls, ties and boundary values."""

import math
from datetime import date, datetime

import pytest

from meterhouse import jobs, quality
from tests.builders import ride, rides

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
parse_timestamp = datetime.fromisoformat


def test_revenue_bridge_assigns_first_matching_outcome(result_of):
    yellow = [
        ride("2025-02-01", file="2025-01", vendorid=None, total_amount=1.0),
        ride(pickup_datetime=None, total_amount=None),
        ride(vendorid=None, payment_type=4.0, total_amount=2.0),
        ride(total_amount=4.0),
        ride(seconds=None, payment_type=6.0, total_amount=8.0),
        *[ride("2025-01-01", payment_type=None, total_amount=16.0)] * 2,
    ]
    assert [row[2:] for row in result_of(quality.revenue_bridge, yellow=yellow)] == [
        ("disputed_or_voided", 1, 8.0),
        ("duplicate", 2, 20.0),
        ("no_vendor", 1, 2.0),
        ("outside_month", 2, 1.0),
        ("reported", 1, 16.0),
    ]


def test_duplicate_key_audit_distinguishes_exact_duplicates_from_ties(result_of):
    yellow = [
        *[ride(pulocationid=None, total_amount=None)] * 2,
        ride(pulocationid=1, payment_type=1.2),
        ride(pulocationid=1),
        *[ride(pulocationid=2, seconds=None, total_amount=-13.0)] * 2,
        ride(pulocationid=2),
        ride(pulocationid=3),
        *[ride(vendorid=None)] * 2,
    ]
    assert [
        row[3:] for row in result_of(quality.duplicate_key_audit, yellow=yellow)
    ] == [
        (None, 2, 1, parse_timestamp("2025-01-10 08:10"), "identical", None, None),
        (1, 2, 2, parse_timestamp("2025-01-10 08:10"), "tied", 13.0, 13.0),
        (2, 3, 2, None, "decided", -13.0, 13.0),
    ]


def test_rides_lost_to_shared_keys_excludes_highest_total(result_of):
    yellow = [ride(), ride(total_amount=11.0), ride(dolocationid=3, total_amount=30.0)]
    yellow += [ride(dolocationid=None), ride(dolocationid=4, total_amount=0.0)]
    result = result_of(quality.rides_lost_to_shared_keys, yellow=yellow)
    assert result == [(JAN, "yellow", 2, 1, 1, 11.0, 0.5)]


def test_reversal_matching_reverses_each_charge_at_most_once(result_of):
    totals = [1.005, -1.01, -1.01, -2.0, 3.0, 0.004, None]
    yellow = [ride(vendorid=None, total_amount=total) for total in totals]
    matched = result_of(quality.reversal_matching, yellow=yellow)
    assert [row[6:] for row in matched] == [(101, 2, 1, 1), (200, 1, 0, 1)]


def test_total_amount_mismatch_reports_lowest_mode_of_differences(result_of):
    yellow = [ride(total_amount=total) for total in (13.0, 13.0, 13.004, 12.5, None)]
    yellow += [ride(tip_amount=None), ride(vendorid=None)]
    mismatches = result_of(quality.total_amount_mismatch, yellow=yellow)
    assert [row[2:] for row in mismatches] == [
        (None, 1, 0, 0, None),
        (1, 5, 2, 150, -50),
    ]


def test_reissue_change_log_ignores_type_drift_and_misnamed_files(result_of):
    original = [
        ride(ratecodeid=1.4),
        ride(vendorid=2),
        ride(vendorid=3),
        ride("2025-02-03"),
    ]
    reissued = [
        ride(vendorid=1),
        ride(vendorid=2, seconds=None, tip_amount=3.0, total_amount=14.0),
    ]
    reissued += [ride(vendorid=4, total_amount=None), ride(file="2025-02")]
    change_log = result_of(
        quality.reissue_change_log, yellow=original, yellow_reissues=reissued
    )
    assert [(row[1], *row[4:]) for row in change_log] == [
        (2, "changed", "tpep_dropoff_datetime,tip_amount,total_amount", 13.0, 14.0),
        (3, "withdrawn", None, 13.0, None),
        (4, "added", None, None, None),
    ]


def test_summary_restatement_skips_voided_trips_only_after_merging(result_of):
    original = [
        ride(vendorid=vendor, total_amount=float(vendor)) for vendor in (1, 2, 4)
    ]
    reissued = [ride(vendorid=1, payment_type=6.0), ride(vendorid=2, total_amount=None)]
    reissued += [ride(vendorid=8, total_amount=8.0), ride("2025-02-01", vendorid=None)]
    assert result_of(
        quality.summary_restatement, yellow=original, yellow_reissues=reissued
    ) == [
        ("yellow", JAN, 3, 7.0, 2, 8.0, 1, 4.0, 3, 12.0),
        ("yellow", FEB, 0, 0.0, 0, 0.0, 0, 0.0, 0, 0.0),
    ]


def test_landing_row_counts_at_december_boundaries(result_of):
    times = ["2024-11-30 23:59:59.999999", "2024-12-01", "2024-12-01", "2025-01-01"]
    green = [ride(time, file="2024-12") for time in times]
    green.append(ride("2024-12-05", pickup_datetime=None))
    counts = result_of(
        quality.landing_row_counts, green=green, green_reissues=green[:1]
    )
    assert [(row[1], *row[4:]) for row in counts] == [
        ("first", 5, 1, 1, 1, 2, True),
        ("reissue", 1, 0, 1, 0, 0, False),
    ]


def test_raw_column_profile_counts_negative_zero_as_zero(result_of):
    yellow = [
        ride(extra=extra, mta_tax=None) for extra in (0.0, -0.0, -1.5, 2.0, 2.0, None)
    ]
    profile = {
        row[1]: row[2:] for row in result_of(quality.raw_column_profile, yellow=yellow)
    }
    assert profile["extra"] == (6, 1, 2, 1, 3, -1.5, 2.0)
    assert profile["mta_tax"] == (6, 6, 0, 0, 0, None, None)
    assert len(profile) == 17


def test_monthly_distance_drift_compares_consecutive_months_only(result_of):
    miles = {"2025-01": 1.0, "2025-02": 1.01, "2025-03": 2.0, "2025-05": None}
    yellow = [
        ride(f"{month}-01", trip_distance=value) for month, value in miles.items()
    ]
    drift = [row[3] for row in result_of(quality.monthly_distance_drift, yellow=yellow)]
    assert drift == [None, pytest.approx(2 / 9 * math.log(2)), 0.0, None]


def test_recover_late_rows_excludes_redelivered_rows(result_of):
    late_rows = [
        ride(pulocationid=None, file=file) for file in ("2025-04", "2025-03", "2025-03")
    ]
    other_rows = [ride(), ride(file="2025-03"), ride("2025-02-01", file="2025-03")]
    recovered = result_of(quality.recover_late_rows, yellow=late_rows + other_rows)
    assert [row[3:] for row in recovered] == [
        (None, 3, "yellow_tripdata_2025-03.parquet", 2)
    ]


def test_vendor_reporting_gaps_span_month_boundaries(result_of):
    yellow = [ride(day) for day in ("2025-01-29", "2025-01-30 23:59:59", "2025-02-02")]
    yellow += [*[ride("2025-02-01", vendorid=2)] * 2, ride("2025-01-31", vendorid=None)]
    gaps = result_of(quality.vendor_reporting_gaps, yellow=yellow)
    assert gaps == [("yellow", 1, date(2025, 1, 31), FEB, 2, 2)]


def test_quarantine_lists_all_failure_reasons_in_order(result_of):
    yellow = [
        ride(seconds=86400, trip_distance=200.0, fare_amount=0.0),
        *[ride(seconds=0, trip_distance=0.0)] * 2,
        ride(vendorid=None, pickup_datetime=None, total_amount=None, dolocationid=9),
    ]
    assert [
        row[-1] for row in result_of(quality.quarantine_invalid_records, yellow=yellow)
    ] == [
        "no_vendor,outside_month,bad_duration,bad_amount,unknown_zone",
        *["bad_duration,bad_distance"] * 2,
    ]


def test_model_quality_tests_allow_nulls_except_in_not_null_checks(result_of):
    nulls = dict.fromkeys(
        ["pulocationid", "payment_type", "store_and_fwd_flag", "total_amount"]
    )
    yellow = [ride(seconds=None, **nulls), ride(seconds=0, total_amount=0.0)]
    yellow += [ride(vendorid=2, seconds=-1, store_and_fwd_flag="y", dolocationid=9)] * 2
    checks = result_of(quality.model_quality_tests, yellow=yellow)
    expected_failures = (
        "dropoff_not_null dropoff_zone_known flag_accepted times_ordered total_not_null"
    )
    assert [row for row in checks if not row[3]] == [
        (name, 3, 1, False) for name in expected_failures.split()
    ]
    assert len(checks) == 9


def test_quality_gate_passes_when_failure_rate_equals_threshold(result_of):
    yellow = rides({"total_amount": None}, {"payment_type": 4.0}, {}, {})
    green = rides({"total_amount": -1.0, "dolocationid": 9}, {}, {})
    green.append(ride("2025-02-01", vendorid=None))
    assert result_of(quality.quality_gated_load, 0.25, yellow=yellow, green=green) == [
        ("green", JAN, 3, "dropoff_zone_known,total_not_negative", False, 0, 0),
        ("green", FEB, 0, None, True, 0, 0),
        ("yellow", JAN, 4, None, True, 4, 3),
    ]


def test_unmatched_lookup_codes_report_null_locations_but_not_null_payments(result_of):
    yellow = rides({"payment_type": 6.5}, {"payment_type": 7.0, "dolocationid": None})
    yellow.append(ride("2025-01-20", payment_type=None))
    first_pickup = parse_timestamp("2025-01-10 08:00")
    second_pickup = parse_timestamp("2025-01-10 08:01")
    assert [
        row[1:] for row in result_of(quality.unmatched_lookup_codes, yellow=yellow)
    ] == [
        ("dropoff_location_id", None, 1, second_pickup, second_pickup),
        ("payment_type", 7, 2, first_pickup, second_pickup),
    ]


def test_validate_run_requests_assigns_first_matching_status(result_of):
    month_end = parse_timestamp("2025-01-31 23:59:59")
    taxi_type_cases = [[], ["Yellow"], ["green", None], None, ["yellow", "yellow"]]
    requests = [
        (None, []),
        *((month_end, taxi_types) for taxi_types in taxi_type_cases),
    ]
    yellow = [ride(), ride("2019-01-01", file="2025-01")]
    assert result_of(jobs.validate_run_requests, yellow=yellow, requests=requests) == [
        (0, None, "no_month", None, None),
        (1, JAN, "no_types", None, None),
        (2, JAN, "bad_type", None, None),
        (3, JAN, "bad_type", None, None),
        (4, JAN, "missing_file", None, None),
        (5, JAN, "accepted", 1, 2),
    ]


def test_reissue_is_pending_until_month_has_two_runs(result_of):
    yellow = [ride(), ride("2025-03-01")]
    jan_requests = [(parse_timestamp("2025-01-05"), ["yellow"])] * 2
    mar_requests = [(parse_timestamp("2025-03-05"), ["yellow", "yellow"])]
    status = result_of(
        jobs.months_to_backfill,
        yellow=yellow,
        green=[ride()],
        yellow_reissues=yellow,
        requests=[*jan_requests, *mar_requests, (parse_timestamp("2025-03-05"), None)],
    )
    assert status == [
        ("green", JAN, 1, 0, 0, "never_run"),
        ("green", FEB, 0, 0, 0, "no_file"),
        ("green", MAR, 0, 0, 0, "no_file"),
        ("yellow", JAN, 1, 1, 2, "current"),
        ("yellow", FEB, 0, 0, 0, "no_file"),
        ("yellow", MAR, 1, 1, 1, "reissue_pending"),
    ]
