"""Tests for rounding, surrogate keys, wall-clock arithmetic and month parameters."""

from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.errors import ArithmeticException

from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.numbers import cents, money_sum, round_to_integer_sql
from meterhouse.functions.times import (
    exact_minutes,
    hour_start,
    month_of,
    whole_minutes,
    whole_seconds,
)
from meterhouse.months import add_months, distinct_months, month_range, parse_month


def test_codes_round_half_away_from_zero(spark):
    cases = {2.5: 3, 1.5: 2, -0.5: -1, -2.49: -2, None: None}
    cases |= {0.49999999999999994: 0, 4e18: 4 * 10**18}
    codes_df = spark.createDataFrame([(code,) for code in cases], "code double")
    assert (
        dict(codes_df.selectExpr("code", round_to_integer_sql("code")).collect())
        == cases
    )


def test_rounding_nan_code_raises(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).selectExpr(round_to_integer_sql("double('NaN')")).collect()


def test_amounts_convert_to_integer_cents(spark):
    cases = {0.29: 29, 19.99: 1999, -8.2: -820, 0.125: 13, -0.125: -13}
    amounts_df = spark.createDataFrame([(amount,) for amount in cases], "amount double")
    assert dict(amounts_df.select("amount", cents("amount")).collect()) == cases


def test_half_cents_round_away_from_zero_by_decimal_value(spark):
    cases = {1.005: 101, 0.285: 29, 1.115: 112, -1.005: -101, 1.0049999: 100}
    amounts_df = spark.createDataFrame([(amount,) for amount in cases], "amount double")
    assert dict(amounts_df.select("amount", cents("amount")).collect()) == cases
    totals = amounts_df.groupBy("amount").agg(money_sum("amount")).collect()
    assert {amount: round(total * 100) for amount, total in totals} == cases


def test_money_is_summed_to_the_cent_with_nulls_as_zero(spark):
    amounts_df = spark.createDataFrame(
        [(1, 0.1), (1, 0.2), (2, None)], "id int, amount double"
    )
    assert dict(amounts_df.groupBy("id").agg(money_sum("amount")).collect()) == {
        1: 0.3,
        2: 0.0,
    }


def test_surrogate_keys_distinguish_null_positions_and_microseconds(spark):
    keys_df = spark.sql("""
        VALUES (1, NULL, TIMESTAMP_NTZ '2025-03-09 02:30:00'),
               (NULL, 1, TIMESTAMP_NTZ '2025-03-09 02:30:00'),
               (1, NULL, TIMESTAMP_NTZ '2025-03-09 02:30:00.000001') AS keys(a, b, instant)
    """)
    ids = [
        row[0] for row in keys_df.select(surrogate_key("a", "b", "instant")).collect()
    ]
    assert len(set(ids)) == 3
    assert ids[0] == md5(b"1-<null>-2025-03-09 02:30:00").hexdigest()


@pytest.mark.parametrize(
    "start, end, seconds, minutes, fraction",
    [
        ("2025-01-01 00:00:59", "2025-01-01 00:01:01", 2, 0, 2 / 60),
        ("2025-01-01 00:01:01.5", "2025-01-01 00:00:00", -61, -1, -1.025),
        ("2025-01-01 00:00:00.9", "2025-01-01 00:00:01.1", 0, 0, 0.2 / 60),
        ("2025-03-09 01:30:00", "2025-03-09 03:30:00", 7200, 120, 120),
    ],
)
def test_durations_truncate_toward_zero(spark, start, end, seconds, minutes, fraction):
    timestamps = (f"TIMESTAMP_NTZ '{start}'", f"TIMESTAMP_NTZ '{end}'")
    durations = [
        func(*timestamps) for func in (whole_seconds, whole_minutes, exact_minutes)
    ]
    assert spark.range(1).select(durations).first() == (
        seconds,
        minutes,
        pytest.approx(fraction),
    )


def test_truncation_preserves_wall_clock_hour_in_dst_gap(spark):
    timestamp = "TIMESTAMP_NTZ '2025-03-09 02:30:00'"
    result = spark.range(1).select(hour_start(timestamp), month_of(timestamp)).first()
    assert result == (datetime(2025, 3, 9, 2), date(2025, 3, 1))


def test_month_helpers_handle_year_boundary():
    december = parse_month("2024-12")
    january = date(2025, 1, 1)
    assert add_months(december, 1) == january
    assert add_months(january, -1) == december
    assert month_range(december, january) == [december, january]
    assert distinct_months([date(2025, 1, 31), december, january]) == [
        december,
        january,
    ]
