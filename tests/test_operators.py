"""Test the generic operators against brute-force results on data with nulls, ties and key skew."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from meterhouse.operators import joins
from meterhouse.operators.asof import with_next_event
from meterhouse.operators.dedup import keep_first
from meterhouse.operators.intervals import daily_peak_overlap, merge_close_spans
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.operators.reconciliation import reconcile
from meterhouse.operators.sampling import stratified_sample
from tests.comparison import values

GROUP_KEYS = [1, 1, 1, 2, 3, None]


@pytest.fixture
def rng():
    return random.Random(5)


def random_timestamp(rng):
    offset = timedelta(
        minutes=10 * rng.randrange(400), microseconds=rng.choice([0, 0, 1])
    )
    return datetime(1969, 12, 30, 20) + offset


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_keep_first_groups_null_keys_and_sorts_nulls_first(spark):
    rows = [(None, 2), (None, 1), (1, 5), (1, None), (2, 7), (2, 7)]
    df = spark.createDataFrame(rows, "k int, v int")
    assert values(keep_first(df, ["k"], ["v"]), "k", "v") == [
        (None, 1),
        (1, None),
        (2, 7),
    ]
    assert values(keep_first(df, ["k"], []), "k") == [None, 1, 2]


@pytest.mark.parametrize("banded", [False, True])
def test_exact_percentiles_use_nearest_rank(spark, rng, banded):
    rows = [(rng.choice(GROUP_KEYS), rng.randrange(-20, 60) / 4) for _ in range(500)]
    rows += [(8, 1.0), (9, None), (1, None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)

    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    df = spark.createDataFrame(rows, "k int, v double")
    result_df = exact_percentiles(
        df, ["k"], "v", percentiles, F.floor("v") if banded else None
    )
    assert {
        row.k: [row[name] for name in percentiles] for row in result_df.collect()
    } == {
        key: [
            sorted(group)[math.ceil(len(group) * p / 100) - 1]
            for p in percentiles.values()
        ]
        for key, group in groups.items()
    }


def test_next_event_is_strictly_later_and_within_tolerance(spark, rng):
    rows = [(rng.choice(GROUP_KEYS), random_timestamp(rng)) for _ in range(400)] + [
        (1, None)
    ]
    events = [(rng.choice(GROUP_KEYS), random_timestamp(rng)) for _ in range(200)] + [
        (1, None)
    ]

    def find_next_event(key, ts):
        event_times = [t for k, t in events if k == key and t and ts]
        return min(
            (t for t in event_times if ts < t <= ts + timedelta(hours=1)), default=None
        )

    result_df = with_next_event(
        spark.createDataFrame(rows, "k int, asked timestamp_ntz"),
        spark.createDataFrame(events, "k int, event timestamp_ntz"),
        by=["k"],
        time="asked",
        event_time="event",
        within_seconds=3600,
    )
    assert collect_row_counts(result_df) == Counter(
        (key, ts, find_next_event(key, ts)) for key, ts in rows
    )


def test_daily_peak_overlap_matches_brute_force(spark, rng):
    starts = [(rng.choice(GROUP_KEYS), random_timestamp(rng)) for _ in range(300)]
    spans = [
        (k, t, t + timedelta(minutes=rng.choice([10, 20, 240, 3000])))
        for k, t in starts
    ]
    midnights = {
        (key, datetime.combine(t, time()))
        for key in GROUP_KEYS
        for s in spans
        for t in s[1:]
    }
    expected = {}
    for key, ts in sorted({*starts, *midnights}, key=lambda candidate: candidate[1]):
        overlap_count = sum(k == key and start <= ts < end for k, start, end in spans)
        if overlap_count > expected.get((ts.date(), key), (0,))[0]:
            expected[ts.date(), key] = (overlap_count, ts)

    df = spark.createDataFrame(
        spans, "k int, opened timestamp_ntz, closed timestamp_ntz"
    )
    peaks = daily_peak_overlap(df, ["k"], "opened", "closed").collect()
    assert {(row.day, row.k): (row.peak, row.peak_at) for row in peaks} == expected


def test_merge_close_spans_merges_nested_spans_and_spans_within_gap(spark):
    def make_span(start_offset, end_offset, count):
        base = datetime(2025, 1, 1)
        return (
            1,
            base + timedelta(seconds=start_offset),
            base + timedelta(seconds=end_offset),
            count,
        )

    spans = [
        make_span(0, 100, 1),
        make_span(10, 20, 2),
        make_span(160, 170, 4),
        make_span(230.5, 240, 8),
    ]
    df = spark.createDataFrame(
        spans, "k int, a timestamp_ntz, b timestamp_ntz, n bigint"
    )
    merged_df = merge_close_spans(df, ["k"], "a", "b", "n", gap_seconds=60)
    assert values(merged_df, "k", "a", "b", "n") == [
        make_span(0, 170, 7),
        make_span(230.5, 240, 8),
    ]


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(spark):
    stratum_expr = (
        "CASE WHEN id < 1 THEN 'one' WHEN id < 102 THEN NULL ELSE 'many' END AS stratum"
    )
    df = spark.range(20102).selectExpr("id", stratum_expr)
    sample_df = stratified_sample(df, ["stratum"], ["id"], one_in=100)
    assert collect_row_counts(sample_df.drop("id")) == {
        ("one", 1.0): 1,
        (None, 50.5): 2,
        ("many", 100.0): 200,
    }
    repartitioned_df = df.repartition(3)
    assert collect_row_counts(
        stratified_sample(repartitioned_df, ["stratum"], ["id"], 100)
    ) == collect_row_counts(sample_df)
    assert collect_row_counts(
        stratified_sample(df, ["stratum"], ["id"], 100, seed=1)
    ) != collect_row_counts(sample_df)


def test_reconcile_ignores_only_floating_point_error(spark):
    schema = "k int, a double, b bigint"
    stored = [(None, 0.1 + 0.2, None), (1, 1.0, 1), (2, None, 1), (3, 1.0, 1)]
    recomputed = [(None, 0.3, None), (1, 1.01, 1), (2, 0.0, 2), (4, 1.0, 1)]
    diff_df = reconcile(
        *(spark.createDataFrame(rows, schema) for rows in (stored, recomputed)), ["k"]
    )
    assert values(diff_df, *diff_df.columns) == [
        (1, "outdated", "a"),
        (2, "outdated", "a,b"),
        (3, "orphaned", None),
        (4, "missing", None),
    ]


def test_lookup_is_broadcast_only_within_size_threshold(dataset, spark, monkeypatch):
    zones_df = dataset().zones()
    assert joins.broadcast_if_small(zones_df) is not zones_df
    assert joins.broadcast_if_few(zones_df, joins.MAX_BROADCAST_ROWS + 1) is zones_df

    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 1)
    assert joins.broadcast_if_small(zones_df) is zones_df
    joined_df = joins.with_lookup(
        spark.range(2), "id", zones_df, "location_id", {"name": "zone"}
    )
    assert values(joined_df, "id", "name") == [(0, None), (1, "Docks")]
