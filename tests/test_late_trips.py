"""Tests that merging late-arriving trips matches loading them from the correct monthly file."""

import random

from meterhouse import jobs
from meterhouse.definitions import sql_definition
from tests.awkward import generate_edge_case_rows
from tests.comparison import assert_same_rows, run_sql

FILES = ["2024-12", "2025-01", "2025-03", "2025-04"]


def key(row):
    return row["vendorid"], row["pickup_datetime"], row["pulocationid"]


def pickup_file_month(row):
    return f"{row['pickup_datetime']:%Y-%m}" if row["pickup_datetime"] else None


def test_merging_late_trips_matches_on_time_load(spark, dataset):
    rng = random.Random(3)
    rows = [row for file in FILES for row in generate_edge_case_rows(rng, file, 1500)]
    on_time = [row for row in rows if pickup_file_month(row) == row["file"]]
    late = [
        row
        for row in rows
        if pickup_file_month(row) in FILES and pickup_file_month(row) < row["file"]
    ]
    on_time_keys = set(map(key, on_time))
    reassigned = [
        row | {"file": pickup_file_month(row)}
        for row in late
        if key(row) not in on_time_keys
    ]
    assert 0 < len(reassigned) < len(late)

    reference_dir = dataset(yellow=on_time + reassigned).folder
    expected = run_sql(reference_dir, sql_definition(jobs.monthly_summary))
    assert_same_rows(jobs.merge_late_rows(spark, dataset(yellow=rows).folder), expected)
