"""Test the data that jobs write to storage in addition to the results they return."""

from datetime import datetime

from meterhouse import Dataset, Warehouse, run_month
from meterhouse.jobs import load_zone_csv
from meterhouse.jobs.models import warehouse_with_fact
from meterhouse.plans.requests import (
    accepted_runs,
    validate_requests,
    count_per_file,
    replay_runs,
)
from meterhouse.plans.zone_edition import apply_zone_lookup_update
from meterhouse.quality.quarantine import validate_and_quarantine
from meterhouse.schemas import ZONE_ATTRIBUTE_COLUMNS
from meterhouse.sources.lookups import as_zone_dimension
from tests.builders import ride
from tests.comparison import assert_same_rows, values


def test_every_raw_row_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    stored_df = validate_and_quarantine(
        data.first_issues.read("green"), "green", data.zones(), str(tmp_path)
    ).read()
    assert_same_rows(
        stored_df.drop("verdict", "reasons"), data.first_issues.table("green")
    )
    verdicts = set(values(stored_df, "verdict", "reasons = ''"))
    assert verdicts == {("clean", True), ("quarantine", False)}


def test_zone_lookup_update_is_idempotent_and_changes_only_zone_attributes(
    spark, awkward_dir, tmp_path
):
    fact_table = warehouse_with_fact(Dataset(spark, awkward_dir)).fact
    rows_before = fact_table.read().drop(*ZONE_ATTRIBUTE_COLUMNS).toArrow()
    new_zones_df = as_zone_dimension(load_zone_csv(spark, awkward_dir))

    assert not apply_zone_lookup_update(
        fact_table, new_zones_df, str(tmp_path / "first")
    ).isEmpty()
    assert apply_zone_lookup_update(
        fact_table, new_zones_df, str(tmp_path / "second")
    ).isEmpty()
    assert_same_rows(fact_table.read().drop(*ZONE_ATTRIBUTE_COLUMNS), rows_before)


def test_request_log_replay_matches_sequential_runs(spark, dataset):
    january = datetime(2025, 1, 9)
    february = datetime(2025, 2, 9)
    data = dataset(
        yellow=[ride("2025-01-05"), ride("2025-01-06"), ride("2025-02-05")],
        green=[ride("2025-01-05")],
        yellow_reissues=[
            ride("2025-01-05", extra=1.0),
            ride("2025-01-07", file="2025-02"),
        ],
        green_reissues=[ride("2025-01-08")],
        requests=[(february, ["yellow"]), (january, None), (january, ["yellow"])]
        + [(february, None), (february, ["yellow"])],
    )
    sequential, replayed = (Warehouse.temporary(spark, data.lookups) for _ in range(2))
    run_month(sequential, data.first_issues, 2025, 2, ["yellow"])
    run_month(sequential, data.first_issues, 2025, 1)
    run_month(sequential, data.reissues, 2025, 1, ["yellow"])
    run_month(sequential, data.reissues, 2025, 2, ["yellow"])

    validated_requests = validate_requests(
        data.run_requests(), count_per_file(data.first_issues.rows())
    )
    replay_runs(
        replayed, accepted_runs(validated_requests), data.first_issues, data.reissues
    )
    assert_same_rows(replayed.read_landed(), sequential.read_landed())
    assert_same_rows(replayed.fact.read(), sequential.fact.read())
