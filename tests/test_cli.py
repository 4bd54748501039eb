"""End-to-end CLI tests covering the warehouse lifecycle."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from meterhouse import cli
from meterhouse.catalogue import QUERIES, parse_parameters
from meterhouse.cli import main
from meterhouse.jobs import history_backfill
from tests.builders import raw_table, ride, write_monthly_file
from tests.comparison import values

PICKUPS = ("2024-12-05", "2025-01-05", "2025-02-05")


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for a seeded warehouse with raw files ready to load."""

    def run(command, *arguments):
        warehouse_args = [
            f"--warehouse={tmp_path}/warehouse",
            f"--namespace={tmp_path.name}",
        ]
        main([command, *warehouse_args, *arguments], spark.newSession())

    for pickup in PICKUPS:
        duplicate_rides = [ride(pickup, airport_fee=1.0)] * 2
        write_monthly_file(tmp_path / "raw", raw_table("yellow", duplicate_rides))
    seed(run, tmp_path, "1,North,Docks,Core")
    return run


@pytest.fixture
def published(spark, tmp_path):
    return lambda name: spark.newSession().table(f"{tmp_path.name}.{name}")


def seed(run, folder, *zone_lines):
    header = "locationid,borough,zone,service_zone"
    (folder / "zones.csv").write_text("\n".join([header, *zone_lines]))
    run("seed", f"--zones={folder}/zones.csv")


def test_monthly_files_are_loaded_and_refreshed(run, published, tmp_path):
    run("backfill", f"--raw={tmp_path}/raw", "--months", "2024-11", "2025-01")
    run("run", "2025-02", f"--raw={tmp_path}/raw", "--taxi-types=yellow")
    assert values(published("airport_summary"), "airport_trips") == [1, 1, 1]
    assert (
        values(published("trip_fact"), "payment_type_description")
        == ["Credit card"] * 3
    )
    run("full-refresh", "--months", "2025-01", "2025-02")
    assert values(published("trip_fact"), "pickup_month") == [
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]


def test_invalid_paths_are_rejected(run, tmp_path):
    with pytest.raises(SystemExit, match="no monthly file"):
        run("backfill", f"--raw={tmp_path}/elsewhere")
    with pytest.raises(SystemExit, match="not a warehouse"):
        run("full-refresh", f"--warehouse={tmp_path}/raw")


def test_sql_command_can_query_every_layer(spark, run, tmp_path):
    run("backfill", f"--raw={tmp_path}/raw")
    expected_counts = {
        "ext_yellow_taxi": 6,
        "staged_yellow": 2,
        "staged_green": 0,
        "unified_trips": 2,
        "keyed_trips": 1,
        "zone_dimension": 1,
        "trip_fact": 3,
        "airport_summary": 3,
    }
    subqueries = ", ".join(
        f"(SELECT count(*) FROM {name}) AS {name}" for name in expected_counts
    )
    run(
        "sql",
        f"SELECT {subqueries}",
        "--months",
        "2025-01",
        "2025-01",
        f"--output={tmp_path}/out",
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().asDict() == expected_counts


def test_audit_fails_until_missing_summary_partition_is_restated(run, tmp_path):
    run("backfill", f"--raw={tmp_path}/raw")
    summary_dir = tmp_path / "warehouse" / "monthly_summary"
    (summary_dir / "report_month=2025-01-01").rename(tmp_path / "mislaid")
    with pytest.raises(SystemExit, match="monthly_summary.*missing"):
        run("audit")
    run("restate", "--months", "2025-01", "2025-01")
    run("audit")


def test_audit_reports_total_count_when_findings_are_truncated(
    run, tmp_path, monkeypatch
):
    run("backfill", f"--raw={tmp_path}/raw")
    (tmp_path / "warehouse" / "borough_summary").rename(tmp_path / "mislaid")
    monkeypatch.setattr(cli, "SHOWN_ROWS", 2)
    with pytest.raises(
        SystemExit, match="borough_summary: 3 rows disagree, of which 2 follow"
    ):
        run("audit")


def test_late_month_is_published_but_skipped_by_incremental_borough_summary(
    run, published, tmp_path
):
    for month in ("2025-02", "2025-01"):
        run(
            "run",
            month,
            f"--raw={tmp_path}/raw",
            "--taxi-types=yellow",
            "--incremental-summaries",
        )
    assert values(published("staged_yellow"), "month(pickup_month)") == [1, 1]
    assert values(published("monthly_summary"), "month(report_month)") == [1, 2]
    assert values(published("borough_summary"), "month(report_month)") == [2]


def test_blocked_files_load_only_when_quality_gate_is_bypassed(
    run, published, tmp_path
):
    with pytest.raises(SystemExit, match="blocked.*dropoff_zone_known"):
        run("gated-load", f"--raw={tmp_path}/raw")
    assert published("trip_fact").isEmpty()
    run("load-arrived", f"--raw={tmp_path}/raw")
    assert published("trip_fact").count() == 3


def test_late_arriving_trip_updates_summary_for_its_pickup_month(
    run, published, tmp_path
):
    write_monthly_file(
        tmp_path / "raw", raw_table("yellow", [ride("2025-01-31", file="2025-03")])
    )
    run("backfill", f"--raw={tmp_path}/raw", "--months-per-step=2")
    run("add-late-trips", f"--raw={tmp_path}/raw")
    trip_counts = values(
        published("monthly_summary"), "month(report_month)", "total_trips"
    )
    assert trip_counts == [(1, 2), (2, 1), (12, 1)]


def test_updated_zone_lookup_propagates_to_fact_and_summaries(run, published, tmp_path):
    run("run", "2025-01", f"--raw={tmp_path}/raw", "--taxi-types=yellow")
    with pytest.raises(ValueError, match="locationid"):
        seed(run, tmp_path, "1,East,Docks,Core", "1,West,Docks,Core")
    seed(run, tmp_path, "1,East,Docks,Core")
    run("rename-zones", f"--log={tmp_path}/renamed")
    assert values(published("trip_fact"), "pickup_borough") == ["East"]
    assert values(published("borough_summary"), "pickup_borough") == ["East"]


def test_queries_are_listed_and_run(spark, dataset, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    data = dataset(green=[ride(pickup) for pickup in PICKUPS])
    command = [
        "query",
        "stage_green_month",
        f"--data={data.folder}",
        f"--output={tmp_path}/out",
    ]
    with pytest.raises(ValueError, match="'day'"):
        main([*command, "--set", "day=5"], spark)
    main([*command, "--set", "year=2024", "month=12"], spark)
    assert values(spark.read.parquet(f"{tmp_path}/out"), "pickup_month") == [
        date(2024, 12, 1)
    ]


def test_month_and_taxi_type_lists_are_parsed():
    arguments = parse_parameters(
        history_backfill, ["months=2024-12,2025-02", "taxi_types=green"]
    )
    assert arguments == {
        "months": [date(2024, 12, 1), date(2025, 2, 1)],
        "taxi_types": ["green"],
    }


def test_stream_processes_available_input_files(spark, dataset, tmp_path):
    (tmp_path / "inbox" / "green").mkdir(parents=True)
    pq.write_table(
        raw_table("green", [ride()] * 2), tmp_path / "inbox" / "green" / "rows.parquet"
    )
    path_args = [f"--{name}={tmp_path / name}" for name in ("inbox", "state", "output")]
    main(
        ["stream", "hourly-demand", *path_args, f"--lookups={dataset().folder}"], spark
    )
    result_df = spark.read.parquet(f"{tmp_path}/output")
    assert values(result_df, "pickup_borough", "green_pickups") == [("North", 1)]
