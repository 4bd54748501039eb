"""Test raw file sources, landing, lookups and scratch space."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from meterhouse import Lookups, RawFolder
from meterhouse.jobs import load_zone_csv
from meterhouse.plans.landing import LandingResult, land, landed_table
from meterhouse.session import TUNING_DEFAULTS, apply_tuning_defaults
from meterhouse.sources.raw import LatestVersionSource, conform
from meterhouse.sources.scratch import checkpoint, scratch_folder, shared_folder
from tests.builders import raw_table, ride, write_monthly_file
from tests.comparison import values

DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)


def test_landing_keeps_only_rows_within_file_month(spark, dataset, tmp_path):
    in_month = ["2024-12-01", "2024-12-31 23:59:59.999999"]
    out_of_month = ["2024-11-30 23:59:59.999999", "2025-01-01"]
    rows = [ride(pickup, file="2024-12") for pickup in in_month + out_of_month]
    data = dataset(green=[*rows, ride(file="2024-12", pickup_datetime=None)])
    table = landed_table(spark, str(tmp_path), "green")

    assert land(data.first_issues.read("green"), table) == LandingResult(2, [DEC])
    assert values(table.read(), "pickup_datetime") == list(
        map(datetime.fromisoformat, in_month)
    )
    assert (tmp_path / "green" / "year=2024" / "month=12").is_dir()


def test_relanding_overwrites_partition_only_if_file_has_in_month_rows(
    spark, dataset, tmp_path
):
    data = dataset(
        yellow=[ride(f"{month}", total_amount=1.0) for month in (DEC, JAN, JAN, FEB)],
        yellow_reissues=[
            ride(f"{JAN}", total_amount=2.0),
            ride(f"{JAN}", file="2025-02"),
        ],
    )
    table = landed_table(spark, str(tmp_path), "yellow")
    land(data.first_issues.read("yellow"), table)

    assert land(data.reissues.read("yellow"), table) == LandingResult(1, [JAN])
    assert land(data.reissues.read("yellow", [FEB]), table) == LandingResult(0, [])
    assert values(table.read(), "month", "total_amount") == [
        (1, 2.0),
        (2, 1.0),
        (12, 1.0),
    ]


def test_files_with_schema_drift_land_in_one_table(spark, tmp_path):
    older = raw_table("yellow", [ride(f"{DEC}", passenger_count=1.5, airport_fee=1.25)])
    older = older.drop_columns("cbd_congestion_fee").rename_columns(
        {"vendorid": "VendorID", "airport_fee": "Airport_fee"}
    )
    older = older.append_column("Night fee", pa.nulls(1))
    newer = raw_table(
        "yellow", [ride(f"{JAN}", cbd_congestion_fee=0.75)], reissued=True
    )
    newer = newer.append_column("Night fee", pa.array([3], pa.int32())).rename_columns(
        {"tpep_pickup_datetime": "lpep_pickup_datetime"}
    )
    for table in (older, newer):
        write_monthly_file(tmp_path / "raw", table)
    (tmp_path / "raw" / "yellow_tripdata_2025-13.parquet").touch()

    source = RawFolder(spark, str(tmp_path / "raw"))
    assert (source.months("yellow"), source.months("green")) == ([DEC, JAN], [])
    land(source.read("yellow"), landed_table(spark, str(tmp_path), "yellow"))

    landed_df = landed_table(spark, str(tmp_path), "yellow").read()
    columns = (
        "vendor_id",
        "passenger_count",
        "airport_fee",
        "cbd_congestion_fee",
        "`night fee`",
    )
    assert values(landed_df, *columns) == [
        (1, 1.0, 0.0, 0.75, 3.0),
        (1, 1.5, 1.25, None, None),
    ]


def test_taxi_type_without_files_lands_no_rows(spark, tmp_path):
    table = landed_table(spark, str(tmp_path / "landed"), "green")
    assert land(RawFolder(spark, str(tmp_path)).read("green"), table) == LandingResult(
        0, []
    )
    assert table.read().isEmpty()


def test_source_file_ignores_parent_directory_and_part_file_names(spark, tmp_path):
    folder = tmp_path / "all green_tripdata_1999-01.parquet"
    write_monthly_file(folder, raw_table("green", [ride(f"{JAN}", vendorid=1)]))
    part_table = raw_table("green", [ride(f"{FEB}", vendorid=2, file="part-0")])
    write_monthly_file(folder / "green_tripdata_2025-02.parquet", part_table)
    assert values(
        RawFolder(spark, str(folder)).read("green"), "vendor_id", "source_file"
    ) == [
        (1, "green_tripdata_2025-01.parquet"),
        (2, "green_tripdata_2025-02.parquet"),
    ]


@pytest.mark.parametrize(
    "times",
    [
        "lpep_dropoff_datetime date",
        "lpep_pickup_datetime date, tpep_pickup_datetime date",
    ],
)
def test_conform_requires_exactly_one_pickup_time_column(spark, times):
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([], f"source_file string, {times}"), "green")


def test_reads_latest_version_of_each_file(dataset):
    data = dataset(
        green=[ride(f"{JAN}", total_amount=1.0), ride(f"{FEB}", total_amount=1.0)],
        green_reissues=[ride(f"{FEB}", total_amount=2.0)],
    )
    latest_df = LatestVersionSource(data.first_issues, data.reissues).read("green")
    assert values(latest_df, "file_month", "total_amount") == [(JAN, 1.0), (FEB, 2.0)]


def test_csv_lookups_preserve_null_like_strings(spark, tmp_path):
    zones_path = tmp_path / "zones.csv"
    payments_path = tmp_path / "payments.csv"
    zones_path.write_text(
        '"LocationID","borough","zone","service_zone"\n7,"N/A","A ""B"", C","NA"\n'
    )
    payments_path.write_text("payment_type,description\n1,Card\n")
    lookups = Lookups(spark, str(zones_path), str(payments_path))
    assert lookups.zones.collect() == [(7, "N/A", 'A "B", C', "NA")]
    assert lookups.payment_types.collect() == [(1, "Card")]


def test_zone_csv_drops_malformed_lines_and_keeps_last_record_per_id(spark, dataset):
    # Synthetic CSV lines; those in the second list are deliberately malformed.
    valid_lines = ["1,a,b,c", '"01","x,""y""",NULL,""', "2, b ,\\,"]
    malformed_lines = ['1,a"b,c,d', "3,a,b", "x,a,b,c", "", None]
    zones_df = load_zone_csv(
        spark, dataset(csv_lines=valid_lines + malformed_lines).folder
    )
    assert values(zones_df, *zones_df.columns) == [
        (1, 'x,"y"', "NULL", None),
        (2, " b ", "\\", None),
    ]


def test_scratch_space_and_checkpoints_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch_folder(spark)).parent == shared_dir
    checkpointed_df = checkpoint(spark.range(3))
    assert list(shared_dir.glob("*/rdd-*/part-*"))
    assert checkpointed_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_tuning_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    overrides = {"spark.sql.files.openCostInBytes": "8m"}
    session.conf.set(*overrides, *overrides.values())
    assert {
        name: apply_tuning_defaults(session).conf.get(name) for name in TUNING_DEFAULTS
    } == TUNING_DEFAULTS | overrides
