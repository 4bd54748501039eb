"""Test that queries return the same results from a loaded warehouse as from its source tables."""

import pytest

from meterhouse import Dataset, Warehouse, backfill, learning, network, quality, reports
from meterhouse.definitions import sql_definition
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir, tmp_path_factory):
    data = Dataset(spark, awkward_dir)
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), namespace="loaded"
    )
    warehouse.seed(data.lookups)
    backfill(warehouse, data.first_issues)
    return warehouse.root


@pytest.mark.parametrize(
    "query",
    [
        reports.airport_fee_audit,
        reports.borough_flow_matrix,
        reports.congestion_fee_before_after,
        reports.payment_mix,
        quality.duplicate_key_audit,
        quality.model_quality_tests,
        quality.total_amount_mismatch,
        network.zone_catchments,
        learning.fare_tariff_fit,
    ],
)
def test_warehouse_and_source_tables_give_same_results(
    spark, awkward_dir, warehouse_dir, query
):
    assert_same_rows(
        query(spark, warehouse_dir), run_sql(awkward_dir, sql_definition(query))
    )


def test_stored_trips_are_read_without_shuffle(spark, warehouse_dir, capsys):
    Dataset(spark, warehouse_dir).trips("total_amount", "pickup_borough").explain()
    assert "Exchange" not in capsys.readouterr().out
